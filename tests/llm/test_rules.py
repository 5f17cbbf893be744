import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medlake.llm import rules

SPACE = r"[^\x20\x09-\x0D]+"


def _statistics(text):
    words = re.findall(SPACE, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(SPACE, line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.none() | st.text("ab é 𝄞\n\t\r&|<>^-[]\\", max_size=60), min_size=1, max_size=40))
def test_statistics_equal_counting(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in [*texts, "x " * 3000, "a b c d e f a b c d e"]], "text string, length int")
    got = rules.with_statistics(docs).collect()
    assert [tuple(r)[2:] for r in got] == [_statistics(r.text) for r in got]


def test_verdict_is_the_same_in_every_order(table):
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    texts = [clean, clean.upper(), clean.replace(" ", "## "), "few words", None, "", "same words come here again " * 9,
             "12 34 56 78 90 11 13 15 17 19 21 23", " ".join(w + " " + w for w in clean.split()), "x " * 5 + clean]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in rules.judge(docs, sample=5).where("kept").collect()}
    assert kept == {0, 9}
    measured, usual = rules.with_statistics(docs), rules.usual_rules()
    for order in (list(usual), list(usual)[::-1]):
        passed = measured.where("n_words >= 10").where(rules.first_failed(usual, order).isNull())
        assert {r.doc_id for r in passed.collect()} == {0, 6, 9}


def test_cheap_rules_that_reject_much_come_first(spark):
    docs = spark.range(20_000).withColumn("text", F.repeat(F.concat("id", F.lit(" word ")), 200))
    slow = F.size(F.split("text", "[^w]+")) + F.size(F.split("text", "[^o]+")) > 0
    order = rules.cheapest_order(docs, {"never": F.col("id") < 0, "slow": slow, "quick": F.col("id") >= 0})
    assert order == ["quick", "slow", "never"]


def test_no_documents(table):
    assert rules.judge(table([], "doc_id long, text string")).isEmpty()
