"""Quality rules as a cascade: rules that reject much for little time come first.

A document goes as soon as one rule rejects it, so later rules are not evaluated on
it.  Which order is cheapest depends on the corpus.  Each rule is therefore timed on
a sample, and the rules are ordered by the share they reject per second.  The order
changes the time only; the documents that are kept are the same in every order.

All rules are column expressions over the whole text.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus
from medlake.llm.expressions import WHITE_SPACE, count_of, word_list
from medlake.session import stored

SYMBOLS = r"#*$%\&|<>"
WINDOW = 5
# Rules are timed on about this many documents.
SAMPLE = 2000


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times and computes it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more.

    Runs are compared by 64-bit hashes.  Only where two are equal are they sorted to
    find their places.
    """
    def runs(hashes):
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - window + 1, F.lit(0))),
                           lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))

    def covered(places):
        start = F.struct(F.lit(0).alias("words"), F.lit(-window).alias("last"))
        return F.aggregate(places, start, lambda done, place: F.struct(
            (done["words"] + F.least(F.lit(window), place - done["last"])).alias("words"), place.alias("last")),
            lambda done: done["words"])

    def repeated(found):
        again = F.filter(found, lambda run, i: F.coalesce(run["run"] == F.get(found, i - 1)["run"], F.lit(False))
                         | F.coalesce(run["run"] == F.get(found, i + 1)["run"], F.lit(False)))
        return covered(F.sort_array(F.transform(again, lambda run: run["place"])))

    def count(found):
        placed = F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("place")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _bound(F.sort_array(placed), repeated))

    return _bound(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _bound(runs(hashes), count))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add each text's numbers of words, their characters, symbols, repeated lines and words in repeated runs."""
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("words", word_list(text))
    return words.select(
        *docs.columns, *[value.cast("long").alias(name) for name, value in {
            "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
            "n_symbols": count_of(text, SYMBOLS), "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeated_words(F.col("words"))}.items()])


def usual_rules() -> dict[str, Column]:
    """Conditions under which a document with its statistics is rejected, apart from its length and repetition."""
    text = F.coalesce("text", F.lit(""))
    lines = F.size(F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")))
    stuttered = _bound(word_list(text), lambda words: F.size(F.filter(
        words, lambda word, i: F.coalesce(word == F.get(words, i - 1), F.lit(False)))))
    lettered = F.size(F.filter(word_list(text), lambda word: word.rlike(r"\p{L}")))
    return {"word length": ~F.col("word_chars").between(2 * F.col("n_words"), 12 * F.col("n_words")),
            "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
            "repeated lines": 10 * F.col("n_dup_lines") > 3 * lines,
            "capitals": 10 * count_of(text, "A-Z") > 3 * F.length(text),
            "digits": 10 * count_of(text, "0-9") > 3 * F.length(text),
            "stuttering": 10 * stuttered > 3 * F.col("n_words"),
            "words without letters": 10 * lettered < 7 * F.col("n_words")}


def cheapest_order(sample: DataFrame, rules: dict[str, Column], runs: int = 2) -> list[str]:
    """The rules' names, by the share of the sample that they reject per second."""
    def timed(condition: Column) -> tuple[float, int]:
        seconds = []
        for _ in range(runs):
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            seconds.append(time.perf_counter() - start)
        return min(seconds), rejected

    idle, _ = timed(F.col(sample.columns[0]).isNull())
    found = {name: timed(condition) for name, condition in rules.items()}
    # A rule that takes no longer than reading the sample counts as a millisecond.
    return sorted(rules, key=lambda name: -found[name][1] / max(found[name][0] - idle, 1e-3))


def first_failed(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in the order that rejects the row, or null; later ones are not evaluated."""
    failed = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        failed = failed.when(rules[name], name)
    return failed


def judge(docs: DataFrame, rules: dict[str, Column] | None = None, sample: int = SAMPLE) -> DataFrame:
    """Add each document's statistics and its verdict.

    docs: text and any other columns, none named like an added one.  A null text has
    no words.  Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words;
    base_failed, for texts of fewer than 10 words or with more than a fifth of them in
    repeated runs; and kept, false if base_failed or if a rule rejects the document.
    ``rules`` are conditions over these columns; a null condition does not reject.
    """
    rules = usual_rules() if rules is None else rules
    measured = with_statistics(docs)
    share = min(1.0, sample / max(1, docs.count()))
    order = cheapest_order(stored(with_statistics(docs.sample(share, seed=1)), "sample"), rules)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", base).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(first_failed(rules, order).isNull()))


def judged_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(corpus.documents(spark, corpus_dir).select("doc_id", "text")).drop("text")
