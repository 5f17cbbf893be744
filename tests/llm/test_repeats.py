import random
import re

import pytest
from pyspark.sql import functions as F

from medlake.llm import repeats


def brute(docs, n):
    rows = [(float("inf") if d is None else d, d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    first = {}
    for order, _, words in rows:
        for i in range(len(words) - n + 1):
            run = tuple(words[i:i + n])
            first[run] = min(first.get(run, order), order)
    out = []
    for order, doc, words in rows:
        gone = set()
        for i in range(len(words) - n + 1):
            if first[tuple(words[i:i + n])] < order:
                gone.update(range(i, i + n))
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [1, 4, 7])
def test_removed_words_equal_a_direct_search(table, window):
    rng = random.Random(window)
    text = lambda n: " ".join(rng.choice("abcdefghijklé") for _ in range(n))
    shared = [text(9) for _ in range(4)]
    docs = [(i, text(rng.randrange(12)) + rng.choice(["\n", "  "]) + rng.choice(shared) + " " + text(5))
            for i in range(40)]
    docs += [(50, docs[3][1]), (51, docs[3][1]), (52, None), (53, ""), (54, "  "), (55, "a " * 300),
             (56, "a " * 90), (3, docs[3][1]), (None, docs[5][1])]
    got = repeats.find_repeats(table(docs, "doc_id long, text string"), window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=str) == brute(docs, window)


def test_texts_without_repeats_keep_their_spacing(table):
    run = " ".join(f"w{i}" for i in range(60))
    docs = [(1, f"x  {run}\n", "k"), (2, f"y\n{run} z", None), (3, run, "k"), (4, "a\n b", "k"), (5, None, "k")]
    got = repeats.remove_repeats(table(docs, "doc_id long, text string, places string")).collect()
    assert {tuple(r) for r in got} == {docs[0], (2, "y z", None), docs[3], docs[4]}


def test_no_documents(table):
    docs = table([], "doc_id long, text string")
    assert repeats.find_repeats(docs).collect() == [] == repeats.remove_repeats(docs).collect()


def test_full_sketch_loses_nothing(table, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_SKETCH_BITS", 12)
    docs = [(i, " ".join(f"{(i * 7 + j) % 3000}" for j in range(400))) for i in range(60)]
    got = repeats.find_repeats(table(docs, "doc_id long, text string"), 8).collect()
    assert sorted(tuple(r) for r in got) == sorted(brute(docs, 8))


def test_texts_without_id_are_told_apart(spark, table):
    """Two different texts whose 32-bit hashes are equal, both without an id."""
    texts = spark.range(300_000).selectExpr("concat(repeat('a ', int(id % 7)), id) text")
    pair = texts.groupBy(F.hash("text")).agg(F.collect_list("text").alias("t")).where(
        "size(t) > 1 and size(split(t[0], ' ')) != size(split(t[1], ' '))").first().t
    docs = [(1, "a"), (2, pair[0]), *[(None, t) for t in pair], (None, pair[0])]
    got = repeats.find_repeats(table(docs, "doc_id long, text string"), 1).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute(docs, 1)


def test_short_equal_texts_repeat(table):
    got = repeats.find_repeats(table([(1, "x"), (2, "x")], "doc_id long, text string").coalesce(1), 1).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (2, 1)]


def test_very_common_passage(table):
    run = " ".join(f"w{i}" for i in range(50))
    got = repeats.find_repeats(table([(i, f"{run} own{i}") for i in range(3000)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed) for r in got} == {(i, 50 if i else 0) for i in range(3000)}
