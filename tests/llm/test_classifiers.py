import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from medlake.llm import corpus, quality, toxicity


def area(rows):
    """Share of (bad, good) pairs that the score puts in the right order."""
    good, bad = ([s for s, y in rows if y == k] for k in (1, 0))
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def test_machine_sums_over_all_pairs_of_features():
    rng = np.random.default_rng(0)
    machine = quality.Machine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, quality.RANK)))
    index, value, first = quality.features(pa.array(["One two two\nTHREE!", None, "", "été | x"]))
    margins, _ = machine.margins(index, value, first)
    for margin, a, b in zip(margins, first, first[1:]):
        pairs = sum(machine.vectors[index[i]] @ machine.vectors[index[j]] * value[i] * value[j]
                    for i, j in itertools.combinations(range(a, b), 2))
        assert margin == pytest.approx(0.3 + machine.weights[index[a:b]] @ value[a:b] + pairs)


def test_marginals_sum_over_all_taggings():
    field = toxicity.Field(np.zeros(1), 0.0, 0.4, 1.3)
    scores, first = np.random.default_rng(1).normal(size=9), np.array([0, 4, 4, 9])
    got = field.marginals(scores, first)
    for a, b in zip(first, first[1:]):
        weight, marked = 0.0, np.zeros(b - a)
        for tags in itertools.product((0, 1), repeat=b - a):
            moves = sum(y * (field.after_toxic if x else field.after_clean) for x, y in zip(tags, tags[1:]))
            p = math.exp(np.dot(tags, scores[a:b]) + moves)
            weight += p
            marked += np.multiply(tags, p)
        assert np.allclose(got[a:b], marked / weight)


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(2)
    scores, first, truth = rng.normal(size=7), np.array([0, 4, 4, 5, 7]), np.array([1, 1, 0, 1, 0, 0, 1.0])

    def likelihood(scores, clean, toxic):
        weigh = lambda tags, at: math.exp(np.dot(tags, at) + sum(
            y * (toxic if x else clean) for x, y in zip(tags, tags[1:])))
        return sum(math.log(weigh(truth[a:b], scores[a:b]) / sum(
            weigh(tags, scores[a:b]) for tags in itertools.product((0, 1), repeat=b - a)))
            for a, b in zip(first, first[1:]))

    field, step = toxicity.Field(np.zeros(1), 0.0, 0.4, 1.3), 1e-5
    slope = lambda *change: (likelihood(scores + change[0], 0.4 + change[1], 1.3 + change[2])
                             - likelihood(scores - change[0], 0.4 - change[1], 1.3 - change[2])) / (2 * step)
    words, clean, toxic = field.gradient(scores, first, truth)
    assert np.allclose(words, [slope(step * e, 0, 0) for e in np.eye(7)], atol=1e-6)
    assert np.allclose([clean, toxic], [slope(0, step, 0), slope(0, 0, step)], atol=1e-6)


def test_offending_words_are_found_and_their_documents_dropped(table):
    rng = random.Random(6)
    normal = [f"word{i}" for i in range(80)]
    text = lambda bad: " ".join(x for _ in range(25) for x in (
        rng.choice(normal), *([rng.choice(["Zorgle", "blarfing", "blarfed"])] if bad and rng.random() < 0.3 else ())))
    sample = [(text(k), k) for k in [0, 1] * 120]  # made-up insults
    field = toxicity.fit(table(sample, "text string, label int"))
    docs = [(1, "word1 zorgle, word2", 0.1), (2, "word3 word4", 0.2), (3, None, None), (4, "", 0.4),
            (5, "été BLARFER", 0.5), (None, "word5", 0.6)]
    docs = table(docs, "doc_id long, text string, score double")
    got = {r.doc_id: r for r in toxicity.score(docs, field).collect()}
    assert {d for d, r in got.items() if r.score >= 0.5} == {1, 5}
    assert [tuple(s) for s in got[1].spans] == [(6, 6)] and [tuple(s) for s in got[5].spans] == [(6, 7)]
    assert {r.score for r in toxicity.remove_toxic(docs, field).collect()} == {0.2, None, 0.4, 0.6}


def test_no_labels(table):
    docs = table([(1, "a b", 1), (2, None, 2)], "doc_id long, text string, label int")
    none = table([], "text string, label int")
    assert {r.score for r in quality.score(docs, quality.fit(none)).collect()} == {0.5}
    assert all(r.score < 0.5 for r in toxicity.score(docs, toxicity.fit(none)).collect())
    labels = table([(1, 1), (1, 1), (2, None), (None, 0), (9, 0)], "doc_id long, quality int")
    sample = corpus.training_sample(docs, labels, "quality", corpus.held_out_rows("doc_id", 1, 0), 5)
    assert [(r.text, r.label) for r in sample.collect()] == [("a b", 1)]


@pytest.mark.parametrize("job, label, least", [(quality.quality_scores, "quality", 0.95),
                                               (toxicity.toxicity_scores, "toxic", 0.75)])
def test_held_out_rows_are_told_apart(spark, job, label, least):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").select("score", label).collect()
    assert area(rows) > least
