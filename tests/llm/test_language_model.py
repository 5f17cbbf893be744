import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from medlake.llm import language_model as lm


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low) + [None]


@pytest.mark.parametrize("frequent", [1 << 20, 5])
def test_counts_and_base_scores_equal_a_direct_computation(table, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    rng = random.Random(8)
    sides = ["the a of and to in is It".split(), "der die und zu in ist Es ein".split()]
    text = lambda: " ".join(rng.choice(rng.choice([side])) for side in [rng.choice(sides)] for _ in range(30))
    training = [(i, text(), "k") for i in range(60)] + [(80, None, "k"), (81, "", "k")]
    docs = training + [(100, text() + " unseen Unseen\n", "k"), (101, " ", "k"), (None, "the der", "k"), (1, "the", "k")]
    schema = "doc_id long, text string, n_tokens string"
    got = lm.score(table(docs, schema), table(training, schema)).collect()
    counts = Counter(t for _, x, _ in training for t in tokens(x))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((str(d), len(tokens(x)), sum(t in counts for t in tokens(x)), total,
                       round(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens(x)), 6))
                      for d, x, _ in docs)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert all(r.score < 0 for r in got)
    mixed = [r for r in got if r.doc_id is not None and r.doc_id < 60 and r.n_tokens > 10]
    assert sum(r.score for r in mixed) > sum(r.base_score for r in mixed)  # knows which words go together


def test_forward_and_counts_sum_over_all_paths():
    rng = np.random.default_rng(3)
    share = rng.random(lm.CLASSES + 1)
    model = lm.StateModel.from_counts(rng.random((lm.CLASSES + lm.STATES + 2, lm.STATES)), share / share.sum())
    assert np.allclose([model.start.sum(), *model.move.sum(axis=1), *model.emit.sum(axis=0)], 1)
    texts = [[5, 9, lm.CLASSES], [7, lm.CLASSES], [lm.CLASSES]]
    first = np.cumsum([0, *map(len, texts)])
    classes = np.concatenate(texts)
    _, scale = model.forward(classes, first)
    counts = np.zeros((lm.CLASSES + lm.STATES + 2, lm.STATES))
    for text, a, b in zip(texts, first, first[1:]):
        paths = {}
        for path in itertools.product(range(lm.STATES), repeat=len(text)):
            p = model.start[path[0]] * math.prod(model.move[i, j] for i, j in zip(path, path[1:]))
            paths[path] = p * math.prod(model.emit[c, s] for c, s in zip(text, path))
        whole = sum(paths.values())
        assert np.prod(scale[a:b]) == pytest.approx(whole)
        for path, p in paths.items():
            counts[-1, path[0]] += p / whole
            for c, s in zip(text, path):
                counts[c, s] += p / whole
            for i, j in zip(path, path[1:]):
                counts[lm.CLASSES + 1 + i, j] += p / whole
    assert np.allclose(model.counts(classes, first), counts)


def test_scores_equal_a_sum_over_all_paths(table, monkeypatch):
    models = []
    fitted = lm.fitted
    monkeypatch.setattr(lm, "fitted", lambda *args: models.append(fitted(*args)) or models[-1])
    training = [(1, "a b a"), (2, "c d c d"), (3, "a a b"), (4, "d c"), (5, None)]
    docs = [(1, "a b a"), (6, "a C new"), (7, ""), (8, "b")]
    got = {r.doc_id: r.score for r in lm.score(*(table(rows, "doc_id long, text string") for rows in (docs, training))).collect()}
    model, seen = models[0], Counter(t for _, x in training for t in tokens(x))
    kind = lambda t: lm.CLASSES if t is None else int(lm._tokens(pa.array([t]))[1][0])
    size = Counter()
    for t, n in seen.items():
        size[kind(t)] += n + 1
    for doc, text in docs:
        chances = [1.0 if t is None else (seen[t] + 1) / (size[kind(t)] + 1) for t in tokens(text)]
        classes = [kind(t) for t in tokens(text)]
        whole = sum(model.start[path[0]] * math.prod(model.move[i, j] for i, j in zip(path, path[1:]))
                    * math.prod(model.emit[c, s] * p for c, s, p in zip(classes, path, chances))
                    for path in itertools.product(range(lm.STATES), repeat=len(classes)))
        assert got[doc] == pytest.approx(math.log10(whole))


def test_model_starts_from_few_documents_of_bounded_length(table, monkeypatch):
    monkeypatch.setattr(lm.corpus, "LONGEST_BYTES", 5)
    docs = table([(i, f"t{i}") for i in range(30)] + [(None, "n"), (None, "m"), (3, "t3"), (40, "too long")],
                 "doc_id long, text string")
    assert lm.corpus.start_texts(docs, 10).count() in (9, 10)
    assert sorted(r.text for r in lm.corpus.start_texts(docs, 100).collect()) == sorted(["n", *(f"t{i}" for i in range(30))])


def test_passes_go_on_until_the_texts_fit_no_better(table, monkeypatch):
    monkeypatch.setattr(lm, "START_ROUNDS", 0)
    one_pass, fits = lm.baum_welch, []

    def recorded(*args):
        model, fit = one_pass(*args)
        fits.append(fit)
        return model, fit

    monkeypatch.setattr(lm, "baum_welch", recorded)
    rng = random.Random(4)
    sides = ["the a of and to in is it".split(), "der die und zu in ist es ein".split()]
    docs = table([(i, " ".join(rng.choices(sides[i % 2], k=40))) for i in range(40)], "doc_id long, text string")
    lm.score(docs, docs)
    gains = np.diff(fits) / np.abs(fits[1:])
    assert len(fits) > 3 and (gains[:-1] > lm.LEAST_GAIN).all() and gains[-1] <= lm.LEAST_GAIN


def test_nothing_to_learn_from(table):
    schema = "doc_id long, text string"
    got = lm.score(table([(1, "a b"), (2, None)], schema), table([], schema)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got} == {
        (1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)}
    assert lm.score(table([], schema), table([(1, "a b")], schema)).collect() == []
