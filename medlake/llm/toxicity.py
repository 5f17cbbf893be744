"""Toxicity: a linear-chain conditional random field tags offending words.

Labels say which documents are toxic, not where.  Offending words are found first:
words, and stems that begin many words, which occur in many different places of
toxic documents and hardly at all in clean ones.  Tokens labelled this way train the
field, which weighs each word with its neighbours and the tag before it.

Scoring runs the forward and backward recursions over whole texts.  A document's
score is the highest marginal probability of any of its words.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus, text
from medlake.llm.chains import steps
from medlake.sources.lake import read_table

# The field is fitted on at most this many documents of each label.
SAMPLE_PER_CLASS = 1000
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5
WEIGHTS = 1 << 22  # in single precision, 16 MB
# A word is known by its spelling and by its beginnings of these lengths (in bytes), so that new
# words built on an offensive stem are recognised.
STEMS = (4, 5, 6)
_KINDS = np.random.default_rng(9).integers(0, 2**63, 3 + len(STEMS), np.uint64) | np.uint64(1)


def _forms(words: text.Words) -> np.ndarray:
    """Hashes of each word's spelling and of its beginnings, one row per form."""
    return np.stack([words.hashes(), *(replace(words, end=np.minimum(words.end, words.start + n)).hashes()
                                       for n in STEMS)])


def _features(words: text.Words, forms: np.ndarray) -> np.ndarray:
    """Weight indexes of each word's forms, and of the word before and after it (0 for none)."""
    forms = np.concatenate([forms, forms[:1], forms[:1]])
    out = ((forms * _KINDS[:, None]) >> np.uint64(65 - WEIGHTS.bit_length())).astype(np.int32) | 1
    begins, ends = words.first[:-1][words.counts > 0], words.first[1:][words.counts > 0] - 1
    out[-2, 1:], out[-1, :-1] = out[-2, :-1].copy(), out[-1, 1:].copy()
    out[-2, begins], out[-1, ends] = 0, 0
    return out


@dataclass
class Field:
    """Scores of the offending tag against the clean one: by feature, and by the tag before."""

    weights: np.ndarray
    bias: float
    after_clean: float
    after_toxic: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=0) + self.bias

    def _recursions(self, odds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums over all taggings up to each word, and after it.

        Both recursions keep the ratio of the two tags' sums, which needs no scaling.
        """
        clean, toxic = np.exp(self.after_clean), np.exp(self.after_toxic)
        forward, backward = np.empty(len(odds)), np.ones(len(odds))
        ratio = None
        for n, at in steps(first):
            ratio = odds[at] if ratio is None else odds[at] * (clean + ratio[:n] * toxic) / (1 + ratio[:n])
            forward[at] = ratio
        later = np.zeros(0)
        for n, at in steps(first, backward=True):
            after = np.ones(n)
            after[:len(later)] = (1 + later * toxic) / (1 + later * clean)
            backward[at] = after
            later = after * odds[at]
        return forward, backward

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each word has the offending tag, given its whole text."""
        forward, backward = self._recursions(np.exp(np.clip(scores, -30, 30)), first)
        joint = forward * backward
        return joint / (1 + joint)

    def gradient(self, scores: np.ndarray, first: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, float, float]:
        """How the log-likelihood of the true tags (0 or 1) rises with each word's score and both transitions.

        Each is an observed count less its expected one: of offending words, and of
        offending words that follow a clean or an offending one.
        """
        odds = np.exp(np.clip(scores, -30, 30))
        forward, backward = self._recursions(odds, first)
        joint = forward * backward
        inner = np.ones(len(scores), bool)
        inner[first[:-1][np.diff(first) > 0]] = False
        inner = np.flatnonzero(inner)
        before, here = forward[inner - 1], odds[inner] * backward[inner]
        clean, toxic = here * np.exp(self.after_clean), here * before * np.exp(self.after_toxic)
        every = 1 + before + clean + toxic
        true, previous = truth[inner], truth[inner - 1]
        return (truth - joint / (1 + joint), float((true * (1 - previous) - clean / every).sum()),
                float((true * previous - toxic / every).sum()))

    def tag(self, texts: pa.Array) -> tuple[text.Words, np.ndarray]:
        words = text.split(texts, text.PUNCTUATION, lower=True)
        return words, self.marginals(self.scores(_features(words, _forms(words))), words.first)


def _offending(words: text.Words, forms: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Which words have a form that speaks for toxic documents.

    Evidence is counted in places, told apart by the words before and after, so
    that copies of one document count once.  A form needs so many toxic places that
    not one of all forms would be expected to have them by chance.
    """
    doc, spelling = words.text_of_word(), forms[0]
    place = np.roll(spelling, 1) * _KINDS[-1] ^ np.roll(spelling, -1) * _KINDS[-2]
    out = np.zeros(len(words), bool)
    for form in forms:
        form, index = np.unique(form, return_inverse=True)
        _, once = np.unique((index.astype(np.uint64) * _KINDS[0]) ^ place, return_index=True)
        toxic = label[doc[once]] == 1
        count = [np.bincount(index[once[side]], minlength=len(form)) for side in (~toxic, toxic)]
        least = np.log(2 * len(form)) / -np.log(np.clip(toxic.mean(), 0.01, 0.99))
        pairs = np.unique(index * len(label) + doc)
        docs = np.bincount(pairs // len(label), minlength=len(form))
        out |= ((count[1] >= least) & (count[1] >= 20 * count[0]) & (docs > 2))[index]
    return out


def fit(sample: DataFrame, rounds: int = 60) -> Field:
    """Fit the field on a bounded sample with text and label (0 or 1).

    Maximises the likelihood of the tags by gradient ascent.
    """
    rows = sample.select("text", "label").toArrow()
    label = rows.column("label").to_numpy()
    words = text.split(pa.concat_arrays(rows.column("text").chunks or [pa.array([], pa.string())]), text.PUNCTUATION, lower=True)
    field = Field(np.zeros(WEIGHTS, np.float32), -6.0, 0.0, 0.0)
    if not len(words):
        return field
    forms, doc = _forms(words), words.text_of_word()
    truth = _offending(words, forms, label) & (label[doc] == 1)
    # Texts are cut into runs of words; all with an offending word and as many again without are used.
    run, keep = np.arange(len(words)) // 16, np.zeros(len(words) // 16 + 1, bool)
    keep[run[truth]] = True
    rest = np.flatnonzero(~keep)
    keep[np.random.default_rng(5).permutation(rest)[:max(20_000, 3 * keep.sum())]] = True
    used = np.flatnonzero(keep[run])
    features, truth = _features(words, forms)[:, used], truth[used].astype(float)
    cut = np.ones(len(used) + 1, bool)
    cut[1:-1] = (run[used][1:] != run[used][:-1]) | (doc[used][1:] != doc[used][:-1])
    first = np.flatnonzero(cut)
    seen, index = np.unique(features, return_inverse=True)
    index = index.reshape(features.shape)
    weights, steps_so_far = np.zeros(len(seen)), np.full(len(seen), 1e-6)
    for turn in range(rounds):
        field.weights[seen] = weights
        wrong, after_clean, after_toxic = field.gradient(field.scores(features), first, truth)
        gradient = sum(np.bincount(i, wrong, len(seen)) for i in index) - 0.02 * weights
        steps_so_far += gradient**2
        weights += 0.7 * gradient / np.sqrt(steps_so_far)
        field.bias += 2 * wrong.mean()
        field.after_toxic += 0.5 * after_toxic / max(1.0, truth.sum())
        field.after_clean += 0.5 * after_clean / len(truth)
    field.weights[seen] = weights
    return field


def score(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id, score (0 to 1) and spans: start and length in UTF-8 bytes of each run of offending words.

    Other columns than doc_id and text are not read.  A text without words scores 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def tag(batches):
        for batch in text.slices(batches, "text"):
            words, toxic = model.value.tag(batch.column("text"))
            highest = np.zeros(batch.num_rows)
            full = words.counts > 0
            if full.any():
                highest[full] = np.maximum.reduceat(toxic, words.first[:-1][full])
            begins, ends = text.runs(toxic >= THRESHOLD, words.first)
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            of = np.searchsorted(words.first, begins, "right") - 1
            for row, a, b in zip(of.tolist(), words.start[begins].tolist(), words.end[ends - 1].tolist()):
                spans[row].append({"start": a - int(words.bounds[row]), "length": b - a})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(highest), pa.array(spans, span)],
                                             names=["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        tag, "doc_id long, score double, spans array<struct<start:long,length:long>>")


def remove_toxic(docs: DataFrame, field: Field, threshold: float = THRESHOLD) -> DataFrame:
    """Drop documents that score ``threshold`` or more; the others keep all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(field)

    def clean(batches):
        for batch in text.slices(batches, "text"):
            words, toxic = model.value.tag(batch.column("text"))
            hits = np.concatenate([[0], np.cumsum(toxic >= threshold)])[words.first]
            yield batch.filter(pa.array(np.diff(hits) == 0))

    return docs.mapInArrow(clean, docs.schema)


def fit_on_corpus(spark: SparkSession, corpus_dir: str) -> Field:
    """Fit the field on the labelled documents outside the held-out fold."""
    sample = corpus.training_sample(
        corpus.documents(spark, corpus_dir), read_table(spark, corpus_dir, corpus.LABELS), "toxic",
        ~corpus.held_out_rows("doc_id", FOLDS, HELD_OUT), SAMPLE_PER_CLASS)
    return fit(sample)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document: its toxicity, whether that is enough to reject it, and where the offending words are."""
    scored = score(corpus.documents(spark, corpus_dir), fit_on_corpus(spark, corpus_dir))
    return scored.select("doc_id", corpus.held_out_rows("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
