"""Document quality: a factorisation machine over words, structure and size.

A document's features are its distinct hashed words, and statistics of its whole
text (letter case, symbols, repetition, line and word lengths, size), each cut
into bins.  Every feature has a weight and a short vector.  Two features act on each
other by the product of their vectors.  The sum over all pairs equals half the
square of the summed vectors less the sum of their squares, so a document is
scored in time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus, text
from medlake.sources.lake import read_table

# The machine is fitted on at most this many documents of each label.
SAMPLE_PER_CLASS = 4000
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
WORD_BUCKETS, BINS, RANK = 1 << 16, 24, 6

_PUNCTUATION = text.PUNCTUATION & ~text.WHITE_SPACE


def _bytes(*ranges) -> np.ndarray:
    out = np.zeros(256, bool)
    for a, b in ranges:
        out[a:b] = True
    return out


_SHARES = (_bytes((0x41, 0x5B)), _bytes((0x61, 0x7B)), _bytes((0x30, 0x3A)), _PUNCTUATION,
           _bytes((0x23, 0x27), (0x2A, 0x2B), (0x7C, 0x7D)), _bytes((0x21, 0x22)), _bytes((0x0A, 0x0B)))


def _statistics(words: text.Words, distinct: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One row per text of numbers between 0 and 1."""
    size, count = np.maximum(np.diff(words.bounds), 1), np.maximum(words.counts, 1)
    total = lambda values, first: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])
    shares = [total(kind[words.data], words.bounds) / size for kind in _SHARES]
    again = np.zeros(len(words), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    marked = _PUNCTUATION[words.data[words.end - 1]] if len(words) else again
    return np.stack([*(np.sqrt(s) for s in shares), distinct / count, np.sqrt(total(again, words.first) / count),
                     total(marked, words.first) / count, np.minimum(total(words.end - words.start, words.first) / count / 16, 1),
                     np.minimum(np.log2(1 + words.counts) / 20, 1), np.minimum(np.log2(1 + size) / 24, 1)], axis=1)


N_STATISTICS = len(_SHARES) + 6
FEATURES = WORD_BUCKETS + N_STATISTICS * BINS


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of each text: indexes and values one after the other, and where each text's begin."""
    words = text.split(texts)
    n, hashes = len(words.first) - 1, words.hashes()
    pairs = np.unique(words.text_of_word() * WORD_BUCKETS + (hashes >> np.uint64(48)).astype(np.int64))
    doc, bucket = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    distinct = np.bincount(doc, minlength=n)
    bins = np.minimum(_statistics(words, distinct, hashes) * BINS, BINS - 1).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(distinct + N_STATISTICS)])
    index, value = np.empty(first[-1], np.int64), np.full(first[-1], 1 / np.sqrt(N_STATISTICS))
    place = np.arange(len(doc)) + N_STATISTICS * doc
    index[place], value[place] = bucket, 1 / np.sqrt(distinct[doc])
    rest = first[1:, None] - N_STATISTICS + np.arange(N_STATISTICS)
    index[rest] = WORD_BUCKETS + np.arange(N_STATISTICS) * BINS + bins
    return index, value, first


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, index, value, first):
        """The log-odds of each text, and its summed vector."""
        parts = self.vectors[index] * value[:, None]
        both = np.concatenate([parts, parts**2, (self.weights[index] * value)[:, None]], axis=1)
        total = np.add.reduceat(both, first[:-1], axis=0)
        summed = total[:, :RANK]
        return self.bias + total[:, -1] + 0.5 * (summed**2 - total[:, RANK:-1]).sum(axis=1), summed

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.margins(*features(texts))[0], -40, 40)))


def fit(sample: DataFrame, passes: int = 12, batch: int = 256) -> Machine:
    """Fit on a bounded sample with text and label (0 or 1), by stochastic gradient descent.

    Features are made on the executors; only they are brought together.  Without rows of both labels every score is one half.
    """
    def extract(batches):
        for rows in text.slices(batches, "text"):
            index, value, first = features(rows.column("text"))
            offsets = pa.array(first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.ListArray.from_arrays(offsets, pa.array(index, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(value, pa.float32()))], names=["label", "index", "value"])

    rows = sample.select("text", "label").mapInArrow(
        extract, "label int, index array<int>, value array<float>").toArrow()
    rng = np.random.default_rng(1)
    machine = Machine(0.0, np.zeros(FEATURES), rng.normal(scale=0.02, size=(FEATURES, RANK)))
    label = rows.column("label").to_numpy()
    if len(np.unique(label)) < 2:
        return Machine(0.0, machine.weights, machine.vectors * 0)
    index, value = (np.concatenate([c.flatten().to_numpy() for c in rows.column(k).chunks]) for k in ("index", "value"))
    size = np.concatenate([np.diff(c.offsets.to_numpy()) for c in rows.column("index").chunks])
    begin = np.cumsum(size) - size
    scale_w, scale_v = np.full(FEATURES, 1e-4), np.full((FEATURES, RANK), 1e-4)
    for _ in range(passes):
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            docs = order[at:at + batch]
            entries = text.ragged(begin[docs], size[docs])
            i, x = index[entries], value[entries].astype(float)
            first = np.concatenate([[0], np.cumsum(size[docs])])
            margin, summed = machine.margins(i, x, first)
            wrong = (label[docs] - 1 / (1 + np.exp(-np.clip(margin, -40, 40)))) / len(docs)
            wrong = np.repeat(wrong, size[docs])
            seen, where = np.unique(i, return_inverse=True)
            own = machine.vectors[i]
            push = (wrong * x)[:, None] * (np.repeat(summed, size[docs], axis=0) - own * x[:, None])
            gradient = np.bincount(where, wrong * x) - 1e-5 * machine.weights[seen]
            pushes = np.stack([np.bincount(where, p) for p in push.T], axis=1) - 1e-5 * machine.vectors[seen]
            scale_w[seen] += gradient**2
            scale_v[seen] += pushes**2
            machine.weights[seen] += 0.1 * gradient / np.sqrt(scale_w[seen])
            machine.vectors[seen] += 0.05 * pushes / np.sqrt(scale_v[seen])
            machine.bias += 0.1 * wrong[first[:-1]].sum()
    return machine


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each whole text; other columns are not read.

    A null text is scored as an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(machine)

    def predict(batches):
        for batch in text.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.value.probabilities(batch.column("text")))],
                names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, score double")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document: its quality score, learned from the labels outside the held-out fold."""
    docs = corpus.documents(spark, corpus_dir)
    machine = fit(corpus.training_sample(docs, read_table(spark, corpus_dir, corpus.LABELS), "quality",
                                         ~corpus.held_out_rows("doc_id", FOLDS, HELD_OUT), SAMPLE_PER_CLASS))
    return score(docs, machine).select(
        "doc_id", corpus.held_out_rows("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
