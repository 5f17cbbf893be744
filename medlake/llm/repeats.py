"""Substring deduplication: drop passages that an earlier document has already.

A passage repeats when a run of ``window`` consecutive words occurs in two
documents.  Counting every run exactly would shuffle the corpus several times
over, so a count-min sketch picks the runs worth counting:

1. Each window is represented by its anchor, the smallest hash among the runs of
   half its length inside it.  Neighbouring windows mostly share an anchor, so
   there are about 13 times fewer anchors than windows.  Each task sketches its
   anchors and the partial sketches are added up.  Equal windows have equal
   anchors, so the sketch never underestimates how often a window occurs.
2. Windows whose estimate is two or more are grouped exactly.  None that repeats
   is lost, and the few others drop out in the grouping.

The sketch grows with the corpus up to ``MAX_SKETCH_BITS``.  Beyond that more
windows reach the exact grouping, and the result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus, text

WINDOW = 50
# The sketch has two rows of at most 2**28 counters.  After merging only one bit
# per counter is left (seen twice or not), so at most 64 MB are broadcast.
MAX_SKETCH_BITS = 28
# A null doc_id comes after all others.  Its row is told apart by the text's hash.
_NO_ID = 2**62

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_ROWS = (0xA24BAED4963EE407, 0x9FB21C651E98DF25)


def _run_min(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return values if size == n else np.minimum(values[:size - n], values[n - size:])


def _anchors(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    half = max(1, window // 2)
    return _run_min(text.run_hash(hashes, half, _BASES[0]), window - half + 1)[starts]


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The counter of each anchor in both rows of the sketch."""
    return np.stack([((anchors * np.uint64(k)) >> np.uint64(64 - bits)) + np.uint64(row << bits)
                     for row, k in enumerate(_ROWS)])


def _sketch(docs: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """Merged count-min sketch of all anchors, as one bit per counter: counted twice or more."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(np.clip(np.ceil(np.log2(size / 16 + 1)), 12, MAX_SKETCH_BITS))
    blocks = 1 << int(np.clip(bits - 18, 4, 10))
    block = (2 << bits) // blocks

    def count(batches):
        for batch in text.slices(batches, "text"):
            words = text.split(batch.column("text"))
            starts = text.run_starts(words, window)
            if not len(starts):
                continue
            anchors = _anchors(words.hashes(), starts, window)
            new = np.ones(len(starts), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)
            begins = np.zeros(len(words) + 1, bool)
            begins[words.first] = True
            new |= begins[starts]                   # runs of different texts count apart
            cells, times = np.unique(_cells(anchors[new], bits), return_counts=True)
            cells = np.repeat(cells, np.minimum(times, 2)).astype(np.int64)
            edges = np.searchsorted(cells, np.arange(blocks + 1) * block)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(range(blocks), pa.int32()),
                "cells": [(cells[a:b] % block).astype(np.uint32).tobytes() for a, b in zip(edges[:-1], edges[1:])]})

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
                total = counts.setdefault(number, np.zeros(block, np.uint8))
                cell, times = np.unique(np.frombuffer(cells, np.uint32), return_counts=True)
                total[cell] = np.minimum(total[cell] + times, 2)
        for number, total in counts.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()),
                                              "often": [np.packbits(total > 1, bitorder="little").tobytes()]})

    merged = (docs.select("text").mapInArrow(count, "block int, cells binary")
              .repartition(blocks // 4, "block").mapInArrow(merge, "block int, often binary"))
    often = np.zeros((blocks, block // 8), np.uint8)
    for row in merged.collect():
        often[row.block] = np.frombuffer(row.often, np.uint8)
    return bits, often.ravel()


def _repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Windows that also start in an earlier document: doc, key and the places (in words)."""
    bits, often = _sketch(docs, window)
    often = docs.sparkSession.sparkContext.broadcast(often)

    def candidates(batches):
        for batch in text.slices(batches, "text"):
            words = text.split(batch.column("text"))
            starts = text.run_starts(words, window)
            if not len(starts):
                continue
            hashes = words.hashes()
            cells = _cells(_anchors(hashes, starts, window), bits)
            seen = (often.value[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1
            starts = starts[seen.all(axis=0)]
            run = text.run_hash(hashes, window, _BASES[0])[starts]
            check = text.run_hash(hashes, window, _BASES[1])[starts] >> np.uint64(32)
            of = np.searchsorted(words.first, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)),
                 batch.column("doc").take(pa.array(of)), batch.column("key").take(pa.array(of)),
                 pa.array((starts - words.first[of]).astype(np.int32))],
                names=["run", "check", "doc", "key", "place"])

    windows = docs.select("doc", "key", "text").mapInArrow(
        candidates, "run long, check int, doc long, key int, place int")
    first = windows.groupBy("run", "check").agg(F.min("doc").alias("first"))
    return (windows.join(first, ["run", "check"]).where(F.col("first") < F.least("doc", F.lit(_NO_ID)))
            .groupBy("doc", "key").agg(F.collect_list("place").alias("places")))


def _marked(docs: DataFrame, window: int) -> DataFrame:
    """Each row of docs as a struct, with the places of its repeated windows."""
    no_id = F.lit(_NO_ID) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", no_id).alias("doc"),
                       F.hash("text").alias("key"), "text")
    places = _repeated_windows(rows.select("doc", "key", "text"), window)
    return rows.drop("text").join(places, ["doc", "key"], "left").select("row", "places", F.col("row.text").alias("text"))


def _kept(batch: pa.RecordBatch, window: int):
    """The words of a batch, and which of them no repeated window covers."""
    words = text.split(batch.column("text"))
    places = batch.column("places")
    if isinstance(places, pa.ChunkedArray):
        places = places.combine_chunks()
    number = np.diff(places.offsets.to_numpy()) * places.is_valid().to_numpy(zero_copy_only=False)
    at = places.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], number)
    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
    return words, np.cumsum(change)[:-1] == 0


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Report what is left of each document without passages that an earlier one has.

    docs: doc_id, text; other columns are not read.  Words are runs of characters
    other than ASCII white space.  A word goes if it lies in a run of ``window``
    words that also starts in a document with a smaller doc_id.  One row per row
    of docs: doc_id, n_words, n_removed, kept (the words left, joined by one
    space).  A null text has no words.  A null doc_id counts as the largest; rows
    with one doc_id never repeat each other.
    """
    def report(batches):
        for batch in text.slices(batches, "text"):
            words, keep = _kept(batch, window)
            total = np.concatenate([[0], np.cumsum(~keep)])[words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").field("doc_id"), pa.array(words.counts, pa.int64()),
                 pa.array(np.diff(total), pa.int64()), pa.array(text.joined(words, keep), pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return _marked(docs.select("doc_id", "text"), window).mapInArrow(
        report, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut passages that an earlier document has; see :func:`find_repeats`.

    All columns of docs are kept.  A text that loses words comes back as the words
    left, joined by one space, and its row goes if none is left.  Other rows are
    unchanged.
    """
    place = docs.columns.index("text")

    def clean(batches):
        for batch in text.slices(batches, "text"):
            words, keep = _kept(batch, window)
            left = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
            changed = left < words.counts
            row = pa.RecordBatch.from_struct_array(batch.column("row"))
            if changed.any():
                texts = [new if cut else old for new, old, cut in
                         zip(text.joined(words, keep), batch.column("text").to_pylist(), changed.tolist())]
                columns = row.columns
                columns[place] = pa.array(texts, row.schema.field(place).type)
                row = pa.RecordBatch.from_arrays(columns, schema=row.schema).filter(pa.array(~changed | (left > 0)))
            yield row

    return _marked(docs, window).mapInArrow(clean, docs.schema)


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document has in a long run, and a digest of the rest."""
    found = find_repeats(corpus.documents(spark, corpus_dir))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
