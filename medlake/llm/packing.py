"""Packing: lay documents end to end along a space-filling curve and cut sequences.

Every document gets a point from its words: each word's hash picks one of many
fixed random directions in few dimensions, and the directions are added up.  A
Hilbert curve through that space visits neighbouring points one after the other,
so documents with similar words end up in the same sequences.  Documents are
range-sorted by their place on the curve and cut every ``length`` tokens; only the
last sequence of all can be short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus, text
from medlake.llm.tokens import WordEncoder, tokenizer_path
from medlake.session import stored

LENGTH = 2048
END = 1
DIMENSIONS, BITS = 3, 16
DIRECTIONS = np.random.default_rng(3).normal(size=(4096, DIMENSIONS))


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of points with integer coordinates below 2**bits."""
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns and reflections of every level
        for i in range(len(x)):
            flip = (x[i] & level) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (level - 1))
            x[0] = np.where(flip, x[0] ^ (level - 1), x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
        level >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn, level = np.zeros(len(points), np.int64), 1 << (bits - 1)
    while level > 1:
        turn = np.where(x[-1] & level, turn ^ (level - 1), turn)
        level >>= 1
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for value in x:
            key = key << 1 | ((value ^ turn) >> bit & 1)
    return key


def _curve(words: text.Words, hashes: np.ndarray) -> np.ndarray:
    """Each text's place on the curve; texts without words come first."""
    direction = DIRECTIONS[(hashes >> np.uint64(52)).astype(np.int64)]
    total = np.concatenate([np.zeros((1, DIMENSIONS)), np.cumsum(direction, axis=0)])[words.first]
    point = np.diff(total, axis=0)
    point /= np.maximum(np.linalg.norm(point, axis=1, keepdims=True), 1e-9)
    key = hilbert_key(np.clip((point + 1) * 2**(BITS - 1), 0, 2**BITS - 1))
    return np.where(words.counts > 0, key, -1)


def pack(docs: DataFrame, length: int = LENGTH, tokenizer: str | None = None, end: int = END) -> DataFrame:
    """Cut all documents into sequences of at most ``length`` tokens.

    docs: doc_id, text; other columns are not read.  Every row is a document of
    its own, also where a doc_id is null or repeats: the ids of its text, then
    ``end``.  A null text counts as empty.  One row per piece: doc_id, start (ids
    of the document before the piece), length, tokens (its ids, little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset (tokens before it in the
    sequence).
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(WordEncoder(tokenizer or tokenizer_path()))
    dtype = encoder.value.dtype

    def encode(batches):
        for batch in text.slices(batches, "text"):
            ids, first, words, hashes = encoder.value.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], dtype(end))
            first = first + np.arange(len(first))
            offsets = pa.py_buffer((first * ids.itemsize).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(_curve(words, hashes)),
                 pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, pa.py_buffer(ids)])],
                names=["doc_id", "doc_tokens", "curve", "ids"])

    encoded = stored(docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, doc_tokens long, curve long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()), "tokens")

    def add_up(batches):
        total = 0
        for batch in batches:
            size = batch.column("doc_tokens").to_numpy()
            after = total + np.cumsum(size)
            if len(size):
                total = int(after[-1])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("part"), pa.array(after - size),
                                              pa.array(after)], names=["row", "part", "before", "after"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, because a second run of the range sort could draw other borders.
    order = stored(encoded.select("row", "curve", "doc_tokens").repartitionByRange(parts, "curve", "row")
                   .sortWithinPartitions("curve", "row").withColumn("part", F.spark_partition_id())
                   .mapInArrow(add_up, "row long, part int, before long, after long"), "order")
    totals = sorted(order.groupBy("part").agg(F.max("after")).collect())  # one row per partition
    begin = np.concatenate([[0], np.cumsum([n for _, n in totals])]).tolist()
    begins = spark.createDataFrame([(p, b) for (p, _), b in zip(totals, begin)], "part int, begin long")
    placed = encoded.join(order.join(F.broadcast(begins), "part")
                          .select("row", (F.col("begin") + F.col("before")).alias("place")), "row")

    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            place, size = batch.column("place").to_numpy(), batch.column("doc_tokens").to_numpy()
            number = (place + size - 1) // length - place // length + 1
            of = np.repeat(np.arange(len(place)), number)
            sequence = text.ragged(place // length, number)
            begin = np.maximum(sequence * length, place[of])
            stop = np.minimum((sequence + 1) * length, (place + size)[of])
            ids = batch.column("ids")
            first = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1]
            data = np.frombuffer(ids.buffers()[2], np.uint8)[first[0]:first[-1]].view(dtype).astype("<u4")
            # The pieces of a batch follow one another just as its documents do.
            offsets = np.concatenate([[0], np.cumsum(stop - begin)]) * 4
            pieces = pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                  pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of)), pa.array(begin - place[of]), pa.array(stop - begin),
                 pieces, pa.array(size[of]), pa.array(sequence), pa.array(begin - sequence * length)],
                names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

    return placed.select("doc_id", "doc_tokens", "place", "ids").mapInArrow(
        cut, "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame) -> DataFrame:
    """Put the pieces of each sequence together: sequence_id, tokens and the doc_ids in order."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "tokens", "doc_id")))
    return pieces.groupBy("sequence_id").agg(inside.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda all_, x: F.concat(all_, x["tokens"])).alias("tokens"),
        F.transform("pieces", lambda x: x["doc_id"]).alias("doc_ids"))


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every piece of every document, with its place in the packed sequences and a checksum of its ids."""
    return pack(corpus.documents(spark, corpus_dir)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
