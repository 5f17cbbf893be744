"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Linked fingerprints are found with pivot distance tables.  Each fingerprint gets
its Hamming distances to fixed reference fingerprints.  By the triangle
inequality two fingerprints can only be near when no two of these distances
differ by more than the limit, so most pairs fall without being compared.

To bring near fingerprints together, the 64 bits are cut into blocks.  With at
most ``bits`` differing bits, all but ``bits`` of the blocks are equal, so every
near pair shares some choice of that many blocks.  Only distinct fingerprints
take part, however many documents share one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus, text
from medlake.llm.graph import local_groups
from medlake.operators.groups import connected
from medlake.session import stored

SHINGLE = 4
BITS = 4
SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, np.uint64)
# Groups up to this size are compared by array operations over all groups at once.
SMALL_GROUP = 48


def _fingerprints(words: text.Words, shingle: int) -> np.ndarray:
    import xxhash

    data, start, end = text.spaced(words)
    number = np.where(words.counts >= shingle, words.counts - shingle + 1, np.minimum(words.counts, 1))
    first = np.concatenate([[0], np.cumsum(number)])
    a = text.ragged(words.first[:-1], number)
    b = np.minimum(a + shingle, np.repeat(words.first[1:], number)) - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(data[i:j], SEED) for i, j in
                          zip(start[a].tolist(), end[b].tolist())), np.uint64, len(a))
    out = np.zeros(len(number), np.uint64)
    full = np.flatnonzero(number)
    if len(full):
        set_bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones = np.add.reduceat(set_bits, first[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > number[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and the 64-bit ``fingerprint`` (as a signed long) of each text.

    Shingles are runs of ``shingle`` lower-cased words, repeats included; a
    shorter text is one shingle, and a null or empty one has fingerprint 0.
    """
    def compute(batches):
        for batch in text.slices(batches, "text"):
            words = text.split(batch.column("text"), lower=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_fingerprints(words, shingle).view(np.int64))],
                names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _near(left: np.ndarray, right: np.ndarray, table_left, table_right, bits: int) -> np.ndarray:
    """Which pairs are near: first by the largest difference of pivot distances, then by their bits."""
    near = np.ones(np.broadcast_shapes(left.shape, right.shape), bool)
    for a, b in zip(table_left, table_right):
        near &= np.abs(a - b) <= bits
    near[near] = np.bitwise_count(np.broadcast_to(left, near.shape)[near] ^ right[near]) <= bits
    return near


def _grow(prints: np.ndarray, table: np.ndarray, bits: int) -> np.ndarray:
    """Groups within one large set: follow links from a seed through those not yet reached."""
    label, left = np.full(len(prints), -1), np.arange(len(prints))
    while len(left):
        seed, left = left[0], left[1:]
        label[seed], reached = seed, [seed]
        while reached and len(left):
            x = reached.pop()
            near = _near(prints[x], prints[left], table[:, x], table[:, left], bits)
            label[left[near]] = seed
            reached.extend(left[near].tolist())
            left = left[~near]
    return label


def links(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``bits`` bits apart.

    prints: distinct ``fingerprint`` and a ``node`` id (long).  Within one set of
    candidates each fingerprint is linked to one of its group, not to all of them;
    the groups that the links form are exact.
    """
    count, blocks = max(1, prints.count()), bits + 1
    while blocks < 2 * bits + 4 and count >> (64 * (blocks - bits) // blocks) > 4:
        blocks += 1
    blocks = max(blocks, bits + 2)
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [int(sum(((1 << int(edges[i + 1] - edges[i])) - 1) << int(edges[i]) for i in chosen))
             for chosen in combinations(range(blocks), blocks - bits)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                               for i, m in enumerate(signed)]))

    def compare(batches):
        for batch in text.whole_groups(batches, "key"):
            key = batch.column("key").to_numpy()
            _, first, size = np.unique(key, return_index=True, return_counts=True)
            several = np.repeat(size > 1, size)
            if not several.any():
                continue
            node = batch.column("node").to_numpy()[several]
            found = batch.column("fingerprint").to_numpy().view(np.uint64)[several]
            size = size[size > 1]
            first = np.cumsum(size) - size
            table = np.bitwise_count(found ^ PIVOTS[:, None]).astype(np.int8)
            a, b = [], []
            last = np.repeat(np.where(size <= SMALL_GROUP, first + size, 0), size)
            for step in range(1, SMALL_GROUP):
                i = np.flatnonzero(np.arange(len(node)) + step < last)
                if not len(i):
                    break
                i = i[_near(found[i], found[i + step], table[:, i], table[:, i + step], bits)]
                a.append(node[i])
                b.append(node[i + step])
            for at, n in zip(first[size > SMALL_GROUP].tolist(), size[size > SMALL_GROUP].tolist()):
                label = _grow(found[at:at + n], table[:, at:at + n], bits)
                a.append(node[at:at + n][label != np.arange(n)])
                b.append(node[at:at + n][label[label != np.arange(n)]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)],
                                             names=["a", "b"])

    parts = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), count * len(masks) // 2_000_000)
    return (prints.select(keys.alias("key"), "fingerprint", "node").repartition(parts, "key")
            .sortWithinPartitions("key").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    docs: doc_id, text; other columns are not read.  One row per row of docs:
    doc_id, fingerprint (signed long), component_id (smallest doc_id of the
    group).  A row with a null doc_id gets the group of its fingerprint, and null
    where only such rows have that fingerprint.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "prints")
    groups = connected(links(prints.where("node is not null"), bits))
    place = (prints.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("group", "node").alias("component_id")))
    return marked.join(place, "fingerprint").select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """Keep one row of each group, with all its columns: the one with the smallest doc_id.

    A null doc_id counts as the largest.  Of rows with one doc_id any one may stay.
    """
    # Row numbers are stored with the rows, so that every later read finds the same ones.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle, bits)
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    kept = (found.select(F.col("doc_id").alias("row"), "component_id")
            .join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
            .groupBy("component_id").agg(F.min(order)["row"].alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest doc_id of its group of near-duplicates."""
    found = near_duplicates(corpus.documents(spark, corpus_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
