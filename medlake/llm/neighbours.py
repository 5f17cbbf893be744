"""Embedding near-duplicates: all pairs of vectors above a cosine, by cover trees.

On unit vectors a cosine limit is a distance limit.  Vectors are assigned to the
top nodes of a cover tree, and every node keeps its covering radius, the distance
to its farthest vector.  Two nodes further apart than both radii plus the limit
hold no pair.  Pairs of nodes that remain are compared in blocks of bounded size:
each task builds the lower levels of both blocks, with radii that halve from level
to level, and descends both trees together under the same bound.  Vectors that no
node covers together with others are compared by plain matrix products.

The result is exact whatever the vectors are.  How much is pruned depends on how
clustered they are: far-apart clusters never meet.  Vectors spread evenly over many
dimensions must nearly all be compared, which takes time in the square of their
number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus
from medlake.llm.graph import local_groups
from medlake.llm.text import whole_groups
from medlake.operators.groups import connected
from medlake.session import stored
from medlake.sources.lake import read_table

COSINE = 0.9
# The top nodes are chosen among at most this many vectors; all vectors are then
# assigned to them, so the choice affects speed only.
TOP_SAMPLE, TOP_NODES = 4096, 1024
# A block holds at most this many vectors, and fewer where they are long.
BLOCK, BLOCK_VALUES = 8192, 1 << 22
# A node has at most this many children that cover several vectors.
CHILDREN = 64
_SLICE = 1024
_SLACK = 1e-6  # above the rounding error of a distance, so no bound prunes a pair at the limit


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length one, filled up with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _distance(cosine):
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class _Tree:
    """The lower levels of a cover tree over the rows of a matrix of unit vectors.

    ``groups`` are the rows that a centre covers within the radius, ``single`` the rows
    left over: those that no other row is near to, or that came after the last centre.
    """

    def __init__(self, vectors: np.ndarray, members: np.ndarray, radius: float = 1.0):
        centres, radii, self.groups, single = [], [], [], []
        left = members
        while len(left) and len(self.groups) < CHILDREN and len(single) < CHILDREN:
            away = _distance(vectors[left] @ vectors[left[0]])
            away[0] = 0
            own = away <= radius
            if own.sum() > 1:
                centres.append(left[0])
                radii.append(away[own].max() + _SLACK)
                self.groups.append(left[own])
            else:
                single.append(left[:1])
            left = left[~own]
        self.single = np.concatenate([*single, left]) if single else left
        self.centres, self.radii = np.array(centres, np.int64), np.array(radii)
        self.next_radius = radius / 2
        self.children: dict[int, _Tree] = {}

    def child(self, vectors: np.ndarray, i: int) -> "_Tree":
        if i not in self.children:
            self.children[i] = _Tree(vectors, self.groups[i], self.next_radius)
        return self.children[i]


def _matches(x: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float, found: list) -> None:
    """Collect the index pairs of two sets of rows at or above ``cosine``."""
    rough = x.astype(np.float32) if len(x) < 2 * min(len(a), len(b)) else None
    for start in range(0, len(a), _SLICE):
        rows = a[start:start + _SLICE]
        # Single precision is off by less than 1e-4; what it finds is computed again.
        cosines = rough[rows] @ rough[b].T if rough is not None else x[rows] @ x[b].T
        p, q = np.nonzero(cosines >= cosine - 1e-4)
        p, q = rows[p], b[q]
        near = np.einsum("ij,ij->i", x[p], x[q]) >= cosine
        found.append((p[near], q[near]))


def _pairs(x: np.ndarray, left: _Tree, right: _Tree, cosine: float, found: list) -> None:
    """Descend two trees together and collect the index pairs at or above ``cosine``."""
    limit = _distance(cosine) + _SLACK
    _matches(x, left.single, right.single, cosine, found)
    for centre, radius, group in zip(left.centres, left.radii, left.groups):
        near = _distance(x[right.single] @ x[centre]) <= limit + radius
        _matches(x, group, right.single[near], cosine, found)
    for centre, radius, group in zip(right.centres, right.radii, right.groups):
        near = _distance(x[left.single] @ x[centre]) <= limit + radius
        _matches(x, left.single[near], group, cosine, found)
    apart = _distance(x[left.centres] @ x[right.centres].T)
    for i, j in zip(*(k.tolist() for k in np.nonzero(apart <= limit + left.radii[:, None] + right.radii))):
        a, b = left.groups[i], right.groups[j]
        if min(len(a), len(b)) > CHILDREN and left.next_radius > 0.1:
            _pairs(x, left.child(x, i), right.child(x, j), cosine, found)
        else:
            _matches(x, a, b, cosine, found)


def _top_nodes(nodes: DataFrame, width: int, cosine: float, block: int) -> tuple[DataFrame, list[tuple]]:
    """Each vector with its top node (``cell``), and the pairs of nodes that may hold a pair of vectors.

    A pair is (cell, parts, other cell, its parts): a node is dealt into as many parts as
    it has blocks.
    """
    count = nodes.count()
    sample = nodes.select("embedding").limit(TOP_SAMPLE).toArrow()
    points = _unit(sample.column("embedding"), width)
    centres, nearest = [0], _distance(points @ points[0])
    while len(centres) < min(TOP_NODES, -(-count // block), len(points)) and nearest.max() > _distance(cosine):
        centres.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distance(points @ points[centres[-1]]))
    centres = points[centres]

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                cosines = _unit(batch.column("embedding"), width) @ centres.T
                cell = cosines.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell, pa.int32()), pa.array(_distance(cosines.max(axis=1)))],
                    names=[*batch.schema.names, "cell", "far"])

    placed = stored(nodes.mapInArrow(assign, "node long, copies long, embedding array<double>, cell int, far double"),
                    "vectors")
    cells = sorted(placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect())
    apart, limit = _distance(centres @ centres.T), _distance(cosine) + 2 * _SLACK
    return placed, [(a.cell, -(-a.n // block), b.cell, -(-b.n // block)) for a in cells for b in cells
                    if a.cell <= b.cell and apart[a.cell, b.cell] <= limit + a.radius + b.radius]


def _compare(nodes: DataFrame, width: int, cosine: float) -> DataFrame:
    """Per vector and comparison: the number of vectors linked, and one node of its group."""
    vectors, meet = _top_nodes(nodes, width, cosine, max(1, min(BLOCK, BLOCK_VALUES // width)))

    def compare(batches):
        for batch in whole_groups(batches, "pair"):
            pair = batch.column("pair").to_numpy()
            for part in np.split(np.arange(len(pair)), np.flatnonzero(np.diff(pair)) + 1):
                yield one(batch.slice(int(part[0]), len(part)))

    def one(batch):
        node, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
        size = np.diff(batch.column("embedding").offsets.to_numpy())
        second = batch.column("second").to_numpy(zero_copy_only=False)
        x = _unit(batch.column("embedding"), width)
        left, right = np.flatnonzero(~second), np.flatnonzero(second)
        within = batch.column("within")[0].as_py()
        tree, found = _Tree(x, left), []
        _pairs(x, tree, tree if within else _Tree(x, right), cosine, found)
        a, b = (np.concatenate([p[k] for p in found] or [np.zeros(0, int)]) for k in (0, 1))
        good = (a != b) & (size[a] == size[b])
        a, b = a[good], b[good]
        total = np.bincount(a, copies[b], len(node))
        if not within:  # within one block each pair is found from both ends
            total += np.bincount(b, copies[a], len(node))
        group = local_groups(len(node), a, b)
        linked = np.flatnonzero(total)
        return pa.RecordBatch.from_arrays(
            [pa.array(node[linked]), pa.array(total[linked].astype(np.int64)), pa.array(node[group[linked]])],
            names=["node", "links", "to"])

    # At most TOP_NODES squared pairs of nodes; their blocks are paired by Spark.
    pairs = nodes.sparkSession.createDataFrame(meet, "cell int, parts int, other int, other_parts int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    one_side = vectors.join(F.broadcast(pairs), "cell").select(
        "node", "copies", "embedding", "cell", "other", part.alias("i"),
        F.explode(F.sequence(F.when(F.col("cell") == F.col("other"), part).otherwise(0), F.col("other_parts") - 1)).alias("j"),
        F.lit(False).alias("second"))
    mirrored = pairs.select(F.col("other").alias("cell"), F.col("other_parts").alias("parts"), F.col("cell").alias("first"),
                            F.col("parts").alias("first_parts"))
    last = F.when(F.col("cell") == F.col("first"), part).otherwise(F.col("first_parts")) - 1
    other_side = vectors.join(F.broadcast(mirrored), "cell").where(last >= 0).select(
        "node", "copies", "embedding", F.col("first").alias("cell"), F.col("cell").alias("other"),
        F.explode(F.sequence(F.lit(0), last)).alias("i"), part.alias("j"), F.lit(True).alias("second"))
    blocks = [a * b if c != d else a * (a + 1) // 2 for c, a, d, b in meet]
    return (one_side.union(other_side)
            .select("node", "copies", "embedding", "second", F.xxhash64("cell", "i", "other", "j").alias("pair"),
                    ((F.col("cell") == F.col("other")) & (F.col("i") == F.col("j"))).alias("within"))
            .repartition(min(sum(blocks), 20_000), "pair").sortWithinPartitions("pair")
            .mapInArrow(compare, "node long, links long, to long"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, and group what is linked.

    vectors: vec_id, embedding; other columns are not read.  One row per row:
    vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable by links, itself included) and kept (is it that one).  Vectors that
    are null, empty or zero or hold a null or non-finite component link with
    nothing, nor do vectors of different lengths.  Rows with a null vec_id are
    returned with nulls and link with nothing.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("embedding"))).drop("embedding")
    nodes = stored(rows.where("vector is not null").groupBy(F.col("vector").alias("embedding"))
                   .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                   .select("node", "copies", "embedding"), "nodes")
    width = nodes.agg(F.max(F.size("embedding"))).first()[0]
    single = rows.select("vec_id", F.when(F.col("vec_id").isNotNull(), 0).cast("long").alias("n_links"),
                         F.col("vec_id").alias("component_id"), (F.col("vec_id") == F.col("vec_id")).alias("kept"))
    if width is None:
        return single
    links = stored(_compare(nodes, width, cosine), "links")
    groups = connected(links.select(F.col("node").alias("a"), F.col("to").alias("b")))
    found = (nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left")
             .select(F.col("embedding").alias("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("group", "node").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, "vector", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per vector: how many others are nearly parallel to it, and the group they form."""
    return near_vectors(read_table(spark, corpus_dir, corpus.EMBEDDINGS))
