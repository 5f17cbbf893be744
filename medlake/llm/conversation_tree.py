"""The tree of conversation beginnings, built from its deepest turns upwards.

Conversations that begin with the same turns share the nodes of those turns.  The
tree tells how much text is stored or computed once when beginnings are shared.

It is found by peeling.  At the greatest depth every conversation that has just
ended is a node.  The last turn is stripped from all of them, and those that are
now equal are grouped, together with the conversations that end here.  Each
grouping finds the nodes of one depth and adds up what lies below them.

Long conversations would take one such round per turn.  So beyond the depth at
which every shared beginning has a bounded number of turns below it, all rounds of
a group run inside one task.  Above that depth each round is a grouping by Spark,
which adds up within its tasks first, so a beginning that very many conversations
share is no problem.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.text import whole_groups
from medlake.operators.joins import looked_up
from medlake.session import stored

# A task peels groups of at most this many turns (of different conversations).
TASK_TURNS = 200_000

_KEY = ["a", "b"]
_PATH = "array<struct<a: bigint, b: bigint, size: bigint>>"
_SUMS = ["n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"]
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _flat(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Where each list of structs begins, and the structs' fields one after the other."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets, values = column.offsets.to_numpy(), column.flatten()
    return offsets - offsets[0], {f.name: values.field(f.name).to_numpy(zero_copy_only=False) for f in values.type}


def _paths(batches):
    """Replace each turn's hashes by those of the conversation up to that turn."""
    for batch in batches:
        first, turn = _flat(batch.column("turns"))
        length = np.diff(first)
        place = np.arange(first[-1]) - np.repeat(first[:-1], length)
        fields = []
        for name, base in zip(_KEY, _BASES):
            power = np.multiply.accumulate(np.full(length.max(initial=0) + 1, base, np.uint64))
            total = np.zeros(first[-1] + 1, np.uint64)
            np.cumsum(turn[name].view(np.uint64) * power[place], out=total[1:])
            fields.append((total[1:] - np.repeat(total[first[:-1]], length)).view(np.int64))
        values = pa.StructArray.from_arrays([*map(pa.array, fields), pa.array(turn["size"])], names=[*_KEY, "size"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)],
            names=["conv_id", "path"])


def _digests(batches):
    """The SHA-256 of each node's conversation ids, which arrive in order and are never held together."""
    key, digest = None, None

    def done():
        return pa.RecordBatch.from_pydict({"a": [key[0]], "b": [key[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch.column(name).to_numpy() for name in _KEY)
        ids = batch.column("conv_id").to_pylist()
        cuts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(ids)]
        out = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            text = ",".join(map(str, ids[start:end])).encode()
            if key == (a[start], b[start]):
                digest.update(b"," + text)
            else:
                if key is not None:
                    out.append((*key, digest.hexdigest()))
                key, digest = (a[start], b[start]), hashlib.sha256(text)
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), names=[*_KEY, "ends_sha256"])
    if key is not None:
        yield done()


def _peeled(batch: pa.RecordBatch, top: int) -> pa.RecordBatch:
    """All nodes below depth ``top`` of whole groups, and what each group adds to its node at that depth."""
    first, turn = _flat(batch.column("path"))
    order = np.lexsort((turn["b"], turn["a"]))
    a, b = turn["a"][order], turn["b"][order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(new) - 1
    one = order[new]                                   # a turn of each node
    row = np.searchsorted(first, one, "right") - 1
    depth = top + one - first[row]
    above = np.where(depth > top, node[one - 1], -1)
    size = turn["size"][one]
    convs, leaves, children, saved = np.zeros((4, len(one)), np.int64)
    smallest = np.full(len(one), np.iinfo(np.int64).max)
    last = node[first[1:] - 1]
    np.add.at(convs, last, batch.column("n_convs").to_numpy())
    np.minimum.at(smallest, last, batch.column("conv_id").to_numpy())
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(top, depth.max() + 2))
    for level in range(len(bounds) - 2, 0, -1):
        here = by_depth[bounds[level]:bounds[level + 1]]
        leaves[here] += children[here] == 0
        saved[here] += (convs[here] - 1) * size[here]
        for total in (convs, leaves, saved):
            np.add.at(total, above[here], total[here])
        np.add.at(children, above[here], 1)
        np.minimum.at(smallest, above[here], smallest[here])
    inner = depth > top
    up = np.where(inner, one - 1, 0)
    known = depth > top + 1                            # other parents may have members outside the group
    return pa.RecordBatch.from_arrays(
        [pa.array(depth), *(pa.array(turn[name][one]) for name in _KEY), *(pa.array(turn[name][up]) for name in _KEY),
         *map(pa.array, (convs, smallest, children, leaves, saved)), pa.array(smallest[above], mask=~known),
         batch.column("start").take(pa.array(row, mask=inner))],
        names=["depth", *_KEY, "up_a", "up_b", *_SUMS, "parent_conv_id", "path"])


def _local_depth(ends: DataFrame, task_turns: int) -> int:
    """The least depth at which no node has more than ``task_turns`` turns below it."""
    depth = 1
    while True:
        below = F.size("path") - depth
        most = (ends.where(below > 0).groupBy(F.col("path")[depth - 1]["a"]).agg(F.sum(below).alias("turns"))
                .agg(F.max("turns")).first()[0])
        if (most or 0) <= task_turns:
            return depth
        depth += 1


def conversation_tree(turns: DataFrame, ids: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations, with what it shares.

    turns: conv_id (an integer), turn, role, text; other columns are not read.  The
    rows of a conversation are its turns in the order of ``turn``, null first; ties
    are put in an order that depends on role and text alone.  A null role or text
    counts as empty.  Rows without a conv_id are left out.  ``ids`` may name
    conversations (conv_id) that have no turns.

    Returns one row per distinct sequence of first turns, the empty one included:
    conv_id, the smallest of the conversations that begin so; depth, its number of
    turns; parent_conv_id, the conv_id of the node one turn shorter; n_convs;
    n_children; n_leaves, the nodes without children from here on; saved_tokens, the
    characters of repeated turns from here on; ends_sha256, the SHA-256 of the
    ascending, comma-joined ids of the conversations that end here.  Without any
    conversation there is no row.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct("turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                    F.length("text").cast("long").alias("size"))
    listed = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if ids is not None:
        silent = ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(
            said, "conv_id", "left_anti")
        listed = listed.unionByName(silent, allowMissingColumns=True)
    paths = listed.select("conv_id", F.coalesce(F.transform("turns", lambda t: t.dropFields("turn")),
                                                F.array().cast(_PATH)).alias("turns"))
    end = F.try_element_at("path", F.lit(-1))
    paths = stored(paths.mapInArrow(_paths, f"conv_id long, path {_PATH}").select(
        "conv_id", "path", *[F.coalesce(end[k], F.lit(0)).alias(k) for k in _KEY]), "paths")
    digests = (paths.select("conv_id", *_KEY).repartition(*_KEY).sortWithinPartitions(*_KEY, "conv_id")
               .mapInArrow(_digests, "a long, b long, ends_sha256 string"))
    ends = stored(paths.groupBy(*_KEY).agg(F.any_value("path").alias("path"), F.count("*").alias("n_convs"),
                                           F.min("conv_id").alias("conv_id")), "ends")

    top = _local_depth(ends, task_turns)
    deep = (ends.where(F.size("path") > top)
            .select(F.col("path")[top - 1]["a"].alias("group"), F.slice("path", top, F.size("path")).alias("path"),
                    F.slice("path", 1, top).alias("start"), "n_convs", "conv_id")
            .repartition("group").sortWithinPartitions("group"))
    below = stored(deep.mapInArrow(
        lambda batches: (_peeled(batch, top) for batch in whole_groups(batches, "group")),
        f"depth long, a long, b long, up_a long, up_b long, {', '.join(f'{c} long' for c in _SUMS)}, "
        f"parent_conv_id long, path {_PATH}"), "nodes")

    levels = []
    peeled = below.where("path is not null").select("path", *_SUMS)
    for depth in range(top, -1, -1):
        ended = ends.where(F.size("path") == depth).select(
            "path", "n_convs", "conv_id", *[F.lit(0).cast("long").alias(c) for c in _SUMS[2:]])
        here = peeled.union(ended).withColumns({k: F.coalesce(F.try_element_at("path", F.lit(-1))[k], F.lit(0))
                                                for k in _KEY})
        sums = here.groupBy(*_KEY).agg(
            F.any_value("path").alias("path"), F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in _SUMS if c != "conv_id"])
        size = F.coalesce(F.try_element_at("path", F.lit(-1))["size"], F.lit(0))
        level = stored(sums.withColumns({
            "depth": F.lit(depth).cast("long"),
            "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * size,
            **{f"up_{k}": F.coalesce(F.try_element_at("path", F.lit(-2))[k], F.lit(0)) for k in _KEY}}), "nodes")
        levels.append(level)
        peeled = level.select(F.slice("path", 1, depth - 1).alias("path"), "n_convs", "conv_id",
                              F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens") if depth else None
    above = reduce(DataFrame.union, levels)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", *_KEY]
    under = above.where("depth > 0").unionByName(below.where(F.col("depth") == top + 1), allowMissingColumns=True)
    parents = above.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    placed = looked_up(under.drop("path"), ["up_a", "up_b"], parents).withColumn("parent_conv_id", F.col("parent"))
    nodes = (placed.select(columns).union(below.where(F.col("depth") > top + 1).select(columns))
             .union(levels[-1].withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns)))
    return nodes.join(digests, _KEY, "left").select(
        *columns[:-2], F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
