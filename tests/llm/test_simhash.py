import random
import re

import numpy as np
import pytest
import xxhash

from medlake.llm import simhash
from medlake.llm.graph import local_groups
from medlake.operators.groups import connected


def brute_groups(nodes, near):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            low = min(label[b] for b in nodes if a == b or near(a, b))
            changed |= low < label[a]
            label[a] = min(label[a], low)
    return label


def brute_print(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i:i + n] for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_a_direct_computation(table):
    rng = random.Random(5)
    base = [[rng.choice("ABcdefgh") * rng.randrange(1, 4) for _ in range(200)] for _ in range(3)]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  two"), (5, "É b c d e")]
    for i in range(30):
        words = list(rng.choice(base))
        words[rng.randrange(200)] = "new"
        docs.append((10 + i, " ".join(words)))
    got = {r.doc_id: r for r in simhash.near_duplicates(table(docs, "doc_id long, text string")).collect()}
    prints = {d: brute_print(t) for d, t in docs}
    assert {d: r.fingerprint % 2**64 for d, r in got.items()} == prints
    groups = brute_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {d: r.component_id for d, r in got.items()} == groups


@pytest.mark.parametrize("small", [48, 1])
def test_links_join_all_near_fingerprints(spark, monkeypatch, small):
    monkeypatch.setattr(simhash, "SMALL_GROUP", small)
    rng = random.Random(11)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints)[:40]:
        for _ in range(6):
            for _ in range(rng.randrange(1, 6)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    prints = dict(enumerate(prints))
    rows = spark.createDataFrame([(n, p - 2**64 if p >= 2**63 else p) for n, p in prints.items()],
                                 "node long, fingerprint long")
    groups = {r.node: r.group for r in connected(simhash.links(rows)).collect()}
    expected = brute_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {n: groups.get(n, n) for n in prints} == expected


def test_one_document_of_each_group_stays(table):
    docs = [(3, "a b c d e", 1), (2, "A b c d e", 2), (9, "something else to read", 3), (None, "a b c d e", 4)]
    got = simhash.remove_near_duplicates(table(docs, "doc_id long, text string, node int")).collect()
    assert sorted(r.node for r in got) == [2, 3]
    repeated = docs * 2 + [(None, "only without an id", 5), (None, "only without an id", 5), (9, "a text of its own", 6)]
    got = simhash.remove_near_duplicates(table(repeated, "doc_id long, text string, node int"))
    assert got.columns == ["doc_id", "text", "node"]
    assert sorted(r.node for r in got.collect()) == [2, 3, 5, 6]
    assert simhash.near_duplicates(table([], "doc_id long, text string")).collect() == []


def test_groups_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    links = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.group for r in connected(links).collect()}
    edges = [e for e in edges if None not in e]
    nodes = sorted({n for e in edges for n in e})
    linked = {(a, b) for a, b in edges} | {(b, a) for a, b in edges}
    assert got == brute_groups(nodes, lambda a, b: (a, b) in linked)
    index = {n: i for i, n in enumerate(nodes)}
    local = local_groups(len(nodes), *np.array([[index[a], index[b]] for a, b in edges]).T)
    assert {n: nodes[local[i]] for n, i in index.items()} == got
