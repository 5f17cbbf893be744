import hashlib
import random
from collections import defaultdict

from medlake.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def _expected(talks):
    """Every beginning of every conversation, counted one by one."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in talks.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(m[:-1] == n for m in below if m) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_counting_every_beginning(spark, table):
    draw = random.Random(5)
    talks = {}
    for conv in range(120):  # invented turns, few enough that beginnings are shared
        talks[conv] = [(draw.choice(["user", ""]), draw.choice(["", "é", "yes 𝄞"])) for _ in range(draw.randint(0, 5))]
    talks |= {1000 + i: [("user", "same")] * 6 + [("", str(i % 2))] for i in range(4)}
    rows = [(conv, None if i == 0 else i, role or None, text or None, "clash")
            for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    ids = table([(conv,) for conv in talks] * 2 + [(None,)], "conv_id long")
    for task_turns in (2, 10_000):  # from one grouping per depth to all depths inside tasks
        got = conversation_tree(table([*rows, (None, 1, "user", "lost", "")], SCHEMA), ids, task_turns)
        assert sorted(map(tuple, got.collect()), key=str) == _expected(talks)


def test_repeated_rows_are_turns_and_order_of_ties_is_fixed(table):
    rows = [(1, 1, "user", "b", ""), (1, 1, "user", "a", ""), (2, 1, "user", "a", ""), (2, 1, "user", "b", ""),
            (3, 1, "user", "a", ""), (3, 1, "user", "a", "")]
    got = {(r.depth, r.conv_id): r.n_convs for r in conversation_tree(table(rows, SCHEMA)).collect()}
    assert got[0, 1] == 3 and got[2, 1] == 2 and got[2, 3] == 1


def test_no_conversations(table):
    assert conversation_tree(table([], SCHEMA)).isEmpty()
