from itertools import permutations

import pytest
from pyspark.sql import functions as F

from medlake.llm.filter_audit import audit, document_filters

DOCS, LABELS = "doc_id long, text string, source string, n long", "doc_id long, quality int, toxic int"


def _expected(docs, labels, fails):
    """Every order applied to the documents of every source, one filter after the other."""
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    out = []
    for part in {d[2] or "" for d in docs}:
        rows = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        removals = dict.fromkeys(fails, 0)
        lines = []
        for order in permutations(fails):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [i for i in left if i in fails[name]]
                left = [i for i in left if i not in fails[name]]
                removals[name] += len(gone)
                mine = [i for i in rows if i in fails[name]]
                lines.append([part, "".join(order), step, len(left), len(gone), len(mine) - len(gone),
                              sum(all(i not in ids for other, ids in fails.items() if other != name) for i in mine),
                              sum(docs[i][0] in good for i in gone), sum(docs[i][0] in toxic for i in gone)])
        out += [(*line, removals[line[1][line[2] - 1]]) for line in lines]
    return sorted(out)


def test_every_order_equals_applying_it(table):
    words = " ".join(f"word{i}" for i in range(60))
    texts = [words, "short", words + " $", "A B C", words, None, "", words.upper(), "a " * 80, "a | " * 80, "short", words]
    docs = [(i, t, ["web", None, ""][i % 3], 0) for i, t in enumerate(texts)] + [(None, words, "web", 0), (3, "A B C", "x", 0)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(10)] + [(1, 1, None), (4, None, 0), (None, 1, 1)]

    def failing(test):
        return {i for i, d in enumerate(docs) if test(d[1] or "")}

    fails = {"A": failing(lambda t: len(t.split()) < 50),
             "B": failing(lambda t: 100 * len(set(t.split())) < 65 * len(t.split())),
             "C": failing(lambda t: 100 * sum("A" <= c <= "Z" for c in t) > 5 * len(t)),
             "D": failing(lambda t: any(c in "#$%&*|" for c in t)),
             "E": {i for i, d in enumerate(docs) if d[0] is not None
                   and any(o[0] is not None and o[0] < d[0] and (o[1] or "") == (d[1] or "") for o in docs)}}
    got = audit(table(docs, DOCS), table(labels, LABELS), document_filters(F.coalesce("text", F.lit(""))), copies="E")
    assert sorted(map(tuple, got.collect())) == _expected(docs, labels, fails)


@pytest.mark.parametrize("rows, expected", [([], []), ([(1, "fine", "web", 0)], [("web", "A", 1, 1, 0, 0, 0, 0, 0, 0)])])
def test_nothing_fails(table, rows, expected):
    got = audit(table(rows, DOCS), table([], LABELS), {"A": F.lit(None).cast("boolean")})
    assert list(map(tuple, got.collect())) == expected
