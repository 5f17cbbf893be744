import hashlib
import random
import re

import pytest

from medlake.llm import decontamination


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute(text, items, n):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        size = min(n, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else ()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("limit", [1_000_000, 40])
def test_hits_equal_a_direct_search(spark, table, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "B", "c", "É"]) + rng.choice(["", "!", "\n"]) for _ in range(n))
    items = [(i, text(rng.randrange(3, 16))) for i in range(12)] + [(90, None), (91, ""), (92, "?!")]
    docs = [(i, text(rng.randrange(60)), "x") for i in range(60)] + [(60, None, "x"), (61, "", "x"), (1, "a b", "x")]
    docs.append((62, text(30) + " " + items[3][1] + " " + text(5000), "x"))
    got = decontamination.find_items(table(docs, "doc_id long, text string, spans string"),
                                     table(items * 2, "item_id long, text string"), window=6)
    got = sorted((r.doc_id, r.n_words, sum(s.length for s in r.spans), list(r["items"])) for r in got.collect())
    assert got == sorted((d, *brute(t, items, 6)) for d, t, _ in docs)


def test_items_are_cut_out_and_mostly_copied_documents_go(table):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, "Clean text, kept: as is.\n", 5), (2, item.upper(), 5), (3, None, None),
            (4, f"w {'x ' * 20}[{item}] and more", 5)]
    got = decontamination.remove_items(table(docs, "doc_id long, text string, n_chars int"),
                                       table([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {
        1: docs[0][1], 3: None, 4: f"w {'x ' * 20}[] and more"}


def test_parts_of_the_items_cut_like_all_of_them_at_once(table, monkeypatch):
    shared = " ".join(f"p{i}" for i in range(12))
    tails = [" ".join(f"{side}{i}" for i in range(8)) for side in "ab"]
    items = [(i, f"{shared} {tail}") for i, tail in enumerate(tails)] + [(2, " ".join(f"c{i}" for i in range(20)))]
    clean = lambda n: " ".join(f"w{i}" for i in range(n))
    docs = [(i, f"{clean(40)} [{item}] end", "x") for i, item in items]
    # 30 % of the words lie in each of two items: only together are they too many.
    docs += [(3, f"{items[0][1]} {clean(26)} {items[2][1]}", "x"), (4, None, "x"), (5, clean(30), "x")]

    def left(limit):
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        got = decontamination.remove_items(table(docs, "doc_id long, text string, hits string"),
                                           table(items, "item_id long, text string"))
        assert got.columns == ["doc_id", "text", "hits"]
        return {r.doc_id: r.text for r in got.collect()}

    whole = {**{i: f"{clean(40)} [] end" for i in range(3)}, 4: None, 5: clean(30)}
    assert left(1_000_000) == whole
    assert left(20) == whole


def test_no_items_and_no_documents(table):
    docs = table([], "doc_id long, text string")
    items = table([], "item_id long, text string")
    assert decontamination.find_items(docs, items).collect() == []
    assert decontamination.remove_items(docs, items).collect() == []


def test_report_digest(spark, odd):
    rows = decontamination.contamination_report(spark, odd).collect()
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
    assert all((r.n_items == 0) == (r.items_sha256 == hashlib.sha256(b"").hexdigest()) for r in rows)
