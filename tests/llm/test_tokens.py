import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from medlake.llm import packing, tokens

ODD = [None, "", "  ", "It's the dog's; they'll go!", "a<|endoftext|>b <|startoftext|>", "J̌ ǰ Å",
       "x1234,56 7a⃣", "  z　y", "\x00 a\x00b", "…! “q”. ½ İI", "é!̸",
       "''s'S 'T", "中文abcДа"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.tokenizer_path())


def test_ids_equal_the_tokenizer_on_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    rng = random.Random(1)
    pool = [c for t in ODD if t for c in t] + list("abcXYZ 019.,'-")
    texts = ODD + ["".join(rng.choice(pool) for _ in range(rng.randrange(40))) for _ in range(600)]
    encoder = tokens.WordEncoder(tokens.tokenizer_path())
    for part in (texts, *([t] for t in texts)):
        ids, first, _, _ = encoder.encode(pa.array(part, pa.string()))
        for t, a, b in zip(part, first, first[1:]):
            assert ids[a:b].tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids, repr(t)


def test_histogram_totals(table, tokenizer):
    docs = [(i, "word " * (i % 7), 0) for i in range(50)] + [(None, None, 0), (1, "été", 0)]
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t, _ in docs]
    histogram = tokens.length_histogram(tokens.token_counts(table(docs, "doc_id long, text string, n_tokens int")))
    for r in histogram.collect():
        at_least = [n for n in sizes if n >= r.n_tokens]
        assert (r.n_docs, r.docs_from, r.tokens_from) == (sizes.count(r.n_tokens), len(at_least), sum(at_least))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in sizes)
        assert r.share_shorter == pytest.approx(1 - len(at_least) / len(sizes))
    got = {r.context_limit: (r.tokens, r.cut_docs) for r in tokens.tokens_at_limits(histogram, [2, 3, 99]).collect()}
    assert got == {k: (sum(min(n, k) for n in sizes), sum(n > k for n in sizes)) for k in (2, 3, 99)}
    assert tokens.length_histogram(tokens.token_counts(table([], "doc_id long, text string"))).collect() == []


def test_hilbert_neighbours_touch():
    side = 8
    cells = np.array([(x, y, z) for x in range(side) for y in range(side) for z in range(side)])
    key = packing.hilbert_key(cells, 3)
    assert sorted(key) == list(range(side**3))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_hold_every_id_once(table, tokenizer):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choice(["one", "Two,", "drei", "x1"]) for _ in range(rng.randrange(90))), "k")
            for i in range(80)] + [(None, None, "k"), (3, "again", "k"), (3, "again", "k"), (90, "long " * 3000, "k")]
    pieces = packing.pack(table(docs, "doc_id long, text string, tokens string"), length=64).cache()
    rows = pieces.collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for number, parts in by_sequence.items():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total == 64 or number == len(by_sequence) - 1
    expected = {}
    for doc, t, _ in docs:
        expected.setdefault(doc, []).append(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
    for doc, texts in expected.items():
        own = sorted((r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in rows if r.doc_id == doc)
        if len(texts) == 1:
            assert sum((ids for _, ids in own), []) == texts[0]
        assert sorted(i for _, ids in own for i in ids) == sorted(i for t in texts for i in t)
    whole = packing.sequences(pieces).collect()
    assert sum(len(r.tokens) // 4 for r in whole) == sum(r.length for r in rows)
    assert packing.pack(table([], "doc_id long, text string")).collect() == []
