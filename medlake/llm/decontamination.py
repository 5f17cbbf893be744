"""Benchmark decontamination: find and remove test items that documents repeat.

The words of the test items form a generalised suffix automaton: one state per
set of substrings that occur at the same places.  A document's words are
streamed through it, which gives at every word the longest run ending there
that also occurs in some item.  Runs of at least ``window`` words are hits; an
item of fewer words is a hit as a whole.  Documents are only read: nothing is
shuffled or joined.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.llm import corpus, text
from medlake.session import stored
from medlake.sources.lake import read_table

WINDOW = 10
# One automaton holds items of at most this many words (or one longer item).
# Larger test sets go through several automata, one pass over the documents each.
AUTOMATON_WORDS = 1_000_000


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.window = window
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.word_ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words]) for item, words in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self._mark(coded)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """Give the runs that now also end elsewhere a state of their own."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, code: int) -> int:
        target = self.next[last].get(code)
        if target is not None:  # an earlier item has this run already
            return target if self.length[target] == self.length[last] + 1 else self._split(last, code, target)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][code]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, code, target)
        return new

    def _mark(self, coded) -> None:
        """Note at each state the items whose windows, or whose whole text, end there."""
        self.windows: dict[int, set] = {}
        self.wholes: dict[int, list] = {}
        for item, codes in coded:
            state = 0
            for place, code in enumerate(codes, 1):
                state = self.next[state][code]
                if place >= self.window:
                    self.windows.setdefault(self._window_state(state), set()).add(item)
            if len(codes) < self.window:
                self.wholes.setdefault(state, []).append((len(codes), item))

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, codes: list[int]):
        """Stream word codes; yield (end, length, items) of each hit."""
        state = matched = 0
        for end, code in enumerate(codes, 1):
            while code not in self.next[state] and state:
                state = self.link[state]
                matched = self.length[state]
            if code in self.next[state]:
                state, matched = self.next[state][code], matched + 1
            if matched >= self.window:
                yield end, matched, self.windows[self._window_state(state)]
            if self.wholes:
                above = state
                while above > 0:
                    for length, item in self.wholes.get(above, ()):
                        if length <= matched:
                            yield end, length, (item,)
                    above = self.link[above]

    def search(self, texts: pa.Array):
        """The words of the texts, which of them lie in a hit, and the items found by text."""
        words = text.split(texts, text.PUNCTUATION, lower=True)
        codes = pc.fill_null(pc.index_in(words.values(), pa.array(list(self.word_ids), pa.large_binary())), -1)
        codes = codes.to_numpy(zero_copy_only=False)
        begins, ends = text.runs(codes >= 0, words.first)
        long = ends - begins >= self.shortest
        hit, items = np.zeros(len(words), bool), {}
        for a, b in zip(begins[long].tolist(), ends[long].tolist()):
            for end, length, found in self.hits(codes[a:b].tolist()):
                hit[a + end - length:a + end] = True
                items.setdefault(int(np.searchsorted(words.first, a, "right")) - 1, set()).update(found)
        return words, hit, items


def _automata(spark: SparkSession, items: DataFrame, window: int):
    """Broadcast automata, each over a bounded part of the items."""
    part, size = [], 0
    for batch in items.select("item_id", "text").distinct().toLocalIterator(prefetchPartitions=False):
        words = text.split(pa.array([batch.text], pa.string()), text.PUNCTUATION, lower=True).values().to_pylist()
        if words and part and size + len(words) > AUTOMATON_WORDS:
            yield spark.sparkContext.broadcast(ItemAutomaton(part, window))
            part, size = [], 0
        if words:
            part.append((batch.item_id, words))
            size += len(words)
    if part:
        yield spark.sparkContext.broadcast(ItemAutomaton(part, window))


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Report the parts of each document that occur in a test item.

    docs: doc_id, text; items: item_id, text; other columns are not read.  Words
    are lower-cased letters, digits and non-ASCII characters.  One row per row of
    docs: doc_id, n_words, spans (array of start and length in words, in order,
    not touching) and items (distinct item ids, ascending).  A null or empty text
    has no words and no spans; items without words are never found, and items
    with a null id are searched for but not listed.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.lit(None).cast("array<struct<start:long,length:long>>").alias("spans"),
                        F.lit(None).cast("array<long>").alias("items"))
    automata = list(_automata(docs.sparkSession, items, window)) or [
        docs.sparkSession.sparkContext.broadcast(ItemAutomaton([], window))]
    for turn, automaton in enumerate(automata):
        found = _search(found if not turn else stored(found, "hits"), automaton)
    return found.drop("text")


def _search(found: DataFrame, automaton) -> DataFrame:
    """Add one automaton's hits to those already found."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def search(batches):
        for batch in text.slices(batches, "text"):
            words, hit, items = automaton.value.search(batch.column("text"))
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                for x in spans or ():
                    hit[words.first[row] + x["start"]:words.first[row] + x["start"] + x["length"]] = True
            before = batch.column("items").to_pylist()
            begins, ends = text.runs(hit, words.first)
            of = np.searchsorted(words.first, begins, "right") - 1
            spans = [[] for _ in range(batch.num_rows)]
            for row, a, b in zip(of.tolist(), (begins - words.first[of]).tolist(), (ends - begins).tolist()):
                spans[row].append({"start": a, "length": b})
            listed = [sorted({*(before[row] or ()), *items.get(row, ())} - {None}) for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(words.counts, pa.int64()),
                 pa.array(spans, span), pa.array(listed, pa.list_(pa.int64()))],
                names=["doc_id", "text", "n_words", "spans", "items"])

    return found.mapInArrow(search, found.schema)


def remove_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """Cut test items out of documents, and drop documents that are mostly test items.

    Every hit is cut from the text, from its first to its last word.  A document
    of which more than ``max_coverage`` of the words lie in hits is dropped.  Hits
    of all items are found on the whole text before anything is cut.  All columns
    of docs are kept; documents without a hit come back unchanged.
    """
    names, schema = docs.columns, docs.schema
    place = names.index("text")
    hits = "_".join(["hits", *names])  # longer than the name of any column, so it is a new one

    def search(batch, automaton):
        """The words of a batch, and which of them lie in a hit of this automaton or one before it."""
        words, hit, _ = automaton.value.search(batch.column("text"))
        if batch.num_columns > len(names):
            hit |= batch.column(hits).flatten().to_numpy(zero_copy_only=False)
        return words, hit

    def mark(batches, automaton):
        for batch in text.slices(batches, "text"):
            words, hit = search(batch, automaton)
            marks = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(hit))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], marks], names=[*names, hits])

    def clean(batches, automaton):
        for batch in text.slices(batches, "text"):
            words, hit = search(batch, automaton)
            batch = batch.select(names)
            begins, ends = text.runs(hit, words.first)
            if not len(begins):
                yield batch
                continue
            of = np.searchsorted(words.first, begins, "right") - 1
            covered = np.bincount(of, ends - begins, batch.num_rows)
            texts = batch.column("text").to_pylist()
            cuts: dict[int, list] = {}
            for row, a, b in zip(of.tolist(), words.start[begins].tolist(), words.end[ends - 1].tolist()):
                cuts.setdefault(row, []).append((a - int(words.bounds[row]), b - int(words.bounds[row])))
            for row, spans in cuts.items():
                raw, at, left = texts[row].encode(), 0, []
                for a, b in spans:
                    left.append(raw[at:a])
                    at = b
                texts[row] = b"".join([*left, raw[at:]]).decode()
            columns = batch.columns
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(
                pa.array(covered <= max_coverage * words.counts))

    automata = list(_automata(docs.sparkSession, items, window))
    if not automata:
        return docs
    marked = T.StructType([*schema, T.StructField(hits, T.ArrayType(T.BooleanType()))])
    for automaton in automata[:-1]:
        docs = stored(docs.mapInArrow(partial(mark, automaton=automaton), marked), "hits")
    return docs.mapInArrow(partial(clean, automaton=automata[-1]), schema)


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document: how many words repeat a test item, and which items they repeat."""
    found = find_items(corpus.documents(spark, corpus_dir), read_table(spark, corpus_dir, corpus.BENCHMARK))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["length"])
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), "spans")
