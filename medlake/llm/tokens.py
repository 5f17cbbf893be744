"""Token ids of whole texts, and the exact histogram of document lengths.

A byte-pair tokenizer that splits at white space gives a word the same ids
wherever it stands.  So each worker encodes every distinct word once and looks up
the rest, which is several times faster than encoding whole texts.

The length histogram is all that token budgets need.  With documents counted by
length, sums from the longest length down give the number of tokens in total, at
every quantile, and after truncation at any context limit.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medlake.llm import corpus, text

TOKENIZER = "word_bpe_49k.json"
# Words a worker remembers; beyond this it starts anew.
REMEMBERED = 1_000_000

# Letters, digits and other ASCII characters never share a token, apart from the
# apostrophe ('s, 'll), so words are cut between them and repeat more often.
_KINDS = np.zeros(256, np.uint8)
_KINDS[:0x80] = 1
_KINDS[0x30:0x3A] = 2
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 3
_KINDS[0x27] = 0


def tokenizer_path(name: str = TOKENIZER) -> str:
    """The tokenizer file of this name in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    It is broadcast, so a worker process keeps what it has learned from one task
    to the next.  The tokenizer must drop white space and lower-case its input.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        size = Tokenizer.from_str(self.definition).get_vocab_size()
        self.dtype = np.uint16 if size <= 2**16 else np.uint32
        self.tokenizer = None
        self._forget()

    def _forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, self.dtype)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
            self.tokenizer = Tokenizer.from_str(self.definition)
        found = []
        for at in range(0, len(words), 10_000):
            found += [x.ids for x in self.tokenizer.encode_batch_fast(words[at:at + 10_000], add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), self.dtype, size.sum())
        order = np.argsort(hashes)
        place = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, place, hashes[order])
        self.entry = np.insert(self.entry, place, order + len(self.first) - 1)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(size)])
        self.ids = np.concatenate([self.ids, flat])

    def words(self, texts: pa.Array) -> tuple[text.Words, np.ndarray, np.ndarray]:
        """The words of the texts, the entry of each in ``first`` and ``ids``, and its hash."""
        words = text.split(texts)
        # Special tokens hold punctuation, and combining marks can join a letter before or after its
        # case is folded; with either present, words stay as they are.
        if not (np.isin(words.data, (0xCC, 0xCD)).any() or b"<|" in words.data.tobytes()):
            words = text.split(texts, lower=True, kinds=_KINDS)
        hashes = words.hashes()
        coded = pa.array(hashes).dictionary_encode()
        distinct, index = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            sample = np.zeros(len(distinct), np.int64)
            sample[index[::-1]] = np.arange(len(index))[::-1]
            data = words.data.tobytes()
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(
                words.start[sample[new]].tolist(), words.end[sample[new]].tolist())])
            place = np.searchsorted(self.known, distinct)
        return words, (self.entry[place] if len(distinct) else np.zeros(0, np.int64))[index], hashes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, text.Words, np.ndarray]:
        """All ids one after the other, the index of each text's first id, the words and their hashes."""
        words, entry, hashes = self.words(texts)
        size = self.first[entry + 1] - self.first[entry]
        before = np.concatenate([[0], np.cumsum(size)])
        return self.ids[text.ragged(self.first[entry], size)], before[words.first], words, hashes

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        words, entry, _ = self.words(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.first[entry + 1] - self.first[entry])])[words.first])


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and n_tokens of each whole text; a null text has none."""
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer or tokenizer_path()))

    def count(batches):
        for batch in text.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(encoder.value.count(batch.column("text")), pa.int64())],
                names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """Documents by exact length, with sums over all lengths from the longest down.

    counts: n_tokens (other columns are not read; null counts as 0).  One row per
    length that occurs: n_tokens, n_docs, docs_from and tokens_from (documents of
    at least this length, and their tokens), truncated_tokens (all tokens left
    when every document is cut to this length) and share_shorter (share of
    documents that are shorter, so the quantile at which this length stands).
    """
    lengths = counts.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).agg(
        F.count("*").alias("n_docs"))
    down = Window.orderBy(F.desc("n_tokens"))  # one row per distinct length, not per document
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_docs")
    return lengths.select(
        "n_tokens", "n_docs", F.sum("n_docs").over(down).alias("docs_from"),
        F.sum(tokens).over(down).alias("tokens_from"), F.sum("n_docs").over(everything).alias("docs"),
        F.sum(tokens).over(everything).alias("tokens")).select(
        "n_tokens", "n_docs", "docs_from", "tokens_from",
        (F.col("tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias("truncated_tokens"),
        (1 - F.col("docs_from") / F.col("docs")).alias("share_shorter"))


def tokens_at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: the tokens left when longer documents are cut, and how many are cut."""
    limit = F.explode(F.array(*[F.lit(x).cast("long") for x in limits])).alias("context_limit")
    return histogram.select(limit, "n_tokens", "n_docs").groupBy("context_limit").agg(
        F.sum(F.least("n_tokens", "context_limit") * F.col("n_docs")).alias("tokens"),
        F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_docs")).otherwise(0)).alias("cut_docs"))


def corpus_length_histogram(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The exact token-length histogram of all documents, with totals for every context limit."""
    return length_histogram(token_counts(corpus.documents(spark, corpus_dir)))
