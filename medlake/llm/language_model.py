"""Language-model scores from a hidden Markov model over the corpus's own words.

A latent state (in practice a language or register) moves from token to token and
chooses a word class by a hash of the word; within its class a word has its smoothed
share of all occurrences.  So the latent part has a fixed size, while the word counts
cover the whole vocabulary, however large.

* Word counts and the Baum-Welch counts of states and classes are added up across
  partitions over all training documents.
* Scoring runs the scaled forward recursion over whole texts, which gives the exact
  probability of a text, summed over all paths of states.
* Counts of the most frequent words are broadcast.  Rarer words, none of which can be
  a hot key, get theirs from a join.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus, text
from medlake.llm.chains import in_step
from medlake.session import stored

FOLDS, HELD_OUT = 7, 2
STATES, CLASS_BITS = 8, 14
CLASSES = 1 << CLASS_BITS
END = 0  # the hash that stands for the end of a text
# The model starts from this many documents.  Then it is fitted to all of them, until a
# pass improves their log-likelihood by no more than this share.
START_DOCUMENTS, START_ROUNDS, LEAST_GAIN = 600, 25, 1e-4
FREQUENT = 1 << 17  # words whose counts are broadcast, 2 MB
HELD = 1 << 20  # distinct words that a task counts before it passes them on


def _classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and classes with an end after each text, and where each text begins."""
    words = text.split(texts, lower=True)
    hashes = words.hashes()
    return (np.insert(hashes, words.first[1:], END), np.insert(_classes(hashes), words.first[1:], CLASSES),
            words.first + np.arange(len(words.first)))


@dataclass
class StateModel:
    start: np.ndarray       # probability of each first state
    move: np.ndarray        # of each next state, by state
    emit: np.ndarray        # of each state, by class (the last class is the end of a text)

    @classmethod
    def from_counts(cls, counts: np.ndarray, share: np.ndarray) -> "StateModel":
        """Counts: a row per class, then one per state left, then the first states."""
        classes, move, start = counts[:CLASSES + 1], counts[CLASSES + 1:-1], counts[-1]
        weight = 50.0 * share[:, None]  # as if each state had seen 50 average words before
        return cls((start + 1) / (start + 1).sum(), (move + 0.1) / (move + 0.1).sum(axis=1, keepdims=True),
                   (classes + weight) / (classes + weight).sum(axis=0))

    def single(self) -> "StateModel":
        """In single precision, which is enough to count with and takes half the memory."""
        return StateModel(*(getattr(self, field.name).astype(np.float32) for field in fields(self)))

    def forward(self, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities after each token, and the probability of each token given those before."""
        place, bounds = in_step(first)
        ordered = np.empty_like(classes)
        ordered[place] = classes
        state, scale = self._forward(ordered, bounds)
        return state[place], scale[place]

    def _forward(self, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same, with the tokens in the order of ``in_step``."""
        kind = self.emit.dtype
        state, scale, every = self.emit[classes], np.empty(len(classes), kind), np.ones(STATES, kind)
        for t, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            now = state[a:b]
            now *= last[:b - a] @ self.move if t else self.start
            scale[a:b] = now @ every
            now /= scale[a:b, None]
            last = now
        return state, scale

    def counts(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Expected counts over the texts, as ``from_counts`` takes them."""
        return self.expect(classes, first)[0]

    def expect(self, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, float]:
        """Expected counts over the texts, and the log-likelihood of all texts."""
        place, bounds = in_step(first)
        ordered = np.empty_like(classes)
        ordered[place] = classes
        state, scale = self._forward(ordered, bounds)
        ahead = self.emit[ordered]
        ahead /= scale[:, None]  # becomes the weight of each state by what follows
        moves, later = np.zeros((STATES, STATES)), ahead[:0]
        back = np.ascontiguousarray(self.move.T)
        for a, b in zip(bounds[-2::-1], bounds[:0:-1]):
            here, n = state[a:b], len(later)
            moves += here[:n].T @ later
            after = later @ back
            here[:n] *= after
            later = ahead[a:b]
            later[:n] *= after
        return (np.concatenate([
            np.stack([np.bincount(ordered, s, CLASSES + 1) for s in np.ascontiguousarray(state.T)], axis=1),
            moves * self.move, state[:len(first) - 1].sum(axis=0, keepdims=True, dtype=float)]),
            float(np.log(scale).sum(dtype=float)))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (as a hash) occurs in all texts, the end of a text included: word, n."""
    def count(batches):
        seen, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in text.slices(batches, "text"):
            hashes, _, _ = _tokens(batch.column("text"))
            coded = pa.array(hashes).dictionary_encode()
            more = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            both, where = np.unique(np.concatenate([seen, coded.dictionary.to_numpy()]), return_inverse=True)
            seen, times = both, np.bincount(where, np.concatenate([times, more]), len(both)).astype(np.int64)
            if len(seen) > HELD:
                yield from out(seen, times)
                seen, times = seen[:0], times[:0]
        yield from out(seen, times)

    def out(seen, times):
        for at in range(0, len(seen), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(seen[at:at + 100_000].view(np.int64)),
                                              pa.array(times[at:at + 100_000])], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def baum_welch(docs: DataFrame, model: StateModel, share: np.ndarray) -> tuple[StateModel, float]:
    """One pass of Baum-Welch over all texts: the next model, and the log-likelihood under the given one.

    Each task adds up its own counts first.
    """
    known = docs.sparkSession.sparkContext.broadcast(model.single())
    names = [f"s{i}" for i in range(STATES)]

    def expect(batches):
        total = np.zeros((CLASSES + STATES + 3, STATES))  # the last row holds the log-likelihood
        for batch in text.slices(batches, "text"):
            _, classes, first = _tokens(batch.column("text"))
            counts, fit = known.value.expect(classes, first)
            total[:-1] += counts
            total[-1, 0] += fit
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *(pa.array(c.copy()) for c in total.T)],
                                         names=["entry", *names])

    rows = (docs.select("text").mapInArrow(expect, "entry long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    counts = np.zeros((CLASSES + STATES + 3, STATES))
    counts[rows.column("entry").to_numpy()] = np.stack([rows.column(n).to_numpy() for n in names], axis=1)
    return StateModel.from_counts(counts[:-1], share), float(counts[-1, 0])


def fitted(docs: DataFrame, model: StateModel, share: np.ndarray) -> StateModel:
    """Repeat Baum-Welch over all texts until their log-likelihood stops improving."""
    last = -np.inf
    while True:
        following, fit = baum_welch(docs, model, share)
        if fit - last <= LEAST_GAIN * abs(fit):
            return model
        model, last = following, fit


def _begin(docs: DataFrame, share: np.ndarray) -> StateModel:
    """A first model from a bounded sample, from random counts."""
    rows = corpus.start_texts(docs, START_DOCUMENTS).toArrow()
    _, classes, first = _tokens(pa.concat_arrays(rows.column("text").chunks or [pa.array([], pa.string())]))
    rng = np.random.default_rng(2)
    own = rng.dirichlet(np.full(STATES, 0.3), len(first) - 1)  # each text mostly of one state
    seen = np.repeat(own, np.diff(first), axis=0)
    counts = np.concatenate([np.stack([np.bincount(classes, s, CLASSES + 1) for s in seen.T], axis=1),
                             len(seen) / STATES * (0.1 / STATES + 0.9 * np.eye(STATES)), np.ones((1, STATES))])
    model = StateModel.from_counts(counts, share)
    for _ in range(START_ROUNDS if len(classes) else 0):
        model = StateModel.from_counts(model.counts(classes, first), share)
    return model


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Fit the model to the texts of ``training`` and score each text of ``docs``.

    Both: doc_id, text; other columns are not read.  A text is its lower-cased words
    and an end; a null text is only an end.  One row per row of docs: doc_id,
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score (log10
    probability from single-word counts) and score (from the model).
    """
    spark = docs.sparkSession
    counts = stored(word_counts(training), "words")
    kind = F.when(F.col("word") == END, CLASSES).otherwise(F.shiftrightunsigned("word", 64 - CLASS_BITS))
    by_class = counts.groupBy(kind.cast("int").alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    size = np.ones(CLASSES + 1)  # each class also holds one unknown word
    size[by_class.column("kind").to_numpy()] += by_class.column("n").to_numpy() + by_class.column("words").to_numpy()
    train_tokens = int(np.sum(by_class.column("n").to_numpy()))
    spread = np.log10(train_tokens + int(np.sum(by_class.column("words").to_numpy())) + 1)
    share = size / size.sum()
    model = fitted(training, _begin(training, share), share)

    # The end of a text is certain within its class, so its own count cancels out.
    log_size = np.log10(np.append(size[:-1], max(1, size[-1] - 1)))
    often = counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(FREQUENT).toArrow()
    order = np.argsort(often.column("word").to_numpy().view(np.uint64))
    table = spark.sparkContext.broadcast((
        model, log_size, often.column("word").to_numpy().view(np.uint64)[order],
        often.column("n").to_numpy()[order]))

    def forward(batches):
        model, log_size, words, times = table.value
        for batch in text.slices(batches, "text"):
            hashes, classes, first = _tokens(batch.column("text"))
            _, scale = model.forward(classes, first)
            coded = pa.array(hashes).dictionary_encode()
            distinct, index = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            place = np.minimum(np.searchsorted(words, distinct), max(0, len(words) - 1))
            found = words[place] == distinct if len(words) else np.zeros(len(distinct), bool)
            log_count = np.where(found, np.log10(1 + times[place]) if len(words) else 0.0, 0.0)[index]
            found = found[index]
            rare = np.concatenate([[0], np.cumsum(~found)])[first]
            total = lambda values: np.add.reduceat(values, first[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(total(found.astype(np.int64))),
                 pa.array(total(log_count)), pa.array(total(np.log10(scale) - log_size[classes])),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~found].view(np.int64)))],
                names=["doc_id", "n_tokens", "known", "counts", "latent", "rare"])

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        forward, "doc_id long, n_tokens long, known long, counts double, latent double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    log_counts = F.col("counts") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.lit(float(spread))).alias("base_score"),
        (log_counts + F.col("latent")).alias("score"))


def corpus_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per document: its log10 probability under the model and under single-word counts."""
    docs = corpus.documents(spark, corpus_dir)
    held_out = corpus.held_out_rows("doc_id", FOLDS, HELD_OUT)
    return score(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
