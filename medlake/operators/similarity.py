"""Lexical similarity: cosine of character-trigram multisets.

Texts are lower-cased, runs of characters other than Unicode letters and
digits become one space, and the trimmed result is padded with one space at
each end.  Two texts' similarity is the cosine of their trigram count
vectors.  The search is an exact sparse dot product written as a join on the
trigram for short candidate lists (keywords): each side is exploded to
(text, trigram, count) rows, joined on the trigram, and the products are
summed per text pair.  Pairs that share no trigram never meet and score 0; no
cross join is formed.  Against a terminology, where almost every text shares
some trigram with almost every label, the same dot products are computed
inside tasks from a broadcast trigram index (``nearest_labels``).  Only
distinct normal forms are scored, then results are joined back.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions.text import trigram_form, trigrams

# A side with at most this many (text, trigram) rows is broadcast to the join.
BROADCAST_MAX_TRIGRAM_ROWS = 2_000_000
SCORE_DECIMALS = 6


def trigram_counts(df: DataFrame, key: str, form: str = "form") -> DataFrame:
    """(key, tri, cnt) with the count of each trigram of the padded form."""
    return (df.select(key, F.explode(trigrams(F.col(form))).alias("tri"))
              .groupBy(key, "tri").agg(F.count(F.lit(1)).alias("cnt")))


def _norms(tf: DataFrame, key: str) -> DataFrame:
    return tf.groupBy(key).agg(F.sqrt(F.sum(F.col("cnt") * F.col("cnt"))).alias("norm"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only when the side is proven small by a count."""
    return F.broadcast(df) if df.count() <= max_rows else df


def pair_scores(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                max_broadcast_rows: int = BROADCAST_MAX_TRIGRAM_ROWS) -> DataFrame:
    """(left_key, right_key, score) for every pair sharing at least one
    trigram.  ``left`` and ``right`` carry a ``form`` column (trigram form).

    The right side is the candidate list (keywords, labels): it is broadcast
    after a size check, so the left side is never shuffled for the join and
    per-pair partial sums are combined map-side before one shuffle on the
    pair key."""
    ltf = trigram_counts(left, left_key)
    rtf = trigram_counts(right, right_key)
    rtf_b = broadcast_if_small(rtf.withColumnRenamed("cnt", "rcnt"), max_broadcast_rows)
    dots = (ltf.withColumnRenamed("cnt", "lcnt").join(rtf_b, "tri")
               .groupBy(left_key, right_key)
               .agg(F.sum(F.col("lcnt") * F.col("rcnt")).alias("dot")))
    lnorm = _norms(ltf, left_key).withColumnRenamed("norm", "lnorm")
    rnorm = _norms(rtf, right_key).withColumnRenamed("norm", "rnorm")
    rnorm_b = broadcast_if_small(rnorm, max_broadcast_rows)
    return (dots.join(lnorm, left_key).join(rnorm_b, right_key)
                .select(left_key, right_key,
                        (F.col("dot") / (F.col("lnorm") * F.col("rnorm"))).alias("score")))


def with_form(df: DataFrame, text_col: str) -> DataFrame:
    return df.withColumn("form", trigram_form(F.col(text_col)))


class LabelIndex:
    """Trigram postings of a bounded label list (a terminology), for exact
    nearest-label search inside tasks.

    Labels are ordered by code, so the first label reaching the best rounded
    score has the smallest code.  Postings are kept per trigram (label ids
    and counts); a text's dot products with every label are one vectorised
    gather and ``bincount`` over the postings of its trigrams.  The index is
    plain data (dict and arrays) so it can be broadcast as is.
    """

    def __init__(self, codes, forms):
        order = sorted(range(len(codes)), key=lambda i: codes[i])
        vocab: dict[str, int] = {}
        post: list[tuple[int, int, int]] = []
        norms = np.zeros(len(order))
        for j, i in enumerate(order):
            counts = _trigram_counter(forms[i])
            norms[j] = math.sqrt(sum(c * c for c in counts.values()))
            for tri, c in counts.items():
                post.append((vocab.setdefault(tri, len(vocab)), j, c))
        post.sort()
        tids = np.array([p[0] for p in post], dtype=np.int64)
        self.data = {
            "codes": [codes[i] for i in order],
            "vocab": vocab,
            "indptr": np.searchsorted(tids, np.arange(len(vocab) + 1)).astype(np.int64),
            "labels": np.array([p[1] for p in post], dtype=np.int64),
            "counts": np.array([p[2] for p in post], dtype=np.float64),
            "norms": norms,
        }


def best_label(index: dict, form: str):
    """(score, code) of the label most similar to ``form``; (0.0, None)
    when no label shares a trigram."""
    counts = _trigram_counter(form)
    vocab = index["vocab"]
    ids, weights = [], []
    for tri, c in counts.items():
        t = vocab.get(tri)
        if t is not None:
            ids.append(t)
            weights.append(c)
    if not ids:
        return 0.0, None
    ids = np.array(ids, dtype=np.int64)
    starts = index["indptr"][ids]
    lengths = index["indptr"][ids + 1] - starts
    offsets = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    dots = np.bincount(index["labels"][offsets],
                       weights=index["counts"][offsets] * np.repeat(np.array(weights, float), lengths),
                       minlength=len(index["codes"]))
    norm = math.sqrt(sum(c * c for c in counts.values()))
    scores = dots / (norm * index["norms"])
    best = int(np.argmax(np.round(scores, SCORE_DECIMALS)))
    return float(scores.max()), index["codes"][best]


def _trigram_counter(form: str) -> Counter:
    return Counter(form[i:i + 3] for i in range(len(form) - 2))


# One broadcast index holds about this many labels; a larger terminology is
# scored block by block.
BLOCK_LABELS = 100_000


def label_indexes(labels: DataFrame, label_col: str, code_col: str, block_labels: int = BLOCK_LABELS):
    """Index a terminology's (code, trigram form) pairs in blocks of bounded size."""
    prepared = (labels.filter(F.col(label_col).isNotNull())
                      .select(F.col(code_col).alias("code"),
                              trigram_form(F.col(label_col)).alias("form")).distinct())
    blocks = max(1, -(-prepared.count() // block_labels))
    for block in range(blocks):
        rows = prepared.filter(F.pmod(F.xxhash64("code", "form"), F.lit(blocks)) == block).collect()
        yield LabelIndex([r.code for r in rows], [r.form for r in rows])


def nearest_labels(texts: DataFrame, text_col: str, labels: DataFrame, label_col: str,
                   code_col: str, threshold: float = 0.7,
                   unknown: str = "UNKNOWN") -> DataFrame:
    """Code each distinct text with the code of its most similar label.

    Returns (text, code, score): score is the largest similarity (0 when no
    label shares a trigram); the code is that of the best label, the smallest
    code on a tie of scores rounded to 6 places, when the rounded score
    exceeds ``threshold``, else ``unknown``.

    Texts are reduced to distinct trigram forms by Spark; the forms are
    scored in Arrow batches against each broadcast block of labels (an exact
    sparse dot product with every label), and the best result is joined back.
    """
    spark = texts.sparkSession
    distinct_texts = (texts.select(F.col(text_col).alias("text"))
                      .filter(F.col("text").isNotNull()).distinct()
                      .withColumn("form", trigram_form(F.col("text"))))
    # Scoring is CPU work in Python workers: spread the distinct forms over
    # all task slots rather than the few partitions a small shuffle leaves.
    forms = (distinct_texts.select("form").distinct()
             .repartition(spark.sparkContext.defaultParallelism))

    def scores(index):
        def score(batches):
            for pdf in batches:
                best = [best_label(index.value, f) for f in pdf["form"]]
                yield pd.DataFrame({"form": pdf["form"],
                                    "score": [b[0] for b in best],
                                    "best_code": [b[1] for b in best]})

        return forms.mapInPandas(score, "form string, score double, best_code string")

    blocks = [scores(spark.sparkContext.broadcast(index.data))
              for index in label_indexes(labels, label_col, code_col)]
    scored = blocks[0]
    if len(blocks) > 1:
        best = F.struct(-F.round("score", SCORE_DECIMALS), "best_code")
        scored = (reduce(DataFrame.unionByName, blocks).groupBy("form")
                  .agg(F.max("score").alias("score"), F.min_by("best_code", best).alias("best_code")))
    rounded = F.round("score", SCORE_DECIMALS)
    return distinct_texts.join(scored, "form").select(
        "text",
        F.when(rounded > threshold, F.col("best_code")).otherwise(F.lit(unknown)).alias("code"),
        "score")


def table_keyword_scores(tables: DataFrame, columns: DataFrame, keywords) -> DataFrame:
    """(source_name, table_name, score): best similarity between any keyword
    and the table's name or any of its column names (0 when none shares a
    trigram)."""
    spark = tables.sparkSession
    keys = ["source_name", "table_name"]
    terms = (tables.select(*keys, F.col("table_name").alias("term"))
             .unionByName(columns.join(tables.select(*keys), keys, "left_semi")
                          .select(*keys, F.col("column_name").alias("term"))))
    terms = with_form(terms, "term")
    forms = terms.select(F.col("form").alias("tform")).distinct().withColumn("form", F.col("tform"))
    # The keyword list is held by the caller, so its size is known and small.
    kw = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    kw = with_form(kw, "keyword")
    best_form = (pair_scores(forms, "tform", kw.select("keyword", "form"), "keyword")
                 .groupBy("tform").agg(F.max("score").alias("score")))
    per_table = (terms.join(best_form, terms["form"] == best_form["tform"], "left")
                 .groupBy(*keys).agg(F.max(F.coalesce("score", F.lit(0.0))).alias("score")))
    return tables.select(*keys).join(per_table, keys, "left").select(
        *keys, F.coalesce("score", F.lit(0.0)).alias("score"))


def select_tables_by_trigram_similarity(tables: DataFrame, columns: DataFrame, keywords,
                                        threshold: float = 0.6) -> DataFrame:
    """Tables whose best keyword similarity is at least ``threshold``."""
    scores = table_keyword_scores(tables, columns, keywords)
    return scores.filter(F.round("score", SCORE_DECIMALS) >= threshold)


_FORM = "' ' || trim(regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')) || ' '"

# DuckDB statement of the table-to-keyword trigram scores, as an independent
# check: trigram counts of each side, dot products per shared trigram, best
# keyword per term, best term per table.
SELECT_TABLES_BY_TRIGRAM_SIMILARITY_SQL = f"""
WITH kw(keyword) AS (VALUES ('patient'), ('evaluation'), ('hospitalization'), ('ward'), ('disease'),
       ('diagnosis'), ('treatment'), ('appointment'), ('clinical'), ('medical'), ('laboratory'),
       ('imaging'), ('vaccination'), ('surgery'), ('medication'), ('health_service'), ('perinatal')),
     terms AS (SELECT source_name, table_name, table_name AS term FROM source_tables
               UNION ALL
               SELECT c.source_name, c.table_name, c.column_name FROM source_columns c
               SEMI JOIN source_tables t ON c.source_name = t.source_name AND c.table_name = t.table_name),
     tf AS (SELECT DISTINCT {_FORM.format(x='term')} AS form FROM terms),
     kf AS (SELECT keyword, {_FORM.format(x='keyword')} AS form FROM kw),
     tt AS (SELECT form, substr(form, i, 3) AS tri, count(*) AS c
            FROM tf, range(1, length(form) - 1) r(i) GROUP BY ALL),
     kt AS (SELECT keyword, substr(form, i, 3) AS tri, count(*) AS c
            FROM kf, range(1, length(form) - 1) r(i) GROUP BY ALL),
     tn AS (SELECT form, sqrt(sum(c * c)) AS n FROM tt GROUP BY 1),
     kn AS (SELECT keyword, sqrt(sum(c * c)) AS n FROM kt GROUP BY 1),
     s AS (SELECT tt.form, max(score) AS score FROM (
             SELECT tt.form, kt.keyword, sum(tt.c * kt.c) / (any_value(tn.n) * any_value(kn.n)) AS score
             FROM tt JOIN kt USING (tri) JOIN tn USING (form) JOIN kn USING (keyword)
             GROUP BY ALL) tt GROUP BY 1),
     per_table AS (SELECT t.source_name, t.table_name, max(coalesce(s.score, 0.0)) AS score
                   FROM terms t LEFT JOIN s ON s.form = {_FORM.format(x='t.term')}
                   GROUP BY ALL)
SELECT source_name, table_name, score FROM per_table WHERE round(score, 6) >= 0.6
"""
