"""Reading the corpus tables and choosing documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.sources.lake import read_table

DOCUMENTS, LABELS, PAGES = "documents", "labels", "pages"
BENCHMARK, EMBEDDINGS = "benchmark", "embeddings"
# Texts that a model is first fitted to in the driver are at most this long, so that their
# number bounds their size as well.
LONGEST_BYTES = 1 << 17


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, DOCUMENTS)


def held_out_rows(column: str, folds: int, fold: int):
    """True for ids whose text form has a CRC-32 that leaves ``fold`` on division."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds == fold


def training_sample(docs: DataFrame, labels: DataFrame, label: str, learn, per_class: int) -> DataFrame:
    """Texts to fit a classifier on: at most ``per_class`` documents of each label.

    labels: doc_id and a 0/1 column named by ``label``.  ``learn`` tells which rows
    may be learned from.  The documents with the smallest hashed ids are taken, so
    the choice is the same in every run.  Returns text and label.
    """
    rows = (labels.where(learn & F.col(label).isin(0, 1)).groupBy("doc_id")
            .agg(F.max(label).cast("int").alias("label")))
    chosen = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    # At most 2 * per_class ids, so the corpus itself is not shuffled.
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "label")


def start_texts(docs: DataFrame, limit: int) -> DataFrame:
    """Texts of at most ``limit`` documents to start a model from: those with the smallest hashed ids.

    Ids are chosen before any text is read.  Rows that share an id, or have none,
    count as one document; texts over ``LONGEST_BYTES`` are left out.
    """
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    chosen = docs.select("doc_id", "text").where(F.octet_length("text") <= LONGEST_BYTES).alias("d").join(
        F.broadcast(ids.alias("i")), F.col("d.doc_id").eqNullSafe(F.col("i.doc_id")), "left_semi")
    return (chosen.groupBy("doc_id").agg(F.max("text").alias("text"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("text"))
