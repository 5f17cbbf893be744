"""Clean and pack a text corpus: the corpus operators chained into one job.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns the packed pieces.  ``run`` writes every
stage's result to the shared folder, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.llm import corpus, decontamination, packing, repeats, simhash, toxicity
from medlake.session import stored
from medlake.sources.lake import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents with offending words, as learned from the labelled documents."""
    return toxicity.remove_toxic(docs, toxicity.fit_on_corpus(spark, corpus_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.remove_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has."""
    return repeats.remove_repeats(docs)


def cut_benchmark_items(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut benchmark items, so that models can be tested on them."""
    return decontamination.remove_items(docs, read_table(spark, corpus_dir, corpus.BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", cut_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = corpus.documents(spark, corpus_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, corpus_dir)
        if number < len(STAGES) - 1:
            docs = stored(docs, "stage")
    return docs
