"""What each document filter removes, alone and in any order with the others.

Every filter has a table with the ids of the documents that fail it.  What a filter
removes after others is its table without the ids in theirs, a left-anti join, and
what it would remove once more is the part they share, a left-semi join.  Splitting
the failing documents by one table after the other leaves one class per set of
failed filters, and those classes give the counts for every order without running
any order on the documents.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import corpus
from medlake.llm.expressions import count_of, word_list
from medlake.operators.joins import looked_up
from medlake.session import fresh_run_dir, stored
from medlake.sources.lake import read_table

SYMBOLS = "#$%&*|"


def document_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a document fails: few words, repetitive words, many capitals, symbols."""
    words = word_list(text)
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * count_of(text, "A-Z") > 5 * F.length(text),
            "D": text.rlike(f"[{SYMBOLS}]")}


def _later_copies(docs: DataFrame) -> DataFrame:
    """Documents whose text also belongs to a smaller doc_id."""
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copied = first.where("copies > 1").select("digest", "first")
    return looked_up(docs.select("row", "doc_id", "digest"), ["digest"], copied).where("doc_id > first")


def failing_ids(docs: DataFrame, filters: dict[str, Column], copies: str | None,
                part: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Number the documents and store, for each filter, the numbers of those that fail it.

    Returns the numbered documents (row, doc_id, part) and one table of rows per filter.
    """
    text = F.coalesce("text", F.lit(""))
    failed = F.array_compact(F.array(*[F.when(fails, name) for name, fails in filters.items()]))
    numbered = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col(part).cast("string"), F.lit(""))
        .alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), failed.alias("failed")), "documents")
    ids = numbered.select("row", F.explode("failed").alias("filter"))
    if copies:
        ids = ids.union(_later_copies(numbered).select("row", F.lit(copies)))
    path = fresh_run_dir(docs.sparkSession, "failing-ids")
    ids.write.partitionBy("filter").parquet(path)
    ids = docs.sparkSession.read.schema("row long, filter string").parquet(path)
    return numbered, {name: ids.where(F.col("filter") == name).select("row")
                      for name in [*filters, *([copies] if copies else [])]}


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str | None = None,
          part: str = "source") -> DataFrame:
    """Count what every filter removes at every place of every order of the filters.

    docs: doc_id, text and the column ``part``, whose values are counted apart (null
    as an empty text).  ``filters`` gives each filter's condition to fail; a null
    condition does not fail.  ``copies`` names a further filter, which a document
    fails if its text is also that of a smaller doc_id.  A null text counts as empty
    there; a null doc_id has no smaller one.  Each row of docs counts as a document.
    labels: doc_id, quality and toxic; a document is good or toxic if any of its
    labels says 1.  All orders are reported, so use no more than six filters.

    Returns one row per part, filter_order and step (from 1), with the counts: kept,
    after this step; removed, by it; redundant, failing its filter but removed
    earlier; unique_fails, failing its filter alone; good_lost and toxic_lost,
    removed here; shapley, what its filter removes, summed over all orders.
    """
    numbered, failing = failing_ids(docs, filters, copies, part)
    classes = numbered.where(F.size("failed") > 0).select("row")
    if copies:
        classes = classes.union(failing[copies]).distinct()
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(m)
                                           for c, m in (("quality", "good"), ("toxic", "toxic"))])
    classes = (numbered.select("row", "doc_id", "part").join(classes, "row", "left_semi").join(marks, "doc_id", "left")
               .select("row", "part", "good", "toxic", F.array().cast("array<string>").alias("fails")))
    for name, ids in failing.items():
        classes = stored(classes, "classes")
        classes = (classes.join(ids, "row", "left_semi").withColumn("fails", F.array_append("fails", F.lit(name)))
                   .union(classes.join(ids, "row", "left_anti")))

    counts = ("n", "good", "toxic")
    sizes = classes.groupBy("part", "fails").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts[1:]])
    # At most one class per set of filters, so a part's classes fit in one row.
    sizes = sizes.groupBy("part").agg(F.collect_list(F.struct("fails", *counts)).alias("classes"))
    total = numbered.groupBy("part").agg(F.count("*").alias("total"))
    orders = F.array(*[F.lit(list(order)) for order in permutations(failing)])
    steps = (total.join(sizes, "part", "left").withColumn("order", F.explode(orders))
             .select("*", F.posexplode("order").alias("place", "filter")))

    def number(count: str, condition) -> Column:
        chosen = F.transform(F.filter("classes", condition), lambda c: c[count])
        return F.coalesce(F.aggregate(chosen, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))

    def fails(c) -> Column:
        return F.array_contains(c["fails"], F.col("filter"))

    def earlier(c, places=F.col("place")) -> Column:
        return F.arrays_overlap(c["fails"], F.slice("order", F.lit(1), places))

    def removed(c) -> Column:
        return fails(c) & ~earlier(c)

    # A document that fails k filters is removed by each of them in one k-th of the orders.
    share = F.aggregate(F.filter("classes", fails), F.lit(0).cast("long"),
                        lambda a, c: a + (c["n"] * factorial(len(failing)) / F.size(c["fails"])).cast("long"))
    return steps.select(
        "part", F.array_join("order", "").alias("filter_order"), (F.col("place") + 1).alias("step"),
        (F.col("total") - number("n", lambda c: earlier(c, F.col("place") + 1))).alias("kept"),
        number("n", removed).alias("removed"),
        number("n", lambda c: fails(c) & earlier(c)).alias("redundant"),
        number("n", lambda c: fails(c) & (F.size(c["fails"]) == 1)).alias("unique_fails"),
        number("good", removed).alias("good_lost"), number("toxic", removed).alias("toxic_lost"),
        F.coalesce(share, F.lit(0).cast("long")).alias("shapley"))


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The usual document filters and later copies, audited per source of the corpus."""
    docs = corpus.documents(spark, corpus_dir)
    return audit(docs, read_table(spark, corpus_dir, corpus.LABELS),
                 document_filters(F.coalesce("text", F.lit(""))), copies="E")
