"""Jobs that make clinical records ready for others: their history, clean evaluations, research extract."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import cleaning, extract, history
from medlake.session import stored
from medlake.sources.lake import CLINICAL_TABLES, read_table


def _summary(versions: DataFrame, name: str) -> DataFrame:
    return versions.select(F.lit(name).alias("table_name"), "id", "version", "valid_from", "valid_to", "changed")


def record_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every version of every clinical record: when it was valid and which columns it changed."""
    return reduce(DataFrame.union, [_summary(history.record_history(read_table(spark, lake_dir, name)), name)
                                    for name in CLINICAL_TABLES])


def run_record_history(spark: SparkSession, lake_dir: str, output_dir: str) -> DataFrame:
    """Write each table's versions with all their columns and validity; return what changed."""
    written = []
    for name in CLINICAL_TABLES:
        path = f"{output_dir.rstrip('/')}/{name}.parquet"
        history.record_history(read_table(spark, lake_dir, name)).write.mode("overwrite").parquet(path)
        written.append(_summary(spark.read.parquet(path), name))
    return reduce(DataFrame.union, written)


def _clean(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cleaning.clean_evaluations(read_table(spark, lake_dir, "patient_evaluation"),
                                      read_table(spark, lake_dir, "department"))


def _without_typed(clean: DataFrame) -> DataFrame:
    return clean.drop(*[f"typed_{m}" for m in cleaning.MEASURES])


def clean_evaluations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per evaluation, with measures in one unit, coded results and department names."""
    return _without_typed(_clean(spark, lake_dir))


def run_clean_evaluations(spark: SparkSession, lake_dir: str, output_path: str, corrections_path: str) -> DataFrame:
    """Write the clean evaluations, and each corrected measure with its typed value; return the former."""
    clean = stored(_clean(spark, lake_dir), "clean-evaluations")
    cleaning.corrections(clean).write.mode("overwrite").parquet(corrections_path)
    _without_typed(clean).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def _eligible(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stored(extract.eligible_evaluations(read_table(spark, lake_dir, "patient_evaluation"),
                                               read_table(spark, lake_dir, "patient")), "eligible")


def publish_research_extract(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Evaluations without anything that identifies a patient; patient keys are new in every run."""
    return extract.research_extract(extract.publishable(_eligible(spark, lake_dir)),
                                    read_table(spark, lake_dir, "icd10_terms"), secrets.token_hex(32))


def run_publish_research_extract(spark: SparkSession, lake_dir: str, output_path: str, secret: str) -> DataFrame:
    """Write the extract; return how many evaluations were published and withheld.

    The same secret gives a patient the same key in every release.  Keep it out of the
    extract's reach, Spark's event log included, where query plans show it.
    """
    eligible = _eligible(spark, lake_dir)
    extract.research_extract(extract.publishable(eligible), read_table(spark, lake_dir, "icd10_terms"), secret) \
        .write.mode("overwrite").parquet(output_path)
    published = spark.read.parquet(output_path).agg(F.count("*").alias("published"))
    return eligible.agg(F.count("*").alias("eligible")).join(published).select(
        "published", (F.col("eligible") - F.col("published")).alias("withheld"))
