"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import consistency, quality
from medlake.sources.lake import read_table


def measure_unit_anomalies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counts of measures that look typed in the wrong unit, per source."""
    return quality.unit_anomalies({t: read_table(spark, lake_dir, t)
                                   for t in ("patient_evaluation", "patient_pregnancy")})


def _failing_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    return consistency.failing_records(read_table(spark, lake_dir, "patient"), {
        t: read_table(spark, lake_dir, t) for t in consistency.RECORD_DATES})


def clinical_consistency_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Number of records per hospital and table whose dates, stays or counts contradict each other."""
    return consistency.count_failures(_failing_records(spark, lake_dir))


def run_clinical_consistency_report(spark: SparkSession, lake_dir: str, failing_path: str) -> DataFrame:
    """Write the failing records with the checks they fail; return their numbers."""
    _failing_records(spark, lake_dir).write.mode("overwrite").parquet(failing_path)
    return consistency.count_failures(spark.read.parquet(failing_path))
