"""Streaming jobs run to completion over a lake folder's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.session import fresh_run_dir
from medlake.sources.lake import read_table, table_path
from medlake.streaming import jobs


def _glob(lake_dir, table):
    # A file stream needs a folder or a glob; the bracket keeps the path a glob.
    path = table_path(lake_dir, table)
    return path[:-1] + "[" + path[-1] + "]"


def upsert_evaluations_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream raw evaluations into the curated table; return its current version."""
    out = fresh_run_dir(spark, "upsert-stream")
    jobs.upsert_evaluations(spark, _glob(lake_dir, "patient_evaluation"), out)
    return jobs.curated_evaluations(spark, out, jobs.ddl(read_table(spark, lake_dir, "patient_evaluation").schema))


def latest_measure_points_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream raw evaluations and maintain each patient's latest hb points."""
    out = fresh_run_dir(spark, "points-stream")
    jobs.latest_points_stream(spark, _glob(lake_dir, "patient_evaluation"), out)
    return jobs.current_points(spark, out)


def monthly_activity_stream(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stream evaluations and admissions and maintain the monthly report."""
    out = fresh_run_dir(spark, "activity-stream")
    jobs.activity_stream(spark, _glob(lake_dir, "patient_evaluation"),
                         _glob(lake_dir, "inpatient_registration"), out)
    return jobs.current_report(spark, out)
