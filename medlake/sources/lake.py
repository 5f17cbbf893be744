"""The lake layout: one Parquet dataset per table under a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The five clinical tables every hospital database contributes, in the order
# harmonisation joins them.
CLINICAL_TABLES = (
    "patient",
    "patient_evaluation",
    "appointment",
    "inpatient_registration",
    "patient_pregnancy",
)


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Scan one lake table.  Filters and projections applied later reach the
    Parquet reader (pushed filters, pruned read schema)."""
    return spark.read.parquet(table_path(lake_dir, name))


def read_tables(spark: SparkSession, lake_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, lake_dir, name) for name in names}
