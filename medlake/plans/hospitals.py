"""Jobs that bring hospitals' own tables and spreadsheets into common schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import mapped, mapped_pivot
from medlake.session import fresh_run_dir
from medlake.sources import patient_lists, workbooks
from medlake.sources.lake import read_table


def harmonise_mapped_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The records of all hospitals in one patient-keyed schema, whatever their tables and columns are called."""
    return mapped.harmonise(read_table(spark, lake_dir, "raw_records"), read_table(spark, lake_dir, "column_mapping"))


def run_harmonise_mapped_tables(spark: SparkSession, lake_dir: str, output_path: str) -> DataFrame:
    """Write the harmonised table, unless no table has a patient key; return the tables that were skipped."""
    records, mapping = read_table(spark, lake_dir, "raw_records"), read_table(spark, lake_dir, "column_mapping")
    mapped.write_harmonised(records, mapping, output_path)
    return mapped.keyless_tables(records, mapping)


def mapping_coverage_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every landed or mapped column with its meaning, how often it is filled and the field it feeds."""
    return mapped.mapping_coverage(read_table(spark, lake_dir, "raw_records"), read_table(spark, lake_dir, "column_mapping"))


def _pivot_inputs(spark: SparkSession, lake_dir: str) -> list[DataFrame]:
    return [read_table(spark, lake_dir, name) for name in ("raw_records", "column_mapping", "icd10_terms")]


def build_pivot_from_mapping(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The wide patient table of hospitals with their own tables; no rows when no table has a patient key."""
    pivot = mapped_pivot.build_pivot(*_pivot_inputs(spark, lake_dir))
    if pivot is None:
        columns = {"patient_id": "string", **mapped_pivot.FIELDS}
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    return pivot


def run_build_pivot_from_mapping(spark: SparkSession, lake_dir: str, output_path: str) -> bool:
    """Write the wide patient table as Parquet, replacing the previous one; False, and nothing written,
    when no table has a patient key."""
    return mapped_pivot.write_pivot(*_pivot_inputs(spark, lake_dir), output_path)


def load_patient_workbooks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The rows of all patient lists that clinics keep as workbooks, with real dates."""
    return patient_lists.patient_rows(
        patient_lists.decode_patient_lists(read_table(spark, lake_dir, "workbook_files")))


def run_load_patient_workbooks(spark: SparkSession, lake_dir: str, raw_dir: str) -> DataFrame:
    """Write the rows of all patient lists to the raw zone; return the workbooks that could not be read.

    Every workbook is decoded once, into a folder ``result=rows`` and one ``result=errors``."""
    path = f"{raw_dir.rstrip('/')}/patient_lists"
    decoded = patient_lists.decode_patient_lists(read_table(spark, lake_dir, "workbook_files"))
    (decoded.selectExpr("*", "if(error is null, 'rows', 'errors') as result")
     .write.mode("overwrite").partitionBy("result").parquet(path))
    return patient_lists.unreadable(spark.read.parquet(path))


def ingest_workbooks(spark: SparkSession, lake_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Land every workbook as a raw table of its own, with its own columns; one catalog entry per workbook.

    Without ``raw_dir`` the tables go to a new folder under the shared one."""
    return workbooks.land_workbooks(read_table(spark, lake_dir, "workbook_files"), "patient_spreadsheets",
                                    raw_dir or fresh_run_dir(spark, "workbooks"), patient_lists.SHEET)
