"""Catalog, selection and mapping jobs over the lake's catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import catalog, mapping, selection
from medlake.session import fresh_run_dir
from medlake.sources.lake import CLINICAL_TABLES, read_table, read_tables


def _t(spark, lake_dir, name):
    return read_table(spark, lake_dir, name)


def list_source_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Base tables and views of every database source."""
    return catalog.list_tables(_t(spark, lake_dir, "source_tables"))


def list_source_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every source column with one type family."""
    return catalog.list_columns(_t(spark, lake_dir, "source_columns"))


def exact_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return catalog.landed_row_counts(read_tables(spark, lake_dir, CLINICAL_TABLES))


def table_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate when large, else exact row count, per catalogued table."""
    return catalog.row_counts(_t(spark, lake_dir, "source_tables"), exact_counts(spark, lake_dir))


def sample_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Up to ten JSON sample rows per clinical table and source."""
    parts = [catalog.sample_rows(df, name)
             for name, df in read_tables(spark, lake_dir, CLINICAL_TABLES).items()]
    return reduce(DataFrame.unionByName, parts)


def catalog_entries(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One nested catalog entry per table, without landing data."""
    return catalog.catalog_entries(_t(spark, lake_dir, "source_tables"),
                                   _t(spark, lake_dir, "source_columns"),
                                   exact_counts(spark, lake_dir))


def table_terms(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Table and column names describing each catalogued table."""
    return catalog.table_terms(_t(spark, lake_dir, "source_tables"),
                               _t(spark, lake_dir, "source_columns"))


def select_by_allowlist(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Catalogued tables named by their source's allow-list."""
    return selection.select_by_allowlist(
        _t(spark, lake_dir, "source_tables").select("source_name", "table_name", "table_type"),
        _t(spark, lake_dir, "table_allowlist"))


def select_by_keyword(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Catalogued tables whose name contains a clinical keyword."""
    return selection.select_by_keyword(_t(spark, lake_dir, "source_tables"))


def select_by_pattern(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Catalogued tables whose name or a column name matches a clinical pattern."""
    return selection.select_by_pattern(_t(spark, lake_dir, "source_tables"),
                                       _t(spark, lake_dir, "source_columns"))


def select_tables_to_ingest(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Allow-list where a source has one, else keyword matches."""
    return selection.tables_to_ingest(_t(spark, lake_dir, "source_tables"),
                                      _t(spark, lake_dir, "table_allowlist"))


def pending_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Wanted tables not yet landed successfully."""
    return selection.pending_tables(_t(spark, lake_dir, "source_tables"),
                                    _t(spark, lake_dir, "table_allowlist"),
                                    _t(spark, lake_dir, "ingest_runs"))


def refresh_table_allowlist(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Allow-lists for sources without one; existing lists unchanged."""
    return selection.refresh_allowlist(_t(spark, lake_dir, "table_allowlist"),
                                       _t(spark, lake_dir, "source_tables"))


def run_refresh_table_allowlist(spark: SparkSession, lake_dir: str, output_path: str) -> DataFrame:
    """Compute and write the new allow-list for the next discovery run."""
    out = refresh_table_allowlist(spark, lake_dir)
    selection.write_allowlist(out, output_path)
    return spark.read.parquet(output_path)


def ingest_failures(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tables whose latest landing attempt failed."""
    return catalog.failed_tables(_t(spark, lake_dir, "ingest_runs"))


def source_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-source summary of landing attempts."""
    return catalog.source_status(_t(spark, lake_dir, "source_tables"),
                                 _t(spark, lake_dir, "ingest_runs"))


def write_catalog_json(spark: SparkSession, lake_dir: str) -> DataFrame:
    """JSON catalog document per table."""
    return catalog.catalog_json(_t(spark, lake_dir, "source_tables"),
                                _t(spark, lake_dir, "source_columns"))


def run_write_catalog_json(spark: SparkSession, lake_dir: str, output_path: str) -> DataFrame:
    entries = write_catalog_json(spark, lake_dir)
    catalog.write_catalog_json(entries, output_path)
    return entries


def read_catalog_json(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Round trip: write the catalog documents to a fresh folder under the
    shared checkpoint folder, then read and flatten them."""
    path = fresh_run_dir(spark, "catalog-json")
    run_write_catalog_json(spark, lake_dir, path)
    return catalog.read_catalog_json(spark, path)


def resolve_patient_key(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The patient-identifying column of each catalogued table."""
    return mapping.resolve_patient_key(_t(spark, lake_dir, "source_tables"),
                                       _t(spark, lake_dir, "source_columns"))


def map_columns_by_rules(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rule-based FHIR mapping of catalog columns."""
    return mapping.map_columns_by_rules(_t(spark, lake_dir, "source_columns"))


def assign_observation_codes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Observation code per measurement column, longest key winning."""
    return mapping.assign_observation_codes(_t(spark, lake_dir, "source_columns"))
