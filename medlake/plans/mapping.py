"""Embedding-based jobs: table selection, column matching, mapping, coding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.functions.vocab import CLINICAL_KEYWORDS
from medlake.operators import embedding
from medlake.sources.lake import read_table


def _t(spark, lake_dir, name):
    return read_table(spark, lake_dir, name)


def embed_texts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Vectors of every distinct table name, column name, keyword,
    terminology label and diagnosis text."""
    return embedding.embed_catalog_texts(
        _t(spark, lake_dir, "source_tables"), _t(spark, lake_dir, "source_columns"),
        _t(spark, lake_dir, "icd10_terms"),
        _t(spark, lake_dir, "patient_evaluation"),
        CLINICAL_KEYWORDS)


def select_by_similarity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Tables whose name or column names are close to a clinical keyword."""
    return embedding.select_by_similarity(_t(spark, lake_dir, "source_tables"),
                                          _t(spark, lake_dir, "source_columns"),
                                          CLINICAL_KEYWORDS)


def match_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Nearest FHIR candidate field of each column name."""
    return embedding.match_columns(_t(spark, lake_dir, "source_columns"))


def refine_matches(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Column-to-field matches accepted or re-targeted by type and name rules."""
    return embedding.refine_matches(match_columns(spark, lake_dir))


def generate_fhir_mapping(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Mapping of catalog columns to FHIR resources, fields and codes."""
    columns = _t(spark, lake_dir, "source_columns").join(
        _t(spark, lake_dir, "source_tables").select("source_name", "table_name"),
        ["source_name", "table_name"], "left_semi")
    return embedding.generate_mapping(columns)


def code_diagnoses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct diagnoses coded by the nearest terminology label's embedding."""
    return embedding.code_diagnoses(_t(spark, lake_dir, "patient_evaluation"), "info_diagnosis", _t(spark, lake_dir, "icd10_terms"))
