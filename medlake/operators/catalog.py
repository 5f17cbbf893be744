"""Catalog and profiling of source databases and workbooks.

The catalog is kept as DataFrames, not driver-side lists: at a thousand
databases of a thousand tables each, the catalog is itself a large table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.functions.text import type_family

DATABASE_TABLE_TYPES = ("BASE TABLE", "VIEW")
WORKBOOK_TABLE_TYPE = "EXCEL"
ESTIMATE_ABOVE = 100_000
SAMPLE_SIZE = 10
# Timestamps in catalog JSON keep their microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "dateFormat": "yyyy-MM-dd"}


def list_tables(source_tables: DataFrame) -> DataFrame:
    """Base tables and views of database sources; workbooks are left out."""
    return (source_tables.filter(F.col("table_type").isin(*DATABASE_TABLE_TYPES))
                         .select("source_name", "table_name", "table_type"))


def list_columns(source_columns: DataFrame) -> DataFrame:
    """Every column with one ``type_family`` across database and Spark type names."""
    return source_columns.select("source_name", "table_name", "column_name", "data_type",
                                 "ordinal", type_family("data_type").alias("type_family"))


def landed_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row counts per (source_name, table_name) of landed tables,
    repeated rows included.  Each scan reads only ``source_name``."""
    parts = [df.groupBy("source_name").agg(F.count(F.lit(1)).alias("exact_rows"))
               .withColumn("table_name", F.lit(name))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def row_counts(source_tables: DataFrame, exact: DataFrame,
               estimate_above: int = ESTIMATE_ABOVE) -> DataFrame:
    """The database's estimate when above the limit, else the exact count
    (0 for a table with no landed rows)."""
    joined = source_tables.join(exact, ["source_name", "table_name"], "left")
    est = F.col("est_rows")
    return joined.select(
        "source_name", "table_name",
        F.when(est > estimate_above, est)
         .otherwise(F.coalesce(F.col("exact_rows"), F.lit(0))).cast("bigint").alias("row_count"))


def sample_rows(df: DataFrame, table_name: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Up to ``n`` distinct rows per source, ordered by (id, write_date), as JSON.

    Rows equal in (id, write_date) are copies, so ``dense_rank`` over that
    order keeps every copy of the first n versions; Spark runs this rank
    limit partially before the shuffle, so a large source sends only its
    first n keys per map partition.
    """
    w = Window.partitionBy("source_name").orderBy("id", "write_date")
    first = (df.withColumn("_r", F.dense_rank().over(w))
               .filter(F.col("_r") <= n).drop("_r")
               .dropDuplicates(["source_name", "id", "write_date"]))
    w2 = Window.partitionBy("source_name").orderBy("id", "write_date")
    return first.select(
        "source_name", F.lit(table_name).alias("table_name"),
        F.row_number().over(w2).alias("sample_rank"), "id", "write_date",
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("row_json"))


def ordered_columns(source_columns: DataFrame) -> DataFrame:
    """(source_name, table_name, columns) with columns as (name, type) in
    ordinal order; a table's columns are few, so collecting them per table
    is bounded."""
    return (source_columns
            .groupBy("source_name", "table_name")
            .agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "data_type")))
                  .alias("_cols"))
            .select("source_name", "table_name",
                    F.transform("_cols", lambda c: F.struct(c["column_name"].alias("name"),
                                                            c["data_type"].alias("type")))
                     .alias("columns")))


def empty_columns():
    """An empty (name, type) array, for tables with no catalogued column."""
    return F.array().cast("array<struct<name:string,type:string>>")


def catalog_entries(source_tables: DataFrame, source_columns: DataFrame,
                    exact: DataFrame) -> DataFrame:
    """One nested catalog entry per table: ordered columns and row count."""
    counts = row_counts(source_tables, exact)
    return (source_tables.select("source_name", "table_name", "table_type")
            .join(ordered_columns(source_columns), ["source_name", "table_name"], "left")
            .join(counts, ["source_name", "table_name"], "left")
            .select("source_name", "table_name", "table_type",
                    F.coalesce("columns", empty_columns()).alias("columns"), "row_count"))


def table_terms(source_tables: DataFrame, source_columns: DataFrame) -> DataFrame:
    """The texts describing each table: its name and its column names."""
    tables = source_tables.select("source_name", "table_name")
    names = tables.select("source_name", "table_name", F.lit("table").alias("kind"),
                          F.col("table_name").alias("term"))
    cols = (source_columns.join(tables, ["source_name", "table_name"], "left_semi")
            .select("source_name", "table_name", F.lit("column").alias("kind"),
                    F.col("column_name").alias("term")))
    return names.unionByName(cols)


def latest_attempts(ingest_runs: DataFrame) -> DataFrame:
    """The latest attempt per (source_name, table_name), by started_at then
    attempt_id; whole-source attempts (null table_name) are left out."""
    w = Window.partitionBy("source_name", "table_name").orderBy(
        F.col("started_at").desc(), F.col("attempt_id").desc())
    return (ingest_runs.filter(F.col("table_name").isNotNull())
            .withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r"))


def failed_tables(ingest_runs: DataFrame) -> DataFrame:
    """Tables whose latest landing attempt failed, with its error."""
    return (latest_attempts(ingest_runs)
            .filter(F.lower("status") == "failed")
            .select("source_name", "table_name", "error", "started_at"))


def source_status(source_tables: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """Per source: attempts, failed attempts, ok/failed and the first error."""
    failed = F.lower("status") == "failed"
    stats = ingest_runs.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failed_attempts"),
        F.min_by(F.when(failed, F.col("error")),
                 F.when(failed, F.struct("started_at", "attempt_id"))).alias("first_error"))
    sources = (source_tables.select("source_name")
               .unionByName(ingest_runs.select("source_name")).distinct())
    out = sources.join(stats, "source_name", "left")
    attempts = F.coalesce("attempts", F.lit(0)).cast("bigint")
    failed_n = F.coalesce("failed_attempts", F.lit(0)).cast("bigint")
    return out.select(
        "source_name", attempts.alias("attempts"), failed_n.alias("failed_attempts"),
        F.when((attempts == 0) | (failed_n > 0), "failed").otherwise("ok").alias("status"),
        "first_error")


def catalog_json(source_tables: DataFrame, source_columns: DataFrame) -> DataFrame:
    """One JSON document per table: source, name, type, estimated row count
    and its (name, type) columns in ordinal order."""
    entries = (source_tables
               .join(ordered_columns(source_columns), ["source_name", "table_name"], "left")
               .select("source_name", "table_name", "table_type",
                       F.col("est_rows").alias("row_count"),
                       F.coalesce("columns", empty_columns()).alias("columns")))
    return entries.select(
        "source_name", "table_name",
        F.to_json(F.struct("source_name", "table_name", "table_type", "row_count", "columns"),
                  JSON_OPTIONS).alias("entry"))


CATALOG_JSON_SCHEMA = ("source_name string, table_name string, table_type string, "
                       "row_count bigint, columns array<struct<name:string,type:string>>")


def write_catalog_json(entries: DataFrame, path: str) -> None:
    """Write one JSON document per line, replacing earlier output."""
    entries.select("entry").write.mode("overwrite").text(path)


def read_catalog_json(spark, path: str) -> DataFrame:
    """Read catalog documents and flatten them to one row per column entry."""
    docs = spark.read.schema(CATALOG_JSON_SCHEMA).json(path)
    return docs.select(
        "source_name", "table_name", "table_type",
        F.posexplode("columns").alias("pos", "col")).select(
        "source_name", "table_name", "table_type",
        F.col("col.name").alias("column_name"), F.col("col.type").alias("data_type"),
        (F.col("pos") + 1).cast("int").alias("ordinal"))


LIST_SOURCE_TABLES_SQL = """
SELECT source_name, table_name, table_type FROM source_tables
WHERE table_type IN ('BASE TABLE', 'VIEW')
"""

LIST_SOURCE_COLUMNS_SQL = """
SELECT source_name, table_name, column_name, data_type, ordinal,
  CASE WHEN lower(data_type) IN ('character varying', 'character', 'text', 'varchar', 'stringtype()') THEN 'string'
       WHEN lower(data_type) IN ('smallint', 'integer', 'bigint', 'integertype()', 'longtype()') THEN 'integer'
       WHEN lower(data_type) = 'numeric' THEN 'decimal'
       WHEN lower(data_type) IN ('double precision', 'real', 'doubletype()', 'floattype()') THEN 'float'
       WHEN lower(data_type) IN ('date', 'datetype()') THEN 'date'
       WHEN starts_with(lower(data_type), 'timestamp') OR lower(data_type) = 'timestamptype()' THEN 'timestamp'
       WHEN lower(data_type) IN ('boolean', 'booleantype()') THEN 'boolean'
       ELSE 'other' END AS type_family
FROM source_columns
"""

EXACT_COUNTS_SQL = """
SELECT source_name, 'patient' AS table_name, count(*) AS n FROM patient GROUP BY 1
UNION ALL SELECT source_name, 'patient_evaluation', count(*) FROM patient_evaluation GROUP BY 1
UNION ALL SELECT source_name, 'appointment', count(*) FROM appointment GROUP BY 1
UNION ALL SELECT source_name, 'inpatient_registration', count(*) FROM inpatient_registration GROUP BY 1
UNION ALL SELECT source_name, 'patient_pregnancy', count(*) FROM patient_pregnancy GROUP BY 1
"""

TABLE_ROW_COUNTS_SQL = f"""
WITH x AS ({EXACT_COUNTS_SQL})
SELECT t.source_name, t.table_name,
       (CASE WHEN t.est_rows > 100000 THEN t.est_rows ELSE coalesce(x.n, 0) END)::BIGINT AS row_count
FROM source_tables t LEFT JOIN x ON t.source_name = x.source_name AND t.table_name = x.table_name
"""

CATALOG_ENTRIES_SQL = f"""
WITH x AS ({EXACT_COUNTS_SQL}),
     c AS (SELECT source_name, table_name,
                  list({{'name': column_name, 'type': data_type}} ORDER BY ordinal) AS columns
           FROM source_columns GROUP BY ALL)
SELECT t.source_name, t.table_name, t.table_type, coalesce(c.columns, []) AS columns,
       (CASE WHEN t.est_rows > 100000 THEN t.est_rows ELSE coalesce(x.n, 0) END)::BIGINT AS row_count
FROM source_tables t
LEFT JOIN x ON t.source_name = x.source_name AND t.table_name = x.table_name
LEFT JOIN c ON t.source_name = c.source_name AND t.table_name = c.table_name
"""

TABLE_TERMS_SQL = """
SELECT source_name, table_name, 'table' AS kind, table_name AS term FROM source_tables
UNION ALL
SELECT c.source_name, c.table_name, 'column', c.column_name
FROM source_columns c SEMI JOIN source_tables t
  ON c.source_name = t.source_name AND c.table_name = t.table_name
"""

INGEST_FAILURES_SQL = """
SELECT source_name, table_name, error, started_at FROM (
  SELECT * FROM ingest_runs WHERE table_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_name, table_name
                             ORDER BY started_at DESC, attempt_id DESC) = 1)
WHERE lower(status) = 'failed'
"""

SOURCE_STATUS_SQL = """
WITH s AS (SELECT source_name FROM source_tables UNION SELECT source_name FROM ingest_runs),
     a AS (SELECT source_name, count(*) AS attempts,
                  count(*) FILTER (WHERE lower(status) = 'failed') AS failed_attempts,
                  arg_min_null(error, (started_at, attempt_id)) FILTER (WHERE lower(status) = 'failed') AS first_error
           FROM ingest_runs GROUP BY 1)
SELECT s.source_name, coalesce(a.attempts, 0)::BIGINT AS attempts,
       coalesce(a.failed_attempts, 0)::BIGINT AS failed_attempts,
       CASE WHEN coalesce(a.attempts, 0) = 0 OR coalesce(a.failed_attempts, 0) > 0
            THEN 'failed' ELSE 'ok' END AS status,
       a.first_error
FROM s LEFT JOIN a USING (source_name)
"""

READ_CATALOG_JSON_SQL = """
SELECT c.source_name, c.table_name, t.table_type, c.column_name, c.data_type, c.ordinal
FROM source_columns c JOIN source_tables t
  ON c.source_name = t.source_name AND c.table_name = t.table_name
"""
