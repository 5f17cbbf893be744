"""Discovery: catalog sources, choose tables, land them, report entries.

The catalog tables (source_tables, source_columns, table_allowlist,
ingest_runs) describe the hospital databases; the five clinical tables hold
their rows, tagged with ``source_name``.  A discovery run chooses tables
(allow-list or keywords), skips those landed successfully before, lands the
rest into the raw zone, and reports one catalog entry per landed table.
Each table of each source is isolated: an error is recorded on its entry and
the run goes on; the run's own attempt log makes a rerun skip what this run
landed and retry what failed.
"""

from __future__ import annotations

import datetime
from collections import Counter
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.operators import catalog, selection
from medlake.session import fresh_run_dir
from medlake.sources import increments, landing
from medlake.sources.lake import CLINICAL_TABLES, read_table

KEYS = ["source_name", "table_name"]
RUNS_SCHEMA = ("attempt_id long, source_name string, table_name string, "
               "started_at timestamp_ntz, status string, row_count long, error string")


def _t(spark, lake_dir, name):
    return read_table(spark, lake_dir, name)


def land_raw_tables(spark: SparkSession, lake_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Land every clinical table of every source unchanged; return
    (source_name, table_name, row_count) read back from the snapshots."""
    raw_dir = raw_dir or fresh_run_dir(spark, "raw")
    parts = []
    for table in CLINICAL_TABLES:
        landing.land_table(_t(spark, lake_dir, table), raw_dir, table, all_sources=True)
        parts.append(landing.landed_counts(spark, raw_dir, table))
    return reduce(DataFrame.unionByName, parts)


def _previous_runs(spark, out_dir):
    return increments.written(spark, f"{out_dir}/ingest_runs", RUNS_SCHEMA)


def run_discovery(spark: SparkSession, lake_dir: str, out_dir: str) -> DataFrame:
    """One discovery run writing into ``out_dir``: raw zone, catalog JSON,
    failed-table list and the attempt log.  Returns the catalog entries of
    the tables this run landed (or tried to)."""
    tables = _t(spark, lake_dir, "source_tables")
    columns = _t(spark, lake_dir, "source_columns")
    history = _t(spark, lake_dir, "ingest_runs").select(*_previous_runs(spark, out_dir).columns)
    history = history.unionByName(_previous_runs(spark, out_dir))
    chosen = selection.tables_to_ingest(tables, _t(spark, lake_dir, "table_allowlist"))
    todo = chosen.select(*KEYS).join(selection.done_tables(history), KEYS, "left_anti")
    raw_dir = f"{out_dir}/raw"
    started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    # Which sources still want which of the five clinical tables: a few names per hospital.
    wanted: dict[str, list[str]] = {}
    for row in todo.filter(F.col("table_name").isin(*CLINICAL_TABLES)).distinct().collect():
        wanted.setdefault(row.table_name, []).append(row.source_name)
    errors: list[tuple[str, str, str]] = []
    landed_counts = []
    for table in CLINICAL_TABLES:
        if table not in wanted:
            continue
        failed = landing.land_sources(partial(_t, spark, lake_dir, table), sorted(wanted[table]), raw_dir, table)
        errors += [(source, table, error) for source, error in failed.items()]
        landed = [source for source in wanted[table] if source not in failed]
        if landed:
            found = spark.createDataFrame([(source, table) for source in landed], "source_name string, table_name string")
            counts = found.join(landing.landed_counts(spark, raw_dir, table), KEYS, "left").fillna(0, ["row_count"])
            landed_counts.append(counts)
            # Logged at once: a run that is stopped later does not land it again.
            _log_attempts(counts.withColumn("error", F.lit(None).cast("string")), started, out_dir)
    exact = (reduce(DataFrame.unionByName, landed_counts)
             .withColumnRenamed("row_count", "exact_rows") if landed_counts
             else spark.createDataFrame([], "source_name string, table_name string, exact_rows long"))
    err_df = spark.createDataFrame(errors, "source_name string, table_name string, error string")
    entries = (todo.join(tables.select(*KEYS, "table_type", "est_rows"), KEYS)
               .join(catalog.ordered_columns(columns), KEYS, "left")
               .join(exact, KEYS, "left")
               .join(F.broadcast(err_df), KEYS, "left"))
    est = F.col("est_rows")
    entries = entries.select(
        *KEYS, "table_type",
        F.coalesce("columns", catalog.empty_columns()).alias("columns"),
        F.when(est > catalog.ESTIMATE_ABOVE, est)
         .otherwise(F.coalesce("exact_rows", F.lit(0))).cast("bigint").alias("row_count"),
        "error")
    failures = Counter(table for _, table, _ in errors)
    samples = _landed_samples(spark, raw_dir, [t for t in wanted if failures[t] < len(wanted[t])])
    documents = entries.join(samples, KEYS, "left").withColumn(
        "sample_data", F.coalesce("sample_data", F.array().cast("array<string>")))
    documents.write.mode("overwrite").json(f"{out_dir}/catalog")
    # Everything else is derived from the written catalog, so the landing
    # counts and samples are computed once.
    written = spark.read.schema(CATALOG_SCHEMA).json(f"{out_dir}/catalog")
    written.filter(F.col("error").isNotNull()).select(*KEYS, "error") \
        .write.mode("overwrite").json(f"{out_dir}/failed_tables")
    logged = _previous_runs(spark, out_dir).filter(
        (F.col("started_at") == F.lit(started).cast("timestamp_ntz")) & (F.col("status") == "success"))
    _log_attempts(written.join(logged.select(*KEYS), KEYS, "left_anti"), started, out_dir)
    return written.drop("sample_data")


def _log_attempts(tables: DataFrame, started: datetime.datetime, out_dir: str) -> None:
    """Append one attempt per table to the run folder's log."""
    tables.select(
        F.xxhash64(*KEYS, F.lit(started.isoformat())).alias("attempt_id"), *KEYS,
        F.lit(started).cast("timestamp_ntz").alias("started_at"),
        F.when(F.col("error").isNull(), "success").otherwise("failed").alias("status"),
        F.when(F.col("error").isNull(), F.col("row_count")).alias("row_count"), "error") \
        .write.mode("append").parquet(f"{out_dir}/ingest_runs")


CATALOG_SCHEMA = ("source_name string, table_name string, table_type string, "
                  "columns array<struct<name:string,type:string>>, row_count bigint, "
                  "error string, sample_data array<string>")


def _landed_samples(spark, raw_dir, tables):
    parts = []
    for table in tables:
        df = landing.read_landed(spark, raw_dir, table)
        samples = catalog.sample_rows(df, table)
        parts.append(samples.groupBy(*KEYS).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("sample_rank", "row_json"))),
                        lambda x: x["row_json"]).alias("sample_data")))
    if not parts:
        return spark.createDataFrame([], "source_name string, table_name string, "
                                         "sample_data array<string>")
    return reduce(DataFrame.unionByName, parts)


def discover_sources(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A discovery run into a fresh folder under the shared checkpoint folder."""
    return run_discovery(spark, lake_dir, fresh_run_dir(spark, "discovery"))


DISCOVER_SOURCES_SQL = """
WITH db AS (SELECT * FROM source_tables WHERE table_type <> 'EXCEL'),
     listed AS (SELECT DISTINCT source_name FROM table_allowlist),
     chosen AS (
       SELECT source_name, table_name FROM db
       WHERE source_name IN (SELECT source_name FROM listed)
         AND EXISTS (SELECT 1 FROM table_allowlist a
                     WHERE a.source_name = db.source_name AND a.table_name = db.table_name)
       UNION
       SELECT source_name, table_name FROM db
       WHERE source_name NOT IN (SELECT source_name FROM listed)
         AND len(list_filter(['patient', 'evaluation', 'hospitalization', 'ward', 'disease',
                              'diagnosis', 'treatment', 'appointment', 'clinical', 'medical',
                              'laboratory', 'imaging', 'vaccination', 'surgery', 'medication',
                              'health_service', 'perinatal'],
                             lambda k: contains(lower(table_name), k))) > 0),
     todo AS (SELECT * FROM chosen c WHERE NOT EXISTS (
                SELECT 1 FROM ingest_runs r WHERE r.source_name = c.source_name
                  AND r.table_name = c.table_name AND lower(r.status) = 'success')),
     x AS (SELECT source_name, 'patient' AS table_name, count(*) AS n FROM patient GROUP BY 1
           UNION ALL SELECT source_name, 'patient_evaluation', count(*) FROM patient_evaluation GROUP BY 1
           UNION ALL SELECT source_name, 'appointment', count(*) FROM appointment GROUP BY 1
           UNION ALL SELECT source_name, 'inpatient_registration', count(*) FROM inpatient_registration GROUP BY 1
           UNION ALL SELECT source_name, 'patient_pregnancy', count(*) FROM patient_pregnancy GROUP BY 1),
     c AS (SELECT source_name, table_name,
                  list({'name': column_name, 'type': data_type} ORDER BY ordinal) AS columns
           FROM source_columns GROUP BY ALL)
SELECT t.source_name, t.table_name, s.table_type, coalesce(c.columns, []) AS columns,
       (CASE WHEN s.est_rows > 100000 THEN s.est_rows ELSE coalesce(x.n, 0) END)::BIGINT AS row_count,
       NULL::VARCHAR AS error
FROM todo t
JOIN source_tables s ON s.source_name = t.source_name AND s.table_name = t.table_name
LEFT JOIN c ON c.source_name = t.source_name AND c.table_name = t.table_name
LEFT JOIN x ON x.source_name = t.source_name AND x.table_name = t.table_name
"""

LAND_RAW_TABLES_SQL = """
SELECT source_name, 'patient' AS table_name, count(*)::BIGINT AS row_count FROM patient GROUP BY 1
UNION ALL SELECT source_name, 'patient_evaluation', count(*) FROM patient_evaluation GROUP BY 1
UNION ALL SELECT source_name, 'appointment', count(*) FROM appointment GROUP BY 1
UNION ALL SELECT source_name, 'inpatient_registration', count(*) FROM inpatient_registration GROUP BY 1
UNION ALL SELECT source_name, 'patient_pregnancy', count(*) FROM patient_pregnancy GROUP BY 1
"""


def land_changed_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per source and clinical table: what was written since its last successful run."""
    runs = read_table(spark, lake_dir, "ingest_runs")
    return reduce(DataFrame.union, [increments.changes(read_table(spark, lake_dir, name), runs, name)
                                    for name in CLINICAL_TABLES])


def run_land_changed_records(spark: SparkSession, lake_dir: str, raw_dir: str) -> DataFrame:
    """Bring the raw zone up to date with the versions written since; return the log of this run."""
    tables = {name: partial(read_table, spark, lake_dir, name) for name in CLINICAL_TABLES}
    return increments.land(spark, tables, read_table(spark, lake_dir, "ingest_runs"), raw_dir)
