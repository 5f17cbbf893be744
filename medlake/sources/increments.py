"""Incremental landing: only the record versions written since a table's last successful run."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUNS = ("source_name string, table_name string, started_at timestamp_ntz, status string, row_count long, error string, "
        "number long")
VERSION = ["source_name", "id", "write_date"]


def high_water_marks(runs: DataFrame, table_name: str) -> DataFrame:
    """source_name and ``since``, when the last successful run of the table began."""
    return (runs.where((F.col("table_name") == table_name) & (F.lower("status") == "success"))
            .groupBy("source_name").agg(F.max("started_at").alias("since")))


def _marked(table: DataFrame, runs: DataFrame, table_name: str) -> DataFrame:
    """The rows of a table with ``since`` and whether they were written from then on (``fresh``)."""
    return table.join(high_water_marks(runs, table_name), "source_name", "left").withColumn(
        "fresh", F.col("since").isNull() | (F.col("write_date") >= F.col("since")))


def changes(table: DataFrame, runs: DataFrame, table_name: str) -> DataFrame:
    """Per source of a table: the versions to land, and how many records they add and change."""
    versions = _marked(table.select(*VERSION).distinct(), runs, table_name)
    records = versions.groupBy("source_name", "since", "id").agg(
        F.count_if("fresh").alias("fresh"), F.count_if(~F.col("fresh")).alias("older"))
    return records.groupBy("source_name", F.lit(table_name).alias("table_name"), "since").agg(
        F.sum("fresh").alias("versions"), F.count_if(F.expr("fresh > 0 and older = 0")).alias("new_records"),
        F.count_if(F.expr("fresh > 0 and older > 0")).alias("changed_records"))


def written(spark: SparkSession, path: str, schema) -> DataFrame:
    """What earlier runs wrote; empty where nothing was written yet.  Any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def land(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], runs: DataFrame, raw_dir: str) -> DataFrame:
    """Add the new versions of every table to ``<raw_dir>/<table>`` and return this run's log.

    ``tables`` gives for each name a function that reads the table; ``runs`` is the log
    of runs made elsewhere.  Runs made here are logged in ``<raw_dir>/runs``, each table
    after its rows are written.  Every run has its own numbered folder, and the number
    rises with each logged success, so a run after a stop writes over what the stopped
    one left.  Versions that were landed already are not landed again.  A table that
    fails is logged with its error, and the others go on.
    """
    raw_dir, log = raw_dir.rstrip("/"), []
    for name, read in tables.items():
        own = written(spark, f"{raw_dir}/runs", RUNS)
        number = own.where((F.col("table_name") == name) & (F.col("status") == "success")).agg(
            F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        try:
            table = read()
            known = runs.select("source_name", "table_name", "started_at", "status").union(
                own.select("source_name", "table_name", "started_at", "status"))
            fresh = _marked(table, known, name).where("fresh").select(table.columns).dropDuplicates(VERSION)
            landed = written(spark, f"{raw_dir}/{name}", T.StructType([*table.schema, T.StructField("run", T.LongType())])).where(F.col("run") < number)
            path = f"{raw_dir}/{name}/run={number}"
            fresh.join(landed.select(*VERSION), VERSION, "left_anti").select(table.columns).write.mode("overwrite").parquet(path)
            counts = spark.read.schema(table.schema).parquet(path).groupBy("source_name").agg(F.count("*").alias("row_count"))
            done = table.select("source_name").distinct().join(counts, "source_name", "left").select(
                "source_name", F.lit(name), F.lit(started).cast("timestamp_ntz"), F.lit("success"),
                F.coalesce("row_count", F.lit(0).cast("long")), F.lit(None).cast("string"), F.lit(number).cast("long"))
        except Exception as error:  # whatever is wrong with one table, the others are landed
            done = spark.createDataFrame([(None, name, started, "failed", None, str(error)[:1000], number)], RUNS)
        done.toDF(*[column.split()[0] for column in RUNS.split(", ")]).coalesce(1).write.mode("append").parquet(f"{raw_dir}/runs")
        log.append((name, started))
    return written(spark, f"{raw_dir}/runs", RUNS).where(F.col("started_at") >= F.lit(log[0][1]).cast("timestamp_ntz"))


CHANGES_SQL = """
WITH t AS ({tables}),
     s AS (SELECT source_name, table_name, max(started_at) AS since FROM ingest_runs
           WHERE lower(status) = 'success' AND table_name IS NOT NULL GROUP BY ALL),
     v AS (SELECT t.*, s.since, s.since IS NULL OR t.write_date >= s.since AS fresh
           FROM t LEFT JOIN s USING (source_name, table_name)),
     r AS (SELECT source_name, table_name, since, id, count(*) FILTER (fresh) AS f, count(*) FILTER (NOT fresh) AS o
           FROM v GROUP BY ALL)
SELECT source_name, table_name, since, sum(f)::BIGINT AS versions, count(*) FILTER (f > 0 AND o = 0) AS new_records,
       count(*) FILTER (f > 0 AND o > 0) AS changed_records
FROM r GROUP BY ALL
""".format(tables=" UNION ALL ".join(
    f"SELECT DISTINCT source_name, '{name}' AS table_name, id, write_date FROM {name}"
    for name in ("patient", "patient_evaluation", "appointment", "inpatient_registration", "patient_pregnancy")))
