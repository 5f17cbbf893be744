"""Landing source tables in the raw zone.

The raw zone keeps one snapshot per (source, table): the rows of a table are
written under ``<raw>/<table>/source=<source>/`` with dynamic partition
overwrite, so landing a source replaces that source's snapshot only and a
table of a thousand sources is one distributed write, not a thousand.  Rows
are not repartitioned by source first: one source can hold a third of the
rows, and each task simply writes the sources it holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_RECORDS_PER_FILE = 5_000_000


def snapshot_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}"


def land_table(df: DataFrame, raw_dir: str, table: str,
               max_records_per_file: int = MAX_RECORDS_PER_FILE, all_sources: bool = False) -> None:
    """Replace the snapshots of every source present in ``df`` for ``table``.

    Other sources' snapshots are left as they are, or removed with
    ``all_sources``, which says that ``df`` holds every source there is.  The
    files keep ``source_name`` as text; the folder's name only repeats it."""
    (df.withColumn("source", F.col("source_name"))
       .write.mode("overwrite").partitionBy("source")
       .option("partitionOverwriteMode", "static" if all_sources else "dynamic")
       .option("maxRecordsPerFile", max_records_per_file)
       .parquet(snapshot_path(raw_dir, table)))


def land_sources(read: Callable[[], DataFrame], sources: list[str], raw_dir: str, table: str) -> dict[str, str]:
    """Replace the snapshots of these sources and return the errors of those that failed.

    All sources are landed by one write.  Where that fails they are halved until the
    failing ones stand alone, so one bad source costs a few more writes.  A source
    without rows gets an empty snapshot, in place of any earlier one.
    """
    try:
        rows = read()
    except Exception as error:  # the table cannot be opened for any source
        return dict.fromkeys(sources, _message(error))
    try:
        chosen = rows.filter(F.col("source_name").isin(sources))
        land_table(chosen, raw_dir, table)
        filled = {row.source_name for row in chosen.select("source_name").distinct().collect()}
        for source in set(sources) - filled:
            rows.filter(F.lit(False)).write.mode("overwrite").parquet(
                f"{snapshot_path(raw_dir, table)}/source={_folder_name(source)}")
        return {}
    except Exception as error:  # recorded for the source; the others are landed
        if len(sources) == 1:
            return {sources[0]: _message(error)}
    half = len(sources) // 2
    return land_sources(read, sources[:half], raw_dir, table) | land_sources(read, sources[half:], raw_dir, table)


def _message(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _folder_name(value: str) -> str:
    """A value as Spark writes it in the name of a partition's folder."""
    return re.sub(r"""["#%'*/:=?\\{\[\]^\x00-\x1f\x7f]""", lambda m: f"%{ord(m[0]):02X}", value)


def read_landed(spark: SparkSession, raw_dir: str, table: str, columns=None) -> DataFrame:
    """Read a landed table back, columns in their source order."""
    df = spark.read.parquet(snapshot_path(raw_dir, table)).drop("source")
    return df.select(*columns) if columns else df


def landed_counts(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """(source_name, table_name, row_count) of a landed table's snapshots."""
    return (read_landed(spark, raw_dir, table).groupBy("source_name")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("source_name", F.lit(table).alias("table_name"), "row_count"))
