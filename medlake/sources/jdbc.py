"""Database sources over JDBC.

Reads are plain ``spark.read.jdbc`` scans; large tables are split into key
ranges measured from the table itself (real minimum and maximum of the key),
so partitions are balanced and no row is lost or read twice: Spark's first
and last ranges are open-ended and null keys go to the first one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PARALLEL_ABOVE_ROWS = 100_000
DEFAULT_PARTITIONS = 10

# Catalog statements per dialect: (table listing, column listing).
CATALOG_SQL = {
    "postgresql": (
        "SELECT table_name, table_type FROM information_schema.tables "
        "WHERE table_schema = 'public' AND table_type IN ('BASE TABLE', 'VIEW')",
        "SELECT table_name, column_name, data_type, ordinal_position AS ordinal "
        "FROM information_schema.columns WHERE table_schema = 'public'",
    ),
}


def connection_properties(source: dict) -> dict:
    """User, driver and password; the password comes from the environment
    variable named by ``password_env`` when set, else from the source."""
    props = {"user": source.get("user", ""), "driver": source.get("driver", "")}
    env = source.get("password_env")
    props["password"] = os.environ.get(env, "") if env else source.get("password", "")
    return {k: v for k, v in props.items() if v}


def read_query(spark: SparkSession, source: dict, sql: str) -> DataFrame:
    """Evaluate a statement in the source database and scan its result."""
    reader = spark.read.format("jdbc").option("url", source["url"]).option("query", sql)
    for k, v in connection_properties(source).items():
        reader = reader.option(k, v)
    return reader.load()


def read_table(spark: SparkSession, source: dict, table: str,
               schema: str | None = None) -> DataFrame:
    """Full scan of one table in one partition (small tables)."""
    name = f'{schema}."{table}"' if schema else f'"{table}"'
    return spark.read.jdbc(source["url"], name, properties=connection_properties(source))


def read_table_partitioned(spark: SparkSession, source: dict, table: str, key: str,
                           num_partitions: int = DEFAULT_PARTITIONS,
                           schema: str | None = None) -> DataFrame:
    """Range-split scan on a numeric ``key`` between its measured bounds."""
    name = f'{schema}."{table}"' if schema else f'"{table}"'
    bounds = read_query(spark, source, f'SELECT MIN("{key}") AS lo, MAX("{key}") AS hi '
                                       f"FROM {name}").first()
    if bounds is None or bounds[0] is None:
        return read_table(spark, source, table, schema)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(source["url"], name, column=f'"{key}"', lowerBound=lo,
                           upperBound=max(hi, lo + 1), numPartitions=num_partitions,
                           properties=connection_properties(source))


def list_catalog(spark: SparkSession, source: dict, dialect: str = "postgresql"):
    """(tables, columns) DataFrames of one database, tagged with its name."""
    from pyspark.sql import functions as F
    tables_sql, columns_sql = CATALOG_SQL[dialect]
    tag = F.lit(source["name"]).alias("source_name")
    tables = read_query(spark, source, tables_sql).select(tag, "*")
    columns = read_query(spark, source, columns_sql).select(tag, "*")
    return tables, columns
