"""Choosing which source tables to ingest.

A source's allow-list wins when it has one; otherwise a table is chosen when
its lower-cased name contains a clinical keyword.  Membership tests are semi
and anti joins, so they scale with the catalog rather than the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions.text import ilike_any, keyword_hits
from medlake.functions.vocab import (CLINICAL_KEYWORDS, COLUMN_NAME_PATTERNS,
                                     TABLE_NAME_PATTERNS)

KEYS = ["source_name", "table_name"]


def select_by_allowlist(tables: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Tables named exactly (case-sensitive) by their source's allow-list;
    listed names without a table are ignored, repeats give one row."""
    return tables.join(allowlist.select(*KEYS), KEYS, "left_semi")


def select_by_keyword(tables: DataFrame, keywords=CLINICAL_KEYWORDS) -> DataFrame:
    """Tables whose lower-cased name contains a keyword; ``matched`` counts
    the distinct keywords found."""
    return (tables.select(*KEYS, keyword_hits("table_name", keywords).alias("matched"))
                  .filter(F.col("matched") > 0))


def select_by_pattern(tables: DataFrame, columns: DataFrame,
                      table_patterns=TABLE_NAME_PATTERNS,
                      column_patterns=COLUMN_NAME_PATTERNS) -> DataFrame:
    """Tables whose name, or any column name, matches an ILIKE pattern."""
    by_name = tables.filter(ilike_any("table_name", table_patterns)).select(*KEYS)
    by_column = columns.filter(ilike_any("column_name", column_patterns)).select(*KEYS)
    with_column = tables.select(*KEYS).join(by_column, KEYS, "left_semi")
    return by_name.unionByName(with_column).distinct()


def database_tables(tables: DataFrame) -> DataFrame:
    """Tables of database sources (workbooks excluded)."""
    return tables.filter(F.col("table_type") != "EXCEL")


def tables_to_ingest(tables: DataFrame, allowlist: DataFrame,
                     keywords=CLINICAL_KEYWORDS) -> DataFrame:
    """The tables discovery should ingest, with the rule that chose them."""
    db = database_tables(tables).select(*KEYS)
    listed_sources = allowlist.select("source_name").distinct()
    by_list = (select_by_allowlist(db, allowlist)
               .withColumn("rule", F.lit("allowlist")))
    unlisted = db.join(listed_sources, "source_name", "left_anti")
    by_keyword = (unlisted.filter(keyword_hits("table_name", keywords) > 0)
                  .withColumn("rule", F.lit("keyword")))
    return by_list.unionByName(by_keyword)


def done_tables(ingest_runs: DataFrame) -> DataFrame:
    """(source_name, table_name) pairs landed successfully at least once."""
    return (ingest_runs.filter((F.lower("status") == "success") & F.col("table_name").isNotNull())
            .select(*KEYS).distinct())


def pending_tables(tables: DataFrame, allowlist: DataFrame, ingest_runs: DataFrame,
                   keywords=CLINICAL_KEYWORDS) -> DataFrame:
    """Wanted tables that no earlier run landed successfully."""
    wanted = tables_to_ingest(tables, allowlist, keywords).select(*KEYS)
    return wanted.join(done_tables(ingest_runs), KEYS, "left_anti").distinct()


def refresh_allowlist(allowlist: DataFrame, tables: DataFrame,
                      keywords=CLINICAL_KEYWORDS) -> DataFrame:
    """Existing lists unchanged; sources without one get their keyword hits."""
    listed_sources = allowlist.select("source_name").distinct()
    fresh = (tables.join(listed_sources, "source_name", "left_anti")
             .filter(keyword_hits("table_name", keywords) > 0).select(*KEYS))
    return allowlist.select(*KEYS).unionByName(fresh).distinct()


def write_allowlist(allowlist: DataFrame, path: str) -> None:
    """Write the allow-list for the next discovery run, replacing the old one."""
    allowlist.write.mode("overwrite").parquet(path)


_KEYWORD_LIST = ", ".join(f"'{k}'" for k in CLINICAL_KEYWORDS)

SELECT_BY_ALLOWLIST_SQL = """
SELECT source_name, table_name, table_type FROM source_tables t
WHERE EXISTS (SELECT 1 FROM table_allowlist a
              WHERE a.source_name = t.source_name AND a.table_name = t.table_name)
"""

SELECT_BY_KEYWORD_SQL = f"""
SELECT source_name, table_name, matched FROM (
  SELECT source_name, table_name,
         len(list_filter([{_KEYWORD_LIST}], lambda k: contains(lower(table_name), k)))::INTEGER AS matched
  FROM source_tables) WHERE matched > 0
"""

SELECT_BY_PATTERN_SQL = """
SELECT DISTINCT source_name, table_name FROM source_tables t
WHERE table_name ILIKE '%patient%' OR table_name ILIKE '%diagn%'
   OR table_name ILIKE '%hospitalization%' OR table_name ILIKE '%encounter%'
   OR table_name ILIKE '%consultation%'
   OR EXISTS (SELECT 1 FROM source_columns c
              WHERE c.source_name = t.source_name AND c.table_name = t.table_name
                AND (c.column_name ILIKE '%patient_id%' OR c.column_name ILIKE '%diagnosis%'
                     OR c.column_name ILIKE '%admission_date%'
                     OR c.column_name ILIKE '%diagnosis_code%'))
"""

SELECT_TABLES_TO_INGEST_SQL = f"""
WITH db AS (SELECT * FROM source_tables WHERE table_type <> 'EXCEL'),
     listed AS (SELECT DISTINCT source_name FROM table_allowlist)
SELECT source_name, table_name, 'allowlist' AS rule FROM db
WHERE source_name IN (SELECT source_name FROM listed)
  AND EXISTS (SELECT 1 FROM table_allowlist a
              WHERE a.source_name = db.source_name AND a.table_name = db.table_name)
UNION ALL
SELECT source_name, table_name, 'keyword' FROM db
WHERE source_name NOT IN (SELECT source_name FROM listed)
  AND len(list_filter([{_KEYWORD_LIST}], lambda k: contains(lower(table_name), k))) > 0
"""

PENDING_TABLES_SQL = f"""
SELECT DISTINCT source_name, table_name FROM ({SELECT_TABLES_TO_INGEST_SQL}) w
WHERE NOT EXISTS (SELECT 1 FROM ingest_runs r
                  WHERE r.source_name = w.source_name AND r.table_name = w.table_name
                    AND lower(r.status) = 'success')
"""

REFRESH_TABLE_ALLOWLIST_SQL = f"""
SELECT DISTINCT source_name, table_name FROM table_allowlist
UNION
SELECT source_name, table_name FROM source_tables
WHERE source_name NOT IN (SELECT source_name FROM table_allowlist)
  AND len(list_filter([{_KEYWORD_LIST}], lambda k: contains(lower(table_name), k))) > 0
"""
