"""Monthly activity report: consultations and hospitalisations per month and ward.

Consultations are evaluation records counted on their ``date``;
hospitalisations are inpatient registrations counted on their
``admission_date``.  Both are grouped by the month (timestamp truncated to
the first instant of its month) and the ward name as stored.  The two counts
are combined with a full outer join; by default null keys never match, as in
the original report, and ``null_safe=True`` matches null with null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators.versions import latest_versions

REPORT_KEYS = ("month", "ward_name")


def month_of(ts) -> Column:
    """First instant of the month of a timestamp column."""
    return F.date_trunc("month", ts)


def monthly_counts(df: DataFrame, ts_col: str, count_name: str,
                   ward_col: str = "ward_name") -> DataFrame:
    """``count(*)`` per (month of ``ts_col``, ward); partial aggregation runs
    map-side, so only (month, ward) partial counts are shuffled."""
    return (df.groupBy(month_of(F.col(ts_col)).alias("month"),
                       F.col(ward_col).alias("ward_name"))
              .agg(F.count(F.lit(1)).alias(count_name)))


def monthly_consultations(evaluations: DataFrame) -> DataFrame:
    """Consultations per month of ``date`` and ward (latest versions only)."""
    latest = latest_versions(evaluations, ["date", "ward_name"])
    return monthly_counts(latest, "date", "consultation_count")


def monthly_hospitalizations(registrations: DataFrame) -> DataFrame:
    """Admissions per month of ``admission_date`` and ward (latest versions)."""
    latest = latest_versions(registrations, ["admission_date", "ward_name"])
    return monthly_counts(latest, "admission_date", "hospitalization_count")


def combine_metrics(consultations: DataFrame, hospitalizations: DataFrame,
                    null_safe: bool = False) -> DataFrame:
    """Full outer join of the two aggregates on (month, ward_name).

    Both inputs are small (months x wards), so the join is cheap; missing
    counts become 0 while null keys stay null.
    """
    a = consultations.alias("a")
    b = hospitalizations.alias("b")
    if null_safe:
        cond = (F.col("a.month").eqNullSafe(F.col("b.month"))
                & F.col("a.ward_name").eqNullSafe(F.col("b.ward_name")))
    else:
        cond = ((F.col("a.month") == F.col("b.month"))
                & (F.col("a.ward_name") == F.col("b.ward_name")))
    joined = a.join(b, cond, "full_outer")
    return joined.select(
        F.coalesce(F.col("a.month"), F.col("b.month")).alias("month"),
        F.coalesce(F.col("a.ward_name"), F.col("b.ward_name")).alias("ward_name"),
        F.coalesce(F.col("a.consultation_count"), F.lit(0)).cast("bigint")
         .alias("consultation_count"),
        F.coalesce(F.col("b.hospitalization_count"), F.lit(0)).cast("bigint")
         .alias("hospitalization_count"),
    )


def monthly_activity_report(evaluations: DataFrame, registrations: DataFrame,
                            null_safe: bool = False) -> DataFrame:
    """The monthly activity report over record-grain clinical tables."""
    return combine_metrics(monthly_consultations(evaluations),
                           monthly_hospitalizations(registrations),
                           null_safe=null_safe)


def pivot_activity_report(pivot: DataFrame) -> DataFrame:
    """The report over rows of the wide patient table, fan-out included:
    every pivot row counts once on each side, as the original job does."""
    slim = pivot.select("date", "admission_date", "ward_name")
    return combine_metrics(
        monthly_counts(slim, "date", "consultation_count"),
        monthly_counts(slim, "admission_date", "hospitalization_count"))


def preview(report: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` report rows in a fixed order, numbered from 1.

    The order is month then ward ascending with nulls first, then both counts
    descending.  ``orderBy().limit()`` plans a distributed top-k, so only n
    rows per partition reach the final merge.
    """
    order = [F.col("month").asc_nulls_first(), F.col("ward_name").asc_nulls_first(),
             F.col("consultation_count").desc(), F.col("hospitalization_count").desc()]
    top = report.orderBy(*order).limit(n)
    # The numbering window sees only the n rows left after the top-k.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def filter_year(df: DataFrame, year: int, ts_col: str = "month") -> DataFrame:
    """Rows whose ``ts_col`` lies in the given calendar year (half-open range),
    written as a plain range filter so it reaches the scan when possible."""
    start = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return df.filter((F.col(ts_col) >= start) & (F.col(ts_col) < end))


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as CSV without a header, replacing earlier output."""
    report.write.mode("overwrite").option("header", "false").csv(path)


# DuckDB statement stating what the monthly activity report returns; used by
# the tests as an independent check of the Spark plan.
MONTHLY_ACTIVITY_REPORT_SQL = """
WITH e AS (SELECT * FROM patient_evaluation
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     r AS (SELECT * FROM inpatient_registration
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     c AS (SELECT date_trunc('month', date) AS month, ward_name, count(*) AS consultation_count
           FROM e GROUP BY ALL),
     h AS (SELECT date_trunc('month', admission_date) AS month, ward_name,
                  count(*) AS hospitalization_count
           FROM r GROUP BY ALL)
SELECT coalesce(c.month, h.month) AS month,
       coalesce(c.ward_name, h.ward_name) AS ward_name,
       coalesce(c.consultation_count, 0)::BIGINT AS consultation_count,
       coalesce(h.hospitalization_count, 0)::BIGINT AS hospitalization_count
FROM c FULL OUTER JOIN h ON c.month = h.month AND c.ward_name = h.ward_name
"""

MONTHLY_ACTIVITY_REPORT_NULL_SAFE_SQL = MONTHLY_ACTIVITY_REPORT_SQL.replace(
    "ON c.month = h.month AND c.ward_name = h.ward_name",
    "ON c.month IS NOT DISTINCT FROM h.month AND c.ward_name IS NOT DISTINCT FROM h.ward_name")

MONTHLY_CONSULTATIONS_SQL = """
SELECT date_trunc('month', date) AS month, ward_name, count(*)::BIGINT AS consultation_count
FROM (SELECT * FROM patient_evaluation
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
GROUP BY ALL
"""

MONTHLY_HOSPITALIZATIONS_SQL = """
SELECT date_trunc('month', admission_date) AS month, ward_name,
       count(*)::BIGINT AS hospitalization_count
FROM (SELECT * FROM inpatient_registration
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
GROUP BY ALL
"""

PREVIEW_REPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY month ASC NULLS FIRST, ward_name ASC NULLS FIRST,
       consultation_count DESC, hospitalization_count DESC)::INTEGER AS rank
FROM ({MONTHLY_ACTIVITY_REPORT_SQL})
ORDER BY rank LIMIT 10
"""

ACTIVITY_REPORT_FOR_YEAR_SQL = f"""
SELECT * FROM ({MONTHLY_ACTIVITY_REPORT_SQL})
WHERE month >= TIMESTAMP '2024-01-01' AND month < TIMESTAMP '2025-01-01'
"""
