"""Contradictions inside clinical records: dates, stays and counts that cannot all be true."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators.versions import latest_versions

# The dates of each table that cannot lie before the patient's birth.
RECORD_DATES = {"patient_evaluation": "date", "appointment": "appointment_date",
                "inpatient_registration": "admission_date", "patient_pregnancy": "evaluation_date"}
NO_END = "9999-12-31 23:59:59"


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Stays during which the same patient has another one.

    In order of admission, a stay overlaps an earlier one if any of those ends after
    it begins, and a later one if the next begins before it ends.  Both are worked out
    within one patient's day first; only a row per day passes on to the other days,
    so one patient with a large share of all stays is spread over many groups.
    """
    s = (stays.where("patient_id is not null and admission_date is not null")
         .withColumn("ends", F.coalesce("discharge_date", F.lit(NO_END).cast("timestamp_ntz")))
         .where("ends > admission_date").withColumn("day", F.to_date("admission_date")))
    days = s.groupBy("patient_id", "day").agg(F.max("ends").alias("ends"), F.min("admission_date").alias("begins"))
    by_day = Window.partitionBy("patient_id").orderBy("day")
    days = days.select("patient_id", "day", F.lead("begins").over(by_day).alias("next_day"),
                       F.max("ends").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("days_before"))
    in_day = Window.partitionBy("patient_id", "day").orderBy("admission_date", "id")
    return (s.withColumn("next", F.lead("admission_date").over(in_day))
            .withColumn("before", F.max("ends").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
            .join(days, ["patient_id", "day"])
            .where((F.greatest("before", "days_before") > F.col("admission_date"))
                   | (F.coalesce("next", "next_day") < F.col("ends")))
            .select("source_name", "id"))


def failing_records(patients: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(source_name, table_name, id, check) of every check that a record fails, in its latest version."""
    births = latest_versions(patients, ["birth_date"]).where("birth_date is not null").select(
        F.col("id").alias("patient_id"), "birth_date")
    latest = {t: latest_versions(df) for t, df in tables.items()}
    stays, pregnancies = latest["inpatient_registration"], latest["patient_pregnancy"]

    def failed(table, check, rows):
        return rows.select("source_name", F.lit(table).alias("table_name"), "id", F.lit(check).alias("check"))

    dated = reduce(DataFrame.unionByName, [latest[t].select(
        "source_name", F.lit(t).alias("table_name"), "id", "patient_id", F.col(c).alias("happened"))
        for t, c in RECORD_DATES.items()])
    losses = F.coalesce("abortions", F.lit(0)) + F.coalesce("stillbirths", F.lit(0))
    return reduce(DataFrame.unionByName, [
        dated.join(births, "patient_id").where("happened < birth_date").select(
            "source_name", "table_name", "id", F.lit("before_birth").alias("check")),
        failed("inpatient_registration", "discharge_before_admission", stays.where("discharge_date < admission_date")),
        failed("inpatient_registration", "overlapping_stays", overlapping_stays(stays)),
        failed("patient_pregnancy", "losses_exceed_gravida", pregnancies.where(losses > F.col("gravida"))),
    ])


def count_failures(failing: DataFrame) -> DataFrame:
    """Number of failing records per hospital, table and check."""
    return failing.groupBy("source_name", "table_name", "check").agg(F.count("*").alias("failed"))


def _latest(table):
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY id ORDER BY write_date DESC) = 1)")


CLINICAL_CONSISTENCY_SQL = f"""
WITH p AS {_latest('patient')}, r AS {_latest('inpatient_registration')}, g AS {_latest('patient_pregnancy')},
     d AS ({' UNION ALL '.join(f"SELECT source_name, '{t}' AS table_name, patient_id, {c} AS d FROM {_latest(t)}"
                               for t, c in RECORD_DATES.items())}),
     s AS (SELECT *, coalesce(discharge_date, TIMESTAMP '{NO_END}') AS e FROM r WHERE admission_date < coalesce(discharge_date, TIMESTAMP '{NO_END}'))
SELECT d.source_name, d.table_name, 'before_birth' AS "check", count(*) AS failed
FROM d JOIN p ON p.id = d.patient_id AND d.d < p.birth_date GROUP BY ALL
UNION ALL
SELECT d.source_name, d.table_name, d.c, count(*) FROM (
  SELECT source_name, 'inpatient_registration' AS table_name, 'discharge_before_admission' AS c
  FROM r WHERE discharge_date < admission_date
  UNION ALL
  SELECT source_name, 'inpatient_registration', 'overlapping_stays' FROM s
  WHERE EXISTS (SELECT 1 FROM s o WHERE o.patient_id = s.patient_id AND o.id <> s.id
                AND o.admission_date < s.e AND o.e > s.admission_date)
  UNION ALL
  SELECT source_name, 'patient_pregnancy', 'losses_exceed_gravida' FROM g
  WHERE coalesce(abortions, 0) + coalesce(stillbirths, 0) > gravida) d GROUP BY ALL
"""
