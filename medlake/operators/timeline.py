"""Patient timelines: each patient's encounters in order, with the gap since
the previous one (the basis of readmission analysis).

Ordering rows per patient is a window over the patient key, which puts all of
a patient's rows in one task.  Patients with more than ``hot_rows`` rows (a
walk-in placeholder, say) are ordered hour by hour instead: rows are numbered
within each hour, offset by the row counts of the hours before, and the first
row of an hour takes its previous row from the last hour that has any.  The
hours of a calendar are bounded, so no task holds a whole hot patient, and an
outlying date adds only one more hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators.versions import latest_versions

HOT_ROWS = 100_000


def days_between(start: str, end: str) -> Column:
    """Days from one time to another, in whatever zone the session works.

    Both carry no time zone, so a day has 24 hours, also when the clocks change."""
    length = F.col(end).cast("timestamp_ntz") - F.col(start).cast("timestamp_ntz")
    micros = (length.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")
    return micros / F.lit(86_400_000_000.0)


def encounters(appointments: DataFrame, registrations: DataFrame) -> DataFrame:
    """(patient_id, encounter_id, class, start) of latest-version
    appointments and admissions with a patient and a start time."""
    a = latest_versions(appointments, ["patient_id", "appointment_date"]).select(
        "patient_id", F.concat(F.lit("appointment/"), F.col("id").cast("string")).alias("encounter_id"),
        F.lit("ambulatory").alias("class"), F.col("appointment_date").alias("start"))
    r = latest_versions(registrations, ["patient_id", "admission_date"]).select(
        "patient_id", F.concat(F.lit("inpatient/"), F.col("id").cast("string")).alias("encounter_id"),
        F.lit("inpatient").alias("class"), F.col("admission_date").alias("start"))
    return (a.unionByName(r)
            .filter(F.col("patient_id").isNotNull() & F.col("start").isNotNull()))


def ordered_with_previous(df: DataFrame, key: str, order, carry: str,
                          hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``seq`` (1-based position by ``order`` within ``key``) and
    ``prev_<carry>`` (``carry`` of the previous row, null for the first).
    ``order`` must be a total order within a key and begin with a timestamp."""
    order = list(order)
    prev = f"prev_{carry}"
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    flagged = df.join(sizes, key)
    cold = flagged.filter(F.col("_n") <= hot_rows).drop("_n")
    w = Window.partitionBy(key).orderBy(*order)
    cold = cold.select("*", F.row_number().over(w).alias("seq"),
                       F.lag(carry).over(w).alias(prev))

    hour = F.unix_date(F.col(order[0]).cast("date")) * 24 + F.hour(order[0])
    hot = flagged.filter(F.col("_n") > hot_rows).drop("_n").withColumn("_hour", hour)
    wl = Window.partitionBy(key, "_hour").orderBy(*order)
    local = hot.select("*", F.row_number().over(wl).alias("_lrn"),
                       F.lag(carry).over(wl).alias("_lprev"))
    wh = Window.partitionBy(key).orderBy("_hour")
    hours = hot.groupBy(key, "_hour").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max_by(carry, F.struct(*order)).alias("_last")).select(
        key, "_hour",
        F.coalesce(F.sum("_cnt").over(wh.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_last").over(wh).alias("_before"))
    hot = (local.join(hours, [key, "_hour"])
           .withColumn("seq", F.col("_offset") + F.col("_lrn"))
           .withColumn(prev, F.when(F.col("_lrn") == 1, F.col("_before"))
                       .otherwise(F.col("_lprev")))
           .select(*df.columns, F.col("seq").cast("int").alias("seq"), prev))
    return cold.select(*df.columns, "seq", prev).unionByName(hot)


def patient_timeline(appointments: DataFrame, registrations: DataFrame,
                     hot_rows: int = HOT_ROWS) -> DataFrame:
    """Each patient's encounters in order of (start, encounter_id), with
    ``days_since_previous`` (null for a patient's first encounter)."""
    enc = encounters(appointments, registrations)
    seq = ordered_with_previous(enc, "patient_id", ["start", "encounter_id"], "start", hot_rows)
    gap = days_between("prev_start", "start")
    return seq.select("patient_id", "seq", "encounter_id", "class", "start",
                      gap.alias("days_since_previous"))


PATIENT_TIMELINE_SQL = """
WITH a AS (SELECT * FROM appointment
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     r AS (SELECT * FROM inpatient_registration
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     e AS (SELECT patient_id, 'appointment/' || id AS encounter_id, 'ambulatory' AS class,
                  appointment_date AS start FROM a
           UNION ALL
           SELECT patient_id, 'inpatient/' || id, 'inpatient', admission_date FROM r)
SELECT patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY start, encounter_id)::INTEGER AS seq,
       encounter_id, class, start,
       (epoch_us(start) - epoch_us(lag(start) OVER (PARTITION BY patient_id
                                                    ORDER BY start, encounter_id)))
         / 86400000000.0 AS days_since_previous
FROM e WHERE patient_id IS NOT NULL AND start IS NOT NULL
"""


READMISSION_DAYS = 30


def readmissions(registrations: DataFrame, days: int = READMISSION_DAYS,
                 hot_rows: int = HOT_ROWS) -> DataFrame:
    """Admissions and readmissions per (month of admission, ward_name).

    Over latest-version registrations with a patient and an admission date,
    ordered per patient by (admission_date, id): an admission is a
    readmission when the patient's previous admission has a discharge date
    and this admission starts 0 to ``days`` days after it."""
    r = latest_versions(registrations, ["patient_id", "admission_date", "discharge_date",
                                        "ward_name"]).filter(
        F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull())
    seq = ordered_with_previous(r, "patient_id", ["admission_date", "id"], "discharge_date",
                                hot_rows)
    gap = days_between("prev_discharge_date", "admission_date")
    readmitted = F.col("prev_discharge_date").isNotNull() & (gap >= 0) & (gap <= days)
    return (seq.groupBy(F.date_trunc("month", F.col("admission_date")).alias("month"), "ward_name")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count_if(readmitted).alias("readmissions")))


READMISSIONS_WITHIN_30_DAYS_SQL = """
WITH r AS (SELECT * FROM inpatient_registration
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     s AS (SELECT admission_date, ward_name,
                  lag(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date, id) AS prev
           FROM r WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL)
SELECT date_trunc('month', admission_date) AS month, ward_name, count(*)::BIGINT AS admissions,
       count(*) FILTER (WHERE prev IS NOT NULL
                          AND (epoch_us(admission_date) - epoch_us(prev)) / 86400000000.0 BETWEEN 0 AND 30
                       )::BIGINT AS readmissions
FROM s GROUP BY ALL
"""


def length_of_stay(registrations: DataFrame) -> DataFrame:
    """Inpatient stays per (month of discharge, ward_name) over latest-version
    registrations with both dates: the number of stays, their mean and
    longest length in days, and, counted apart, stays whose discharge is
    recorded before the admission (kept out of the lengths)."""
    r = latest_versions(registrations, ["admission_date", "discharge_date", "ward_name"]).filter(
        F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull())
    days = days_between("admission_date", "discharge_date")
    valid = days >= 0
    return (r.groupBy(F.date_trunc("month", F.col("discharge_date")).alias("month"), "ward_name")
            .agg(F.count_if(valid).alias("stays"),
                 F.avg(F.when(valid, days)).alias("mean_days"),
                 F.max(F.when(valid, days)).alias("max_days"),
                 F.count_if(~valid).alias("negative_stays")))


LENGTH_OF_STAY_SQL = """
WITH r AS (SELECT * FROM inpatient_registration
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     s AS (SELECT discharge_date, ward_name,
                  (epoch_us(discharge_date) - epoch_us(admission_date)) / 86400000000.0 AS days
           FROM r WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL)
SELECT date_trunc('month', discharge_date) AS month, ward_name,
       count(*) FILTER (WHERE days >= 0)::BIGINT AS stays,
       avg(days) FILTER (WHERE days >= 0) AS mean_days,
       max(days) FILTER (WHERE days >= 0) AS max_days,
       count(*) FILTER (WHERE days < 0)::BIGINT AS negative_stays
FROM s GROUP BY ALL
"""
