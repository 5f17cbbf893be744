"""One row per patient, and the beds that patients occupy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators.versions import latest_versions

LATEST_VALUES = {"weight": "weight", "height": "height", "hb": "hb",
                 "diagnosis": "info_diagnosis", "ward_name": "ward_name"}


def patient_summary(patients: DataFrame, evaluations: DataFrame, appointments: DataFrame,
                    admissions: DataFrame) -> DataFrame:
    """Each patient record once, with its latest known values and number of visits.

    Every value is taken by itself from the latest evaluation that has it.  The
    visits are aggregated per patient before any join, so a patient with very many
    of them is no skewed key.
    """
    place = F.struct("date", "id")  # a null date sorts before every other
    values = latest_versions(evaluations, ["patient_id", "date", *LATEST_VALUES.values()]).groupBy("patient_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(name) for name, c in LATEST_VALUES.items()],
        F.count("*").alias("evaluations"))
    booked = latest_versions(appointments, ["patient_id"]).groupBy("patient_id").agg(F.count("*").alias("appointments"))
    stays = latest_versions(admissions, ["patient_id", "admission_date"]).groupBy("patient_id").agg(
        F.count("*").alias("admissions"), F.max("admission_date").alias("last_admission"))
    out = latest_versions(patients, ["source_name", "name", "birth_date"]).withColumn("patient_id", F.col("id"))
    for visits in (values, booked, stays):
        out = out.join(visits, "patient_id", "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select("id", "source_name", "name", "birth_date", *LATEST_VALUES,
                      number("evaluations"), number("appointments"), number("admissions"), "last_admission")


def ward_occupancy(admissions: DataFrame) -> DataFrame:
    """Inpatients present per ward and day: day, ward_name, inpatients.

    A stay counts from its admission day to the day before its discharge; one
    without discharge counts to the last day on record.  Arrivals less departures
    are added up per ward and day first, so the running total sees one row per day
    and ward, however many stays there are.
    """
    stays = latest_versions(admissions, ["ward_name", "admission_date", "discharge_date"]).select(
        "ward_name", F.to_date("admission_date").alias("arrival"), F.to_date("discharge_date").alias("departure"))
    last = stays.agg(F.greatest(F.max("arrival"), F.max("departure")).alias("last"))
    stays = stays.where("arrival is not null and (departure is null or departure > arrival)")
    change = (stays.select("ward_name", F.col("arrival").alias("day"), F.lit(1).alias("n"))
              .union(stays.where("departure is not null").select("ward_name", "departure", F.lit(-1)))
              .groupBy("ward_name", "day").agg(F.sum("n").alias("n")))
    by_ward = Window.partitionBy("ward_name").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_ward), 1), "last")
    return (change.crossJoin(F.broadcast(last))  # one row
            .select("ward_name", "day", until.alias("until"), F.sum("n").over(by_ward).alias("inpatients"))
            .where("inpatients > 0")
            .select(F.explode(F.sequence("day", "until")).alias("day"), "ward_name", "inpatients"))


def _latest(table):
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY id ORDER BY write_date DESC) = 1)")


_VALUE = "(SELECT arg_max({c}, (coalesce(date, TIMESTAMP '0001-01-01'), id)) FROM e WHERE patient_id = p.id AND {c} IS NOT NULL)"

PATIENT_SUMMARY_SQL = f"""
WITH p AS {_latest('patient')}, e AS {_latest('patient_evaluation')},
     a AS {_latest('appointment')}, r AS {_latest('inpatient_registration')}
SELECT id, source_name, name, birth_date,
       {', '.join(f'{_VALUE.format(c=c)} AS {name}' for name, c in LATEST_VALUES.items())},
       (SELECT count(*) FROM e WHERE patient_id = p.id) AS evaluations,
       (SELECT count(*) FROM a WHERE patient_id = p.id) AS appointments,
       (SELECT count(*) FROM r WHERE patient_id = p.id) AS admissions,
       (SELECT max(admission_date) FROM r WHERE patient_id = p.id) AS last_admission
FROM p
"""

WARD_OCCUPANCY_SQL = f"""
WITH r AS {_latest('inpatient_registration')},
     last AS (SELECT greatest(max(admission_date), max(discharge_date))::DATE AS d FROM r),
     s AS (SELECT ward_name, admission_date::DATE AS a,
                  coalesce(discharge_date::DATE, (SELECT d + 1 FROM last)) AS b FROM r)
SELECT (a + i::INTEGER)::DATE AS day, ward_name, count(*) AS inpatients
FROM s, range(0, (b - a)::BIGINT) t(i)
GROUP BY ALL
"""
