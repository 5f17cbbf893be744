"""Record history: every version of a clinical record, when it was valid and what it changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY, WRITTEN = "id", "write_date"


def record_history(records: DataFrame) -> DataFrame:
    """Each version of each record with ``version``, ``valid_from``, ``valid_to`` and ``changed``.

    Versions of an id are numbered from 1 in order of write_date; each is valid until
    the next is written, the latest without end.  ``changed`` names the columns that
    differ from the version before (two nulls, or two NaN, do not differ).  Rows equal
    in id and write_date are copies and count once.  All steps share one shuffle by id.
    """
    order = Window.partitionBy(KEY).orderBy(WRITTEN)
    values = sorted(c for c in records.columns if c not in (KEY, WRITTEN))
    versions = (records.withColumn("_earlier", F.lag(WRITTEN).over(order))
                .where(~F.col(WRITTEN).eqNullSafe(F.col("_earlier"))).drop("_earlier"))
    before = F.col("_before")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(before[c]), c) for c in values]))
    return versions.select(
        "*", F.row_number().over(order).alias("version"), F.col(WRITTEN).alias("valid_from"),
        F.lead(WRITTEN).over(order).alias("valid_to"), F.lag(F.struct(*values)).over(order).alias("_before"),
    ).withColumn("changed", F.when(before.isNull(), F.array().cast("array<string>")).otherwise(changed)).drop("_before")


def valid_at(history: DataFrame, time: Column) -> DataFrame:
    """The records as they were at a time; a record not yet written then is left out."""
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


_COLUMNS = {
    "patient": "birth_date create_date gender name source_name",
    "patient_evaluation": "bmi create_date date hb height hiv info_diagnosis patient_id source_name ward_name weight",
    "appointment": "appointment_date create_date department_id patient_id source_name state",
    "inpatient_registration": "admission_date create_date discharge_date patient_id source_name state ward_name",
    "patient_pregnancy": "abortions birth_height birth_weight create_date evaluation_date gravida patient_id "
                         "source_name stillbirths",
}
RECORD_HISTORY_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, id, row_number() OVER w AS version, write_date AS valid_from,
       lead(write_date) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{', '.join(
           f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in columns.split())}],
           lambda x: x IS NOT NULL) END AS changed
FROM (SELECT DISTINCT ON (id, write_date) * FROM {table})
WINDOW w AS (PARTITION BY id ORDER BY write_date)""" for table, columns in _COLUMNS.items())
