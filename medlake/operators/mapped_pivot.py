"""The wide patient table of hospitals with their own tables, built from the column mapping.

No table or column name stands in the code.  In each hospital the tables whose key is
their own id list the patients; every other table with a patient key is joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators import harmonise, identity, joins, mapped
from medlake.session import stored

FIELDS = {"name": "string", "birth_date": "timestamp_ntz", "date": "timestamp_ntz", "appointment_date": "timestamp_ntz",
          "admission_date": "timestamp_ntz", "weight": "double", "height": "double", "bmi": "double",
          "birth_weight": "double", "hb": "double", "hiv": "string", "ward_name": "string", "diagnosis": "string",
          "diagnosis_code": "string", "gravida": "bigint", "abortions": "bigint", "stillbirths": "bigint"}


def joined_tables(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """The tables with records and a patient key, and their turn to give a value.

    Turns count from 1 within a hospital: tables of evaluations first, then the others,
    each by name.  Tables that list the patients have turn 0.
    """
    tables = (mapped.table_feeds(mapping).where(F.size("key") > 0).select(*mapped.TABLE, "of_patients")
              .join(records.select(*mapped.TABLE).distinct(), mapped.TABLE))
    order = Window.partitionBy("source_name", "of_patients").orderBy(
        ~F.lower("table_name").contains("evaluation"), "table_name")
    return tables.select(*mapped.TABLE, F.when(F.col("of_patients"), 0).otherwise(F.row_number().over(order)).alias("turn"))


def build_pivot(records: DataFrame, mapping: DataFrame, terms: DataFrame, hot_rows: int = joins.HOT_ROWS) -> DataFrame | None:
    """One row per patient record and combination of its records in the hospital's other tables.

    records: record_id, source_name, table_name, cells; tables of the raw zone get this
    form from ``mapped.as_records``.  mapping: what each column means.  terms: the
    diagnosis terminology.  Name and birth date are those of the patient record; every
    other field is the first value among the joined records, the patient record's last.
    Records without a patient are left out.  Re-registered patients are dropped and
    patient_id becomes a stable key, as in the pivot of the standard tables.  Returns
    None when no table has a patient key.
    """
    tables = joined_tables(records, mapping)
    # A hospital maps tens of tables, so this is a small number whatever the rows.
    turns = tables.agg(F.max("turn")).first()[0]
    if turns is None:
        return None
    rows = stored(mapped.harmonise(records, mapping, mapped.PIVOT_FIELDS).where("patient_id is not null")
                  .join(tables, mapped.TABLE), "mapped-records")
    codes = harmonise.code_diagnoses(rows.select(F.col("diagnosis").alias("info_diagnosis")), terms).select(
        "diagnosis", F.col("code").alias("diagnosis_code"))
    # Only records with a diagnosis take part, so those without one do not meet in one task.
    coded = rows.where("diagnosis is not null").join(codes, "diagnosis", "left")
    # Every join below reads its table's rows from here.
    rows = stored(coded.unionByName(rows.where("diagnosis is null"), allowMissingColumns=True), "mapped-records")

    own = ("name", "birth_date")
    given = [c for c in FIELDS if c not in own]
    patients = identity.dedupe(rows.where("turn = 0"), "patient_id")
    base = patients.select("patient_id", identity.stable_key("patient_id").alias("_key"), *own,
                           F.struct(*given).alias("_0"))
    others = [rows.where(F.col("turn") == turn).select("patient_id", F.struct(*given).alias(f"_{turn}"))
              for turn in range(1, turns + 1)]
    wide = joins.chain(base, others, "patient_id", hot_rows=hot_rows) if others else base
    places = [*range(1, turns + 1), 0]
    return wide.select(F.col("_key").alias("patient_id"), *own, *[
        F.coalesce(*[F.col(f"_{i}")[c] for i in places]).cast(FIELDS[c]).alias(c) for c in given])


def write_pivot(records: DataFrame, mapping: DataFrame, terms: DataFrame, path: str) -> bool:
    """Write the wide table, replacing the previous one; without any patient key, write nothing."""
    pivot = build_pivot(records, mapping, terms)
    if pivot is None:
        return False
    pivot.write.mode("overwrite").parquet(path)
    return True
