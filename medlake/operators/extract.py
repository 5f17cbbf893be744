"""Research extract: evaluations in which no patient can be recognised.

Names, days and places are left out or made coarse, and an evaluation is withheld
unless enough patients share what is left of its description.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.operators.harmonise import code_diagnoses, fhir_patients
from medlake.operators.morbidity import chapter
from medlake.operators.similarity import broadcast_if_small
from medlake.operators.versions import latest_versions

LEAST_PATIENTS = 5
GROUP = ["hospital", "year", "gender", "birth_decade"]
NO_BIRTH_DATE = datetime.date(1900, 1, 1)  # typed where the date is unknown
MAX_BROADCAST_GROUPS = 1_000_000


def keyed_digest(value: Column, secret: str) -> Column:
    """A digest that cannot be computed from the value without the secret."""
    inner = F.sha2(F.concat(F.lit(f"inner|{secret}|"), value.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"outer|{secret}|"), inner), 256)


def eligible_evaluations(evaluations: DataFrame, patients: DataFrame) -> DataFrame:
    """Latest versions with a date and a known patient, described by the columns of ``GROUP``."""
    born = F.when(F.col("birth_date") != F.lit(NO_BIRTH_DATE), F.year("birth_date"))
    people = fhir_patients(patients).select(F.col("patient_id").cast("long").alias("patient_id"), "gender",
                                            (born - F.pmod(born, F.lit(10))).alias("birth_decade"))
    e = latest_versions(evaluations, ["patient_id", "source_name", "date", "weight", "height", "hb", "info_diagnosis"])
    return e.where(F.col("date").isNotNull()).join(people, "patient_id").select(
        "patient_id", F.col("source_name").alias("hospital"), F.year("date").alias("year"), "gender", "birth_decade",
        "weight", "height", "hb", "info_diagnosis")


def publishable(eligible: DataFrame, least: int = LEAST_PATIENTS) -> DataFrame:
    """The evaluations whose description at least so many patients share (null equals null).

    Patients are counted per group after their rows are added up, so one with very many
    evaluations counts once and cheaply.  ``eligible`` is read twice; pass a stored table.
    """
    groups = (eligible.select(*GROUP, "patient_id").distinct().groupBy(*GROUP).count()
              .where(F.col("count") >= least).drop("count")).alias("g")
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"g.{c}")) for c in GROUP]
    return eligible.alias("e").join(broadcast_if_small(groups, MAX_BROADCAST_GROUPS), same, "left_semi")


def research_extract(published: DataFrame, terms: DataFrame, secret: str) -> DataFrame:
    """The published columns: patients by keyed digest, diagnoses by chapter of the terminology.

    Only rows with a diagnosis meet the codes, so those without one form no hot key.
    """
    spelled = F.coalesce(F.col("info_diagnosis").rlike(r"[\p{L}\p{N}]"), F.lit(False))
    codes = code_diagnoses(published.where(spelled), terms).select(
        F.col("diagnosis").alias("info_diagnosis"), chapter(F.col("code")).alias("chapter"))
    rows = published.where(spelled).join(codes, "info_diagnosis", "left").unionByName(
        published.where(~spelled).withColumn("chapter", F.lit(None).cast("string")))
    return rows.select(keyed_digest(F.col("patient_id"), secret).alias("patient_key"), *GROUP,
                       "weight", "height", "hb", "chapter")
