"""Patient and ward overviews for the web application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import linkage, patients
from medlake.session import stored
from medlake.sources.lake import read_table


def patient_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per patient record, with the latest known values and the number of visits."""
    return patients.patient_summary(*(read_table(spark, lake_dir, t) for t in (
        "patient", "patient_evaluation", "appointment", "inpatient_registration")))


def ward_occupancy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Inpatients present per ward and day."""
    return patients.ward_occupancy(read_table(spark, lake_dir, "inpatient_registration"))


VISITS = {"evaluations": "patient_evaluation", "appointments": "appointment",
          "admissions": "inpatient_registration", "pregnancies": "patient_pregnancy"}


def link_patients_across_hospitals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each patient record with the id of its person, found by birth day and similar name."""
    return linkage.link_patients(read_table(spark, lake_dir, "patient"))


def merge_linked_patients(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One master record per person across hospitals, with the size of the person's clinical history."""
    persons = stored(link_patients_across_hospitals(spark, lake_dir), "persons")
    return linkage.merge_patients(read_table(spark, lake_dir, "patient"), persons,
                                  {column: read_table(spark, lake_dir, name) for column, name in VISITS.items()})


def run_merge_linked_patients(spark: SparkSession, lake_dir: str, output_dir: str) -> DataFrame:
    """Write the merge as a lake of its own: the master records (``person``), which records were merged into
    which person (``person_records``), and the clinical tables with their patient_id replaced by the person's."""
    output_dir = output_dir.rstrip("/")
    link_patients_across_hospitals(spark, lake_dir).write.mode("overwrite").parquet(f"{output_dir}/person_records.parquet")
    persons = read_table(spark, output_dir, "person_records")
    clinical = {column: read_table(spark, lake_dir, name) for column, name in VISITS.items()}
    for column, name in VISITS.items():
        linkage.with_person_ids(clinical[column], persons).write.mode("overwrite").parquet(f"{output_dir}/{name}.parquet")
    linkage.merge_patients(read_table(spark, lake_dir, "patient"), persons, clinical).write.mode("overwrite").parquet(
        f"{output_dir}/person.parquet")
    return read_table(spark, output_dir, "person")
