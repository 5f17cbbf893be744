"""Harmonisation jobs: identities, joins, FHIR resources, coding and the pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.functions.vocab import CLINICAL_KEYWORDS
from medlake.operators import harmonise, identity, joins, reports, similarity
from medlake.operators.versions import latest_versions
from medlake.sources.lake import read_table


def _t(spark, lake_dir, name):
    return read_table(spark, lake_dir, name)


def _latest_patients(spark, lake_dir):
    return latest_versions(_t(spark, lake_dir, "patient"))


def duplicate_patient_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Identities (name, birth date) carried by more than one patient record."""
    return identity.duplicate_groups(
        latest_versions(_t(spark, lake_dir, "patient"), ["name", "birth_date"]))


def dedupe_patients(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Patients without re-registrations; incomplete identities all kept."""
    return identity.dedupe(_latest_patients(spark, lake_dir)).select(
        "id", "source_name", "name", "birth_date", "gender", "create_date", "write_date")


def dedupe_patients_reference(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Deduplication with null identities grouped, as the original job did."""
    return identity.dedupe(_latest_patients(spark, lake_dir), group_nulls=True).select(
        "id", "source_name", "name", "birth_date", "gender", "create_date", "write_date")


def rekey_patients(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A stable identity-derived key for every patient record."""
    p = latest_versions(_t(spark, lake_dir, "patient"), ["name", "birth_date"])
    return identity.rekey_stable(p).select("id", "name", "birth_date", "new_patient_id")


def rekey_patients_random(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The original conditional random re-keying after deduplication."""
    p = identity.dedupe(latest_versions(_t(spark, lake_dir, "patient"), ["name", "birth_date"]))
    return identity.rekey_random(p).select("id", "name", "birth_date", "new_patient_id")


def _record_ids(spark, lake_dir, table, alias):
    return latest_versions(_t(spark, lake_dir, table), ["patient_id"]).select(
        F.col("patient_id").cast("string").alias("patient_id"), F.col("id").alias(alias))


def patient_left_join(spark: SparkSession, lake_dir: str,
                      hot_rows: int = joins.HOT_ROWS) -> DataFrame:
    """Patients with their evaluations, appointments, admissions and pregnancies."""
    base = latest_versions(_t(spark, lake_dir, "patient"), []).select(
        F.col("id").cast("string").alias("patient_id"))
    others = [_record_ids(spark, lake_dir, "patient_evaluation", "evaluation_id"),
              _record_ids(spark, lake_dir, "appointment", "appointment_id"),
              _record_ids(spark, lake_dir, "inpatient_registration", "registration_id"),
              _record_ids(spark, lake_dir, "patient_pregnancy", "pregnancy_id")]
    return joins.chain(base, others, "patient_id", how="left", hot_rows=hot_rows).select(
        "patient_id", "evaluation_id", "appointment_id", "registration_id", "pregnancy_id")


def patient_full_outer_join(spark: SparkSession, lake_dir: str,
                            hot_rows: int = joins.HOT_ROWS) -> DataFrame:
    """Patients found in any of patient, evaluation, appointment, admission."""
    base = latest_versions(_t(spark, lake_dir, "patient"), []).select(
        F.col("id").cast("string").alias("patient_id"), F.col("id").alias("patient_record_id"))
    others = [_record_ids(spark, lake_dir, "patient_evaluation", "evaluation_id"),
              _record_ids(spark, lake_dir, "appointment", "appointment_id"),
              _record_ids(spark, lake_dir, "inpatient_registration", "registration_id")]
    return joins.chain(base, others, "patient_id", how="full", hot_rows=hot_rows).select(
        "patient_id", "patient_record_id", "evaluation_id", "appointment_id", "registration_id")


def standardise_ward_names(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed ward names mapped to departments, ignoring case and spacing."""
    return harmonise.standardise_wards(_t(spark, lake_dir, "patient_evaluation"),
                                       _t(spark, lake_dir, "inpatient_registration"),
                                       _t(spark, lake_dir, "department"))


def fhir_patient_resource(spark: SparkSession, lake_dir: str) -> DataFrame:
    """FHIR-style Patient rows."""
    return harmonise.fhir_patients(_t(spark, lake_dir, "patient"))


def fhir_encounter_resource(spark: SparkSession, lake_dir: str) -> DataFrame:
    """FHIR-style Encounter rows from appointments and admissions."""
    return harmonise.fhir_encounters(_t(spark, lake_dir, "appointment"),
                                     _t(spark, lake_dir, "inpatient_registration"),
                                     _t(spark, lake_dir, "department"))


def fhir_condition_resource(spark: SparkSession, lake_dir: str) -> DataFrame:
    """FHIR-style Condition rows with terminology codes."""
    return harmonise.fhir_conditions(_t(spark, lake_dir, "patient_evaluation"),
                                     _t(spark, lake_dir, "icd10_terms"))


def fhir_observation_resource(spark: SparkSession, lake_dir: str) -> DataFrame:
    """FHIR-style Observation rows in long form."""
    return harmonise.fhir_observations(_t(spark, lake_dir, "patient_evaluation"),
                                       _t(spark, lake_dir, "patient_pregnancy"))


def quarantine_orphan_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Counts of records pointing to no patient, per table and reason."""
    tables = {name: _t(spark, lake_dir, name) for name in harmonise.ORPHAN_TABLES}
    return harmonise.orphan_counts(tables, _t(spark, lake_dir, "patient"))


def run_quarantine(spark: SparkSession, lake_dir: str, quarantine_dir: str,
                   clean_dir: str) -> DataFrame:
    """Write orphan records unchanged to one quarantine table per source
    table and the other records to the clean zone; return the counts."""
    patients = _t(spark, lake_dir, "patient")
    for name in harmonise.ORPHAN_TABLES:
        records = _t(spark, lake_dir, name)
        (harmonise.orphan_records(records, patients).drop("reason")
         .write.mode("overwrite").parquet(f"{quarantine_dir}/{name}"))
        (harmonise.clean_records(records, patients)
         .write.mode("overwrite").parquet(f"{clean_dir}/{name}"))
    return quarantine_orphan_records(spark, lake_dir)


def upsert_latest_evaluations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each evaluation once, in its latest version."""
    return latest_versions(_t(spark, lake_dir, "patient_evaluation"))


def prepare_terminology(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Clean (code, label) list of the diagnosis terminology."""
    return harmonise.prepare_terminology(_t(spark, lake_dir, "icd10_terms"))


def code_diagnoses_trigram(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct diagnoses coded by their lexically nearest terminology label."""
    return harmonise.code_diagnoses(_t(spark, lake_dir, "patient_evaluation"),
                                    _t(spark, lake_dir, "icd10_terms"))


def select_tables_by_trigram_similarity(spark: SparkSession, lake_dir: str,
                                        threshold: float = 0.6) -> DataFrame:
    """Catalogued tables lexically close to a clinical keyword."""
    return similarity.select_tables_by_trigram_similarity(
        _t(spark, lake_dir, "source_tables"), _t(spark, lake_dir, "source_columns"),
        CLINICAL_KEYWORDS, threshold)


def _pivot(spark, lake_dir, ward_policy, hot_rows=joins.HOT_ROWS):
    return harmonise.build_pivot(
        _t(spark, lake_dir, "patient"), _t(spark, lake_dir, "patient_evaluation"),
        _t(spark, lake_dir, "appointment"), _t(spark, lake_dir, "inpatient_registration"),
        _t(spark, lake_dir, "patient_pregnancy"), _t(spark, lake_dir, "icd10_terms"),
        ward_policy=ward_policy, hot_rows=hot_rows)


def build_pivot_table(spark: SparkSession, lake_dir: str,
                      hot_rows: int = joins.HOT_ROWS) -> DataFrame:
    """The wide patient table (ward from the evaluation)."""
    return _pivot(spark, lake_dir, "first", hot_rows)


def build_pivot_table_coalesce(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The wide patient table with the ward filled from the first table having one."""
    return _pivot(spark, lake_dir, "coalesce")


def run_build_pivot_table(spark: SparkSession, lake_dir: str, output_path: str,
                          ward_policy: str = "first") -> DataFrame:
    """Build and write the pivot table as Parquet, replacing the previous one."""
    pivot = _pivot(spark, lake_dir, ward_policy)
    harmonise.write_pivot(pivot, output_path)
    return spark.read.parquet(output_path)


def pivot_monthly_activity_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The monthly report over pivot rows, fan-out included, as the original
    job computed it.  The pivot is written to a fresh folder under the shared
    checkpoint folder first, which also cuts the long lineage."""
    from medlake.session import fresh_run_dir
    pivot = run_build_pivot_table(spark, lake_dir, fresh_run_dir(spark, "pivot"))
    return reports.pivot_activity_report(pivot)


def run_pivot_monthly_activity_report(spark: SparkSession, pivot_path: str,
                                      output_path: str) -> DataFrame:
    """Report job over a written pivot: CSV without header, replacing output."""
    report = reports.pivot_activity_report(spark.read.parquet(pivot_path))
    reports.write_report(report, output_path)
    return report


def patient_timeline(spark: SparkSession, lake_dir: str, hot_rows: int | None = None) -> DataFrame:
    """Each patient's appointments and admissions in order, with the days
    since the previous encounter."""
    from medlake.operators import timeline
    return timeline.patient_timeline(_t(spark, lake_dir, "appointment"),
                                     _t(spark, lake_dir, "inpatient_registration"),
                                     hot_rows if hot_rows is not None else timeline.HOT_ROWS)


def readmissions_within_30_days(spark: SparkSession, lake_dir: str,
                                hot_rows: int | None = None) -> DataFrame:
    """Admissions and 30-day readmissions per month and ward."""
    from medlake.operators import timeline
    return timeline.readmissions(_t(spark, lake_dir, "inpatient_registration"),
                                 hot_rows=hot_rows if hot_rows is not None else timeline.HOT_ROWS)


def length_of_stay(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Inpatient stay lengths per month of discharge and ward."""
    from medlake.operators import timeline
    return timeline.length_of_stay(_t(spark, lake_dir, "inpatient_registration"))
