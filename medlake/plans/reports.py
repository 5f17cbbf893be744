"""Report jobs over the lake: the monthly activity report and its variants."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import morbidity, reports
from medlake.sources.lake import read_table


def monthly_consultations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Consultations per month and ward."""
    return reports.monthly_consultations(read_table(spark, lake_dir, "patient_evaluation"))


def monthly_hospitalizations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Hospital admissions per month and ward."""
    return reports.monthly_hospitalizations(
        read_table(spark, lake_dir, "inpatient_registration"))


def monthly_morbidity_by_chapter(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cases and patients per month and ICD-10 chapter, from the free-text diagnoses."""
    return morbidity.monthly_morbidity(read_table(spark, lake_dir, "patient_evaluation"),
                                       read_table(spark, lake_dir, "icd10_terms"))


def monthly_activity_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Consultations and hospitalisations per month and ward; null keys never
    match, so a null month or ward gives a row of its own per side."""
    return reports.monthly_activity_report(
        read_table(spark, lake_dir, "patient_evaluation"),
        read_table(spark, lake_dir, "inpatient_registration"))


def monthly_activity_report_null_safe(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The monthly activity report with null matched as equal: one row per
    (month, ward) pair, nulls included."""
    return reports.monthly_activity_report(
        read_table(spark, lake_dir, "patient_evaluation"),
        read_table(spark, lake_dir, "inpatient_registration"), null_safe=True)


def preview_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """First ten rows of the monthly activity report in a fixed order."""
    return reports.preview(monthly_activity_report(spark, lake_dir))


def activity_report_for_year(spark: SparkSession, lake_dir: str, year: int = 2024) -> DataFrame:
    """One calendar year of the report, for the dashboard's year selector."""
    if not 2022 <= year <= 2025:
        raise ValueError("year must be between 2022 and 2025")
    return reports.filter_year(monthly_activity_report(spark, lake_dir), year)


def run_monthly_activity_report(spark: SparkSession, lake_dir: str, output_path: str) -> DataFrame:
    """Compute the report and write it as header-less CSV, replacing earlier output."""
    report = monthly_activity_report(spark, lake_dir)
    reports.write_report(report, output_path)
    return report


def main(argv=None) -> None:
    """Stand-alone job: ``python -m medlake.plans.reports LAKE_DIR OUTPUT``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("lake_dir")
    parser.add_argument("output")
    parser.add_argument("--null-safe", action="store_true")
    args = parser.parse_args(argv)
    from medlake.session import get_session
    spark = get_session("monthly-activity-report")
    report = (monthly_activity_report_null_safe if args.null_safe
              else monthly_activity_report)(spark, args.lake_dir)
    reports.write_report(report, args.output)


if __name__ == "__main__":
    main()


def monthly_activity_by_department(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The monthly activity report per department rather than per typed ward
    name: each ward name is replaced by the department of the same normal
    form (case, spacing and Unicode composition ignored), or kept as typed
    when no department matches.  Months and wards are matched null-safe, so
    each (month, ward) pair is one row."""
    from pyspark.sql import functions as F

    from medlake.operators import harmonise
    from medlake.operators.versions import latest_versions
    evaluations = read_table(spark, lake_dir, "patient_evaluation")
    registrations = read_table(spark, lake_dir, "inpatient_registration")
    wards = harmonise.standardise_wards(evaluations, registrations,
                                        read_table(spark, lake_dir, "department"))

    def standardised(df, ts):
        latest = latest_versions(df, [ts, "ward_name"])
        return (latest.join(wards, "ward_name", "left")
                .select(ts, F.coalesce("department_name", "ward_name").alias("ward_name")))

    return reports.combine_metrics(
        reports.monthly_counts(standardised(evaluations, "date"), "date", "consultation_count"),
        reports.monthly_counts(standardised(registrations, "admission_date"), "admission_date",
                               "hospitalization_count"),
        null_safe=True)
