"""Dashboard dataset jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medlake.operators import dashboard
from medlake.plans.reports import monthly_activity_report
from medlake.sources.lake import read_table


def ward_month_heatmap(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Monthly consultations as heatmap cells scaled to [0, 1]."""
    return dashboard.heatmap_cells(monthly_activity_report(spark, lake_dir))


def appointment_state_stacks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Appointment outcomes stacked per ward."""
    return dashboard.appointment_stacks(read_table(spark, lake_dir, "appointment"),
                                        read_table(spark, lake_dir, "department"))


def ward_radar_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each ward's mean weight, height, BMI and haemoglobin scaled to [0, 1]."""
    return dashboard.ward_radar(read_table(spark, lake_dir, "patient_evaluation"))


def latest_measure_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each patient's latest twenty haemoglobin readings."""
    return dashboard.latest_hb_points(read_table(spark, lake_dir, "patient_evaluation"))
