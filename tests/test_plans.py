"""Plan checks: pruned scans, no row-at-a-time Python, no global windows over facts."""

import pytest

from medlake.operators import reports
from medlake.plans import dashboard, harmonise
from medlake.plans import reports as report_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned_and_limited_before_shuffle(spark, tiny):
    plan = _plan(report_jobs.monthly_activity_report(spark, tiny))
    assert "ReadSchema: struct<id:bigint,date:timestamp_ntz,ward_name:string,write_date:timestamp_ntz>" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("job", [report_jobs.monthly_activity_report, harmonise.build_pivot_table,
                                 harmonise.patient_left_join, harmonise.fhir_condition_resource,
                                 dashboard.latest_measure_points, harmonise.dedupe_patients])
def test_no_row_at_a_time_python_udf(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [dashboard.latest_measure_points, harmonise.dedupe_patients,
                                 report_jobs.monthly_activity_report])
def test_no_unpartitioned_window_over_records(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "SinglePartition" not in plan


def test_results_do_not_depend_on_partitioning(spark, odd):
    ev = spark.read.parquet(f"{odd}/patient_evaluation.parquet")
    ir = spark.read.parquet(f"{odd}/inpatient_registration.parquet")
    base = sorted(map(tuple, reports.monthly_activity_report(ev, ir).collect()), key=str)
    spread = sorted(map(tuple, reports.monthly_activity_report(
        ev.repartition(7), ir.repartition(3)).collect()), key=str)
    assert base == spread
