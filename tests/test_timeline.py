import datetime as dt

import pytest
from oracle import assert_matches

from medlake.operators import timeline
from medlake.plans import harmonise as jobs


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_timeline_matches_sql(spark, lake, hot_rows):
    # hot_rows=1 sends every patient with 2+ encounters through the hourly path.
    assert_matches(jobs.patient_timeline(spark, lake, hot_rows=hot_rows), lake,
                   timeline.PATIENT_TIMELINE_SQL)


def test_hot_patients_are_ordered_across_hours(spark):
    # One made-up patient with 50 rows, two an hour but for a last one
    # dated far in the future; ids break time ties.
    base = dt.datetime(2024, 1, 1)
    times = [base + dt.timedelta(minutes=30 * (i // 2)) for i in range(49)] + [dt.datetime(9999, 1, 1)]
    rows = [(1, f"e{i:02d}", t) for i, t in enumerate(times)]
    rows += [(2, "x", base)]
    df = spark.createDataFrame(rows, "k long, eid string, t timestamp_ntz")
    out = timeline.ordered_with_previous(df, "k", ["t", "eid"], "t", hot_rows=5)
    got = sorted((r.k, r.seq, r.eid, r.prev_t) for r in out.collect())
    expected = [(1, i + 1, f"e{i:02d}", times[i - 1] if i else None)
                for i in range(50)] + [(2, 1, "x", None)]
    assert got == sorted(expected)


@pytest.mark.parametrize("hot_rows", [1, 100_000])
def test_readmissions_match_sql(spark, lake, hot_rows):
    assert_matches(jobs.readmissions_within_30_days(spark, lake, hot_rows=hot_rows), lake,
                   timeline.READMISSIONS_WITHIN_30_DAYS_SQL)


def test_readmission_window_edges(spark):
    # Made-up stays of one patient: 30 days after discharge counts, 31 does not.
    rows = [(1, 7, "2024-01-01", "2024-01-05", "A"), (2, 7, "2024-02-04", "2024-02-06", "A"),
            (3, 7, "2024-03-08", None, "B"), (4, 7, "2024-03-09", "2024-03-10", "B")]
    df = spark.createDataFrame(rows, "id long, patient_id long, a string, d string, ward_name string") \
        .selectExpr("id", "patient_id", "cast(a as timestamp_ntz) as admission_date",
                    "cast(d as timestamp_ntz) as discharge_date", "ward_name",
                    "timestamp_ntz'2024-12-31 00:00:00' as write_date")
    got = {(r.month.month, r.ward_name): (r.admissions, r.readmissions)
           for r in timeline.readmissions(df).collect()}
    assert got == {(1, "A"): (1, 0), (2, "A"): (1, 1), (3, "B"): (2, 0)}


def test_length_of_stay_matches_sql(spark, lake):
    assert_matches(jobs.length_of_stay(spark, lake), lake, timeline.LENGTH_OF_STAY_SQL)


def test_days_do_not_depend_on_the_session_zone(spark):
    df = spark.sql("select timestamp_ntz'2024-03-30 12:00:00' a, timestamp_ntz'2024-03-31 12:00:00.000001' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Paris"):  # clocks change in Paris that night
            spark.conf.set("spark.sql.session.timeZone", name)
            assert df.select(timeline.days_between("a", "b").alias("d")).first().d == pytest.approx(1 + 1e-6 / 86400, abs=1e-15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
