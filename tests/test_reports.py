import datetime as dt

from oracle import assert_matches

from medlake.operators import reports
from medlake.plans import reports as jobs


def test_monthly_activity_report_matches_sql(spark, lake):
    df = jobs.monthly_activity_report(spark, lake)
    assert df.columns == ["month", "ward_name", "consultation_count", "hospitalization_count"]
    assert_matches(df, lake, reports.MONTHLY_ACTIVITY_REPORT_SQL)


def test_null_safe_report_matches_sql(spark, lake):
    assert_matches(jobs.monthly_activity_report_null_safe(spark, lake), lake,
                   reports.MONTHLY_ACTIVITY_REPORT_NULL_SAFE_SQL)


def test_single_side_counts_match_sql(spark, lake):
    assert_matches(jobs.monthly_consultations(spark, lake), lake, reports.MONTHLY_CONSULTATIONS_SQL)
    assert_matches(jobs.monthly_hospitalizations(spark, lake), lake,
                   reports.MONTHLY_HOSPITALIZATIONS_SQL)


def test_preview_and_year_match_sql(spark, lake):
    assert_matches(jobs.preview_report(spark, lake), lake, reports.PREVIEW_REPORT_SQL)
    assert_matches(jobs.activity_report_for_year(spark, lake), lake,
                   reports.ACTIVITY_REPORT_FOR_YEAR_SQL)


def test_counts_sum_to_distinct_ids(spark, tiny):
    df = jobs.monthly_activity_report(spark, tiny)
    from pyspark.sql import functions as F
    totals = df.agg(F.sum("consultation_count"), F.sum("hospitalization_count")).first()
    ev = spark.read.parquet(f"{tiny}/patient_evaluation.parquet").select("id").distinct().count()
    ir = spark.read.parquet(f"{tiny}/inpatient_registration.parquet").select("id").distinct().count()
    assert tuple(totals) == (ev, ir)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def test_null_keys_never_match(spark):
    # Small hand-made visits: null months and null wards give rows of their own.
    rows = [("2024-01-05", "2024-01-06", "A"), ("2024-01-20", None, "A"),
            ("2024-01-31", "2024-02-01", "B"), (None, "2024-02-10", "B"),
            ("2024-02-02", "2024-02-03", None)]
    visits = spark.createDataFrame([(_ts(a), _ts(b), w) for a, b, w in rows],
                                   "date timestamp_ntz, admission_date timestamp_ntz, ward_name string")
    got = [((r.month.strftime("%Y-%m") if r.month else None), r.ward_name,
            r.consultation_count, r.hospitalization_count)
           for r in reports.pivot_activity_report(visits).collect()]
    expected = [("2024-01", "A", 2, 1), ("2024-01", "B", 1, 0), ("2024-02", "B", 0, 2),
                ("2024-02", None, 1, 0), ("2024-02", None, 0, 1), (None, "A", 0, 1),
                (None, "B", 1, 0)]
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_report_written_as_headerless_csv(spark, tiny, tmp_path):
    out = str(tmp_path / "report")
    jobs.run_monthly_activity_report(spark, tiny, out)
    jobs.run_monthly_activity_report(spark, tiny, out)  # replaces, not appends
    back = spark.read.csv(out, header=False)
    assert back.count() == jobs.monthly_activity_report(spark, tiny).count()
    assert back.first()[0] != "month"


def test_report_by_department_brute_force(spark, lake):
    import unicodedata
    from collections import Counter

    def nf(s):
        return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold())
                        .split())

    depts = {nf(r.name): r.name for r in spark.read.parquet(f"{lake}/department.parquet").collect()}

    def latest(table):
        best = {}
        for r in spark.read.parquet(f"{lake}/{table}.parquet").collect():
            if r.id not in best or r.write_date > best[r.id].write_date:
                best[r.id] = r
        return best.values()

    def month(ts):
        return None if ts is None else ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0)

    def ward(w):
        return None if w is None else depts.get(nf(w), w)

    c = Counter((month(r.date), ward(r.ward_name)) for r in latest("patient_evaluation"))
    h = Counter((month(r.admission_date), ward(r.ward_name))
                for r in latest("inpatient_registration"))
    expected = {k: (c.get(k, 0), h.get(k, 0)) for k in set(c) | set(h)}
    got = {(r.month.replace(tzinfo=None) if r.month else None, r.ward_name):
           (r.consultation_count, r.hospitalization_count)
           for r in jobs.monthly_activity_by_department(spark, lake).collect()}
    assert got == expected
