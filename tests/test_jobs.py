import re
import unicodedata

from oracle import assert_matches
from pyspark.sql import functions as F

from medlake.operators import harmonise as harm_ops
from medlake.operators.versions import latest_versions
from medlake.plans import harmonise as jobs
from medlake.sources.lake import read_table


def _nf(s):
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold()).split())


def test_standardise_ward_names_brute_force(spark, lake):
    got = {r.ward_name: (r.department_id, r.department_name)
           for r in jobs.standardise_ward_names(spark, lake).collect()}
    depts = {_nf(r.name): (r.department_id, r.name)
             for r in read_table(spark, lake, "department").collect()}
    names = {r.ward_name for t in ("patient_evaluation", "inpatient_registration")
             for r in read_table(spark, lake, t).select("ward_name").distinct().collect()
             if r.ward_name is not None}
    assert set(got) == names
    for name in names:
        assert got[name] == depts.get(_nf(name), (None, None)), name


def test_standardise_ignores_case_and_spacing_not_accents(spark):
    # Made-up ward spellings for the test.
    ev = spark.createDataFrame([("  pédiatrie ",), ("PÉDIATRIE",), ("Pediatrie",), (None,)],
                               "ward_name string")
    ir = spark.createDataFrame([("Soins   intensifs",)], "ward_name string")
    dept = spark.createDataFrame([(1, "Pédiatrie"), (2, "Soins intensifs")],
                                 "department_id int, name string")
    got = {r.ward_name: r.department_id for r in harm_ops.standardise_wards(ev, ir, dept).collect()}
    assert got == {"  pédiatrie ": 1, "PÉDIATRIE": 1, "Pediatrie": None, "Soins   intensifs": 2}


def test_rekey_random_gives_distinct_uuids(spark, tiny):
    out = jobs.rekey_patients_random(spark, tiny)
    dedup = jobs.dedupe_patients(spark, tiny)
    assert out.count() == dedup.count()
    keys = [r.new_patient_id for r in out.collect()]
    dup_groups = jobs.duplicate_patient_groups(spark, tiny).count()
    if any(r.n_rows > 1 for r in latest_versions(read_table(spark, tiny, "patient"))
           .join(dedup.select("id"), "id", "left_semi")
           .groupBy("name", "birth_date").agg(F.count("*").alias("n_rows")).collect()):
        assert len(set(keys)) == len(keys)
        assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", k)
                   for k in keys)
    else:
        assert sorted(keys) == sorted(str(r.id) for r in out.collect())
    assert dup_groups >= 0


def test_dedupe_is_idempotent(spark, odd):
    from medlake.operators import identity
    once = identity.dedupe(latest_versions(read_table(spark, odd, "patient")))
    twice = identity.dedupe(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_quarantine_splits_records_exactly(spark, odd, tmp_path):
    q, c = str(tmp_path / "quarantine"), str(tmp_path / "clean")
    counts = {(r.table_name, r.reason): r.records
              for r in jobs.run_quarantine(spark, odd, q, c).collect()}
    for t in harm_ops.ORPHAN_TABLES:
        latest = latest_versions(read_table(spark, odd, t))
        bad = spark.read.parquet(f"{q}/{t}")
        good = spark.read.parquet(f"{c}/{t}")
        assert bad.count() + good.count() == latest.count()
        assert bad.count() == sum(v for (tn, _), v in counts.items() if tn == t)
        assert bad.unionByName(good).exceptAll(latest).count() == 0


def test_pivot_written_and_reported(spark, tiny, tmp_path):
    out = str(tmp_path / "pivot")
    written = jobs.run_build_pivot_table(spark, tiny, out)
    assert [f.name for f in written.schema.fields] == [n for n, _ in harm_ops.PIVOT_SCHEMA]
    assert_matches(written, tiny, harm_ops.BUILD_PIVOT_TABLE_SQL)
    assert_matches(jobs.pivot_monthly_activity_report(spark, tiny), tiny,
                   harm_ops.PIVOT_MONTHLY_ACTIVITY_REPORT_SQL)
    report_dir = str(tmp_path / "report")
    report = jobs.run_pivot_monthly_activity_report(spark, out, report_dir)
    assert spark.read.csv(report_dir).count() == report.count()


def test_merge_fields_policies(spark):
    df = spark.createDataFrame([(None, 70.0), (60.0, 80.0)], "w1 double, w2 double")
    first = [r.weight for r in harm_ops.merge_fields(df, {"weight": ["w1", "w2"]}).collect()]
    filled = [r.weight for r in harm_ops.merge_fields(df, {"weight": ["w1", "w2"]},
                                                      "coalesce").collect()]
    assert first == [None, 60.0] and filled == [70.0, 60.0]


def test_conform_casts_and_omits(spark):
    df = spark.createDataFrame([("n/a", 2.7)], "weight string, gravida double")
    out = harm_ops.conform(df)
    assert out.columns == ["weight", "gravida"]
    assert tuple(out.first()) == (None, 2)
