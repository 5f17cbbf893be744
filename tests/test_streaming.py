import datetime
import os

import pytest
from oracle import rows_of

from medlake.operators import dashboard, reports
from medlake.operators.versions import latest_versions
from medlake.streaming import jobs
from medlake.streaming.versions import BucketedTable


def _split(spark, src, folder, parts, seed):
    """Write the table's rows shuffled into ``parts`` files, one file per
    micro-batch, so later versions can arrive before earlier ones."""
    df = spark.read.parquet(src)
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed)):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return df


def _same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(rows_of(a), key=key) == sorted(rows_of(b, a.columns), key=key)


@pytest.fixture()
def split_evaluations(spark, odd, tmp_path):
    src = f"{odd}/patient_evaluation.parquet"
    folder = str(tmp_path / "ev")
    df = _split(spark, src, folder, 4, seed=7)
    return df, folder + "/*"


def test_upsert_stream_equals_batch_latest(spark, split_evaluations, tmp_path):
    df, path = split_evaluations
    out = str(tmp_path / "upsert")
    jobs.upsert_evaluations(spark, path, out, max_files_per_trigger=1)
    _same(jobs.curated_evaluations(spark, out, jobs.ddl(df.schema)), latest_versions(df))


def test_points_stream_equals_batch(spark, split_evaluations, tmp_path):
    df, path = split_evaluations
    out = str(tmp_path / "points")
    jobs.latest_points_stream(spark, path, out, max_files_per_trigger=1)
    _same(jobs.current_points(spark, out), dashboard.latest_hb_points(df))


def test_activity_stream_resumes_from_checkpoint(spark, odd, tmp_path):
    ev_dir, ir_dir = str(tmp_path / "ev"), str(tmp_path / "ir")
    ev = _split(spark, f"{odd}/patient_evaluation.parquet", ev_dir + "_all", 4, seed=3)
    ir = _split(spark, f"{odd}/inpatient_registration.parquet", ir_dir + "_all", 4, seed=5)
    os.makedirs(ev_dir)
    os.makedirs(ir_dir)
    out = str(tmp_path / "activity")
    # First run sees half of the files, the second run (same checkpoint) the rest.
    for rnd in (range(0, 2), range(2, 4)):
        for i in rnd:
            os.rename(f"{ev_dir}_all/part{i:03d}", f"{ev_dir}/part{i:03d}")
            os.rename(f"{ir_dir}_all/part{i:03d}", f"{ir_dir}/part{i:03d}")
        jobs.activity_stream(spark, ev_dir + "/*", ir_dir + "/*", out, max_files_per_trigger=1)
    _same(jobs.current_report(spark, out), reports.monthly_activity_report(ev, ir))


ROW = "id long, write_date long, value string"


def test_merging_is_order_free_and_rewrites_only_touched_buckets(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame(values, ROW)

    table = BucketedTable(spark, str(tmp_path / "t"), ROW, ["id"], buckets=8)
    table.merge(rows(*[(i, 1, "first") for i in range(100)]), 0)
    assert set(table.manifest()) == set(range(8))
    batch = rows((3, 2, "newer"), (3, 0, "older"), (4, 0, "older"))
    for _ in range(2):  # the second time is a replay
        table.merge(batch, 1)
        assert sum(v == 1 for v in table.manifest().values()) == len(table.touched(batch)) <= 2
        assert {r.id: r.value for r in table.read().collect()} == {i: "newer" if i == 3 else "first" for i in range(100)}
    touched = table.touched(rows((3, 0, "")))
    table.merge(rows((3, 3, "last")), 2)
    table.merge(rows((3, 4, "end")), 3)
    left = {int(p.parent.name[2:]) for p in (tmp_path / "t" / "data").glob(f"v=*/bucket={touched.pop()}")}
    assert left == {1, 2, 3}  # batch 0's rows of this bucket are no longer needed
    assert table.read(before=2).where("id = 3").first().value == "newer"
    with pytest.raises(ValueError, match="8 buckets"):
        BucketedTable(spark, str(tmp_path / "t"), ROW, ["id"], buckets=4).read()


def test_reading_that_moves_to_another_patient(spark, tmp_path):
    at = lambda day: datetime.datetime(2024, 1, day)
    schema = "id long, patient_id long, date timestamp_ntz, hb double, write_date timestamp_ntz"
    first = [(i, 1, at(1 + i), float(i), at(1)) for i in range(25)]
    then = [(24, 2, at(25), 24.0, at(2)), (23, 1, at(24), None, at(2)), (22, 1, at(2), 7.0, at(3))]
    source, out = tmp_path / "in", str(tmp_path / "out")
    for number, rows in enumerate((first, then, [(24, 1, at(25), 5.0, at(1))])):  # stopped and resumed each time
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/part{number}")
        jobs.latest_points_stream(spark, f"{source}/*", out)
    _same(jobs.current_points(spark, out), dashboard.latest_hb_points(spark.read.parquet(f"{source}/*")))
