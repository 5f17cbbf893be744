import datetime
import os

import pytest
from oracle import assert_matches

from medlake.plans import discovery
from medlake.sources import increments

ROW = "id long, source_name string, value string, write_date timestamp_ntz"


def at(day):
    return datetime.datetime(2024, 1, day)


def test_changes_match_sql(spark, lake):
    assert_matches(discovery.land_changed_records(spark, lake), lake, increments.CHANGES_SQL)


def test_reruns_land_only_what_is_missing(spark, tmp_path):
    runs = spark.createDataFrame([("a", "visit", at(5), "Success"), ("a", "other", at(9), "success")],
                                 "source_name string, table_name string, started_at timestamp_ntz, status string")
    rows = [(1, "a", "old", at(4)), (1, "a", "new", at(5)), (1, "a", "new", at(5)), (2, "b", "first", at(1))]

    def broken():
        raise OSError("source is gone")

    def land():
        tables = {"bad": broken, "visit": lambda: spark.createDataFrame(rows, ROW)}
        log = {(r.table_name, r.source_name): (r.status, r.row_count) for r in
               increments.land(spark, tables, runs, str(tmp_path)).collect()}
        return log, sorted((r.id, r.value) for r in spark.read.parquet(f"{tmp_path}/visit").collect())

    log, landed = land()
    assert log == {("bad", None): ("failed", None), ("visit", "a"): ("success", 1), ("visit", "b"): ("success", 1)}
    assert landed == [(1, "new"), (2, "first")]
    later = datetime.datetime(2999, 1, 1)
    rows.append((2, "b", "second", later))
    # A run that stopped before it was logged has left these rows.
    spark.createDataFrame(rows[-1:] * 2, ROW).write.parquet(f"{tmp_path}/visit/run=1")
    assert land()[1] == [(1, "new"), (2, "first"), (2, "second")]
    assert land()[1] == [(1, "new"), (2, "first"), (2, "second")]
    assert os.path.exists(f"{tmp_path}/visit/run=2")


def test_only_a_missing_path_means_nothing_was_written(spark, tmp_path):
    assert increments.written(spark, f"{tmp_path}/none", ROW).isEmpty()
    (tmp_path / "broken.parquet").write_text("not a table")  # made up: a damaged file
    with pytest.raises(Exception):
        increments.written(spark, f"{tmp_path}/broken.parquet", ROW).collect()
