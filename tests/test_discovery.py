from oracle import assert_matches
from pyspark.sql import functions as F

from medlake.plans import discovery
from medlake.sources import landing
from medlake.sources.lake import CLINICAL_TABLES, read_table


def test_land_raw_tables_counts(spark, lake, tmp_path):
    out = discovery.land_raw_tables(spark, lake, str(tmp_path / "raw"))
    assert_matches(out, lake, discovery.LAND_RAW_TABLES_SQL)


def test_landing_is_an_unchanged_copy_and_repeatable(spark, odd, tmp_path):
    raw = str(tmp_path / "raw")
    discovery.land_raw_tables(spark, odd, raw)
    again = discovery.land_raw_tables(spark, odd, raw)
    assert again.agg(F.sum("row_count")).first()[0] == sum(
        read_table(spark, odd, t).count() for t in CLINICAL_TABLES)
    src = read_table(spark, odd, "patient_evaluation")
    back = spark.read.parquet(f"{raw}/patient_evaluation").select(*src.columns)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_discovery_matches_sql_and_rerun_skips(spark, lake, tmp_path):
    out = str(tmp_path / "run")
    first = discovery.run_discovery(spark, lake, out)
    assert_matches(first, lake, discovery.DISCOVER_SOURCES_SQL)
    docs = spark.read.json(f"{out}/catalog")
    assert "sample_data" in docs.columns
    second = discovery.run_discovery(spark, lake, out)
    assert second.count() == 0


def test_failing_table_is_recorded_and_retried(spark, tiny, tmp_path):
    import shutil
    lake = tmp_path / "lake"
    lake.mkdir()
    import glob
    import os
    for path in glob.glob(os.path.join(tiny, "*.parquet")):
        shutil.copy(path, lake / os.path.basename(path))
    broken = lake / "appointment.parquet"
    good_copy = tmp_path / "appointment.good"
    shutil.move(str(broken), str(good_copy))
    broken.write_bytes(b"not a parquet file")  # made-up corruption for the test
    out = str(tmp_path / "run")
    first = {(r.source_name, r.table_name): r.error for r in
             discovery.run_discovery(spark, str(lake), out).collect()}
    failed = {k for k, e in first.items() if e is not None}
    assert failed and all(t == "appointment" for _, t in failed)
    assert any(e is None for e in first.values())
    assert spark.read.json(f"{out}/failed_tables").count() == len(failed)
    broken.unlink()
    shutil.move(str(good_copy), str(broken))
    second = {(r.source_name, r.table_name): r.error for r in
              discovery.run_discovery(spark, str(lake), out).collect()}
    assert set(second) == failed and all(e is None for e in second.values())


def test_a_failing_source_does_not_stop_the_others(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"s{i % 4}") for i in range(20)], "id long, source_name string")
    table, raw = tmp_path / "t", str(tmp_path / "raw")
    rows.withColumn("kept", F.col("source_name")).write.partitionBy("source_name").parquet(str(table))
    for part in (table / "source_name=s2").glob("part-*"):
        part.write_bytes(b"not a parquet file")  # made-up corruption for the test
    read = lambda: spark.read.schema("id long, source_name string").parquet(str(table))
    failed = landing.land_sources(read, ["s0", "s1", "s2", "s3"], raw, "t")
    assert set(failed) == {"s2"} and failed["s2"]
    assert {(r.source_name, r.row_count) for r in landing.landed_counts(spark, raw, "t").collect()} == {
        ("s0", 5), ("s1", 5), ("s3", 5)}


def test_a_source_without_rows_gets_an_empty_snapshot(spark, tmp_path):
    schema, raw = "id long, source_name string", str(tmp_path / "raw")
    before = spark.createDataFrame([(1, "a/b: c"), (2, "s")], schema)
    assert landing.land_sources(lambda: before, ["a/b: c", "s"], raw, "t") == {}
    assert landing.land_sources(lambda: before.where("id = 2"), ["a/b: c", "s", "new"], raw, "t") == {}
    assert [tuple(r) for r in landing.read_landed(spark, raw, "t", ["id", "source_name"]).collect()] == [(2, "s")]
    assert {p.name for p in (tmp_path / "raw/t").glob("source=*")} == {"source=a%2Fb%3A c", "source=s", "source=new"}


def test_landing_a_source_replaces_only_its_snapshot(spark, tmp_path):
    raw = str(tmp_path / "raw")
    landing.land_table(spark.createDataFrame([(1, "s1"), (2, "s2")],
                                             "id long, source_name string"), raw, "t")
    landing.land_table(spark.createDataFrame([(3, "s1")], "id long, source_name string"), raw, "t")
    assert sorted(tuple(r) for r in landing.read_landed(spark, raw, "t", ["id", "source_name"])
                  .collect()) == [(2, "s2"), (3, "s1")]
