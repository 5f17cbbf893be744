import datetime

import pytest
from oracle import assert_matches

from medlake.operators import identity, similarity
from medlake.operators import patients as ops
from medlake.operators.harmonise import code_diagnoses
from medlake.plans import discovery, patients
from medlake.sources import landing


def test_patient_summary(spark, lake):
    assert_matches(patients.patient_summary(spark, lake), lake, ops.PATIENT_SUMMARY_SQL)


def test_ward_occupancy(spark, lake):
    assert_matches(patients.ward_occupancy(spark, lake), lake, ops.WARD_OCCUPANCY_SQL)


def test_patient_key_does_not_depend_on_the_session_time_zone(spark):
    born = [datetime.datetime(2018, 11, 4, hour) for hour in (0, 1)]  # midnight is skipped in São Paulo
    people = spark.createDataFrame([(i, "A", b) for i, b in enumerate(born)],
                                   "id long, name string, birth_date timestamp_ntz")
    keys = {}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            keys[zone] = [r.new_patient_id for r in identity.rekey_stable(people).orderBy("id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert keys["UTC"] == keys["America/Sao_Paulo"] and len(set(keys["UTC"])) == 2


def test_texts_of_older_versions_are_coded_over_several_label_blocks(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 1, "acute fever"), (1, 2, "mild asthma"), (2, 1, None)],
                                 "id long, write_date long, info_diagnosis string")
    terms = spark.createDataFrame([("A1", "Acute fever"), ("B2", "Mild asthma"), ("C3", "Mild asthma"), ("D4", "x")],
                                  "code_cim10 string, lib_long string")
    monkeypatch.setattr(similarity.label_indexes, "__defaults__", (1,))
    assert {r.diagnosis: r.code for r in code_diagnoses(rows, terms).collect()} == {
        "acute fever": "A1", "mild asthma": "B2"}


def test_snapshots_keep_source_names_as_text_and_drop_vanished_sources(spark, tmp_path):
    rows = spark.createDataFrame([(1, "001"), (2, "02")], "id long, source_name string")
    landing.land_table(rows, str(tmp_path), "t")
    landing.land_table(rows.where("id = 1"), str(tmp_path), "t", all_sources=True)
    assert [tuple(r) for r in landing.read_landed(spark, str(tmp_path), "t").collect()] == [(1, "001")]


def test_a_stopped_discovery_does_not_land_a_table_again(spark, tiny, tmp_path, monkeypatch):
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(discovery, "_landed_samples", stop)
        with pytest.raises(KeyboardInterrupt):
            discovery.run_discovery(spark, tiny, str(tmp_path))
    landed = {(r.source_name, r.table_name) for r in spark.read.parquet(f"{tmp_path}/ingest_runs").collect()}
    again = {(r.source_name, r.table_name) for r in discovery.run_discovery(spark, tiny, str(tmp_path)).collect()}
    assert landed and not again & landed
