import datetime
import itertools
import os
from collections import defaultdict

from oracle import assert_matches, rows_of
from pyspark.sql import functions as F

from medlake.operators import harmonise, identity, mapped, mapped_pivot
from medlake.plans import hospitals
from medlake.sources.lake import read_table

GIVEN = [c for c in mapped_pivot.FIELDS if c not in ("name", "birth_date")]


def test_mapping_coverage(spark, lake):
    assert_matches(hospitals.mapping_coverage_report(spark, lake), lake, mapped.MAPPING_COVERAGE_SQL)


def test_pivot_equals_combining_records_one_by_one(spark, lake):
    records, mapping, terms = (read_table(spark, lake, t) for t in ("raw_records", "column_mapping", "icd10_terms"))
    rows = [r.asDict() for r in mapped.harmonise(records, mapping, mapped.PIVOT_FIELDS).collect() if r.patient_id]
    texts = spark.createDataFrame([(r["diagnosis"],) for r in rows], "info_diagnosis string")
    codes = {r.diagnosis: r.code for r in harmonise.code_diagnoses(texts, terms).collect()}
    keyed = {(r.source_name, r.table_name) for r in mapping.where(
        "fhir_field = 'id' and column_name in ('patient', 'patient_id')").collect()}
    base, others = [], defaultdict(lambda: defaultdict(list))
    for r in rows:
        r["diagnosis_code"] = codes.get(r["diagnosis"])
        if (r["source_name"], r["table_name"]) in keyed:
            others[r["patient_id"]][r["table_name"]].append(r)
        else:
            base.append(r)
    smallest = {}
    for r in base:
        who = r["name"], r["birth_date"]
        smallest[who] = min(smallest.get(who, r["patient_id"]), r["patient_id"])
    expected = []
    for r in base:
        if None not in (r["name"], r["birth_date"]) and smallest[r["name"], r["birth_date"]] != r["patient_id"]:
            continue
        tables = sorted(others[r["patient_id"]].items(), key=lambda t: ("evaluation" not in t[0].lower(), t[0]))
        for chosen in itertools.product(*(found for _, found in tables)):
            expected.append((r["patient_id"], r["name"], r["birth_date"], *[
                next((x[c] for x in (*chosen, r) if x[c] is not None), None) for c in GIVEN]))
    keys = spark.createDataFrame([r[:3] for r in expected], "patient_id string, name string, birth_date timestamp_ntz")
    keys = {tuple(r)[:3]: r.key for r in keys.withColumn("key", identity.stable_key("patient_id")).collect()}
    expected = [(keys[r[:3]], *r[1:]) for r in expected]
    got = rows_of(hospitals.build_pivot_from_mapping(spark, lake))
    assert sorted(got, key=repr) == sorted(expected, key=repr) and got


def test_raw_zone_tables_of_a_new_hospital(spark, tmp_path):
    born = datetime.datetime(1990, 1, 1)
    people = spark.createDataFrame([(1, "h", "Ana", born), (2, "h", "Ana", born), (3, "h", "Bo", None)],
                                   "id long, source_name string, Called string, Born timestamp_ntz")
    visits = spark.createDataFrame([(7, "h", 1, "neg", 21.5, 2), (8, "h", 1, None, None, None), (9, "h", 3, "pos", 30.0, 1)],
                                   "id long, source_name string, patient long, HIV string, bmi double, Abortions long")
    mapping = spark.createDataFrame(
        [("h", "patient_book", "id", "Patient", "id", None), ("h", "patient_book", "called", "Patient", "name.given", None),
         ("h", "patient_book", "born", "Patient", "birthDate", None), ("h", "visit", "patient", "Patient", "id", None),
         ("h", "visit", "hiv", "Observation", "valueCodeableConcept", "55277-8"),
         ("h", "visit", "bmi", "Observation", "valueQuantity", "39156-5"),
         ("h", "visit", "abortions", "Observation", "valueQuantity", "11612-9")],
        "source_name string, table_name string, column_name string, fhir_resource string, fhir_field string, code string")
    terms = spark.createDataFrame([("A00", "Cholera", "Cholera")], "code_cim10 string, libelle string, lib_long string")
    records = mapped.as_records(people, "patient_book", F.col("id")).union(mapped.as_records(visits, "visit", F.col("id") + 10))
    assert mapped_pivot.write_pivot(records, mapping, terms, f"{tmp_path}/pivot")
    got = spark.read.parquet(f"{tmp_path}/pivot").select("name", "hiv", "bmi", "abortions").collect()
    assert sorted(map(tuple, got), key=repr) == [("Ana", "neg", 21.5, 2), ("Ana", None, None, None), ("Bo", "pos", 30.0, 1)]
    assert not mapped_pivot.write_pivot(records, mapping.where("fhir_field != 'id'"), terms, f"{tmp_path}/none")
    assert not os.path.exists(f"{tmp_path}/none")
