import numpy as np
import pytest

from medlake.operators import embedding
from medlake.plans import mapping as jobs


class FixedEncoder:
    """Maps known texts to given vectors (others to zero), for exact scores."""

    def __init__(self, table, dim):
        self.table, self.dim = table, dim

    def __call__(self, texts):
        return np.array([self.table.get(t, [0.0] * self.dim) for t in texts], dtype=np.float64)


def test_threshold_inclusive_for_tables_exclusive_for_columns(spark):
    # cosine of (0.6, 0.8) with (1, 0) is exactly 0.6; with a 0.6 cut-off the
    # table selection keeps it and column matching (strictly above) drops it.
    enc = FixedEncoder({"ward": [1.0, 0.0], "t1": [0.6, 0.8], "id": [1.0, 0.0],
                        "c1": [0.6, 0.8]}, 2)
    tables = spark.createDataFrame([("s", "t1")], "source_name string, table_name string")
    columns = spark.createDataFrame([("s", "t1", "c1", "text", 1)],
                                    "source_name string, table_name string, column_name string, "
                                    "data_type string, ordinal int")
    kept = embedding.select_by_similarity(tables, columns.limit(0), ["ward"], 0.6, enc).collect()
    assert [(r.table_name, round(r.score, 6)) for r in kept] == [("t1", 0.6)]
    matched = embedding.match_columns(columns, 0.6, fields=("id",), encoder=enc).collect()
    assert matched == []


def test_nearest_breaks_ties_by_order_and_matches_brute_force(spark, tiny):
    enc = embedding.HashedTrigramEncoder(64)
    terms = spark.read.parquet(f"{tiny}/icd10_terms.parquet").filter("lib_long is not null")
    texts = spark.read.parquet(f"{tiny}/patient_evaluation.parquet").select("info_diagnosis")
    got = {r.text: (r.match, r.score)
           for r in embedding.nearest(texts, terms, "code_cim10", "lib_long", "code_cim10", enc)
           .collect()}
    ref = sorted(terms.collect(), key=lambda r: r.code_cim10)
    mat = enc([r.lib_long for r in ref]).astype(np.float64)
    for text, (match, score) in list(got.items())[:200]:
        v = enc([text])[0].astype(np.float64)
        sims = mat @ v / np.where(np.linalg.norm(mat, axis=1) * np.linalg.norm(v) > 0,
                                  np.linalg.norm(mat, axis=1) * np.linalg.norm(v), 1)
        best = int(np.argmax(np.round(sims, 6)))
        assert score == pytest.approx(sims[best], abs=1e-9)
        if sims[best] > 0:
            assert match == ref[best].code_cim10


def test_refine_rules_use_type_families(spark):
    rows = [("s", "appointment", "ward_name", "character varying", "name", 0.9),
            ("s", "patient_evaluation", "date", "date", "effectiveDateTime", 0.9),
            ("s", "patient_pregnancy", "birth_weight", "double precision", "valueQuantity", 0.9),
            ("s", "patient_pregnancy", "birth_weight", "text", "valueQuantity", 0.9),
            ("s", "inpatient_registration", "id", "bigint", "id", 0.9),
            ("s", "patient", "id", "bigint", "id", 0.9)]
    df = spark.createDataFrame(rows, "source_name string, table_name string, column_name string, "
                                     "data_type string, matched_field string, score double")
    got = {(r.table_name, r.column_name, r.fhir_resource, r.fhir_field, r.code)
           for r in embedding.refine_matches(df).collect()}
    assert got == {("appointment", "ward_name", "Location", "name", None),
                   ("patient_evaluation", "date", "Observation", "effectiveDateTime", None),
                   ("patient_pregnancy", "birth_weight", "Observation", "valueQuantity", "8339-4"),
                   ("patient", "id", "Patient", "id", None)}


def test_mapping_prefers_similarity_and_fills_up_by_rules(spark):
    enc = FixedEncoder({"gender": [1.0, 0.0], "sexe": [1.0, 0.0]}, 2)
    columns = spark.createDataFrame(
        [("s", "patient", "sexe", "text", 1), ("s", "patient", "birth_date", "date", 2),
         ("s", "patient", "zzz", "text", 3), ("s", "inpatient_registration", "id", "bigint", 1)],
        "source_name string, table_name string, column_name string, data_type string, ordinal int")
    got = {(r.column_name, r.fhir_resource, r.fhir_field, r.method)
           for r in embedding.generate_mapping(columns, enc).collect()}
    assert got == {("sexe", "Patient", "gender", "similarity"),
                   ("birth_date", "Patient", "birthDate", "rules")}


def test_embedding_jobs_on_odd_rows(spark, odd):
    read = lambda name: spark.read.parquet(f"{odd}/{name}.parquet")
    texts = {r[0] for r in read("patient_evaluation").select("info_diagnosis").distinct().collect()} - {None}
    vectors = jobs.embed_texts(spark, odd).collect()
    assert {r.text for r in vectors if r.kind == "diagnosis"} == texts
    assert len({(r.kind, r.text) for r in vectors}) == len(vectors)
    coded = jobs.code_diagnoses(spark, odd).collect()
    assert {r.diagnosis for r in coded} - {None} == texts
    assert all(r.code == "UNKNOWN" or r.score > 0.7 for r in coded)
    tables = {(r.source_name, r.table_name) for r in read("source_tables").collect()}
    chosen = jobs.select_by_similarity(spark, odd).collect()
    assert chosen and all((r.source_name, r.table_name) in tables and r.score > 0.599 for r in chosen)
    matched = {(r.source_name, r.table_name, r.column_name) for r in jobs.match_columns(spark, odd).collect()}
    refined = {(r.source_name, r.table_name, r.column_name) for r in jobs.refine_matches(spark, odd).collect()}
    mapped = {(r.source_name, r.table_name, r.column_name) for r in jobs.generate_fhir_mapping(spark, odd).collect()}
    assert refined and refined <= matched and refined <= mapped


def test_code_diagnoses_null_and_unknown(spark):
    enc = FixedEncoder({"varicella": [1.0, 0.0], "zzzz": [0.0, 1.0]}, 2)
    terms = spark.createDataFrame([("A00", None), ("B01", "varicella")],
                                  "code_cim10 string, lib_long string")
    texts = spark.createDataFrame([("varicella",), ("zzzz",), (None,)], "d string")
    got = {r.diagnosis: r.code for r in embedding.code_diagnoses(texts, "d", terms, encoder=enc)
           .collect()}
    assert got == {"varicella": "B01", "zzzz": "UNKNOWN"}
