import json

import pytest

from medlake.operators import harmonise, mapping
from medlake.sources.lake import read_table


def test_mapping_json_round_trip(spark, tiny, tmp_path):
    rules = mapping.map_columns_by_rules(read_table(spark, tiny, "source_columns"))
    out = str(tmp_path / "mapping")
    mapping.write_mapping_json(rules, out)
    back = mapping.read_mapping_json(spark, out)
    key = lambda r: (r.source_name, r.table_name, r.column_name.lower())
    expected = sorted((key(r), r.fhir_resource, r.fhir_field, r.code) for r in rules.collect())
    got = sorted((key(r), r.fhir_resource, r.fhir_field, r.code) for r in back.collect())
    assert got == expected


def test_single_object_mapping_file_with_empty_table(spark, tmp_path):
    # A made-up mapping document in the nested single-object layout.
    doc = {"h1": {"patient": {"id": {"fhir_resource": "Patient", "fhir_field": "id",
                                     "code": None}},
                  "ehr_mail": {}}}
    path = tmp_path / "mapping.json"
    path.write_text(json.dumps(doc, indent=2))
    rows = mapping.read_mapping_json(spark, str(path), whole_files=True).collect()
    assert [(r.table_name, r.column_name, r.fhir_field) for r in rows] == [("patient", "id", "id")]


def test_terminology_csv_and_header_checks(spark, tmp_path):
    # Made-up terminology rows; the null label must not shift the next code.
    path = tmp_path / "terms.csv"
    path.write_text("code_cim10;libelle;lib_long\nA00;;\nB01;var.;varicella\n", encoding="utf-8")
    terms = harmonise.read_terminology_csv(spark, str(path))
    got = [(r.code, r.label) for r in harmonise.prepare_terminology(terms).collect()]
    assert got == [("B01", "varicella")]
    chapters = tmp_path / "chapters.csv"
    chapters.write_text("Chapitre;Codes;Titre\nI;A00-B99;Infections\n", encoding="utf-8")
    with pytest.raises(ValueError):
        harmonise.prepare_terminology(harmonise.read_terminology_csv(spark, str(chapters)))
