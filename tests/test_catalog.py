import json

import pytest
from oracle import assert_matches

from medlake.operators import catalog as cat_ops
from medlake.operators import mapping as map_ops
from medlake.operators import selection as sel_ops
from medlake.plans import catalog as jobs

CASES = [
    (jobs.list_source_tables, cat_ops.LIST_SOURCE_TABLES_SQL),
    (jobs.list_source_columns, cat_ops.LIST_SOURCE_COLUMNS_SQL),
    (jobs.table_row_counts, cat_ops.TABLE_ROW_COUNTS_SQL),
    (jobs.catalog_entries, cat_ops.CATALOG_ENTRIES_SQL),
    (jobs.table_terms, cat_ops.TABLE_TERMS_SQL),
    (jobs.ingest_failures, cat_ops.INGEST_FAILURES_SQL),
    (jobs.source_status, cat_ops.SOURCE_STATUS_SQL),
    (jobs.read_catalog_json, cat_ops.READ_CATALOG_JSON_SQL),
    (jobs.select_by_allowlist, sel_ops.SELECT_BY_ALLOWLIST_SQL),
    (jobs.select_by_keyword, sel_ops.SELECT_BY_KEYWORD_SQL),
    (jobs.select_by_pattern, sel_ops.SELECT_BY_PATTERN_SQL),
    (jobs.select_tables_to_ingest, sel_ops.SELECT_TABLES_TO_INGEST_SQL),
    (jobs.pending_tables, sel_ops.PENDING_TABLES_SQL),
    (jobs.refresh_table_allowlist, sel_ops.REFRESH_TABLE_ALLOWLIST_SQL),
    (jobs.map_columns_by_rules, map_ops.MAP_COLUMNS_BY_RULES_SQL),
    (jobs.assign_observation_codes, map_ops.ASSIGN_OBSERVATION_CODES_SQL),
    (jobs.resolve_patient_key, map_ops.RESOLVE_PATIENT_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_queries_match_sql(spark, lake, job, sql):
    assert_matches(job(spark, lake), lake, sql)


def test_keyword_selection_small_cases(spark):
    df = spark.createDataFrame(
        [("s", "inpatient_checklist"), ("s", "Hospital_Ward"), ("s", "hospital_bed"),
         ("s", "stock_move")], "source_name string, table_name string")
    got = {r.table_name for r in sel_ops.select_by_keyword(df).collect()}
    assert got == {"inpatient_checklist", "Hospital_Ward"}


def test_refresh_allowlist_is_idempotent(spark, tiny):
    from medlake.sources.lake import read_table
    tables = read_table(spark, tiny, "source_tables")
    once = sel_ops.refresh_allowlist(read_table(spark, tiny, "table_allowlist"), tables)
    twice = sel_ops.refresh_allowlist(once, tables)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_observation_codes_longest_key(spark):
    df = spark.createDataFrame(
        [("s", "t", "birth_weight"), ("s", "t", "HBsAg"), ("s", "t", "hb"), ("s", "t", "name")],
        "source_name string, table_name string, column_name string")
    got = {r.column_name: (r.matched_key, r.code) for r in map_ops.assign_observation_codes(df).collect()}
    assert got == {"birth_weight": ("birth_weight", "8339-4"), "HBsAg": ("hbsag", "5196-1"),
                   "hb": ("hb", "718-7")}


def test_rules_depend_on_table(spark):
    df = spark.createDataFrame(
        [("s", "patient_evaluation", "date"), ("s", "appointment", "date"),
         ("s", "appointment", "Ward_Name"), ("s", "x", "gravida_number")],
        "source_name string, table_name string, column_name string")
    got = {(r.table_name, r.column_name): (r.fhir_resource, r.fhir_field, r.code)
           for r in map_ops.map_columns_by_rules(df).collect()}
    assert got[("patient_evaluation", "date")] == ("Observation", "effectiveDateTime", None)
    assert got[("appointment", "date")] == ("Encounter", "period.start", None)
    assert got[("appointment", "Ward_Name")] == ("Location", "name", None)
    assert got[("x", "gravida_number")] == ("Observation", "valueQuantity", "11612-9")


def test_sample_rows_are_first_distinct_rows(spark, lake):
    from medlake.sources.lake import read_table
    df = jobs.sample_rows(spark, lake)
    got = df.filter("table_name = 'patient'").collect()
    pat = read_table(spark, lake, "patient").distinct().collect()
    by_source = {}
    for r in pat:
        by_source.setdefault(r.source_name, []).append(r)
    expected = {(s, i + 1, r.id, r.write_date)
                for s, rows in by_source.items()
                for i, r in enumerate(sorted(rows, key=lambda r: (r.id, r.write_date))[:10])}
    assert {(r.source_name, r.sample_rank, r.id, r.write_date) for r in got} == expected
    for r in got:
        doc = json.loads(r.row_json)
        assert set(doc) == set(pat[0].asDict())
        assert doc["id"] == r.id
        assert doc["write_date"].startswith(r.write_date.strftime("%Y-%m-%dT%H:%M:%S"))


def test_catalog_json_round_trip(spark, tiny, tmp_path):
    out = str(tmp_path / "catalog")
    entries = jobs.run_write_catalog_json(spark, tiny, out)
    docs = [json.loads(r.entry) for r in entries.collect()]
    assert {"source_name", "table_name", "table_type", "row_count", "columns"} == set(docs[0])
    assert spark.read.text(out).count() == entries.count()
