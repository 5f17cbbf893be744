import datetime
from collections import Counter, defaultdict

import pytest
from oracle import assert_matches, duck
from pyspark.sql import functions as F

from medlake.operators import cleaning, extract, history
from medlake.plans import records


def test_record_history(spark, lake):
    assert_matches(records.record_history(spark, lake), lake, history.RECORD_HISTORY_SQL)


def test_history_gives_any_past_state(spark, tmp_path, odd):
    day = lambda n: datetime.datetime(2024, 1, n)
    rows = [(1, day(1), "a", float("nan")), (1, day(3), "A", float("nan")), (1, day(3), "A", float("nan")),
            (1, day(5), "A", float("nan")), (1, day(9), None, 2.0), (2, day(4), None, None)]
    got = history.record_history(spark.createDataFrame(rows, "id long, write_date timestamp_ntz, name string, x double"))
    assert [(r.id, r.version, r.valid_to, r.changed) for r in got.orderBy("id", "version").collect()] == [
        (1, 1, day(3), []), (1, 2, day(5), ["name"]), (1, 3, day(9), []), (1, 4, None, ["name", "x"]), (2, 1, None, [])]
    at = lambda n: {(r.id, r.name) for r in history.valid_at(got, F.lit(day(n)).cast("timestamp_ntz")).collect()}
    assert at(1) == {(1, "a")} and at(3) == {(1, "A")} and at(10) == {(1, None), (2, None)}
    assert records.run_record_history(spark, odd, str(tmp_path)).count() == records.record_history(spark, odd).count()


def test_clean_evaluations(spark, lake):
    assert_matches(records.clean_evaluations(spark, lake), lake, cleaning.CLEAN_EVALUATIONS_SQL)


def test_corrections_keep_the_typed_value(spark, tmp_path):
    rows = [(1, 70000.0, 1.75, 22.9, 120.0, " NÉGATIF", " chirurgie"), (2, -1.0, float("nan"), 21.0, 12.0, "Pos?", "x "),
            (3, None, 170.0, None, float("inf"), "  ", None), (4, 80.0, 200.0, 20.04, 9.0, "Unknown ", " ")]
    e = spark.createDataFrame([(*r, 7, "s", None, r[0], "") for r in rows],
                              "id long, weight double, height double, bmi double, hb double, hiv string, ward_name string, "
                              "patient_id long, source_name string, date timestamp_ntz, write_date long, info_diagnosis string")
    clean = cleaning.clean_evaluations(e, spark.createDataFrame([(5, "Chirurgie")], "department_id int, name string"))
    got = {r.id: r for r in clean.collect()}
    assert [(got[i].weight, got[i].height, got[i].hb, got[i].hiv, got[i].ward_name) for i in range(1, 5)] == [
        (70.0, 175.0, 12.0, "negative", "Chirurgie"), (None, None, 12.0, "positive", "x"),
        (None, 170.0, None, None, None), (80.0, 200.0, 9.0, "unknown", None)]
    assert [got[i].bmi for i in range(1, 5)] == [pytest.approx(70 / 1.75**2), 21.0, None, 20.0]
    assert {(r.id, r.measure, str(r.typed)) for r in cleaning.corrections(clean).collect()} == {
        (1, "weight", "70000.0"), (1, "height", "1.75"), (1, "hb", "120.0"), (2, "weight", "-1.0"),
        (2, "height", "nan"), (3, "hb", "inf")}


def test_research_extract_withholds_small_groups(spark, lake, tmp_path):
    _, rows = duck(lake, """
        WITH p AS (SELECT * FROM patient QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
             e AS (SELECT * FROM patient_evaluation QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
        SELECT p.id, e.source_name, year(e.date), lower(trim(p.gender)), p.birth_date, e.weight
        FROM e JOIN p ON p.id = e.patient_id""")
    sex = {None: None, "": None, "f": "female", "female": "female", "m": "male", "male": "male"}
    decade = lambda born: None if born is None or born.date() == extract.NO_BIRTH_DATE else born.year // 10 * 10
    rows = [(i, (hospital, year, sex.get(g, "unknown"), decade(born))) for i, hospital, year, g, born, _ in rows if year]
    patients = defaultdict(set)
    for i, group in rows:
        patients[group].add(i)
    expected = Counter(group for _, group in rows if len(patients[group]) >= 5)
    got = records.publish_research_extract(spark, lake).collect()
    assert Counter(tuple(r[c] for c in extract.GROUP) for r in got) == expected
    assert len({r.patient_key for r in got}) == len({i for i, group in rows if group in expected})
    counts = records.run_publish_research_extract(spark, lake, str(tmp_path / "extract"), "made-up secret").first()
    assert tuple(counts) == (len(got), len(rows) - len(got))
