import datetime
import itertools
import math
import random
import re
from collections import Counter

from medlake.operators import linkage
from medlake.plans import patients
from medlake.sources.lake import read_table

SCHEMA = "id long, source_name string, name string, birth_date timestamp_ntz, write_date timestamp_ntz"
DAY = datetime.datetime(1980, 5, 1)


def _trigrams(name):
    form = f" {' '.join(re.findall(r'[^\W_]+', name.lower()))} "
    return Counter(form[i:i + 3] for i in range(len(form) - 2))


def _similarity(a, b):
    norm = math.sqrt(sum(n * n for n in a.values())) * math.sqrt(sum(n * n for n in b.values()))
    return round(sum(n * b[t] for t, n in a.items()) / norm, 6) if norm else 0


def _expected(rows):
    """Compare the latest version of every record with every other one."""
    latest = {r[0]: r for r in sorted(rows, key=lambda r: r[4])}
    person = {i: i for i in latest}
    days = {}
    for i, (_, _, name, birth, _) in latest.items():
        if name is not None and birth is not None and birth.date() != datetime.date(1900, 1, 1):
            days.setdefault(birth.date(), []).append((i, _trigrams(name)))
    for day in days.values():
        for (i, a), (j, b) in itertools.combinations(day, 2):
            if _similarity(a, b) > 0.7 and person[i] != person[j]:
                old, new = max(person[i], person[j]), min(person[i], person[j])
                person = {k: new if p == old else p for k, p in person.items()}
    size = Counter(person.values())
    return sorted((i, latest[i][1], p, size[p]) for i, p in person.items())


def test_links_equal_comparing_all_records(spark, lake):
    rows = read_table(spark, lake, "patient").select("id", "source_name", "name", "birth_date", "write_date").collect()
    got = patients.link_patients_across_hospitals(spark, lake).collect()
    assert sorted(map(tuple, got)) == _expected(list(map(tuple, rows)))


def test_one_birth_day_for_all_is_split(spark):
    draw = random.Random(3)
    # Invented names of few syllables, so that many are alike and some only through others.
    names = [" ".join("".join(draw.choices(["ka", "mo", "li", "ra", "tu", "ben"], k=3)) for _ in range(2)) for _ in range(250)]
    names += [None, "", "--", "Ka-Mo  LI", "kamo li", names[0].upper().replace(" ", " , ")]
    rows = [(i, f"h{i % 3}", name, DAY + datetime.timedelta(hours=i % 24), DAY) for i, name in enumerate(names)]
    rows += [(1, "h1", "older", DAY, DAY - datetime.timedelta(1)), rows[5], (900, "h", names[0], None, DAY),
             (901, "h", names[0], datetime.datetime(1900, 1, 1), DAY)]
    got = linkage.link_patients(spark.createDataFrame(rows, SCHEMA), block_rows=20)
    assert sorted(map(tuple, got.collect())) == _expected(rows)


def test_no_patients(spark):
    assert linkage.link_patients(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_merged_patients_keep_their_whole_history(spark, tmp_path):
    def at(day):
        return datetime.datetime(2024, 1, day)

    people = spark.createDataFrame(
        [(1, "a", "Ana Lopes", DAY, "x", at(1)), (5, "b", "ana lopez", DAY, " F ", at(2)), (7, "b", " ", DAY, "m", at(3)),
         (5, "b", "old", DAY, "m", at(1)), (9, "a", "Bo", None, None, at(1))],
        "id long, source_name string, name string, birth_date timestamp_ntz, gender string, write_date timestamp_ntz")
    visits = spark.createDataFrame([(1, 1, at(1)), (2, 5, at(1)), (2, 5, at(2)), (3, 77, at(1)), (4, None, at(1)), (5, 9, at(1))],
                                   "id long, patient_id long, write_date timestamp_ntz")
    people.write.parquet(f"{tmp_path}/lake/patient.parquet")
    for name in patients.VISITS.values():
        visits.write.parquet(f"{tmp_path}/lake/{name}.parquet")
    merged = patients.run_merge_linked_patients(spark, f"{tmp_path}/lake", f"{tmp_path}/out")
    got = merged.select("person_id", "name", "birth_date", "gender", "records", "sources", "evaluations", "pregnancies")
    assert sorted(map(tuple, got.collect())) == [
        (1, "ana lopez", DAY.date(), "female", 2, 2, 2, 2), (7, None, DAY.date(), "male", 1, 1, 0, 0),
        (9, "Bo", None, None, 1, 1, 1, 1)]
    moved = read_table(spark, f"{tmp_path}/out", "appointment").select("id", "patient_id")
    assert sorted(map(tuple, moved.collect()), key=str) == [(1, 1), (2, 1), (2, 1), (3, 77), (4, None), (5, 9)]


def test_each_record_of_a_known_patient_counts_once(spark, tiny):
    merged = patients.merge_linked_patients(spark, tiny).groupBy().sum(*patients.VISITS).first()
    known = read_table(spark, tiny, "patient").select("id").distinct().withColumnRenamed("id", "patient_id")
    assert list(merged) == [read_table(spark, tiny, name).join(known, "patient_id").select("id").distinct().count()
                            for name in patients.VISITS.values()]


def test_names_are_compared_where_they_meet(spark):
    names = spark.createDataFrame([(1, DAY.date(), " ana lopes "), (2, DAY.date(), " ana lopez "), (3, DAY.date(), " bo ")],
                                  "node long, day date, form string")
    pairs = linkage.similar_names(names)
    assert [tuple(p) for p in pairs.collect()] == [(1, 2)]
    # No further join brings the names to each pair.
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1


def test_visits_of_all_tables_are_joined_once(spark, tiny):
    people = read_table(spark, tiny, "patient")
    persons = people.selectExpr("id", "id as person_id").distinct()
    tables = {column: read_table(spark, tiny, name) for column, name in patients.VISITS.items()}
    joins = [linkage.merge_patients(people, persons, some)._jdf.queryExecution().optimizedPlan().toString().count("Join ")
             for some in ({"evaluations": tables["evaluations"]}, tables)]
    assert joins[0] == joins[1]
