import pytest
from oracle import assert_matches

from medlake.operators import harmonise as harm_ops
from medlake.operators import joins as join_ops
from medlake.plans import harmonise as jobs


@pytest.mark.parametrize("hot_rows", [2, 1_000_000])
def test_salted_and_plain_joins_match_sql(spark, lake, hot_rows):
    # hot_rows=2 makes every patient with 3+ evaluations hot, so the salted
    # path is exercised; a huge threshold gives the plain path.
    assert_matches(jobs.patient_left_join(spark, lake, hot_rows=hot_rows), lake,
                   join_ops.PATIENT_LEFT_JOIN_SQL)
    assert_matches(jobs.patient_full_outer_join(spark, lake, hot_rows=hot_rows), lake,
                   join_ops.PATIENT_FULL_OUTER_JOIN_SQL)


def test_salted_pivot_matches_sql(spark, odd):
    assert_matches(jobs.build_pivot_table(spark, odd, hot_rows=2), odd,
                   harm_ops.BUILD_PIVOT_TABLE_SQL)


def test_one_to_many_multiplies_rows(spark):
    base = spark.createDataFrame([("7",), ("8",)], "k string")
    ev = spark.createDataFrame([("7", 1), ("7", 2)], "k string, e int")
    adm = spark.createDataFrame([("7", 10), ("7", 11), ("7", 12), (None, 13)], "k string, a int")
    for hot in (0, 100):
        rows = join_ops.chain(base, [ev, adm], "k", how="left", hot_rows=hot).collect()
        assert len([r for r in rows if r.k == "7"]) == 6
        assert [(r.e, r.a) for r in rows if r.k == "8"] == [(None, None)]
        full = join_ops.chain(base, [ev, adm], "k", how="full", hot_rows=hot).collect()
        assert len(full) == 8 and any(r.k is None and r.a == 13 for r in full)
