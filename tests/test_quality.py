from oracle import assert_matches

from medlake.operators import quality
from medlake.plans import quality as jobs


def test_unit_anomalies_match_sql(spark, lake):
    assert_matches(jobs.measure_unit_anomalies(spark, lake), lake,
                   quality.MEASURE_UNIT_ANOMALIES_SQL)


def test_unit_rules_small_cases(spark):
    # Made-up evaluation versions: the later version of id 1 fixes its weight.
    ev = spark.createDataFrame(
        [(1, "s", 70000.0, 170.0, 12.0, "2024-01-01"), (1, "s", 70.0, 170.0, 12.0, "2024-02-01"),
         (2, "s", 0.0, 1.7, 120.0, "2024-01-01"), (3, "t", None, None, None, "2024-01-01")],
        "id long, source_name string, weight double, height double, hb double, w string") \
        .selectExpr("*", "cast(w as timestamp_ntz) as write_date").drop("w")
    preg = spark.createDataFrame([(5, "s", 3.2)], "id long, source_name string, birth_weight double") \
        .selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' as write_date")
    got = {(r.source_name, r.measure, r.issue): r.records for r in
           quality.unit_anomalies({"patient_evaluation": ev, "patient_pregnancy": preg}).collect()}
    assert got == {("s", "weight", "zero_or_negative"): 1, ("s", "height", "metres"): 1,
                   ("s", "hb", "grams_per_litre"): 1, ("s", "birth_weight", "kilograms"): 1}
