"""Data-quality checks on hand-typed clinical measures.

Measures are typed by hand in many hospitals, and unit slips are common:
weights typed in grams or as 0, heights in metres, haemoglobin in g/L, birth
weights in kilograms.  These checks flag such values without correcting
them, so they can be fixed at the source or handled downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.operators.versions import latest_versions

# (table, measure, issue, condition on the value): the plausibility rules,
# in the units the lake expects (kg, cm, g/dL, grams at birth).
UNIT_RULES = (
    ("patient_evaluation", "weight", "zero_or_negative", lambda v: v <= 0),
    ("patient_evaluation", "weight", "grams", lambda v: v > 500),
    ("patient_evaluation", "height", "metres", lambda v: (v > 0) & (v < 3)),
    ("patient_evaluation", "hb", "grams_per_litre", lambda v: v > 30),
    ("patient_pregnancy", "birth_weight", "kilograms", lambda v: (v > 0) & (v < 10)),
)


def unit_anomalies(tables: dict[str, DataFrame]) -> DataFrame:
    """(source_name, table_name, measure, issue, records) for latest-version
    records whose value breaks a plausibility rule; one grouped aggregate
    per table with one conditional count per rule."""
    parts = []
    for table in dict.fromkeys(t for t, _, _, _ in UNIT_RULES):
        rules = [r for r in UNIT_RULES if r[0] == table]
        measures = list(dict.fromkeys(m for _, m, _, _ in rules))
        latest = latest_versions(tables[table], ["source_name", *measures])
        counts = latest.groupBy("source_name").agg(
            *[F.count_if(cond(F.col(m))).alias(f"{m}|{issue}") for _, m, issue, cond in rules])
        items = [F.struct(F.lit(m).alias("measure"), F.lit(issue).alias("issue"),
                          F.col(f"`{m}|{issue}`").alias("records"))
                 for _, m, issue, _ in rules]
        parts.append(counts.select("source_name", F.lit(table).alias("table_name"),
                                   F.inline(F.array(*items))))
    return reduce(DataFrame.unionByName, parts).filter(F.col("records") > 0)


MEASURE_UNIT_ANOMALIES_SQL = """
WITH e AS (SELECT * FROM patient_evaluation
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     g AS (SELECT * FROM patient_pregnancy
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     x AS (SELECT source_name, 'patient_evaluation' AS table_name, 'weight' AS measure,
                  'zero_or_negative' AS issue FROM e WHERE weight <= 0
           UNION ALL SELECT source_name, 'patient_evaluation', 'weight', 'grams' FROM e WHERE weight > 500
           UNION ALL SELECT source_name, 'patient_evaluation', 'height', 'metres' FROM e
                     WHERE height > 0 AND height < 3
           UNION ALL SELECT source_name, 'patient_evaluation', 'hb', 'grams_per_litre' FROM e WHERE hb > 30
           UNION ALL SELECT source_name, 'patient_pregnancy', 'birth_weight', 'kilograms' FROM g
                     WHERE birth_weight > 0 AND birth_weight < 10)
SELECT source_name, table_name, measure, issue, count(*)::BIGINT AS records FROM x GROUP BY ALL
"""
