"""Patient joins that survive a hot key.

A placeholder patient (walk-ins) can own a large share of all evaluations,
and every join here is on the patient key, so that key's rows would all meet
in one task.  The N-way join is therefore written as a chain of inner joins
on (key, salt):

* keys a side lacks get one all-null padding row, which turns outer-join
  semantics into inner joins (a key's rows are the product over sides of
  ``max(rows, 1)``, exactly as a chain of left or full outer joins);
* keys holding more than ``hot_rows`` rows in some side are hot: the side
  holding most of the key's rows has them spread over ``ceil(rows /
  hot_rows)`` salts by a hash of the row, and the
  other sides' rows of that key are copied to each of its salts.  Other keys
  keep salt 0.

Consecutive joins on the same (key, salt) stay co-partitioned, so only each
new side is shuffled, and a hot key's work is split in proportion to its
size.  Rows
with a null key match nothing and are added back as rows of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 10_000


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def hot_keys(sides, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """(key, _side, _buckets) for keys with more than ``hot_rows`` rows in
    some side: the index of the side holding most of them, and the number of
    salts that brings each split near ``hot_rows`` rows.  Counting is one
    partially aggregated pass per side; there are at most rows / hot_rows
    such keys, and the joins against this list are left to adaptive
    execution, which broadcasts it from its measured size."""
    counts = reduce(DataFrame.unionByName, [
        side.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n")).withColumn("_side", F.lit(i))
        for i, side in enumerate(sides)])
    per_key = counts.groupBy(key).agg(F.max("_n").alias("_n"),
                                      F.max_by("_side", F.struct("_n", -F.col("_side")))
                                       .alias("_side"))
    return (per_key.filter(F.col("_n") > hot_rows)
            .select(key, "_side",
                    F.ceil(F.col("_n") / F.lit(max(hot_rows, 1))).cast("long").alias("_buckets")))


def chain(base: DataFrame, others, key: str, how: str = "left",
          hot_rows: int = HOT_ROWS) -> DataFrame:
    """Join ``others`` onto ``base`` in order on ``key``.

    ``how="left"`` keeps every base row (a chain of left outer joins);
    ``how="full"`` keeps keys found in any side (a chain of full outer
    joins).  One-to-many matches multiply rows.  A hot key is split on the
    side that holds most of its rows.
    """
    if how not in ("left", "full"):
        raise ValueError("how is 'left' or 'full'")
    sides = [base] + list(others)
    hot = hot_keys(sides, key, hot_rows)
    with_key = [s.filter(F.col(key).isNotNull()) for s in sides]
    if how == "left":
        keys = _distinct_keys(sides[0], key)
    else:
        keys = reduce(DataFrame.unionByName, [s.select(key) for s in with_key]).distinct()
    prepared = []
    for i, side in enumerate(with_key):
        if not (how == "left" and i == 0):
            missing = keys.join(_distinct_keys(side, key), key, "left_anti")
            side = side.unionByName(missing, allowMissingColumns=True)
        row_columns = side.columns
        side = side.join(hot, key, "left")
        buckets = F.coalesce(F.col("_buckets"), F.lit(1).cast("long"))
        spread = F.array(F.pmod(F.xxhash64(*[F.col(c) for c in row_columns]), buckets))
        copies = F.sequence(F.lit(0).cast("long"), buckets - 1)
        salt = F.explode(F.when(F.col("_side") == i, spread).otherwise(copies))
        prepared.append(side.withColumn("_salt", salt).drop("_buckets", "_side"))
    out = prepared[0]
    for side in prepared[1:]:
        out = out.join(side, [key, "_salt"], "inner")
    out = out.drop("_salt")
    nulls = [sides[0]] if how == "left" else sides
    for side in nulls:
        out = out.unionByName(side.filter(F.col(key).isNull()), allowMissingColumns=True)
    return out


def looked_up(rows: DataFrame, keys: list[str], values: DataFrame, spread: int = 64) -> DataFrame:
    """Join rows to the one row of ``values`` that has their key; rows without one go.

    A key may hold a third of all rows, so its rows are dealt into ``spread`` parts.
    The value is first joined to the parts of each key, then to the rows.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    parts = rows.select(*keys, "_part").distinct().join(values, keys)
    return rows.join(parts, [*keys, "_part"]).drop("_part")


def _latest(table):
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY id ORDER BY write_date DESC) = 1)")


PATIENT_LEFT_JOIN_SQL = f"""
SELECT p.id::VARCHAR AS patient_id, e.id AS evaluation_id, a.id AS appointment_id,
       r.id AS registration_id, g.id AS pregnancy_id
FROM {_latest('patient')} p
LEFT JOIN {_latest('patient_evaluation')} e ON e.patient_id::VARCHAR = p.id::VARCHAR
LEFT JOIN {_latest('appointment')} a ON a.patient_id::VARCHAR = p.id::VARCHAR
LEFT JOIN {_latest('inpatient_registration')} r ON r.patient_id::VARCHAR = p.id::VARCHAR
LEFT JOIN {_latest('patient_pregnancy')} g ON g.patient_id::VARCHAR = p.id::VARCHAR
"""

PATIENT_FULL_OUTER_JOIN_SQL = f"""
WITH p AS (SELECT id::VARCHAR AS k, id AS patient_record_id FROM {_latest('patient')}),
     e AS (SELECT patient_id::VARCHAR AS k, id AS evaluation_id FROM {_latest('patient_evaluation')}),
     a AS (SELECT patient_id::VARCHAR AS k, id AS appointment_id FROM {_latest('appointment')}),
     r AS (SELECT patient_id::VARCHAR AS k, id AS registration_id FROM {_latest('inpatient_registration')}),
     pe AS (SELECT coalesce(p.k, e.k) AS k, patient_record_id, evaluation_id
            FROM p FULL OUTER JOIN e ON p.k = e.k),
     pea AS (SELECT coalesce(pe.k, a.k) AS k, patient_record_id, evaluation_id, appointment_id
             FROM pe FULL OUTER JOIN a ON pe.k = a.k)
SELECT coalesce(pea.k, r.k) AS patient_id, patient_record_id, evaluation_id, appointment_id,
       registration_id
FROM pea FULL OUTER JOIN r ON pea.k = r.k
"""
