"""Dashboard datasets: heatmap cells, stacked bars, radar profiles, live series.

Charts need global scales (minimum, maximum, largest total).  Those are one
small aggregate each, fetched as scalars and applied as literals, so no
unpartitioned window or cross join runs over the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators.reports import MONTHLY_ACTIVITY_REPORT_SQL
from medlake.operators.versions import latest_versions


def heatmap_cells(report: DataFrame) -> DataFrame:
    """Cells (x = month as YYYY-MM, y = ward, value = consultations) with
    each value's position between the overall minimum and maximum."""
    cells = (report.filter(F.col("month").isNotNull() & F.col("ward_name").isNotNull())
                   .select(F.date_format("month", "yyyy-MM").alias("x"),
                           F.col("ward_name").alias("y"),
                           F.col("consultation_count").cast("bigint").alias("value")))
    lo, hi = cells.agg(F.min("value"), F.max("value")).first()
    if lo is None or hi == lo:
        position = F.lit(None).cast("double")
    else:
        position = (F.col("value") - F.lit(lo)) / F.lit(float(hi - lo))
    return cells.withColumn("position", position.cast("double"))


STACK_CATEGORIES = ("success", "failed", "neutral")


def appointment_category(state) -> F.Column:
    s = F.lower(F.trim(state))
    return (F.when(s == "done", "success")
             .when(s.isin("cancelled", "no_show"), "failed")
             .otherwise("neutral"))


def stacked_series(df: DataFrame, label: str, category: str,
                   categories=STACK_CATEGORIES) -> DataFrame:
    """Per label and category (fixed order): value, lower and upper offsets
    of the stack, and the largest label total on every row.  Counting is one
    grouped aggregate with one sum per category."""
    sums = [F.sum(F.when(F.col(category) == c, 1).otherwise(0)).cast("bigint").alias(c)
            for c in categories]
    per_label = df.groupBy(label).agg(*sums)
    total = sum((F.col(c) for c in categories[1:]), F.col(categories[0]))
    max_total = per_label.agg(F.max(total)).first()[0]
    rows, lower = [], F.lit(0).cast("bigint")
    for c in categories:
        rows.append(F.struct(F.lit(c).alias("category"), F.col(c).alias("value"),
                             lower.alias("lower"), (lower + F.col(c)).alias("upper")))
        lower = lower + F.col(c)
    return (per_label.select(F.col(label).alias("label"), F.inline(F.array(*rows)))
            .withColumn("max_total", F.lit(max_total).cast("bigint")))


def appointment_stacks(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """Appointment outcomes stacked per ward (department name)."""
    a = latest_versions(appointments, ["department_id", "state"])
    dept = F.broadcast(departments.select("department_id", F.col("name").alias("label")))
    labelled = a.join(dept, "department_id", "left").select(
        "label", appointment_category(F.col("state")).alias("category"))
    return stacked_series(labelled, "label", "category")


RADAR_AXES = ("weight", "height", "bmi", "hb")


def radar_profile(df: DataFrame, entity: str, axes=RADAR_AXES) -> DataFrame:
    """One row per entity and axis: the entity's mean scaled by the axis
    maximum over entities, at angle 2*pi*i/n."""
    means = df.filter(F.col(entity).isNotNull()).groupBy(entity).agg(
        *[F.avg(a).alias(a) for a in axes])
    maxima = means.agg(*[F.max(a).alias(a) for a in axes]).first()
    n = len(axes)
    rows = []
    for i, a in enumerate(axes):
        top = maxima[a]
        value = (F.col(a) / F.lit(float(top))) if top is not None and top > 0 \
            else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(a).alias("axis"), F.lit(i).alias("axis_index"),
                             value.cast("double").alias("value"),
                             F.lit(2 * math.pi * i / n).alias("angle")))
    return means.select(F.col(entity).alias(entity), F.inline(F.array(*rows)))


def ward_radar(evaluations: DataFrame) -> DataFrame:
    e = latest_versions(evaluations, ["ward_name", *RADAR_AXES])
    return radar_profile(e, "ward_name")


def latest_points(points: DataFrame, key: str, ts: str, tie: str, value: str,
                  n: int = 20) -> DataFrame:
    """Per key, the ``n`` latest points by (ts, tie), indexed 0 (oldest of
    them) to n-1.  The top-n filter lets Spark keep n rows per key in each
    map partition before the shuffle, so a key holding a large share of the
    rows (a placeholder patient) reaches its reducer as at most n rows per
    map task."""
    w = Window.partitionBy(key).orderBy(F.col(ts).desc(), F.col(tie).desc())
    top = points.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    w_up = Window.partitionBy(key).orderBy(F.col(ts).asc(), F.col(tie).asc())
    return top.select(key, (F.row_number().over(w_up) - 1).cast("int").alias("idx"),
                      F.col(tie).alias("evaluation_id"), F.col(ts).alias("ts"),
                      F.col(value).alias("value"))


def latest_hb_points(evaluations: DataFrame, n: int = 20) -> DataFrame:
    e = latest_versions(evaluations, ["patient_id", "date", "hb"]).filter(
        F.col("patient_id").isNotNull() & F.col("date").isNotNull() & F.col("hb").isNotNull())
    return latest_points(e, "patient_id", "date", "id", "hb", n)


_LATEST_E = ("(SELECT * FROM patient_evaluation QUALIFY row_number() OVER "
             "(PARTITION BY id ORDER BY write_date DESC) = 1)")

LATEST_MEASURE_POINTS_SQL = f"""
SELECT patient_id, (row_number() OVER (PARTITION BY patient_id ORDER BY date, id) - 1)::INTEGER AS idx,
       id AS evaluation_id, date AS ts, hb AS value
FROM (SELECT * FROM {_LATEST_E}
      WHERE patient_id IS NOT NULL AND date IS NOT NULL AND hb IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY date DESC, id DESC) <= 20)
"""

WARD_RADAR_PROFILE_SQL = f"""
WITH m AS (SELECT ward_name, avg(weight) AS weight, avg(height) AS height, avg(bmi) AS bmi,
                  avg(hb) AS hb FROM {_LATEST_E} WHERE ward_name IS NOT NULL GROUP BY 1),
     mx AS (SELECT max(weight) AS weight, max(height) AS height, max(bmi) AS bmi, max(hb) AS hb FROM m)
SELECT ward_name, axis, axis_index::INTEGER AS axis_index,
       CASE WHEN top > 0 THEN raw / top END AS value, 2 * pi() * axis_index / 4 AS angle
FROM (SELECT m.ward_name, 'weight' AS axis, 0 AS axis_index, m.weight AS raw, mx.weight AS top FROM m, mx
      UNION ALL SELECT m.ward_name, 'height', 1, m.height, mx.height FROM m, mx
      UNION ALL SELECT m.ward_name, 'bmi', 2, m.bmi, mx.bmi FROM m, mx
      UNION ALL SELECT m.ward_name, 'hb', 3, m.hb, mx.hb FROM m, mx)
"""

APPOINTMENT_STATE_STACKS_SQL = """
WITH a AS (SELECT d.name AS label,
             CASE WHEN lower(trim(a.state)) = 'done' THEN 'success'
                  WHEN lower(trim(a.state)) IN ('cancelled', 'no_show') THEN 'failed'
                  ELSE 'neutral' END AS category
           FROM (SELECT * FROM appointment QUALIFY row_number() OVER
                 (PARTITION BY id ORDER BY write_date DESC) = 1) a
           LEFT JOIN department d ON a.department_id = d.department_id),
     p AS (SELECT label, count(*) FILTER (WHERE category = 'success') AS s,
                  count(*) FILTER (WHERE category = 'failed') AS f,
                  count(*) FILTER (WHERE category = 'neutral') AS n FROM a GROUP BY label),
     mt AS (SELECT max(s + f + n) AS max_total FROM p)
SELECT label, category, value::BIGINT AS value, lower::BIGINT AS lower,
       (lower + value)::BIGINT AS upper, max_total::BIGINT AS max_total
FROM (SELECT label, 'success' AS category, s AS value, 0 AS lower FROM p
      UNION ALL SELECT label, 'failed', f, s FROM p
      UNION ALL SELECT label, 'neutral', n, s + f FROM p), mt
"""

WARD_MONTH_HEATMAP_SQL = f"""
WITH c AS (SELECT strftime(month, '%Y-%m') AS x, ward_name AS y, consultation_count AS value
           FROM ({MONTHLY_ACTIVITY_REPORT_SQL}) WHERE month IS NOT NULL AND ward_name IS NOT NULL),
     s AS (SELECT min(value) AS lo, max(value) AS hi FROM c)
SELECT x, y, value::BIGINT AS value,
       CASE WHEN hi = lo THEN NULL ELSE (value - lo)::DOUBLE / (hi - lo) END AS position
FROM c, s
"""
