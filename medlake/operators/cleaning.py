"""Evaluations made ready for analysis: one unit per measure, coded results, department names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.operators.harmonise import departments_of
from medlake.operators.versions import latest_versions

MEASURES = ("weight", "height", "bmi", "hb")
# Any letter e or o, with or without an accent.
_E, _O = r"[eè-ëēėęě]\p{M}*", r"[oò-öōő]\p{M}*"


def trimmed(name: str) -> Column:
    """Text without surrounding white space; null where nothing is left."""
    text = F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(text != "", text)


def _measured(name: str) -> Column:
    value = F.col(name)
    return F.when((value > 0) & (value < float("inf")), value)  # NaN is above every number


def clean_evaluations(evaluations: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per evaluation, with the measures as typed in ``typed_<measure>`` beside the clean ones.

    Weights above 500 were typed in grams, heights below 3 in metres, haemoglobin above
    25 in g/L.  The body mass index follows from weight and height where both are known.
    """
    e = latest_versions(evaluations, ["patient_id", "source_name", "date", *MEASURES, "hiv", "ward_name", "info_diagnosis"])
    known = departments_of(e.select("ward_name"), departments).groupBy("ward_name").agg(
        F.min_by("department_name", "department_id").alias("department_name"))
    weight, height, hb = _measured("weight"), _measured("height"), _measured("hb")
    hiv = F.lower(trimmed("hiv"))
    clean = e.join(known, "ward_name", "left").select(
        "id", "patient_id", "source_name", "date", *[F.col(m).alias(f"typed_{m}") for m in MEASURES],
        F.when(weight > 500, weight / 1000).otherwise(weight).alias("weight"),
        F.when(height < 3, height * 100).otherwise(height).alias("height"), _measured("bmi").alias("bmi"),
        F.when(hb > 25, hb / 10).otherwise(hb).alias("hb"),
        F.when(hiv.rlike(rf"^n{_E}g"), "negative").when(hiv.rlike(rf"^p{_O}s"), "positive").otherwise(hiv).alias("hiv"),
        F.coalesce("department_name", trimmed("ward_name")).alias("ward_name"),
        trimmed("info_diagnosis").alias("diagnosis"))
    metres = F.col("height") / 100
    return clean.withColumn("bmi", F.coalesce(F.col("weight") / (metres * metres), "bmi"))


def corrections(clean: DataFrame) -> DataFrame:
    """Each measure that was changed or dropped: id, source_name, measure, typed and clean value.

    A body mass index counts as corrected if it differs after rounding to one decimal,
    as it is typed.
    """
    same = {m: F.col(m).eqNullSafe(F.col(f"typed_{m}")) for m in MEASURES}
    same["bmi"] = F.round("bmi", 1).eqNullSafe(F.round("typed_bmi", 1))
    changed = F.array(*[F.when(F.col(f"typed_{m}").isNotNull() & ~same[m], F.struct(
        F.lit(m).alias("measure"), F.col(f"typed_{m}").alias("typed"), F.col(m).alias("clean"))) for m in MEASURES])
    return clean.select("id", "source_name", F.inline(F.array_compact(changed)))


def _trimmed_sql(name: str) -> str:
    return rf"nullif(regexp_replace({name}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '')"


_FORM_SQL = "nfc_normalize(lower(trim(regexp_replace({}, '\\s+', ' ', 'g'))))"
CLEAN_EVALUATIONS_SQL = f"""
WITH e AS (SELECT * REPLACE ({', '.join(f'CASE WHEN isfinite({m}) AND {m} > 0 THEN {m} END AS {m}' for m in MEASURES)})
           FROM patient_evaluation QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     u AS (SELECT * REPLACE (CASE WHEN weight > 500 THEN weight / 1000 ELSE weight END AS weight,
                             CASE WHEN height < 3 THEN height * 100 ELSE height END AS height,
                             CASE WHEN hb > 25 THEN hb / 10 ELSE hb END AS hb, lower({_trimmed_sql('hiv')}) AS hiv) FROM e)
SELECT u.id, u.patient_id, u.source_name, u.date, u.weight, u.height,
       coalesce(u.weight / ((u.height / 100) * (u.height / 100)), u.bmi) AS bmi, u.hb,
       CASE WHEN strip_accents(u.hiv) LIKE 'neg%' THEN 'negative' WHEN strip_accents(u.hiv) LIKE 'pos%' THEN 'positive'
            ELSE u.hiv END AS hiv,
       coalesce(d.name, {_trimmed_sql('u.ward_name')}) AS ward_name, {_trimmed_sql('u.info_diagnosis')} AS diagnosis
FROM u LEFT JOIN department d ON {_FORM_SQL.format('d.name')} = {_FORM_SQL.format('u.ward_name')}
"""
