"""Cases and patients per month and chapter of the diagnosis terminology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.operators.harmonise import CODE_DIAGNOSES_TRIGRAM_SQL, code_diagnoses
from medlake.operators.versions import latest_versions

# ICD-10 chapters with their first and last category.
CHAPTERS = (
    ("I", "A00", "B99"), ("II", "C00", "D48"), ("III", "D50", "D89"), ("IV", "E00", "E90"), ("V", "F00", "F99"),
    ("VI", "G00", "G99"), ("VII", "H00", "H59"), ("VIII", "H60", "H95"), ("IX", "I00", "I99"), ("X", "J00", "J99"),
    ("XI", "K00", "K93"), ("XII", "L00", "L99"), ("XIII", "M00", "M99"), ("XIV", "N00", "N99"), ("XV", "O00", "O99"),
    ("XVI", "P00", "P96"), ("XVII", "Q00", "Q99"), ("XVIII", "R00", "R99"), ("XIX", "S00", "T98"),
    ("XX", "V01", "Y98"), ("XXI", "Z00", "Z99"), ("XXII", "U00", "U99"),
)
UNKNOWN = "UNKNOWN"


def chapter(code: Column) -> Column:
    """The chapter that holds a code's category; ``UNKNOWN`` for no code and codes outside all chapters."""
    category = F.substring(code, 1, 3)
    return F.coalesce(*[F.when((code != UNKNOWN) & category.between(first, last), name)
                        for name, first, last in CHAPTERS], F.lit(UNKNOWN))


def monthly_morbidity(evaluations: DataFrame, terms: DataFrame) -> DataFrame:
    """month, chapter, cases and patients, from the free-text diagnoses of latest versions.

    Evaluations are counted per month, text and patient before they meet the codes,
    so a very common diagnosis reaches the join already added up.
    """
    e = latest_versions(evaluations, ["patient_id", "date", "info_diagnosis"]).where(
        F.col("info_diagnosis").rlike(r"[\p{L}\p{N}]"))
    codes = code_diagnoses(e, terms).select(F.col("diagnosis").alias("info_diagnosis"), "code")
    return (e.groupBy(F.date_trunc("month", "date").alias("month"), "info_diagnosis", "patient_id")
            .agg(F.count("*").alias("n")).join(codes, "info_diagnosis")
            .groupBy("month", chapter(F.col("code")).alias("chapter"))
            .agg(F.sum("n").alias("cases"), F.count_distinct("patient_id").alias("patients")))


MONTHLY_MORBIDITY_SQL = f"""
WITH c AS ({CODE_DIAGNOSES_TRIGRAM_SQL}),
     e AS (SELECT * FROM patient_evaluation
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1),
     h(chapter, a, b) AS (VALUES {', '.join(map(str, CHAPTERS))})
SELECT date_trunc('month', e.date) AS month, coalesce(h.chapter, '{UNKNOWN}') AS chapter,
       count(*) AS cases, count(DISTINCT e.patient_id) AS patients
FROM e JOIN c ON c.diagnosis = e.info_diagnosis
LEFT JOIN h ON c.code <> '{UNKNOWN}' AND left(c.code, 3) BETWEEN h.a AND h.b
WHERE regexp_matches(e.info_diagnosis, '[\\p{{L}}\\p{{N}}]')
GROUP BY ALL
"""
