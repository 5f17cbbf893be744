"""Harmonisation: FHIR-style resources, ward names, orphans and the pivot.

All operators take latest-version record tables (see ``versions``) or read
them through it, and stay at record grain until the final fan-out join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions.text import normal_form
from medlake.operators import identity, joins
from medlake.operators.similarity import nearest_labels
from medlake.operators.versions import latest_versions

PIVOT_SCHEMA = (
    ("patient_id", "string"), ("name", "string"), ("birth_date", "timestamp_ntz"),
    ("date", "timestamp_ntz"), ("appointment_date", "timestamp_ntz"),
    ("admission_date", "timestamp_ntz"), ("weight", "double"), ("height", "double"),
    ("bmi", "double"), ("birth_weight", "double"), ("birth_height", "double"),
    ("hb", "double"), ("hiv", "string"), ("ward_name", "string"), ("diagnosis", "string"),
    ("diagnosis_code", "string"), ("gravida", "int"), ("abortions", "int"),
    ("stillbirths", "int"),
)


def conform(df: DataFrame, schema=PIVOT_SCHEMA, fill_missing: bool = False) -> DataFrame:
    """Order and cast to a schema; absent columns are omitted unless
    ``fill_missing`` adds them as typed nulls.  Casts never fail (try_cast)."""
    cols = []
    for name, typ in schema:
        if name in df.columns:
            cols.append(F.col(name).try_cast(typ).alias(name))
        elif fill_missing:
            cols.append(F.lit(None).cast(typ).alias(name))
    return df.select(*cols)


def merge_fields(df: DataFrame, candidates: dict, policy: str = "first") -> DataFrame:
    """Resolve fields offered by several columns.

    ``candidates`` maps a field to its candidate columns in priority order.
    ``"first"`` takes the first candidate column present for every row (a
    later column never fills its nulls); ``"coalesce"`` takes, per row, the
    first non-null value.  Candidate columns are replaced by the field.
    """
    if policy not in ("first", "coalesce"):
        raise ValueError("policy is 'first' or 'coalesce'")
    out = df
    used = set()
    for field, cols in candidates.items():
        present = [c for c in cols if c in df.columns]
        if not present:
            continue
        value = F.col(present[0]) if policy == "first" else F.coalesce(*present)
        out = out.withColumn(field, value)
        used.update(c for c in present if c != field)
    return out.drop(*used)


# ---------------------------------------------------------------- FHIR rows

def fhir_patients(patients: DataFrame) -> DataFrame:
    """One Patient row per record: id as text, date of birth, gender codes
    folded to female/male/unknown (null or empty stays null)."""
    p = latest_versions(patients, ["source_name", "name", "birth_date", "gender"])
    g = F.lower(F.trim("gender"))
    return p.select(
        F.col("id").cast("string").alias("patient_id"), "source_name", "name",
        F.to_date("birth_date").alias("birth_date"),
        F.when(g.isin("f", "female"), "female").when(g.isin("m", "male"), "male")
         .when(g.isNull() | (g == ""), F.lit(None).cast("string"))
         .otherwise("unknown").alias("gender"))


def fhir_encounters(appointments: DataFrame, registrations: DataFrame,
                    departments: DataFrame) -> DataFrame:
    """Encounter rows: ambulatory from appointments (location from the
    department table, a small fixed dimension), inpatient from registrations."""
    a = latest_versions(appointments, ["patient_id", "appointment_date", "department_id", "state"])
    dept = F.broadcast(departments.select("department_id", F.col("name").alias("location")))
    amb = a.join(dept, "department_id", "left").select(
        F.concat(F.lit("appointment/"), F.col("id").cast("string")).alias("encounter_id"),
        F.lit("ambulatory").alias("class"), F.col("patient_id").cast("string").alias("patient_id"),
        F.col("appointment_date").alias("period_start"),
        F.lit(None).cast("timestamp_ntz").alias("period_end"), "location",
        F.col("state").alias("status"))
    r = latest_versions(registrations, ["patient_id", "admission_date", "discharge_date",
                                        "ward_name", "state"])
    inp = r.select(
        F.concat(F.lit("inpatient/"), F.col("id").cast("string")).alias("encounter_id"),
        F.lit("inpatient").alias("class"), F.col("patient_id").cast("string").alias("patient_id"),
        F.col("admission_date").alias("period_start"), F.col("discharge_date").alias("period_end"),
        F.col("ward_name").alias("location"), F.col("state").alias("status"))
    return amb.unionByName(inp)


def code_diagnoses(evaluations: DataFrame, terms: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(diagnosis, code, score) per distinct non-null free-text diagnosis,
    coded by the lexically nearest terminology label (``lib_long``).  Texts of
    all rows given are coded, those of superseded versions included."""
    return nearest_labels(evaluations.select("info_diagnosis"), "info_diagnosis",
                          prepare_terminology(terms), "label", "code", threshold) \
        .withColumnRenamed("text", "diagnosis")


def fhir_conditions(evaluations: DataFrame, terms: DataFrame) -> DataFrame:
    """One Condition row per evaluation whose diagnosis has a letter or digit."""
    e = latest_versions(evaluations, ["patient_id", "date", "info_diagnosis"])
    codes = code_diagnoses(e, terms).select(
        F.col("diagnosis").alias("info_diagnosis"), "code")
    e = e.filter(F.col("info_diagnosis").rlike(r"[\p{L}\p{N}]"))
    return e.join(codes, "info_diagnosis", "left").select(
        F.col("id").cast("string").alias("condition_id"),
        F.col("patient_id").cast("string").alias("patient_id"),
        F.col("date").alias("recorded"), F.col("info_diagnosis").alias("text"), "code")


EVALUATION_MEASURES = (("weight", "29463-7"), ("height", "8302-2"), ("bmi", "39156-5"),
                       ("hb", "718-7"))
EVALUATION_CONCEPTS = (("hiv", "55277-8"),)
PREGNANCY_MEASURES = (("birth_weight", "8339-4"), ("birth_height", "8302-2"),
                      ("gravida", "11612-9"), ("abortions", "11612-9"),
                      ("stillbirths", "11612-9"))


def _long_form(df: DataFrame, table: str, effective: str, quantities, concepts) -> DataFrame:
    """Unpivot measure columns into (measure, code, value) rows, one
    generator pass per record (``inline`` of an array of structs)."""
    items = [F.struct(F.lit(m).alias("measure"), F.lit(c).alias("code"),
                      F.col(m).cast("double").alias("value_quantity"),
                      F.lit(None).cast("string").alias("value_text"))
             for m, c in quantities]
    items += [F.struct(F.lit(m).alias("measure"), F.lit(c).alias("code"),
                       F.lit(None).cast("double").alias("value_quantity"),
                       F.col(m).cast("string").alias("value_text"))
              for m, c in concepts]
    return (df.select(F.lit(table).alias("source_table"), F.col("id").alias("record_id"),
                      F.col("patient_id").cast("string").alias("patient_id"),
                      F.col(effective).alias("effective"), F.inline(F.array(*items)))
              .filter(F.col("value_quantity").isNotNull() | F.col("value_text").isNotNull())
              .select("source_table", "record_id", "measure", "code", "patient_id", "effective",
                      "value_quantity", "value_text"))


def fhir_observations(evaluations: DataFrame, pregnancies: DataFrame) -> DataFrame:
    """Observation rows in long form: one per record and non-null measure."""
    e = latest_versions(evaluations, ["patient_id", "date", "weight", "height", "bmi", "hb", "hiv"])
    g = latest_versions(pregnancies, ["patient_id", "evaluation_date", "birth_weight",
                                      "birth_height", "gravida", "abortions", "stillbirths"])
    return (_long_form(e, "patient_evaluation", "date", EVALUATION_MEASURES, EVALUATION_CONCEPTS)
            .unionByName(_long_form(g, "patient_pregnancy", "evaluation_date",
                                    PREGNANCY_MEASURES, ())))


# ------------------------------------------------------------- wards, orphans

def standardise_wards(evaluations: DataFrame, registrations: DataFrame,
                      departments: DataFrame) -> DataFrame:
    """The department of each ward name typed in evaluations and registrations."""
    return departments_of(evaluations.select("ward_name").unionByName(registrations.select("ward_name")), departments)


def departments_of(names: DataFrame, departments: DataFrame) -> DataFrame:
    """Each distinct typed ward name mapped to the department of the same
    normal form (NFC, case-folded, spacing collapsed); null when none.
    Only distinct names reach the normalising helper."""
    names = names.filter(F.col("ward_name").isNotNull()).distinct()
    keyed = names.withColumn("nf", normal_form("ward_name"))
    dept = departments.select("department_id", F.col("name").alias("department_name")) \
        .withColumn("nf", normal_form("department_name"))
    return keyed.join(F.broadcast(dept), "nf", "left").select(
        "ward_name", "department_id", "department_name")


ORPHAN_TABLES = ("patient_evaluation", "appointment", "inpatient_registration",
                 "patient_pregnancy")


def orphan_records(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Latest-version records whose patient_id is null or unknown, with a
    ``reason`` column; known-patient records are left out."""
    r = latest_versions(records)
    known = patients.select(F.col("id").alias("patient_id")).distinct()
    unknown = (r.filter(F.col("patient_id").isNotNull())
                .join(known, "patient_id", "left_anti")
                .withColumn("reason", F.lit("unknown_patient")))
    nulls = r.filter(F.col("patient_id").isNull()).withColumn("reason", F.lit("null_patient"))
    return nulls.unionByName(unknown)


def clean_records(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Latest-version records that point to a known patient."""
    known = patients.select(F.col("id").alias("patient_id")).distinct()
    return latest_versions(records).join(known, "patient_id", "left_semi")


def orphan_counts(tables: dict[str, DataFrame], patients: DataFrame) -> DataFrame:
    parts = [orphan_records(df, patients).groupBy("reason").agg(
                 F.count(F.lit(1)).alias("records")).withColumn("table_name", F.lit(name))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).select("table_name", "reason", "records")


# ------------------------------------------------------------- terminology

def prepare_terminology(terms: DataFrame) -> DataFrame:
    """(code, label) from a terminology export.  The label column is the last
    whose lower-cased name contains ``libelle`` or ``lib_long``, the code
    column the last containing ``cim10``; a missing one is an error.  Rows
    with a null label are dropped whole, so codes never shift."""
    labels = [c for c in terms.columns if "libelle" in c.lower() or "lib_long" in c.lower()]
    codes = [c for c in terms.columns if "cim10" in c.lower()]
    if not labels or not codes:
        raise ValueError("terminology needs a cim10 code column and a libelle/lib_long column")
    return (terms.select(F.col(codes[-1]).cast("string").alias("code"),
                         F.col(labels[-1]).cast("string").alias("label"))
                 .filter(F.col("label").isNotNull()))


def read_terminology_csv(spark, path: str) -> DataFrame:
    """A terminology export as ``;``-separated UTF-8 CSV with a header."""
    return spark.read.csv(path, header=True, sep=";", quote='"', encoding="UTF-8")


# ------------------------------------------------------------------- pivot

def build_pivot(patients: DataFrame, evaluations: DataFrame, appointments: DataFrame,
                registrations: DataFrame, pregnancies: DataFrame, terms: DataFrame,
                ward_policy: str = "first", hot_rows: int = joins.HOT_ROWS) -> DataFrame:
    """The wide patient table.

    Per patient record (latest versions): left-join evaluations,
    appointments, registrations and pregnancies on the patient id as text;
    every combination of matches is a row.  Diagnoses are coded at
    evaluation grain before the fan-out.  Deduplication and re-keying act on
    the patient table before the join (every patient has at least one pivot
    row, so the smallest id per identity is the same).  ``ward_policy``
    ``"first"`` takes ward_name from the evaluation only; ``"coalesce"``
    falls back to the appointment's department id, then the registration's
    ward name.
    """
    p = latest_versions(patients, ["name", "birth_date"])
    p = identity.dedupe(p)
    p = p.select(F.col("id").cast("string").alias("_key"),
                 identity.stable_key().alias("patient_id"), "name", "birth_date")
    e = latest_versions(evaluations, ["patient_id", "date", "weight", "height", "bmi", "hb",
                                      "hiv", "ward_name", "info_diagnosis"])
    codes = code_diagnoses(e, terms).select(
        F.col("diagnosis").alias("info_diagnosis"), F.col("code").alias("diagnosis_code"))
    e = (e.join(codes, "info_diagnosis", "left")
         .select(F.col("patient_id").cast("string").alias("_key"), "date", "weight", "height",
                 "bmi", "hb", "hiv", F.col("ward_name").alias("_eval_ward"),
                 F.col("info_diagnosis").alias("diagnosis"), "diagnosis_code"))
    a = latest_versions(appointments, ["patient_id", "appointment_date", "department_id"]).select(
        F.col("patient_id").cast("string").alias("_key"), "appointment_date",
        F.col("department_id").cast("string").alias("_appt_ward"))
    r = latest_versions(registrations, ["patient_id", "admission_date", "ward_name"]).select(
        F.col("patient_id").cast("string").alias("_key"), "admission_date",
        F.col("ward_name").alias("_reg_ward"))
    g = latest_versions(pregnancies, ["patient_id", "gravida", "abortions", "stillbirths",
                                      "birth_weight", "birth_height"]).select(
        F.col("patient_id").cast("string").alias("_key"), "gravida", "abortions", "stillbirths",
        "birth_weight", "birth_height")
    wide = joins.chain(p, [e, a, r, g], "_key", how="left", hot_rows=hot_rows)
    wide = merge_fields(wide, {"ward_name": ["_eval_ward", "_appt_ward", "_reg_ward"]},
                        policy=ward_policy)
    return conform(wide, fill_missing=True)


def write_pivot(pivot: DataFrame, path: str) -> bool:
    """Write the pivot as Parquet, replacing the previous one; writes nothing
    (and returns False) when it has no patient key column."""
    if "patient_id" not in pivot.columns:
        return False
    pivot.write.mode("overwrite").parquet(path)
    return True


def _latest(table):
    return (f"(SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY id ORDER BY write_date DESC) = 1)")


FHIR_PATIENT_RESOURCE_SQL = f"""
SELECT id::VARCHAR AS patient_id, source_name, name, birth_date::DATE AS birth_date,
  CASE WHEN lower(trim(gender)) IN ('f', 'female') THEN 'female'
       WHEN lower(trim(gender)) IN ('m', 'male') THEN 'male'
       WHEN gender IS NULL OR trim(gender) = '' THEN NULL ELSE 'unknown' END AS gender
FROM {_latest('patient')}
"""

FHIR_ENCOUNTER_RESOURCE_SQL = f"""
SELECT 'appointment/' || a.id AS encounter_id, 'ambulatory' AS class,
       a.patient_id::VARCHAR AS patient_id, a.appointment_date AS period_start,
       NULL::TIMESTAMP AS period_end, d.name AS location, a.state AS status
FROM {_latest('appointment')} a LEFT JOIN department d ON a.department_id = d.department_id
UNION ALL
SELECT 'inpatient/' || id, 'inpatient', patient_id::VARCHAR, admission_date, discharge_date,
       ward_name, state
FROM {_latest('inpatient_registration')}
"""

FHIR_OBSERVATION_RESOURCE_SQL = f"""
WITH e AS {_latest('patient_evaluation')}, g AS {_latest('patient_pregnancy')}
SELECT * FROM (
  SELECT 'patient_evaluation' AS source_table, id AS record_id, m.measure, m.code,
         patient_id::VARCHAR AS patient_id, date AS effective, m.q AS value_quantity, m.t AS value_text
  FROM e, LATERAL (VALUES ('weight', '29463-7', weight, NULL::VARCHAR),
                          ('height', '8302-2', height, NULL), ('bmi', '39156-5', bmi, NULL),
                          ('hb', '718-7', hb, NULL), ('hiv', '55277-8', NULL::DOUBLE, hiv))
               m(measure, code, q, t)
  UNION ALL
  SELECT 'patient_pregnancy', id, m.measure, m.code, patient_id::VARCHAR, evaluation_date,
         m.q, NULL
  FROM g, LATERAL (VALUES ('birth_weight', '8339-4', birth_weight),
                          ('birth_height', '8302-2', birth_height),
                          ('gravida', '11612-9', gravida::DOUBLE),
                          ('abortions', '11612-9', abortions::DOUBLE),
                          ('stillbirths', '11612-9', stillbirths::DOUBLE)) m(measure, code, q))
WHERE value_quantity IS NOT NULL OR value_text IS NOT NULL
"""

QUARANTINE_ORPHAN_RECORDS_SQL = f"""
WITH p AS (SELECT DISTINCT id FROM patient),
     x AS (SELECT 'patient_evaluation' AS table_name, patient_id FROM {_latest('patient_evaluation')}
           UNION ALL SELECT 'appointment', patient_id FROM {_latest('appointment')}
           UNION ALL SELECT 'inpatient_registration', patient_id FROM {_latest('inpatient_registration')}
           UNION ALL SELECT 'patient_pregnancy', patient_id FROM {_latest('patient_pregnancy')})
SELECT table_name, reason, count(*)::BIGINT AS records FROM (
  SELECT table_name, CASE WHEN patient_id IS NULL THEN 'null_patient' ELSE 'unknown_patient' END AS reason
  FROM x WHERE patient_id IS NULL OR patient_id NOT IN (SELECT id FROM p))
GROUP BY ALL
"""

UPSERT_LATEST_EVALUATIONS_SQL = f"""
SELECT id, patient_id, source_name, date, weight, height, bmi, hb, hiv, info_diagnosis, ward_name,
       create_date, write_date FROM {_latest('patient_evaluation')}
"""

PREPARE_TERMINOLOGY_SQL = """
SELECT code_cim10 AS code, lib_long AS label FROM icd10_terms WHERE lib_long IS NOT NULL
"""

# Trigram cosine in SQL: normal form, trigram counts, dot products per pair.
_TRIGRAM_FORM = "' ' || trim(regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')) || ' '"

CODE_DIAGNOSES_TRIGRAM_SQL = f"""
WITH d AS (SELECT DISTINCT info_diagnosis AS diagnosis FROM patient_evaluation
           WHERE info_diagnosis IS NOT NULL),
     df AS (SELECT diagnosis, {_TRIGRAM_FORM.format(x='diagnosis')} AS form FROM d),
     lf AS (SELECT code_cim10 AS code, {_TRIGRAM_FORM.format(x='lib_long')} AS form
            FROM icd10_terms WHERE lib_long IS NOT NULL),
     dt AS (SELECT form, substr(form, i, 3) AS tri, count(*) AS c
            FROM (SELECT DISTINCT form FROM df), range(1, length(form) - 1) r(i) GROUP BY ALL),
     lt AS (SELECT code, substr(form, i, 3) AS tri, count(*) AS c
            FROM lf, range(1, length(form) - 1) r(i) GROUP BY ALL),
     dn AS (SELECT form, sqrt(sum(c * c)) AS n FROM dt GROUP BY 1),
     ln AS (SELECT code, sqrt(sum(c * c)) AS n FROM lt GROUP BY 1),
     s AS (SELECT dt.form, lt.code, sum(dt.c * lt.c) / (any_value(dn.n) * any_value(ln.n)) AS score
           FROM dt JOIN lt USING (tri) JOIN dn USING (form) JOIN ln USING (code) GROUP BY ALL),
     b AS (SELECT form, max(score) AS score,
                  arg_min(code, (-round(score, 6), code)) AS code FROM s GROUP BY 1)
SELECT df.diagnosis,
       CASE WHEN round(coalesce(b.score, 0), 6) > 0.7 THEN b.code ELSE 'UNKNOWN' END AS code,
       coalesce(b.score, 0.0) AS score
FROM df LEFT JOIN b USING (form)
"""

FHIR_CONDITION_RESOURCE_SQL = f"""
WITH c AS ({CODE_DIAGNOSES_TRIGRAM_SQL})
SELECT e.id::VARCHAR AS condition_id, e.patient_id::VARCHAR AS patient_id, e.date AS recorded,
       e.info_diagnosis AS text, c.code
FROM {_latest('patient_evaluation')} e LEFT JOIN c ON c.diagnosis = e.info_diagnosis
WHERE regexp_matches(e.info_diagnosis, '[\\p{{L}}\\p{{N}}]')
"""

_PIVOT_BODY = f"""
WITH p0 AS {_latest('patient')},
     p AS (SELECT * FROM p0
           WHERE name IS NULL OR birth_date IS NULL
              OR id::VARCHAR = (SELECT min(q.id::VARCHAR) FROM p0 q
                                WHERE q.name = p0.name AND q.birth_date = p0.birth_date)),
     codes AS ({CODE_DIAGNOSES_TRIGRAM_SQL}),
     e AS (SELECT x.*, codes.code AS diagnosis_code FROM {_latest('patient_evaluation')} x
           LEFT JOIN codes ON codes.diagnosis = x.info_diagnosis),
     a AS {_latest('appointment')}, r AS {_latest('inpatient_registration')},
     g AS {_latest('patient_pregnancy')}
SELECT sha256(CASE WHEN p.name IS NOT NULL AND p.birth_date IS NOT NULL
                   THEN 'I|' || strftime(p.birth_date, '%Y-%m-%d %H:%M:%S.%f') || '|' || p.name
                   ELSE 'K|' || p.id::VARCHAR END) AS patient_id,
       p.name, p.birth_date, e.date, a.appointment_date, r.admission_date,
       e.weight, e.height, e.bmi, g.birth_weight, g.birth_height, e.hb, e.hiv,
       {{ward}} AS ward_name, e.info_diagnosis AS diagnosis, e.diagnosis_code,
       g.gravida, g.abortions, g.stillbirths
FROM p
LEFT JOIN e ON e.patient_id::VARCHAR = p.id::VARCHAR
LEFT JOIN a ON a.patient_id::VARCHAR = p.id::VARCHAR
LEFT JOIN r ON r.patient_id::VARCHAR = p.id::VARCHAR
LEFT JOIN g ON g.patient_id::VARCHAR = p.id::VARCHAR
"""

BUILD_PIVOT_TABLE_SQL = _PIVOT_BODY.replace("{ward}", "e.ward_name")
BUILD_PIVOT_TABLE_COALESCE_SQL = _PIVOT_BODY.replace(
    "{ward}", "coalesce(e.ward_name, a.department_id::VARCHAR, r.ward_name)")

PIVOT_MONTHLY_ACTIVITY_REPORT_SQL = f"""
WITH p AS ({BUILD_PIVOT_TABLE_SQL}),
     c AS (SELECT date_trunc('month', date) AS month, ward_name, count(*) AS n FROM p GROUP BY ALL),
     h AS (SELECT date_trunc('month', admission_date) AS month, ward_name, count(*) AS n
           FROM p GROUP BY ALL)
SELECT coalesce(c.month, h.month) AS month, coalesce(c.ward_name, h.ward_name) AS ward_name,
       coalesce(c.n, 0)::BIGINT AS consultation_count, coalesce(h.n, 0)::BIGINT AS hospitalization_count
FROM c FULL OUTER JOIN h ON c.month = h.month AND c.ward_name = h.ward_name
"""
