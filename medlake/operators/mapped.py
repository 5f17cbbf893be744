"""Hospitals' own tables brought into one patient-keyed schema by their column mapping.

Records arrive as lists of cells, whatever their table's columns are.  The column
mapping says what each column means, so a new hospital needs mapping rows, not code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE = ["source_name", "table_name"]
STAYS = ("inpatient", "hospitalization", "perinatal")

# field: (how its value is stored, mapped meaning, observation code, columns that may
# feed it, words of which the table's name must contain one); empty means any.
FIELDS = {
    "name": ("text", "Patient.name.given", None, (), ()),
    "birth_date": ("time", "Patient.birthDate", None, (), ()),
    "date": ("time", "Observation.effectiveDateTime", None, ("create_date", "date"), ()),
    "admission_date": ("time", "Encounter.period.start", None,
                       ("admission_date", "date_from", "hospitalization_date"), STAYS),
    "appointment_date": ("time", "Encounter.period.start", None, ("appointment_date", "date"), ("appointment",)),
    "diagnosis": ("text", "Condition.code", None, ("info_diagnosis", "diagnosis"), ()),
    "ward_name": ("text", "Location.name", None, ("department_id", "ward_name"), ()),
    "weight": ("measure", "Observation.valueQuantity", "29463-7", (), ()),
    "height": ("measure", "Observation.valueQuantity", "8302-2", (), ()),
    "hb": ("measure", "Observation.valueQuantity", "718-7", (), ()),
    "gravida": ("count", "Observation.valueQuantity", "11612-9", ("gravida", "gravida_number"), ()),
}

# Further fields of the wide patient table.
PIVOT_FIELDS = FIELDS | {
    "bmi": ("measure", "Observation.valueQuantity", "39156-5", (), ()),
    "birth_weight": ("measure", "Observation.valueQuantity", "8339-4", (), ()),
    "abortions": ("count", "Observation.valueQuantity", "11612-9", ("abortions",), ()),
    "stillbirths": ("count", "Observation.valueQuantity", "11612-9", ("stillbirths",), ()),
    "hiv": ("text", "Observation.valueCodeableConcept", "55277-8", (), ()),
}

STORED = {
    "text": lambda c: F.coalesce(c["text"], c["whole"].cast("string")),
    "measure": lambda c: F.coalesce(c["number"], c["whole"].cast("double")),
    "count": lambda c: c["whole"],
    "time": lambda c: c["time"].cast("timestamp_ntz"),
}


def _named(words) -> Column:
    found = F.lit(False)
    for word in words:
        found = found | F.lower("table_name").contains(word)
    return found


def table_feeds(mapping: DataFrame, fields=FIELDS) -> DataFrame:
    """One row per mapped table: the columns that feed its patient key and each field,
    and whether the key is the table's own id (``of_patients``).

    A column ``patient`` or ``patient_id`` names the patient.  Only where a table has
    neither may its own ``id`` do so, and only in a table of patients."""
    meaning = F.concat_ws(".", "fhir_resource", "fhir_field")

    def columns(condition):
        return F.collect_set(F.when(condition, F.col("column_name")))

    fed = []
    for field, (_, target, code, names, words) in fields.items():
        feeds = meaning == target
        if code:
            feeds = feeds & (F.col("code") == code)
        if names:
            feeds = feeds & F.col("column_name").isin(*names)
        if words:
            feeds = feeds & _named(words)
        fed.append(columns(feeds).alias(field))
    identifies = meaning == "Patient.id"
    reference = columns(identifies & F.col("column_name").isin("patient", "patient_id"))
    own = columns(identifies & (F.col("column_name") == "id") & _named(["patient"]))
    return mapping.groupBy(*TABLE).agg(F.when(F.size(reference) > 0, reference).otherwise(own).alias("key"),
                                       (F.size(reference) == 0).alias("of_patients"), *fed)


def keyless_tables(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Tables that are skipped because nothing in them names a patient, with their number of records."""
    keyed = table_feeds(mapping).where(F.size("key") > 0).select(*TABLE)
    return records.groupBy(*TABLE).agg(F.count("*").alias("records")).join(keyed, TABLE, "left_anti")


def mapping_coverage(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """What becomes of every column that a landed table or the mapping has.

    Returns source_name, table_name, column_name (lower-cased), its mapped meaning,
    records, how many of the table's records have the column, filled, in how many it
    has a value, and target, the harmonised field that it can fill.  A record counts
    once per column, also where names differ only in case.
    """
    def names(cells):
        return F.array_distinct(F.transform(cells, lambda c: F.lower(c["column"])))

    present = F.filter("cells", lambda c: c["column"].isNotNull())
    valued = F.filter(present, lambda c: F.coalesce(
        c["text"], c["whole"].cast("string"), c["number"].cast("string"), c["time"].cast("string")).isNotNull())
    landed = (records.select(*TABLE, names(valued).alias("valued"), F.explode(names(present)).alias("column_name"))
              .groupBy(*TABLE, "column_name").agg(
                  F.count("*").alias("records"), F.count_if(F.array_contains("valued", F.col("column_name"))).alias("filled")))
    targets = table_feeds(mapping).where(F.size("key") > 0).select(*TABLE, F.explode(F.array(*[
        F.struct(F.lit(target).alias("target"), F.col(field).alias("columns"))
        for field, target in {"key": "patient_id", **{f: f for f in FIELDS}}.items()])).alias("feed"))
    targets = targets.select(*TABLE, F.explode("feed.columns").alias("column_name"), "feed.target")
    columns = [*TABLE, "column_name"]
    mapped = mapping.select(*columns, "fhir_resource", "fhir_field", "code").join(targets, columns, "left")
    return landed.join(mapped, columns, "full").select(
        *columns, "fhir_resource", "fhir_field", "code",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("records", "filled")], "target")


def harmonise(records: DataFrame, mapping: DataFrame, fields=FIELDS) -> DataFrame:
    """One row per record of every table with a patient key, in one schema of ``fields``.

    The first cell with a value wins where several columns feed a field.  A missing
    name or date of birth comes from the same patient's other records, the one with
    the lowest ``record_id`` first; they are reduced to one row per patient before
    the join, so a patient with very many records is no problem.
    """
    def value(feeds, stored):
        fed = F.filter("cells", lambda c: F.array_contains(F.col(feeds), F.lower(c["column"]))
                       & STORED[stored](c).isNotNull())
        return STORED[stored](F.get(fed, F.lit(0)))

    feeds = table_feeds(mapping, fields).where(F.size("key") > 0).select(
        *TABLE, *[F.col(c).alias(f"_{c}") for c in ("key", *fields)])
    rows = records.select("record_id", *TABLE, "cells").join(feeds, TABLE).select(
        "record_id", *TABLE, F.concat("source_name", F.lit("/"), value("_key", "text")).alias("patient_id"),
        *[value(f"_{field}", rule[0]).alias(field) for field, rule in fields.items()])
    filled = ("name", "birth_date")
    known = rows.where("patient_id is not null and (name is not null or birth_date is not null)").groupBy(
        "patient_id").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("record_id"))).alias(f"_{c}")
                            for c in filled])
    return rows.join(known, "patient_id", "left").select(
        "record_id", *TABLE, "patient_id",
        *[F.coalesce(c, f"_{c}").alias(c) if c in filled else F.col(c) for c in fields])


def write_harmonised(records: DataFrame, mapping: DataFrame, path: str) -> bool:
    """Write the harmonised table, replacing the previous one; without any patient key, write nothing."""
    if table_feeds(mapping).where(F.size("key") > 0).join(records, TABLE, "left_semi").isEmpty():
        return False
    harmonise(records, mapping).write.mode("overwrite").parquet(path)
    return True


def as_records(table: DataFrame, table_name: str, record_id: Column) -> DataFrame:
    """A table of the raw zone as records of cells.  ``record_id`` is a number that no other record has."""
    def cell(field):
        kind = ("whole" if isinstance(field.dataType, T.IntegralType)
                else "number" if isinstance(field.dataType, T.FractionalType)
                else "time" if isinstance(field.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
                else "text")
        types = {"text": "string", "whole": "bigint", "number": "double", "time": "timestamp_ntz"}
        return F.struct(F.lit(field.name).alias("column"), *[
            (F.col(f"`{field.name}`") if k == kind else F.lit(None)).cast(t).alias(k) for k, t in types.items()])

    return table.select(record_id.cast("long").alias("record_id"), "source_name", F.lit(table_name).alias("table_name"),
                        F.array(*[cell(f) for f in table.schema if f.name != "source_name"]).alias("cells"))


HARMONISED_TABLES_SQL = """
WITH t AS (SELECT source_name, table_name, bool_or(column_name IN ('patient', 'patient_id')) AS refers
           FROM column_mapping WHERE fhir_resource = 'Patient' AND fhir_field = 'id' GROUP BY ALL
           HAVING refers OR (contains(lower(table_name), 'patient') AND bool_or(column_name = 'id'))),
     r AS (SELECT row_number() OVER () AS n, * FROM raw_records SEMI JOIN t USING (source_name, table_name)),
     x AS (SELECT n, source_name, table_name, unnest(cells) AS c, generate_subscripts(cells, 1) AS i FROM r),
     m AS (SELECT x.n, x.i, x.c.whole AS whole, coalesce(x.c.text, x.c.whole::VARCHAR) AS txt, x.c.time AS tim,
                  coalesce(x.c.number, x.c.whole) AS num, k.column_name AS col, k.code,
                  k.fhir_resource || '.' || k.fhir_field AS f, lower(x.table_name) AS tab, t.refers
           FROM x JOIN column_mapping k ON k.source_name = x.source_name AND k.table_name = x.table_name
                                       AND k.column_name = lower(x.c.column)
           JOIN t ON t.source_name = x.source_name AND t.table_name = x.table_name),
     v AS (SELECT n,
       arg_min(txt, i) FILTER (f = 'Patient.id' AND txt IS NOT NULL
                               AND CASE WHEN refers THEN col <> 'id' ELSE col = 'id' END) AS key,
       arg_min(txt, i) FILTER (f = 'Patient.name.given' AND txt IS NOT NULL) AS name,
       arg_min(tim, i) FILTER (f = 'Patient.birthDate' AND tim IS NOT NULL) AS birth_date,
       arg_min(tim, i) FILTER (f = 'Observation.effectiveDateTime' AND tim IS NOT NULL) AS date,
       arg_min(tim, i) FILTER (f = 'Encounter.period.start' AND tim IS NOT NULL
                               AND col IN ('admission_date', 'date_from', 'hospitalization_date')
                               AND regexp_matches(tab, 'inpatient|hospitalization|perinatal')) AS admission_date,
       arg_min(tim, i) FILTER (f = 'Encounter.period.start' AND tim IS NOT NULL
                               AND col IN ('appointment_date', 'date') AND contains(tab, 'appointment')) AS appointment_date,
       arg_min(txt, i) FILTER (f = 'Condition.code' AND txt IS NOT NULL) AS diagnosis,
       arg_min(txt, i) FILTER (f = 'Location.name' AND txt IS NOT NULL) AS ward_name,
       arg_min(num, i) FILTER (code = '29463-7' AND num IS NOT NULL) AS weight,
       arg_min(num, i) FILTER (code = '8302-2' AND num IS NOT NULL) AS height,
       arg_min(num, i) FILTER (code = '718-7' AND num IS NOT NULL) AS hb,
       arg_min(whole, i) FILTER (code = '11612-9' AND col LIKE 'gravida%' AND whole IS NOT NULL) AS gravida
       FROM m GROUP BY n),
     o AS (SELECT r.record_id, r.source_name, r.table_name, r.source_name || '/' || v.key AS patient_id,
                  v.* EXCLUDE (n, key) FROM r LEFT JOIN v USING (n))
SELECT * REPLACE (
  coalesce(name, (SELECT arg_min(p.name, p.record_id) FROM o p
                  WHERE p.patient_id = o.patient_id AND p.name IS NOT NULL)) AS name,
  coalesce(birth_date, (SELECT arg_min(p.birth_date, p.record_id) FROM o p
                        WHERE p.patient_id = o.patient_id AND p.birth_date IS NOT NULL)) AS birth_date)
FROM o
"""

MAPPING_COVERAGE_SQL = """
WITH c AS (SELECT source_name, table_name, record_id, lower(x.c.column) AS column_name,
                  bool_or(coalesce(x.c.text, x.c.whole::VARCHAR, x.c.number::VARCHAR, x.c.time::VARCHAR) IS NOT NULL) AS filled
           FROM (SELECT source_name, table_name, record_id, unnest(cells) AS c FROM raw_records) x
           WHERE x.c.column IS NOT NULL GROUP BY ALL),
     l AS (SELECT source_name, table_name, column_name, count(*) AS records, count(*) FILTER (filled) AS filled FROM c GROUP BY ALL),
     k AS (SELECT source_name, table_name, bool_or(column_name IN ('patient', 'patient_id')) AS refers FROM column_mapping
           WHERE fhir_resource = 'Patient' AND fhir_field = 'id' GROUP BY ALL
           HAVING refers OR (contains(lower(table_name), 'patient') AND bool_or(column_name = 'id'))),
     m AS (SELECT c.*, fhir_resource || '.' || fhir_field AS f, lower(table_name) AS tab, k.refers
           FROM column_mapping c LEFT JOIN k USING (source_name, table_name)),
     t AS (SELECT source_name, table_name, column_name, fhir_resource, fhir_field, code, CASE
             WHEN refers IS NULL THEN NULL
             WHEN f = 'Patient.id' THEN CASE WHEN column_name IN ('patient', 'patient_id') OR NOT refers AND column_name = 'id'
                                             THEN 'patient_id' END
             WHEN f = 'Patient.name.given' THEN 'name' WHEN f = 'Patient.birthDate' THEN 'birth_date'
             WHEN f = 'Observation.effectiveDateTime' AND column_name IN ('create_date', 'date') THEN 'date'
             WHEN f = 'Encounter.period.start' AND column_name IN ('admission_date', 'date_from', 'hospitalization_date')
                  AND regexp_matches(tab, 'inpatient|hospitalization|perinatal') THEN 'admission_date'
             WHEN f = 'Encounter.period.start' AND column_name IN ('appointment_date', 'date') AND contains(tab, 'appointment')
                  THEN 'appointment_date'
             WHEN f = 'Condition.code' AND column_name IN ('info_diagnosis', 'diagnosis') THEN 'diagnosis'
             WHEN f = 'Location.name' AND column_name IN ('department_id', 'ward_name') THEN 'ward_name'
             WHEN f = 'Observation.valueQuantity' AND code = '29463-7' THEN 'weight'
             WHEN f = 'Observation.valueQuantity' AND code = '8302-2' THEN 'height'
             WHEN f = 'Observation.valueQuantity' AND code = '718-7' THEN 'hb'
             WHEN f = 'Observation.valueQuantity' AND code = '11612-9' AND column_name IN ('gravida', 'gravida_number')
                  THEN 'gravida' END AS target FROM m)
SELECT source_name, table_name, column_name, fhir_resource, fhir_field, code,
       coalesce(records, 0) AS records, coalesce(filled, 0) AS filled, target
FROM l FULL JOIN t USING (source_name, table_name, column_name)
"""
