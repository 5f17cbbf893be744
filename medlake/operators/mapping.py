"""Mapping source columns to FHIR-style resources, fields and codes.

All rules are ordered ``when`` chains or higher-order functions over literal
arrays, so they stay inside generated code and need no join or Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.functions.vocab import (CODED_CONCEPTS, DATE_COLUMNS, OBSERVATION_CODES,
                                     OBSTETRIC_CODE, OBSTETRIC_COLUMNS, QUANTITY_CODES)

KEYS = ["source_name", "table_name"]


def _target(resource_field: str, code: Column | None = None) -> Column:
    resource, field = resource_field.split(".", 1)
    return F.struct(F.lit(resource).alias("fhir_resource"), F.lit(field).alias("fhir_field"),
                    (code if code is not None else F.lit(None).cast("string")).alias("code"))


def _lookup(pairs, key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in pairs for x in kv]), key)


def rule_target(column_name, table_name) -> Column:
    """The first matching name rule's (fhir_resource, fhir_field, code), or null."""
    name = F.lower(F.col(column_name) if isinstance(column_name, str) else column_name)
    table = F.lower(F.col(table_name) if isinstance(table_name, str) else table_name)
    quantity = [k for k, _ in QUANTITY_CODES]
    concept = [k for k, _ in CODED_CONCEPTS]
    return (F.when(name.isin("patient_id", "id", "partner_id"), _target("Patient.id"))
             .when(name == "name", _target("Patient.name.given"))
             .when(name.isin(*quantity),
                   _target("Observation.valueQuantity", _lookup(QUANTITY_CODES, name)))
             .when(name.isin(*DATE_COLUMNS),
                   F.when(table.contains("evaluation"), _target("Observation.effectiveDateTime"))
                    .otherwise(_target("Encounter.period.start")))
             .when(name.contains("diagnosis") | name.contains("disease"),
                   _target("Condition.code"))
             .when(name.contains("ward") | name.contains("department"),
                   _target("Location.name"))
             .when(name.isin(*OBSTETRIC_COLUMNS),
                   _target("Observation.valueQuantity", F.lit(OBSTETRIC_CODE)))
             .when(name.isin(*concept),
                   _target("Observation.valueCodeableConcept", _lookup(CODED_CONCEPTS, name)))
             .when(name == "birth_date", _target("Patient.birthDate")))


def map_columns_by_rules(columns: DataFrame) -> DataFrame:
    """Model-free mapping of catalog columns by name; unmatched give no row."""
    return (columns.select("source_name", "table_name", "column_name",
                           rule_target("column_name", "table_name").alias("t"))
            .filter(F.col("t").isNotNull())
            .select("source_name", "table_name", "column_name", "t.fhir_resource",
                    "t.fhir_field", "t.code"))


def observation_code(column_name) -> Column:
    """struct(matched_key, code) of the longest key contained in the
    lower-cased name (equal lengths: the earlier key), or null."""
    name = F.lower(F.col(column_name) if isinstance(column_name, str) else column_name)
    keys = F.array(*[F.struct(F.lit(len(k)).alias("len"), F.lit(-i).alias("neg_pos"),
                              F.lit(k).alias("key"), F.lit(c).alias("code"))
                     for i, (k, c) in enumerate(OBSERVATION_CODES)])
    best = F.array_max(F.filter(keys, lambda k: F.instr(name, k["key"]) > 0))
    return F.when(best.isNotNull(), F.struct(best["key"].alias("matched_key"),
                                              best["code"].alias("code")))


def assign_observation_codes(columns: DataFrame) -> DataFrame:
    """Measurement columns with the code of the longest key their name contains."""
    return (columns.select("source_name", "table_name", "column_name",
                           observation_code("column_name").alias("o"))
            .filter(F.col("o").isNotNull())
            .select("source_name", "table_name", "column_name", "o.matched_key", "o.code"))


def resolve_patient_key(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """The column identifying each table's patient: a ``patient`` or
    ``patient_id`` column (smallest ordinal) before the table's own ``id``,
    which counts only when the table name contains ``patient``."""
    name = F.lower("column_name")
    foreign = name.isin("patient", "patient_id")
    own = (name == "id") & F.lower("table_name").contains("patient")
    keys = columns.groupBy(*KEYS).agg(
        F.min_by(F.when(foreign, F.col("column_name")), F.when(foreign, F.col("ordinal")))
         .alias("fk"),
        F.min_by(F.when(own, F.col("column_name")), F.when(own, F.col("ordinal")))
         .alias("own"))
    return (tables.select(*KEYS).join(keys, KEYS, "left")
            .select(*KEYS, F.coalesce("fk", "own").alias("key_column")))


_QUANTITY_CASE = " ".join(f"WHEN '{k}' THEN '{c}'" for k, c in QUANTITY_CODES)

MAP_COLUMNS_BY_RULES_SQL = f"""
WITH r AS (
  SELECT source_name, table_name, column_name, lower(column_name) AS n, lower(table_name) AS t
  FROM source_columns),
m AS (
  SELECT source_name, table_name, column_name,
    CASE WHEN n IN ('patient_id', 'id', 'partner_id') THEN 'Patient.id'
         WHEN n = 'name' THEN 'Patient.name.given'
         WHEN n IN ({", ".join(f"'{k}'" for k, _ in QUANTITY_CODES)}) THEN 'Observation.valueQuantity'
         WHEN n IN ({", ".join(f"'{k}'" for k in DATE_COLUMNS)})
           THEN CASE WHEN contains(t, 'evaluation') THEN 'Observation.effectiveDateTime'
                     ELSE 'Encounter.period.start' END
         WHEN contains(n, 'diagnosis') OR contains(n, 'disease') THEN 'Condition.code'
         WHEN contains(n, 'ward') OR contains(n, 'department') THEN 'Location.name'
         WHEN n IN ({", ".join(f"'{k}'" for k in OBSTETRIC_COLUMNS)}) THEN 'Observation.valueQuantity'
         WHEN n IN ('hiv', 'hbsag') THEN 'Observation.valueCodeableConcept'
         WHEN n = 'birth_date' THEN 'Patient.birthDate' END AS target,
    CASE WHEN n IN ('patient_id', 'id', 'partner_id', 'name') THEN NULL
         WHEN n IN ({", ".join(f"'{k}'" for k, _ in QUANTITY_CODES)}) THEN CASE n {_QUANTITY_CASE} END
         WHEN n IN ({", ".join(f"'{k}'" for k in DATE_COLUMNS)}) THEN NULL
         WHEN contains(n, 'diagnosis') OR contains(n, 'disease') THEN NULL
         WHEN contains(n, 'ward') OR contains(n, 'department') THEN NULL
         WHEN n IN ({", ".join(f"'{k}'" for k in OBSTETRIC_COLUMNS)}) THEN '{OBSTETRIC_CODE}'
         WHEN n = 'hiv' THEN '55277-8' WHEN n = 'hbsag' THEN '5196-1' END AS code
  FROM r)
SELECT source_name, table_name, column_name,
       split_part(target, '.', 1) AS fhir_resource,
       substr(target, strpos(target, '.') + 1) AS fhir_field, code
FROM m WHERE target IS NOT NULL
"""

ASSIGN_OBSERVATION_CODES_SQL = f"""
WITH k(key, code, pos) AS (VALUES {", ".join(f"('{k}', '{c}', {i})" for i, (k, c) in enumerate(OBSERVATION_CODES))})
SELECT source_name, table_name, column_name, key AS matched_key, code FROM (
  SELECT c.source_name, c.table_name, c.column_name, k.key, k.code
  FROM source_columns c JOIN k ON contains(lower(c.column_name), k.key)
  QUALIFY row_number() OVER (PARTITION BY c.source_name, c.table_name, c.column_name
                             ORDER BY length(k.key) DESC, k.pos) = 1)
"""

RESOLVE_PATIENT_KEY_SQL = """
WITH fk AS (SELECT source_name, table_name, arg_min(column_name, ordinal) AS col
            FROM source_columns WHERE lower(column_name) IN ('patient', 'patient_id') GROUP BY ALL),
     own AS (SELECT source_name, table_name, arg_min(column_name, ordinal) AS col
             FROM source_columns
             WHERE lower(column_name) = 'id' AND contains(lower(table_name), 'patient') GROUP BY ALL)
SELECT t.source_name, t.table_name, coalesce(fk.col, own.col) AS key_column
FROM source_tables t
LEFT JOIN fk ON t.source_name = fk.source_name AND t.table_name = fk.table_name
LEFT JOIN own ON t.source_name = own.source_name AND t.table_name = own.table_name
"""


# ------------------------------------------------------------- mapping JSON

MAPPING_ENTRY = "struct<fhir_resource:string,fhir_field:string,code:string>"
MAPPING_DOCUMENT = f"map<string,map<string,map<string,{MAPPING_ENTRY}>>>"


def mapping_documents(mapping: DataFrame) -> DataFrame:
    """One JSON document per source: ``{source: {table: {column: entry}}}``
    with lower-cased column names.  A source's document holds one database's
    mapping, so no single task assembles the whole lake's mapping."""
    entry = F.struct("fhir_resource", "fhir_field", "code")
    per_table = (mapping.groupBy("source_name", "table_name")
                 .agg(F.map_from_entries(F.collect_list(
                     F.struct(F.lower("column_name"), entry))).alias("columns")))
    per_source = (per_table.groupBy("source_name")
                  .agg(F.map_from_entries(F.collect_list(F.struct("table_name", "columns")))
                        .alias("tables")))
    return per_source.select(F.to_json(F.create_map("source_name", "tables")).alias("value"))


def write_mapping_json(mapping: DataFrame, path: str) -> None:
    mapping_documents(mapping).write.mode("overwrite").text(path)


def read_mapping_json(spark, path: str, whole_files: bool = False) -> DataFrame:
    """Flatten mapping documents to one row per mapped column.  Each line is
    a document, or each file when ``whole_files`` (a single pretty-printed
    object); tables mapped to ``{}`` give no row."""
    text = spark.read.text(path, wholetext=whole_files)
    docs = text.select(F.from_json("value", MAPPING_DOCUMENT).alias("doc"))
    sources = docs.select(F.explode("doc").alias("source_name", "tables"))
    tables = sources.select("source_name", F.explode("tables").alias("table_name", "columns"))
    cols = tables.select("source_name", "table_name",
                         F.explode("columns").alias("column_name", "e"))
    return cols.select("source_name", "table_name", "column_name", "e.fhir_resource",
                       "e.fhir_field", "e.code")
