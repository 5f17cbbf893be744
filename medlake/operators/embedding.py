"""Embedding-based selection, column matching and diagnosis coding.

Texts are turned into dense vectors by a pluggable encoder, a function from
a list of strings to an (n, d) array.  Only distinct texts are encoded, in
Arrow batches on the executors, and joined back.  Nearest-neighbour search
against a bounded candidate list (FHIR fields, keywords, terminology labels)
is an exact cosine: the list's normalised matrix is broadcast after a size
check and each batch of vectors is multiplied with it in the task.

The default encoder hashes character trigrams into a fixed number of
dimensions.  It is lexical, not semantic; a sentence-embedding model can be
plugged in with the same interface where one is installed, and thresholds
must then be tuned to that model.
"""

from __future__ import annotations

import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.functions.text import type_family
from medlake.functions.vocab import FHIR_CANDIDATE_FIELDS, OBSERVATION_CODES
from medlake.operators.similarity import SCORE_DECIMALS

# Candidates are compared in blocks of this many rows, and texts in slices of as
# many as keep one matrix of scores at about 64 MB.
BLOCK_CANDIDATES = 20_000
SCORES_AT_ONCE = 8_000_000


class HashedTrigramEncoder:
    """Character-trigram counts hashed (CRC-32) into ``dim`` buckets, L2-normalised."""

    def __init__(self, dim: int = 512):
        self.dim = dim

    def __call__(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            form = " " + " ".join("".join(ch if ch.isalnum() else " " for ch in
                                          (text or "").lower()).split()) + " "
            for tri, c in Counter(form[i:i + 3] for i in range(len(form) - 2)).items():
                out[row, zlib.crc32(tri.encode("utf-8")) % self.dim] += c
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


DEFAULT_ENCODER = HashedTrigramEncoder()


def embed(df: DataFrame, text_col: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    """(text, vector) for each distinct non-null text of ``text_col``."""
    texts = df.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull()).distinct()

    def encode(batches):
        for pdf in batches:
            vecs = encoder(list(pdf["text"]))
            yield pd.DataFrame({"text": pdf["text"], "vector": list(vecs.astype(np.float32))})

    return texts.mapInPandas(encode, "text string, vector array<float>")


def nearest(texts: DataFrame, candidates: DataFrame, key_col: str, text_col: str,
            order_col: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    """(text, match, score): for each distinct text, the candidate row of
    highest cosine (ties: smallest ``order_col``); score 0 and no match when
    the text's vector is zero.  Candidates are broadcast in blocks of bounded
    size; texts are encoded and scored in Arrow batches, and the best result of
    all blocks counts."""
    spark = texts.sparkSession
    order = candidates.schema[order_col].dataType.simpleString()
    distinct = texts.select(F.col(texts.columns[0]).alias("text")).filter(
        F.col("text").isNotNull()).distinct()

    def scores(rows):
        vectors = np.asarray(encoder([r[1] for r in rows]) if rows else np.zeros((0, 1)), dtype=np.float64)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        block = spark.sparkContext.broadcast((
            [r[0] for r in rows], [r[2] for r in rows],
            np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)))

        def score(batches):
            keys, places, ref = block.value
            step = max(1, SCORES_AT_ONCE // max(1, len(keys)))
            for whole in batches:
                for at in range(0, len(whole), step):
                    pdf = whole.iloc[at:at + step]
                    if not keys:
                        yield pd.DataFrame({"text": pdf["text"], "match": None, "place": None, "score": 0.0})
                        continue
                    vecs = np.asarray(encoder(list(pdf["text"])), dtype=np.float64)
                    norm = np.linalg.norm(vecs, axis=1, keepdims=True)
                    sims = np.divide(vecs, norm, out=np.zeros_like(vecs), where=norm > 0) @ ref.T
                    best = np.argmax(np.round(sims, SCORE_DECIMALS), axis=1)
                    found = sims[np.arange(len(pdf)), best]
                    yield pd.DataFrame({"text": pdf["text"],
                                        "match": [keys[b] if s > 0 else None for b, s in zip(best, found)],
                                        "place": [places[b] for b in best], "score": found})

        return distinct.mapInPandas(score, f"text string, match string, place {order}, score double")

    blocks = max(1, -(-candidates.count() // BLOCK_CANDIDATES))
    part = F.pmod(F.xxhash64(key_col, text_col, order_col), F.lit(blocks))
    scored = [scores(candidates.filter(part == block).select(key_col, text_col, order_col)
                     .orderBy(order_col).collect()) for block in range(blocks)]
    if blocks == 1:
        return scored[0].drop("place")
    best = F.struct(-F.round("score", SCORE_DECIMALS), F.col("match").isNull(), "place")
    return reduce(DataFrame.unionByName, scored).groupBy("text").agg(
        F.min_by("match", best).alias("match"), F.max("score").alias("score"))


# ------------------------------------------------------------ selection

def select_by_similarity(tables: DataFrame, columns: DataFrame, keywords,
                         threshold: float = 0.6, encoder=DEFAULT_ENCODER) -> DataFrame:
    """Tables whose name or a column name has cosine >= ``threshold`` with a
    keyword; score is the table's best cosine."""
    spark = tables.sparkSession
    keys = ["source_name", "table_name"]
    terms = (tables.select(*keys, F.col("table_name").alias("term"))
             .unionByName(columns.join(tables.select(*keys), keys, "left_semi")
                          .select(*keys, F.col("column_name").alias("term"))))
    kw = spark.createDataFrame([(k, i) for i, k in enumerate(keywords)], "keyword string, pos int")
    best = nearest(terms.select("term"), kw, "keyword", "keyword", "pos", encoder)
    per_table = (terms.join(best, terms["term"] == best["text"])
                 .groupBy(*keys).agg(F.max("score").alias("score")))
    return per_table.filter(F.round("score", SCORE_DECIMALS) >= threshold)


# ------------------------------------------------------ column matching

def match_columns(columns: DataFrame, threshold: float = 0.7,
                  fields=FHIR_CANDIDATE_FIELDS, encoder=DEFAULT_ENCODER) -> DataFrame:
    """Each column's nearest FHIR candidate field by cosine of the lower-cased
    name, kept when the score exceeds ``threshold`` (ties: the earlier field)."""
    spark = columns.sparkSession
    cand = spark.createDataFrame([(f, i) for i, f in enumerate(fields)], "field string, pos int")
    named = columns.withColumn("lname", F.lower("column_name"))
    best = nearest(named.select("lname"), cand, "field", "field", "pos", encoder)
    return (named.join(best, named["lname"] == best["text"])
            .filter(F.round("score", SCORE_DECIMALS) > threshold)
            .select("source_name", "table_name", "column_name", "data_type",
                    F.col("match").alias("matched_field"), "score"))


QUANTITY_KEYS = tuple((k, c) for k, c in OBSERVATION_CODES if k not in ("hiv", "hbsag"))
CONCEPT_KEYS = (("hiv", "55277-8"), ("hbsag", "5196-1"))


def _longest_key(name, pairs):
    arr = F.array(*[F.struct(F.lit(len(k)).alias("len"), F.lit(-i).alias("neg_pos"),
                             F.lit(k).alias("key"), F.lit(c).alias("code"))
                    for i, (k, c) in enumerate(pairs)])
    return F.array_max(F.filter(arr, lambda x: F.instr(name, x["key"]) > 0))


def _target(resource, field, code=None):
    return F.struct(F.lit(resource).alias("fhir_resource"), F.lit(field).alias("fhir_field"),
                    (code if code is not None else F.lit(None).cast("string")).alias("code"))


def _own_row_id() -> Column:
    """True for a column ``id`` outside a table of patients: it numbers the table's own rows."""
    return (F.lower("column_name") == "id") & ~F.lower("table_name").rlike("(^|_)patients?$")


def refine_matches(matches: DataFrame) -> DataFrame:
    """Accept, re-target or reject each match by type family, column name and
    table name.  The first branch for the matched field decides; a failed
    condition rejects.  Output keeps accepted rows with their target.

    A column ``id`` names the patient only in a table of patients: elsewhere it
    numbers the table's own rows, and ``patient_id`` refers to the patient."""
    name, table = F.lower("column_name"), F.lower("table_name")
    fam = type_family("data_type")
    field = F.col("matched_field")
    quantity = _longest_key(name, QUANTITY_KEYS)
    concept = _longest_key(name, CONCEPT_KEYS)
    is_text = fam == "string"
    is_time = fam.isin("timestamp", "date")
    target = (
        F.when(field == "id",
               F.when(name.isin("patient", "patient_id", "id") & ~_own_row_id(), _target("Patient", "id")))
         .when(field == "name.given", F.when(is_text, _target("Patient", "name.given")))
         .when(field == "valueQuantity",
               F.when(fam.isin("decimal", "float") & quantity.isNotNull(),
                      _target("Observation", "valueQuantity", quantity["code"])))
         .when(field == "effectiveDateTime",
               F.when(is_time, F.when(table.contains("evaluation"),
                                      _target("Observation", "effectiveDateTime"))
                      .otherwise(_target("Encounter", "period.start"))))
         .when(field == "code",
               F.when(is_text & (name.contains("diagnosis") | name.contains("disease")),
                      _target("Condition", "code")))
         .when(field == "name",
               F.when(is_text & (name.contains("ward") | name.contains("department")),
                      _target("Location", "name")))
         .when(field == "valueCodeableConcept",
               F.when(is_text & concept.isNotNull(),
                      _target("Observation", "valueCodeableConcept", concept["code"])))
         .when(field == "birthDate", F.when(is_time, _target("Patient", "birthDate")))
         .when(field == "gender", F.when(is_text, _target("Patient", "gender"))))
    return (matches.withColumn("t", target).filter(F.col("t").isNotNull())
            .select("source_name", "table_name", "column_name", "matched_field", "score",
                    "t.fhir_resource", "t.fhir_field", "t.code"))


def generate_mapping(columns: DataFrame, encoder=DEFAULT_ENCODER) -> DataFrame:
    """Mapping rows (source, table, column, resource, field, code, method):
    similarity matches refined by type and name, then name rules for the
    columns that similarity leaves unmapped."""
    from medlake.operators.mapping import map_columns_by_rules
    keys = ["source_name", "table_name", "column_name"]
    refined = (refine_matches(match_columns(columns, encoder=encoder))
               .select(*keys, "fhir_resource", "fhir_field", "code")
               .withColumn("method", F.lit("similarity")))
    rest = columns.where(~_own_row_id()).join(refined.select(*keys), keys, "left_anti")
    return refined.unionByName(map_columns_by_rules(rest).withColumn("method", F.lit("rules")))


# ------------------------------------------------------ diagnosis coding

def code_diagnoses(texts: DataFrame, text_col: str, terms: DataFrame, threshold: float = 0.7,
                   encoder=DEFAULT_ENCODER, unknown: str = "UNKNOWN") -> DataFrame:
    """(diagnosis, code, score): nearest terminology label by cosine; the
    code when the score exceeds ``threshold``, else ``unknown``."""
    from medlake.operators.harmonise import prepare_terminology
    labels = prepare_terminology(terms)
    best = nearest(texts.select(text_col), labels, "code", "label", "code", encoder)
    return best.select(
        F.col("text").alias("diagnosis"),
        F.when(F.round("score", SCORE_DECIMALS) > threshold, F.col("match"))
         .otherwise(F.lit(unknown)).alias("code"), "score")


def embed_catalog_texts(tables: DataFrame, columns: DataFrame, terms: DataFrame,
                        evaluations: DataFrame, keywords, encoder=DEFAULT_ENCODER) -> DataFrame:
    """(kind, text, vector) for each distinct table name, column name,
    keyword, terminology label and diagnosis text."""
    spark = tables.sparkSession
    from medlake.operators.harmonise import prepare_terminology
    sources = [("table_name", tables.select(F.col("table_name").alias("t"))),
               ("column_name", columns.select(F.col("column_name").alias("t"))),
               ("keyword", spark.createDataFrame([(k,) for k in keywords], "t string")),
               ("label", prepare_terminology(terms).select(F.col("label").alias("t"))),
               ("diagnosis", evaluations.select(F.col("info_diagnosis").alias("t")))]
    kinds = None
    for kind, df in sources:
        part = df.filter(F.col("t").isNotNull()).distinct().withColumn("kind", F.lit(kind))
        kinds = part if kinds is None else kinds.unionByName(part)
    vectors = embed(kinds, "t", encoder)
    return kinds.join(vectors, kinds["t"] == vectors["text"]).select("kind", "text", "vector")
