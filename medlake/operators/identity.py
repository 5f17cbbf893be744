"""Patient identity: duplicate identities, deduplication and re-keying.

An identity is (name, birth_date) compared exactly.  Per-identity minima are
computed with a grouped aggregate (partial aggregation handles an identity
carried by many rows), then matched back with a semi join whose key includes
the patient id, so no single join key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = ("name", "birth_date")


def duplicate_groups(df: DataFrame, keys=IDENTITY) -> DataFrame:
    """Identities carried by more than one row (nulls group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
              .filter(F.col("n_rows") > 1))


def dedupe(df: DataFrame, id_col: str = "id", keys=IDENTITY,
           group_nulls: bool = False) -> DataFrame:
    """Per identity keep only the rows of the smallest id in text order
    ("10" sorts before "9").  Rows with a null identity part are all kept
    unless ``group_nulls`` makes null equal to null, as the original job did.
    """
    id_text = F.col(id_col).cast("string")
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    candidates = df if group_nulls else df.filter(complete)
    winners = (candidates.groupBy(*keys).agg(F.min(id_text).alias("_win"))
               .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_win"))
    cond = id_text == F.col("_win")
    for i, k in enumerate(keys):
        cond = cond & (F.col(k).eqNullSafe(F.col(f"_k{i}")) if group_nulls
                       else F.col(k) == F.col(f"_k{i}"))
    kept = df.join(winners, cond, "left_semi")
    if group_nulls:
        return kept
    return kept.unionByName(df.filter(~complete))


def stable_key(id_col: str = "id", keys=IDENTITY) -> Column:
    """A text key fixed by (name, birth_date) when both are set, else by the id.

    SHA-256 (hex) of ``I|<birth_date to the microsecond>|<name>`` or of
    ``K|<id>``: the prefixes keep the two kinds apart and the fixed-width
    date makes the text unambiguous, so equal identities share a key and
    different ones never do, in every run and on every cluster.
    """
    name, birth = keys
    complete = F.col(name).isNotNull() & F.col(birth).isNotNull()
    # As text rather than through date_format, which would move a time without
    # zone into the session's zone, where two times can become one.
    text = F.col(birth).cast("timestamp_ntz").cast("string")
    text = F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    ident = F.concat(F.lit("I|"), text, F.lit("|"), F.col(name))
    by_id = F.concat(F.lit("K|"), F.col(id_col).cast("string"))
    return F.sha2(F.when(complete, ident).otherwise(by_id), 256)


def rekey_stable(df: DataFrame, id_col: str = "id", keys=IDENTITY) -> DataFrame:
    return df.withColumn("new_patient_id", stable_key(id_col, keys))


def rekey_random(df: DataFrame, id_col: str = "id", keys=IDENTITY) -> DataFrame:
    """The original re-keying: if any identity (nulls grouping together)
    still has more than one row, every row gets a fresh random UUID;
    otherwise the id as text.  The test is one small aggregate action."""
    has_duplicates = duplicate_groups(df, keys).limit(1).count() > 0
    new = F.expr("uuid()") if has_duplicates else F.col(id_col).cast("string")
    return df.withColumn("new_patient_id", new)


DUPLICATE_PATIENT_GROUPS_SQL = """
SELECT name, birth_date, count(*)::BIGINT AS n_rows
FROM (SELECT * FROM patient QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
GROUP BY name, birth_date HAVING count(*) > 1
"""

DEDUPE_PATIENTS_SQL = """
WITH p AS (SELECT * FROM patient QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
SELECT id, source_name, name, birth_date, gender, create_date, write_date FROM p
WHERE name IS NULL OR birth_date IS NULL
   OR id::VARCHAR = (SELECT min(q.id::VARCHAR) FROM p q
                     WHERE q.name = p.name AND q.birth_date = p.birth_date)
"""

DEDUPE_PATIENTS_REFERENCE_SQL = """
WITH p AS (SELECT * FROM patient QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
SELECT id, source_name, name, birth_date, gender, create_date, write_date FROM p
WHERE id::VARCHAR = (SELECT min(q.id::VARCHAR) FROM p q
                     WHERE q.name IS NOT DISTINCT FROM p.name
                       AND q.birth_date IS NOT DISTINCT FROM p.birth_date)
"""

REKEY_PATIENTS_SQL = """
SELECT id, name, birth_date,
       sha256(CASE WHEN name IS NOT NULL AND birth_date IS NOT NULL
                   THEN 'I|' || strftime(birth_date, '%Y-%m-%d %H:%M:%S.%f') || '|' || name
                   ELSE 'K|' || id::VARCHAR END) AS new_patient_id
FROM (SELECT * FROM patient QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC) = 1)
"""
