"""Text expressions: keyword tests, type families, trigram normal forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_hits(name, keywords) -> Column:
    """Number of distinct keywords contained in the lower-cased name."""
    lowered = F.lower(col_(name))
    arr = F.array(*[F.lit(k) for k in dict.fromkeys(keywords)])
    return F.size(F.filter(arr, lambda k: F.instr(lowered, k) > 0))


def ilike_any(name, patterns) -> Column:
    """True when the name matches any SQL ``ILIKE`` pattern."""
    c = col_(name)
    out = F.lit(False)
    for p in patterns:
        out = out | c.ilike(p)
    return out


def type_family(data_type) -> Column:
    """One family for database type names and spreadsheet (Spark) type names."""
    t = F.lower(col_(data_type))
    return (F.when(t.isin("character varying", "character", "text", "varchar", "stringtype()"),
                   "string")
             .when(t.isin("smallint", "integer", "bigint", "integertype()", "longtype()"),
                   "integer")
             .when(t == "numeric", "decimal")
             .when(t.isin("double precision", "real", "doubletype()", "floattype()"), "float")
             .when(t.isin("date", "datetype()"), "date")
             .when(t.startswith("timestamp") | (t == "timestamptype()"), "timestamp")
             .when(t.isin("boolean", "booleantype()"), "boolean")
             .otherwise("other"))


def trigram_form(text) -> Column:
    """Lower-cased text with each run of non letter/digit characters made one
    space, trimmed, and padded with one space at each end."""
    cleaned = F.trim(F.regexp_replace(F.lower(col_(text)), r"[^\p{L}\p{N}]+", " "))
    return F.concat(F.lit(" "), cleaned, F.lit(" "))


def trigrams(form) -> Column:
    """Array of the 3-character substrings of a padded form (empty if < 3)."""
    f = col_(form)
    n = F.length(f)
    return F.when(n >= 3, F.transform(F.sequence(F.lit(1), n - 2),
                                      lambda i: F.substring(f, i, 3))) \
            .otherwise(F.array().cast("array<string>"))


def _normal_form(s: str | None) -> str | None:
    if s is None:
        return None
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).casefold())
    return " ".join(folded.split())


@pandas_udf(StringType())
def normal_form(texts: pd.Series) -> pd.Series:
    """Unicode NFC, case-folded, trimmed, inner white space made one space.

    Spark has no Unicode normalisation built in, so this small Arrow-batched
    helper does it; callers apply it to distinct values only."""
    return texts.map(_normal_form)
