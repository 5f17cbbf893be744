"""One person across hospitals: patient records whose names are alike on one birth day.

Names are compared by the cosine of their character trigrams.  Comparing all
records of a birth day would not do where very many share one, such as a default
date.  A pair can only reach the limit if it shares a trigram among the first ones
of both names, when trigrams are put in a fixed order, rarest first, and the last
ones that could not reach the limit alone are left off.  So records are joined on
the birth day and such a trigram.  A pair of day and trigram that is still common is
split into blocks, which are compared two by two in tasks of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.functions.text import trigram_form, trigrams
from medlake.operators.groups import connected
from medlake.operators.joins import looked_up
from medlake.operators.similarity import BROADCAST_MAX_TRIGRAM_ROWS, SCORE_DECIMALS, broadcast_if_small
from medlake.operators.versions import latest_versions
from medlake.session import stored

SIMILARITY = 0.7
PLACEHOLDER_BIRTHDAY = "1900-01-01"
BLOCK_ROWS = 5_000
COMMON_TRIGRAMS = 10_000


def _dot(left: Column, right: Column) -> Column:
    """How many pairs of equal trigrams two lists have: the product of their count vectors."""
    return F.aggregate(left, F.lit(0), lambda total, tri: total + F.size(F.filter(right, lambda other: other == tri)))


def _marks(names: DataFrame, limit: float) -> Callable[[str], Column]:
    """A function that gives the trigrams by which a name can be found.

    The order needs no exact counts: trigrams beyond the most common ones all count as rare."""
    held = names.select(F.explode(F.array_distinct(trigrams("form"))).alias("mark")).groupBy("mark").count()
    common = dict(held.orderBy(F.desc("count"), "mark").limit(COMMON_TRIGRAMS).collect())

    def first(form: str) -> list[str]:
        times = Counter(form[i:i + 3] for i in range(len(form) - 2))
        rest = sum(n * n for n in times.values())
        least, marks = limit * limit * rest, []
        for mark in sorted(times, key=lambda tri: (common.get(tri, 0), tri)):
            if rest < least:
                break
            marks.append(mark)
            rest -= times[mark] ** 2
        return marks

    @F.pandas_udf("array<string>")
    def marks(forms: pd.Series) -> pd.Series:
        return forms.map(first)

    return marks


def similar_names(names: DataFrame, limit: float = SIMILARITY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of names of one day whose similarity, rounded to 6 decimals, exceeds ``limit``.

    names: node (long, unique), day and form, the name as ``trigram_form`` gives it.
    Returns a and b, the nodes of each pair once.
    """
    marks, tris = _marks(names, limit), trigrams("form")
    bit = lambda tri: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(tri), F.lit(64)).cast("int"))
    names = names.select("node", "day", "form", _dot(tris, tris).alias("square"), F.aggregate(
        tris, F.lit(0).cast("long"), lambda bits, tri: bits.bitwiseOR(bit(tri))).alias("bits"))
    marked = lambda some: some.select(*names.columns, F.explode(marks("form")).alias("mark"))
    # Only a day with more names than a block holds can have a trigram with more.
    full = names.groupBy("day").count().where(F.col("count") > block_rows).select("day")
    blocks = broadcast_if_small(stored(
        marked(names.join(full, "day", "left_semi")).groupBy("day", "mark").count().where(F.col("count") > block_rows)
        .select("day", "mark", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")), "name-blocks"),
        BROADCAST_MAX_TRIGRAM_ROWS)
    last = F.coalesce("blocks", F.lit(1)) - 1
    dealt = (marked(names).join(blocks, ["day", "mark"], "left")
             .withColumn("own", F.pmod(F.xxhash64("node"), last + 1).cast("int"))
             .withColumn("met", F.explode(F.sequence(F.lit(0), last)))
             .select("day", "mark", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"),
                     "own", "node", "form", "square", "bits"))
    # Both sides are the same rows, so they are dealt out once.  Names go with them: a pair is
    # compared where it meets, and only similar ones are passed on.  They are many more rows than
    # their source suggests, hence the hint not to broadcast them.
    one, other = (dealt.select("day", "mark", "i", "j", *[
        F.col(c).alias(f"{k}_{c}") for c in ("own", "node", "form", "square", "bits")]) for k in "ab")
    # Every bit that only one name has stands for a trigram that the other lacks.  What is left of
    # both bounds the similarity, so most pairs need no comparison of their trigrams.
    left = [F.expr(f"1 - bit_count({k}_bits & ~{o}_bits) / {k}_square") for k, o in ("ab", "ba")]
    possible = left[0] * left[1] >= limit * limit
    score = _dot(trigrams("a_form"), trigrams("b_form")) / (F.sqrt("a_square") * F.sqrt("b_square"))
    return (one.hint("merge").join(other, ["day", "mark", "i", "j"]).where("a_node < b_node and (a_own != b_own or i = j)")
            .where(F.when(possible, F.round(score, SCORE_DECIMALS) > limit))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())


def link_patients(patients: DataFrame, limit: float = SIMILARITY, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give the patient records of one person one person_id, the smallest of their ids.

    patients: id, source_name, name, birth_date, write_date, in any number of
    versions.  Two records match if they have the same birth day, other than the
    placeholder, and similar names; all records connected by matches are one person.
    A record without a birth date, or without a letter or digit in its name, matches
    none.  Returns id, source_name, person_id and records, how many the person has.
    """
    day = F.col("birth_date").cast("date")
    records = latest_versions(patients, ["source_name", "name", "birth_date"]).select(
        "id", "source_name", day.alias("day"), trigram_form("name").alias("form"))
    named = F.coalesce((F.length("form") > 2) & (F.col("day") != F.lit(PLACEHOLDER_BIRTHDAY).cast("date")), F.lit(False))
    records = stored(records.withColumn("named", named), "patient-names")
    # Records written alike are one name; only different names are compared.
    names = stored(records.where("named").groupBy("day", "form").agg(
        F.min("id").alias("node"), F.count("*").alias("same")), "names")
    groups = connected(similar_names(names, limit, block_rows))
    persons = names.join(groups, "node", "left").withColumn("person_id", F.coalesce("group", "node"))
    sizes = persons.groupBy("person_id").agg(F.sum("same").alias("records"))
    persons = persons.join(sizes, "person_id").select("day", "form", "person_id", "records")
    linked = looked_up(records.where("named"), ["day", "form"], persons)
    return linked.select("id", "source_name", "person_id", "records").union(
        records.where("not named").select("id", "source_name", F.col("id"), F.lit(1).cast("long")))


def merge_patients(patients: DataFrame, persons: DataFrame, clinical: dict[str, DataFrame]) -> DataFrame:
    """One master record per person, with the number of the person's records in every clinical table.

    persons: id and person_id of every patient record.  ``clinical`` maps the name of
    each counted column to a table with patient_id.  Name, birth date and gender are
    each the latest usable value of the person's records.
    """
    code = F.lower(F.trim("gender"))
    usable = {"name": F.when(F.col("name").rlike(r"\S"), F.col("name")),
              "birth_date": F.when(F.col("birth_date").cast("date") != F.lit(PLACEHOLDER_BIRTHDAY).cast("date"),
                                   F.col("birth_date").cast("date")),
              "gender": F.when(code.isin("f", "female"), "female").when(code.isin("m", "male"), "male")}
    of = persons.select("id", "person_id")
    records = latest_versions(patients, ["source_name", *usable]).withColumns(usable).join(of, "id")
    newest = F.struct("write_date", "id")
    merged = records.groupBy("person_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in usable],
        F.count("*").alias("records"), F.count_distinct("source_name").alias("sources"))
    if not clinical:
        return merged
    visits = reduce(DataFrame.union, [latest_versions(table, ["patient_id"]).select(
        F.col("patient_id").alias("id"), F.lit(column).alias("kind")) for column, table in clinical.items()])
    # Counted per patient first, so a patient with very many records is one row in the join.
    counts = visits.groupBy("id").agg(*[F.count_if(F.col("kind") == column).alias(column) for column in clinical])
    counts = counts.join(of, "id").groupBy("person_id").agg(*[F.sum(column).alias(column) for column in clinical])
    return merged.join(counts, "person_id", "left").fillna(0, list(clinical))


def with_person_ids(records: DataFrame, persons: DataFrame) -> DataFrame:
    """Clinical records with each known patient_id replaced by the person's; others keep theirs."""
    moved = persons.where("id != person_id").select(F.col("id").alias("_from"), F.col("person_id").alias("_to"))
    return (records.join(moved, records["patient_id"] == moved["_from"], "left")
            .withColumn("patient_id", F.coalesce("_to", "patient_id")).drop("_from", "_to"))
