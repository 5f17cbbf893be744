"""Spreadsheet sources: ``.xlsx`` workbooks landed as raw tables.

Workbooks are decoded on the executors (an ``.xlsx`` file is a zip of XML parts),
one cell per output row: (path, row, column, value, kind).  Rows of a sheet are read
one at a time.  Column names come from the header row and column types are inferred
by aggregating over all cells of a column, so many workbooks are decoded in parallel
and nothing but the small per-workbook schema reaches the driver.  A file that cannot
be read becomes a catalog entry with its error, and the others are landed.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.session import fresh_run_dir, stored

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
CELL_SCHEMA = "path string, sheet string, row int, col int, value string, kind string"
MIN_WRITERS = 16
DAY_ZERO = datetime.datetime(1899, 12, 30)
# Numbers of the built-in formats that show a date or a time of day.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _dated_styles(styles: bytes) -> set[int]:
    """The cell styles whose number format shows a date."""
    root = ET.fromstring(styles)
    dated = set(DATE_FORMATS)
    for form in root.iter(f"{_NS}numFmt"):
        # Letters in quotes or brackets, or after a backslash, are text or colours.
        code = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", form.get("formatCode", ""))
        if re.search("[ymdhs]", code, re.IGNORECASE) and "general" not in code.lower():
            dated.add(int(form.get("numFmtId")))
    formats = root.find(f"{_NS}cellXfs")
    return {i for i, xf in enumerate(formats if formats is not None else []) if int(xf.get("numFmtId", 0)) in dated}


def decode_xlsx(path: str, content: bytes, sheet: str | None = None):
    """Cells of one worksheet (the first, or the one named ``sheet``).

    The kind is s for texts, n for numbers, d for days since 1899-12-30, b for true or
    false, and e for errors."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = [(s.get("name"), s.get(f"{_REL_NS}id")) for s in book.iter(f"{_NS}sheet")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
                rels[r.get("Id")] = r.get("Target")
        chosen = next((s for s in sheets if sheet is None or s[0] == sheet), None)
        if chosen is None:
            return
        target = rels.get(chosen[1], "worksheets/sheet1.xml").lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        dated = _dated_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        for _, row in ET.iterparse(z.open(part)):
            if row.tag != f"{_NS}row":
                continue
            for c in row.iter(f"{_NS}c"):
                kind = c.get("t", "n")
                if kind == "n" and int(c.get("s", 0)) in dated:
                    kind = "d"
                v = c.find(f"{_NS}v")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
                elif v is None:
                    continue
                elif kind == "s":
                    value = shared[int(v.text)]
                else:
                    value = v.text
                ref = c.get("r")
                yield (path, chosen[0], int(re.sub(r"[A-Z]+", "", ref)), _col_index(ref),
                       value, "s" if kind in ("s", "inlineStr", "str") else kind)
            row.clear()


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """The workbooks under ``path`` (a folder or glob): path and content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def from_days(days: Column) -> Column:
    """The time, to the nearest second, of a number of days since 1899-12-30."""
    return F.lit(DAY_ZERO).cast("timestamp_ntz") + F.make_dt_interval(secs=F.round(days * 86400).cast("long"))


def read_cells(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """All cells of workbooks (path, content), and one row of kind ``unreadable`` per file that fails.

    Dates are given as text, such as 2024-05-01 00:00:00."""
    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows = list(decode_xlsx(path, bytes(content), sheet))
                except Exception as error:  # whatever is wrong with one file, the others are loaded
                    rows = [(path, None, None, None, f"{type(error).__name__}: {error}", "unreadable")]
                yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "value", "kind"]).astype(
                    {"row": "Int32", "col": "Int32"})

    day = from_days(F.when(F.col("kind") == "d", F.col("value").try_cast("double"))).cast("string")
    return files.select("path", "content").mapInPandas(decode, CELL_SCHEMA).withColumn("value", F.coalesce(day, "value"))


_SPARK_TYPE_NAMES = {"bigint": "LongType()", "double": "DoubleType()",
                     "boolean": "BooleanType()", "string": "StringType()", "date": "DateType()",
                     "timestamp_ntz": "TimestampNTZType()"}


def infer_columns(cells: DataFrame) -> DataFrame:
    """(path, col, name, spark_type): header names from row 1 and the
    narrowest type that holds every value of the column."""
    header = (cells.filter(F.col("row") == 1)
              .select("path", "col", F.col("value").alias("name")))
    body = cells.filter(F.col("row") > 1)
    integral = F.col("value").rlike(r"^-?[0-9]+$")
    stats = body.groupBy("path", "col").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("kind") == "n").alias("numeric"),
        F.count_if((F.col("kind") == "n") & integral).alias("integral"),
        F.count_if(F.col("kind") == "b").alias("boolean"),
        F.count_if(F.col("kind") == "d").alias("dated"),
        F.count_if((F.col("kind") == "d") & F.col("value").endswith(" 00:00:00")).alias("days"))
    typ = (F.when(F.col("n").isNull() | (F.col("n") == 0), "string")
            .when(F.col("integral") == F.col("n"), "bigint")
            .when(F.col("numeric") == F.col("n"), "double")
            .when(F.col("boolean") == F.col("n"), "boolean")
            .when(F.col("days") == F.col("n"), "date")
            .when(F.col("dated") == F.col("n"), "timestamp_ntz")
            .otherwise("string"))
    return header.join(stats, ["path", "col"], "left").select("path", "col", "name",
                                                              typ.alias("type"))


def workbook_rows(cells: DataFrame, n_columns: int) -> DataFrame:
    """Data rows (row 2 onwards) of all workbooks at once, one text column
    ``c<i>`` per sheet column: a single grouped pivot over (path, row)."""
    return (cells.filter(F.col("row") > 1).groupBy("path", "row")
            .pivot("col", list(range(1, n_columns + 1))).agg(F.first("value"))
            .select("path", "row", *[F.col(f"`{i}`").alias(f"c{i}")
                                     for i in range(1, n_columns + 1)]))


def typed_table(rows: DataFrame, columns) -> DataFrame:
    """One workbook's rows cast to the inferred types; ``columns`` is its
    list of (col, name, type) in column order."""
    casts = []
    for c, name, typ in columns:
        value = F.col(f"c{c}")
        if typ == "boolean":
            value = value == F.lit("1")
        casts.append(value.try_cast(typ).alias(name))
    return rows.select(*casts)


def table_name(workbook: str, folder: str = "") -> str:
    """A workbook's path below ``folder`` without its ending; a slash becomes
    ``%2F``, so that files of one name in different folders stay apart."""
    below = workbook.partition(f"{urlsplit(folder).path.rstrip('/')}/")[2] if folder else workbook.strip("/")
    return re.sub(r"\.xlsx$", "", below or workbook.rsplit("/", 1)[-1]).replace("/", "%2F")


def _distinct_names(columns: list[tuple]) -> list[tuple]:
    """Number the columns whose name, ignoring case, an earlier one has already."""
    seen, out = set(), []
    for col, name, kind in sorted(columns):
        name = name if name.lower() not in seen else f"{name}_{col}"
        seen.add(name.lower())
        out.append((col, name, kind))
    return out


def land_workbooks(files: DataFrame, source_name: str, raw_dir: str, sheet: str | None = None,
                   folder: str = "") -> DataFrame:
    """Land every workbook (path, content) as ``<raw_dir>/<table>``, named by ``table_name``.

    Returns one catalog entry per workbook; one that cannot be read, or has no header
    row in that sheet, has an ``error`` and no table.
    """
    spark = files.sparkSession
    cells = stored(read_cells(files, sheet), "workbook-cells")
    by_path: dict[str, list] = {}
    for r in infer_columns(cells.where("kind != 'unreadable'")).collect():  # one row per workbook column
        by_path.setdefault(r.path, []).append((r.col, r.name, r.type))
    errors = {r.path: r.value for r in cells.where("kind = 'unreadable'").select("path", "value").collect()}
    listed = sorted(r.path for r in files.select("path").collect())
    if by_path:
        width = max(c for cols in by_path.values() for c, _, _ in cols)
        numbers = {p: i for i, p in enumerate(sorted(by_path))}
        number = spark.createDataFrame(list(numbers.items()), "path string, book int")
        path = fresh_run_dir(spark, "workbook-rows")
        rows = workbook_rows(cells, width).join(number, "path").drop("path")
        # A folder per workbook, so that each table below reads its own rows only.
        rows.repartition("book").write.partitionBy("book").parquet(path)
        schema = rows.drop("book").schema
        counts = dict(cells.where("row > 1").groupBy("path").agg(F.count_distinct("row")).collect())

    def land(p: str) -> tuple:
        table = table_name(p, folder)
        if p not in by_path:
            return source_name, table, "EXCEL", None, None, errors.get(p, "no header row")
        cols, book = _distinct_names(by_path[p]), numbers[p]
        # A workbook with nothing below its header has no folder.
        own = spark.read.schema(schema).parquet(f"{path}/book={book}") if p in counts else spark.createDataFrame([], schema)
        typed_table(own, cols).write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/{table}")
        return (source_name, table, "EXCEL", [(name, _SPARK_TYPE_NAMES[t]) for _, name, t in cols],
                counts.get(p, 0), None)

    # Each table has columns of its own and so a write of its own, most of them a task of a moment:
    # written one after another, they would leave the cluster idle.
    with ThreadPoolExecutor(max(MIN_WRITERS, spark.sparkContext.defaultParallelism)) as writers:
        entries = list(writers.map(inheritable_thread_target(spark)(land), listed))
    return spark.createDataFrame(entries, ENTRY_SCHEMA)


def ingest_workbooks(spark: SparkSession, path: str, source_name: str, raw_dir: str,
                     sheet: str | None = None) -> DataFrame:
    """Land every workbook under a folder; see :func:`land_workbooks`."""
    return land_workbooks(workbook_files(spark, path), source_name, raw_dir, sheet, path)


ENTRY_SCHEMA = ("source_name string, table_name string, table_type string, "
                "columns array<struct<name:string,type:string>>, row_count bigint, error string")
