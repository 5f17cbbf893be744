"""Patient lists that clinics keep as ``.xlsx`` workbooks, loaded into one typed table.

Every workbook is decoded by itself on the executors, so one that cannot be read
becomes a row with its error and the others go on.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.sources.workbooks import DAY_ZERO, decode_xlsx, from_days

SHEET = "PatientList"
TYPES = {"name": "string", "birth_date": "date", "admission_date": "timestamp_ntz", "weight": "double",
         "ward_name": "string"}
ROW = "path string, row_number int, name string, birth_date double, admission_date double, weight double, ward_name string, error string"


def _list_rows(path: str, content: bytes):
    """(path, row number, the five values, no error) of each row of a workbook that has one of them."""
    place, rows, found = {}, {}, False
    for _, _, row, column, value, kind in decode_xlsx(path, content, SHEET):
        found = True
        if row == 1:
            name = value.strip().lower()
            if name in TYPES and name not in place.values():
                place[column] = name
        elif column in place:
            name = place[column]
            if TYPES[name] != "string":
                value = float(value) if kind in ("n", "d") else None
            if value is not None:
                rows.setdefault(row, {})[name] = value
    if not found:
        raise ValueError(f"no cells in a sheet {SHEET}")
    return [(path, row, *[values.get(name) for name in TYPES], None) for row, values in rows.items()]


def decode_patient_lists(files: DataFrame) -> DataFrame:
    """Rows of all workbooks in ``files`` (path, content), and one row with ``error`` per unreadable one.

    Sheets count days from 1899-12-30, with the time of day as a fraction; times are
    given to the nearest second."""
    def decode(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = _list_rows(path, bytes(content))
                except Exception as error:  # whatever is wrong with one file, the others are loaded
                    rows = [(path, *[None] * 6, f"{type(error).__name__}: {error}")]
                yield pd.DataFrame(rows, columns=["path", "row_number", *TYPES, "error"]).astype(
                    {"row_number": "Int32", "birth_date": "float64", "admission_date": "float64", "weight": "float64"})

    zero = F.lit(DAY_ZERO).cast("timestamp_ntz")
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    return (files.select("path", "content").mapInPandas(decode, ROW)
            .withColumns({c: number(c) for c in ("birth_date", "admission_date", "weight")})
            .select("path", "row_number", "name",
                    F.date_add(F.to_date(zero), F.floor("birth_date").cast("int")).alias("birth_date"),
                    from_days(F.col("admission_date")).alias("admission_date"),
                    "weight", "ward_name", "error"))


def patient_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where("error is null").drop("error")


def unreadable(decoded: DataFrame) -> DataFrame:
    return decoded.where("error is not null").select("path", "error")
