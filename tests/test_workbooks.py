import datetime
import threading
import zipfile

from medlake.plans import hospitals
from medlake.sources import workbooks
from medlake.sources.lake import read_table

_SHEET = ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
          'spreadsheetml/2006/main"><sheetData>{rows}</sheetData></worksheet>')


_STYLES = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts><numFmt numFmtId="170" '
           'formatCode="[Red]dd\\/mm\\/yyyy hh:mm"/><numFmt numFmtId="171" formatCode="0.0&quot; days&quot;"/></numFmts><cellXfs>'
           '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')


def _cell(ref, value):
    if isinstance(value, tuple):  # a number and its style
        return f'<c r="{ref}" s="{value[1]}"><v>{value[0]}</v></c>'
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def write_xlsx(path, rows):
    """A minimal workbook with one sheet; the rows are made up for the test."""
    body = "".join(
        f'<row r="{i + 1}">' + "".join(_cell(f"{chr(65 + j)}{i + 1}", v)
                                      for j, v in enumerate(r) if v is not None) + "</row>"
        for i, r in enumerate(rows))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="PatientList" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", _STYLES)
        z.writestr("xl/worksheets/sheet1.xml", _SHEET.format(rows=body))


def test_workbooks_land_with_inferred_types(spark, tmp_path):
    src = tmp_path / "books"
    src.mkdir()
    write_xlsx(src / "ward_list.xlsx", [["id", "ward", "beds", "open"],
                                        [1, "Pédiatrie", 12.5, True],
                                        [2, None, 3, False], [3, "ICU", 4, True]])
    write_xlsx(src / "staff.xlsx", [["name"], ["A"], ["B"]])
    entries = workbooks.ingest_workbooks(spark, str(src), "xl_source", str(tmp_path / "raw"))
    got = {r.table_name: r for r in entries.collect()}
    assert got["ward_list"].row_count == 3 and got["staff"].row_count == 2
    assert [(c.name, c.type) for c in got["ward_list"].columns] == [
        ("id", "LongType()"), ("ward", "StringType()"), ("beds", "DoubleType()"),
        ("open", "BooleanType()")]
    back = spark.read.parquet(str(tmp_path / "raw" / "ward_list")).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, "Pédiatrie", 12.5, True), (2, None, 3.0, False),
                                        (3, "ICU", 4.0, True)]


def test_workbooks_of_one_name_in_different_folders_all_land(spark, tmp_path):
    for folder, names in (("x", ["A", "B"]), ("y", ["C"])):  # made-up rows
        (tmp_path / "books" / folder).mkdir(parents=True)
        write_xlsx(tmp_path / "books" / folder / "list.xlsx", [["name"], *[[n] for n in names]])
    entries = workbooks.ingest_workbooks(spark, str(tmp_path / "books"), "xl_source", str(tmp_path / "raw"))
    landed = {r.table_name: sorted(x.name for x in spark.read.parquet(f"{tmp_path}/raw/{r.table_name}").collect())
              for r in entries.collect()}
    assert landed == {"x%2Flist": ["A", "B"], "y%2Flist": ["C"]}


def test_dates_come_from_cell_styles_and_bad_files_are_recorded(spark, tmp_path):
    books = tmp_path / "books"
    books.mkdir()
    write_xlsx(books / "stays.xlsx", [["born", "seen", "length", "Born", "mixed"],
                                      [(36526, 1), (45292.5, 2), (3, 3), 7, (36526, 1)], [None, (45293, 2), (4.5, 3), 8, "soon"]])
    (books / "cut.xlsx").write_bytes((books / "stays.xlsx").read_bytes()[:300])
    entries = workbooks.ingest_workbooks(spark, f"file:{books}", "xl_source", f"file:{tmp_path}/raw")
    got = {r.table_name: r for r in entries.collect()}
    assert got["cut"].error and got["cut"].columns is None and got["stays"].error is None
    assert [(c.name, c.type) for c in got["stays"].columns] == [
        ("born", "DateType()"), ("seen", "TimestampNTZType()"), ("length", "DoubleType()"), ("Born_4", "LongType()"),
        ("mixed", "StringType()")]
    rows = spark.read.parquet(str(tmp_path / "raw" / "stays")).orderBy("seen").collect()
    assert [tuple(r) for r in rows] == [
        (datetime.date(2000, 1, 1), datetime.datetime(2024, 1, 1, 12), 3.0, 7, "2000-01-01 00:00:00"),
        (None, datetime.datetime(2024, 1, 2), 4.5, 8, "soon")]


def test_every_given_workbook_is_landed_or_recorded(spark, tiny, tmp_path):
    files = {r.path for r in read_table(spark, tiny, "workbook_files").select("path").collect()}
    entries = hospitals.ingest_workbooks(spark, tiny, str(tmp_path)).collect()
    assert {e.table_name for e in entries} == {workbooks.table_name(p) for p in files}
    read = [e for e in entries if e.error is None]
    assert read and all(spark.read.parquet(f"{tmp_path}/{e.table_name}").count() == e.row_count for e in read)
    assert any(c.name.strip().lower() == "birth_date" and c.type == "DateType()" for e in read for c in e.columns)


def test_tables_are_written_side_by_side(spark, tmp_path, monkeypatch):
    books = tmp_path / "books"
    books.mkdir()
    for name in ("a", "b", "c"):  # made-up rows; the last has none below its header
        write_xlsx(books / f"{name}.xlsx", [["name"], *([[name]] if name != "c" else [])])
    together, typed = threading.Barrier(3, timeout=60), workbooks.typed_table

    def meet(rows, columns):
        together.wait()  # fails unless all three are being written at once
        return typed(rows, columns)

    monkeypatch.setattr(workbooks, "typed_table", meet)
    entries = workbooks.ingest_workbooks(spark, str(books), "xl_source", str(tmp_path / "raw")).collect()
    assert [(e.table_name, e.row_count) for e in entries] == [("a", 1), ("b", 1), ("c", 0)]
    assert [spark.read.parquet(f"{tmp_path}/raw/{e.table_name}").count() for e in entries] == [1, 1, 0]
