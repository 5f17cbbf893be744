import datetime
import io
import os
import zipfile

from oracle import assert_matches
from pyspark.sql import functions as F

from medlake.operators import consistency, mapped, morbidity
from medlake.plans import hospitals, quality, reports
from medlake.sources import patient_lists


def test_harmonised_tables(spark, lake):
    assert_matches(hospitals.harmonise_mapped_tables(spark, lake), lake, mapped.HARMONISED_TABLES_SQL)


def test_clinical_consistency(spark, lake):
    assert_matches(quality.clinical_consistency_report(spark, lake), lake, consistency.CLINICAL_CONSISTENCY_SQL)


def test_monthly_morbidity(spark, lake):
    assert_matches(reports.monthly_morbidity_by_chapter(spark, lake), lake, morbidity.MONTHLY_MORBIDITY_SQL)


def test_stays_overlap_across_days_and_within_one(spark):
    def at(day, hour=0):
        return datetime.datetime(2024, 1, day, hour)

    stays = [(1, 7, at(1), at(9)), (2, 7, at(3), at(4)), (3, 7, at(10), at(11)), (4, 7, at(11), None),
             (5, 8, at(1, 1), at(1, 3)), (6, 8, at(1, 2), at(1, 4)), (7, 8, at(1, 4), at(1, 5)),
             (8, None, at(1), at(9)), (9, None, at(1), at(9)), (10, 7, at(3), at(3)), (11, 9, None, None)]
    df = spark.createDataFrame([("h", *s) for s in stays], "source_name string, id long, patient_id long, "
                               "admission_date timestamp_ntz, discharge_date timestamp_ntz")
    assert {r.id for r in consistency.overlapping_stays(df).collect()} == {1, 2, 5, 6}


def test_landed_tables_are_harmonised_and_keyless_ones_reported(spark, tmp_path):
    landed = spark.createDataFrame([(5, "h", 3, 61.5), (6, "h", None, 50.0)],
                                   "id long, source_name string, Patient long, Weight double")
    mapping = spark.createDataFrame(
        [("h", "visit", "patient", "Patient", "id", None), ("h", "visit", "id", "Patient", "id", None),
         ("h", "visit", "weight", "Observation", "valueQuantity", "29463-7"),
         ("h", "stock", "id", "Patient", "id", None)],
        "source_name string, table_name string, column_name string, fhir_resource string, fhir_field string, code string")
    visits = mapped.as_records(landed, "visit", F.col("id"))
    stock = mapped.as_records(landed, "stock", F.col("id") + 100)
    both = visits.union(stock)
    assert mapped.write_harmonised(both, mapping, str(tmp_path / "out"))
    got = spark.read.parquet(str(tmp_path / "out")).select("record_id", "patient_id", "weight").collect()
    assert sorted(map(tuple, got)) == [(5, "h/3", 61.5), (6, None, 50.0)]
    assert [tuple(r) for r in mapped.keyless_tables(both, mapping).collect()] == [("h", "stock", 2)]
    assert not mapped.write_harmonised(stock, mapping, str(tmp_path / "none"))
    assert not os.path.exists(tmp_path / "none")


def _workbook(rows):
    """A minimal workbook, made up for the test: texts in the cells, numbers as they are."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = "".join(
        f'<row r="{r}">' + "".join(
            f'<c r="{"ABCDEF"[i]}{r}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>' if isinstance(v, str)
            else f'<c r="{"ABCDEF"[i]}{r}"><v>{v}</v></c>' for i, v in enumerate(values) if v is not None) + "</row>"
        for r, values in rows.items())
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      '<sheet name="PatientList" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                                                 '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
    return out.getvalue()


def test_patient_lists_of_odd_workbooks(spark):
    book = _workbook({1: [" Name", "BIRTH_DATE ", "admission_date", "note"], 2: [" Ann ", 36526, 45292.500005, "x"],
                      4: ["Bo", "unknown", None, None], 5: [None, None, None, "only a note"]})
    files = spark.createDataFrame([("a/list.xlsx", book), ("b/list.xlsx", book), ("c/list.xlsx", book[:200]),
                                   ("d/list.xlsx", None)], "path string, content binary")
    decoded = patient_lists.decode_patient_lists(files)
    expected = [(2, " Ann ", datetime.date(2000, 1, 1), datetime.datetime(2024, 1, 1, 12), None, None),
                (4, "Bo", None, None, None, None)]
    assert sorted(map(tuple, patient_lists.patient_rows(decoded).collect()), key=lambda r: r[:2]) == [
        (path, *row) for path in ("a/list.xlsx", "b/list.xlsx") for row in expected]
    assert {r.path for r in patient_lists.unreadable(decoded).collect()} == {"c/list.xlsx", "d/list.xlsx"}


def test_patient_lists_are_landed_with_their_errors(spark, lake, tmp_path):
    errors = hospitals.run_load_patient_workbooks(spark, lake, str(tmp_path))
    landed = spark.read.parquet(f"{tmp_path}/patient_lists").where("result = 'rows'")
    assert landed.count() == hospitals.load_patient_workbooks(spark, lake).count() > 0
    assert errors.where("error is null").isEmpty()
