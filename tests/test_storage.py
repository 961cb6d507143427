"""Files, zones, workbook archives and warehouse tables on small made-up rows.

The rows below are invented for the tests; they include quotes, commas,
line-edge spaces, non-ASCII text, nulls and repeated rows on purpose.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from tillroll.functions import number_text
from tillroll.operators import zones
from tillroll.schemas import SOURCE_COLUMNS
from tillroll.sources import files, workbook

ODD_TEXT = [
    ("700001", "MUG-7", 'BLUE "SPECKLED" MUG, LARGE', " 4 ", "09/11/2023 07:15", "3.20", "40001.0", "United Kingdom"),
    ("700001", "MUG-7", 'BLUE "SPECKLED" MUG, LARGE', " 4 ", "09/11/2023 07:15", "3.20", "40001.0", "United Kingdom"),
    ("C700002", "VOUCHER", "Goodwill ", "-1", "2023-11-09 08:30:00", "12.00", None, "Côte d’Ivoire"),
    ("007", "SHIP", None, "abc", "31/02/2023 10:00", "free", "7", " France"),
]


def _text_frame(spark, rows=ODD_TEXT):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS))


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = _text_frame(spark)
    at = os.path.join(scratch_dir, "csv")
    assert files.write_csv(df, at) == len(ODD_TEXT)
    back = files.read_csv_text(spark, at)
    assert back.columns == SOURCE_COLUMNS
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_keeps_empty_text_and_its_own_input(spark, scratch_dir):
    at = os.path.join(scratch_dir, "csv")
    rows = [("", None), (None, ""), (" ", '"'), ("a\nb", "\\")]
    files.write_csv(spark.createDataFrame(rows, "a string, b string"), at)
    back = files.read_csv_text(spark, at, multi_line=True, empty_text=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(files.OverwriteOwnInputError):
        files.write_csv(back, at)
    assert back.count() == 4


def test_numbers_have_their_shortest_text(spark):
    rng = random.Random(2)
    numbers = [2e23, 5.6843418860808e-14, -0.001, 0.1, 1e7, 123456.789, 9999999.999999998, float("nan"), float("-inf"), -0.0, 5e-324]
    numbers += [rng.choice([1, -1]) * rng.random() * 10.0 ** rng.randrange(-30, 30) for _ in range(3000)]
    numbers += [float(f"{rng.randrange(10**15)}e{rng.randrange(-40, 40)}") for _ in range(3000)]
    texts = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", number_text("x").alias("t")).collect()
    digits = lambda t: t.lower().split("e")[0].strip("-").replace(".", "").strip("0")
    for x, t in texts:
        assert t == "NaN" if math.isnan(x) else float(t.replace("Infinity", "inf")) == x
        if math.isfinite(x):
            assert len(digits(t)) <= max(2, len(digits(repr(x)))), (x, t)  # Java shows two digits at least
    shown = [t for _, t in texts[:6]]
    assert shown == ["2.0E23", "5.6843418860808E-14", "-0.001", "0.1", "1.0E7", "123456.789"]


def test_overwrite_replaces_and_refuses_own_input(spark, scratch_dir):
    at = os.path.join(scratch_dir, "curated")
    spark.range(10).write.parquet(at)
    df = spark.range(3).withColumn("x", F.lit("a"))
    assert files.overwrite_parquet(df, at) == 3
    assert sorted(r.id for r in spark.read.parquet(at).collect()) == [0, 1, 2]
    with pytest.raises(files.OverwriteOwnInputError):
        files.overwrite_parquet(spark.read.parquet(at), at)
    assert spark.read.parquet(at).count() == 3


def test_single_file_sink_writes_one_named_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "single")
    df = spark.range(100).repartition(5)
    files.write_single_parquet_file(spark.range(7), folder)
    path = files.write_single_parquet_file(df, folder)
    data = [n for n in os.listdir(folder) if not n.startswith((".", "_"))]
    assert data == [files.SINGLE_FILE_NAME]
    assert path.endswith("/" + files.SINGLE_FILE_NAME)
    assert spark.read.parquet(path).count() == 100


def test_parquet_scan_file_folder_and_glob(spark, scratch_dir):
    at = os.path.join(scratch_dir, "scan")
    spark.range(20).repartition(4).write.parquet(at)
    parts = sorted(n for n in os.listdir(at) if n.endswith(".parquet"))
    assert files.read_parquet(spark, at).count() == 20
    assert files.read_parquet(spark, f"{at}/*.parquet").count() == 20
    one = files.read_parquet(spark, os.path.join(at, parts[0])).count()
    assert 0 < one < 20
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        files.read_parquet(spark, os.path.join(scratch_dir, "nothing-here")).count()


def test_zone_inventory_ready_and_missing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    files.write_csv(_text_frame(spark), f"{root}/raw/lines")
    rows = {r.zone: r for r in zones.zone_inventory(spark, root).collect()}
    raw_files = [n for n in os.listdir(f"{root}/raw/lines") if not n.startswith((".", "_"))]
    raw_bytes = sum(os.path.getsize(f"{root}/raw/lines/{n}") for n in raw_files)
    assert (rows["raw"].status, rows["raw"].files, rows["raw"].bytes) == (
        "Ready", len(raw_files), raw_bytes)
    for zone in ("staging", "curated"):
        assert (rows[zone].status, rows[zone].files, rows[zone].bytes,
                rows[zone].last_modified) == ("Missing", 0, 0, None)


def test_land_by_date_appends_and_prunes(spark, scratch_dir):
    at = os.path.join(scratch_dir, "landing")
    df = spark.createDataFrame(
        [("a", dt.date(2024, 3, 5)), ("b", dt.date(2024, 3, 5)), ("c", dt.date(2024, 4, 1)),
         ("d", None)],
        "id string, invoice_date date",
    )
    zones.land_by_date(df, at)
    assert os.path.isdir(f"{at}/year=2024/month=03/day=05")
    zones.land_by_date(df.where(F.col("id") == "a"), at)
    got = zones.read_date_range(spark, at, df.schema, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert sorted(r.id for r in got.collect()) == ["a", "a", "b"]
    assert dict(got.dtypes)["month"] == "int"
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def _workbook(rows, sheet_first=True):
    """A minimal workbook: shared strings for the header, inline strings for data."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    header, *data = rows
    shared = "".join(f"<si><t>{h}</t></si>" for h in header)
    cells = "".join(f'<c t="s"><v>{i}</v></c>' for i in range(len(header)))
    body = [f"<row>{cells}</row>"]
    for row in data:
        body.append("<row>" + "".join(
            f'<c r="{chr(65 + i)}{len(body) + 1}" t="inlineStr"><is><t>{v}</t></is></c>'
            for i, v in enumerate(row) if v is not None) + "</row>")
    sheet = f'<worksheet xmlns="{main}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    other = f'<worksheet xmlns="{main}"><sheetData><row><c t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>'
    first, second = ("sheet9.xml", "sheet1.xml") if sheet_first else ("sheet1.xml", "sheet9.xml")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="A" sheetId="1" r:id="rId2"/><sheet name="B" sheetId="2" r:id="rId1"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   f'<Relationship Id="rId1" Target="worksheets/{second}"/>'
                   f'<Relationship Id="rId2" Target="worksheets/{first}"/></Relationships>')
        z.writestr(f"xl/worksheets/{first}", sheet)
        z.writestr(f"xl/worksheets/{second}", other)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{shared}</sst>')
    return buf.getvalue()


def _archive(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, content in members:
            z.writestr(name, content)


def test_zip_workbooks_first_member_first_sheet(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "zips")
    os.makedirs(folder)
    head = SOURCE_COLUMNS
    rows_a = [head, ["1", "X", "caf&#233; &amp; bar", "2", "01/01/2024 10:00", "1.5", None, "UK"]]
    rows_b = [head, ["2", "Y", None, "3", "02/01/2024 10:00", "2.5", "7", " USA "]]
    _archive(f"{folder}/a.zip", [("notes.txt", "x"), ("Book.XLSX", _workbook(rows_a)),
                                 ("later.xlsx", _workbook([head, ["9"] * 8]))])
    _archive(f"{folder}/b.zip", [("data/lines.xlsx", _workbook(rows_b))])
    got = sorted(workbook.read_zip_workbooks(spark, folder).collect(), key=lambda r: r.InvoiceNo)
    assert [tuple(r) for r in got] == [
        ("1", "X", "café & bar", "2", "01/01/2024 10:00", "1.5", None, "UK"),
        ("2", "Y", None, "3", "02/01/2024 10:00", "2.5", "7", " USA "),
    ]


def test_rows_that_span_pieces_of_a_sheet(monkeypatch):
    rows = [["name", "text"], *([f"n{i}", "&amp;é" * (i % 7) or None] for i in range(200))]
    monkeypatch.setattr(workbook, "PIECE_BYTES", 50)
    with zipfile.ZipFile(io.BytesIO(_workbook(rows))) as book:
        header, *data = workbook.sheet_rows(book)
    assert header == rows[0]
    assert data == [[f"n{i}", "&é" * (i % 7)] if i % 7 else [f"n{i}"] for i in range(200)]


def test_date_cells_of_workbooks():
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    formats = ["yyyy-mm-dd", '0.0" days"', "[Red]0;[Blue]-0", "[h]:mm", "General"]
    styles = f"<styleSheet {main}><numFmts>" + "".join(
        f'<numFmt numFmtId="{170 + n}" formatCode="{code.replace(chr(34), "&quot;")}"/>' for n, code in enumerate(formats)
    ) + '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    styles += "".join(f'<xf numFmtId="{170 + n}"/>' for n in range(5)) + "</cellXfs></styleSheet>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as book:
        book.writestr("xl/styles.xml", styles)
        book.writestr("xl/workbook.xml", f'<workbook {main}><workbookPr date1904="1"/></workbook>')
    with zipfile.ZipFile(buf) as book:
        assert workbook._date_styles(book) == {"1", "2", "5"}
        first = workbook._first_day(book)
    assert workbook.date_text("0.5", first) == "1904-01-01 12:00:00"
    since_1900 = dt.datetime(1899, 12, 30)
    for number, text in {"45356.588194444441": "2024-03-05 14:07:00", "1": "1900-01-01 00:00:00", "61": "1900-03-01 00:00:00",
                         "45356.999999999": "2024-03-06 00:00:00", "-1": "-1", "1e9": "1e9"}.items():
        assert workbook.date_text(number, since_1900) == text


def test_zip_without_workbook_fails_naming_it(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad")
    os.makedirs(folder)
    _archive(f"{folder}/empty.zip", [("readme.txt", "no workbook here")])
    with pytest.raises(Exception, match="empty.zip"):
        workbook.read_zip_workbooks(spark, folder).collect()


def _curated(spark, at):
    df = spark.createDataFrame(
        [("UK", "2024-01-02", 10.5, 2, 3), ("UK", "2024-01-02", 10.5, 2, 3),
         (None, "junk", -1.0, 1, 1), ("FR", "2024-01-03 00:00:00", None, 1, 1)],
        "country string, invoice_date string, total_revenue double, order_count bigint, "
        "line_count bigint",
    )
    df.write.parquet(at)
    return df
