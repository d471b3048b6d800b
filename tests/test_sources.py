"""CSV records and workbooks: parsers, round trips and rules."""

import csv
import io
import re
import zipfile

import pytest

from tests.conftest import data_dir
from tests.helpers import assert_same_bag, duck_rows, spark_rows
from tidemark.plans import catalog as CP
from tidemark.plans import transfer as TP
from tidemark.sources import catalog as C
from tidemark.sources import xlsx as X
from tidemark.sources.csv_records import split_records
from tidemark.sources.xlsx_codec import read_sheet, write_workbook


def test_csv_records_keep_quotes_lines_and_empties():
    text = '﻿id,category_id,title,price\r\n1,2,"a, ""b""\nc",3\r\n\r\n4,5,,6\n7,8,"",9\n10,11,x'
    recs = list(split_records(text))
    assert [r[0] for r in recs] == [1, 2, 5, 6, 7]
    rows = list(C.parse_catalog_file("f", text))
    assert rows[0] == ("f", 2, 1, 2, 'a, "b"\nc', 3, None)
    assert rows[1][4] is None and rows[2][4] == ""
    assert rows[3][6] == "field_count"


@pytest.mark.parametrize(
    "line,reason",
    [("1,2,t,12,50", "field_count"), ('1,2,t,"4 040"', "bad_int"), ("1,2,t,N/A", "bad_int"),
     ("1,2,t", "field_count"), ("3000000000,2,t,1", "bad_int"), ('"-5",,t,', None)],
)
def test_csv_record_rules(line, reason):
    (row,) = list(C.parse_catalog_file("f", "id,category_id,title,price\n" + line))
    assert row[6] == reason


def csv_module_rows(d):
    """Independent reading of the product files with Python's csv module."""
    out = []
    for path, content in duck_rows("select path, content from catalog_files", d):
        content = content[1:] if content.startswith("﻿") else content
        reader = csv.reader(io.StringIO(content, newline=""))
        last = 0
        first = True
        for fields in reader:
            start, last = last + 1, reader.line_num
            if not fields:
                continue
            if first:
                first = False
                continue
            ok = len(fields) == 4 and all(C.parse_int(fields[k])[0] for k in (0, 1, 3))
            if ok:
                out.append((path, start, *[C.parse_int(fields[k])[1] for k in (0, 1)], fields[2] or None, C.parse_int(fields[3])[1]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_load_matches_csv_module(spark, scale):
    d = data_dir(scale)
    got = [(p, n, i, c, t if t != "" else None, pr) for p, n, i, c, t, pr in spark_rows(CP.catalog_csv_load(spark, d))]
    assert_same_bag(got, csv_module_rows(d))


def test_catalog_duplicates(spark):
    d = data_dir("sf0.01")
    loaded = spark_rows(CP.catalog_csv_load(spark, d))
    from collections import Counter

    counts = Counter(r[2] for r in loaded if r[2] is not None)
    files = {}
    for r in loaded:
        if r[2] is not None:
            files.setdefault(r[2], set()).add(r[0])
    expected = [(k, n, len(files[k])) for k, n in counts.items() if n >= 2]
    assert_same_bag(spark_rows(CP.catalog_duplicate_ids(spark, d)), expected)


def hand_made_workbook(extra_sheet_first=True):
    """A workbook written by hand, not by our writer: shared and rich
    strings, cells without references, another sheet first."""
    import zipfile

    sheets = '<sheet name="Other" sheetId="2" r:id="rId2"/><sheet name="sheet1" sheetId="1" r:id="rId1"/>'
    if not extra_sheet_first:
        sheets = '<sheet name="Sheet1" sheetId="1" r:id="rId1"/>'
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel}><sheets>{sheets}</sheets></workbook>")
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/data.xml"/><Relationship Id="rId2" Target="/xl/worksheets/other.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>id</t></si><si><r><t>v</t></r><r><t>al</t></r></si><si><t xml:space="preserve"> 12 </t></si></sst>')
        z.writestr(
            "xl/worksheets/data.xml",
            f'<worksheet {ns}><sheetData><row r="1"><c t="s"><v>0</v></c><c t="s"><v>1</v></c></row>'
            '<row r="3"><c r="A3"><v>2.5</v></c><c r="B3" t="inlineStr"><is><t>x</t></is></c></row>'
            '<row r="4"><c r="A4" t="s"><v>2</v></c><c r="B4"><v>4.20</v></c></row>'
            '<row r="5"><c r="A5"/><c r="B5" t="inlineStr"><is><t></t></is></c></row>'
            '<row r="6"><c r="A6"><v>-2.5</v></c></row></sheetData></worksheet>',
        )
        z.writestr("xl/worksheets/other.xml", f'<worksheet {ns}><sheetData/></worksheet>')
    return buf.getvalue()


def test_reads_a_hand_made_workbook():
    rows = read_sheet(hand_made_workbook(), "sheet1")
    assert [(n, c) for n, c, _ in rows] == [(1, ["id", "val"]), (3, ["2.5", "x"]), (4, [" 12 ", "4.2"]), (6, ["-2.5", None])]
    assert read_sheet(hand_made_workbook(False), "sheet1") is None
    accepted = X.import_workbook("w", hand_made_workbook())
    assert accepted == [("w", 3, 3, "x", None), ("w", 4, 12, "4.2", None), ("w", 6, -3, None, None)]
    assert X.import_workbook("w", hand_made_workbook(False)) == [("w", None, None, None, "no_sheet1")]


def test_a_blank_header_row_is_still_the_header():
    blank = write_workbook("sheet1", [None, None], [(1, "a"), (2, "b")])
    assert X.import_workbook("p", blank) == [("p", 2, 1, "a", None), ("p", 3, 2, "b", None)]


@pytest.mark.parametrize("text", ["a\rb", "a\r\nb", "\x00\x07bell", "_x000D_", "_x005F_x000D_", " tab\t ", "\ufffe", "a & <b>"])
def test_texts_come_back_exactly(text):
    # Made-up texts with characters that XML drops or changes.
    assert read_sheet(write_workbook("sheet1", ["val"], [(text,)]), "sheet1")[1][1] == [text]


def test_import_binds_by_position_and_rejects_three_columns():
    ok = write_workbook("sheet1", ["foo", "bar"], [(1, "a")])
    assert X.import_workbook("p", ok) == [("p", 2, 1, "a", None)]
    wide = write_workbook("sheet1", ["a", "b", "c"], [(1, "a", None)])
    assert X.import_workbook("p", wide)[0][4] == "column_count"
    bad = write_workbook("sheet1", ["id", "val"], [("1.5", "a")])
    assert X.import_workbook("p", bad)[0][4] == "bad_id"
    long = write_workbook("sheet1", ["id", "val"], [(1, "abcdefghijk"), (2, "abcdefghij   ")])
    assert X.import_workbook("p", long)[0][4] == "val_too_long"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_export_round_trip(spark, scale):
    d = data_dir(scale)
    expected = [(i, v if v != "" else None) for i, v in duck_rows("select id, val from keyed_rows", d)]
    assert_same_bag(spark_rows(TP.keyed_export_xlsx(spark, d)), expected)


def test_writer_starts_a_new_workbook_at_the_row_limit(spark, tmp_path):
    df = spark.range(0, 25, numPartitions=1).selectExpr("cast(id as int) as id", "cast(id as string) as val")
    X.export_to_xlsx(df, str(tmp_path / "out"), max_rows=10)
    raw = X.read_workbooks(X.load_workbook_files(spark, str(tmp_path / "out")))
    assert sorted(r["count"] for r in raw.where("not is_header").groupBy("path").count().collect()) == [5, 10, 10]
    back = X.typed_rows(raw, [("id", "int"), ("val", "string")])
    assert sorted(r["id"] for r in back.collect()) == list(range(25))


def test_a_failed_export_leaves_no_workbook(spark, tmp_path):
    folder = tmp_path / "out"
    X.export_to_xlsx(spark.range(3).selectExpr("id", "'a' as val"), str(folder))
    seen = lambda: sorted(r["path"] for r in X.load_workbook_files(spark, str(folder)).select("path").collect())
    before = seen()
    assert before and len(before) == len(list(folder.iterdir()))
    # Other tasks finish their workbooks; the one with id 70 fails.
    broken = spark.range(0, 80, numPartitions=8).selectExpr("id", "if(id = 70, raise_error('made up for the test'), 'a') as val")
    with pytest.raises(Exception, match="made up for the test"):
        X.export_to_xlsx(broken, str(folder))
    assert seen() == before
    with pytest.raises(Exception, match="append"):
        spark.range(3).write.format("xlsx").mode("overwrite").save(str(folder))
    assert seen() == before


def test_workbook_checks_are_consistent(spark):
    d = data_dir("sf0.01")
    rejected = dict(spark_rows(TP.workbook_rejects(spark, d)))
    raw = spark_rows(TP.xlsx_read(spark, d))
    accepted = spark_rows(TP.keyed_import_xlsx(spark, d))
    assert not ({r[0] for r in accepted} & set(rejected))
    widths = {}
    for path, _, cells in raw:
        widths[path] = len(cells)
    for path, reason in rejected.items():
        if reason == "column_count":
            assert widths.get(path) != 2
    data_rows = {(p, n) for p, n, _ in raw if p not in rejected} - {(p, min(m for q, m, _ in raw if q == p)) for p, _, _ in raw}
    assert {(p, n) for p, n, _, _ in accepted} == {x for x in data_rows if x[0] not in rejected}


def test_phonetic_guides_are_no_part_of_a_text(spark):
    """A shared text with a reading aid, as spreadsheet programs write it; made up for the test."""
    sheet = write_workbook("sheet1", ["id", "val"], [(1, "PLACE")])
    item = "<is><r><t>東</t></r><r><t>京</t></r><rPh sb='0' eb='2'><t>トウキョウ</t></rPh></is>"
    changed = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(sheet)) as old, zipfile.ZipFile(changed, "w") as new:
        for name in old.namelist():
            new.writestr(name, re.sub("<is><t[^>]*>PLACE</t></is>", item, old.read(name).decode()))
    assert read_sheet(changed.getvalue(), "sheet1")[1][1] == ["1", "東京"]


def test_long_sheets_are_written_and_read_in_little_memory():
    """Made-up rows; as a whole, their elements would take over 50 MB."""
    import io
    import tracemalloc

    from tidemark.sources import xlsx_codec

    tracemalloc.start()
    out = io.BytesIO()
    xlsx_codec.stream_workbook(out, "sheet1", ["id", "val"], ((i, f"v{i}") for i in range(30_000)))
    assert sum(numeric[0] for _, _, numeric in xlsx_codec.iter_sheet(out.getvalue(), "sheet1")) == 30_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
