"""Cell-level ``.xlsx`` (Office Open XML) reading and writing for one workbook.

Only what a table transfer needs: sheets looked up by name, shared and
inline strings, numbers, booleans and blank cells on read; a header row,
numbers and inline strings on write. Styles, formulas and dates as dates are
out of scope. These helpers run inside Spark tasks, one workbook at a time.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
MAX_SHEET_ROWS = 1_048_576

_N = f"{{{MAIN_NS}}}"
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def column_index(letters: str) -> int:
    """0-based column of a reference such as 'A' or 'AB'."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    index += 1
    out = ""
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def number_text(raw: str) -> str:
    """Shortest plain decimal text of a stored number: '42' for 42 and
    42.0, '42.5' for 42.5, never an exponent."""
    text = format(Decimal(repr(float(raw))), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


def _text_of(node) -> str:
    """Text of a string item: a plain <t> or those of its rich text runs, without phonetic guides. ``_xHHHH_`` stands for one character."""
    if node is None:
        return ""
    texts = [*node.findall(f"{_N}t"), *node.findall(f"{_N}r/{_N}t")]
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), "".join(t.text or "" for t in texts))


def _sheet_targets(z: zipfile.ZipFile) -> dict[str, str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    by_id = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    targets = {}
    for sheet in wb.iter(f"{_N}sheet"):
        target = by_id.get(sheet.get(f"{{{REL_NS}}}id"), "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets.setdefault(sheet.get("name"), path)
    return targets


def _written_rows(part: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """Each row element of a sheet: its number, and text and kind by column of the cells that aren't blank.

    Elements are dropped once read, so a long sheet is never in memory as a whole.
    """
    next_row = 1
    data = None
    for event, row in ET.iterparse(part, ("start", "end")):
        if event == "start":
            data = row if row.tag == f"{_N}sheetData" else data
            continue
        if row.tag != f"{_N}row":
            continue
        row_num = int(row.get("r") or next_row)
        next_row = row_num + 1
        values: dict[int, tuple[str, bool]] = {}
        next_col = 0
        for c in row.iter(f"{_N}c"):
            ref = c.get("r")
            col = column_index(_REF.match(ref).group(1)) if ref else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find(f"{_N}v")
            if kind == "inlineStr":
                text, numeric = _text_of(c.find(f"{_N}is")), False
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                text, numeric = shared[int(v.text)], False
            elif kind == "n":
                text, numeric = number_text(v.text), True
            elif kind == "b":
                text, numeric = ("TRUE" if v.text.strip() == "1" else "FALSE"), False
            else:
                text, numeric = v.text, False
            if text == "":
                continue
            values[col] = (text, numeric)
        yield row_num, values
        if data is not None:
            data.clear()


def iter_sheet(content: bytes, sheet: str, keep_blank: bool = False) -> Iterator[tuple[int, list[str | None], list[bool]]] | None:
    """The rows of ``read_sheet`` one by one. The sheet is read twice, as its width isn't known before its end."""
    z = zipfile.ZipFile(io.BytesIO(content))
    targets = _sheet_targets(z)
    if sheet not in targets:
        return None
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{_N}si")]

    def rows() -> Iterator[tuple[int, list[str | None], list[bool]]]:
        with z.open(targets[sheet]) as part:
            width = max((max(values) + 1 for _, values in _written_rows(part, shared) if values), default=0)
        with z.open(targets[sheet]) as part:
            for row_num, values in _written_rows(part, shared):
                if values or keep_blank:
                    cells = [values.get(i, (None, False)) for i in range(width)]
                    yield row_num, [text for text, _ in cells], [numeric for _, numeric in cells]

    return rows()


def read_sheet(
    content: bytes, sheet: str, keep_blank: bool = False
) -> list[tuple[int, list[str | None], list[bool]]] | None:
    """Rows ``(row_num, cells, numeric)`` of the sheet named exactly
    ``sheet``, or None when there is no such sheet.

    Only rows with a non-blank cell are returned, unless ``keep_blank``,
    which also keeps row elements whose cells are all blank (a written row
    of NULLs). ``cells`` runs from column
    A to the widest column used anywhere in the sheet; blank cells and empty
    texts are None. ``numeric`` marks number cells, whose text is their
    shortest plain decimal form.
    """
    rows = iter_sheet(content, sheet, keep_blank)
    return None if rows is None else list(rows)


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{REL_NS}/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{PKG_REL_NS}">'
    f'<Relationship Id="rId1" Type="{REL_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
    "</Relationships>"
)
# Integers beyond this magnitude lose precision as a spreadsheet number.
_EXACT_DOUBLE = 2**53


def _escape_controls(text: str) -> str:
    """Write characters that XML drops or changes as ``_xHHHH_``, and shield texts that look like that."""
    shielded = re.sub("_(?=x[0-9A-Fa-f]{4}_)", "_x005F_", text)
    return re.sub("[\\x00-\\x08\\x0b-\\x1f\\ufffe\\uffff]", lambda m: f"_x{ord(m[0]):04X}_", shielded)


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, int) and abs(value) <= _EXACT_DOUBLE:
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, float):
        return f'<c r="{ref}"><v>{repr(value)}</v></c>'
    text = escape(_escape_controls(str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def stream_workbook(out: IO[bytes], sheet: str, header: list[str], rows: Iterable[tuple]) -> None:
    """Write a workbook with one sheet to ``out``, row by row: the header row, then
    ``rows``. NULL values become blank cells; integers are numbers, everything else
    inline text."""
    letters = [column_letters(i) for i in range(len(header))]
    workbook = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>'
        f'<sheet name="{escape(sheet)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        with z.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as part:
            part.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{MAIN_NS}"><sheetData>'.encode())
            for n, row in enumerate(itertools.chain([header], rows), start=1):
                if n > MAX_SHEET_ROWS:
                    raise ValueError("a sheet holds at most 1,048,575 data rows")
                cells = "".join(_cell_xml(f"{letters[i]}{n}", v) for i, v in enumerate(row))
                part.write(f'<row r="{n}">{cells}</row>'.encode())
            part.write(b"</sheetData></worksheet>")


def write_workbook(sheet: str, header: list[str], rows: Iterable[tuple]) -> bytes:
    """The workbook that ``stream_workbook`` writes, as bytes."""
    buf = io.BytesIO()
    stream_workbook(buf, sheet, header, rows)
    return buf.getvalue()
