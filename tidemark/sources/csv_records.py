"""RFC 4180 record splitting for one CSV file held as text.

Spark's CSV reader splits files itself and cannot tell on which line a
multi-line record starts, nor whether an empty field was quoted. The
product-list load needs both, so each file is tokenised by this helper
inside a Spark task; files are the unit of parallelism.
"""

from __future__ import annotations

from collections.abc import Iterator

BOM = "﻿"


def split_records(text: str) -> Iterator[tuple[int, list[str], list[bool]]]:
    """Yield ``(line_no, fields, quoted)`` per record; empty lines are skipped.

    Records end at LF or CRLF outside quotes. A quoted field may hold
    commas, line breaks and doubled quotes. ``line_no`` is the 1-based line
    on which the record starts; ``quoted[i]`` tells whether field ``i`` was
    quoted. A leading byte-order mark is dropped.
    """
    if text.startswith(BOM):
        text = text[1:]
    i, n, line = 0, len(text), 1
    while i < n:
        if text[i] == "\n":
            i, line = i + 1, line + 1
            continue
        if text.startswith("\r\n", i):
            i, line = i + 2, line + 1
            continue
        start_line = line
        fields: list[str] = []
        quoted: list[bool] = []
        while True:
            if i < n and text[i] == '"':
                i += 1
                buf = []
                while i < n:
                    ch = text[i]
                    if ch == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    if ch == "\n":
                        line += 1
                    buf.append(ch)
                    i += 1
                j = i
                while j < n and text[j] not in ",\n" and not text.startswith("\r\n", j):
                    j += 1
                buf.append(text[i:j])
                fields.append("".join(buf))
                quoted.append(True)
                i = j
            else:
                j = i
                while j < n and text[j] not in ",\n" and not text.startswith("\r\n", j):
                    j += 1
                fields.append(text[i:j])
                quoted.append(False)
                i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            if i < n and text[i] == "\n":
                i, line = i + 1, line + 1
            elif text.startswith("\r\n", i):
                i, line = i + 2, line + 1
            break
        yield start_line, fields, quoted
