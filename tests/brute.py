"""Plain-Python statements of export parsing, used as an independent check."""

from __future__ import annotations

import os
import re

import pandas as pd

_INT64 = (-(2**63), 2**63 - 1)


def split_fields(line: str) -> list[str | None]:
    """Fields at commas outside double quotes; quotes dropped; backslash escapes inside quotes."""
    fields: list[str] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n and line[i] != '"':
                if line[i] == "\\" and i + 1 < n:
                    buf.append(line[i + 1])
                    i += 2
                else:
                    buf.append(line[i])
                    i += 1
            i += 1
            end = line.find(",", i)
            fields.append("".join(buf) + (line[i:] if end == -1 else line[i:end]))
        else:
            end = line.find(",", i)
            fields.append(line[i:] if end == -1 else line[i:end])
        if end == -1:
            break
        i = end + 1
    fields = (fields + [None] * 5)[:5]
    return [f if f else None for f in fields]


def lenient_long(text: str | None) -> int | None:
    if text is None:
        return None
    t = text.strip(" \t\r\n\f\v")
    m = re.fullmatch(r"([+-]?\d+)(\.\d*)?", t)
    if m:
        value = int(m.group(1))
        return value if _INT64[0] <= value <= _INT64[1] else None
    if re.fullmatch(r"[+-]?\.\d+", t):
        return 0
    return None


def parse_lines(lines: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for file_name, line_no, line in lines[["file_name", "line_no", "line"]].itertuples(index=False):
        if line == "":
            continue
        video, start, end, action, ingredient = split_fields(line)
        rows.append((file_name, line_no, line, video, lenient_long(start), lenient_long(end),
                     action, ingredient))
    return pd.DataFrame(rows, columns=["file_name", "line_no", "line", "video_id", "start_time",
                                       "end_time", "action", "ingredient"])


def read(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))
