"""Landed raw lines checked against a plain-Python reading of the same lines."""

import csv
import os
import re

import pytest

from faresight.jobs import files
from faresight.sources.raw import LEGACY, TPEP, ZONED

LAYOUT_OF_ERA = {"A": LEGACY, "B": TPEP, "C": ZONED, "D": ZONED}
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _era(year, month):
    ym = year * 100 + month
    return "A" if ym <= 201412 else "B" if ym <= 201606 else "C" if ym <= 201612 else "D"


def _valid_ts(text):
    import datetime as dt
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _kind(values):
    vals = [v.strip(" ") for v in values]
    if not values:
        return "string"
    if all(INT.match(v) and -2**31 <= int(v) < 2**31 for v in vals):
        return "int"
    if all(DEC.match(v) for v in vals):
        return "double"
    if all(TS.match(v) and _valid_ts(v) for v in vals):
        return "timestamp"
    return "string"


def _read_files(source):
    import pyarrow.parquet as pq
    table = pq.read_table(os.path.join(source, "landing_lines.parquet")).to_pandas()
    by_file = {}
    for path, line_no, line in zip(table["file_path"], table["line_no"], table["line"]):
        by_file.setdefault(path, {})[int(line_no)] = line
    return by_file


def _brute_force(source):
    report, kinds, kept = {}, {}, set()
    for path, lines in _read_files(source).items():
        header = lines.get(1)
        names = next(csv.reader([header.lstrip("﻿")])) if header is not None else []
        width = len(next(csv.reader([header]))) if header is not None else None
        data = blank = malformed = 0
        columns = {i: [] for i in range(len(names))}
        year = int(re.search(r"year=([0-9]{4})/", path).group(1))
        month = int(re.search(r"month=([0-9]{1,2})/", path).group(1))
        expected = [c.lower() for c in LAYOUT_OF_ERA[_era(year, month)].columns]
        got = [n.lower() for n in header.lstrip("﻿").split(",")] if header is not None else []
        readable = got == expected or sorted(got) == sorted(expected)
        for no in sorted(n for n in lines if n > 1):
            line = lines[no]
            if line.strip(" ") == "":
                blank += 1
                continue
            data += 1
            fields = next(csv.reader([line]))
            if len(fields) != width:
                malformed += 1
                continue
            if readable:
                kept.add((path, no))
            for i, v in enumerate(fields):
                if v != "":
                    columns[i].append(v)
        report[path] = (data, blank, malformed)
        for i, name in enumerate(names):
            kinds[(path, i + 1)] = (name, _kind(columns[i]))
    return report, kinds, kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_lines_agree_with_python_reading(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    report, kinds, kept = _brute_force(source)
    got_report = {r["file_path"]: (r["data_lines"], r["blank_lines"], r["malformed"])
                  for r in files.malformed_line_report(spark, source).collect()}
    assert got_report == report
    got_kinds = {(r["file_path"], r["position"]): (r["column_name"], r["inferred_type"])
                 for r in files.infer_file_schema(spark, source).collect()}
    assert got_kinds == kinds
    parsed = files.parse_landing_lines(spark, source).select("file_path", "line_no").distinct().collect()
    assert {(r[0], r[1]) for r in parsed} == kept
