"""Readers round-trip the exports exactly: workbooks, CSV reports with a preamble, both mixed."""

from __future__ import annotations

import csv
import os

import pytest

from conftest import data_root
from reqsync.sources import files
from reqsync.sources.tables import FEED_A_COLUMNS, read_table


def _text_rows(df, cols):
    return [[None if v is None else str(v) for v in r] for r in df.select(*cols).collect()]


def _write_report(path, cols, rows, preamble):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        for line in preamble:
            w.writerow([line])
        w.writerow(cols)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_report_with_preamble_round_trip(spark, scratch):
    cols = list(FEED_A_COLUMNS)
    rows = _text_rows(read_table(spark, f"{data_root()}/odd", "feed_a"), cols)
    path = os.path.join(scratch, "RequisitionsReport-Component_20260105.csv")
    _write_report(path, cols, rows, ["Requisitions Report", "Generated for the test"])
    got = files.read_report(spark, path, cols, header_cell=cols[0])
    back = sorted(tuple("" if v is None else v for v in r) for r in got.select(*cols).collect())
    want = sorted(tuple("" if v is None else v for v in r) for r in rows)
    assert back == want


def test_discover_takes_the_newest_file_per_role(spark, scratch):
    for name, t in (("Open_Requisitions_1.xlsx", 100), ("Open_Requisitions_2.xlsx", 200),
                    ("Jobs_export.csv", 150)):
        p = os.path.join(scratch, name)
        with open(p, "w") as fh:
            fh.write("x")
        os.utime(p, (t, t))
    got = {r.role: r for r in files.discover(spark, scratch, {"feed": "Open_Requisitions",
                                                              "registry": "Jobs"}).collect()}
    assert got["feed"].path.endswith("Open_Requisitions_2.xlsx")
    assert got["feed"].n_candidates == 2
    assert got["registry"].path.endswith("Jobs_export.csv")


@pytest.mark.parametrize(("body", "message"), [
    ('Id,Note\n1,"two\nlines"\n2,b,lost\n', "not 2 columns: 2,b,lost"),
    ("Id,Note\n1,a\n2\n", "not 2 columns: 2"),
    ("Id,Note\n2,b,,lost\n", "not 2 columns: 2,b,,lost"),
    ("ID,Note\n1,a\n", "no header row of 2 columns begins with Id"),
    ("Id,Note,More\n1,a,b\n", "no header row of 2 columns begins with Id")])
def test_reports_of_another_width_or_without_header_raise(spark, scratch, body, message):
    path = f"{scratch}/report.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write('Report\n"made by, and for",us\n' + body)
    with pytest.raises(Exception, match=message):
        files.read_report(spark, path, ["id", "note"], "Id").select("id").collect()


def test_report_cells_arrive_as_written(spark, scratch):
    path = f"{scratch}/report.csv"
    with open(path, "w", encoding="latin-1") as out:
        out.write('Report\n\nId,Note\n1,"two\nlines, ""é"" \\"\n2,\n3,""\nId,Note\n 4 , x \n')
    got = files.read_report(spark, path, ["id", "note"], "Id", "ISO-8859-1").select("id", "note")
    assert [tuple(r) for r in got.collect()] == [
        ("1", 'two\nlines, "é" \\'), ("2", None), ("3", None), ("Id", "Note"), (" 4 ", " x ")]
    assert files.read_csv(spark, path, ["Id", "Note"], "ISO-8859-1").count() == 5
