"""CSV exports with the faults that sheets and ad servers give them. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from mixweek.sources import MissingColumnError, exports

HEADER = "\ufeff day , Place ,code, spend ,clicks,rate, seen ,\n"
GOOD = ('1/6/2014,"Albany, NY ",01234," $1,234.50 ","1,000",0.5,2014-01-06 23:30:00.25,\n'
        '12/31/2017,"The ""Old"" Town",98765,-$3.00,-7,12,,\n'
        '12/31/2017,"The ""Old"" Town",98765,-$3.00,-7,12,,\n'
        ',  ,00001,,,,,\n')
BLANK = ",,,,,,,\n , ,,,,,,\n"


@pytest.fixture
def schema(spark):
    return StructType.fromDDL(
        "day date, place string, code string, spend decimal(18,2), clicks bigint, rate double, seen timestamp")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "export").mkdir()
    return tmp_path


def write(folder, **parts: str) -> str:
    for name, text in parts.items():
        (folder / "export" / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder / "export")


def test_only_unreadable_rows_are_written_as_lines_again(spark, schema, folder):
    path = write(folder, a=HEADER + GOOD + "soon,Troy,1,$1.00,1,1,,\n")
    rows = exports.typed_rows(exports.read_text(spark, path), schema).select("place", "_line").collect()
    assert len(rows) == 5 and [r.place for r in rows if r._line is not None] == ["Troy"]


def test_rows_are_typed_and_blank_rows_left_out(spark, schema, folder):
    path = write(folder, a=HEADER + GOOD + BLANK, b=HEADER + BLANK)
    rows, aside = exports.load_export(spark, path, schema, f"{folder}/table")
    town = (dt.date(2017, 12, 31), 'The "Old" Town', "98765", Decimal("-3.00"), -7, 12.0, None)
    seen = dt.datetime(2014, 1, 6, 23, 30, 0, 250000, dt.timezone.utc).astimezone().replace(tzinfo=None)
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[2]) == [
        (None, None, "00001", None, None, None, None),
        (dt.date(2014, 1, 6), "Albany, NY ", "01234", Decimal("1234.50"), 1000, 0.5, seen), town, town]
    assert rows.columns == schema.names and aside.count() == 0
    totals = {r.column_name: tuple(r)[1:] for r in exports.control_totals(rows).collect()}
    first, last = dt.date(2014, 1, 6), dt.date(2017, 12, 31)
    assert totals == {"day": (4, 3, None, first, last), "place": (4, 3, 39.0, None, None), "code": (4, 4, 20.0, None, None),
                      "spend": (4, 3, 1228.5, None, None), "clicks": (4, 3, 986.0, None, None),
                      "rate": (4, 3, 24.5, None, None), "seen": (4, 1, None, first, first)}


def test_unreadable_lines_are_set_aside_with_file_and_reason(spark, schema, folder):
    path = write(folder, good=HEADER + GOOD, bad=HEADER + "2/30/2014,a,1,$1,1,1,,\n1/1/2014,b\n1/1/2014,c,1,$1,1.5,1,,\n" + BLANK)
    rows, aside = exports.load_export(spark, path, schema, f"{folder}/table")
    assert rows.count() == 4
    aside = aside.collect()
    assert sorted(r.reason for r in aside) == ["clicks is no bigint: 1.5", "day is no date: 2/30/2014", "wrong number of fields"]
    assert all(r.file.endswith("/bad.csv") for r in aside)
    assert {r.line for r in aside} >= {"1/1/2014,b"}


def test_a_missing_column_stops_the_load(spark, schema, folder):
    path = write(folder, a="day,place\n1/6/2014,x\n")
    with pytest.raises(MissingColumnError, match="code"):
        exports.load_export(spark, path, schema, f"{folder}/table")


def test_proposed_types_follow_the_text_and_not_its_files(spark, folder):
    columns = {"d": ("1/6/2014", "12/31/2017"), "no_day": ("1/6/2014", "2/30/2014"), "t": ("2014-01-06 00:00:00", "2014-01-06 23:59:59.123456"),
               "money": ('" $1,234.50 "', "-$3"), "three": ("$1.234", "$1"), "n": ('"1,234"', "-5"), "big": ("9223372036854775808", "1"),
               "postal": ("01234", "98765"), "x": ("0.5", "12"), "odd": ('"12,34"', "1"), "mixed": ("$1", "1"), "none": ("", " "), "e": ("1e5", "1")}
    header, rows = ",".join(f" {c} " for c in columns) + ",\n", [",".join(v[k] for v in columns.values()) + ",\n" for k in (0, 1)]
    blank = "," * len(columns) + "\n"
    write(folder, a=header + rows[1] + rows[0] + blank)
    whole = exports.propose_types(exports.read_text(spark, str(folder / "export"))).orderBy("place").collect()
    write(folder, a=header + rows[0], b=header + rows[1] + blank)
    assert exports.propose_types(exports.read_text(spark, str(folder / "export"))).orderBy("place").collect() == whole
    assert {r.column_name: r.type for r in whole} == {
        "d": "date", "no_day": "string", "t": "timestamp", "money": "decimal(18,2)", "three": "string", "n": "bigint", "big": "double",
        "postal": "string", "x": "double", "odd": "string", "mixed": "string", "none": "string", "e": "string"}
    assert {r.column_name: r.filled for r in whole}["none"] == 0
    write(folder, a=header, b=header)
    empty = exports.propose_types(exports.read_text(spark, str(folder / "export"))).collect()
    assert {(r.column_name, r.type, r.filled) for r in empty} == {(c, "string", 0) for c in columns}
