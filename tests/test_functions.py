"""Cleansing and typed-field expressions on hand-worked inputs."""

import datetime as dt

from freshlake.functions import (
    flag_to_boolean,
    flag_to_long,
    join_address,
    landing_date,
    load_date_from_path,
    load_date_of,
    nested_to_text,
    normalize_category,
    normalize_title,
    parse_decimal_comma,
    reset_out_of_range,
    stamp_load_date,
)
from freshlake.operators.directory import cleanse_directory
from freshlake.specs import DIRECTORY_RAW_FIELDS


def test_join_address(spark):
    rows = [("A", "B", "C"), ("A", None, None), ("A", None, "C"), (None, None, "C"), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(join_address("a", "b", "c")).collect()]
    assert got == ["A | B | C", "A", "A | C", "C", ""]


def test_normalize_category_and_title(spark):
    df = spark.createDataFrame([(" MICRO ", "  new   YORK "), (None, "o'NEIL-smith"), ("x", "a<>b"),
                                ("y", "Bräu\tkETTLE  ales ")], "t string, s string")
    got = df.select(normalize_category("t"), normalize_title("s")).collect()
    assert [r[0] for r in got] == ["micro", None, "x", "y"]
    # Only spaces separate words; the tab stays inside the word.
    assert [r[1] for r in got] == ["New York", "O'neil-smith", "A<>b", "Bräu\tkettle Ales"]


def test_parse_and_range(spark):
    df = spark.createDataFrame([("41,5",), ("x",), ("",), ("1,234.5",), ("NaN",), ("90",), ("90,1",), ("-91",), (None,), ("n/a",)], "v string")
    parsed = [r[0] for r in df.select(parse_decimal_comma("v")).collect()]
    assert parsed[:4] == [41.5, None, None, None]
    checked = [r[0] for r in df.select(reset_out_of_range(parse_decimal_comma("v"), -90.0, 90.0)).collect()]
    assert checked == [41.5, None, None, None, 0.0, 90.0, 0.0, 0.0, None, None]


def test_flags(spark):
    df = spark.createDataFrame([("1",), ("0",), ("true",), ("FALSE",), ("2",), ("-3",), ("x",), (None,), ("1.0",),
                                ("99999999999999999999",)], "f string")
    got = df.select(flag_to_boolean("f"), flag_to_long("f")).collect()
    assert [r[0] for r in got] == [True, False, True, False, True, True, None, None, None, True]
    assert [r[1] for r in got] == [1, 0, 1, 0, 2, -3, None, None, None, None]


def test_nested_to_text(spark):
    df = spark.createDataFrame([({"app": "a/b"},), ({"app": None},), (None,)], "r struct<app:string>")
    assert [r[0] for r in df.select(nested_to_text("r")).collect()] == ['{"app":"a/b"}', "{}", None]
    assert df.select(nested_to_text("r", "cast")).first()[0] == "{a/b}"


def test_dates_from_paths(spark):
    df = spark.createDataFrame([("r1/PART_1_AT_2024_05_06.json",), ("r1/PART_2_AT_2024_02_30.json",), ("junk",),
                                ("x_2024_01_01/BKP_2024_02_03",), ("sys/feed/extracted_at_2024_05_06T18_44.json",)], "p string")
    got = df.select(load_date_from_path("p"), landing_date("p")).collect()
    assert [r[0] for r in got] == [dt.date(2024, 5, 6), None, None, None, None]
    assert [r[1] for r in got] == [dt.date(2024, 5, 6), None, None, dt.date(2024, 2, 3), dt.date(2024, 5, 6)]


def test_stamp_load_date(spark):
    instant = dt.datetime(2024, 2, 11, 2, 30, tzinfo=dt.timezone.utc)
    assert load_date_of(instant) == dt.date(2024, 2, 10)
    df = stamp_load_date(spark.range(1), instant)
    assert df.first()["date_ref_carga"] == dt.date(2024, 2, 10)


def test_cleanse_fixes_longitude(spark):
    # Made-up listing record for the test.
    rec = {n: None for n in DIRECTORY_RAW_FIELDS}
    rec.update(id="x", latitude="41,5", longitude="-87,5", country="  united   STATES ", brewery_type=" Micro ")
    rec["source_file"] = "r/PART_1_AT_2024_05_06.json"
    cols = list(DIRECTORY_RAW_FIELDS) + ["source_file"]
    df = spark.createDataFrame([tuple(rec[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    row = cleanse_directory(df).first()
    assert (row.latitude, row.longitude) == (41.5, -87.5)
    assert row.country == "United States" and row.brewery_type == "micro" and row.address == ""
    assert row.date_ref_carga == dt.date(2024, 5, 6)
    assert "state_province" not in cleanse_directory(df).columns


def test_only_plain_numbers_parse(spark):
    from freshlake.functions.text import parse_decimal_comma

    texts = ["41,5", " -7.25 ", "1e3", ".5", "NaN", "41,5d", "0x1p3", "Infinity", "1,2,3", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(parse_decimal_comma("t")).collect()]
    assert got[:4] == [41.5, -7.25, 1000.0, 0.5] and got[4] != got[4] and got[5:] == [None] * 6


def test_shaping_helpers(spark):
    from freshlake.functions.dates import fill_zero
    from freshlake.functions.typed import typed_field
    from freshlake.operators.directory import shape_columns

    df = spark.createDataFrame([("7", None, "x"), ("seven", 2, "y")], "a string, n int, b string")
    assert [r[0] for r in df.select(typed_field("a", "int")).collect()] == [7, None]
    assert [r.n for r in fill_zero(df, ["n"]).collect()] == [0, 2]
    shaped = shape_columns(df, keep=["a", "n"], drop=["n"], rename={"a": "z"}, constants={"k": 1})
    assert [tuple(r) for r in shaped.collect()] == [("7", 1), ("seven", 1)] and shaped.columns == ["z", "k"]
