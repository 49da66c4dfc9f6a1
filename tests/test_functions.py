"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marten.functions import (
    int_field,
    is_json_object,
    java_trim,
    json_text_fields,
    mask_name,
    mask_phone,
    money,
    regsource_name,
    scaled_string_hash,
    split_pieces,
    utf16_length,
)


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_json_object_lines(spark):
    keep = ['{}', '{"a":1}', ' {"a":1}\t', '{"a":"x","b":[1,2]}']
    drop = ['[{"a":1}]', "null", '{"a":1', "", "   \t", '{"a":1} trailing', '{"a" 1}', "{a:1}", "7"]
    df = _one_col(spark, keep + drop)
    got = {r.v: r.ok for r in df.select("v", is_json_object(F.col("v")).alias("ok")).collect()}
    assert all(got[k] for k in keep)
    assert not any(got[d] for d in drop)


def test_integer_and_text_rules(spark):
    lines = ['{"id":7}', '{"id":"7"}', '{}', '{"id":null}', '{"id":""}', '{"id":"x7"}',
             '{"id":1.5}', '{"id":"99999999999"}', '{"t":12.50}', '{"t":30.00}', '{"t":2}']
    df = _one_col(spark, lines).select(json_text_fields(F.col("v"), ["id", "t"]).alias("j"))
    rows = df.select(int_field(F.col("j.id")).alias("id"), F.col("j.t").alias("t")).collect()
    assert [r.id for r in rows] == [7, 7, 0, 0, 0, None, None, None, 0, 0, 0]
    assert [r.t for r in rows][-3:] == ["12.5", "30.0", "2"]


def test_masks(spark):
    # Names and phone numbers are made up for the test.
    df = spark.createDataFrame(
        [("Robin", "10000001234"), ("😀bc", "123"), ("", None), (None, "1234567890123"), (" x", "12345678901")],
        "name string, phone string",
    )
    rows = df.select(mask_name(F.col("name")).alias("n"), mask_phone(F.col("phone")).alias("p")).collect()
    assert [r.n for r in rows] == ["Rxx", "😀xx", None, None, " xx"]
    assert [r.p for r in rows] == ["100*****1234", None, None, "123*****8901", "123*****8901"]


def test_regsource_names(spark):
    df = _one_col(spark, ["1", "2", "3", "4", "5", "", " 3", None])
    assert [r.n for r in df.select(regsource_name(F.col("v")).alias("n")).collect()] == [
        "PC", "Mobile", "App", "WeChat", "other", "other", "other", "other"
    ]


def test_money(spark):
    df = _one_col(spark, ["1.23455", "1000000", "abc", "", None, "999999.9999", "-2.5"])
    got = [r.m for r in df.select(money(F.col("v")).alias("m")).collect()]
    assert got == [Decimal("1.2346"), None, None, None, None, Decimal("999999.9999"), Decimal("-2.5000")]


def test_java_trim(spark):
    df = _one_col(spark, ['\t{"a":1}\n', "  x  ", "\x00\x1fy\x20", "é "])
    assert [r.t for r in df.select(java_trim(F.col("v")).alias("t")).collect()] == ['{"a":1}', "x", "y", "é"]


def test_split_pieces_and_lengths(spark):
    df = _one_col(spark, ["a__b_", "__", "", "_a", "abc", "x😀_y"])
    rows = df.select(split_pieces(F.col("v")).alias("p")).collect()
    assert [r.p for r in rows] == [["a", "", "b"], [], [""], ["", "a"], ["abc"], ["x😀", "y"]]
    lens = _one_col(spark, ["😀", "abc", "", None]).select(utf16_length(F.col("v")).alias("n")).collect()
    assert [r.n for r in lens] == [2, 3, 0, None]


def _jvm_hash(s: str, factor: float) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    if h >= 2**31:
        h -= 2**32
    return int(max(min(h * factor, 2147483647.0), -2147483648.0))


def test_scaled_string_hash(spark):
    values = ["hello", "probe_a", "", "polygenelubricants", "côté_1", "x😀y", "hall_main_1"]
    df = _one_col(spark, values + [None])
    got = [r.h for r in df.select(scaled_string_hash(F.col("v"), 1.23).alias("h")).collect()]
    assert got[:-1] == [_jvm_hash(v, 1.23) for v in values]
    assert got[0] == 121969656 and got[3] == -2147483648 and got[-1] is None
