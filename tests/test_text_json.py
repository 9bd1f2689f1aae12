import math

from pyspark.sql import functions as F

from linenkit.functions.jsonval import (js_number, js_number_text, js_string, parse_strict, vtype)
from linenkit.functions.text import js_trim, utf16_left, utf16_length
from linenkit.operators.reviews import mask_name


def _one(spark, expr_builder, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_builder(F.col(df.columns[0]))).collect()]


def test_utf16_length_and_cut(spark):
    assert _one(spark, utf16_length, ["a😀", "", "abc"]) == [3, 0, 3]
    cut = _one(spark, lambda c: utf16_left(c, 2000), ["a" * 2001, "😀" * 1001, "short"])
    assert cut[0] == "a" * 2000
    assert cut[1] == "😀" * 1000
    assert cut[2] == "short"
    # A cut through a surrogate pair drops that character.
    assert _one(spark, lambda c: utf16_left(c, 2), ["a😀b"]) == ["a"]


def test_js_trim_covers_tabs_and_ideographic_space(spark):
    assert _one(spark, js_trim, ["\t a　", " b\n", "c"]) == ["a", "b", "c"]


def test_parse_strict_accepts_exactly_one_value(spark):
    good = ['{"a":1}', ' [1,2] ', '"x"', "true", "null", "-0", "1e5", '{"a":1,"a":2}']
    bad = ['{"a":1} x', '﻿{"a":1}', "", "{'a':1}", '{"a":1}]', "1 2", "[1] [2]", "NaN", "01", '{"a":1,}']
    ok = _one(spark, lambda c: parse_strict(c).isNotNull(), good + bad)
    assert ok == [True] * len(good) + [False] * len(bad)


def test_js_number_follows_javascript(spark):
    docs = ['{"x":5}', '{"x":"4.5"}', '{"x":"4d"}', '{"x":true}', '{"x":null}', '{"x":""}', '{"x":" 0x5 "}',
            '{"x":[3]}', '{"x":[1,2]}', '{"x":{}}', '{}', '{"x":"Infinity"}', '{"x":[]}', '{"x":[[3]]}', '{"x":[["4", 5]]}', '{"x":[true]}']
    df = spark.createDataFrame([(d,) for d in docs], "d string").select(
        F.try_variant_get(F.parse_json("d"), "$.x", "variant").alias("v"))
    got = [r[0] for r in df.select(js_number("v")).collect()]
    expected = [5.0, 4.5, math.nan, 1.0, 0.0, 0.0, 5.0, 3.0, math.nan, math.nan, math.nan, math.inf, 0.0, 3.0, math.nan, math.nan]
    for g, e in zip(got, expected):
        assert (math.isnan(g) and math.isnan(e)) or g == e


def test_js_string_of_values(spark):
    docs = ['{"x":7}', '{"x":1.5}', '{"x":false}', '{"x":{"a":1}}', '{"x":[1,"a",null]}', '{"x":"t"}', '{"x":1e2}', '{"x":[1e2,[1e2,[null,[2]]]]}']
    df = spark.createDataFrame([(d,) for d in docs], "d string").select(
        F.try_variant_get(F.parse_json("d"), "$.x", "variant").alias("v"))
    got = [r[0] for r in df.select(js_string("v")).collect()]
    assert got == ["7", "1.5", "false", "[object Object]", "1,a,", "t", "100", "100,100,,2"]


def test_js_number_text_forms(spark):
    got = _one(spark, js_number_text, [1.5, 1e-7, 12345678.5, 1e21, 100.0, -0.25], "x double")
    assert got == ["1.5", "1e-7", "12345678.5", "1e+21", "100", "-0.25"]


def test_vtype(spark):
    docs = ['{}', '[]', '"s"', '1', 'true', 'null']
    got = _one(spark, lambda c: vtype(F.parse_json(c)), docs)
    assert got == ["object", "array", "string", "number", "boolean", "null"]


def test_mask_name_cases(spark):
    # Names below are made up for the test.
    cases = {"홍길동": "홍*동", "김하": "김*", "Sophia Miller": "Sophia M.", "Sophia": "So****", "": "익명",
             "   ": "익명", "남궁민수": "남**수", "홍 길동": "홍 길.", "A": "A*", "Christopher": "Ch******",
             "ana de souza": "ana S.", "\t이　수 ": "이 수."}
    got = _one(spark, mask_name, list(cases))
    assert got == list(cases.values())
