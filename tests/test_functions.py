"""Scalar expressions: trimming, case folding, number parsing, report text."""

from __future__ import annotations

import math

import pytest

from tradelens.functions.formatting import cents_text, double_text, shortest_double_text, two_decimals_text
from tradelens.functions.numbers import parse_number
from tradelens.functions.text import equals_ignore_case, folded, trimmed

VALID = {
    "1": 1.0, "-1.5e3": -1500.0, "+.5": 0.5, "1.": 1.0, "3d": 3.0, "2.5F": 2.5, "1e+5": 1e5,
    "0x1p3": 8.0, "-0X.8P1": -1.0, "NaN": math.nan, "-Infinity": -math.inf, "+Infinity": math.inf,
    "1e400": math.inf, "1.2345E+06": 1234500.0, "0": 0.0, "-0": -0.0,
}
INVALID = ["N/A", "-", "", "1,5", "inf", "nan", "Inf", "INFINITY", "nAn", "1e", ".", "1_000", "0x1p", "e5", "1.2.3", "١"]


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_number("t")).collect()]


def test_valid_numbers_parse_like_java(spark):
    got = _parse(spark, list(VALID))
    for text, value, expected in zip(VALID, got, VALID.values()):
        assert value is not None, text
        if math.isnan(expected):
            assert math.isnan(value), text
        else:
            assert value == expected and math.copysign(1, value) == math.copysign(1, expected), text


def test_invalid_numbers_are_null(spark):
    assert _parse(spark, INVALID) == [None] * len(INVALID)


def test_padding_is_trimmed_before_parsing(spark):
    assert _parse(spark, [" \t12 ", "\x00 7\x1f", " 12"]) == [12.0, 7.0, None]


def test_trim_keeps_unicode_spaces_and_inner_text(spark):
    df = spark.createDataFrame([(" a b\t",), ("\x01x\x20",), (" y　",), (None,)], "s string")
    assert [r[0] for r in df.select(trimmed("s")).collect()] == ["a b", "x", " y　", ""]


def test_folding_is_per_character(spark):
    df = spark.createDataFrame([("İSTANBUL",), ("ΣΑΣ",), ("STRAßE",), ("KIRIKOVA",), ("Kırıkova",)], "s string")
    assert [r[0] for r in df.select(folded("s")).collect()] == ["istanbul", "σασ", "straße", "kirikova", "kırıkova"]


def test_equality_ignores_case_but_not_other_text(spark):
    df = spark.createDataFrame([("BRAZIL",), ("brazil",), ("Brasil",), ("Brazil ",), ("",)], "s string")
    got = [r[0] for r in df.select(equals_ignore_case("s", "Brazil")).collect()]
    assert got == [True, True, False, False, False]


@pytest.mark.parametrize(
    "value, text",
    [
        (40.0, "40.0"), (133.25, "133.25"), (1.000003e7, "1.000003E7"), (1e7, "1.0E7"), (9999999.999, "9999999.999"),
        (0.001, "0.001"), (9.99e-4, "9.99E-4"), (2e23, "2.0E23"), (-0.0, "-0.0"), (0.1 + 0.2, "0.30000000000000004"),
        (math.nan, "NaN"), (math.inf, "Infinity"), (-math.inf, "-Infinity"), (123456789.123, "1.23456789123E8"),
    ],
)
def test_mean_text(value, text):
    assert shortest_double_text(value) == text


@pytest.mark.parametrize(
    "value, text",
    [(0.125, "0.13"), (2.675, "2.68"), (299.625, "299.63"), (-0.125, "-0.13"), (-0.001, "-0.00"),
     (1e21, "1000000000000000000000.00"), (2.82879384806159e17, "282879384806159000.00"), (math.nan, "NaN"),
     (1e30, "1" + "0" * 30 + ".00"), (-1.7976931348623157e308, "-17976931348623157" + "0" * 292 + ".00")],
)
def test_range_text(value, text):
    assert two_decimals_text(value) == text


def test_text_udfs_keep_nulls(spark):
    df = spark.createDataFrame([(0.125,), (None,)], "x double")
    assert [tuple(r) for r in df.select(double_text("x"), cents_text("x")).collect()] == [("0.125", "0.13"), (None, None)]
