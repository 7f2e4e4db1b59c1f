"""Text parsing of exports and report files, including deliberately malformed values."""

from __future__ import annotations

import datetime as dt

import pytest

from coopsense.functions.parsing import NULL_TOKENS, parse_decimal, parse_integer, parse_label, parse_timestamp
from coopsense.operators.alerts import alert_module


def one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_null_tokens_are_null(spark):
    assert one(spark, parse_decimal, NULL_TOKENS + ["  NULL ", " "]) == [None] * (len(NULL_TOKENS) + 2)


def test_decimal_numerals(spark):
    # Made-up malformed sensor texts, as a faulty export writes them.
    values = ["27.4", " 1e3 ", "-2.5E-1", ".5", "1.", "1d", "1f", "1,5", "27.4.1", "--", "abc", "inf", "+3"]
    assert one(spark, parse_decimal, values) == [27.4, 1000.0, -0.25, 0.5, 1.0, None, None, None, None, None,
                                                 None, None, 3.0]


def test_integers_reject_fractions_and_prefixes(spark):
    values = ["17", " 17 ", "+4", "-3", "17.0", "M17", "", None, "99999999999999999999"]
    assert one(spark, lambda c: parse_integer(c, "int"), values) == [17, 17, 4, -3, None, None, None, None, None]


def test_timestamps(spark):
    values = ["2026-03-23 00:00:12", "2026-03-23T10:11:12", " 2026-03-23 01:02:03 ", "2026-02-30 00:00:00",
              "23/03/2026 00:00:12", "2026-03-23 24:00:00", "x", "NaT", ""]
    got = one(spark, parse_timestamp, values)
    assert got[:3] == [dt.datetime(2026, 3, 23, 0, 0, 12), dt.datetime(2026, 3, 23, 10, 11, 12),
                       dt.datetime(2026, 3, 23, 1, 2, 3)]
    assert got[3:] == [None] * 6


def test_labels_truncate_and_default_to_zero(spark):
    values = ["1", "1.9", "x", None, "0.4", " 1", "0 ", "1.0", "0.0", "", "-1.5", "2"]
    assert one(spark, parse_label, values) == [1, 1, 0, 0, 0, 1, 0, 1, 0, 0, -1, 2]


@pytest.mark.parametrize("text,module", [("17", 17), ("17.0", 17), (" 3 ", 3), ("17.5", None), ("M17", None),
                                         (None, None)])
def test_alert_module_text(spark, text, module):
    assert one(spark, lambda c: alert_module(c), [text]) == [module]
