"""Column operators on hand-built edge cases, and their idempotence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordclean.functions import columns as C
from recordclean.functions.rules import is_future_date, is_valid_email


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def values_of(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_email_pattern(spark):
    df = one_column(spark, ["a@b.co", "a@b", "a@b.c", " a@b.co", "a@b.co\n", "A.B+c@X-y.ORG", "é@b.co", None])
    assert values_of(df, is_valid_email("v")) == [True, False, False, False, True, True, False, None]


def test_future_date_and_strict_parse(spark):
    df = one_column(spark, ["2025-03-24", "2025-03-25", "n/a", "2020-02-30", "2020-1-5", " 2020-01-05", None])
    assert values_of(df, is_future_date("v", "2025-03-24")) == [False, True, None, None, None, None, None]
    assert values_of(df, C.parse_date("v"))[:2] == [dt.date(2025, 3, 24), dt.date(2025, 3, 25)]


def test_proper_name_and_status(spark):
    df = one_column(spark, ["mARY-aNN", "o'neil", "  de la cruz ", "\tab", "terminated ", "ON LEAVE", None])
    assert values_of(df, C.proper_name("v")) == ["Mary-ann", "O'neil", "De La Cruz", "\tab", "Terminated", "On Leave", None]


def test_parse_money(spark):
    df = one_column(spark, ["$75,000", "-500", "75k", "1.005", "1.2.3", "123456789", "NULL", "１２", "49999.99"])
    expected = [Decimal("75000.00"), Decimal("500.00"), Decimal("75.00"), Decimal("1.01"), None, None, None, None, Decimal("49999.99")]
    assert values_of(df, C.parse_money("v")) == expected


def test_salary_band_edges(spark):
    amounts = ["49999.99", "50000", "80000", "80000.01", None]
    df = one_column(spark, [Decimal(a) if a else None for a in amounts], "decimal(10,2)")
    assert values_of(df, C.salary_band("v")) == ["Junior", "Mid", "Mid", "Senior", "Senior"]
    assert values_of(df, C.salary_band("v", null_label=None))[-1] is None


def test_age_and_tenure(spark):
    df = spark.createDataFrame([(dt.date(2001, 3, 1), dt.date(1922, 3, 1)), (None, dt.date(2020, 1, 15))], "b date, h date")
    assert values_of(df, C.age_years("b", "2022-03-01")) == [20, None]
    assert values_of(df, C.tenure_years("h", "2022-03-01")) == [None, Decimal("2.1")]


def test_ids(spark):
    df = one_column(spark, ["007", "E001", "12.7", " 12 ", "", None])
    assert values_of(df, C.parse_id("v")) == [7, None, None, 12, None, None]
    assert values_of(df, C.parse_optional_id("v")) == [7, None, None, 12, None, None]


def test_email_domain(spark):
    df = one_column(spark, ["a@b.com", "a@b.com\n", "none", None])
    assert values_of(df, C.email_domain("v")) == ["b.com", "b.com", "", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aZ -'\tÉé", max_size=12), min_size=1, max_size=8))
def test_normalisers_are_idempotent(spark, texts):
    df = one_column(spark, texts)
    for fn in (C.proper_name, C.normalize_email, C.normalize_status):
        once = df.select(fn("v").alias("v"))
        assert once.collect() == once.select(fn("v").alias("v")).collect()


def test_impute_and_experience(spark):
    df = one_column(spark, ["NULL", "75000", None, "$80,000"])
    assert values_of(df, C.impute_salary("v")) == [50000, 75000, 50000, 80000]
    assert values_of(df.select(F.lit("2018-04-25").cast("date").alias("h")), C.whole_years("h", "2026-03-24"))[0] == 7
