"""Column functions: email checks, strict integers, dates, placeholders, text forms and masks."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import parse_int, seconds_between, utc_date
from tidemark.functions.email import email_domain, loose_email, strict_email
from tidemark.functions.masking import mask
from tidemark.functions.text import normalized_email_key, normalized_phone_key, null_placeholders, postal_code
from tidemark.operators.cleanse import parse_date


def one(spark, value, expr, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("email,loose,strict", [
    ("a.b+c@example.com", True, True),
    ("a@example.com\n", True, True),
    ("a@example.com\r", True, False),
    ("a@host", True, False),
    ("a@example.c", True, False),
    ("@", True, False),
    ("山田@example.com", True, False),
    ("a＠example.com", False, False),
    ("plain", False, False),
    ("", False, False),
    (None, None, False),
])
def test_email_checks(spark, email, loose, strict):
    assert one(spark, email, loose_email) is loose
    assert one(spark, email, strict_email) is strict


@pytest.mark.parametrize("text,value", [
    ("007", 7), (" 12 ", 12), ("+5", 5), ("-3", -3), ("2147483647", 2147483647), ("2147483648", None),
    ("1.0", None), ("1e3", None), ("x1", None), ("", None), ("N/A", None), (None, None),
])
def test_parse_int(spark, text, value):
    assert one(spark, text, parse_int) == value


@pytest.mark.parametrize("text,value", [
    ("1985-02-14", dt.date(1985, 2, 14)), ("1985/02/14", dt.date(1985, 2, 14)), ("19850214", dt.date(1985, 2, 14)),
    (" 1990-01-01 ", dt.date(1990, 1, 1)), ("1985-02-31", None), ("0000-00-00", None), ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-29", None), ("2099-01-01", dt.date(2099, 1, 1)), ("", None), ("01/02/1985", None),
])
def test_parse_date(spark, text, value):
    assert one(spark, text, parse_date) == value


@pytest.mark.parametrize("text,expected", [
    ("N/A", None), (" none ", None), ("　-\t", None), ("NULL", None), ("", None),
    (" Active ", " Active "), ("nobody", "nobody"),
])
def test_placeholders(spark, text, expected):
    assert one(spark, text, null_placeholders) == expected


@pytest.mark.parametrize("text,expected", [
    ("123-4567", "123-4567"), ("1234567", "123-4567"), ("〒123-4567", "123-4567"), ("１２３－４５６７", "123-4567"),
    (" 〒1234567 ", "123-4567"), ("123-456", None), (None, None),
])
def test_postal_code(spark, text, expected):
    assert one(spark, text, postal_code) == expected


def test_matching_keys(spark):
    assert one(spark, " Ｔａｒｏ@Example.COM ", normalized_email_key) == "taro@example.com"
    assert one(spark, "taro@host", normalized_email_key) is None
    assert one(spark, "+81-90-1234-5678", normalized_phone_key) == "09012345678"
    assert one(spark, "０３－１２３４－５６７８", normalized_phone_key) == "0312345678"
    assert one(spark, "123", normalized_phone_key) is None


def test_email_domain(spark):
    assert one(spark, "  A@Example.COM\r\n", email_domain) == "example.com"
    assert one(spark, "a@@b.io", email_domain) == "b.io"
    assert one(spark, "nobody", email_domain) is None


@pytest.mark.parametrize("method,keep,value,expected", [
    ("redact", None, "山田 太郎", "*****"),
    ("partial", 4, "090-1234-5678", "*********5678"),
    ("partial", 4, "5678", "5678"),
    ("partial", 4, "", ""),
    ("redact", None, "", ""),
    ("nullify", None, "x", None),
    ("hash", None, "a@example.com", hashlib.sha256("a@example.com".encode()).hexdigest()),
    ("hash", None, None, None),
    ("redact", None, None, None),
])
def test_masks(spark, method, keep, value, expected):
    assert one(spark, value, lambda c: mask(c, method, keep)) == expected


def test_time_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),
                                 dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc))], "a timestamp, b timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = df.select(utc_date("a").alias("d"), seconds_between("a", "b").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.d == dt.date(2026, 3, 1) and r.s == 1800.0
