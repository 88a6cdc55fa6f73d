"""Column functions: phone, email, currency cleaning, the date rules and rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import (
    UNKNOWN_EMAIL,
    fill_missing_emails,
    international_phone,
    is_strict_iso_date,
    normalize_currency,
    parse_datetime,
    phone_issue,
    round_cents,
    standardize_phone,
)
from ledgerflow.functions.dates import ntz_epoch_micros
from ledgerflow.functions.money import sum_cents


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "raw, expected",
    [
        # Made-up numbers for the test.
        ("tel. 030/90 18-20", "030901820"),
        ("+49[171]2233", "491712233"),
        ("7", "7"),
        ("a1b2c3", "123"),
        ("\t \n", None),
        ("#-/", None),
        (None, None),
        ("５５５-١٢", "５５５١٢"),
    ],
)
def test_standardize_phone(spark, raw, expected):
    assert _apply(spark, standardize_phone, [raw]) == [expected]


def test_emails_lose_outer_whitespace_and_nothing_else(spark):
    # Made-up addresses for the test.
    kept = ["Zoe.Q+x@Mail.example", "two words@host.example", "@@"]
    padded = [f"\u2003\r\n{address}\x1f " for address in kept]
    assert _apply(spark, fill_missing_emails, kept + padded) == kept + kept
    assert set(_apply(spark, fill_missing_emails, [None, "\u3000", "\n"])) == {UNKNOWN_EMAIL}


def test_currency_codes_come_out_the_same_however_they_are_written(spark):
    written = ["nok", "NOK\t", "\u3000nOk", "\x1cNok "]
    assert _apply(spark, normalize_currency, written) == ["NOK"] * 4
    assert _apply(spark, normalize_currency, ["\u2007\t", "straße", "n k"]) == [None, "STRASSE", "N K"]


def test_parse_datetime_accepts_iso_forms_and_keeps_time(spark):
    got = _apply(
        spark,
        parse_datetime,
        [
            "2023-05-01",
            " 2023-05-01 ",
            "20230501",
            "2023-05-01 10:30",
            "2023-05-01T10:30:15Z",
            "2023-05-01T10:30:15.250+02:00",
            "2023-05-01 00:00:00",
            "2023-05-01T23:59-05:00",
        ],
    )
    assert got == [
        dt.datetime(2023, 5, 1),
        dt.datetime(2023, 5, 1),
        dt.datetime(2023, 5, 1),
        dt.datetime(2023, 5, 1, 10, 30),
        dt.datetime(2023, 5, 1, 10, 30, 15),
        dt.datetime(2023, 5, 1, 10, 30, 15, 250000),
        dt.datetime(2023, 5, 1),
        dt.datetime(2023, 5, 1, 23, 59),
    ]


def test_parse_datetime_rejects_invalid(spark):
    bad = ["2022-02-30", "31/12/2022", "2021/07/04", "not-a-date", "TBD", "14.03.2024", "2023-05", "2023-0501",
           "2023-05-01Z", "2023-05-01t10:00", "20230230", "2023-05-01 25:00", None, ""]
    assert _apply(spark, parse_datetime, bad) == [None] * len(bad)


def test_strict_iso_date(spark):
    got = _apply(spark, is_strict_iso_date, ["2023-05-01", " 2023-05-01", "2023-05-01 00:00:00", "20230501", "2022-02-30", None])
    assert got == [True, False, False, False, False, False]


def test_round_cents_is_half_even_in_binary(spark):
    got = _apply(spark, round_cents, [1.015, 2.675, 0.125, 220.0, 10000 * 0.007], "double")
    # 1.015 * 100 is 101.49999999999999 in binary; 2.675 * 100 is exactly 267.5, a tie.
    assert got == [1.01, 2.68, 0.12, 220.0, 70.0]


def test_a_final_line_break_is_not_part_of_a_date(spark):
    assert _apply(spark, is_strict_iso_date, ["2031-05-01\n", "2031-05-01"]) == [False, True]


def test_local_times_read_as_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.sql("select timestamp_ntz'2023-03-12 02:30:00.25' t").select(ntz_epoch_micros("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == 1678588200250000


def test_phone_numbers_come_out_the_same_however_they_are_written(spark):
    # Made-up numbers for the test.
    local = ["2025550143", "(202) 555-0143", "1 202.555.0143", "+1 202 555 0143", "２０２-٥٥٥-０１٤٣", "𝟐𝟎𝟐 555 0143", "12025550143+"]
    assert _apply(spark, international_phone, local) == ["+12025550143"] * len(local)
    assert _apply(spark, international_phone, ["+49 30 1234", "+4930123", "(+49) 301 2345", "20255501439", "+" + "1" * 16, None]) == [
        "+49301234", None, "+493012345", None, None, None]
    assert _apply(spark, phone_issue, [None, "\u3000", "12 ext", "1٢г", "-", "12", "2025550143"]) == [
        "missing", "missing", "contains letters", "contains letters", "wrong length", "wrong length", None]


def test_very_large_amounts_are_summed_exactly(spark):
    amounts = spark.createDataFrame([(1e19,), (1e19,), (0.25,)], "amount double")
    assert str(amounts.agg(sum_cents("amount")).first()[0]) == "20000000000000000000.25"
