"""Edge cases of the column-cleaning expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeline.functions import clean as C


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_integers(spark):
    got = _one(spark, C.clean_integer,
               ["7", " 7 ", "3.7", "-3.7", "n/a", "3000000000", "", None, "\t12\n", "12.", "+5", "2147483647",
                "-2147483648", "2147483648", "1e3", "١٢"])
    assert got == [7, 7, 3, -3, None, None, None, None, 12, 12, 5, 2147483647, -2147483648, None, None, None]


def test_decimals(spark):
    assert _one(spark, lambda c: C.clean_decimal(c, 10), ["2.345", "12.", "3 kg", "1,020.00", "-2.345", "N/A",
                                                          "99999999.995", "99999999.994"]) == [
        Decimal("2.35"), Decimal("12.00"), None, None, Decimal("-2.35"), None, None, Decimal("99999999.99")]
    assert _one(spark, lambda c: C.clean_decimal(c, 5), ["10", "Yes", "1000", "12.5", "999.995"]) == [
        Decimal("10.00"), None, None, Decimal("12.50"), None]


def test_ratings(spark):
    assert _one(spark, C.clean_rating, ["3.1", "4.5", "4,5", " 2.6", "", None]) == [
        3.0999999046325684, 4.5, None, 2.5999999046325684, None, None]


def test_event_times(spark):
    got = _one(spark, C.parse_event_time,
               ["05/03/2023 8:00", "05/03/2023 08:00", "31/02/2023 8:00", "05/03/2023 24:00", "5/3/2023 8:00",
                "05/03/2023 08:00:10", " 05/03/2023 8:00", "05/03/2023 8:00\n", "2023-03-05 08:00", "not a date",
                "", None, "29/02/2024 23:59"])
    assert got == [dt.datetime(2023, 3, 5, 8), dt.datetime(2023, 3, 5, 8), None, None, None, None, None, None,
                   None, None, None, None, dt.datetime(2024, 2, 29, 23, 59)]


def test_event_times_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2023-03-12 does not exist in New York; the wall-clock value must survive.
        assert _one(spark, C.parse_event_time, ["12/03/2023 2:30"]) == [dt.datetime(2023, 3, 12, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_prices(spark):
    got = _one(spark, C.extract_price, ["$12.99", "$5", "$7.50 - $9.00", "$1,299.00", "12.99", "$ 5.00", None,
                                        "unavailable", "$12."])
    assert got == [Decimal("12.99"), Decimal("5.00"), Decimal("7.50"), None, None, None, None, None,
                   Decimal("12.00")]


@pytest.mark.parametrize("raw,canonical", [
    ("50f11e8f4c576354b67c57e10966d2c8", "50f11e8f-4c57-6354-b67c-57e10966d2c8"),
    ("50F11E8F4C576354B67C57E10966D2C8", "50f11e8f-4c57-6354-b67c-57e10966d2c8"),
    ("50f11e8f-4c57-6354-b67c-57e10966d2c8", "50f11e8f-4c57-6354-b67c-57e10966d2c8"),
    ("{50f11e8f-4c57-6354-b67c-57e10966d2c8}", "50f11e8f-4c57-6354-b67c-57e10966d2c8"),
    ("50f1-1e8f-4c57-6354-b67c-57e1-0966-d2c8", "50f11e8f-4c57-6354-b67c-57e10966d2c8"),
    ("{50f11e8f4c576354b67c57e10966d2c8", None),
    (" 50f11e8f4c576354b67c57e10966d2c8", None),
    ("50f11e8f4c576354b67c57e10966d2c", None),
    ("50f11e8f--4c57-6354-b67c-57e10966d2c8", None),
    ("not-a-uuid", None),
    ("N/A", None),
])
def test_uuids(spark, raw, canonical):
    assert _one(spark, C.canonical_uuid, [raw]) == [canonical]
    assert _one(spark, C.is_valid_uuid, [raw]) == [canonical is not None]


def test_lengths(spark):
    values = ["a" * 10, "a" * 11, "a" * 10 + "   ", None]
    assert _one(spark, lambda c: C.too_long(c, 10), values) == [False, True, False, False]
    assert _one(spark, lambda c: C.fit_length(c, 10), values) == ["a" * 10, "a" * 11, "a" * 10, None]
