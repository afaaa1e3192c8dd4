"""Column-cleaning expressions for the shop's text feeds.

Every function here returns a native Spark ``Column``: the work stays inside
whole-stage code generation, and a dirty value becomes NULL instead of failing
the job (the session may run in ANSI mode, so plain casts are never used on
feed text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around numbers: space, tab, carriage return, line feed.
SPACE_CHARS = " \t\r\n"

# An optionally signed decimal number: digits, then optionally a point and more digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"

# 32 hexadecimal digits, optionally with single hyphens between groups of four,
# optionally enclosed in one pair of braces.
_HEX_BODY = r"[0-9A-Fa-f]{4}(-?[0-9A-Fa-f]{4}){7}"
UUID_PATTERN = r"^(" + _HEX_BODY + r"|\{" + _HEX_BODY + r"\})\z"
# How most ids are written: 32 lower-case digits and nothing else.
PLAIN_UUID_PATTERN = r"^[0-9a-f]{32}\z"

# Day-first event time: dd/MM/yyyy H:mm, hour 0-23 with one or two digits.
EVENT_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]|[01][0-9]|2[0-3]):([0-5][0-9])\z"
EVENT_TIME_FORMAT = "dd/MM/yyyy H:mm"

# A price follows the first '$' that is directly followed by a digit or comma.
PRICE_PATTERN = r"\$([0-9,]+\.?[0-9]*)"

# Patterns end in \z: Java's $ would also accept a trailing line break.

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding spaces, tabs and line breaks."""
    return F.trim(_col(c), F.lit(SPACE_CHARS))


def narrow_int(c: Column | str) -> Column:
    """Narrow a whole number (bigint or decimal) to int; NULL outside 32 bits."""
    return _col(c).try_cast("int")


def clean_integer(c: Column | str) -> Column:
    """Integer text to int, truncated toward zero; NULL for anything else.

    '7' and ' 7 ' give 7, '3.7' gives 3, '-3.7' gives -3, 'n/a' and
    '3000000000' give NULL.
    """
    s = strip_space(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(NUMBER_PATTERN), whole.try_cast("decimal(38,0)").try_cast("int"))


def clean_decimal(c: Column | str, precision: int, scale: int = 2) -> Column:
    """Decimal text to decimal(precision, scale), halves rounded away from zero.

    NULL for units, thousands commas, words, empty text, and values whose
    rounded form needs more integer digits than the target holds.
    """
    s = strip_space(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def clean_rating(c: Column | str) -> Column:
    """Rating text rounded to a 32-bit float and widened exactly to double."""
    s = strip_space(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("float").cast("double"))


def parse_event_time(c: Column | str) -> Column:
    """Parse ``dd/MM/yyyy H:mm`` exactly, as a wall-clock timestamp without zone.

    A matching text is put in ISO order and the cast checks the calendar, so
    no session time zone or daylight-saving gap can move the value; impossible
    dates and any other text give NULL.
    """
    c = _col(c)
    day, month, year, time = (F.substring(c, at, n) for at, n in ((1, 2), (4, 2), (7, 4), (12, 5)))
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time, F.lit(":00"))
    return F.when(c.rlike(EVENT_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def extract_price(c: Column | str, strip_commas: bool = False) -> Column:
    """Selling price: the run of digits and commas after the first '$', as decimal(10,2).

    By default a capture holding a comma ('$1,299.00') does not convert and
    gives NULL; with ``strip_commas`` the commas are read as thousands
    separators (1299.00). Text without such a '$' gives NULL.
    """
    captured = F.regexp_extract(_col(c), PRICE_PATTERN, 1)
    if strip_commas:
        captured = F.regexp_replace(captured, ",", "")
    return clean_decimal(captured, 10, 2)


def is_valid_uuid(c: Column | str) -> Column:
    """Whether the text is an accepted way of writing a product id (NULL stays NULL)."""
    return _col(c).rlike(PLAIN_UUID_PATTERN) | _col(c).rlike(UUID_PATTERN)


def canonical_uuid(c: Column | str) -> Column:
    """Canonical product id: 32 lower-case digits laid out 8-4-4-4-12; NULL when not valid.

    Ids in their usual form are only cut into pieces; the others are brought to that form first.
    """
    c = _col(c)
    pieces = F.concat_ws("-", *(F.substring(c, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    hexes = F.translate(c, "ABCDEF{}-", "abcdef")
    laid_out = F.regexp_replace(hexes, r"^(.{8})(.{4})(.{4})(.{4})(.{12})\z", "$1-$2-$3-$4-$5")
    return F.when(c.rlike(PLAIN_UUID_PATTERN), pieces).when(c.rlike(UUID_PATTERN), laid_out)


def packed_uuid(c: Column | str) -> Column:
    """The 16 bytes of a canonical product id."""
    return F.unhex(F.translate(_col(c), "-", ""))


def unpacked_uuid(c: Column | str) -> Column:
    """The canonical product id of 16 bytes."""
    digits = F.lower(F.hex(_col(c)))
    pieces = (F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
    return F.when(_col(c).isNotNull(), F.concat_ws("-", *pieces))


def fit_length(c: Column | str, limit: int) -> Column:
    """Value as a VARCHAR(limit) column stores it: an excess of trailing spaces is cut."""
    c = _col(c)
    spaces_only = (F.length(c) > limit) & (F.length(F.rtrim(c)) <= limit)
    return F.when(spaces_only, F.substring(c, 1, limit)).otherwise(c)


def too_long(c: Column | str, limit: int) -> Column:
    """True when the value exceeds ``limit`` characters after trailing spaces are removed."""
    return F.coalesce(F.length(F.rtrim(_col(c))) > limit, F.lit(False))
