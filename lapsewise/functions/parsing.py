"""Parsers for ids, dates and numbers in exported string columns.

Spark's casts are too permissive ('2024' as a date, '1e3' as a number), so each parser first
validates the whole value against a regex. Only ASCII digits are accepted, and only leading and
trailing spaces are ignored. A well-formed value that is invalid or out of range returns null, or
fails the job if ``strict`` is set.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"

# Date formats per export, in priority order. The first that yields a valid date is used.
DATE_FORMATS = ("YYYY-MM-DD", "DD/MM/YYYY", "DD-MM-YYYY")
USAGE_DATE_FORMATS = ("YYYY-MM-DD", "DD/MM/YYYY", "DD-MM-YYYY", "MM/DD/YYYY")
LABEL_DATE_FORMATS = ("YYYY-MM-DD", "DD-MM-YYYY")

# Regex patterns for the accepted number formats.
UNSIGNED_INTEGER = r"[0-9]+"
SIGNED_INTEGER = r"-?[0-9]+"
UNSIGNED_DECIMAL = r"[0-9]+(\.[0-9]+)?"

_ISO = "YYYY-MM-DD"
# Regex patterns for date components.
_TWO_DIGITS = "[0-9]{2}"
_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY_OF_EVERY_MONTH = "(?:0[1-9]|1[0-9]|2[0-8])"


def parse_id(text: Column, strict: bool = False) -> Column:
    """Parse an id by stripping all non-digits, so 'CUST-007' and '7' map to the same id."""
    has_digit = text.rlike("[0-9]")
    value = F.when(has_digit, F.regexp_replace(text, r"\D+", "").try_cast("bigint"))
    return _raise_if_unparsed(value, text, has_digit) if strict else value


def is_id(text: Column) -> Column:
    """Check whether ``parse_id`` succeeds, casting only strings long enough to overflow."""
    cannot_overflow = F.octet_length(text) <= 18
    return F.when(cannot_overflow, text.rlike("[0-9]")).otherwise(
        parse_id(text).isNotNull()
    )


def parse_date(
    text: Column, strict: bool = False, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse a zero-padded date in one of ``formats``. The year must be 0001 or later."""
    candidates = [
        F.when(
            _matches_pattern(text, _build_date_pattern(group)),
            _to_iso_string(text, order),
        )
        for order, group in groupby(formats, key=_date_field_order)
    ]
    value = F.coalesce(*candidates).try_cast("date")
    if strict:
        return _raise_if_unparsed(
            value,
            text,
            _matches_pattern(text, _build_date_pattern(formats, month=_TWO_DIGITS)),
        )
    return value


def parse_usage_date(text: Column, strict: bool = False) -> Column:
    """Parse like ``parse_date``, falling back to MM/DD/YYYY when DD/MM/YYYY is invalid."""
    return parse_date(text, strict, USAGE_DATE_FORMATS)


def is_usage_date(text: Column) -> Column:
    """Check whether ``parse_usage_date`` succeeds, skipping the cast for days up to the 28th."""
    always_valid = _matches_pattern(
        text, _build_date_pattern(USAGE_DATE_FORMATS, day=_DAY_OF_EVERY_MONTH)
    )
    return F.when(always_valid, True).otherwise(parse_usage_date(text).isNotNull())


def parse_label_date(text: Column, strict: bool = False) -> Column:
    """Parse like ``parse_date``, accepting only dash-separated formats."""
    return parse_date(text, strict, LABEL_DATE_FORMATS)


def parse_unsigned_int(text: Column, strict: bool = False) -> Column:
    """Parse an integer consisting of digits only."""
    return _convert_if_matches(text, UNSIGNED_INTEGER, text.try_cast("int"), strict)


def parse_floored_int(text: Column, strict: bool = False) -> Column:
    """Parse an integer with an optional minus sign, clamping negative values to 0."""
    number = text.try_cast("int")
    return _convert_if_matches(
        text, SIGNED_INTEGER, F.when(number < 0, 0).otherwise(number), strict
    )


def parse_rounded_count(text: Column, strict: bool = False) -> Column:
    """Parse an unsigned number, rounding half up to an integer."""
    rounded = text.try_cast("decimal(10,0)").try_cast("int")
    # Most values are short integers, for which casting via decimal doubles the cost.
    fast_path = F.when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int"))
    return fast_path.otherwise(
        _convert_if_matches(text, UNSIGNED_DECIMAL, rounded, strict)
    )


def parse_amount(text: Column, strict: bool = False) -> Column:
    """Parse an unsigned number, rounding half up to cents. A sign, symbol or comma yields null."""
    return _convert_if_matches(
        text, UNSIGNED_DECIMAL, text.try_cast(MONEY_TYPE), strict
    )


def parse_money(text: Column, strict: bool = False) -> Column:
    """Parse a price with a decimal point or comma, ignoring signs, symbols and currency codes."""
    number = F.regexp_replace(text, "[^0-9.,]+", "")
    return parse_amount(F.replace(number, F.lit(","), F.lit(".")), strict)


def parse_formatted_amount(text: Column) -> Column:
    """Parse the absolute value of a formatted amount, ignoring any surrounding sign or currency.

    Supports exponents, a leading or trailing point, a decimal comma and thousands separators.
    Ambiguous values, such as '1,234', return null.
    """
    number = F.regexp_extract(
        text, r"^[^0-9.,]*+([0-9.,]++(?:[eE][+-]?[0-9]{1,2})?)[^0-9]*+\z", 1
    )
    thousands_pattern = "[1-9][0-9]{0,2}(?:%s[0-9]{3})++"
    normalized = (
        F.when(_matches_pattern(number, "[1-9][0-9]{0,2},[0-9]{3}"), None)
        .when(
            _matches_pattern(number, thousands_pattern % "," + r"(?:\.[0-9]*)?"),
            F.translate(number, ",", ""),
        )
        .when(
            _matches_pattern(number, thousands_pattern % r"\." + ",[0-9]+"),
            F.translate(number, ",.", "."),
        )
        .otherwise(F.translate(number, ",", "."))
    )
    return normalized.try_cast(MONEY_TYPE)


def _matches_pattern(text: Column, pattern: str) -> Column:
    # Unlike '$', '\z' does not match before a trailing newline.
    return text.rlike(rf"^ *(?:{pattern}) *\z")


def _convert_if_matches(
    text: Column, pattern: str, value: Column, strict: bool
) -> Column:
    well_formed = _matches_pattern(text, pattern)
    parsed = F.when(well_formed, value)
    return _raise_if_unparsed(parsed, text, well_formed) if strict else parsed


def _raise_if_unparsed(value: Column, text: Column, well_formed: Column) -> Column:
    message = F.concat(F.lit("Value is impossible or out of range: "), text)
    return F.coalesce(value, F.when(well_formed, F.raise_error(message)))


def _build_date_pattern(
    formats: Iterable[str], month: str = _MONTH, day: str = _TWO_DIGITS
) -> str:
    pattern = "|".join(map(re.escape, formats))
    return pattern.replace("YYYY", _YEAR).replace("MM", month).replace("DD", day)


def _date_field_order(layout: str) -> str:
    """Return a grouping key for formats with the same field order, keeping ISO separate."""
    return layout if layout == _ISO else re.sub("[^YMD]", "/", layout)


def _to_iso_string(text: Column, layout: str) -> Column:
    # Casting an ISO string is about twice as fast as format-based date parsing.
    if layout == _ISO:
        return text
    trimmed = F.trim(text)
    parts = [
        F.substring(trimmed, layout.index(p) + 1, len(p)) for p in ("YYYY", "MM", "DD")
    ]
    return F.concat_ws("-", *parts)
