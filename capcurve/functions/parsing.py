"""Strict parsers for numbers, dates and JSON in string columns.

Spark's casts accept padding, exponents and partial dates, so each parser validates the format
first. Malformed input returns null and never fails a job.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_contains_key,
    rint,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a long."""
    return when(
        matches_pattern(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("long")
    )


def dollars(text: Column) -> Column:
    """Parse a whole-dollar amount such as ``$1,250,000``. Abbreviations such as ``$1.5M`` return null."""
    return parse_digits(translate(text, "$,", ""))


def leading_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` prefix, returning null if it is not a valid date."""
    has_date_prefix = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(has_date_prefix, substring(text, 1, 10).try_cast("date"))


def is_valid_minutes(text: Column) -> Column:
    """Check whether a string is a valid playing time: null, blank, ``34``, ``34.2``, ``34:`` or ``34:12``."""
    return text.isNull() | matches_pattern(
        text, r" *(?:[0-9]{1,4}(?:\.[0-9]*|:[0-9]{0,2})? *)?"
    )


def parse_minutes(text: Column) -> Column:
    """Parse whole minutes from a string that passes ``is_valid_minutes``.

    Blank input returns 0, decimals are truncated, and seconds are rounded half to even.
    """
    padded = concat_ws("", lit("0"), trim(text))
    minutes = substring_index(substring_index(padded, ":", 1), ".", 1)
    seconds = concat(lit("0"), substring_index(padded, ":", -1))
    extra_minutes = when(
        padded.contains(":"), rint(seconds.try_cast("int") / 60)
    ).otherwise(0)
    return minutes.try_cast("int") + extra_minutes.cast("int")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def nearest_int(number: Column) -> Column:
    """Round half to even and cast to int, returning null on overflow."""
    rounded = rint(number)
    return when(rounded.between(-(2**31), 2**31 - 1), rounded).cast("int")


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse a string containing exactly one JSON value; return null for anything else.

    ``from_json`` ignores trailing content and can return a partial result for truncated input.
    To detect both, the input is wrapped in an array and followed by a random sentinel. The array
    must parse as exactly those two elements.
    """
    sentinel = uuid.uuid4().hex
    options = {"allowSingleQuotes": "false"}
    elements = from_json(
        concat(lit("["), text, lit(f',"{sentinel}"]')), "array<string>", options
    )
    # At the top level, Spark would accept a single object in place of an array.
    value = get(
        from_json(concat(lit("["), text, lit("]")), f"array<{schema}>", options), 0
    )
    return when(array_position(elements, sentinel) == 2, value)


def parse_json_object_array(text: Column) -> Column:
    """Parse an array of objects into maps of variants, like ``parse_json_strict`` but in a single pass."""
    sentinel = f"m{uuid.uuid4().hex}"
    wrapped = concat(lit(f'{{"{sentinel}":['), text, lit(f',[{{"{sentinel}":0}}]]}}'))
    # The parser can recover from a malformed value and continue, but it then populates the corrupt record column.
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
    parsed = from_json(
        wrapped,
        f"{sentinel} array<array<map<string, variant>>>, corrupt string",
        options,
    )

    def extract_if_valid(record: Column) -> Column:
        has_sentinel = map_contains_key(get(get(record[sentinel], 1), 0), sentinel)
        return when(record.corrupt.isNull() & has_sentinel, get(record[sentinel], 0))

    # Pass the result through a higher-order function so that from_json is evaluated only once.
    return transform(array(parsed), extract_if_valid)[0]
