"""Column expressions for free text and codes."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column) -> Column:
    """Trim ``text`` and collapse each run of Unicode whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def region_of(place: Column) -> Column:
    """Extract the region or country from ``place``: the trimmed text after the last comma."""
    return strip(F.substring_index(place, ",", -1))


def extract_country(place: Column) -> Column:
    """Extract the place dimension's country; like ``region_of``, but trims ASCII separators too."""
    return F.btrim(
        F.substring_index(place, ",", -1), F.lit(f"{WHITESPACE}\x1c\x1d\x1e\x1f")
    )


def year_of(period: Column) -> Column:
    """Parse exactly four ASCII digits as a year; return null for quarters, ranges, etc."""
    return F.when(period.rlike(r"\A[0-9]{4}\z"), period.try_cast("bigint"))


def map_values(
    key: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up ``key`` in ``mapping``, falling back to ``default`` for unmapped or null keys."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def fold(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFC and apply locale-independent lowercasing.

    Uses a pandas UDF over Arrow batches because Spark has no built-in Unicode normalization.
    """

    def normalize_and_lowercase(texts):
        return texts.str.normalize("NFC").str.lower()

    return F.pandas_udf(normalize_and_lowercase, "string")(text)


def format_surrogate_key(number: Column, prefix: str, width: int) -> Column:
    """Format a surrogate key such as ``PLC-0042``, zero-padded to at least ``width`` digits."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.repeat(F.lit("0"), width - F.length(digits)), digits
    )


def parse_surrogate_key(surrogate_key: Column, prefix: str) -> Column:
    """Extract the numeric part of a surrogate key.

    Keys must be compared by this number: as strings, ``ALT-99`` sorts after ``ALT-100``.
    """
    return F.substr(surrogate_key, F.lit(len(prefix) + 1)).cast("bigint")


def sql_string_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaped to prevent ``${name}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def sql_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
