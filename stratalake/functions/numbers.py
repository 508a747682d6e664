"""Numeric column expressions that represent missing values as null, never NaN or an error."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity."""
    return (number > -math.inf) & (number < math.inf)


def finite(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(is_finite(number), number)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null on division by zero, overflow or any other non-finite result."""
    return finite(F.try_divide(numerator, denominator))


def json_literal(value: list | dict, schema: str = "array<double>") -> Column:
    """Build one constant from nested lists or maps; ``lit`` creates an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def array_sum(numbers: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, number: acc + number)


def array_median(numbers: Column) -> Column:
    """Return the exact median of a small array without nulls, or null if the array is empty."""
    sorted_values = F.sort_array(numbers)
    size = F.size(numbers)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return midpoint(lower, upper)


def midpoint(left: Column, right: Column) -> Column:
    """Return the mean of two doubles, halving each before adding to avoid overflow."""
    return left / 2 + right / 2
