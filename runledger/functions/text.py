"""Locale-independent string helpers."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

COLOR_CODE = r"\x1b\[[0-9;]*m"


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small literal mapping; null if there is no matching key."""
    (first_key, first_result), *remaining = mapping.items()
    case_expr = F.when(value == first_key, first_result)
    for key, result in remaining:
        case_expr = case_expr.when(value == key, result)
    return case_expr


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def strip_color_codes(text: Column) -> Column:
    """Remove ANSI color codes."""
    return F.regexp_replace(text, COLOR_CODE, "")


def message_signature(output: Column) -> Column:
    """Normalize the first line of a task's output into a signature.

    Strips color codes, lowercases ASCII letters, masks numbers and collapses whitespace.
    """
    first_line = F.substring_index(F.coalesce(output, F.lit("")), "\n", 1)
    masked = F.regexp_replace(lower_ascii(strip_color_codes(first_line)), "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, r"[ \t\r]+", " "))
