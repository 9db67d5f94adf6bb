"""Normalization and matching of category values with inconsistent case or spacing."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from haulsight.functions.sql_text import literal


def normalize_text_sql(column: str) -> str:
    """Return SQL that trims surrounding spaces and lowercases ASCII letters."""
    # `lower` would also convert non-ASCII letters, such as the Kelvin sign to k.
    return f"translate(trim({column}), '{ascii_uppercase}', '{ascii_lowercase}')"


def match_category_sql(column: str, categories: Iterable[str]) -> str:
    """Return SQL for the matching category or null, ignoring surrounding spaces and ASCII case."""
    cases = " ".join(
        f"when {literal(value.lower())} then {literal(value)}" for value in categories
    )
    return f"case {normalize_text_sql(column)} {cases} end"
