"""Column expressions for searching, parsing and formatting strings."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.functions.conditions import any_of

LIKE_WILDCARDS = {"%": ".*", "_": "."}

# Unicode-aware case-insensitive matching, with DOTALL so that wildcards match line breaks.
SEARCH_FLAGS = "(?isu)"


def mentions(columns: Iterable[str], term: str, wildcards: bool = False) -> Column:
    """Check whether any column contains the search term. Matching is case-insensitive but accent-sensitive.

    With `wildcards`, `%` and `_` in the term work as in SQL's LIKE.
    """
    wildcard_patterns = LIKE_WILDCARDS if wildcards else {}
    pattern = "".join(wildcard_patterns.get(char, re.escape(char)) for char in term)
    return any_of(F.col(column).rlike(SEARCH_FLAGS + pattern) for column in columns)


def parse_json_string_array(column: str) -> Column:
    """Parse a JSON array and drop its null elements. Returns null for malformed or non-array input."""
    # from_json stops after the first value, so append a sentinel element to detect trailing garbage. The sentinel
    # is the input's own hash, so the input cannot spoof it.
    sentinel = F.sha2(column, 256)
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(
        F.format_string('[%s,["%s"]]', column, sentinel),
        "array<array<string>>",
        options,
    )
    return F.when(
        F.get(F.get(parsed, 1), 0) == sentinel, F.array_compact(F.get(parsed, 0))
    )


def format_business_number(
    prefix: str, year: Column, serial: Column, width: int
) -> Column:
    """A number such as OS-2025-000042. A serial that outgrows `width` is never cut."""
    digits = serial.cast("string")
    padding = F.repeat(F.lit("0"), width - F.length(digits))
    return F.concat(
        F.lit(f"{prefix}-"), year.cast("string"), F.lit("-"), padding, digits
    )
