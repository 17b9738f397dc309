"""Predicates and lookup expressions built from plain Python values."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UNLISTED_POSITION = 99


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr


def is_not_true(condition: Column) -> Column:
    """Return true if the condition is false or null, like SQL's IS NOT TRUE."""
    return ~condition.eqNullSafe(True)


def is_in(column: str, values: Iterable) -> Column:
    return F.col(column).isin(*values)


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in `mapping`, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def bucketize(value: Column, lower_bounds: Mapping[str, float], below: str) -> Column:
    """Return the first bucket whose inclusive lower bound `value` meets, otherwise `below`. Nulls stay null."""
    bucket_conditions = {
        label: value >= lower_bound for label, lower_bound in lower_bounds.items()
    }
    return first_match({**bucket_conditions, below: value.isNotNull()})


def position_in(column: str, values: Sequence[str]) -> Column:
    """Return the value's 1-based position in `values`. Unlisted values get `UNLISTED_POSITION` to sort last."""
    positions = {value: position for position, value in enumerate(values, start=1)}
    return F.coalesce(lookup(F.col(column), positions), F.lit(UNLISTED_POSITION))


def matches_filters(**filters: object) -> Column:
    """Check that each named column equals its filter value, ignoring filters set to None."""
    predicates = (
        F.col(column) == value for column, value in filters.items() if value is not None
    )
    return reduce(and_, predicates, F.lit(True))


def in_range(column: str, start: object | None, end: object | None) -> Column:
    """Check whether the column is in the half-open range [`start`, `end`). None leaves that side unbounded."""
    start_condition = F.lit(True) if start is None else F.col(column) >= start
    return start_condition if end is None else start_condition & (F.col(column) < end)
