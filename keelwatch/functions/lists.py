"""Array helpers for nesting child rows in their parent row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_structs(
    fields: Sequence[Column | str], by: Sequence[str], ascending: bool = True
) -> Column:
    """Aggregate a group's rows into an array of structs, sorted deterministically on the `by` columns."""
    sortable_struct = F.struct(
        F.struct(*by).alias("rank"), F.struct(*fields).alias("item")
    )
    return F.sort_array(F.collect_list(sortable_struct), ascending)["item"]


def coalesce_to_empty_array(column: str) -> Column:
    """Replace nulls, such as those from an outer join, with an empty array, preserving the column name."""
    return F.coalesce(column, F.array()).alias(column)
