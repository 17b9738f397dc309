"""Compute, deduplicate and apply change data capture (CDC) feeds for keyed tables.

A feed has the table's columns and `_change_type`; one that spans several commits also has `_commit_version`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.conditions import any_of, is_in, position_in
from keelwatch.operators.ordering import first_per_group

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

# Within one commit, later entries take precedence: a row can be deleted, reinserted, then updated.
PRECEDENCE = (DELETE, INSERT, POSTIMAGE)

UpdateCondition = Callable[[Column, Column], Column]
"""A predicate on the stored and incoming rows, as structs, that is true when the stored row should be updated."""


def any_difference(stored: Column, offered: Column) -> Column:
    """Return whether the rows differ in any column, using null-safe equality."""
    return ~stored.eqNullSafe(offered)


def non_null_values_differ(columns: Sequence[str]) -> UpdateCondition:
    """Build a condition that updates a row only if one of `columns` is non-null on both sides and differs."""
    return lambda stored, offered: any_of(
        stored[column] != offered[column] for column in columns
    )


def with_change_type(df: DataFrame, change_type: str) -> DataFrame:
    return df.withColumn(CHANGE_TYPE, F.lit(change_type))


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the change feed that transforms the old snapshot into the new one."""
    return _compare_snapshots(old_df, new_df, key, "full", any_difference, F.lit(True))


def compute_upsert_changes(
    stored: DataFrame,
    offered: DataFrame,
    key: Sequence[str],
    update_condition: UpdateCondition = any_difference,
    keep: Column | None = None,
) -> DataFrame:
    """Return the change feed of an upsert: insert new keys and update matches that satisfy `update_condition`.

    An incoming row for which `keep` is false or null deletes its match instead. Other stored rows are unchanged.
    """
    return _compare_snapshots(
        stored,
        offered,
        key,
        "left",
        update_condition,
        F.lit(True) if keep is None else keep,
    )


def change_precedence() -> Column:
    return position_in(CHANGE_TYPE, PRECEDENCE)


def net_changes(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest effective change per key, regardless of out-of-order or duplicate delivery."""
    effective_df = changes_df.filter(is_in(CHANGE_TYPE, PRECEDENCE))
    return first_per_group(
        effective_df, key, [F.desc(COMMIT_VERSION), change_precedence().desc()]
    )


def apply_changes(
    df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply a feed with at most one effective change per key, such as one commit or the output of `net_changes`."""
    upserts_df = changes_df.filter(is_in(CHANGE_TYPE, (INSERT, POSTIMAGE))).select(
        *df.columns
    )
    return (
        df.join(changes_df.select(*key), list(key), "left_anti")
        .select(*df.columns)
        .unionByName(upserts_df)
    )


def _compare_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    how: str,
    update_condition: UpdateCondition,
    keep: Column,
) -> DataFrame:
    """Join the old and new versions of each row as structs, null where missing, and emit the changes."""
    values = F.struct(*(column for column in old_df.columns if column not in key))
    incoming_df = new_df.select(*key, F.when(keep, values).alias("_after"))
    joined_df = incoming_df.join(
        old_df.select(*key, values.alias("_before")), list(key), how
    )

    before, after = F.col("_before"), F.col("_after")
    images = F.array(
        before.withField(
            CHANGE_TYPE, F.when(after.isNull(), DELETE).otherwise(PREIMAGE)
        ),
        after.withField(
            CHANGE_TYPE, F.when(before.isNull(), INSERT).otherwise(POSTIMAGE)
        ),
    )
    return (
        joined_df.filter(
            (before.isNull() != after.isNull()) | update_condition(before, after)
        )
        .select(*key, F.explode(images).alias("_image"))
        .filter(F.col("_image").isNotNull())
        .select(*key, "_image.*")
        .select(*old_df.columns, CHANGE_TYPE)
    )
