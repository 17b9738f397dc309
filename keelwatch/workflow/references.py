"""Resolve references that identify a row by the request that creates it.

Which create requests are applied, and therefore which ids are allocated, is only known at the end of a replay. Until
then, each new row has a placeholder id that is derived from its `request_id` and is greater than every id in use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.status import is_action
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_dimension
from keelwatch.sources.store import Store
from keelwatch.workflow.identity import highest_id, with_new_ids
from keelwatch.workflow.ledger import APPLIED_REQUESTS, WRITE_SPECS
from keelwatch.workflow.rules import is_applied

TARGET_ID_COLUMNS = [spec.named_by for spec in WRITE_SPECS.values()]
REFERENCE_COLUMNS = {
    id_column: id_column.replace("_id", "_ref") for id_column in TARGET_ID_COLUMNS
}


def save_original_references(requests: DataFrame) -> DataFrame:
    """Save the submitted ids and references in the `named` struct column."""
    return requests.withColumn(
        "named", F.struct(*TARGET_ID_COLUMNS, *REFERENCE_COLUMNS.values())
    )


def restore_original_references(evaluated: DataFrame) -> DataFrame:
    """Restore the submitted ids and references on rejected requests."""
    columns = [*TARGET_ID_COLUMNS, *REFERENCE_COLUMNS.values()]
    return evaluated.withColumns(
        {
            c: F.when(is_applied(), F.col(c)).otherwise(F.col("named")[c])
            for c in columns
        }
    )


def resolve_references(
    requests: DataFrame, store: Store, *, ids_name_created_rows: bool
) -> DataFrame:
    """Resolve each request's `TARGET_ID_COLUMNS` to the real or placeholder ids of its target rows.

    A reference takes precedence over the corresponding id, and matches a row only if it points to an earlier create
    request for the same entity type. `stand_in` holds the placeholder id of the row the request itself may create.
    """
    min_request_id = requests.agg(F.min("request_id")).first()[0] or 0
    high_water_mark = max(highest_id(store, table) for table in WRITE_SPECS)
    offset = F.lit(high_water_mark + 1 - min_request_id)
    requests = requests.withColumn("stand_in", F.col("request_id") + offset)

    for spec in WRITE_SPECS.values():
        id_column = spec.named_by
        ref_column = REFERENCE_COLUMNS[spec.named_by]
        direct_id = F.when(F.col(id_column) <= high_water_mark, F.col(id_column))
        referenced_id = F.when(
            F.col(ref_column) >= min_request_id, F.col(ref_column) + offset
        )
        if not store.is_blank(APPLIED_REQUESTS):
            created = (
                store.read(APPLIED_REQUESTS)
                .filter(is_action(spec.created_by))
                .select("request_id", id_column)
            )
            requests = join_dimension(
                requests, created.toDF(ref_column, "created_id"), ref_column
            )
            referenced_id = F.coalesce("created_id", referenced_id)
            if not ids_name_created_rows:
                requests = join_dimension(
                    requests, created.toDF("creator", id_column), id_column
                )
                direct_id = F.when(F.isnull("creator"), direct_id)
        resolved_id = F.when(F.isnull(ref_column), direct_id).when(
            F.col(ref_column) < F.col("request_id"), referenced_id
        )
        requests = requests.withColumn(id_column, resolved_id).drop(
            "created_id", "creator"
        )
    return checkpoint(requests)


def link_allocated_ids(
    requests: DataFrame, evaluated: DataFrame, store: Store, created: int
) -> DataFrame | None:
    """Link requests that target a newly allocated id to the earlier request that creates it, according to `evaluated`.

    Returns None if no reference changes. `created` is an upper bound on the number of allocated ids.
    """
    change_flags = []
    for table, spec in WRITE_SPECS.items():
        id_column = spec.named_by
        ref_column = REFERENCE_COLUMNS[spec.named_by]
        high_water_mark = highest_id(store, table)
        targets_new_id = F.col("named")[ref_column].isNull() & (
            F.col(id_column) > high_water_mark
        )
        if requests.filter(
            targets_new_id
            & (
                (F.col(id_column) <= high_water_mark + created)
                | F.isnotnull(ref_column)
            )
        ).isEmpty():
            continue
        create_requests = evaluated.filter(
            is_applied() & is_action(spec.created_by)
        ).selectExpr("request_id AS creator")
        joined = join_dimension(
            requests,
            with_new_ids(create_requests, store, table, ["creator"], id_column),
            id_column,
        )
        earlier_request_id = F.when(
            F.col("creator") < F.col("request_id"), F.col("creator")
        )
        resolved_ref = F.when(targets_new_id, earlier_request_id).otherwise(
            F.col(ref_column)
        )
        change_flags.append(f"revised_{ref_column}")
        requests = joined.withColumns(
            {
                ref_column: resolved_ref,
                change_flags[-1]: ~resolved_ref.eqNullSafe(F.col(ref_column)),
            }
        ).drop("creator")
    if not change_flags:
        return None
    requests, metrics = checkpoint_with_metrics(
        requests, changes=F.count_if(F.expr(" OR ".join(change_flags)))
    )
    return requests.drop(*change_flags) if metrics["changes"] else None
