"""Persist the row changes, audit events and outcomes of evaluated requests in a single commit.

Recording outcomes makes jobs idempotent: a request that already has an outcome is never re-evaluated.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.status import is_action
from keelwatch.operators.changes import (
    INSERT,
    POSTIMAGE,
    apply_changes,
    with_change_type,
)
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_dimension, prefilter_by_ids
from keelwatch.schemas import (
    APP_REQUESTS,
    INT,
    LINKED_REQUESTS,
    LOCKOUTS,
    LONG,
    STATUS_HISTORY,
    STRING,
    WORK_ORDERS,
    WORK_PERMITS,
    Table,
    optional,
    required,
)
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, open_store
from keelwatch.workflow import effects
from keelwatch.workflow.identity import append_events, number_for, with_new_ids
from keelwatch.workflow.rules import is_applied

OUTCOME_FIELDS = [
    required(
        "resultado", STRING, "Why the request was refused, or that it was applied"
    ),
    optional(
        "de_status",
        STRING,
        "Status in which the request met the permit or order that it names",
    ),
]
APPLIED_REQUESTS = Table(
    "applied_requests",
    ["request_id"],
    [
        *map(APP_REQUESTS.field, ["request_id", "acao", "usuario_id"]),
        optional("ordem_id", LONG, "The order that it created or concerned"),
        optional("permissao_id", LONG, "The permit that it created or concerned"),
        optional("bloqueio_id", LONG, "The lockout that it created or concerned"),
        *OUTCOME_FIELDS,
    ],
)
REJECTED_REQUESTS = Table(
    "refused_requests",
    ["request_id"],
    [
        *LINKED_REQUESTS.fields,
        *OUTCOME_FIELDS,
        optional("versao_atual", INT, "Version of that permit or order"),
    ],
)


class TableWriteSpec(NamedTuple):
    """Write settings for a table: its request and resolved id columns, and its insert and update actions and builders."""

    named_by: str
    id_column: str
    created_by: str
    new_rows: Callable[[DataFrame], DataFrame]
    changed_by: Collection[str]
    changed_rows: Callable[[DataFrame, DataFrame], DataFrame]


WRITE_SPECS = {
    WORK_ORDERS: TableWriteSpec(
        named_by="ordem_id",
        id_column="order_id",
        created_by=codes.CREATE_ORDER,
        new_rows=effects.new_orders,
        changed_by=(*codes.ORDER_UPDATE_ACTIONS, *codes.CASCADED_ORDER_TRANSITIONS),
        changed_rows=effects.changed_orders,
    ),
    WORK_PERMITS: TableWriteSpec(
        named_by="permissao_id",
        id_column="permit_id",
        created_by=codes.REQUEST_PERMIT,
        new_rows=effects.new_permits,
        changed_by=codes.PERMIT_STATUS_BY_ACTION,
        changed_rows=effects.changed_permits,
    ),
    LOCKOUTS: TableWriteSpec(
        named_by="bloqueio_id",
        id_column="bloqueio_id",
        created_by=codes.APPLY_LOCKOUT,
        new_rows=effects.new_lockouts,
        changed_by=(codes.REMOVE_LOCKOUT,),
        changed_rows=effects.changed_lockouts,
    ),
}


def open_ledger(spark: SparkSession, source: Source, target: str | None) -> Store:
    """Open the store at `target`, with its orders, permits, lockouts and audit log initialized from the source."""
    return open_store(spark, source, target, *WRITE_SPECS, STATUS_HISTORY)


def outcomes(store: Store) -> DataFrame:
    """Return all processed requests, both applied and rejected."""
    return union_all([store.read(APPLIED_REQUESTS), store.read(REJECTED_REQUESTS)])


def get_pending_requests(store: Store, queue: DataFrame) -> DataFrame:
    """Deduplicate the queue by `request_id` and exclude requests processed by an earlier run."""
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in LINKED_REQUESTS.without(*queue.columns).fields
    }
    requests = queue.dropDuplicates(["request_id"]).withColumns(missing_columns)
    if not store.exists(APPLIED_REQUESTS):
        return requests
    return requests.join(outcomes(store), "request_id", "left_anti")


def commit_outcomes(
    store: Store, evaluated: DataFrame, actions: Collection[str]
) -> None:
    """Commit the outcomes of the requests evaluated for `actions`, along with the effects of the applied ones."""
    evaluated = evaluated.withColumns(
        {
            "de_status": F.coalesce("permit_status", "order_status"),
            "versao_atual": F.coalesce("permit_version", "order_version"),
        }
    )
    evaluated, metrics = checkpoint_with_metrics(
        evaluated, applied=F.count_if(is_applied())
    )
    applied = _with_allocated_ids(evaluated.filter(is_applied()), actions, store)
    changes = _build_change_feeds(store, applied, actions, at_most=metrics["applied"])
    events = effects.build_request_events(applied)

    if codes.TRANSITION_ORDER in actions:
        cancelled_order_ids = effects.get_cancellation_requests(applied).select(
            "ordem_id"
        )
        permits = prefilter_by_ids(
            store.read(WORK_PERMITS), cancelled_order_ids, at_most=metrics["applied"]
        )
        cancelled_permits, changes[WORK_PERMITS] = _cascade_cancellations(
            permits, changes.get(WORK_PERMITS), applied
        )
        events = events.unionByName(
            effects.build_cancellation_events(cancelled_permits)
        )

    resolved_ids = {"ordem_id": F.col("order_id"), "permissao_id": F.col("permit_id")}
    with store.transaction() as transaction:
        for table, feed in changes.items():
            transaction.change(table, feed)
        transaction.append(APPLIED_REQUESTS, applied.withColumns(resolved_ids))
        transaction.append(REJECTED_REQUESTS, evaluated.filter(~is_applied()))
        # Edits produce no audit events, so an edit-only batch can skip reading the log's high-water mark.
        if set(actions) != {codes.EDIT_ORDER}:
            append_events(transaction, events, effects.EVENT_ORDER)


def _with_allocated_ids(
    applied: DataFrame, actions: Collection[str], store: Store
) -> DataFrame:
    """Allocate a row id to each create request, in submission order.

    Requests that reference a new row by its placeholder id (`stand_in`) are remapped to the allocated id.
    """
    creates_by_action = {
        spec.created_by: with_new_ids(
            applied.filter(is_action(spec.created_by)),
            store,
            table,
            ["request_id"],
            spec.id_column,
        )
        for table, spec in WRITE_SPECS.items()
        if spec.created_by in actions
    }
    other_requests = applied.filter(
        is_action(*(action for action in actions if action not in creates_by_action))
    )
    applied = union_all([other_requests, *creates_by_action.values()])
    if "stand_in" not in applied.columns:
        return applied
    for table, spec in WRITE_SPECS.items():
        id_column = spec.id_column
        id_mapping = (
            creates_by_action[spec.created_by]
            .select("stand_in", id_column, "recebido_em")
            .toDF(id_column, "drawn", "drawn_at")
        )
        allocated_id = F.when(~is_action(spec.created_by), F.col("drawn"))
        overrides = {id_column: allocated_id}
        if table is WORK_PERMITS:
            overrides["permit_number"] = number_for(table, allocated_id, "drawn_at")
        replacements = {
            name: F.coalesce(value, name) for name, value in overrides.items()
        }
        applied = (
            join_dimension(applied, id_mapping, id_column)
            .withColumns(replacements)
            .drop("drawn", "drawn_at")
        )
    return checkpoint(applied)


def _build_change_feeds(
    store: Store, applied: DataFrame, actions: Collection[str], at_most: int
) -> dict[Table, DataFrame]:
    """Build a change feed of inserts and updates for each table that `actions` can write to."""
    changes = {}
    for table, spec in WRITE_SPECS.items():
        inserts = (
            with_change_type(spec.new_rows(applied), INSERT)
            if spec.created_by in actions
            else None
        )
        if any(action in actions for action in spec.changed_by):
            targets = prefilter_by_ids(
                store.read(table),
                applied.select(F.col(spec.id_column).alias("id")),
                at_most,
            )
            targets = with_change_type(targets, POSTIMAGE)
            if inserts is None:
                changes[table] = spec.changed_rows(targets, applied)
            else:
                updated = checkpoint(
                    spec.changed_rows(union_all([targets, inserts]), applied)
                )
                changes[table] = union_all(
                    [updated, inserts.join(updated, "id", "left_anti")]
                )
        elif inserts is not None:
            changes[table] = inserts
    return changes


def _cascade_cancellations(
    permits: DataFrame, changes: DataFrame | None, applied: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the permits cancelled along with their orders, and the permit `changes` with those cancellations merged in.

    No request can update a pending permit after its order is cancelled, so the cascade is always applied last.
    """
    if changes is not None:
        permits = apply_changes(permits, changes, WORK_PERMITS.key)
    cancelled_permits = checkpoint(effects.cancel_pending_permits(permits, applied))
    feed = with_change_type(cancelled_permits, POSTIMAGE)
    return cancelled_permits, (
        feed if changes is None else apply_changes(changes, feed, WORK_PERMITS.key)
    )
