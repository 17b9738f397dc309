"""Batch jobs that each apply one request type, validating all requests against the pre-batch table state.

Each job atomically commits the changed rows, their audit events and the rejected requests to the store at `target`,
and returns one row per request. `resultado` is either `applied` or a rejection reason defined in `rules`.
Requests processed by an earlier run keep their outcome and are not reapplied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.status import is_action, is_locked
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint
from keelwatch.operators.skew import join_dimension
from keelwatch.schemas import (
    APP_REQUESTS,
    LOCKOUTS,
    STATUS_HISTORY,
    WORK_ORDERS,
    WORK_PERMITS,
    Table,
)
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table
from keelwatch.workflow import ledger
from keelwatch.workflow.facts import with_facts
from keelwatch.workflow.rules import is_applied, verdict

# Maps each action to the column that must be unique within a batch and the rejection reason for later duplicates.
CONFLICT_RULES = {
    **dict.fromkeys(
        [*codes.ORDER_UPDATE_ACTIONS, *codes.PERMIT_STATUS_BY_ACTION],
        ("order_id", "conflict"),
    ),
    codes.REQUEST_PERMIT: ("order_id", "in_progress"),
    codes.APPLY_LOCKOUT: ("cadeado_numero", "in_use"),
    codes.REMOVE_LOCKOUT: ("bloqueio_id", "already_removed"),
}


def apply_batch(
    store: Store, source: Source, queue: DataFrame, actions: Sequence[str]
) -> None:
    """Validate the queued requests for `actions`, which must share a conflict rule, and commit the results."""
    requests = with_facts(
        ledger.get_pending_requests(store, queue.filter(is_action(*actions))),
        actions,
        store,
        source,
    )
    evaluated = requests.withColumn("resultado", verdict(actions))
    if conflict_rule := CONFLICT_RULES.get(actions[0]):
        evaluated = _reject_conflicting_requests(checkpoint(evaluated), *conflict_rule)
    ledger.commit_outcomes(store, evaluated, actions)


def _reject_conflicting_requests(
    evaluated: DataFrame, conflict_key: str, reason: str
) -> DataFrame:
    """Reject all but the first valid request per conflict key, using an aggregation that scales to hot keys."""
    first_valid = (
        evaluated.filter(is_applied())
        .groupBy(conflict_key)
        .agg(F.min("request_id").alias("winner"))
    )
    is_conflicting = is_applied() & (F.col("request_id") != F.col("winner"))
    # A rejected order update should be retried with the version produced by the accepted request.
    order_changed = is_action(*codes.ORDER_UPDATE_ACTIONS) & F.isnotnull("winner")
    return join_dimension(evaluated, first_valid, conflict_key).withColumns(
        {
            "resultado": F.when(is_conflicting, reason).otherwise(F.col("resultado")),
            "order_version": F.col("order_version") + order_changed.cast("int"),
        }
    )


class BatchOutcomes:
    """Stored request outcomes for the given actions, read after their batch is committed."""

    def __init__(self, store: Store, actions: Sequence[str]):
        self.store = store
        self.applied = store.read(ledger.APPLIED_REQUESTS).filter(is_action(*actions))
        self.refused = store.read(ledger.REJECTED_REQUESTS).filter(is_action(*actions))

    def stored(self, table: Table, *columns: str) -> DataFrame:
        """Select the table's id, aliased to the outcomes' foreign key, followed by the given SQL expressions."""
        return self.store.read(table).selectExpr(
            f"id AS {ledger.WRITE_SPECS[table].named_by}", *columns
        )

    def with_applied_rows(
        self, *stored_dfs: DataFrame, showing: Sequence[str] = ()
    ) -> DataFrame:
        """Return all outcomes with the `showing` columns and those joined from `stored_dfs`, null if rejected."""
        outcome_columns = ["request_id", "resultado"]
        applied = self.applied
        columns = [*outcome_columns, *showing]
        for df in stored_dfs:
            join_key, *value_columns = df.columns
            applied = applied.join(df, join_key)
            columns = [*columns, *value_columns]
        return union_all(
            [applied.select(*columns), self.refused.select(*outcome_columns)]
        )

    def with_current_order(self, *columns: str) -> DataFrame:
        """Join all requests, including rejected ones, to the current state of the order they reference."""
        requests = union_all([self.applied, self.refused]).select(
            "ordem_id", "request_id", "resultado", "de_status"
        )
        orders = self.stored(WORK_ORDERS, *columns, "version", "atualizado_em")
        return join_dimension(requests, orders, "ordem_id").drop("ordem_id")


def _run(
    spark: SparkSession, source: Source, target: str | None, *actions: str
) -> BatchOutcomes:
    store = ledger.open_ledger(spark, source, target)
    apply_batch(store, source, read_table(spark, source, APP_REQUESTS), actions)
    return BatchOutcomes(store, actions)


def create_orders(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply the queued order creation requests, validating the fields, machine and requester.

    Each accepted request creates a manual order in its machine's unit, with a new id and business number, and is
    returned with that order. Requests with identical content are not deduplicated.
    """
    outcomes = _run(spark, source, target, codes.CREATE_ORDER)
    orders = outcomes.stored(
        WORK_ORDERS, "numero", "unidade", "status", "origem", "version", "data_abertura"
    )
    return outcomes.with_applied_rows(orders, showing=["ordem_id"])


def edit_orders_versioned(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply the queued order edits under optimistic locking.

    An edit must specify the current version of an open order, and overwrites the fields it provides. If several
    valid edits target the same order, the first wins. Every request is returned with its order's current state,
    so that a rejected edit can be retried.
    """
    return (
        _run(spark, source, target, codes.EDIT_ORDER)
        .with_current_order(*codes.EDITABLE_FIELDS)
        .drop("de_status")
    )


def apply_order_transitions(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply the queued manual status transitions, enforcing workflow rules and optimistic locking.

    A manual transition can only mark an order as planned or awaiting a permit, or cancel it before work starts.
    Each order transitions at most once per batch. Every request is returned with its order's pre-batch status and
    current state.
    """
    return _run(spark, source, target, codes.TRANSITION_ORDER).with_current_order(
        "status"
    )


def cascade_cancel_permits(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply the queued order cancellations ahead of other transitions, and cascade them to the orders' permits.

    A cancelled order cannot have requested or approved permits. Returns one row per permit cancelled in this
    run, with its audit event.
    """
    store = ledger.open_ledger(spark, source, target)
    permits_version = store.version(WORK_PERMITS)
    log_version = store.version(STATUS_HISTORY)
    cancellations = read_table(spark, source, APP_REQUESTS).filter(
        F.col("para_status") == "CANCELADA"
    )
    apply_batch(store, source, cancellations, [codes.TRANSITION_ORDER])

    permits = store.changes(WORK_PERMITS, after=permits_version).withColumnRenamed(
        "id", "permissao_id"
    )
    events = store.changes(STATUS_HISTORY, after=log_version).filter(
        F.col("entidade") == codes.PERMIT_ENTITY
    )
    return permits.join(events, F.col("permissao_id") == F.col("entidade_id")).select(
        "permissao_id",
        "ordem_id",
        "de_status",
        "status",
        "version",
        "usuario_id",
        "comentario",
        "atualizado_em",
    )


def request_permits(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply the queued permit requests: the order must be ready and have no permit in progress.

    Each accepted request creates a permit pending approval and moves a planned order to awaiting-permit status.
    It is returned with the new permit and the order's current version.
    """
    outcomes = _run(spark, source, target, codes.REQUEST_PERMIT)
    return outcomes.with_applied_rows(
        outcomes.stored(
            WORK_PERMITS,
            "validade_horas",
            "requer_loto",
            "from_json(riscos, 'array<string>') AS riscos",
        ),
        outcomes.stored(WORK_ORDERS, "version AS ordem_version"),
        showing=["permissao_id"],
    )


def decide_permits(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Approve or reject permits, enforcing roles, separation of duties and one active permit per order.

    Only supervisors and safety officers may decide, never on their own permits, and a rejection requires a comment.
    Approval starts the permit's validity period. Applied requests include the updated permit.
    """
    outcomes = _run(spark, source, target, codes.APPROVE_PERMIT, codes.REJECT_PERMIT)
    permit_columns = [
        "status",
        "aprovador_id",
        "decidida_em",
        "validade_inicio",
        "validade_fim",
        "version",
    ]
    return outcomes.with_applied_rows(outcomes.stored(WORK_PERMITS, *permit_columns))


def start_permits(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Start approved permits that are still valid and, where required, have an active lockout.

    An order awaiting the permit transitions to in-progress status. Applied requests include the permit's new
    version and the order's current state.
    """
    outcomes = _run(spark, source, target, codes.START_PERMIT)
    return outcomes.with_applied_rows(
        outcomes.stored(WORK_PERMITS, "version"),
        outcomes.stored(
            WORK_ORDERS,
            "status AS ordem_status",
            "version AS ordem_version",
            "data_inicio",
        ),
    )


def close_permits(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Close started permits that have no active lockouts, and complete their orders.

    The order's downtime is the reported value, falling back to the time since work started. Applied requests
    include the permit's new version and the order's current state.
    """
    outcomes = _run(spark, source, target, codes.CLOSE_PERMIT)
    return outcomes.with_applied_rows(
        outcomes.stored(WORK_PERMITS, "version"),
        outcomes.stored(
            WORK_ORDERS,
            "status AS ordem_status",
            "data_conclusao",
            "horas_indisponivel",
        ),
    )


def apply_lockouts(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Apply lockouts to isolation points, allowing at most one active lockout per padlock.

    The permit must be approved or started, and may have multiple lockouts. Applied requests include the new lockout.
    """
    outcomes = _run(spark, source, target, codes.APPLY_LOCKOUT)
    lockouts = outcomes.stored(
        LOCKOUTS, "cadeado_numero", "aplicado_por", "aplicado_em"
    )
    return outcomes.with_applied_rows(lockouts, showing=["bloqueio_id", "permissao_id"])


def remove_lockouts(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Remove lockouts, each at most once, regardless of permit status.

    Applied requests include the lockout and `restantes`, the number of lockouts still active on the same permit.
    """
    outcomes = _run(spark, source, target, codes.REMOVE_LOCKOUT)
    lockouts = outcomes.stored(
        LOCKOUTS, "cadeado_numero", "removido_por", "removido_em"
    )
    removals = outcomes.with_applied_rows(
        lockouts, showing=["permissao_id", "bloqueio_id"]
    )
    active_counts = (
        outcomes.store.read(LOCKOUTS)
        .filter(is_locked())
        .groupBy("permissao_id")
        .count()
    )
    joined = join_dimension(removals, active_counts, "permissao_id")
    return joined.withColumn(
        "restantes", F.when(is_applied(), F.zeroifnull("count"))
    ).drop("permissao_id", "count")
