"""Track work order and permit statuses from the audit event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import ORDER_ENTITY, URGENT_PRIORITIES
from keelwatch.functions.conditions import is_not_true, is_in
from keelwatch.functions.status import is_valid_transition, is_open
from keelwatch.operators.changes import (
    CHANGE_TYPE,
    INSERT,
    POSTIMAGE,
    compute_upsert_changes,
)
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_dimension, prefilter_by_ids
from keelwatch.plans.audit import (
    ENTITY_KEY,
    EVENT_ORDER,
    is_status_discontinuity,
    status_events,
    with_previous_status,
)
from keelwatch.schemas import (
    BOOLEAN,
    LONG,
    STATUS_HISTORY,
    STRING,
    TIMESTAMP,
    WORK_ORDERS,
    Table,
    required,
)
from keelwatch.sources.store import Store, Transaction
from keelwatch.sources.tables import Source, read_table
from keelwatch.streaming.runner import REPLAY_INTAKE, Intake, StreamJob

EVENTS = STATUS_HISTORY.without("usuario_id", "comentario")
SEEN_EVENTS = EVENTS.named("audit_events_seen")
STATUS = required("status", STRING, "Where the latest event leads")

AUDIT_RESULTS = Table(
    "audit_verdicts",
    ENTITY_KEY,
    [
        *map(STATUS_HISTORY.field, ENTITY_KEY),
        STATUS,
        required("eventos", LONG, "Status events"),
        required("ilegais", LONG, "Events whose move the workflow forbids"),
        required("quebras", LONG, "Events that don't start where the one before ended"),
        required("criado_em", TIMESTAMP, "When the latest event happened"),
        required("id", LONG, "The latest event"),
    ],
)
OPEN_ORDERS = Table(
    "live_open_orders",
    ["id"],
    [
        *map(WORK_ORDERS.field, ["id", "unidade"]),
        STATUS,
        required("critica", BOOLEAN, "Whether it is P1 or P2"),
    ],
)
LIVE_BACKLOG = Table(
    "live_backlog",
    ["unidade", "status"],
    [
        WORK_ORDERS.field("unidade"),
        STATUS,
        required("ordens", LONG, "Open orders"),
        required("criticas", LONG, "Those with priority P1 or P2"),
    ],
)


def stream_audit_validate(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE
) -> DataFrame:
    """Maintain the status and workflow violation counts of each order and permit from the audit stream.

    Applies the same rules as `check_transitions`. In-order events increment their entity's counters. A late event can
    fall between any two earlier ones and fix or introduce a status discontinuity, so events are also persisted, and
    history is reprocessed only for entities with late events. Returns the stored audit results.
    """
    store = Store(spark, target)
    store.create(AUDIT_RESULTS, SEEN_EVENTS)
    job = StreamJob(
        AUDIT_RESULTS.name,
        EVENTS,
        arrival="id",
        plan=status_events,
        step=_upsert_audit_results,
    )
    job.run(store, source, intake)
    return store.read(AUDIT_RESULTS).drop(*EVENT_ORDER)


def _upsert_audit_results(transaction: Transaction, events: DataFrame) -> None:
    store = transaction.store
    sort_key = F.struct(*EVENT_ORDER)
    transaction.append(SEEN_EVENTS, events)
    earliest = events.groupBy(*ENTITY_KEY).agg(F.min(sort_key).alias("earliest"))
    earliest, metrics = checkpoint_with_metrics(earliest, entities=F.count("*"))
    stored_results = prefilter_by_ids(
        store.read(AUDIT_RESULTS), earliest.select("entidade_id"), metrics["entities"]
    )
    is_late = F.col("earliest") <= sort_key
    stored_results, metrics = checkpoint_with_metrics(
        stored_results.join(earliest, ENTITY_KEY), late=F.count_if(is_late)
    )

    # A stored result summarizes its entity's history as a single event that transitions to the current status.
    history = [
        stored_results.filter(~is_late)
        .withColumnRenamed("status", "para_status")
        .drop("earliest")
    ]
    if metrics["late"]:
        late_keys = stored_results.filter(is_late).select(*ENTITY_KEY)
        seen_events = prefilter_by_ids(
            store.read(SEEN_EVENTS), late_keys.select("entidade_id"), metrics["late"]
        )
        history.append(join_dimension(seen_events, late_keys, ENTITY_KEY, "left_semi"))
    count_conditions = {
        "eventos": F.lit(True),
        "ilegais": is_not_true(is_valid_transition()),
        "quebras": is_status_discontinuity(),
    }
    results = (
        with_previous_status(union_all([*history, events]))
        .groupBy(*ENTITY_KEY)
        .agg(
            F.max(F.struct(*EVENT_ORDER, F.col("para_status").alias("status"))).alias(
                "latest"
            ),
            *(
                F.sum(F.coalesce(name, condition.cast("long"))).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    transaction.upsert(
        AUDIT_RESULTS, results.select(*ENTITY_KEY, "latest.*", *count_conditions)
    )


def stream_live_backlog(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE
) -> DataFrame:
    """Maintain and return live counts of open orders by unit and status from the audit stream.

    Streaming state holds each order's latest event, so older events that arrive late have no effect. Each micro-batch
    adjusts the counts for orders entering or leaving a group, and empty groups are dropped.
    """
    store = Store(spark, target)
    store.create(OPEN_ORDERS, LIVE_BACKLOG)

    def update_backlog(transaction: Transaction, statuses: DataFrame) -> None:
        statuses, metrics = checkpoint_with_metrics(statuses, rows=F.count("*"))
        is_urgent = is_in("prioridade", URGENT_PRIORITIES).alias("critica")
        orders = prefilter_by_ids(
            read_table(spark, source, WORK_ORDERS),
            statuses.select("id"),
            metrics["rows"],
        )
        existing = prefilter_by_ids(
            store.read(OPEN_ORDERS), statuses.select("id"), metrics["rows"]
        )
        updates = orders.select("id", "unidade", is_urgent).join(
            statuses, "id", "right"
        )
        changes = checkpoint(
            compute_upsert_changes(
                existing,
                updates,
                OPEN_ORDERS.key,
                keep=is_open() & F.isnotnull("unidade"),
            )
        )
        transaction.change(OPEN_ORDERS, changes)

        sign = F.when(is_in(CHANGE_TYPE, (INSERT, POSTIMAGE)), 1).otherwise(-1)
        deltas = changes.select(
            *LIVE_BACKLOG.key, sign, sign * F.col("critica").cast("int")
        )
        groups = store.read(LIVE_BACKLOG).union(deltas).groupBy(*LIVE_BACKLOG.key)
        totals = groups.agg(
            F.sum("ordens").alias("ordens"), F.sum("criticas").alias("criticas")
        )
        transaction.replace(LIVE_BACKLOG, totals.filter("ordens > 0"))

    job = StreamJob(
        LIVE_BACKLOG.name,
        EVENTS.without("de_status"),
        arrival="id",
        plan=_get_latest_statuses,
        step=update_backlog,
    )
    job.run(store, source, intake)
    return store.read(LIVE_BACKLOG)


def _get_latest_statuses(events: DataFrame) -> DataFrame:
    by_order = events.filter(F.col("entidade") == ORDER_ENTITY).groupBy(
        F.col("entidade_id").alias("id")
    )
    return by_order.agg(F.max_by("para_status", F.struct(*EVENT_ORDER)).alias("status"))
