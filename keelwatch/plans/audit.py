"""Audit log analysis: wait times, bottlenecks and workflow validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import ORDER_ENTITY, PERMIT_DECISIONS, PERMIT_ENTITY
from keelwatch.functions.clock import HOUR, SECOND, hours_between
from keelwatch.functions.conditions import is_not_true, first_match, is_in
from keelwatch.functions.numbers import rounded_ratio
from keelwatch.functions.status import is_valid_transition, is_status_event
from keelwatch.operators.ordering import OrderedGroups, first_per_group
from keelwatch.operators.quantiles import with_cumulative_counts, median
from keelwatch.operators.reshape import explode_variants
from keelwatch.plans.permits import with_order_details
from keelwatch.schemas import STATUS_HISTORY, WORK_ORDERS, WORK_PERMITS
from keelwatch.sources.tables import Source, read_table, read_tables

ENTITY_KEY = ["entidade", "entidade_id"]
EVENT_ORDER = ["criado_em", "id"]


def status_events(history: DataFrame) -> DataFrame:
    """Return the audit log's status events, excluding padlock entries and columns that the checks don't use."""
    return history.filter(is_status_event()).drop("usuario_id", "comentario")


def with_previous_status(events: DataFrame) -> DataFrame:
    """Add `status_anterior`, the target status of the entity's previous event."""
    entity_groups = OrderedGroups.of(events, ENTITY_KEY, EVENT_ORDER)
    return entity_groups.scan(
        events, previous={"status_anterior": F.col("para_status")}
    )


def is_status_discontinuity() -> Column:
    """Return whether an event's source status differs from the previous event's target status."""
    return ~F.col("de_status").eqNullSafe(F.col("status_anterior"))


def permit_decision_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean hours from permit request to decision, per unit and permit type.

    Wait time is measured in whole seconds, from a permit's first request to its first approval or rejection in the
    audit log. Decided permits with no logged request are counted but excluded from the mean.
    """
    history, permits, orders = read_tables(
        spark, source, STATUS_HISTORY, WORK_PERMITS, WORK_ORDERS
    )
    is_request = F.col("para_status") == "SOLICITADA"
    is_decision = is_in("para_status", PERMIT_DECISIONS)
    event_ts = F.unix_seconds("criado_em")
    milestones = (
        history.filter(
            (F.col("entidade") == PERMIT_ENTITY) & (is_request | is_decision)
        )
        .groupBy(F.col("entidade_id").alias("id"))
        .agg(
            F.min(F.when(is_request, event_ts)).alias("asked"),
            F.min(F.when(is_decision, event_ts)).alias("decided"),
        )
    )
    decided_permits = with_order_details(
        permits.join(milestones.filter(F.col("decided").isNotNull()), "id"), orders
    )
    wait_seconds = F.col("decided") - F.col("asked")
    return decided_permits.groupBy("unidade", "tipo").agg(
        F.count("*").alias("pts_decididas"),
        rounded_ratio(
            F.sum(wait_seconds), F.count(wait_seconds) * (HOUR // SECOND), 2
        ).alias("horas_ate_decisao"),
    )


def time_in_status(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the hours that orders and permits spend in each status, to identify workflow bottlenecks.

    An interval runs from the event that enters a status to the next event that changes it, so duplicate events
    don't start a new one. Per entity type and status, the result has the counts of completed and ongoing intervals
    and the mean, exact median and maximum duration of the completed ones.
    """
    events = status_events(read_table(spark, source, STATUS_HISTORY))
    entity_groups = OrderedGroups.of(events, ENTITY_KEY, EVENT_ORDER)
    lagged = entity_groups.scan(events, previous={"left": F.col("para_status")})
    transitions = entity_groups.scan(
        lagged.filter(~F.col("left").eqNullSafe(F.col("para_status"))),
        previous={"since": F.col("criado_em")},
    )
    # Each transition emits the interval it ends, with its duration, and the one it starts, with a null duration.
    ended = {"status": F.col("left"), "hours": hours_between("since", "criado_em")}
    started = {"status": F.col("para_status"), "hours": F.lit(None).cast("double")}
    intervals = transitions.select(
        "entidade", explode_variants([ended, started])
    ).filter(F.col("status").isNotNull())

    group_keys = ["entidade", "status"]
    hours, count = F.col("hours"), F.col("count")
    ended_count = F.sum(F.when(hours.isNotNull(), count).otherwise(0))
    histogram = with_cumulative_counts(
        intervals.groupBy(*group_keys, "hours").count(), group_keys, "hours", "count"
    )
    return histogram.groupBy(*group_keys).agg(
        ended_count.alias("encerradas"),
        (F.sum(F.when(hours.isNull(), count)) - ended_count).alias("em_curso"),
        F.try_divide(F.sum(hours * count), ended_count).alias("media_horas"),
        median().alias("mediana_horas"),
        F.max(hours).alias("maximo_horas"),
    )


def check_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the audit log against the workflows, returning one row per event and `problema`.

    - `illegal_move`: the workflow doesn't allow the transition.
    - `missing_start`: an entity's first event has a non-null source status.
    - `broken_chain`: a later event's source status differs from the previous event's target status.
    """
    events = with_previous_status(
        status_events(read_table(spark, source, STATUS_HISTORY))
    )
    gap_type = F.when(F.col("status_anterior").isNull(), "missing_start").otherwise(
        "broken_chain"
    )
    problems = F.array(
        F.when(is_not_true(is_valid_transition()), "illegal_move"),
        F.when(is_status_discontinuity(), gap_type),
    )
    violations = events.select(
        "id",
        F.explode(problems).alias("problema"),
        *ENTITY_KEY,
        "status_anterior",
        "de_status",
        "para_status"
    )
    return violations.filter(F.col("problema").isNotNull())


def check_status_against_history(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders and permits whose stored status differs from their latest status in the audit log.

    `problema` is `no_history` if the log has no status for the entity, `no_row` if the entity appears only in the
    log, and `mismatch` otherwise.
    """
    orders, permits, history = read_tables(
        spark, source, WORK_ORDERS, WORK_PERMITS, STATUS_HISTORY
    )
    stored = orders.select(F.lit(ORDER_ENTITY), "id", "status").union(
        permits.select(F.lit(PERMIT_ENTITY), "id", "status")
    )
    events = status_events(history).filter(
        is_in("entidade", (ORDER_ENTITY, PERMIT_ENTITY))
    )
    latest_events = first_per_group(
        events, ENTITY_KEY, [F.desc(column) for column in EVENT_ORDER]
    )
    logged = latest_events.select(*ENTITY_KEY, F.col("para_status").alias("status_log"))

    table_status = F.col("status_tabela")
    log_status = F.col("status_log")
    problem = first_match(
        {
            "no_history": log_status.isNull(),
            "no_row": table_status.isNull(),
            "mismatch": table_status != log_status,
        }
    )
    joined = stored.toDF(*ENTITY_KEY, "status_tabela").join(logged, ENTITY_KEY, "full")
    return joined.filter(problem.isNotNull()).select(
        *ENTITY_KEY, problem.alias("problema"), table_status, log_status
    )
