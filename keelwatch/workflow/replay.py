"""Replay a request queue in parallel, with the same results as sequential execution.

First, `references` resolves each request's target rows, including rows created by earlier requests in the queue.
Next, `sequence` determines which requests are applied. Window functions then reconstruct the state just before each
request: the latest status and version of its order and permit, and the active padlocks. Finally, the rules are
evaluated against that state.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.conditions import is_not_true, is_in, lookup
from keelwatch.functions.status import is_action
from keelwatch.operators.ordering import OrderedGroups
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.schemas import APP_REQUESTS, WORK_ORDERS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table
from keelwatch.workflow import ledger, references, sequence
from keelwatch.workflow.effects import approval_expiry
from keelwatch.workflow.facts import with_facts
from keelwatch.workflow.rules import PERMANENT_REJECTION_REASONS, is_applied, verdict


@dataclass(frozen=True, eq=False)
class SharedFacts:
    """Facts whose updates propagate to later requests in the same group.

    `sets` maps each fact to the value a request writes, and `adds` to the delta it adds. Null means no change.
    """

    groups: OrderedGroups
    sets: Mapping[str, Column] = field(default_factory=dict)
    adds: Mapping[str, Column] = field(default_factory=dict)

    def meet(self, requests: DataFrame) -> DataFrame:
        """Update each request's stored facts with the changes made by earlier requests in its group."""
        scanned = self.groups.scan(
            requests,
            running={f"added_{fact}": delta for fact, delta in self.adds.items()},
            previous={f"set_{fact}": value for fact, value in self.sets.items()},
        )
        prior_state = {fact: F.coalesce(f"set_{fact}", fact) for fact in self.sets}
        for fact, current_delta in self.adds.items():
            prior_state[fact] = (
                F.col(fact)
                + F.zeroifnull(f"added_{fact}")
                - F.zeroifnull(current_delta)
            )
        return scanned.withColumns(prior_state).selectExpr(*requests.columns)


def replay_order_requests(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Replay queued edits and status transitions in sequence, and return the final state of each targeted order.

    Unlike in batch processing, each request sees the version left by the previous one, so several consecutive changes
    to one order can be applied. `aplicadas` and `recusadas` count the order's applied and rejected requests.
    """
    store = ledger.open_ledger(spark, source, target)
    replay_order_changes(store, source, read_table(spark, source, APP_REQUESTS))
    outcomes = ledger.outcomes(store).filter(is_action(*codes.ORDER_UPDATE_ACTIONS))
    outcome_counts = outcomes.groupBy(F.col("ordem_id").alias("id")).agg(
        F.count_if(is_applied()).alias("aplicadas"),
        F.count_if(~is_applied()).alias("recusadas"),
    )
    output_columns = [
        "id",
        "status",
        "titulo",
        "prioridade",
        "responsavel_id",
        "data_prevista",
        "version",
        "atualizado_em",
    ]
    return store.read(WORK_ORDERS).select(*output_columns).join(outcome_counts, "id")


def replay_all_requests(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Replay the whole queue in sequence across orders, permits and lockouts, and return each request's outcome.

    The resulting tables and audit log match those the application would produce. Applied requests report the order,
    permit and lockout they created or affected; rejected requests keep their submitted ids.
    """
    store = ledger.open_ledger(spark, source, target)
    replay_queue(store, source, read_table(spark, source, APP_REQUESTS))
    return ledger.outcomes(store).select(*ledger.APPLIED_REQUESTS.columns)


def replay_order_changes(store: Store, source: Source, queue: DataFrame) -> None:
    """Replay the queue's edits and manual status transitions in submission order, and commit the results."""
    actions = codes.ORDER_UPDATE_ACTIONS
    outcome = verdict(actions)
    pending = ledger.get_pending_requests(store, queue.filter(is_action(*actions)))
    independent, dependent, request_count = _split_by_sequence_dependency(
        with_facts(pending, actions, store, source), outcome
    )
    order_facts = _order_facts(dependent, request_count)
    with_state = order_facts.meet(
        dependent.join(
            sequence.find_applied_requests(dependent, order_facts.groups),
            "request_id",
            "left",
        )
    )
    evaluated = with_state.withColumn("resultado", outcome)
    ledger.commit_outcomes(
        store, union_all([independent, evaluated.select(*independent.columns)]), actions
    )


def replay_queue(
    store: Store,
    source: Source,
    queue: DataFrame,
    *,
    ids_name_created_rows: bool = True,
) -> None:
    """Replay all queued requests in submission order, and commit the results.

    A new row can be targeted by a reference to its create request. If `ids_name_created_rows` is true, it can also be
    targeted by id, even within the same queue; the queue is then re-evaluated with the allocated ids until they
    converge. In both modes, the result does not depend on how requests are split across consecutive queues.
    """
    pending = checkpoint(
        references.save_original_references(ledger.get_pending_requests(store, queue))
    )
    while pending is not None:
        resolved = references.resolve_references(
            pending, store, ids_name_created_rows=ids_name_created_rows
        )
        evaluated, metrics = checkpoint_with_metrics(
            _evaluate_requests(resolved, store, source),
            applied=F.count_if(is_applied()),
        )
        if not ids_name_created_rows:
            break
        pending = references.link_allocated_ids(
            pending, evaluated, store, created=metrics["applied"]
        )
    ledger.commit_outcomes(
        store, references.restore_original_references(evaluated), codes.ALL_ACTIONS
    )


def _evaluate_requests(pending: DataFrame, store: Store, source: Source) -> DataFrame:
    outcome = verdict(codes.ALL_ACTIONS)
    is_lockout_action = is_action(*codes.LOCKOUT_ACTIONS)
    independent, dependent, request_count = _split_by_sequence_dependency(
        with_facts(pending, codes.ALL_ACTIONS, store, source), outcome
    )
    padlock_facts, lockout_facts = _padlock_facts(
        dependent.filter(is_lockout_action), request_count
    )
    order_facts = _order_facts(dependent, request_count)
    permit_facts = _permit_facts(dependent, request_count)

    applied = sequence.find_applied_requests(
        dependent, order_facts.groups, padlock_facts.groups
    )
    flagged = checkpoint(
        dependent.selectExpr("*", "order_status AS stored_status").join(
            applied, "request_id", "left"
        )
    )
    with_state = lockout_facts.meet(
        padlock_facts.meet(flagged.filter(is_lockout_action))
    ).union(flagged.filter(~is_lockout_action))
    evaluated = (
        permit_facts.meet(order_facts.meet(with_state))
        .withColumns(_permit_facts_after_cancellation())
        .withColumn("resultado", outcome)
    )
    return union_all([independent, evaluated.select(*independent.columns)])


def _split_by_sequence_dependency(
    requests: DataFrame, outcome: Column
) -> tuple[DataFrame, DataFrame, int]:
    """Evaluate requests against the stored tables, and split them by whether earlier requests can affect the outcome.

    Returns the sequence-independent requests, the sequence-dependent requests and the total request count.
    """
    requests, metrics = checkpoint_with_metrics(
        requests.withColumn("resultado", outcome), rows=F.count("*")
    )
    is_pending_creation = F.when(
        is_action(codes.REMOVE_LOCKOUT), F.col("lockout_permit") == F.col("permit_id")
    ).otherwise(F.isnotnull("permit_version") & F.isnotnull("order_status"))
    is_missing = (F.col("resultado") == "not_found") & is_not_true(is_pending_creation)
    is_independent = (
        is_action(codes.CREATE_ORDER)
        | is_in("resultado", PERMANENT_REJECTION_REASONS)
        | is_missing
    )
    return (
        requests.filter(is_independent),
        requests.filter(~is_independent),
        metrics["rows"],
    )


def _order_facts(requests: DataFrame, max_rows: int) -> SharedFacts:
    resulting_state = {
        f"order_{fact}": F.col("leaves")[fact] for fact in sequence.ORDER_FACTS
    }
    return SharedFacts(
        _group_in_request_order(requests, ["order_id"], max_rows), sets=resulting_state
    )


def _permit_facts(requests: DataFrame, max_rows: int) -> SharedFacts:
    """Build the shared permit facts, grouping permits within their order to avoid an extra shuffle."""
    return SharedFacts(
        _group_in_request_order(requests, ["order_id", "permit_id"], max_rows),
        sets={
            "permit_status": _if_applied(sequence.PERMIT_STATUSES),
            "permit_valid_until": F.when(F.col("applies"), approval_expiry()),
        },
        adds={
            "permit_version": _if_applied(dict.fromkeys(sequence.PERMIT_STATUSES, 1)),
            "permit_padlocks": _if_applied(sequence.PADLOCK_DELTAS),
        },
    )


def _padlock_facts(
    requests: DataFrame, max_rows: int
) -> tuple[SharedFacts, SharedFacts]:
    """Build the shared facts per padlock, and per lockout within each padlock."""
    by_padlock = _group_in_request_order(requests, ["padlock"], max_rows)
    by_lockout = _group_in_request_order(requests, ["padlock", "bloqueio_id"], max_rows)
    is_removed = _if_applied({codes.APPLY_LOCKOUT: False, codes.REMOVE_LOCKOUT: True})
    return (
        SharedFacts(
            by_padlock, adds={"padlock_uses": _if_applied(sequence.PADLOCK_DELTAS)}
        ),
        SharedFacts(by_lockout, sets={"lockout_removed": is_removed}),
    )


def _permit_facts_after_cancellation() -> dict[str, Column]:
    """Return the permit status and version after cascading an earlier request's order cancellation to pending permits.

    A permit still at version 0 has not been created, so its version becomes null.
    """
    order_cancelled = (F.col("order_status") == "CANCELADA") & (
        F.col("stored_status") != "CANCELADA"
    )
    is_cancelled = order_cancelled & is_in("permit_status", codes.PERMIT_CANCELLABLE)
    return {
        "permit_status": F.when(is_cancelled, "CANCELADA").otherwise(
            F.col("permit_status")
        ),
        "permit_version": F.nullifzero("permit_version")
        + F.when(is_cancelled, 1).otherwise(0),
    }


def _group_in_request_order(
    requests: DataFrame, keys: list[str], max_rows: int
) -> OrderedGroups:
    return OrderedGroups.of(requests, keys, ["request_id"], max_rows)


def _if_applied(values_by_action: Mapping[str, object]) -> Column:
    return F.when(F.col("applies"), lookup(F.col("acao"), values_by_action))
