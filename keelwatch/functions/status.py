"""Column expressions for order, permit and lockout statuses and audit log transitions."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch.codes import (
    LOCKOUT_EVENTS,
    ORDER_TERMINAL_STATUSES,
    TRANSITIONS_BY_ENTITY,
)
from keelwatch.functions.conditions import any_of, is_in


def is_open(status_column: str = "status") -> Column:
    """Check whether an order is neither concluded nor cancelled. Unrecognized statuses count as open."""
    return ~is_in(status_column, ORDER_TERMINAL_STATUSES)


def is_corrective() -> Column:
    return F.col("tipo") == "CORRETIVA"


def is_concluded() -> Column:
    return F.col("status") == "CONCLUIDA"


def ended_at() -> Column:
    """Return when an order left the backlog, or null while open. Cancelled orders only have a last update time."""
    return F.when(~is_open(), F.coalesce("data_conclusao", "atualizado_em"))


def needs_lockout() -> Column:
    """Check whether a permit requires a lockout. The flag is null on permits that predate it and defaults to false."""
    return F.coalesce("requer_loto", F.lit(False))


def is_locked() -> Column:
    """Check whether a lockout is active, meaning its padlock has not been removed."""
    return F.col("removido_em").isNull()


def is_status_event() -> Column:
    """Check whether an audit row records a status change rather than a lockout event."""
    return ~is_in("para_status", LOCKOUT_EVENTS)


def is_action(*actions: str) -> Column:
    """Check whether a request's action is one of `actions`."""
    return is_in("acao", actions)


def is_transition_in(
    transitions: Iterable[tuple[str | None, str]],
    from_status: Column,
    to_status: Column,
) -> Column:
    """Check whether (`from_status`, `to_status`) is one of the given transitions."""
    next_statuses = defaultdict(list)
    for source, target in transitions:
        next_statuses[source].append(target)
    return any_of(
        from_status.eqNullSafe(source) & to_status.isin(targets)
        for source, targets in next_statuses.items()
    )


def is_valid_transition() -> Column:
    """Check whether an audit row records a valid transition for its entity type."""
    return any_of(
        (F.col("entidade") == entity)
        & is_transition_in(transitions, F.col("de_status"), F.col("para_status"))
        for entity, transitions in TRANSITIONS_BY_ENTITY.items()
    )
