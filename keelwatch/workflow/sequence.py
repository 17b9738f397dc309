"""Determine which queued requests are applied when the queue is processed sequentially.

Each order with its permits is a state machine, and so is each padlock with its lockouts. The two are interdependent:
a lockout requires an active permit, and starting or closing a permit depends on its applied padlocks. Padlocks are
therefore evaluated against an estimate of which permits are active, and orders against the resulting lockouts. This
repeats until a fixed point is reached, recomputing only the padlocks and orders that changed. Each iteration resolves
at least the earliest incorrect request, and in practice nearly all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.conditions import any_of, is_not_true, lookup
from keelwatch.functions.status import is_action, is_transition_in
from keelwatch.operators.ordering import OrderedGroups
from keelwatch.operators.reshape import alias_columns, union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_dimension
from keelwatch.workflow.chains import KeyedStateMachine
from keelwatch.workflow.effects import approval_expiry
from keelwatch.workflow.rules import approver_rules, edit_content_rules

# How an applied request changes the counters used to validate later requests.
IN_PROGRESS_PERMIT_DELTAS = {
    codes.REQUEST_PERMIT: 1,
    codes.REJECT_PERMIT: -1,
    codes.CLOSE_PERMIT: -1,
}
ACTIVE_PERMIT_DELTAS = {codes.APPROVE_PERMIT: 1, codes.CLOSE_PERMIT: -1}
PADLOCK_DELTAS = {codes.APPLY_LOCKOUT: 1, codes.REMOVE_LOCKOUT: -1}
PERMIT_STATUSES = {codes.REQUEST_PERMIT: "SOLICITADA", **codes.PERMIT_STATUS_BY_ACTION}

ORDER_FACTS = ("status", "version", "permits_in_progress", "permits_active")


def find_applied_requests(
    requests: DataFrame,
    by_order: OrderedGroups,
    by_padlock: OrderedGroups | None = None,
) -> DataFrame:
    """Return each applied `request_id`, with an `applies` flag and the resulting order state in `leaves`.

    Requests must include their stored `facts`. Lockout requests have a null `leaves`, and only they need `by_padlock`.
    """
    fails_validation = (
        is_action(codes.EDIT_ORDER) & any_of(edit_content_rules().values())
    ) | (
        is_action(codes.APPROVE_PERMIT, codes.REJECT_PERMIT)
        & any_of(approver_rules().values())
    )
    is_lockout = is_action(*codes.LOCKOUT_ACTIONS)
    order_machine = KeyedStateMachine(
        "order_id", _applies_to_order, _next_order_state, ORDER_FACTS
    )
    base_steps = _build_order_steps(
        requests.filter(~is_lockout & is_not_true(fails_validation)).withColumn(
            "moves", F.lit(False)
        )
    )
    if by_padlock is None:
        return order_machine.applied(base_steps, by_order).selectExpr(
            "request_id", "leaves", "true AS applies"
        )

    # `is_allowed` estimates whether the permit allows the request; `moves` means it then applies or removes its padlock.
    padlock_machine = KeyedStateMachine(
        "padlock", _applies_to_padlock, _next_padlock_state, ["uses"]
    )
    initial_flags = {
        "is_allowed": F.lit(True),
        "moves": F.lit(False),
        "is_revised": F.lit(True),
    }
    lockouts = requests.filter(is_lockout).withColumns(initial_flags)
    applied = None
    while True:
        applied_lockouts = padlock_machine.applied(
            _build_padlock_steps(_filter_revised_groups(lockouts, lockouts, "padlock")),
            by_padlock,
        )
        lockouts, num_changes = _update_lockout_flags(
            lockouts, "padlock", "moves", applied_lockouts
        )
        if applied is not None and not num_changes:
            break
        order_lockouts = lockouts.filter(
            is_action(codes.APPLY_LOCKOUT) | F.col("moves")
        ).dropna(subset="order_id")
        steps = base_steps.unionByName(_build_order_steps(order_lockouts))
        if applied is None:
            applied = order_machine.applied(steps, by_order)
            lockouts = lockouts.withColumn("is_revised", F.lit(True))
        else:
            recomputed = order_machine.applied(
                _filter_revised_groups(steps, lockouts, "order_id"), by_order
            )
            applied = checkpoint(
                _filter_revised_groups(
                    applied, lockouts, "order_id", "left_anti"
                ).unionByName(recomputed)
            )
        lockouts, num_changes = _update_lockout_flags(
            lockouts, "order_id", "is_allowed", applied, is_action(codes.APPLY_LOCKOUT)
        )
        if not num_changes:
            break
    non_lockouts = applied.join(lockouts, "request_id", "left_anti").select(
        "request_id", "leaves"
    )
    return union_all(
        [non_lockouts, lockouts.filter("moves").select("request_id")]
    ).withColumn("applies", F.lit(True))


def _requested_order_status() -> Column:
    cascaded_statuses = {
        action: destination
        for action, (_, destination) in codes.CASCADED_ORDER_TRANSITIONS.items()
    }
    return F.when(is_action(codes.TRANSITION_ORDER), F.col("para_status")).otherwise(
        lookup(F.col("acao"), cascaded_statuses)
    )


def _filter_revised_groups(
    df: DataFrame, lockouts: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the groups that contain a just-revised lockout request, or drop them when `how` is "left_anti"."""
    return join_dimension(
        df, lockouts.filter("is_revised").select(key).distinct(), key, how
    )


def _update_lockout_flags(
    lockouts: DataFrame,
    key: str,
    flag_col: str,
    applied: DataFrame,
    condition: Column | bool = True,
) -> tuple[DataFrame, int]:
    """In the recomputed groups, set `flag_col` to whether each request matching `condition` is in `applied`.

    Return the updated lockouts and the number of changed rows.
    """
    recomputed_keys = (
        lockouts.filter("is_revised").groupBy(key).agg(F.lit(True).alias("is_folded"))
    )
    applied = applied.selectExpr("request_id", "true AS is_listed")
    joined = join_dimension(lockouts, recomputed_keys, key).join(
        applied, "request_id", "left"
    )
    new_flag = F.when(
        F.col("is_folded") & condition, F.isnotnull("is_listed")
    ).otherwise(F.col(flag_col))
    updated = joined.withColumns(
        {flag_col: new_flag, "is_revised": new_flag != F.col(flag_col)}
    ).selectExpr(*lockouts.columns)
    updated, metrics = checkpoint_with_metrics(
        updated, changes=F.count_if("is_revised")
    )
    return updated, metrics["changes"]


def _build_order_steps(requests: DataFrame) -> DataFrame:
    """Build each request's step, with its stored permit, and the initial state, which tracks modified permits."""
    permit = "permit_id AS id, permit_status AS status, permit_version AS version, permit_valid_until AS valid_until"
    permit = F.expr(f"struct({permit}, permit_padlocks AS padlocks)")
    step = {
        "action": F.col("acao"),
        "version": F.col("version"),
        "destination": _requested_order_status(),
        "at": F.col("recebido_em"),
        "valid_until": approval_expiry(),
        "needs_lockout": F.col("permit_needs_lockout"),
        "padlocks": F.when(
            F.col("moves"), lookup(F.col("acao"), PADLOCK_DELTAS)
        ).otherwise(0),
        "permit": permit,
    }
    state = {name: F.col(f"order_{name}") for name in ORDER_FACTS}
    state |= {"permits": F.slice(F.array(permit), 1, 0), "was_cancelled": F.lit(False)}
    columns = {
        "step": F.struct(*alias_columns(step)),
        "state": F.struct(*alias_columns(state)),
    }
    return requests.select("order_id", "request_id", *alias_columns(columns))


def _current_permit_state(step: Column, order: Column) -> Column:
    return F.coalesce(
        F.get(F.filter(order["permits"], lambda p: p["id"] == step["permit"]["id"]), 0),
        step["permit"],
    )


def _applies_to_order(step: Column, order: Column) -> Column:
    permit = _current_permit_state(step, order)
    status = order["status"]
    order_version_matches = step["version"] == order["version"]

    def permit_matches(expected_status: str) -> Column:
        return (
            (step["version"] == permit["version"])
            & (permit["status"] == expected_status)
            & status.isNotNull()
        )

    can_start = is_not_true(step["at"] > permit["valid_until"]) & (
        ~step["needs_lockout"] | (permit["padlocks"] > 0)
    )
    conditions = {
        codes.EDIT_ORDER: order_version_matches
        & ~status.isin(*codes.ORDER_TERMINAL_STATUSES),
        codes.TRANSITION_ORDER: order_version_matches
        & is_transition_in(codes.MANUAL_ORDER_TRANSITIONS, status, step["destination"]),
        codes.REQUEST_PERMIT: status.isin(*codes.ORDER_READY_FOR_PERMIT)
        & (order["permits_in_progress"] == 0),
        codes.APPROVE_PERMIT: permit_matches("SOLICITADA")
        & (order["permits_active"] == 0),
        codes.REJECT_PERMIT: permit_matches("SOLICITADA"),
        codes.START_PERMIT: permit_matches("APROVADA") & can_start,
        codes.CLOSE_PERMIT: permit_matches("EM_EXECUCAO") & (permit["padlocks"] == 0),
        codes.APPLY_LOCKOUT: permit["status"].isin(*codes.PERMIT_ACTIVE),
        codes.REMOVE_LOCKOUT: F.lit(True),
    }
    cancelled_with_order = order["was_cancelled"] & permit["status"].isin(
        *codes.PERMIT_CANCELLABLE
    )
    precondition_met = F.coalesce(
        *(
            F.when(step["action"] == action, condition)
            for action, condition in conditions.items()
        )
    )
    return precondition_met & is_not_true(cancelled_with_order)


def _next_order_state(step: Column, order: Column) -> Column:
    action = step["action"]
    permit = _current_permit_state(step, order)
    destination = step["destination"]
    is_cascaded = is_transition_in(
        codes.CASCADED_ORDER_TRANSITIONS.values(), order["status"], destination
    )
    changes_order = action.isin(*codes.ORDER_UPDATE_ACTIONS) | is_cascaded
    permit_status = lookup(action, PERMIT_STATUSES)
    updated_permit = {
        "id": permit["id"],
        "status": F.coalesce(permit_status, permit["status"]),
        "version": permit["version"] + permit_status.isNotNull().cast("int"),
        "valid_until": F.coalesce(step["valid_until"], permit["valid_until"]),
        "padlocks": permit["padlocks"] + step["padlocks"],
    }
    other_permits = F.filter(
        order["permits"], lambda p: p["id"] != step["permit"]["id"]
    )
    permits = F.concat(F.array(F.struct(*alias_columns(updated_permit))), other_permits)
    next_state = {
        "status": F.coalesce(F.when(changes_order, destination), order["status"]),
        "version": order["version"] + F.when(changes_order, 1).otherwise(0),
        "permits_in_progress": order["permits_in_progress"]
        + F.zeroifnull(lookup(action, IN_PROGRESS_PERMIT_DELTAS)),
        "permits_active": order["permits_active"]
        + F.zeroifnull(lookup(action, ACTIVE_PERMIT_DELTAS)),
        "permits": F.when(step["permit"]["id"].isNotNull(), permits).otherwise(
            order["permits"]
        ),
        "was_cancelled": order["was_cancelled"] | destination.eqNullSafe("CANCELADA"),
    }
    return F.struct(*alias_columns(next_state))


def _build_padlock_steps(lockouts: DataFrame) -> DataFrame:
    """Build padlock steps and the initial state: active lockout count, latest new lockout, removed stored lockouts."""
    step = f"acao = '{codes.APPLY_LOCKOUT}' AS puts_on, bloqueio_id AS lockout, lockout_removed <=> false AS was_on"
    state = "padlock_uses AS uses, bigint(NULL) AS newest, CAST(array() AS array<bigint>) AS taken_off"
    allowed = lockouts.filter("is_allowed")
    return allowed.selectExpr(
        "padlock", "request_id", f"struct({step}) AS step", f"struct({state}) AS state"
    )


def _applies_to_padlock(step: Column, padlock: Column) -> Column:
    is_still_active = step["was_on"] & ~F.array_contains(
        padlock["taken_off"], step["lockout"]
    )
    return F.when(step["puts_on"], padlock["uses"] == 0).otherwise(
        is_still_active | (step["lockout"] == padlock["newest"])
    )


def _next_padlock_state(step: Column, padlock: Column) -> Column:
    removed_lockouts = F.when(
        step["was_on"], F.array_append(padlock["taken_off"], step["lockout"])
    )
    return F.struct(
        (padlock["uses"] + F.when(step["puts_on"], 1).otherwise(-1)).alias("uses"),
        F.when(step["puts_on"], step["lockout"]).alias("newest"),
        removed_lockouts.otherwise(padlock["taken_off"]).alias("taken_off"),
    )
