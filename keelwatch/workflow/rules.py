"""Validation rules that determine whether the application rejects a request.

Each action lists its rejection reasons in evaluation order, as conditions on the request's own columns and its
`facts`. A request's `resultado` is the first matching reason, or `applied` if none matches.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.conditions import any_of, is_not_true, first_match, is_in
from keelwatch.functions.status import is_action, is_transition_in, is_open

APPLIED = "applied"

# Rejection reasons that do not depend on earlier requests.
PERMANENT_REJECTION_REASONS = ("invalid", "unknown_equipment", "bad_user")

RejectionRules = dict[str, Column]


def verdict(actions: Collection[str]) -> Column:
    """Build the `resultado` expression for the given actions. Requests for any other action are invalid."""
    action_outcomes = (
        F.when(
            is_action(action),
            first_match(REJECTION_RULES_BY_ACTION[action]()).otherwise(APPLIED),
        )
        for action in actions
    )
    return F.coalesce(*action_outcomes, F.lit("invalid"))


def is_applied() -> Column:
    return F.col("resultado") == APPLIED


def edit_content_rules() -> RejectionRules:
    """Return the edit rules that do not depend on order state. Null fields are treated as not provided."""
    return {
        "bad_assignee": F.isnotnull("responsavel_id") & F.isnull("assignee_exists"),
        "empty": ~any_of(map(F.isnotnull, codes.EDITABLE_FIELDS)),
    }


def approver_rules() -> RejectionRules:
    """Return the rules for approving or rejecting a permit that do not depend on its state."""
    return {
        "not_approver": ~is_in("sender_role", codes.APPROVER_ROLES),
        "no_reason": is_action(codes.REJECT_PERMIT)
        & is_not_true(F.col("comentario") != ""),
        "own_permit": F.col("usuario_id") == F.col("permit_requester"),
    }


def _create_order_rules() -> RejectionRules:
    has_valid_codes = is_in("tipo", codes.ORDER_TYPES) & is_in(
        "prioridade", codes.PRIORITIES
    )
    return {
        "invalid": is_not_true(
            F.isnotnull("equipamento_tag") & has_valid_codes & _has_valid_title_length()
        ),
        "unknown_equipment": F.isnull("machine_unit"),
        "bad_user": F.isnull("sender_role"),
    }


def _edit_order_rules() -> RejectionRules:
    return {
        "invalid": F.isnull("version")
        | ~_has_valid_title_length()
        | ~is_in("prioridade", codes.PRIORITIES),
        **_optimistic_lock_rules("order_version"),
        "final": ~is_open("order_status"),
        **edit_content_rules(),
    }


def _move_order_rules() -> RejectionRules:
    return {
        "invalid": F.isnull("version") | F.isnull("para_status"),
        **_optimistic_lock_rules("order_version"),
        "illegal": ~is_transition_in(
            codes.MANUAL_ORDER_TRANSITIONS, F.col("order_status"), F.col("para_status")
        ),
    }


def _request_permit_rules() -> RejectionRules:
    return {
        "invalid": is_not_true(is_in("tipo", codes.PERMIT_TYPES))
        | ~F.col("validade_horas").between(*codes.VALIDITY_HOURS_RANGE),
        "bad_user": F.isnull("sender_role"),
        "not_found": F.isnull("order_status"),
        "wrong_status": ~is_in("order_status", codes.ORDER_READY_FOR_PERMIT),
        "in_progress": F.col("order_permits_in_progress") > 0,
    }


def _approve_permit_rules() -> RejectionRules:
    return {
        **_permit_decision_rules(),
        "already_active": F.col("order_permits_active") > 0,
    }


def _start_permit_rules() -> RejectionRules:
    return {
        "invalid": F.isnull("version"),
        **_optimistic_lock_rules("permit_version"),
        "wrong_status": F.col("permit_status") != "APROVADA",
        "expired": F.col("recebido_em") > F.col("permit_valid_until"),
        "no_lockout": F.col("permit_needs_lockout") & (F.col("permit_padlocks") < 1),
    }


def _close_permit_rules() -> RejectionRules:
    return {
        "invalid": F.isnull("version") | (F.col("horas_indisponivel") < 0),
        **_optimistic_lock_rules("permit_version"),
        "wrong_status": F.col("permit_status") != "EM_EXECUCAO",
        "locked": F.col("permit_padlocks") > 0,
    }


def _apply_lockout_rules() -> RejectionRules:
    has_isolation_point = (
        F.length("ponto_isolamento") >= codes.MIN_ISOLATION_POINT_LENGTH
    )
    return {
        "invalid": is_not_true(
            has_isolation_point
            & (F.col("cadeado_numero") != "")
            & is_in("tipo_energia", codes.ENERGY_TYPES)
        ),
        "bad_user": F.isnull("sender_role"),
        "not_found": F.isnull("permit_status"),
        "wrong_status": ~is_in("permit_status", codes.PERMIT_ACTIVE),
        "in_use": F.col("padlock_uses") > 0,
    }


def _remove_lockout_rules() -> RejectionRules:
    return {
        "bad_user": F.isnull("sender_role"),
        "not_found": is_not_true(F.col("lockout_permit") == F.col("permit_id"))
        | F.isnull("lockout_removed"),
        "already_removed": F.col("lockout_removed"),
    }


def _permit_decision_rules() -> RejectionRules:
    return {
        "invalid": F.isnull("version"),
        **_optimistic_lock_rules("permit_version"),
        "wrong_status": F.col("permit_status") != "SOLICITADA",
        **approver_rules(),
    }


def _optimistic_lock_rules(version_column: str) -> RejectionRules:
    """Require an active user and a matching version. A permit whose order is missing is also treated as not found."""
    return {
        "bad_user": F.isnull("sender_role"),
        "not_found": F.isnull("order_status") | F.isnull(version_column),
        "stale": F.col("version") != F.col(version_column),
    }


def _has_valid_title_length() -> Column:
    return F.length("titulo").between(*codes.TITLE_LENGTH_RANGE)


REJECTION_RULES_BY_ACTION: dict[str, Callable[[], RejectionRules]] = {
    codes.CREATE_ORDER: _create_order_rules,
    codes.EDIT_ORDER: _edit_order_rules,
    codes.TRANSITION_ORDER: _move_order_rules,
    codes.REQUEST_PERMIT: _request_permit_rules,
    codes.APPROVE_PERMIT: _approve_permit_rules,
    codes.REJECT_PERMIT: _permit_decision_rules,
    codes.START_PERMIT: _start_permit_rules,
    codes.CLOSE_PERMIT: _close_permit_rules,
    codes.APPLY_LOCKOUT: _apply_lockout_rules,
    codes.REMOVE_LOCKOUT: _remove_lockout_rules,
}
