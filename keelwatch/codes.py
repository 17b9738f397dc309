"""Codes and workflow transitions of the maintenance application. Values match the stored data."""

from itertools import pairwise

# Work orders: types, priorities (highest first), origins and statuses (in workflow order).
ORDER_TYPES = ("CORRETIVA", "PREVENTIVA", "PREDITIVA")
PRIORITIES = ("P1", "P2", "P3", "P4")
URGENT_PRIORITIES = ("P1", "P2")
MANUAL_ORIGIN = "MANUAL"
PREDICTIVE_ORIGIN = "PREDITIVA_LAKEHOUSE"
ORDER_ORIGINS = (MANUAL_ORIGIN, PREDICTIVE_ORIGIN)
ORDER_LIFECYCLE = ("ABERTA", "PLANEJADA", "AGUARDANDO_PT", "EM_EXECUCAO", "CONCLUIDA")
ORDER_STATUSES = (*ORDER_LIFECYCLE, "CANCELADA")
ORDER_TERMINAL_STATUSES = ("CONCLUIDA", "CANCELADA")
ORDER_CANCELLABLE = ("ABERTA", "PLANEJADA", "AGUARDANDO_PT")
ORDER_READY_FOR_PERMIT = ("PLANEJADA", "AGUARDANDO_PT")

# Work permits: types and statuses.
PERMIT_TYPES = ("GERAL", "TRABALHO_A_QUENTE", "ELETRICA", "ESPACO_CONFINADO", "ALTURA")
PERMIT_LIFECYCLE = ("SOLICITADA", "APROVADA", "EM_EXECUCAO", "ENCERRADA")
PERMIT_STATUSES = (*PERMIT_LIFECYCLE, "REJEITADA", "CANCELADA")
PERMIT_IN_PROGRESS = ("SOLICITADA", "APROVADA", "EM_EXECUCAO")
PERMIT_ACTIVE = ("APROVADA", "EM_EXECUCAO")
PERMIT_CANCELLABLE = ("SOLICITADA", "APROVADA")
PERMIT_DECISIONS = ("APROVADA", "REJEITADA")
PERMIT_TERMINAL_STATUSES = ("ENCERRADA", "REJEITADA", "CANCELADA")

# People: roles in display order, and the roles that may approve or reject a permit.
ROLES = ("TECNICO", "SUPERVISOR", "SEGURANCA", "PLANEJADOR")
APPROVER_ROLES = ("SUPERVISOR", "SEGURANCA")

# Lockouts: energy types that a padlock isolates.
ENERGY_TYPES = ("ELETRICA", "HIDRAULICA", "PNEUMATICA", "MECANICA", "QUIMICA")

# Audit log: entity types.
ORDER_ENTITY = "OS"
PERMIT_ENTITY = "PT"

# Requests: actions available to users.
CREATE_ORDER = "criar_os"
EDIT_ORDER = "editar_os"
TRANSITION_ORDER = "mudar_os"
REQUEST_PERMIT = "criar_pt"
APPROVE_PERMIT = "aprovar"
REJECT_PERMIT = "rejeitar"
START_PERMIT = "iniciar"
CLOSE_PERMIT = "encerrar"
APPLY_LOCKOUT = "aplicar_bloqueio"
REMOVE_LOCKOUT = "remover_bloqueio"
ORDER_UPDATE_ACTIONS = (EDIT_ORDER, TRANSITION_ORDER)

# The resulting status for each permit action, and the audit event for each lockout action.
PERMIT_STATUS_BY_ACTION = {
    APPROVE_PERMIT: "APROVADA",
    REJECT_PERMIT: "REJEITADA",
    START_PERMIT: "EM_EXECUCAO",
    CLOSE_PERMIT: "ENCERRADA",
}
LOCKOUT_ACTIONS = {APPLY_LOCKOUT: "LOTO_APLICADO", REMOVE_LOCKOUT: "LOTO_REMOVIDO"}
LOCKOUT_EVENTS = tuple(LOCKOUT_ACTIONS.values())
ALL_ACTIONS = (
    CREATE_ORDER,
    *ORDER_UPDATE_ACTIONS,
    REQUEST_PERMIT,
    *PERMIT_STATUS_BY_ACTION,
    *LOCKOUT_ACTIONS,
)

# Order fields that an edit may change.
EDITABLE_FIELDS = (
    "titulo",
    "descricao",
    "prioridade",
    "responsavel_id",
    "data_prevista",
)

# Field limits (inclusive).
TITLE_LENGTH_RANGE = (3, 200)
MIN_ISOLATION_POINT_LENGTH = 2
VALIDITY_HOURS_RANGE = (1, 24)
DEFAULT_VALIDITY_HOURS = 8
MAX_DOWNTIME_HOURS = 999_999.99

# Order status transitions as (from, to) pairs: those users may make manually, and those cascaded from permit actions.
MANUAL_ORDER_TRANSITIONS = (
    *pairwise(ORDER_CANCELLABLE),
    *((status, "CANCELADA") for status in ORDER_CANCELLABLE),
)
CASCADED_ORDER_TRANSITIONS = {
    REQUEST_PERMIT: ("PLANEJADA", "AGUARDANDO_PT"),
    START_PERMIT: ("AGUARDANDO_PT", "EM_EXECUCAO"),
    CLOSE_PERMIT: ("EM_EXECUCAO", "CONCLUIDA"),
}

# All valid transitions per entity type. The initial transition starts from None.
TRANSITIONS_BY_ENTITY = {
    ORDER_ENTITY: (
        *pairwise((None, *ORDER_LIFECYCLE)),
        *((status, "CANCELADA") for status in ORDER_CANCELLABLE),
    ),
    PERMIT_ENTITY: (
        *pairwise((None, *PERMIT_LIFECYCLE)),
        ("SOLICITADA", "REJEITADA"),
        *((status, "CANCELADA") for status in PERMIT_CANCELLABLE),
    ),
}
