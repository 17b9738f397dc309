"""Enrich requests with the stored state of their sender and target entities."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.conditions import is_in
from keelwatch.functions.status import is_action, is_locked, needs_lockout
from keelwatch.operators.reshape import union_all
from keelwatch.operators.skew import join_dimension
from keelwatch.plans.permits import with_active_lockout_count
from keelwatch.schemas import (
    BOOLEAN,
    EQUIPMENT,
    INT,
    LOCKOUTS,
    LONG,
    PEOPLE,
    STRING,
    TIMESTAMP,
    WORK_ORDERS,
    WORK_PERMITS,
    optional,
)
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table
from keelwatch.workflow.rules import APPLIED, verdict

FACTS = [
    optional(
        "sender_role",
        STRING,
        "Role of the sender; null unless that is an active person",
    ),
    optional("assignee_exists", BOOLEAN, "True if the assignee is a known person"),
    optional(
        "machine_unit", STRING, "Unit of the machine; null if the master lacks either"
    ),
    optional(
        "order_id",
        LONG,
        "The order that the request names, or that its permit belongs to",
    ),
    optional("order_status", STRING, "Status of that order; null if it doesn't exist"),
    optional("order_version", INT, "Version of the order"),
    optional(
        "order_permits_in_progress",
        LONG,
        "Its permits that are asked for, approved or running",
    ),
    optional("order_permits_active", LONG, "Its permits that are approved or running"),
    optional("permit_id", LONG, "The permit that the request names"),
    optional(
        "permit_status", STRING, "Status of that permit; null if it doesn't exist"
    ),
    optional("permit_version", INT, "Version of the permit"),
    optional("permit_number", STRING, "Its business number"),
    optional("permit_requester", LONG, "Who asked for it"),
    optional("permit_hours", INT, "Hours for which its approval holds"),
    optional("permit_valid_until", TIMESTAMP, "End of its validity"),
    optional(
        "permit_needs_lockout", BOOLEAN, "Whether work may start only under a padlock"
    ),
    optional("permit_padlocks", LONG, "Padlocks that are on under the permit"),
    optional(
        "lockout_permit",
        LONG,
        "Permit of the lockout that the request names; null if there is no such lockout",
    ),
    optional("lockout_padlock", STRING, "Padlock of that lockout"),
    optional("lockout_removed", BOOLEAN, "Whether that padlock has been taken off"),
    optional("padlock", STRING, "The padlock to be put on or taken off"),
    optional("padlock_uses", LONG, "Active lockouts that hold that padlock"),
]

NAMING_AN_ORDER = (*codes.ORDER_UPDATE_ACTIONS, codes.REQUEST_PERMIT)
NAMING_A_PERMIT = (*codes.PERMIT_STATUS_BY_ACTION, *codes.LOCKOUT_ACTIONS)


def with_facts(
    requests: DataFrame, actions: Collection[str], store: Store, source: Source
) -> DataFrame:
    """Add the `FACTS` columns. Only the tables required by `actions` are read; all other facts are null.

    People and equipment are read from the source. Orders, permits and lockouts are read from the store, which includes
    changes from earlier batches. If `requests` has a `stand_in` (placeholder id) column, rows pending creation are
    joined too: orders in their initial state, and permits and lockouts with a null status, since their creation may
    still be rejected.
    """
    has_placeholder_ids = "stand_in" in requests.columns

    def has_any_action(*candidates: str) -> bool:
        return not set(candidates).isdisjoint(actions)

    people = read_table(store.spark, source, PEOPLE)
    senders = people.filter("ativo").selectExpr(
        "id AS usuario_id", "papel AS sender_role"
    )
    df = requests.join(senders, "usuario_id", "left").withColumns(
        {
            "order_id": F.when(is_action(*NAMING_AN_ORDER), F.col("ordem_id")),
            "permit_id": F.when(is_action(*NAMING_A_PERMIT), F.col("permissao_id")),
            "padlock": F.when(is_action(codes.APPLY_LOCKOUT), F.col("cadeado_numero")),
        }
    )
    if has_placeholder_ids:
        for column, action in {
            "permit_id": codes.REQUEST_PERMIT,
            "bloqueio_id": codes.APPLY_LOCKOUT,
        }.items():
            df = df.withColumn(
                column,
                F.when(is_action(action), F.col("stand_in")).otherwise(F.col(column)),
            )
    if has_any_action(codes.CREATE_ORDER):
        equipment = read_table(store.spark, source, EQUIPMENT)
        equipment_units = equipment.selectExpr(
            "tag AS equipamento_tag", "unidade AS machine_unit"
        )
        df = requests_with_units = df.join(equipment_units, "equipamento_tag", "left")
    if has_any_action(codes.EDIT_ORDER):
        df = df.join(
            people.selectExpr("id AS responsavel_id", "true AS assignee_exists"),
            "responsavel_id",
            "left",
        )
    if has_any_action(*NAMING_A_PERMIT):
        permits = _permit_facts(
            store, with_padlocks=has_any_action(codes.START_PERMIT, codes.CLOSE_PERMIT)
        )
        df = join_dimension(
            df,
            (
                union_all([permits, _requested_permit_facts(requests)])
                if has_placeholder_ids
                else permits
            ),
            "permit_id",
        )
        df = df.withColumn("order_id", F.coalesce("order_id", "permit_order")).drop(
            "permit_order"
        )
    if has_any_action(*NAMING_AN_ORDER, *codes.PERMIT_STATUS_BY_ACTION):
        orders = _order_facts(
            store,
            with_permits=has_any_action(codes.REQUEST_PERMIT, codes.APPROVE_PERMIT),
        )
        df = join_dimension(
            df,
            (
                union_all([orders, _requested_order_facts(requests_with_units)])
                if has_placeholder_ids
                else orders
            ),
            "order_id",
        )
    if has_any_action(codes.REMOVE_LOCKOUT):
        lockouts = _lockout_facts(store)
        df = join_dimension(
            df,
            (
                union_all([lockouts, _requested_lockout_facts(requests)])
                if has_placeholder_ids
                else lockouts
            ),
            "bloqueio_id",
        )
        df = df.withColumn("padlock", F.coalesce("padlock", "lockout_padlock"))
    if has_any_action(codes.APPLY_LOCKOUT):
        active_lockouts = store.read(LOCKOUTS).filter(is_locked())
        padlock_counts = active_lockouts.groupBy(
            F.col("cadeado_numero").alias("padlock")
        ).agg(F.count("*").alias("padlock_uses"))
        df = join_dimension(df, padlock_counts, "padlock").fillna(0, ["padlock_uses"])

    missing_facts = [fact for fact in FACTS if fact.name not in df.columns]
    return df.withColumns(
        {fact.name: F.lit(None).cast(fact.dataType) for fact in missing_facts}
    )


def _order_facts(store: Store, with_permits: bool) -> DataFrame:
    orders = store.read(WORK_ORDERS).selectExpr(
        "id AS order_id", "status AS order_status", "version AS order_version"
    )
    if not with_permits:
        return orders
    in_progress = store.read(WORK_PERMITS).filter(
        is_in("status", codes.PERMIT_IN_PROGRESS)
    )
    permit_counts = in_progress.groupBy(F.col("ordem_id").alias("order_id")).agg(
        F.count("*").alias("order_permits_in_progress"),
        F.count_if(is_in("status", codes.PERMIT_ACTIVE)).alias("order_permits_active"),
    )
    return orders.join(permit_counts, "order_id", "left").fillna(
        0, ["order_permits_in_progress", "order_permits_active"]
    )


def _permit_facts(store: Store, with_padlocks: bool) -> DataFrame:
    permits = store.read(WORK_PERMITS).select(
        "id",
        F.col("ordem_id").alias("permit_order"),
        F.col("status").alias("permit_status"),
        F.col("version").alias("permit_version"),
        F.col("numero").alias("permit_number"),
        F.col("solicitante_id").alias("permit_requester"),
        F.col("validade_horas").alias("permit_hours"),
        F.col("validade_fim").alias("permit_valid_until"),
        needs_lockout().alias("permit_needs_lockout"),
    )
    if with_padlocks:
        permits = with_active_lockout_count(permits, store.read(LOCKOUTS))
    return permits.withColumnsRenamed(
        {"id": "permit_id", "bloqueios_ativos": "permit_padlocks"}
    )


def _lockout_facts(store: Store) -> DataFrame:
    return store.read(LOCKOUTS).select(
        F.col("id").alias("bloqueio_id"),
        F.col("permissao_id").alias("lockout_permit"),
        F.col("cadeado_numero").alias("lockout_padlock"),
        (~is_locked()).alias("lockout_removed"),
    )


def _requested_order_facts(requests: DataFrame) -> DataFrame:
    return requests.filter(verdict([codes.CREATE_ORDER]) == APPLIED).selectExpr(
        "stand_in AS order_id",
        "'ABERTA' AS order_status",
        "1 AS order_version",
        "0L AS order_permits_in_progress",
        "0L AS order_permits_active",
    )


def _requested_permit_facts(requests: DataFrame) -> DataFrame:
    return requests.filter(is_action(codes.REQUEST_PERMIT)).selectExpr(
        "stand_in AS permit_id",
        "ordem_id AS permit_order",
        "0 AS permit_version",
        "usuario_id AS permit_requester",
        f"coalesce(validade_horas, {codes.DEFAULT_VALIDITY_HOURS}) AS permit_hours",
        "requer_loto <=> true AS permit_needs_lockout",
        "0L AS permit_padlocks",
    )


def _requested_lockout_facts(requests: DataFrame) -> DataFrame:
    return requests.filter(is_action(codes.APPLY_LOCKOUT)).selectExpr(
        "stand_in AS bloqueio_id",
        "permissao_id AS lockout_permit",
        "cadeado_numero AS lockout_padlock",
    )
