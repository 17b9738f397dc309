"""Backfill permits and audit events missing from bulk-loaded or corrupted records.

The jobs are idempotent: each inserts only the rows missing from the stored tables, so a rerun adds nothing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import (
    DEFAULT_VALIDITY_HOURS,
    ORDER_ENTITY,
    ORDER_LIFECYCLE,
    PERMIT_ENTITY,
    PERMIT_STATUSES,
)
from keelwatch.functions.clock import (
    DEFAULT_AS_OF,
    HOUR,
    MICROSECOND,
    MINUTE,
    micros_between,
    add_interval,
)
from keelwatch.functions.conditions import is_in, lookup, position_in
from keelwatch.functions.numbers import floor_divide
from keelwatch.operators.ordering import top_n_per_group
from keelwatch.operators.reshape import explode_variants
from keelwatch.operators.scratch import checkpoint
from keelwatch.operators.skew import join_dimension
from keelwatch.plans.people import filter_active_by_role
from keelwatch.schemas import (
    EQUIPMENT,
    PEOPLE,
    STATUS_HISTORY,
    WORK_ORDERS,
    WORK_PERMITS,
)
from keelwatch.sources.tables import Source, open_store, read_tables
from keelwatch.workflow.identity import append_events, number_for, with_new_ids

# Permit status implied by each order status.
IMPLIED_PERMIT_STATUS = {
    "AGUARDANDO_PT": "SOLICITADA",
    "EM_EXECUCAO": "EM_EXECUCAO",
    "CONCLUIDA": "ENCERRADA",
}

# Typical permit type for each equipment type, and the fallback for unlisted types.
PERMIT_TYPE_BY_EQUIPMENT_TYPE = {
    "BOMBA": "GERAL",
    "COMPRESSOR": "TRABALHO_A_QUENTE",
    "TURBOGERADOR": "ELETRICA",
    "SEPARADOR": "ESPACO_CONFINADO",
}
DEFAULT_PERMIT_TYPE = "ALTURA"

# Assumed defaults for values missing from the source records.
IN_PROGRESS_VALIDITY_HOURS = 12
PERMIT_REQUEST_DELAY = HOUR
PERMIT_DECISION_LEAD_TIME = 30 * MINUTE
DEFAULT_ORDER_DURATION = 6 * HOUR


def backfill_missing_permits(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Create and return the missing permits for orders whose status implies one.

    The permit status is derived from the order status, its type from the equipment type, and its timestamps from
    the order's open and start times. The approver is the unit's active supervisor with the lowest id, excluding
    the requester. Orders with unknown equipment or no eligible supervisor are skipped.
    """
    store = open_store(spark, source, target, WORK_ORDERS, WORK_PERMITS)
    equipment, people = read_tables(spark, source, EQUIPMENT, PEOPLE)
    orders = (
        store.read(WORK_ORDERS)
        .filter(is_in("status", IMPLIED_PERMIT_STATUS))
        .withColumnRenamed("id", "ordem_id")
    )
    equipment_types = equipment.select(
        F.col("tag").alias("equipamento_tag"), F.col("tipo").alias("machine_type")
    )
    orders_without_permit = orders.join(
        store.read(WORK_PERMITS).select("ordem_id").distinct(), "ordem_id", "left_anti"
    )

    status = lookup(F.col("status"), IMPLIED_PERMIT_STATUS)
    validity_hours = F.when(
        status == "EM_EXECUCAO", IN_PROGRESS_VALIDITY_HOURS
    ).otherwise(DEFAULT_VALIDITY_HOURS)
    decided_at = add_interval("data_inicio", -PERMIT_DECISION_LEAD_TIME)
    draft_permits = _with_supervisor(
        orders_without_permit.join(equipment_types, "equipamento_tag"), people
    ).select(
        "ordem_id",
        F.coalesce(
            lookup(F.col("machine_type"), PERMIT_TYPE_BY_EQUIPMENT_TYPE),
            F.lit(DEFAULT_PERMIT_TYPE),
        ).alias("tipo"),
        status.alias("status"),
        validity_hours.alias("validade_horas"),
        F.when(status != "SOLICITADA", F.col("supervisor_id")).alias("aprovador_id"),
        F.least(
            add_interval("data_abertura", PERMIT_REQUEST_DELAY),
            F.coalesce(decided_at, F.lit(as_of)),
        ).alias("criada_em"),
        decided_at.alias("decidida_em"),
        add_interval(decided_at, HOUR, validity_hours).alias("validade_fim"),
        "solicitante_id",
    )
    permits = with_new_ids(
        draft_permits, store, WORK_PERMITS, ["criada_em", "ordem_id"]
    )
    metadata_columns = {
        "numero": number_for(WORK_PERMITS, F.col("id"), F.lit(as_of)),
        "riscos": F.lit("[]"),
        "requer_loto": F.lit(False),
        "validade_inicio": F.col("decidida_em"),
        "version": F.lit(1),
        "atualizado_em": F.lit(as_of),
    }
    with store.transaction() as transaction:
        transaction.append(WORK_PERMITS, permits.withColumns(metadata_columns))
    return permits.drop("id", "solicitante_id")


def _with_supervisor(orders: DataFrame, people: DataFrame) -> DataFrame:
    """Add the unit's lowest active supervisor id, excluding the requester, and drop orders that have none."""
    candidates = top_n_per_group(
        filter_active_by_role(people, "SUPERVISOR").select("unidade", "id"),
        ["unidade"],
        ["id"],
        2,
    )
    supervisors_by_unit = candidates.groupBy("unidade").agg(
        F.array(F.min("id"), F.max("id")).alias("supervisors")
    )
    supervisor_id = F.array_min(F.array_remove("supervisors", F.col("solicitante_id")))
    orders_with_supervisors = join_dimension(
        orders, supervisors_by_unit, "unidade", "inner"
    )
    return orders_with_supervisors.withColumn("supervisor_id", supervisor_id).dropna(
        subset="supervisor_id"
    )


def backfill_order_audit(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Backfill the status history of orders with no audit events, and return the new events.

    Events are evenly spaced from the order's open time to its last known timestamp. A status outside the normal
    lifecycle is treated as a direct transition from open to cancelled.
    """
    store = open_store(spark, source, target, WORK_ORDERS, STATUS_HISTORY)
    audited_ids = (
        store.read(STATUS_HISTORY)
        .filter(F.col("entidade") == ORDER_ENTITY)
        .selectExpr("entidade_id AS id")
    )
    orders = store.read(WORK_ORDERS).join(audited_ids.distinct(), "id", "left_anti")

    paths_by_status = {
        status: list(ORDER_LIFECYCLE[:length])
        for length, status in enumerate(ORDER_LIFECYCLE, start=1)
    }
    status_path = F.coalesce(
        lookup(F.col("status"), paths_by_status), F.lit(["ABERTA", "CANCELADA"])
    )
    transitions = orders.withColumn("path", status_path).select(
        "*", F.posexplode("path").alias("index", "para_status")
    )

    end_time = F.least(
        F.coalesce(
            "data_conclusao",
            "data_inicio",
            add_interval("data_abertura", DEFAULT_ORDER_DURATION),
        ),
        F.lit(as_of),
    )
    index = F.col("index")
    last_index = F.greatest(F.size("path") - 1, F.lit(1))
    elapsed_micros = floor_divide(
        micros_between("data_abertura", end_time) * index, last_index
    )
    audit_trail = transitions.select(
        F.col("id").alias("ordem_id"),
        (index + 1).alias("passo"),
        F.get("path", index - 1).alias("de_status"),
        "para_status",
        F.col("solicitante_id").alias("usuario_id"),
        add_interval("data_abertura", MICROSECOND, elapsed_micros).alias("criado_em"),
    )
    events = audit_trail.withColumns(
        {"entidade": F.lit(ORDER_ENTITY), "entidade_id": F.col("ordem_id")}
    )
    with store.transaction() as transaction:
        appended_events = append_events(transaction, events, ["ordem_id", "passo"])
    return appended_events.select(*audit_trail.columns)


def backfill_permit_audit(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Derive audit events from each permit's milestones and append those missing from the audit log.

    Request and decision timestamps come from the permit; start and close timestamps come from its order. Returns
    all derived events, with `faltava` flagging the ones inserted by this run.
    """
    store = open_store(spark, source, target, WORK_ORDERS, WORK_PERMITS, STATUS_HISTORY)
    order_times = store.read(WORK_ORDERS).select(
        F.col("id").alias("ordem_id"), "data_inicio", "data_conclusao"
    )
    status = F.col("status")
    decision_status = F.when(status == "REJEITADA", status).otherwise("APROVADA")
    started_at = F.when(status.isin("EM_EXECUCAO", "ENCERRADA"), F.col("data_inicio"))
    closed_at = F.when(status == "ENCERRADA", F.col("data_conclusao"))
    requester_id = F.col("solicitante_id")
    milestones = explode_variants(
        {
            "para_status": to_status,
            "de_status": from_status,
            "usuario_id": user_id,
            "criado_em": event_time,
        }
        for from_status, to_status, user_id, event_time in [
            (None, "SOLICITADA", requester_id, F.col("criada_em")),
            (
                "SOLICITADA",
                decision_status,
                F.col("aprovador_id"),
                F.col("decidida_em"),
            ),
            ("APROVADA", "EM_EXECUCAO", requester_id, started_at),
            ("EM_EXECUCAO", "ENCERRADA", requester_id, closed_at),
        ]
    )
    candidate_events = (
        store.read(WORK_PERMITS)
        .join(order_times, "ordem_id")
        .select(F.col("id").alias("entidade_id"), milestones)
    )

    join_keys = ["entidade_id", "para_status"]
    existing_events = (
        store.read(STATUS_HISTORY)
        .filter(F.col("entidade") == PERMIT_ENTITY)
        .select(*join_keys)
        .distinct()
    )
    joined_events = candidate_events.dropna(subset="criado_em").join(
        existing_events.withColumn("faltava", F.lit(False)), join_keys, "left"
    )
    events = checkpoint(joined_events.fillna({"faltava": True}))
    with store.transaction() as transaction:
        missing_events = events.filter("faltava").withColumn(
            "entidade", F.lit(PERMIT_ENTITY)
        )
        append_events(
            transaction,
            missing_events,
            ["entidade_id", position_in("para_status", PERMIT_STATUSES)],
        )
    return events.withColumnRenamed("entidade_id", "permissao_id")
