"""Generate predictive work orders from equipment health findings.

The application keeps writing to its orders table, so these jobs never copy it. Generated orders are stored
separately, and `with_store_overlay` overlays them on the source's current data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import ORDER_ENTITY, PREDICTIVE_ORIGIN
from keelwatch.functions.clock import DEFAULT_AS_OF
from keelwatch.functions.conditions import lookup
from keelwatch.functions.status import is_open
from keelwatch.jobs.gold import latest_arrival, refresh_gold
from keelwatch.operators.ordering import first_per_group, with_row_numbers
from keelwatch.operators.skew import join_dimension
from keelwatch.plans.health import load_or_compute_health
from keelwatch.plans.panel import get_latest_kpis
from keelwatch.plans.people import filter_active_by_role
from keelwatch.schemas import (
    ADDED_ROW_TABLES,
    EQUIPMENT,
    EQUIPMENT_HEALTH,
    PEOPLE,
    STATUS_HISTORY,
    UNIT_KPIS,
    WORK_ORDERS,
)
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table, read_tables, with_store_overlay
from keelwatch.workflow.identity import highest_id, number_for, with_new_ids

# Rows overlaid on a table that the application still writes get ids above this offset, which its sequences never reach.
GENERATED_ID_OFFSET = 10**15

PRIORITY_BY_RISK = {"CRITICO": "P1", "ALTO": "P2", "MEDIO": "P3", "BAIXO": "P4"}

# Text templates for predictive orders, and default findings for machines without a health score.
TITLE_TEMPLATE = "Manutenção preditiva — %s"
DESCRIPTION_TEMPLATE = "OS gerada a partir do health score calculado no Lakehouse (score %s, risco %s). Recomendação: %s."
AUDIT_COMMENT = "Criada a partir do insight do Lakehouse (synced table)"
UNSCORED_DEFAULTS = {
    "score": "—",
    "risco": "MEDIO",
    "principal_sinal": "desvio de comportamento",
    "recomendacao": "inspecionar o equipamento",
}


def draft_orders(machines: DataFrame, health: DataFrame) -> DataFrame:
    """Build a draft predictive order for each machine, including its risk level in `risco`."""
    findings = health.withColumn("score", F.col("health_score").cast("string")).select(
        "tag", *UNSCORED_DEFAULTS
    )
    enriched = (
        machines.select("tag", "unidade")
        .join(findings, "tag", "left")
        .fillna(UNSCORED_DEFAULTS)
    )
    return enriched.select(
        F.col("tag").alias("equipamento_tag"),
        "unidade",
        F.lit("PREDITIVA").alias("tipo"),
        lookup(F.col("risco"), PRIORITY_BY_RISK).alias("prioridade"),
        F.lit("ABERTA").alias("status"),
        F.lit(PREDICTIVE_ORIGIN).alias("origem"),
        F.format_string(TITLE_TEMPLATE, "principal_sinal").alias("titulo"),
        F.format_string(DESCRIPTION_TEMPLATE, "score", "risco", "recomendacao").alias(
            "descricao"
        ),
        "risco",
    )


def predictive_orders(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    gold: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tag: str | None = None,
    requester: int | None = None,
) -> DataFrame:
    """Create a predictive order for each at-risk machine without an open one, and return the new orders.

    The risk level determines the priority, and the diagnosis fills in the title and description. Unscored machines
    default to medium risk because they are unmonitored. If `tag` is given, only that machine is considered,
    regardless of risk. Orders are attributed to `requester`, by default the active planner with the lowest id, and
    are only created if that person is active. Each order is committed together with its audit row.
    """
    store = Store(spark, target)
    equipment, people, existing_orders = read_tables(
        spark, with_store_overlay(source, store), EQUIPMENT, PEOPLE, WORK_ORDERS
    )
    open_predictive_orders = existing_orders.filter(
        is_open() & (F.col("origem") == PREDICTIVE_ORIGIN)
    )
    open_order_tags = open_predictive_orders.select(
        F.col("equipamento_tag").alias("tag")
    ).distinct()
    machines = equipment.dropna(subset="unidade").join(
        open_order_tags, "tag", "left_anti"
    )
    needs_order = (
        F.col("risco") != "BAIXO" if tag is None else F.col("equipamento_tag") == tag
    )
    explicit_requester = people.filter(F.col("ativo") & (F.col("id") == requester))
    eligible_requesters = (
        filter_active_by_role(people, "PLANEJADOR")
        if requester is None
        else explicit_requester
    )
    drafts = (
        draft_orders(machines, load_or_compute_health(spark, source, gold, as_of))
        .filter(needs_order)
        .drop("risco")
        .withColumn("solicitante_id", eligible_requesters.agg(F.min("id")).scalar())
        .dropna(subset="solicitante_id")
    )

    now = F.lit(as_of)
    metadata_columns = {
        "numero": number_for(WORK_ORDERS, F.col("id"), now),
        "data_abertura": now,
        "version": F.lit(1),
        "atualizado_em": now,
    }
    first_id = _highest_order_id(store, source) + 1
    orders = with_row_numbers(
        drafts, ["prioridade", "equipamento_tag"], "id", start=first_id
    ).withColumns(metadata_columns)
    audit_events = orders.select(
        (F.col("id") + GENERATED_ID_OFFSET).alias("id"),
        F.lit(ORDER_ENTITY).alias("entidade"),
        F.col("id").alias("entidade_id"),
        F.col("status").alias("para_status"),
        F.col("solicitante_id").alias("usuario_id"),
        F.lit(AUDIT_COMMENT).alias("comentario"),
        now.alias("criado_em"),
    )
    if store.exists(STATUS_HISTORY):
        audit_events = with_new_ids(
            audit_events, store, STATUS_HISTORY, ["entidade_id"]
        )
    with store.transaction() as transaction:
        for table, df in {WORK_ORDERS: orders, STATUS_HISTORY: audit_events}.items():
            transaction.append(ADDED_ROW_TABLES[table.name], df)
            if store.exists(table):
                transaction.append(table, df)
    return orders.select("equipamento_tag", "id", *drafts.columns[1:])


def daily_maintenance_loop(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime | None = None,
    requester: int | None = None,
) -> DataFrame:
    """Run the daily pipeline on the live orders: refresh the gold tables, then create predictive orders from them.

    Each run reads the source's current orders plus those created by earlier runs. Returns every machine assigned to
    a unit with its health score, its unit's backlog and MTTR, and the latest order generated for it.
    """
    store = Store(spark, target)
    as_of = as_of or latest_arrival(store, with_store_overlay(source, store))
    refresh_gold(
        spark, with_store_overlay(source, store), target=store.root, as_of=as_of
    )
    predictive_orders(
        spark,
        source,
        target=store.root,
        gold=store.root,
        as_of=as_of,
        requester=requester,
    )
    store.refresh()

    comments = store.read(ADDED_ROW_TABLES[STATUS_HISTORY.name]).selectExpr(
        "entidade_id AS id", "comentario"
    )
    latest_orders = first_per_group(
        store.read(ADDED_ROW_TABLES[WORK_ORDERS.name]),
        ["equipamento_tag"],
        [F.desc("id")],
    )
    orders = latest_orders.join(comments, "id").selectExpr(
        "equipamento_tag AS tag",
        "id AS ordem_id",
        "data_abertura",
        "prioridade",
        "solicitante_id",
        "comentario",
    )
    health = store.read(EQUIPMENT_HEALTH).select(
        "tag", "health_score", "os_corretivas_abertas"
    )
    kpis = get_latest_kpis(store.read(UNIT_KPIS)).select(
        "unidade", "backlog_os", "mttr_horas"
    )
    machines = read_table(spark, with_store_overlay(source, store), EQUIPMENT).dropna(
        subset="unidade"
    )
    enriched = join_dimension(
        machines.join(health, "tag", "left").join(orders, "tag", "left"),
        kpis,
        "unidade",
    )
    return enriched.select(
        "tag", "unidade", *health.columns[1:], *kpis.columns[1:], *orders.columns[1:]
    )


def _highest_order_id(store: Store, source: Source) -> int:
    """Return the id high-water mark: from the store's sequence if it owns the orders, else from the reserved range."""
    if store.exists(WORK_ORDERS):
        return highest_id(store, WORK_ORDERS)
    max_generated_id = (
        read_table(store.spark, source, WORK_ORDERS)
        .filter(F.col("id") > GENERATED_ID_OFFSET)
        .agg(F.max("id"))
    )
    return max(
        max_generated_id.first()[0] or GENERATED_ID_OFFSET,
        store.peak(ADDED_ROW_TABLES[WORK_ORDERS.name], WORK_ORDERS.name),
    )
