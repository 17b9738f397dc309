"""Equipment views: list, detail page and fleet overview."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import DEFAULT_AS_OF
from keelwatch.functions.conditions import matches_filters
from keelwatch.functions.lists import coalesce_to_empty_array, collect_sorted_structs
from keelwatch.functions.text import mentions
from keelwatch.operators.ordering import with_row_numbers, top_n_per_group
from keelwatch.plans.backlog import with_open_order_count
from keelwatch.plans.health import load_or_compute_health, risk_class
from keelwatch.plans.telemetry import load_or_compute_daily_means
from keelwatch.schemas import EQUIPMENT, WORK_ORDERS
from keelwatch.signals import SIGNAL_COLUMNS
from keelwatch.sources.tables import Source, read_table, read_tables

# Minimum scores for the list screen's colour bands, five points lower than the risk class thresholds.
SCREEN_RISK_THRESHOLDS = {"BAIXO": 75, "MEDIO": 55, "ALTO": 35}


def search_machines(machines: DataFrame, term: str | None) -> DataFrame:
    return machines.filter(mentions(["tag", "nome"], term)) if term else machines


def equipment_health_view(
    spark: SparkSession,
    source: Source,
    *,
    gold: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    unit: str | None = None,
    risk: str | None = None,
    term: str | None = None,
) -> DataFrame:
    """Return machines with their risk and open order count, ranked by ascending health score with nulls last.

    Scores are read from the store at `gold` if given, otherwise recomputed. `risco_tela` is the risk class used for
    display, and `atualizado_em` is the latest score timestamp, repeated on every row.
    """
    equipment, orders = read_tables(spark, source, EQUIPMENT, WORK_ORDERS)
    health = load_or_compute_health(spark, source, gold, as_of)
    machines = search_machines(equipment, term).select("tag", "nome", "unidade")
    filtered = machines.join(
        health.select(
            "tag", "health_score", "risco", "prob_falha_30d", "atualizado_em"
        ),
        "tag",
        "left",
    ).filter(matches_filters(unidade=unit, risco=risk))
    sort_order = [F.asc_nulls_last("health_score"), "tag"]
    ranked = with_row_numbers(
        with_open_order_count(filtered, orders, "os_abertas"), sort_order, "posicao"
    )
    return ranked.select(
        "tag",
        "posicao",
        "nome",
        "unidade",
        "health_score",
        "risco",
        risk_class(F.col("health_score"), SCREEN_RISK_THRESHOLDS).alias("risco_tela"),
        "prob_falha_30d",
        "os_abertas",
        ranked.agg(F.max("atualizado_em")).scalar().alias("atualizado_em"),
    )


def equipment_detail_view(
    spark: SparkSession,
    source: Source,
    *,
    gold: str | None = None,
    tag: str | None = None,
    order_count: int = 20,
) -> DataFrame:
    """Build the detail view for one or all machines: master data, daily trend and latest orders.

    `tendencia` holds the daily means, oldest first, and `ordens` the latest orders of any status. Both default to
    an empty array rather than null.
    """
    equipment, orders = read_tables(spark, source, EQUIPMENT, WORK_ORDERS)
    daily_means = load_or_compute_daily_means(spark, source, gold)
    trends = daily_means.groupBy("tag").agg(
        collect_sorted_structs(["data", *SIGNAL_COLUMNS], by=["data"]).alias(
            "tendencia"
        )
    )

    order_columns = ["id", "numero", "status", "data_abertura"]
    machine_orders = orders.select(
        F.col("equipamento_tag").alias("tag"), *order_columns
    )
    latest_orders = top_n_per_group(
        machine_orders, ["tag"], [F.desc("data_abertura"), F.desc("id")], order_count
    )
    orders_by_machine = latest_orders.groupBy("tag").agg(
        collect_sorted_structs(order_columns, by=["posicao"]).alias("ordens")
    )
    return (
        equipment.filter(matches_filters(tag=tag))
        .join(trends, "tag", "left")
        .join(orders_by_machine, "tag", "left")
        .select(
            "tag",
            "nome",
            "unidade",
            coalesce_to_empty_array("tendencia"),
            coalesce_to_empty_array("ordens"),
        )
    )


def fleet_composition(spark: SparkSession, source: Source) -> DataFrame:
    """Count machines per unit and type, with the units numbered alphabetically.

    The collation is case- and accent-insensitive. Null units and types form their own groups.
    """
    counts = (
        read_table(spark, source, EQUIPMENT)
        .groupBy("unidade", "tipo")
        .agg(F.count("*").alias("equipamentos"))
    )
    units = counts.select("unidade").dropna().distinct()
    ranked_units = with_row_numbers(
        units, [F.collate("unidade", "UNICODE_CI_AI"), "unidade"], "position"
    )
    return counts.join(ranked_units, "unidade", "left").select(
        *counts.columns, F.col("position").cast("int").alias("posicao_unidade")
    )
