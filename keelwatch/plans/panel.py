"""Metrics and chart data for the operations dashboard."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import ORDER_STATUSES, PERMIT_ACTIVE, PERMIT_IN_PROGRESS
from keelwatch.functions.clock import (
    DAY,
    DEFAULT_AS_OF,
    trailing_dates,
    local_date,
    start_of_day,
)
from keelwatch.functions.conditions import bucketize, is_in, position_in
from keelwatch.functions.status import is_concluded, is_open
from keelwatch.operators.ordering import first_per_group, top_n
from keelwatch.operators.reshape import explode_variants, union_all
from keelwatch.plans.health import load_or_compute_health
from keelwatch.plans.kpis import unit_kpi_history
from keelwatch.schemas import EQUIPMENT, UNIT_KPIS, WORK_ORDERS, WORK_PERMITS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table, read_tables

LOCAL_ZONE = "America/Sao_Paulo"

# Minimum availability percentage for each colour band on a unit's card; anything lower is "bad".
AVAILABILITY_THRESHOLDS = {"good": 95, "warning": 90}

LIVE_COUNTERS = (
    "os_abertas",
    "os_em_execucao",
    "os_p1_abertas",
    "pts_aguardando_aprovacao",
    "pts_ativas",
    "os_concluidas_7d",
)


def panel_live_counts(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dashboard's six live counters in one row, scanning orders and permits once each.

    Counts open, running and open P1 orders, orders completed in the last week, permits pending approval,
    and permits that are approved or running.
    """
    orders, permits = read_tables(spark, source, WORK_ORDERS, WORK_PERMITS)
    is_recently_completed = is_concluded() & (F.col("data_conclusao") > as_of - 7 * DAY)
    order_flags = orders.filter(is_open() | is_recently_completed).select(
        is_open().alias("os_abertas"),
        (F.col("status") == "EM_EXECUCAO").alias("os_em_execucao"),
        (is_open() & (F.col("prioridade") == "P1")).alias("os_p1_abertas"),
        is_recently_completed.alias("os_concluidas_7d"),
    )
    permit_flags = permits.filter(is_in("status", PERMIT_IN_PROGRESS)).select(
        (F.col("status") == "SOLICITADA").alias("pts_aguardando_aprovacao"),
        is_in("status", PERMIT_ACTIVE).alias("pts_ativas"),
    )
    return union_all([order_flags, permit_flags]).agg(
        *(F.count_if(name).alias(name) for name in LIVE_COUNTERS)
    )


def as_percent(value: Column) -> Column:
    """Normalise to a percentage, treating values of at most 1 as fractions."""
    return F.when(value <= 1, value * 100).otherwise(value)


def availability_band(percent: Column) -> Column:
    return F.coalesce(
        bucketize(percent, AVAILABILITY_THRESHOLDS, below="bad"), F.lit("unknown")
    )


def get_latest_kpis(kpis: DataFrame) -> DataFrame:
    return first_per_group(kpis, ["unidade"], [F.desc("data_referencia")])


def build_unit_cards(kpis: DataFrame) -> DataFrame:
    """Return the latest KPI row for each unit, with its availability band."""
    availability = as_percent(F.col("disponibilidade_pct"))
    return get_latest_kpis(kpis).select(
        "unidade",
        "data_referencia",
        availability.alias("disponibilidade_pct"),
        availability_band(availability).alias("faixa"),
        "mttr_horas",
        "backlog_os",
    )


def panel_unit_cards(
    spark: SparkSession,
    source: Source,
    *,
    gold: str | None = None,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each unit's latest KPIs, with its availability banded as good, warning or bad.

    KPIs are read from the store at `gold` if given; otherwise their history is computed from the source.
    """
    kpis = (
        Store(spark, gold).read(UNIT_KPIS)
        if gold
        else unit_kpi_history(spark, source, as_of=as_of)
    )
    return build_unit_cards(kpis)


def get_least_healthy_machines(health: DataFrame, count: int = 5) -> DataFrame:
    return top_n(health, ["health_score", "tag"], count)


def panel_worst_equipment(
    spark: SparkSession, source: Source, *, gold: str | None = None, count: int = 5
) -> DataFrame:
    """Return the machines with the lowest health scores, each with its most severe signal."""
    health_columns = ["health_score", "risco", "principal_sinal"]
    least_healthy = get_least_healthy_machines(
        load_or_compute_health(spark, source, gold).select("tag", *health_columns),
        count,
    )
    enriched = least_healthy.join(read_table(spark, source, EQUIPMENT), "tag", "left")
    return enriched.select("posicao", "tag", "nome", "unidade", *health_columns)


def orders_opened_closed_daily(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
    zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count the orders opened and closed on each of the last `days` days, including days with no activity.

    Days are calendar days in `zone`, the crews' local time zone, regardless of the session time zone.
    """
    end_date = as_of.astimezone(ZoneInfo(zone)).date()
    start_date = end_date - (days - 1) * DAY
    # Filter on the raw columns for predicate pushdown. A one-day margin covers any UTC offset.
    lower_bound = start_of_day(start_date) - DAY
    orders = read_table(spark, source, WORK_ORDERS)
    recent_orders = orders.filter(
        (F.col("data_abertura") >= lower_bound)
        | (F.col("data_conclusao") >= lower_bound)
    )
    events = recent_orders.select(
        explode_variants(
            {"data": local_date(column, zone), "opens": column == "data_abertura"}
            for column in ("data_abertura", "data_conclusao")
        )
    )
    date_spine = spark.range(1, numPartitions=1).select(
        F.explode(trailing_dates(end_date, days)).alias("data")
    )
    return (
        union_all(
            [events.filter(F.col("data").between(start_date, end_date)), date_spine]
        )
        .groupBy("data")
        .agg(
            F.count_if("opens").alias("abertas"),
            F.count_if(~F.col("opens")).alias("concluidas"),
        )
    )


def orders_by_status(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30
) -> DataFrame:
    """Return each status with its workflow position, total order count and dashboard count (open or recent orders)."""
    is_on_dashboard = is_open() | (F.col("data_abertura") > as_of - days * DAY)
    return (
        read_table(spark, source, WORK_ORDERS)
        .groupBy("status")
        .agg(
            F.count("*").alias("total"), F.count_if(is_on_dashboard).alias("no_painel")
        )
        .select(
            "status",
            position_in("status", ORDER_STATUSES).alias("posicao"),
            "total",
            "no_painel",
        )
    )
