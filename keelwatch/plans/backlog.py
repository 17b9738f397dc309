"""Maintenance backlog and repair time metrics by unit, status and machine."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import PREDICTIVE_ORIGIN, URGENT_PRIORITIES
from keelwatch.functions.clock import (
    DEFAULT_AS_OF,
    HOUR,
    to_micros,
    micros_between,
    subtract_years,
)
from keelwatch.functions.conditions import is_in
from keelwatch.functions.numbers import decimal_mean
from keelwatch.functions.status import is_concluded, is_corrective, is_open
from keelwatch.operators.ordering import top_n
from keelwatch.schemas import WORK_ORDERS
from keelwatch.sources.tables import Source, read_table


def with_open_order_count(
    machines: DataFrame, orders: DataFrame, output_col: str
) -> DataFrame:
    """Add each machine's open order count as `output_col`."""
    counts = (
        orders.filter(is_open())
        .groupBy(F.col("equipamento_tag").alias("tag"))
        .agg(F.count("*").alias(output_col))
    )
    return machines.join(counts, "tag", "left").fillna(0, [output_col])


def filter_timed_repairs(orders: DataFrame) -> DataFrame:
    """Return the completed orders that have both a start and an end timestamp."""
    return orders.filter(
        is_concluded()
        & F.col("data_inicio").isNotNull()
        & F.col("data_conclusao").isNotNull()
    )


def backlog_by_unit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each unit's open, urgent and in-progress orders, and those generated from health scores.

    `criticas` counts open orders with priority P1 or P2. Orders generated from health scores are counted
    regardless of status.
    """
    orders = read_table(spark, source, WORK_ORDERS)
    return orders.groupBy("unidade").agg(
        F.count_if(is_open()).alias("backlog"),
        F.count_if(is_open() & (F.col("prioridade") == "P1")).alias("p1_abertas"),
        F.count_if(is_open() & is_in("prioridade", URGENT_PRIORITIES)).alias(
            "criticas"
        ),
        F.count_if(F.col("status") == "EM_EXECUCAO").alias("em_execucao"),
        F.count_if(F.col("origem") == PREDICTIVE_ORIGIN).alias(
            "geradas_pelo_lakehouse"
        ),
    )


def backlog_mttr_by_equipment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each machine's open order count and the mean recorded downtime of its corrective orders in any status."""
    orders = read_table(spark, source, WORK_ORDERS)
    return orders.groupBy("equipamento_tag").agg(
        F.count_if(is_open()).alias("backlog"),
        decimal_mean(F.when(is_corrective(), F.col("horas_indisponivel"))).alias(
            "mttr"
        ),
    )


def slowest_repairs(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Rank machines by the mean duration of their completed orders, longest first.

    Unlike the other repair time metrics, this `mttr` uses elapsed hours from start to end rather than manually
    recorded downtime.
    """
    repairs = filter_timed_repairs(read_table(spark, source, WORK_ORDERS))
    # Integer microseconds sum exactly, so ties between machines are deterministic across runs.
    mean_hours = F.avg(micros_between("data_inicio", "data_conclusao")) / to_micros(
        HOUR
    )
    machines = repairs.groupBy("equipamento_tag").agg(
        mean_hours.alias("mttr"), F.count("*").alias("ordens")
    )
    return top_n(machines, [F.desc("mttr"), "equipamento_tag"], count).select(
        "posicao", *machines.columns
    )


def unit_status_downtime(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    years: int = 3
) -> DataFrame:
    """Return the count and mean downtime of orders opened in the last `years` years, per unit and status."""
    orders = read_table(spark, source, WORK_ORDERS).filter(
        F.col("data_abertura") > subtract_years(as_of, years)
    )
    return orders.groupBy("unidade", "status").agg(
        F.count("*").alias("ordens"),
        decimal_mean(F.col("horas_indisponivel")).alias("media_horas"),
    )
