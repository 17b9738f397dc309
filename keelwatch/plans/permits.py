"""Serving views for the permit screens, and safety reports on permits and lockouts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import PERMIT_ACTIVE, PERMIT_TERMINAL_STATUSES, PERMIT_IN_PROGRESS
from keelwatch.functions.clock import DAY, DEFAULT_AS_OF, hours_between
from keelwatch.functions.conditions import matches_filters, first_match, is_in
from keelwatch.functions.status import is_locked, needs_lockout
from keelwatch.functions.text import parse_json_string_array, mentions
from keelwatch.operators.ordering import OrderedGroups, top_n, top_n_per_group
from keelwatch.operators.scratch import checkpoint_with_metrics
from keelwatch.plans.people import with_person_name
from keelwatch.schemas import LOCKOUTS, PEOPLE, WORK_ORDERS, WORK_PERMITS
from keelwatch.sources.tables import Source, read_table, read_tables

# Maps each permit board column to the statuses it shows.
BOARD_COLUMNS = {
    "solicitadas": ("SOLICITADA",),
    "aprovadas": ("APROVADA",),
    "execucao": ("EM_EXECUCAO",),
    "finalizadas": PERMIT_TERMINAL_STATUSES,
}


def with_order_details(
    permits: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the number, title, machine and unit of each permit's work order."""
    order_details = orders.select(
        F.col("id").alias("ordem_id"),
        F.col("numero").alias("ordem_numero"),
        F.col("titulo").alias("ordem_titulo"),
        "equipamento_tag",
        "unidade",
    )
    return permits.join(order_details, "ordem_id", how)


def with_active_lockout_count(permits: DataFrame, lockouts: DataFrame) -> DataFrame:
    """Add `bloqueios_ativos`, the number of active lockouts for each permit."""
    active_by_permit = lockouts.filter(is_locked()).groupBy(
        F.col("permissao_id").alias("id")
    )
    counts = active_by_permit.agg(F.count("*").alias("bloqueios_ativos"))
    return permits.join(counts, "id", "left").fillna(0, ["bloqueios_ativos"])


def permit_serving_view(
    spark: SparkSession, source: Source, *, permit_id: int | None = None
) -> DataFrame:
    """Return one or all permits with order details, person names, parsed hazards and the active lockout count.

    As on all permit screens, permits with a missing order or requester are excluded. Each row includes the `version`
    that a decision request must supply. Individual lockouts are returned by `order_case_file`.
    """
    permits, orders, lockouts, people = read_tables(
        spark, source, WORK_PERMITS, WORK_ORDERS, LOCKOUTS, PEOPLE
    )
    enriched = with_order_details(
        with_active_lockout_count(
            permits.filter(matches_filters(id=permit_id)), lockouts
        ),
        orders,
    )
    return with_person_name(
        with_person_name(enriched, people, "solicitante_id", "inner"),
        people,
        "aprovador_id",
    ).select(
        "id",
        "numero",
        "tipo",
        "status",
        "version",
        "ordem_id",
        "ordem_numero",
        "ordem_titulo",
        "equipamento_tag",
        "unidade",
        "solicitante_id",
        "solicitante_nome",
        "criada_em",
        "aprovador_id",
        "aprovador_nome",
        "decidida_em",
        "comentario_decisao",
        F.coalesce(parse_json_string_array("riscos"), F.array()).alias("riscos"),
        "medidas_controle",
        "validade_horas",
        "validade_inicio",
        "validade_fim",
        needs_lockout().alias("requer_loto"),
        "bloqueios_ativos",
    )


def permit_list_recent(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    status: str | None = None,
    unit: str | None = None,
    days: int = 30,
    count: int = 200,
) -> DataFrame:
    """Return the latest permits. Without a status or unit filter, include only recent or in-progress permits."""
    permits, orders, people = read_tables(
        spark, source, WORK_PERMITS, WORK_ORDERS, PEOPLE
    )
    if status is None and unit is None:
        predicate = (F.col("criada_em") > as_of - days * DAY) | is_in(
            "status", PERMIT_IN_PROGRESS
        )
    else:
        predicate = matches_filters(status=status, unidade=unit)
    columns = [
        "id",
        "numero",
        "status",
        "criada_em",
        "ordem_numero",
        "equipamento_tag",
        "unidade",
        "solicitante_nome",
    ]
    filtered = with_person_name(
        with_order_details(permits, orders), people, "solicitante_id", "inner"
    ).filter(predicate)
    latest = top_n(
        filtered.select(*columns, "aprovador_id"),
        [F.desc("criada_em"), F.desc("id")],
        count,
    )
    return with_person_name(latest, people, "aprovador_id").select(
        "posicao", *columns, "aprovador_nome"
    )


def permit_search(
    spark: SparkSession, source: Source, *, term: str = " 100% "
) -> DataFrame:
    """Return permits whose number, order details or requester name contain the literal search term."""
    permits, orders, people = read_tables(
        spark, source, WORK_PERMITS, WORK_ORDERS, PEOPLE
    )
    search_columns = [
        "numero",
        "ordem_numero",
        "ordem_titulo",
        "equipamento_tag",
        "solicitante_nome",
    ]
    enriched = with_person_name(
        with_order_details(permits, orders), people, "solicitante_id", "inner"
    )
    return enriched.filter(mentions(search_columns, term.strip(" "))).select(
        "id", *search_columns
    )


def permit_board(
    spark: SparkSession, source: Source, *, finished_count: int = 12
) -> DataFrame:
    """Build each unit's permit board: one row per card, with its board column and position.

    Pending permits are sorted oldest first and running permits by expiry. Only the latest finished permits are
    returned, but `total_coluna` counts all of them.
    """
    permits, orders = read_tables(spark, source, WORK_PERMITS, WORK_ORDERS)
    sort_time = (
        F.when(F.col("status") == "SOLICITADA", F.col("criada_em"))
        .when(F.col("status") == "EM_EXECUCAO", F.col("validade_fim"))
        .otherwise(F.coalesce("decidida_em", "criada_em"))
    )
    board_column = first_match(
        {name: is_in("status", statuses) for name, statuses in BOARD_COLUMNS.items()}
    )
    cards = with_order_details(permits, orders).select(
        "id",
        "unidade",
        "numero",
        "status",
        board_column.alias("coluna"),
        sort_time.alias("moment"),
    )
    is_in_progress = is_in("status", PERMIT_IN_PROGRESS)
    cards, metrics = checkpoint_with_metrics(cards, live=F.count_if(is_in_progress))
    keys = ["unidade", "coluna"]

    in_progress = cards.filter(is_in_progress)
    groups = OrderedGroups.of(
        in_progress,
        keys,
        [F.asc_nulls_first("moment"), F.desc("id")],
        at_most=metrics["live"],
    )
    ranked = groups.positions(in_progress, size="total_coluna")

    finished = cards.filter(is_in("status", PERMIT_TERMINAL_STATUSES))
    latest = top_n_per_group(
        finished, keys, [F.desc("moment"), F.desc("id")], finished_count
    )
    totals = finished.groupBy(*keys).agg(F.count("*").alias("total_coluna"))
    return ranked.unionByName(latest.join(totals, keys)).select(
        "id", *keys, "posicao", "numero", "total_coluna"
    )


def permit_expiry(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return approved or running permits that have expired, with the hours since expiry."""
    permits, orders = read_tables(spark, source, WORK_PERMITS, WORK_ORDERS)
    expired = permits.filter(
        is_in("status", PERMIT_ACTIVE) & (F.col("validade_fim") < as_of)
    )
    hours_overdue = hours_between("validade_fim", F.lit(as_of)).alias("horas_vencida")
    return with_order_details(expired, orders, "left").select(
        "id",
        "numero",
        "status",
        "validade_fim",
        hours_overdue,
        "unidade",
        "equipamento_tag",
    )


def lockout_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Count active lockouts and flag safety violations for permits that are active or have an active lockout.

    `falta_loto` flags a permit that requires a lockout but has none active. `cadeado_esquecido` flags a permit in a
    terminal status that still has an active lockout.
    """
    permits, lockouts = read_tables(spark, source, WORK_PERMITS, LOCKOUTS)
    has_lockout = F.col("bloqueios_ativos") > 0
    in_scope = with_active_lockout_count(permits, lockouts).filter(
        is_in("status", PERMIT_ACTIVE) | has_lockout
    )
    return in_scope.select(
        "id",
        "status",
        "bloqueios_ativos",
        (needs_lockout() & ~has_lockout).alias("falta_loto"),
        (has_lockout & is_in("status", PERMIT_TERMINAL_STATUSES)).alias(
            "cadeado_esquecido"
        ),
    )


def permit_hazard_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and rejected permits by permit type and hazard.

    Permits with an empty or malformed hazard list are counted under a null hazard. Many permits share the same list,
    so they are pre-aggregated by list to avoid parsing it for every permit.
    """
    permits = read_table(spark, source, WORK_PERMITS)
    list_counts = permits.groupBy("tipo", "riscos").agg(
        F.count("*").alias("permissoes"),
        F.count_if(F.col("status") == "REJEITADA").alias("rejeitadas"),
    )
    hazards = list_counts.withColumn(
        "risco", F.explode_outer(F.array_distinct(parse_json_string_array("riscos")))
    )
    return hazards.groupBy("tipo", "risco").agg(
        *(F.sum(name).alias(name) for name in ("permissoes", "rejeitadas"))
    )
