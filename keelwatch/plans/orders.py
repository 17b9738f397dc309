"""Work order views: lists, searches, lookups, timelines and detail records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import ORDER_ENTITY, PERMIT_ENTITY, PERMIT_IN_PROGRESS
from keelwatch.functions.clock import DEFAULT_AS_OF, SECOND
from keelwatch.functions.conditions import matches_filters, is_in
from keelwatch.functions.lists import coalesce_to_empty_array, collect_sorted_structs
from keelwatch.functions.status import is_open, needs_lockout
from keelwatch.functions.text import mentions
from keelwatch.operators.ordering import (
    OrderedGroups,
    first_per_group,
    top_n,
    top_n_per_group,
)
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import (
    detect_hot_keys_in_sample,
    sample_keys,
    prefilter_by_ids,
)
from keelwatch.plans.audit import ENTITY_KEY, EVENT_ORDER
from keelwatch.plans.people import with_person_name
from keelwatch.schemas import (
    APP_REQUESTS,
    EQUIPMENT,
    LOCKOUTS,
    PEOPLE,
    STATUS_HISTORY,
    WORK_ORDERS,
    WORK_PERMITS,
)
from keelwatch.sources.tables import Source, read_table, read_tables

# Default search terms for order titles.
COMMON_TERMS = (
    "vibração",
    "vazamento",
    "filtro",
    "rolamento",
    "calibração",
    "turbogerador",
)

ORDER_DETAIL_COLUMNS = (
    *(
        "registro",
        "id",
        "ordem_id",
        "permissao_id",
        "pessoa_nome",
        "momento",
        "numero",
        "status",
        "version",
    ),
    *("equipamento_tag", "unidade", "prioridade", "titulo"),
    *("aprovador_nome", "medidas_controle", "comentario_decisao"),
    *("cadeado_numero", "ponto_isolamento", "tipo_energia", "removido_em"),
    *("de_status", "para_status", "comentario"),
)


def newest_first() -> list[Column]:
    return [F.desc("data_abertura"), F.desc("id")]


def with_permit_in_progress(
    orders: DataFrame, permits: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Add `pt_ativa`, each order's latest in-progress permit.

    If `at_most` bounds the number of orders, permits are prefiltered to those orders as they are read.
    """
    permit_struct = F.struct("id", "numero", "status", "tipo").alias("pt_ativa")
    candidates = permits.filter(is_in("status", PERMIT_IN_PROGRESS)).select(
        F.col("ordem_id").alias("id"), permit_struct
    )
    if at_most is not None:
        candidates = prefilter_by_ids(candidates, orders.select("id"), at_most)
    return orders.join(
        first_per_group(candidates, ["id"], [F.desc("pt_ativa.id")]), "id", "left"
    )


def order_serving_view(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich orders with their requester, assignee and machine names and their in-progress permit.

    Orders with an unknown requester are excluded. `pt_ativa` is the latest in-progress permit, or null if there
    is none.
    """
    orders, people, equipment, permits = read_tables(
        spark, source, WORK_ORDERS, PEOPLE, EQUIPMENT, WORK_PERMITS
    )
    machines = equipment.select(
        F.col("tag").alias("equipamento_tag"), F.col("nome").alias("equipamento_nome")
    )
    enriched = with_person_name(
        with_person_name(orders, people, "solicitante_id", "inner"),
        people,
        "responsavel_id",
    )
    return with_permit_in_progress(
        enriched.join(machines, "equipamento_tag", "left"), permits
    ).select(
        "id",
        "numero",
        "status",
        "titulo",
        "solicitante_nome",
        "responsavel_nome",
        "equipamento_nome",
        "pt_ativa",
    )


def order_list(
    spark: SparkSession,
    source: Source,
    *,
    status: str | None = None,
    unit: str | None = None,
    priority: str | None = None,
    tag: str | None = None,
    term: str | None = None,
    page: int = 1,
    page_size: int = 25,
) -> DataFrame:
    """Return one page of the order list, newest first, with the total match count and page count.

    Filters set to None are ignored. `term` is matched case-insensitively against number, title and tag, and supports
    SQL wildcards. Pagination is applied before any join, so names and permits are looked up only for the requested
    page. Rows include all order columns, so they can be used to build an update. An empty page is returned as a
    single row with only `total` and `paginas` populated.
    """
    orders, people, permits = read_tables(
        spark, source, WORK_ORDERS, PEOPLE, WORK_PERMITS
    )
    matches = orders.filter(
        matches_filters(
            status=status, unidade=unit, prioridade=priority, equipamento_tag=tag
        )
    )
    if term:
        matches = matches.filter(
            mentions(["numero", "titulo", "equipamento_tag"], term, wildcards=True)
        )
    page_keys = top_n(
        matches.select("id", "data_abertura"),
        newest_first(),
        page_size,
        offset=(page - 1) * page_size,
    )
    page_keys, metrics = checkpoint_with_metrics(
        page_keys.select(F.col("posicao").cast("long"), "id"), rows=F.count("*")
    )
    page_df = prefilter_by_ids(orders, page_keys.select("id"), at_most=page_size)
    page_df = page_df.join(
        with_permit_in_progress(page_keys, permits, at_most=page_size), "id"
    )
    page_df = with_person_name(
        with_person_name(page_df, people, "solicitante_id"), people, "responsavel_id"
    )
    page_df = page_df.select(
        "posicao", *orders.columns, "solicitante_nome", "responsavel_nome", "pt_ativa"
    )
    total = matches.agg(F.count("*").alias("total"))
    page_with_total = (
        page_df.withColumn("total", total.scalar())
        if metrics["rows"]
        else union_all([page_df, total])
    )
    return page_with_total.withColumn("paginas", F.ceil(F.col("total") / page_size))


def order_list_page(spark: SparkSession, source: Source, *, page: int = 2) -> DataFrame:
    """Return one page of a saved `order_list` view: the main columns of completed orders matching "bomba" (pump)."""
    page_df = order_list(
        spark, source, status="CONCLUIDA", term="bomba", page=page
    ).dropna(subset="id")
    order_columns = [
        "posicao",
        "id",
        "numero",
        "titulo",
        "data_abertura",
        "solicitante_nome",
        "responsavel_nome",
    ]
    return page_df.select(
        *order_columns, F.col("pt_ativa.numero").alias("pt_numero"), "total", "paginas"
    )


def order_title_search(
    spark: SparkSession,
    source: Source,
    *,
    terms: Sequence[str] = COMMON_TERMS,
    count: int = 50,
) -> DataFrame:
    """For each term, find the latest orders whose title contains it, using a single pass for all terms.

    Substring matching is case-insensitive but accent-sensitive.
    """
    order_columns = ["id", "numero", "titulo", "data_abertura"]
    matched_terms = F.array(
        *(F.when(mentions(["titulo"], term), term) for term in dict.fromkeys(terms))
    )
    matches = read_table(spark, source, WORK_ORDERS).select(
        F.explode(matched_terms).alias("termo"), *order_columns
    )
    latest_matches = top_n_per_group(
        matches.filter(F.col("termo").isNotNull()), ["termo"], newest_first(), count
    )
    return latest_matches.select("termo", "posicao", *order_columns)


def fetch_orders(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per distinct non-null `ordem_id` in `ids`, with `encontrada` and the order's main columns."""
    requested_ids = (
        ids.select("ordem_id").filter(F.col("ordem_id").isNotNull()).distinct()
    )
    return requested_ids.join(orders, F.col("ordem_id") == F.col("id"), "left").select(
        "ordem_id",
        F.col("id").isNotNull().alias("encontrada"),
        "numero",
        "equipamento_tag",
        "status",
        "titulo",
        "descricao",
        "version",
    )


def order_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Fetch the orders referenced in the request queue, flagging ids that don't exist."""
    return fetch_orders(*read_tables(spark, source, WORK_ORDERS, APP_REQUESTS))


def order_timeline(
    spark: SparkSession, source: Source, *, order_id: int | None = None
) -> DataFrame:
    """Combine order and permit audit events into a numbered timeline for one or all orders.

    Includes lockout events. Excludes events for orders and permits that no longer exist.
    """
    orders, permits, history, people = read_tables(
        spark, source, WORK_ORDERS, WORK_PERMITS, STATUS_HISTORY, PEOPLE
    )
    order_ids = orders.filter(matches_filters(id=order_id)).select(
        F.col("id").alias("ordem_id")
    )
    order_keys = order_ids.select(
        F.lit(ORDER_ENTITY).alias("entidade"),
        F.col("ordem_id").alias("entidade_id"),
        "ordem_id",
    )
    permit_keys = permits.join(order_ids, "ordem_id", "left_semi").select(
        F.lit(PERMIT_ENTITY), "id", "ordem_id"
    )
    entity_to_order = order_keys.union(permit_keys)
    # Sample before the join to avoid shuffling the full audit log just to detect hot keys.
    is_hot = detect_hot_keys_in_sample(
        sample_keys(history.select(*ENTITY_KEY)).join(entity_to_order, ENTITY_KEY),
        ["ordem_id"],
    )
    events = history.drop("comentario").join(entity_to_order, ENTITY_KEY)
    numbered_events = OrderedGroups(["ordem_id"], EVENT_ORDER, is_hot).positions(events)
    return with_person_name(numbered_events, people, "usuario_id").select(
        F.col("id").alias("evento_id"),
        "ordem_id",
        "posicao",
        "entidade",
        "entidade_id",
        "de_status",
        "para_status",
        "usuario_nome",
        "criado_em",
    )


def order_detail_view(
    spark: SparkSession, source: Source, *, order_id: int | None = None
) -> DataFrame:
    """Build the detail record for one or all orders, with nested permits and their lockouts.

    Permits are sorted newest first and lockouts oldest first. Each record is a single row, so it must fit in memory;
    `order_case_file` provides a more detailed alternative as flat rows.
    """
    orders, permits, lockouts, people = read_tables(
        spark, source, WORK_ORDERS, WORK_PERMITS, LOCKOUTS, PEOPLE
    )
    if order_id is not None:
        permits = permits.filter(F.col("ordem_id") == order_id)
        lockouts = lockouts.join(
            permits.select(F.col("id").alias("permissao_id")),
            "permissao_id",
            "left_semi",
        )
    lockout_fields = ["id", "cadeado_numero", "aplicado_por_nome", "removido_em"]
    lockouts_by_permit = (
        with_person_name(lockouts, people, "aplicado_por", "inner")
        .groupBy("permissao_id")
        .agg(collect_sorted_structs(lockout_fields, by=["id"]).alias("bloqueios"))
    )
    permit_fields = [
        "id",
        "numero",
        "status",
        "aprovador_nome",
        needs_lockout().alias("requer_loto"),
    ]
    permits_by_order = (
        with_person_name(permits, people, "aprovador_id")
        .join(lockouts_by_permit, F.col("id") == F.col("permissao_id"), "left")
        .groupBy("ordem_id")
        .agg(
            collect_sorted_structs(
                [*permit_fields, coalesce_to_empty_array("bloqueios")],
                by=["id"],
                ascending=False,
            ).alias("permissoes")
        )
    )
    return (
        orders.filter(matches_filters(id=order_id))
        .join(permits_by_order, F.col("id") == F.col("ordem_id"), "left")
        .select("id", "numero", "status", coalesce_to_empty_array("permissoes"))
    )


def order_case_file(
    spark: SparkSession, source: Source, *, order_id: int | None = None
) -> DataFrame:
    """Export one or all orders and their related records as one flat row per order, permit, lockout and audit event.

    `registro` is the record type, `pessoa_nome` the requester or actor, and `momento` the timestamp. Includes the
    versions needed for edits and decisions, decision reasons, isolation points and audit comments. Rows aren't
    aggregated per order, so an order can have any number of them. Lockouts applied by an unknown person are excluded.
    """
    orders, permits, lockouts, history = read_tables(
        spark, source, WORK_ORDERS, WORK_PERMITS, LOCKOUTS, STATUS_HISTORY
    )
    orders = orders.filter(matches_filters(id=order_id)).withColumn(
        "ordem_id", F.col("id")
    )
    permits = permits.join(
        orders.select("ordem_id"), "ordem_id", "left_semi"
    ).withColumn("permissao_id", F.col("id"))
    permit_keys = permits.select("ordem_id", "permissao_id")
    entity_to_order = union_all(
        df.withColumns(
            {"entidade": F.lit(entity), "entidade_id": F.col(df.columns[-1])}
        )
        for entity, df in {
            ORDER_ENTITY: orders.select("ordem_id"),
            PERMIT_ENTITY: permit_keys,
        }.items()
    )
    record_sources = {
        "ordem": (orders, "solicitante_id", "data_abertura"),
        "permissao": (permits, "solicitante_id", "criada_em"),
        "bloqueio": (
            lockouts.join(permit_keys, "permissao_id"),
            "aplicado_por",
            "aplicado_em",
        ),
        "evento": (
            history.join(entity_to_order, ENTITY_KEY),
            "usuario_id",
            "criado_em",
        ),
    }
    records = union_all(
        df.withColumns(
            {
                "registro": F.lit(record_type),
                "pessoa_id": F.col(person_column),
                "momento": F.col(timestamp_column),
            }
        )
        for record_type, (df, person_column, timestamp_column) in record_sources.items()
    )
    people = read_table(spark, source, PEOPLE)
    enriched = with_person_name(
        with_person_name(records, people, "pessoa_id"), people, "aprovador_id"
    )
    return enriched.filter("registro != 'bloqueio' OR pessoa_nome IS NOT NULL").select(
        *ORDER_DETAIL_COLUMNS
    )


def stale_orders_queue(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    idle_seconds: int = 20,
    count: int = 10,
) -> DataFrame:
    """List the least recently updated open orders, with their in-progress permit."""
    orders, permits = read_tables(spark, source, WORK_ORDERS, WORK_PERMITS)
    order_columns = ["id", "status", "unidade", "equipamento_tag", "atualizado_em"]
    stale_orders = orders.filter(
        is_open() & (F.col("atualizado_em") < as_of - idle_seconds * SECOND)
    ).select(*order_columns)
    queue = checkpoint(top_n(stale_orders, ["atualizado_em", "id"], count))
    return with_permit_in_progress(queue, permits, at_most=count).select(
        "posicao",
        *order_columns,
        F.col("pt_ativa.id").alias("pt_id"),
        F.col("pt_ativa.status").alias("pt_status"),
    )
