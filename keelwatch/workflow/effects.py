"""Row changes and audit events derived from applied requests.

Every function accepts applied requests with any mix of actions, enriched with the `facts` they were validated
against. A request that creates a row already has the new id in `order_id`, `permit_id` or `bloqueio_id`. Multiple
changes to the same row are applied in `request_id` order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.clock import HOUR, to_micros, micros_between, add_interval
from keelwatch.functions.conditions import is_in, lookup
from keelwatch.functions.status import is_action
from keelwatch.operators.reshape import alias_columns, explode_variants
from keelwatch.schemas import HOURS, WORK_ORDERS, WORK_PERMITS
from keelwatch.workflow.identity import number_for

# Audit log comments generated by the application.
PERMIT_REQUESTED_COMMENT = "PT solicitada"
START_AUTHORISED_COMMENT = "Início autorizado pela %s"
ORDER_CANCELLED_COMMENT = "OS cancelada"
PADLOCK_APPLIED_COMMENT = "Cadeado %s em %s"
PADLOCK_REMOVED_COMMENT = "Cadeado %s removido"

# Events are logged in request order; `sequence` orders the events within a request.
EVENT_ORDER = ["request_id", "sequence", "entidade_id"]


def order_target_status() -> Column:
    """Return the order status set by an applied request, or null if the status is unchanged."""
    target_status = F.when(is_action(codes.TRANSITION_ORDER), F.col("para_status"))
    for action, (from_status, to_status) in codes.CASCADED_ORDER_TRANSITIONS.items():
        target_status = target_status.when(
            is_action(action) & (F.col("order_status") == from_status), to_status
        )
    return target_status


def permit_target_status() -> Column:
    """Return the status an applied request sets on the permit it references, or null if it sets none."""
    return lookup(F.col("acao"), codes.PERMIT_STATUS_BY_ACTION)


def approval_expiry() -> Column:
    """Return the permit's expiry time for an applied approval, or null for other requests."""
    return F.when(
        is_action(codes.APPROVE_PERMIT),
        add_interval("recebido_em", HOUR, F.col("permit_hours")),
    )


def new_orders(applied: DataFrame) -> DataFrame:
    return applied.filter(is_action(codes.CREATE_ORDER)).select(
        F.col("order_id").alias("id"),
        number_for(WORK_ORDERS, F.col("order_id"), "recebido_em").alias("numero"),
        "equipamento_tag",
        F.col("machine_unit").alias("unidade"),
        "tipo",
        "prioridade",
        F.lit("ABERTA").alias("status"),
        F.lit(codes.MANUAL_ORIGIN).alias("origem"),
        "titulo",
        "descricao",
        F.col("usuario_id").alias("solicitante_id"),
        F.col("recebido_em").alias("data_abertura"),
        "data_prevista",
        F.lit(1).alias("version"),
        F.col("recebido_em").alias("atualizado_em"),
    )


def changed_orders(orders: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the final state of orders changed by edits, manual transitions or transitions cascaded from permits."""
    target_status = F.col("destination")
    changes = applied.withColumn("destination", order_target_status())
    changed = _with_changes(
        orders,
        changes.filter(is_action(codes.EDIT_ORDER) | target_status.isNotNull()),
        "order_id",
        status=target_status,
        data_inicio=F.when(target_status == "EM_EXECUCAO", F.col("recebido_em")),
        data_conclusao=F.when(target_status == "CONCLUIDA", F.col("recebido_em")),
        reported_hours=F.when(
            target_status == "CONCLUIDA", F.col("horas_indisponivel")
        ),
        **{
            field: F.when(is_action(codes.EDIT_ORDER), F.col(field))
            for field in codes.EDITABLE_FIELDS
        },
    )
    update_columns = ["status", "data_inicio", "data_conclusao", *codes.EDITABLE_FIELDS]
    elapsed_hours = micros_between("data_inicio", "data_conclusao").cast(
        "decimal(20,0)"
    ) / to_micros(HOUR)
    downtime = F.when(
        F.isnotnull("new_data_conclusao"),
        F.coalesce("new_reported_hours", elapsed_hours.try_cast(HOURS)),
    )
    return (
        changed.withColumns(
            {column: F.coalesce(f"new_{column}", column) for column in update_columns}
        )
        .withColumn(
            "horas_indisponivel", downtime.otherwise(F.col("horas_indisponivel"))
        )
        .select(*orders.columns)
    )


def new_permits(applied: DataFrame) -> DataFrame:
    return applied.filter(is_action(codes.REQUEST_PERMIT)).select(
        F.col("permit_id").alias("id"),
        number_for(WORK_PERMITS, F.col("permit_id"), "recebido_em").alias("numero"),
        F.col("order_id").alias("ordem_id"),
        "tipo",
        F.lit("SOLICITADA").alias("status"),
        F.coalesce(F.to_json("riscos"), F.lit("[]")).alias("riscos"),
        "medidas_controle",
        F.coalesce("validade_horas", F.lit(codes.DEFAULT_VALIDITY_HOURS)).alias(
            "validade_horas"
        ),
        F.col("usuario_id").alias("solicitante_id"),
        F.col("recebido_em").alias("criada_em"),
        F.lit(1).alias("version"),
        F.col("recebido_em").alias("atualizado_em"),
        F.coalesce("requer_loto", F.lit(False)).alias("requer_loto"),
    )


def changed_permits(permits: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the final state of permits that were approved, rejected, started or closed."""
    decision_columns = {
        "aprovador_id": F.col("usuario_id"),
        "comentario_decisao": F.col("comentario"),
        "decidida_em": F.col("recebido_em"),
        "validade_inicio": F.when(
            is_action(codes.APPROVE_PERMIT), F.col("recebido_em")
        ),
        "validade_fim": approval_expiry(),
    }
    changed = _with_changes(
        permits,
        applied.filter(is_action(*codes.PERMIT_STATUS_BY_ACTION)),
        "permit_id",
        status=permit_target_status(),
        decision=F.when(
            is_action(codes.APPROVE_PERMIT, codes.REJECT_PERMIT),
            F.struct(*alias_columns(decision_columns)),
        ),
    )
    # A decision overwrites all of its columns, even with nulls: a rejected permit has no validity period.
    new_decision = F.col("new_decision")
    columns = {
        name: F.when(new_decision.isNotNull(), new_decision[name]).otherwise(
            F.col(name)
        )
        for name in decision_columns
    }
    return changed.withColumns({"status": F.col("new_status"), **columns}).select(
        *permits.columns
    )


def get_cancellation_requests(applied: DataFrame) -> DataFrame:
    """Return the requests that cancel an order, at most one per `ordem_id`."""
    cancellations = applied.filter(
        is_action(codes.TRANSITION_ORDER) & (F.col("para_status") == "CANCELADA")
    )
    return cancellations.select(
        F.col("order_id").alias("ordem_id"), "request_id", "usuario_id", "recebido_em"
    )


def cancel_pending_permits(permits: DataFrame, applied: DataFrame) -> DataFrame:
    """Cancel the pending permits of cancelled orders, adding the prior status (`de_status`) and cancelling request."""
    pending = permits.filter(is_in("status", codes.PERMIT_CANCELLABLE))
    return pending.join(get_cancellation_requests(applied), "ordem_id").withColumns(
        {
            "de_status": F.col("status"),
            "status": F.lit("CANCELADA"),
            "version": F.col("version") + 1,
            "atualizado_em": F.col("recebido_em"),
        }
    )


def new_lockouts(applied: DataFrame) -> DataFrame:
    return applied.filter(is_action(codes.APPLY_LOCKOUT)).selectExpr(
        "bloqueio_id AS id",
        "permit_id AS permissao_id",
        "ponto_isolamento",
        "tipo_energia",
        "cadeado_numero",
        "usuario_id AS aplicado_por",
        "recebido_em AS aplicado_em",
    )


def changed_lockouts(lockouts: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the removed lockouts, with the removal user and timestamp set."""
    removals = applied.filter(is_action(codes.REMOVE_LOCKOUT)).selectExpr(
        "bloqueio_id AS id", "usuario_id AS removido_por", "recebido_em AS removido_em"
    )
    return lockouts.drop("removido_por", "removido_em").join(removals, "id")


def build_request_events(applied: DataFrame) -> DataFrame:
    """Build each request's audit events: at most one for the order and one for the permit. Edits produce none."""
    request_comment = F.col("comentario")
    order_event = {
        "entidade": codes.ORDER_ENTITY,
        "entidade_id": F.col("order_id"),
        "de_status": F.col("order_status"),
        "para_status": order_target_status().when(
            is_action(codes.CREATE_ORDER), "ABERTA"
        ),
        "comentario": F.when(is_action(codes.REQUEST_PERMIT), PERMIT_REQUESTED_COMMENT)
        .when(
            is_action(codes.START_PERMIT),
            F.format_string(START_AUTHORISED_COMMENT, "permit_number"),
        )
        .otherwise(request_comment),
        "sequence": 1,
    }
    audit_status_by_action = {
        codes.REQUEST_PERMIT: "SOLICITADA",
        **codes.PERMIT_STATUS_BY_ACTION,
        **codes.LOCKOUT_ACTIONS,
    }
    permit_event = {
        "entidade": codes.PERMIT_ENTITY,
        "entidade_id": F.col("permit_id"),
        "de_status": F.when(
            is_action(*codes.PERMIT_STATUS_BY_ACTION), F.col("permit_status")
        ),
        "para_status": lookup(F.col("acao"), audit_status_by_action),
        "comentario": F.when(is_action(*codes.PERMIT_STATUS_BY_ACTION), request_comment)
        .when(
            is_action(codes.APPLY_LOCKOUT),
            F.format_string(
                PADLOCK_APPLIED_COMMENT, "cadeado_numero", "ponto_isolamento"
            ),
        )
        .when(
            is_action(codes.REMOVE_LOCKOUT),
            F.format_string(PADLOCK_REMOVED_COMMENT, "lockout_padlock"),
        ),
        "sequence": F.when(is_action(codes.REQUEST_PERMIT), 0).otherwise(2),
    }
    events = applied.select(
        "request_id",
        "usuario_id",
        F.col("recebido_em").alias("criado_em"),
        explode_variants([order_event, permit_event]),
    )
    return events.filter(F.col("para_status").isNotNull())


def build_cancellation_events(cancelled_permits: DataFrame) -> DataFrame:
    """Build the audit events for the output of `cancel_pending_permits`."""
    return cancelled_permits.select(
        "request_id",
        "usuario_id",
        F.col("recebido_em").alias("criado_em"),
        F.lit(codes.PERMIT_ENTITY).alias("entidade"),
        F.col("id").alias("entidade_id"),
        "de_status",
        F.col("status").alias("para_status"),
        F.lit(ORDER_CANCELLED_COMMENT).alias("comentario"),
        F.lit(0).alias("sequence"),
    )


def _with_changes(
    rows: DataFrame, changes: DataFrame, target: str, **values: Column
) -> DataFrame:
    """Return the changed rows with `version` incremented per change and the latest of each value as `new_<name>`.

    A null value means that the change does not set that field.
    """

    def last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.col("request_id")))

    summary = changes.groupBy(F.col(target).alias("id")).agg(
        F.count("*").cast("int").alias("changes"),
        last_non_null(F.col("recebido_em")).alias("changed_at"),
        *(last_non_null(value).alias(f"new_{name}") for name, value in values.items()),
    )
    metadata_columns = {
        "version": F.col("version") + F.col("changes"),
        "atualizado_em": F.col("changed_at"),
    }
    return rows.join(summary, "id").withColumns(metadata_columns)
