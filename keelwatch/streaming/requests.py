"""Streaming implementation of the application's write path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.status import is_action
from keelwatch.operators.reshape import union_all
from keelwatch.schemas import LINKED_REQUESTS, WORK_ORDERS, WORK_PERMITS
from keelwatch.sources.store import Transaction
from keelwatch.sources.tables import Source
from keelwatch.streaming.runner import REPLAY_INTAKE, Intake, StreamJob
from keelwatch.workflow import ledger
from keelwatch.workflow.replay import replay_queue


def stream_apply_requests(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    intake: Intake = REPLAY_INTAKE
) -> DataFrame:
    """Apply a stream of linked requests of any type in submission order, and return their outcomes.

    Crews submit requests asynchronously, so a new row is referenced by the request that created it, even across
    micro-batches. Row ids only reference rows that were not created by a request. Each micro-batch commits its
    orders, permits, lockouts, audit rows and outcomes atomically, and a request with an outcome is never
    reprocessed. Applied requests include the id of any created row and the current state of their order or permit.
    """
    store = ledger.open_ledger(spark, source, target)
    store.create(ledger.APPLIED_REQUESTS, ledger.REJECTED_REQUESTS)

    def process_batch(_: Transaction, queue: DataFrame) -> None:
        replay_queue(store, source, queue, ids_name_created_rows=False)

    StreamJob(
        LINKED_REQUESTS.name, LINKED_REQUESTS, arrival="request_id", step=process_batch
    ).run(store, source, intake)

    created_id = F.coalesce(
        *(
            F.when(is_action(spec.created_by), F.col(spec.named_by))
            for spec in ledger.WRITE_SPECS.values()
        )
    )
    applied = store.read(ledger.APPLIED_REQUESTS).withColumn("criado_id", created_id)
    is_order_action = is_action(codes.CREATE_ORDER, *codes.ORDER_UPDATE_ACTIONS)
    outcome_columns = ["request_id", "resultado"]
    orders = applied.filter(is_order_action).join(
        store.read(WORK_ORDERS).withColumnRenamed("id", "ordem_id"), "ordem_id"
    )
    permits = store.read(WORK_PERMITS).withColumnRenamed("id", "permissao_id")
    permits = applied.filter(~is_order_action).join(permits, "permissao_id", "left")
    return union_all(
        [
            orders.select(
                *outcome_columns, "criado_id", "status", "version", "horas_indisponivel"
            ),
            permits.select(
                *outcome_columns, "criado_id", "status", "version", "medidas_controle"
            ),
            store.read(ledger.REJECTED_REQUESTS).select(*outcome_columns),
        ]
    )
