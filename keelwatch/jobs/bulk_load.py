"""Bulk load historical orders into the work order table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import MAX_DOWNTIME_HOURS
from keelwatch.functions.clock import DEFAULT_AS_OF
from keelwatch.functions.conditions import first_match
from keelwatch.operators.changes import DELETE, with_change_type
from keelwatch.operators.ordering import with_row_numbers
from keelwatch.plans.integrity import import_violation_rules
from keelwatch.schemas import (
    ORDER_IMPORTS,
    PEOPLE,
    STRING,
    WORK_ORDERS,
    Table,
    required,
)
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, open_store, read_tables
from keelwatch.workflow.identity import number_for

LINE_KEY = ["lote", "linha"]
IMPORT_NAME = required("lote", STRING, "Name of the import")

LOADED_LINES = Table(
    "loaded_order_lines",
    LINE_KEY,
    [
        IMPORT_NAME,
        ORDER_IMPORTS.field("linha"),
        *map(WORK_ORDERS.field, ["id", "numero"]),
    ],
)
QUARANTINED_LINES = Table(
    "order_import_quarantine",
    LINE_KEY,
    [
        IMPORT_NAME,
        *ORDER_IMPORTS.fields,
        required("motivo", STRING, "The first constraint that the line breaks"),
    ],
)


def order_history_bulk_load(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    name: str = "history",
) -> DataFrame:
    """Append the valid lines of an order import, with gapless ids ordered by open time, and quarantine the rest.

    Each line's outcome is recorded under the import's `name` in the same transaction as the orders, so rerunning
    an import is idempotent. Returns each loaded line joined to its resulting order.
    """
    imports, people = read_tables(spark, source, ORDER_IMPORTS, PEOPLE)
    store = open_store(spark, source, target, WORK_ORDERS)
    pending_lines = imports.withColumn("lote", F.lit(name))
    for tracking_table in (LOADED_LINES, QUARANTINED_LINES):
        if not store.is_blank(tracking_table):
            pending_lines = pending_lines.join(
                store.read(tracking_table), LINE_KEY, "left_anti"
            )
    requesters = people.selectExpr("id AS solicitante_id", "true AS requester_exists")
    checked_lines = pending_lines.join(requesters, "solicitante_id", "left").withColumn(
        "motivo", _rejection_reason()
    )

    max_id = store.peak(WORK_ORDERS, WORK_ORDERS.name)
    valid_lines = with_row_numbers(
        checked_lines.filter(F.col("motivo").isNull()),
        ["data_abertura", "linha"],
        "id",
        start=max_id + 1,
    )
    metadata_columns = {
        "numero": number_for(WORK_ORDERS, F.col("id"), F.lit(as_of)),
        "version": F.lit(1),
        "atualizado_em": F.coalesce("data_conclusao", "data_inicio", "data_abertura"),
    }
    with store.transaction() as transaction:
        for table in (WORK_ORDERS, LOADED_LINES):
            transaction.append(table, valid_lines.withColumns(metadata_columns))
        transaction.append(
            QUARANTINED_LINES, checked_lines.filter(F.col("motivo").isNotNull())
        )

    loaded_orders = (
        store.read(LOADED_LINES)
        .filter(F.col("lote") == name)
        .join(store.read(WORK_ORDERS), ["id", "numero"])
    )
    output_columns = [
        "numero",
        "equipamento_tag",
        "status",
        "data_abertura",
        "horas_indisponivel",
        "version",
        "atualizado_em",
    ]
    return loaded_orders.select("linha", "id", *output_columns)


def rollback_bulk_load(store: Store, name: str = "history") -> int:
    """Delete the orders added by an import and return their count. Reloading its lines requires a new import name."""
    loaded_lines = store.read(LOADED_LINES).filter(F.col("lote") == name)
    with store.transaction() as transaction:
        transaction.change(
            WORK_ORDERS,
            with_change_type(
                store.read(WORK_ORDERS).join(loaded_lines, "id", "left_semi"), DELETE
            ),
        )
    return transaction.row_counts[WORK_ORDERS.name]


def _rejection_reason() -> Column:
    """Return the first violated table constraint. Form validation is stricter on titles and negative hours."""
    rules_by_column = import_violation_rules()
    rules_by_column["solicitante_id"]["unknown"] = F.isnull("requester_exists")
    rules_by_column["horas_indisponivel"] = {
        "range": F.abs("horas_indisponivel") > MAX_DOWNTIME_HOURS
    }
    return first_match(
        {
            f"{column}: {rule}": violated
            for column, rules in rules_by_column.items()
            for rule, violated in rules.items()
        }
    )
