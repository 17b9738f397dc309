"""End-to-end scenario for checking that order ids and business numbers are never reused."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import ORDER_ENTITY
from keelwatch.jobs.bulk_load import (
    LOADED_LINES,
    order_history_bulk_load,
    rollback_bulk_load,
)
from keelwatch.jobs.housekeeping import purge_load_test_orders
from keelwatch.operators.reshape import union_all
from keelwatch.schemas import STATUS_HISTORY, WORK_ORDERS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_table
from keelwatch.workflow.batch import create_orders
from keelwatch.workflow.rules import is_applied


def order_id_sequence(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Run and roll back a bulk load, purge load test data, create the queued orders, and list every order ever stored.

    The four steps share no state except the store. `fonte` and `chave` identify an order's origin, `presente`
    indicates whether it still exists, and `eventos` counts the audit rows that reference its id. A newly created
    order must not inherit another order's audit rows.
    """
    store = Store(spark, target)
    order_history_bulk_load(spark, source, target=store.root)
    rollback_bulk_load(Store(spark, store.root))
    purge_load_test_orders(spark, source, target=store.root)
    created_orders = create_orders(spark, source, target=store.root).filter(
        is_applied()
    )
    store.refresh()

    orders_by_origin = {
        "given": read_table(spark, source, WORK_ORDERS).selectExpr(
            "id AS chave", "id", "numero"
        ),
        "import": store.read(LOADED_LINES).selectExpr("linha AS chave", "id", "numero"),
        "request": created_orders.selectExpr(
            "request_id AS chave", "ordem_id AS id", "numero"
        ),
    }
    all_orders = union_all(
        orders.withColumn("fonte", F.lit(origin))
        for origin, orders in orders_by_origin.items()
    )
    audit_events = store.read(STATUS_HISTORY).filter(F.col("entidade") == ORDER_ENTITY)
    return (
        all_orders.join(
            store.read(WORK_ORDERS).selectExpr("id", "true AS presente"), "id", "left"
        )
        .join(
            audit_events.groupBy(F.col("entidade_id").alias("id")).agg(
                F.count("*").alias("eventos")
            ),
            "id",
            "left",
        )
        .fillna({"presente": False, "eventos": 0})
        .select("fonte", "chave", "id", "numero", "presente", "eventos")
    )
