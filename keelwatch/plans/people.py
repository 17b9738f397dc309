"""Person name lookups, workload counts and technician assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import PERMIT_ACTIVE, ROLES
from keelwatch.functions.conditions import is_in, position_in
from keelwatch.functions.status import is_open
from keelwatch.operators.ordering import OrderedGroups, with_row_numbers
from keelwatch.operators.reshape import explode_variants
from keelwatch.operators.skew import join_dimension
from keelwatch.schemas import PEOPLE, WORK_ORDERS, WORK_PERMITS
from keelwatch.sources.tables import Source, read_tables


def filter_active_by_role(people: DataFrame, role: str) -> DataFrame:
    return people.filter(F.col("ativo") & (F.col("papel") == role))


def with_person_name(
    df: DataFrame, people: DataFrame, id_column: str, how: str = "left"
) -> DataFrame:
    """Add the name of the person referenced by `id_column`, e.g. `solicitante_nome` for `solicitante_id`."""
    name_column = f"{id_column.removesuffix('_id')}_nome"
    return df.join(
        people.select(F.col("id").alias(id_column), F.col("nome").alias(name_column)),
        id_column,
        how,
    )


def people_workload(spark: SparkSession, source: Source) -> DataFrame:
    """List active people by role and name, with their current workload.

    The workload counts each person's open requested orders, open assigned orders and the active permits they approved.
    """
    people, orders, permits = read_tables(
        spark, source, PEOPLE, WORK_ORDERS, WORK_PERMITS
    )
    order_metrics = {
        "os_solicitadas": "solicitante_id",
        "os_atribuidas": "responsavel_id",
    }
    permit_metric = "pts_aprovadas_ativas"
    order_items = orders.filter(is_open()).select(
        explode_variants(
            {"id": F.col(person_column), "duty": metric}
            for metric, person_column in order_metrics.items()
        )
    )
    permit_items = permits.filter(is_in("status", PERMIT_ACTIVE)).select(
        "aprovador_id", F.lit(permit_metric)
    )
    metrics = [*order_metrics, permit_metric]
    items_by_person = order_items.union(permit_items).groupBy("id")
    workload_counts = items_by_person.agg(
        *(F.count_if(F.col("duty") == metric).alias(metric) for metric in metrics)
    )

    active_people = people.filter("ativo").select("id", "nome", "papel", "unidade")
    ranked_people = with_row_numbers(
        active_people, [position_in("papel", ROLES), "nome", "id"], "posicao"
    )
    return (
        ranked_people.join(workload_counts, "id", "left")
        .fillna(0, metrics)
        .select(
            "id", F.col("posicao").cast("int"), "nome", "papel", "unidade", *metrics
        )
    )


def assign_technician(
    spark: SparkSession, source: Source, *, seed: int = 0
) -> DataFrame:
    """Assign a technician from the same unit to each unassigned open order.

    Selection uses a hash of the order id, so it is deterministic, and each order joins only to its selected
    technician rather than fanning out to every technician in the unit.
    """
    orders, people = read_tables(spark, source, WORK_ORDERS, PEOPLE)
    technicians = filter_active_by_role(people, "TECNICO").select(
        "unidade", F.col("id").alias("tecnico_id")
    )
    numbered_technicians = OrderedGroups.of(
        technicians, ["unidade"], ["tecnico_id"]
    ).positions(technicians)
    technician_counts = technicians.groupBy("unidade").count()

    unassigned_orders = orders.filter(
        is_open() & F.col("responsavel_id").isNull()
    ).select("id", "unidade")
    selected_position = F.pmod(F.xxhash64("id", F.lit(seed)), F.col("count")) + 1
    assignments = join_dimension(
        unassigned_orders, technician_counts, "unidade"
    ).withColumn("posicao", selected_position)
    return assignments.join(
        numbered_technicians, ["unidade", "posicao"], "left"
    ).select("id", "unidade", F.zeroifnull("count").alias("candidatos"), "tecnico_id")
