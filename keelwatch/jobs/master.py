"""Equipment master jobs: CSV export loading, change feed processing, serving and search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.conditions import is_not_true
from keelwatch.jobs.serving import publish_snapshot, get_serving_store
from keelwatch.operators.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    apply_changes,
    compute_upsert_changes,
    net_changes,
)
from keelwatch.operators.ordering import OrderedGroups
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint, new_scratch_path
from keelwatch.operators.skew import find_hot_keys
from keelwatch.plans.equipment import search_machines
from keelwatch.schemas import (
    EQUIPMENT,
    EQUIPMENT_CHANGES,
    EQUIPMENT_CSV,
    STRING,
    Table,
    required,
)
from keelwatch.sources.csv_export import (
    get_latest_records,
    parse_lines,
    read_lines,
    unpack_lines,
)
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, open_store, read_table, read_tables

QUARANTINED_EXPORT_LINES = Table(
    "equipment_quarantine",
    [],
    [
        required("texto", STRING, "The line as exported"),
        required("motivo", STRING, "Why it was set aside"),
    ],
)


def to_change_feed(equipment_changes: DataFrame) -> DataFrame:
    """Rename the master's change metadata columns to the names that the change operators expect."""
    return equipment_changes.withColumnsRenamed(
        {"change_type": CHANGE_TYPE, "commit_version": COMMIT_VERSION}
    )


def equipment_master_load(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    export: str | None = None
) -> DataFrame:
    """Upsert a CSV export into the stored master by tag, quarantine invalid lines, and return the master.

    The last valid line for a tag overwrites all of that machine's columns; machines missing from the export are
    retained. `efeito` indicates whether a machine was inserted, updated or kept. `export` is a directory of CSV
    files. If it is omitted, the source's archived export is unpacked into files first.
    """
    store = open_store(spark, source, target, EQUIPMENT)
    if export:
        lines = read_lines(spark, export)
    else:
        lines = unpack_lines(
            read_table(spark, source, EQUIPMENT_CSV), new_scratch_path(spark, "export")
        )
    parsed = checkpoint(parse_lines(lines, EQUIPMENT))
    latest_records = get_latest_records(parsed, EQUIPMENT)
    existing_tags = store.read(EQUIPMENT).select(
        "tag", F.lit("updated").alias("efeito")
    )
    with store.transaction() as transaction:
        transaction.merge(EQUIPMENT, latest_records)
        transaction.replace(
            QUARANTINED_EXPORT_LINES, parsed.filter(F.col("motivo").isNotNull())
        )
    merge_actions = (
        latest_records.select("tag")
        .join(existing_tags, "tag", "left")
        .fillna({"efeito": "inserted"})
    )
    return (
        store.read(EQUIPMENT)
        .join(merge_actions, "tag", "left")
        .fillna({"efeito": "kept"})
    )


def equipment_change_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the net change feed that results from applying all published changes to the master.

    Each changed machine yields an insert, a delete, or an update preimage and postimage; changes that cancel out
    yield no rows. Only machines present in the changes can differ, so the new snapshot is never materialised.
    """
    equipment, changes = read_tables(spark, source, EQUIPMENT, EQUIPMENT_CHANGES)
    latest_changes = net_changes(to_change_feed(changes), EQUIPMENT.key)
    feed = compute_upsert_changes(
        equipment, latest_changes, EQUIPMENT.key, keep=F.col(CHANGE_TYPE) != DELETE
    )
    return feed.withColumnRenamed(CHANGE_TYPE, "change_type")


def equipment_master_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history from the master and its published changes: one row per machine and validity period.

    This supports point-in-time joins from past orders or readings. A period's start is inclusive and its end is
    exclusive. The start is null if it predates the feed, and the end is null for the current version. No-op updates
    do not start a new period, and a deleted machine has no period until it is reinserted.
    """
    equipment, changes = read_tables(spark, source, EQUIPMENT, EQUIPMENT_CHANGES)
    value_columns = EQUIPMENT.without("tag").columns
    exists = is_not_true(F.col(CHANGE_TYPE) == DELETE)
    versions = union_all(
        [equipment, net_changes(to_change_feed(changes), ["tag", COMMIT_VERSION])]
    ).select(
        "tag",
        COMMIT_VERSION,
        "commit_ts",
        F.struct(F.when(exists, F.struct(*value_columns)).alias("machine")).alias(
            "state"
        ),
    )
    is_hot_key = find_hot_keys(changes, ["tag"])
    by_version_asc = OrderedGroups(
        ["tag"], [F.asc_nulls_first(COMMIT_VERSION)], is_hot_key
    )
    by_version_desc = OrderedGroups(
        ["tag"], [F.desc_nulls_last(COMMIT_VERSION)], is_hot_key
    )

    with_previous_state = by_version_asc.scan(
        versions, previous={"before": F.col("state")}
    )
    changed_versions = with_previous_state.filter(
        ~F.col("state.machine").eqNullSafe(F.col("before.machine"))
    )
    next_change = {
        "ate_versao": F.col(COMMIT_VERSION),
        "valido_ate": F.col("commit_ts"),
    }
    periods = by_version_desc.scan(changed_versions, previous=next_change)
    return periods.filter(F.isnotnull("state.machine")).select(
        "tag",
        "state.machine.*",
        F.col(COMMIT_VERSION).alias("desde_versao"),
        F.col("commit_ts").alias("valido_desde"),
        "ate_versao",
        "valido_ate",
    )


def sync_master_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    through_version: int | None = None
) -> DataFrame:
    """Apply the master's changes, up to `through_version` if given, then publish and return a full serving snapshot.

    The snapshot replaces the previous one in a single commit, so readers never see a mix of versions.
    """
    equipment, changes = read_tables(spark, source, EQUIPMENT, EQUIPMENT_CHANGES)
    if through_version is not None:
        changes = changes.filter(F.col("commit_version") <= through_version)
    snapshot = apply_changes(
        equipment, net_changes(to_change_feed(changes), EQUIPMENT.key), EQUIPMENT.key
    )
    serving = get_serving_store(Store(spark, target))
    publish_snapshot(serving, EQUIPMENT, snapshot)
    return serving.read(EQUIPMENT)


def equipment_search_with_fallback(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    term: str | None = None
) -> DataFrame:
    """Search the master's serving copy by tag and name, falling back to the CSV export if there is no copy yet.

    `fonte` indicates which source was used. The search is read-only.
    """
    serving = get_serving_store(Store(spark, target))
    if serving.exists(EQUIPMENT):
        origin = "LAKEHOUSE_SYNCED"
        machines = serving.read(EQUIPMENT)
    else:
        lines = parse_lines(read_table(spark, source, EQUIPMENT_CSV), EQUIPMENT)
        origin = "CSV_LOCAL"
        machines = get_latest_records(lines, EQUIPMENT)
    return search_machines(machines, term).select(
        F.lit(origin).alias("fonte"), "tag", "nome", "unidade", "potencia_kw"
    )
