"""Database-style integrity constraints, checked over full tables. Each check returns no rows for valid data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch import codes
from keelwatch.functions.conditions import first_match, is_in
from keelwatch.functions.status import is_locked
from keelwatch.operators.reshape import explode_variants, union_all
from keelwatch.schemas import (
    APPLICATION_TABLES,
    EQUIPMENT,
    LAKE_TABLES,
    LOCKOUTS,
    ORDER_IMPORTS,
    PEOPLE,
    STATUS_HISTORY,
    TELEMETRY,
    WORK_ORDERS,
    WORK_PERMITS,
    Table,
)
from keelwatch.sources.tables import Source, read_table, read_tables

ViolationRules = dict[str, dict[str, Column]]
"""Violation conditions keyed by column name, then by rule name in order of precedence."""

ORDER_CODES = {
    "tipo": codes.ORDER_TYPES,
    "prioridade": codes.PRIORITIES,
    "status": codes.ORDER_STATUSES,
    "origem": codes.ORDER_ORIGINS,
}
OPTIONAL_IN_IMPORTS = ("data_inicio", "data_conclusao", "horas_indisponivel")

# Timestamp columns that determine each table's last-modified time.
CHANGE_TIMESTAMP_COLUMNS = {
    TELEMETRY: ["recebido_em"],
    EQUIPMENT: [],
    PEOPLE: ["criado_em"],
    WORK_ORDERS: ["atualizado_em"],
    WORK_PERMITS: ["atualizado_em"],
    LOCKOUTS: ["aplicado_em", "removido_em"],
    STATUS_HISTORY: ["criado_em"],
}


def enum_violation_rules(allowed_values: dict[str, Sequence[str]]) -> ViolationRules:
    return {
        column: {"enum": ~is_in(column, values)}
        for column, values in allowed_values.items()
    }


def import_violation_rules() -> ViolationRules:
    """Build the required-field and enum rules for imported orders."""
    enum_rules = enum_violation_rules(ORDER_CODES)
    required_columns = ORDER_IMPORTS.without("linha", *OPTIONAL_IN_IMPORTS).columns
    return {
        column: {"required": F.col(column).isNull()} | enum_rules.get(column, {})
        for column in required_columns
    }


def find_violations(
    df: DataFrame, key: str, rules_by_column: ViolationRules
) -> DataFrame:
    """Return one row per `key` and invalid column (`coluna`), with the first violated rule (`regra`)."""
    rule_results = explode_variants(
        {"coluna": column, "regra": first_match(rules)}
        for column, rules in rules_by_column.items()
    )
    return df.select(key, rule_results).filter(F.col("regra").isNotNull())


def find_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values in `column`, each with its row count and minimum and maximum id."""
    value_counts = df.groupBy(column).agg(
        F.count("*").alias("linhas"),
        F.min("id").alias("menor_id"),
        F.max("id").alias("maior_id"),
    )
    return (
        value_counts.filter(F.col("linhas") > 1)
        .withColumn("chave", F.col(column).cast("string"))
        .drop(column)
    )


def find_orphans(
    df: DataFrame, columns: Sequence[str], parent_keys: DataFrame
) -> DataFrame:
    """Return the non-null foreign key values that have no match in `parent_keys`."""
    child_keys = df.unpivot("id", list(columns), "coluna", "valor").filter(
        F.col("valor").isNotNull()
    )
    orphans = child_keys.join(parent_keys.toDF("valor"), "valor", "left_anti")
    return orphans.select("coluna", "id", F.col("valor").cast("string"))


def check_import_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Report every field of an order import that violates a required, enum, length or range rule.

    Returns one row per line and column, so the sender can fix all errors at once before the file is loaded.
    """
    rules = import_violation_rules()
    rules["titulo"]["length"] = ~F.length("titulo").between(*codes.TITLE_LENGTH_RANGE)
    rules["horas_indisponivel"] = {
        "range": ~F.col("horas_indisponivel").between(0, codes.MAX_DOWNTIME_HOURS)
    }
    return find_violations(read_table(spark, source, ORDER_IMPORTS), "linha", rules)


def check_stored_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Report every application table field that violates an enum, length, range or separation-of-duties rule."""
    rules_by_table = {
        PEOPLE: enum_violation_rules({"papel": codes.ROLES}),
        WORK_ORDERS: {
            **enum_violation_rules(ORDER_CODES),
            "titulo": {
                "length": ~F.length("titulo").between(*codes.TITLE_LENGTH_RANGE)
            },
            "horas_indisponivel": {"range": F.col("horas_indisponivel") < 0},
        },
        WORK_PERMITS: {
            **enum_violation_rules(
                {"tipo": codes.PERMIT_TYPES, "status": codes.PERMIT_STATUSES}
            ),
            "validade_horas": {
                "range": ~F.col("validade_horas").between(*codes.VALIDITY_HOURS_RANGE)
            },
            "aprovador_id": {
                "separation": F.col("aprovador_id") == F.col("solicitante_id")
            },
        },
        LOCKOUTS: enum_violation_rules({"tipo_energia": codes.ENERGY_TYPES}),
        STATUS_HISTORY: enum_violation_rules(
            {"entidade": list(codes.TRANSITIONS_BY_ENTITY)}
        ),
    }
    return union_all(
        _with_table_name(
            table, find_violations(read_table(spark, source, table), "id", rules)
        )
        for table, rules in rules_by_table.items()
    )


def check_unique_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Check uniqueness of order and permit numbers, e-mails, active permits per order and padlocks in use.

    Returns one row per rule and duplicate value, with its row count and minimum and maximum id.
    """
    orders, permits, lockouts, people = read_tables(
        spark, source, WORK_ORDERS, WORK_PERMITS, LOCKOUTS, PEOPLE
    )
    duplicates_by_rule = {
        "order_numero": find_duplicates(orders, "numero"),
        "permit_numero": find_duplicates(permits, "numero"),
        "person_email": find_duplicates(people, "email"),
        "active_permit": find_duplicates(
            permits.filter(is_in("status", codes.PERMIT_ACTIVE)), "ordem_id"
        ),
        "padlock_in_use": find_duplicates(
            lockouts.filter(is_locked()), "cadeado_numero"
        ),
    }
    return union_all(
        duplicates.select(
            F.lit(rule).alias("regra"), "chave", "linhas", "menor_id", "maior_id"
        )
        for rule, duplicates in duplicates_by_rule.items()
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that reference a person, machine, order or permit that doesn't exist.

    Returns one row per table, column and row id, with the orphaned key as a string. Nulls are allowed, as in SQL.
    """
    equipment, people, orders, permits, lockouts, history = read_tables(
        spark, source, EQUIPMENT, *APPLICATION_TABLES
    )
    person_ids, order_ids, permit_ids = (
        df.select("id") for df in (people, orders, permits)
    )
    foreign_keys = [
        (WORK_ORDERS, orders, ["solicitante_id", "responsavel_id"], person_ids),
        (WORK_ORDERS, orders, ["equipamento_tag"], equipment.select("tag")),
        (WORK_PERMITS, permits, ["solicitante_id", "aprovador_id"], person_ids),
        (WORK_PERMITS, permits, ["ordem_id"], order_ids),
        (LOCKOUTS, lockouts, ["aplicado_por", "removido_por"], person_ids),
        (LOCKOUTS, lockouts, ["permissao_id"], permit_ids),
        (STATUS_HISTORY, history, ["usuario_id"], person_ids),
        (
            STATUS_HISTORY,
            history.filter(F.col("entidade") == codes.ORDER_ENTITY),
            ["entidade_id"],
            order_ids,
        ),
        (
            STATUS_HISTORY,
            history.filter(F.col("entidade") == codes.PERMIT_ENTITY),
            ["entidade_id"],
            permit_ids,
        ),
    ]
    return union_all(
        _with_table_name(table, find_orphans(*foreign_key))
        for table, *foreign_key in foreign_keys
    )


def table_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List the lake and application tables with their exact row count and last-modified time."""
    layers = {table: "LAKE" for table in LAKE_TABLES} | {
        table: "OLTP" for table in APPLICATION_TABLES
    }
    return union_all(
        read_table(spark, source, table).select(
            F.lit(table.name).alias("tabela"),
            F.lit(layer).alias("camada"),
            F.count("*").alias("linhas"),
            F.array_max(F.array(*map(F.max, CHANGE_TIMESTAMP_COLUMNS[table])))
            .cast("timestamp")
            .alias("atualizado_em"),
        )
        for table, layer in layers.items()
    )


def _with_table_name(table: Table, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(table.name).alias("tabela"), "*")
