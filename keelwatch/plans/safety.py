"""Safety audits that check the full history for violations of the permit and lockout rules.

The application enforces these rules per request. Imported, corrected or partially written records bypass that
validation, and their violations are only detectable by cross-checking the tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.codes import PERMIT_ENTITY
from keelwatch.functions.conditions import is_not_true, is_in
from keelwatch.functions.status import needs_lockout
from keelwatch.operators.ordering import OrderedGroups
from keelwatch.operators.reshape import explode_variants
from keelwatch.operators.skew import salted_join
from keelwatch.schemas import LOCKOUTS, STATUS_HISTORY, WORK_PERMITS
from keelwatch.sources.tables import Source, read_table, read_tables


def check_permit_safety(spark: SparkSession, source: Source) -> DataFrame:
    """Find permits started outside their validity period or without a required lockout, or closed with one active.

    Start and close times come from the earliest matching audit log events. Returns one row per permit and
    `problema`, with the time of the violation.
    """
    permits, lockouts, history = read_tables(
        spark, source, WORK_PERMITS, LOCKOUTS, STATUS_HISTORY
    )
    step_statuses = {"started": "EM_EXECUCAO", "closed": "ENCERRADA"}
    first_times = (
        F.min(F.when(F.col("para_status") == status, F.col("criado_em"))).alias(step)
        for step, status in step_statuses.items()
    )
    work_times = (
        history.filter(
            (F.col("entidade") == PERMIT_ENTITY)
            & is_in("para_status", step_statuses.values())
        )
        .groupBy(F.col("entidade_id").alias("permissao_id"))
        .agg(*first_times)
    )
    lockout_flags = (
        salted_join(lockouts, work_times, ["permissao_id"])
        .groupBy("permissao_id")
        .agg(
            *(
                F.bool_or(_is_lockout_active_at(step)).alias(f"locked_when_{step}")
                for step in step_statuses
            )
        )
    )

    started = F.col("started")
    closed = F.col("closed")
    rules = explode_variants(
        {"problema": violation, "momento": event_time, "is_broken": is_violated}
        for violation, event_time, is_violated in [
            ("started_early", started, started < F.col("validade_inicio")),
            ("started_expired", started, started > F.col("validade_fim")),
            (
                "started_unlocked",
                started,
                started.isNotNull()
                & needs_lockout()
                & is_not_true(F.col("locked_when_started")),
            ),
            ("closed_locked", closed, F.col("locked_when_closed")),
        ]
    )
    return (
        permits.withColumnRenamed("id", "permissao_id")
        .join(work_times, "permissao_id")
        .join(lockout_flags, "permissao_id", "left")
        .select("permissao_id", "numero", "ordem_id", rules)
        .filter("is_broken")
        .drop("is_broken")
    )


def check_padlock_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find lockouts applied while another lockout with the same padlock was still recorded as active.

    Returns one row per such lockout; `outros_bloqueios` counts the earlier lockouts still active at that time.
    A running sum of apply (+1) and remove (-1) events per padlock detects overlaps without a self-join.
    """
    lockouts = read_table(spark, source, LOCKOUTS).filter(
        is_not_true(F.col("removido_em") <= F.col("aplicado_em"))
    )
    endpoints = explode_variants(
        [
            {"at": F.col("aplicado_em"), "change": 1},
            {"at": F.col("removido_em"), "change": -1},
        ]
    )
    events = lockouts.select("id", "permissao_id", "cadeado_numero", endpoints).dropna(
        subset="at"
    )
    # A padlock can be reused the instant it is removed, so removals sort first on timestamp ties.
    by_padlock = OrderedGroups.of(events, ["cadeado_numero"], ["at", "change", "id"])
    return (
        by_padlock.scan(events, running={"places": F.col("change")})
        .filter((F.col("change") == 1) & (F.col("places") > 1))
        .selectExpr(
            "id",
            "permissao_id",
            "cadeado_numero",
            "at AS aplicado_em",
            "places - 1 AS outros_bloqueios",
        )
    )


def _is_lockout_active_at(time_column: str) -> Column:
    return (F.col("aplicado_em") <= F.col(time_column)) & is_not_true(
        F.col("removido_em") <= F.col(time_column)
    )
