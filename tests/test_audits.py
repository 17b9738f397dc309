"""Test safety audits and load reports on small histories with hand-computed expected results."""

from keelwatch.functions.clock import HOUR, MICROSECOND, MINUTE, SECOND
from keelwatch.plans.read_load import read_load_runs
from keelwatch.plans.safety import check_padlock_overlaps, check_permit_safety
from tests.building import (
    NOW,
    make_event,
    make_lockout,
    make_permit,
    timing,
    values,
    write_tables,
)


def test_padlock_overlap_treats_removal_time_as_exclusive(spark, tmp_path):
    lockouts = [
        make_lockout(1, cadeado_numero="CD", aplicado_em=NOW, removido_em=NOW + HOUR),
        make_lockout(2, cadeado_numero="CD", aplicado_em=NOW + HOUR),
        make_lockout(
            3, cadeado_numero="CD", aplicado_em=NOW + HOUR, removido_em=NOW + 3 * HOUR
        ),
        make_lockout(4, cadeado_numero="CD", aplicado_em=NOW + 2 * HOUR),
        make_lockout(
            5, cadeado_numero="CD", aplicado_em=NOW + 2 * HOUR, removido_em=NOW
        ),
        make_lockout(6, cadeado_numero="cd", aplicado_em=NOW + 2 * HOUR),
    ]
    overlaps_df = check_padlock_overlaps(
        spark, write_tables(tmp_path, lockouts=lockouts)
    )
    assert values(overlaps_df, "id", "outros_bloqueios") == [(3, 1), (4, 2)]


def test_permit_safety_checks_validity_and_lockouts_as_of_event_time(spark, tmp_path):
    started_at, closed_at = NOW, NOW + HOUR
    permits = [
        make_permit(
            1, requer_loto=True, validade_inicio=started_at, validade_fim=started_at
        ),
        make_permit(2, requer_loto=True, validade_inicio=started_at + MICROSECOND),
        make_permit(3, validade_fim=started_at - MICROSECOND),
        make_permit(4, requer_loto=True),
    ]
    history = [
        make_event(
            10 * permit_id + step,
            None,
            status,
            entidade="PT",
            entidade_id=permit_id,
            criado_em=event_time,
        )
        for permit_id in (1, 2, 3)
        for step, (status, event_time) in enumerate(
            [("EM_EXECUCAO", started_at), ("ENCERRADA", closed_at)]
        )
    ]
    lockouts = [
        make_lockout(1, aplicado_em=started_at, removido_em=closed_at),
        make_lockout(2, permissao_id=2, aplicado_em=closed_at),
    ]
    source_dir = write_tables(
        tmp_path, work_permits=permits, status_history=history, lockouts=lockouts
    )
    assert values(
        check_permit_safety(spark, source_dir), "permissao_id", "problema", "momento"
    ) == [
        (2, "closed_locked", closed_at),
        (2, "started_early", started_at),
        (2, "started_unlocked", started_at),
        (3, "started_expired", started_at),
    ]


def test_load_run_ends_after_five_full_idle_minutes(spark, tmp_path):
    latency_rows = [
        timing(1.0),
        timing(3.0, ts=NOW + 5 * MINUTE + 20 * SECOND, conexao=1),
        timing(15_000.0, ts=NOW + 11 * MINUTE, ok=False),
    ]
    runs_df = read_load_runs(spark, write_tables(tmp_path, query_latency=latency_rows))
    assert values(runs_df.drop("fim")) == [
        (NOW, 2, 2, 0, 2 / 320, 3.0, 3.0),
        (NOW + 11 * MINUTE, 1, 0, 1, *[None] * 3),
    ]
