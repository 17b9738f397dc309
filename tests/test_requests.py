"""Test that batch request jobs persist the expected rows and are idempotent."""

from decimal import Decimal

import pytest

from keelwatch.functions.clock import DAY, SECOND
from keelwatch.schemas import LOCKOUTS, STATUS_HISTORY, WORK_ORDERS, WORK_PERMITS
from keelwatch.sources.store import Store
from keelwatch.workflow import batch, ledger
from tests.building import (
    NOW,
    make_event,
    make_lockout,
    machine,
    order,
    make_permit,
    person,
    make_request,
    values,
    write_tables,
)

PEOPLE_ROWS = [person(1), person(2, "SUPERVISOR"), person(3, ativo=False)]
TRANSITION_COLUMNS = ["entidade", "entidade_id", "de_status", "para_status"]


@pytest.fixture
def run(store, tmp_path):
    """Return a helper that runs a batch job on test tables and then refreshes `store`."""

    def run_job(job, requests, **tables):
        source_dir = write_tables(
            tmp_path / "source", people=PEOPLE_ROWS, app_requests=requests, **tables
        )
        result_df = job(store.spark, source_dir, target=store.root)
        store.refresh()
        return result_df

    return run_job


def test_create_orders_assigns_unused_ids_and_numbers_idempotently(run, store):
    fields = {
        "equipamento_tag": "M",
        "tipo": "CORRETIVA",
        "prioridade": "P1",
        "titulo": "Leak",
    }
    requests = [
        make_request(request_id, "criar_os", **fields) for request_id in (1, 1, 2)
    ]
    tables = {
        "equipment": [machine()],
        "work_orders": [order(5, numero="OS-2025-999999")],
    }
    for _ in range(2):
        created_df = run(batch.create_orders, requests, **tables)
        assert values(created_df, "request_id", "numero") == [
            (1, "OS-2025-1000000"),
            (2, "OS-2025-1000001"),
        ]
        assert values(store.read(WORK_ORDERS), "id") == [5, 1_000_000, 1_000_001]
        assert values(store.read(STATUS_HISTORY), "id", "para_status") == [
            (1, "ABERTA"),
            (2, "ABERTA"),
        ]


def test_conflicting_edit_is_rejected_with_current_version(run, store):
    requests = [
        make_request(1, "editar_os", ordem_id=1, version=1, titulo="no"),
        make_request(2, "editar_os", ordem_id=1, version=1, descricao=" kept as sent "),
        make_request(3, "editar_os", ordem_id=1, version=1, titulo="Lost"),
        make_request(4, "editar_os", ordem_id=2, version=1),
        make_request(5, "editar_os", ordem_id=2, version=1, responsavel_id=99),
    ]
    run(batch.edit_orders_versioned, requests, work_orders=[order(1), order(2)])
    assert values(store.read(WORK_ORDERS), "id", "titulo", "descricao", "version") == [
        (1, "Order 1", " kept as sent ", 2),
        (2, "Order 2", None, 1),
    ]
    assert values(
        store.read(ledger.REJECTED_REQUESTS), "request_id", "resultado", "versao_atual"
    ) == [
        (1, "invalid", 2),
        (3, "conflict", 2),
        (4, "empty", 1),
        (5, "bad_assignee", 1),
    ]


def test_order_cancellation_cascades_only_to_its_pending_permits(run, store):
    permits = [
        make_permit(1, "REJEITADA"),
        make_permit(2, "APROVADA", version=2),
        make_permit(3, ordem_id=2),
    ]
    run(
        batch.apply_order_transitions,
        [make_request(1, "mudar_os", ordem_id=1, version=1, para_status="CANCELADA")],
        work_orders=[order(1, "AGUARDANDO_PT"), order(2, "AGUARDANDO_PT")],
        work_permits=permits,
        status_history=[make_event(7, None, "ABERTA")],
    )
    assert values(store.read(WORK_PERMITS), "id", "status", "version") == [
        (1, "REJEITADA", 1),
        (2, "CANCELADA", 3),
        (3, "SOLICITADA", 1),
    ]
    assert values(store.read(STATUS_HISTORY), "id", *TRANSITION_COLUMNS)[1:] == [
        (8, "PT", 2, "APROVADA", "CANCELADA"),
        (9, "OS", 1, "AGUARDANDO_PT", "CANCELADA"),
    ]


def test_orders_and_audit_rows_commit_atomically(run, store, monkeypatch):
    requests = [
        make_request(1, "mudar_os", ordem_id=1, version=1, para_status="PLANEJADA")
    ]

    def fail_append_events(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(ledger, "append_events", fail_append_events)
        run(batch.apply_order_transitions, requests, work_orders=[order()])
    assert values(Store(store.spark, store.root).read(WORK_ORDERS), "status") == [
        "ABERTA"
    ]

    run(batch.apply_order_transitions, requests, work_orders=[order()])
    assert values(store.read(WORK_ORDERS), "status") == ["PLANEJADA"]
    assert values(store.read(STATUS_HISTORY), *TRANSITION_COLUMNS) == [
        ("OS", 1, "ABERTA", "PLANEJADA")
    ]


def test_permit_request_stores_hazards_as_json_and_transitions_order(run, store):
    hazards = ['Gás "doce"', None, 'Gás "doce"']
    requests = [
        make_request(request_id, "criar_pt", ordem_id=1, tipo="GERAL", riscos=hazards)
        for request_id in (1, 2)
    ]
    result_df = run(
        batch.request_permits, requests, work_orders=[order(1, "PLANEJADA")]
    )
    assert values(result_df, "request_id", "resultado", "riscos") == [
        (1, "applied", hazards),
        (2, "in_progress", None),
    ]
    assert values(store.read(WORK_PERMITS), "riscos") == [
        r'["Gás \"doce\"",null,"Gás \"doce\""]'
    ]
    assert values(store.read(STATUS_HISTORY), *TRANSITION_COLUMNS) == [
        ("OS", 1, "PLANEJADA", "AGUARDANDO_PT"),
        ("PT", 1, None, "SOLICITADA"),
    ]


def test_permit_decision_requires_approver_other_than_requester(run, store):
    decision_fields = {"version": 1, "usuario_id": 2}
    requests = [
        make_request(1, "aprovar", permissao_id=1, version=1),
        make_request(2, "aprovar", permissao_id=2, **decision_fields),
        make_request(3, "rejeitar", permissao_id=1, comentario="", **decision_fields),
        make_request(4, "rejeitar", permissao_id=1, comentario=" ", **decision_fields),
        make_request(5, "aprovar", permissao_id=3, **decision_fields),
    ]
    permits = [
        make_permit(1, validade_fim=NOW),
        make_permit(2, solicitante_id=2),
        make_permit(3),
    ]
    result_df = run(
        batch.decide_permits, requests, work_orders=[order()], work_permits=permits
    )
    outcomes = [outcome for _, outcome in values(result_df, "request_id", "resultado")]
    assert outcomes == [
        "not_approver",
        "own_permit",
        "no_reason",
        "applied",
        "conflict",
    ]
    rejected_df = store.read(WORK_PERMITS).filter("id = 1")
    assert values(rejected_df, "status", "comentario_decisao", "validade_fim") == [
        ("REJEITADA", " ", None)
    ]


def test_start_permits_treats_validity_end_as_inclusive(run):
    permits = [
        make_permit(1, "APROVADA", validade_fim=NOW + SECOND),
        make_permit(2, "APROVADA", ordem_id=2, validade_fim=NOW + SECOND),
        make_permit(3, "APROVADA", ordem_id=3, requer_loto=True),
    ]
    result_df = run(
        batch.start_permits,
        [make_request(id, "iniciar", permissao_id=id, version=1) for id in (1, 2, 3)],
        work_orders=[order(id, "AGUARDANDO_PT") for id in (1, 2, 3)],
        work_permits=permits,
        lockouts=[make_lockout(permissao_id=3, removido_em=NOW)],
    )
    assert values(result_df, "request_id", "resultado") == [
        (1, "applied"),
        (2, "expired"),
        (3, "no_lockout"),
    ]


def test_close_permits_uses_reported_hours_or_falls_back_to_elapsed_time(run):
    start_times = {1: NOW, 2: NOW - 16 * SECOND, 3: None, 4: NOW - 42_000 * DAY}
    reported_hours = {1: Decimal(0)}
    result_df = run(
        batch.close_permits,
        [
            make_request(
                id,
                "encerrar",
                permissao_id=id,
                version=1,
                horas_indisponivel=reported_hours.get(id),
            )
            for id in start_times
        ],
        work_orders=[
            order(
                id,
                "EM_EXECUCAO",
                data_inicio=start_times[id],
                horas_indisponivel=Decimal(9),
            )
            for id in start_times
        ],
        work_permits=[
            make_permit(id, "EM_EXECUCAO", ordem_id=id) for id in start_times
        ],
    )
    assert values(result_df, "request_id", "horas_indisponivel") == [
        (1, 0),
        (2, Decimal("0.01")),
        (3, None),
        (4, None),
    ]


def test_batch_reads_state_committed_by_previous_batch(run, store):
    lockout_fields = {
        "permissao_id": 1,
        "ponto_isolamento": "Valve",
        "tipo_energia": "MECANICA",
        "cadeado_numero": "CD-1",
    }
    requests = [
        make_request(1, "remover_bloqueio", permissao_id=1, bloqueio_id=1),
        make_request(2, "aplicar_bloqueio", **lockout_fields),
        make_request(3, "aplicar_bloqueio", **lockout_fields),
    ]
    tables = {
        "work_permits": [make_permit(1, "APROVADA")],
        "lockouts": [make_lockout(1)],
    }
    run(batch.remove_lockouts, requests, **tables)
    assert values(run(batch.apply_lockouts, requests, **tables), "resultado") == [
        "applied",
        "in_use",
    ]
    assert values(store.read(LOCKOUTS), "id", "removido_por") == [(1, 1), (2, None)]
    assert values(store.read(STATUS_HISTORY), "id", "para_status") == [
        (1, "LOTO_REMOVIDO"),
        (2, "LOTO_APLICADO"),
    ]
