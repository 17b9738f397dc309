"""Replay produces the same outcomes and final state as applying requests sequentially."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from keelwatch.functions.clock import HOUR, MINUTE
from keelwatch.operators.skew import MAX_GROUP_ROWS_SETTING
from keelwatch.schemas import WORK_ORDERS
from keelwatch.streaming.requests import stream_apply_requests
from keelwatch.streaming.runner import Intake
from keelwatch.workflow.replay import replay_all_requests, replay_order_requests
from tests.building import (
    NOW,
    to_arrow_table,
    make_lockout,
    machine,
    order,
    make_permit,
    person,
    make_request,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.sequential import Sequential

PEOPLE_ROWS = [
    person(1),
    person(2, "SUPERVISOR"),
    person(3, "SEGURANCA"),
    person(4, ativo=False),
]
ISOLATION_POINT = {"ponto_isolamento": "Valve", "tipo_energia": "MECANICA"}


def assert_replay_matches_sequential(store, source_dir: str) -> dict[int, str]:
    expected = Sequential(source_dir).run()
    outcomes_df = replay_all_requests(store.spark, source_dir, target=store.root)
    assert dict(values(outcomes_df, "request_id", "resultado")) == expected.outcomes
    assert_same_tables(store, expected)
    return expected.outcomes


def assert_stream_matches_sequential(
    store, source_dir: str, deliveries: int
) -> DataFrame:
    expected = Sequential(source_dir, "linked_requests").run()
    outcomes_df = stream_apply_requests(
        store.spark, source_dir, target=store.root, intake=Intake(deliveries=deliveries)
    )
    assert values(outcomes_df, "request_id", "resultado") == sorted(
        expected.outcomes.items()
    )
    assert_same_tables(store, expected)
    return outcomes_df


def assert_same_tables(store, expected: Sequential) -> None:
    store.refresh()
    for table, rows in expected.rows.items():
        assert_same_rows(store.read(table), to_arrow_table(table, list(rows.values())))


def write_high_contention_tables(source_dir, seed: int) -> str:
    """Write many random requests against a few orders, permits and padlocks, so nearly all depend on earlier ones."""
    choice = random.Random(seed).choice
    orders = [
        order(id, choice(["ABERTA", "PLANEJADA", "AGUARDANDO_PT", "EM_EXECUCAO"]))
        for id in range(1, 13)
    ]
    permits = [
        make_permit(
            id,
            choice(
                ["SOLICITADA", "SOLICITADA", "APROVADA", "EM_EXECUCAO", "REJEITADA"]
            ),
            ordem_id=choice(range(1, 14)),
            solicitante_id=choice([1, 2]),
            requer_loto=choice([True, False, None]),
            validade_fim=choice([None, NOW + 2 * MINUTE, NOW + HOUR]),
        )
        for id in range(1, 17)
    ]
    padlocks = [f"CD-{number}" for number in range(12)]
    lockouts = [
        make_lockout(
            id, permissao_id=choice(range(1, 18)), cadeado_numero=choice(padlocks)
        )
        for id in range(1, 13)
    ]
    actions = "criar_os criar_pt aprovar aprovar rejeitar iniciar encerrar aplicar_bloqueio remover_bloqueio".split()
    requests = []
    for request_id in range(1, 900):
        action = choice([*actions, "editar_os", "mudar_os", "iniciar", "encerrar"])
        lockout = choice(lockouts)
        fields = {
            "usuario_id": choice([1, 2, 2, 3, 3, 3, 4]),
            "ordem_id": choice(range(1, 14)),
            "permissao_id": (
                lockout["permissao_id"]
                if action == "remover_bloqueio"
                else choice(range(1, 18))
            ),
            "bloqueio_id": lockout["id"],
            "version": choice(range(1, 5)),
            "para_status": choice(
                [
                    "PLANEJADA",
                    "PLANEJADA",
                    "AGUARDANDO_PT",
                    "AGUARDANDO_PT",
                    "CANCELADA",
                ]
            ),
            "tipo": "GERAL" if action == "criar_pt" else "PREVENTIVA",
            "titulo": choice([None, f"Title {request_id}"]),
            "prioridade": choice([None, "P1", "P2"]),
            "comentario": choice([None, "Because"]),
            "cadeado_numero": choice(padlocks),
        }
        requests.append(
            make_request(
                request_id, action, equipamento_tag="M", **ISOLATION_POINT, **fields
            )
        )
    source_tables = {
        "work_orders": orders,
        "work_permits": permits,
        "lockouts": lockouts,
    }
    return write_tables(
        source_dir,
        people=PEOPLE_ROWS,
        equipment=[machine()],
        app_requests=requests,
        **source_tables,
    )


def test_replay_matches_sequential_on_sample_data(store, tables):
    assert_replay_matches_sequential(store, tables)


def test_replay_matches_sequential_under_high_contention(store, tmp_path):
    outcomes = assert_replay_matches_sequential(
        store, write_high_contention_tables(tmp_path, seed=1)
    )
    assert {
        "applied",
        "stale",
        "in_use",
        "locked",
        "already_removed",
        "in_progress",
    } <= set(outcomes.values())


@pytest.mark.usefixtures("strained")
def test_replay_matches_sequential_with_skewed_keys(store, rough_tables):
    assert_replay_matches_sequential(store, rough_tables)


def test_replay_handles_full_permit_lifecycle(store, tmp_path):
    requests = [
        make_request(1, "iniciar", permissao_id=1, version=2),
        make_request(2, "aprovar", permissao_id=1, version=1, usuario_id=2),
        make_request(
            3,
            "aplicar_bloqueio",
            permissao_id=2,
            cadeado_numero="CD-1",
            **ISOLATION_POINT,
        ),
        make_request(4, "iniciar", permissao_id=1, version=2),
        make_request(
            5, "editar_os", ordem_id=1, version=2, titulo="Edited after the start"
        ),
        make_request(6, "encerrar", permissao_id=1, version=3),
        make_request(7, "remover_bloqueio", permissao_id=1, bloqueio_id=1),
        make_request(
            8,
            "aplicar_bloqueio",
            permissao_id=2,
            cadeado_numero="CD-1",
            **ISOLATION_POINT,
        ),
        make_request(9, "encerrar", permissao_id=1, version=3),
        make_request(10, "editar_os", ordem_id=1, version=4, titulo="Too late"),
        make_request(11, "apagar_os", ordem_id=1, version=4),
    ]
    source_dir = write_tables(
        tmp_path,
        people=PEOPLE_ROWS,
        work_orders=[order(1, "AGUARDANDO_PT"), order(2, "AGUARDANDO_PT")],
        work_permits=[
            make_permit(1, requer_loto=True),
            make_permit(2, "APROVADA", ordem_id=2),
        ],
        lockouts=[make_lockout(1)],
        app_requests=requests,
    )
    outcomes = assert_replay_matches_sequential(store, source_dir)
    rejected = {id: outcome for id, outcome in outcomes.items() if outcome != "applied"}
    assert rejected == {
        1: "stale",
        3: "in_use",
        6: "locked",
        10: "final",
        11: "invalid",
    }


def test_replay_handles_edits_exceeding_max_group_rows(spark, tmp_path, configure):
    configure({MAX_GROUP_ROWS_SETTING: "50"})
    versions = [version + offset for version in range(1, 41) for offset in (1, 0, 0)]
    requests = [
        make_request(
            request_id,
            "editar_os",
            ordem_id=1,
            version=version,
            titulo=f"Edit {request_id}",
        )
        for request_id, version in enumerate([1000] * 200 + versions, start=1)
    ]
    source_dir = write_tables(
        tmp_path, people=PEOPLE_ROWS, work_orders=[order()], app_requests=requests
    )
    applied_ids = [
        id
        for id, outcome in Sequential(source_dir).run().outcomes.items()
        if outcome == "applied"
    ]
    assert len(applied_ids) > 30
    assert values(
        replay_order_requests(spark, source_dir), "titulo", "aplicadas", "recusadas"
    ) == [
        (f"Edit {applied_ids[-1]}", len(applied_ids), len(requests) - len(applied_ids))
    ]


def test_replay_handles_thousands_of_edits_to_one_order(spark, tmp_path):
    edits = (
        make_request(id, "editar_os", ordem_id=1, version=id // 2, titulo=f"Edit {id}")
        for id in range(2, 10_002)
    )
    source_dir = write_tables(
        tmp_path, people=PEOPLE_ROWS, work_orders=[order()], app_requests=list(edits)
    )
    replayed_df = replay_order_requests(spark, source_dir)
    assert values(replayed_df, "titulo", "version", "recusadas") == [
        ("Edit 10000", 5001, 5000)
    ]


def test_stream_matches_sequential_on_sample_data(store, tables):
    assert_stream_matches_sequential(store, tables, deliveries=2)


@pytest.mark.usefixtures("strained")
def test_stream_matches_sequential_with_skewed_keys(store, rough_tables):
    assert_stream_matches_sequential(store, rough_tables, deliveries=1)


@pytest.mark.parametrize("deliveries", [1, 3])
def test_stream_handles_full_order_lifecycle(store, tmp_path, deliveries):
    order_fields = {
        "equipamento_tag": "M",
        "tipo": "CORRETIVA",
        "prioridade": "P1",
        "titulo": "Leak",
    }
    requests = [
        make_request(1, "mudar_os", ordem_ref=2, version=1, para_status="PLANEJADA"),
        make_request(2, "criar_os", **order_fields),
        make_request(
            3, "mudar_os", ordem_ref=2, ordem_id=1, version=1, para_status="PLANEJADA"
        ),
        make_request(
            4,
            "criar_pt",
            ordem_ref=2,
            tipo="GERAL",
            requer_loto=True,
            medidas_controle="Drain it",
        ),
        make_request(5, "criar_pt", ordem_ref=2, tipo="GERAL"),
        make_request(6, "aprovar", permissao_ref=5, version=1, usuario_id=2),
        make_request(7, "aprovar", permissao_ref=4, version=1, usuario_id=2),
        make_request(
            8,
            "aplicar_bloqueio",
            permissao_ref=4,
            cadeado_numero="CD-1",
            **ISOLATION_POINT,
        ),
        make_request(9, "iniciar", permissao_ref=4, version=2),
        make_request(
            10,
            "editar_os",
            ordem_id=2,
            version=4,
            titulo="By an id that nobody was told",
        ),
        make_request(
            11,
            "editar_os",
            ordem_ref=4,
            version=4,
            titulo="By a request of another kind",
        ),
        make_request(12, "encerrar", permissao_ref=4, version=3),
        make_request(13, "remover_bloqueio", permissao_ref=4, bloqueio_ref=8),
        make_request(
            14,
            "encerrar",
            permissao_ref=4,
            version=3,
            horas_indisponivel=Decimal("2.5"),
        ),
    ]
    source_dir = write_tables(
        tmp_path,
        people=PEOPLE_ROWS,
        equipment=[machine()],
        work_orders=[order()],
        linked_requests=requests,
    )
    outcomes = {
        id: rest
        for id, *rest in values(
            assert_stream_matches_sequential(store, source_dir, deliveries)
        )
    }
    rejected = {
        id: outcome for id, (outcome, *_) in outcomes.items() if outcome != "applied"
    }
    assert rejected == {5: "in_progress", 12: "locked"} | dict.fromkeys(
        [1, 6, 10, 11], "not_found"
    )
    assert outcomes[2] == ["applied", 2, "CONCLUIDA", 5, Decimal("2.5"), None]
    assert outcomes[8] == ["applied", 1, "ENCERRADA", 4, None, "Drain it"]


def test_replay_resolves_ids_generated_by_earlier_requests(store, tmp_path):
    order_fields = {
        "equipamento_tag": "M",
        "tipo": "CORRETIVA",
        "prioridade": "P1",
        "titulo": "Leak",
    }
    requests = [
        make_request(1, "mudar_os", ordem_id=2, version=1, para_status="PLANEJADA"),
        make_request(2, "criar_os", **order_fields),
        make_request(3, "mudar_os", ordem_id=2, version=1, para_status="PLANEJADA"),
        make_request(4, "criar_pt", ordem_id=2, tipo="GERAL"),
        make_request(5, "criar_pt", ordem_id=1, tipo="GERAL"),
        make_request(6, "aprovar", permissao_id=1, version=1, usuario_id=2),
        make_request(7, "iniciar", permissao_id=1, version=2),
        make_request(8, "encerrar", permissao_id=1, version=3),
    ]
    source_tables = {
        "people": PEOPLE_ROWS,
        "equipment": [machine()],
        "work_orders": [order(1, "PLANEJADA")],
    }
    outcomes = assert_replay_matches_sequential(
        store, write_tables(tmp_path, app_requests=requests, **source_tables)
    )
    assert list(outcomes.values()) == ["not_found", *["applied"] * 7]
    assert values(store.read(WORK_ORDERS), "id", "status") == [
        (1, "AGUARDANDO_PT"),
        (2, "CONCLUIDA"),
    ]
