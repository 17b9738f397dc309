"""Test repeated job runs against the same store as the source data changes."""

import pytest

from keelwatch.functions.clock import DAY
from keelwatch.jobs.housekeeping import purge_load_test_orders
from keelwatch.jobs.ingest import telemetry_append_new
from keelwatch.jobs.master import equipment_search_with_fallback, sync_master_snapshot
from keelwatch.jobs.predictive import (
    GENERATED_ID_OFFSET,
    AUDIT_COMMENT,
    daily_maintenance_loop,
    predictive_orders,
)
from keelwatch.jobs.sequences import order_id_sequence
from keelwatch.jobs.serving import sync_gold_triggered
from keelwatch.plans.orders import order_serving_view
from keelwatch.schemas import WORK_ORDERS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import read_table, with_store_overlay
from keelwatch.workflow.batch import apply_order_transitions, create_orders
from keelwatch.workflow.identity import highest_id
from tests.building import (
    NOW,
    change,
    make_drift_readings,
    machine,
    order,
    make_permit,
    person,
    make_reading,
    make_request,
    values,
    write_tables,
)

CREATE_ORDER_REQUEST = make_request(
    1, "criar_os", equipamento_tag="M", tipo="CORRETIVA", prioridade="P1", titulo="Leak"
)


@pytest.mark.parametrize("job", [sync_gold_triggered])
def test_sync_backfills_missed_days_and_is_idempotent(store, tmp_path, job):
    initial_readings = [make_reading(vibracao_mm_s=1.0)]
    new_readings = [
        make_reading(recebido_em=NOW + DAY),
        make_reading(at=NOW + DAY),
        make_reading(at=NOW + 3 * DAY),
    ]
    job(
        store.spark,
        write_tables(tmp_path / "first", telemetry=initial_readings),
        target=store.root,
    )
    source_dir = write_tables(
        tmp_path / "later", telemetry=initial_readings + new_readings
    )
    for _ in range(2):
        daily_df = job(
            store.spark, source_dir, target=store.root, cutoffs=[NOW + 2 * DAY]
        )
        assert [
            (day.day, mean) for day, mean in values(daily_df, "data", "vibracao_mm_s")
        ] == [(30, 1.5), (1, 2), (3, 2)]


def test_daily_loop_picks_up_application_order_changes(store, tmp_path):
    def run_daily_loop(day_offset: int, *orders: dict) -> list:
        tables = {
            "telemetry": make_drift_readings(vibracao_mm_s=4.0),
            "equipment": [machine()],
            "people": [person(7)],
        }
        source_dir = write_tables(
            tmp_path / "source", work_orders=list(orders), **tables
        )
        report_df = daily_maintenance_loop(
            store.spark,
            source_dir,
            target=store.root,
            as_of=NOW + day_offset * DAY,
            requester=7,
        )
        return values(report_df.drop("tag", "unidade", "health_score", "mttr_horas"))

    generated_order = (GENERATED_ID_OFFSET + 1, NOW, "P1", 7, AUDIT_COMMENT)
    assert run_daily_loop(0, order(1)) == [(1, 1, *generated_order)]
    assert run_daily_loop(1, order(1, "CONCLUIDA"), order(2), order(3), order(4)) == [
        (3, 4, *generated_order)
    ]


def test_predictive_order_requires_active_requester_and_supports_transitions(
    store, tmp_path
):
    cancel_request = make_request(
        1,
        "mudar_os",
        ordem_id=GENERATED_ID_OFFSET + 1,
        version=1,
        para_status="CANCELADA",
    )
    people = [person(1), person(2, ativo=False)]
    source_dir = write_tables(
        tmp_path, equipment=[machine()], people=people, app_requests=[cancel_request]
    )

    def generate_orders(requester: int) -> list:
        return values(
            predictive_orders(
                store.spark, source_dir, target=store.root, requester=requester
            ),
            "id",
        )

    assert [generate_orders(2), generate_orders(1)] == [[], [GENERATED_ID_OFFSET + 1]]
    assert values(
        apply_order_transitions(store.spark, source_dir, target=store.root), "status"
    ) == ["CANCELADA"]
    assert [generate_orders(1), generate_orders(1)] == [[GENERATED_ID_OFFSET + 2], []]


def test_new_order_does_not_reuse_id_or_permit_of_purged_order(
    store, tmp_path, monkeypatch
):
    tables = {
        "work_orders": [
            order(1),
            order(2, titulo="[carga]"),
            order(3, titulo="[carga]"),
        ],
        "people": [person()],
    }
    source_dir = write_tables(
        tmp_path,
        work_permits=[make_permit(ordem_id=2)],
        equipment=[machine()],
        app_requests=[CREATE_ORDER_REQUEST],
        **tables
    )
    purge_load_test_orders(store.spark, source_dir, target=store.root)
    create_orders(store.spark, source_dir, target=store.root)
    store.refresh()
    serving_rows = values(
        order_serving_view(store.spark, with_store_overlay(source_dir, store)),
        "id",
        "numero",
        "pt_ativa.status",
    )
    assert serving_rows == [(1, "OS-2025-000001", None), (4, "OS-2025-000004", None)]
    monkeypatch.setattr(Store, "read", None)
    assert highest_id(Store(store.spark, store.root), WORK_ORDERS) == 4


def test_ids_from_rolled_back_imports_and_orphan_references_are_not_reused(
    spark, tmp_path
):
    shared_columns = [
        "equipamento_tag",
        "unidade",
        "tipo",
        "prioridade",
        "status",
        "origem",
        "titulo",
        "solicitante_id",
    ]
    import_row = {column: order()[column] for column in shared_columns} | {
        "linha": 9,
        "data_abertura": NOW,
    }
    tables = {
        "work_orders": [order()],
        "work_permits": [make_permit(ordem_id=3)],
        "equipment": [machine()],
    }
    source_dir = write_tables(
        tmp_path,
        order_imports=[import_row],
        people=[person()],
        app_requests=[CREATE_ORDER_REQUEST],
        **tables
    )
    assert values(order_id_sequence(spark, source_dir).drop("numero")) == [
        ("given", 1, 1, True, 0),
        ("import", 9, 2, False, 0),
        ("request", 1, 4, True, 1),
    ]


def test_equipment_search_is_read_only_and_returns_no_duplicates(store, tmp_path):
    csv_rows = [{"linha": 1, "texto": "E,Bomba,,,,,,,,"}]
    source_dir = write_tables(
        tmp_path / "source", equipment=[machine("bomba")], equipment_csv=csv_rows
    )
    for expected in [
        ("CSV_LOCAL", "E"),
        ("LAKEHOUSE_SYNCED", "bomba"),
        ("LAKEHOUSE_SYNCED", "bomba"),
    ]:
        files_before = set(tmp_path.rglob("*"))
        result_df = equipment_search_with_fallback(
            store.spark, source_dir, target=store.root, term="bomba"
        )
        assert (values(result_df, "fonte", "tag"), set(tmp_path.rglob("*"))) == (
            [expected],
            files_before,
        )
        sync_master_snapshot(store.spark, source_dir, target=store.root)
