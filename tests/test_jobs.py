"""Test the output that batch jobs write to the store, including after interruptions and reruns."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, HOUR, MICROSECOND
from keelwatch.jobs import backfill
from keelwatch.jobs.bulk_load import QUARANTINED_LINES, order_history_bulk_load
from keelwatch.jobs.enrichment import run_turn, ingest_readings_and_refresh
from keelwatch.jobs.housekeeping import append_flagged_permits, purge_load_test
from keelwatch.jobs.ingest import (
    QUARANTINED_READINGS,
    UNIQUE_READINGS,
    append_batch,
    telemetry_load,
)
from keelwatch.jobs.master import (
    QUARANTINED_EXPORT_LINES,
    equipment_master_history,
    equipment_master_load,
)
from keelwatch.jobs.predictive import predictive_orders
from keelwatch.jobs.serving import get_serving_store, sync_serving_copies
from keelwatch.operators.skew import MAX_GROUP_ROWS_SETTING
from keelwatch.plans.audit import check_transitions
from keelwatch.plans.health import compute_current_health
from keelwatch.schemas import (
    EQUIPMENT,
    EQUIPMENT_HEALTH,
    LOCKOUTS,
    STATUS_HISTORY,
    TELEMETRY,
    WORK_ORDERS,
    WORK_PERMITS,
)
from keelwatch.sources.tables import open_store, with_store_overlay
from tests.building import (
    NOW,
    change,
    make_drift_readings,
    make_event,
    make_dataframe,
    machine,
    order,
    make_permit,
    person,
    make_reading,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows


def test_second_sync_sends_current_master_and_skips_unchanged_gold_rows(
    store, tmp_path
):
    for tags, expected_gold_rows in [("M", 4), ("MN", 0)]:
        folder = write_tables(
            tmp_path / tags,
            telemetry=make_drift_readings(),
            equipment=list(map(machine, tags)),
        )
        report_df = sync_serving_copies(store.spark, folder, target=store.root)
        sent_counts = dict(values(report_df, "tabela", "enviadas"))
        assert (sent_counts.pop("equipment"), sum(sent_counts.values())) == (
            len(tags),
            expected_gold_rows,
        )
        assert set(values(report_df, "divergentes")) == {0}


def test_master_load_upserts_in_file_order_and_quarantines_invalid_lines(
    store, tmp_path
):
    # Synthetic lines, intentionally malformed.
    invalid_lines = {
        'A,"open,BOMBA,North,,,,,1,2020-01-01': "open_quote",
        "A,short": "field_count",
        "A,long,,,,,,,1,2020-01-01,": "field_count",
        '"",no tag,,,,,,,1,2020-01-01': "null_tag",
        "A,padded,,,,,,, 1,2020-01-01": "bad_potencia_kw",
        "A,huge,,,,,,,2147483648,2020-01-01": "bad_potencia_kw",
        "A,unreal,,,,,,,1,2019-02-30": "bad_data_instalacao",
        "A,partial,,,,,,,1,2019-2-3": "bad_data_instalacao",
    }
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    header = ",".join(EQUIPMENT.columns)
    older_lines = ["A,oldest,,,,,,,,", "B,older,,,,,,,,", 'B," 6"", wide\\ ",,,,,,,,']
    (export_dir / "1.csv").write_text("\n".join([header, *older_lines]))
    (export_dir / "2.csv").write_text(
        "\n".join([header, "", "A, newest ,,,,,,,-5,2020-02-29", *invalid_lines])
    )
    folder = write_tables(tmp_path / "source", equipment=[machine("A"), machine("C")])
    master_df = equipment_master_load(
        store.spark, folder, target=store.root, export=str(export_dir)
    )
    assert values(
        master_df, "tag", "nome", "unidade", "potencia_kw", "data_instalacao", "efeito"
    ) == [
        ("A", " newest ", None, -5, date(2020, 2, 29), "updated"),
        ("B", ' 6", wide\\ ', None, None, None, "inserted"),
        ("C", "Machine C", "North", None, None, "kept"),
    ]
    store.refresh()
    assert dict(values(store.read(QUARANTINED_EXPORT_LINES))) == invalid_lines


def test_master_history_skips_noop_updates_and_deleted_intervals(spark, tmp_path):
    changes = [
        change(1, "update_postimage", "M"),
        change(2, "update_postimage", "M", nome="Renamed"),
        change(3, "delete", "M"),
        change(4, "delete", "M"),
        change(4, "insert", "M", nome="Renamed"),
        change(5, "delete", "never there"),
    ]
    folder = write_tables(
        tmp_path, equipment=[machine()], equipment_changes=changes * 2
    )
    assert values(
        equipment_master_history(spark, folder), "ate_versao", "desde_versao", "nome"
    ) == [
        (2, None, "Machine M"),
        (3, 2, "Renamed"),
        (None, 4, "Renamed"),
    ]


def test_telemetry_load_overwrites_existing_data_and_schema(store, tmp_path):
    with store.transaction() as transaction:
        transaction.replace(
            EQUIPMENT.named(TELEMETRY.name),
            make_dataframe(store.spark, EQUIPMENT, [machine("old")]),
        )
    readings = [
        make_reading(unidade="Wrong", corrente_a=float("nan")),
        make_reading("m"),
        make_reading(None),
        make_reading(at=None),
    ]
    telemetry_load(
        store.spark,
        write_tables(tmp_path, telemetry=readings, equipment=[machine()]),
        target=store.root,
    )
    store.refresh()
    assert values(store.read(TELEMETRY)) == [
        ("M", "North", "BOMBA", NOW, 2.0, 60.0, 100.0, None, NOW)
    ]
    assert values(store.read(QUARANTINED_READINGS), "motivo") == [
        "null_key",
        "null_key",
        "unknown_tag",
    ]


def test_append_batch_never_overwrites_existing_readings(store):
    first_batch = [
        make_reading(vibracao_mm_s=float("nan")),
        make_reading(vibracao_mm_s=9.0),
        make_reading(recebido_em=NOW + HOUR),
    ]
    second_batch = [
        make_reading(vibracao_mm_s=1.0, recebido_em=NOW - HOUR),
        make_reading(at=NOW + HOUR),
    ]
    insert_counts = [
        append_batch(store, make_dataframe(store.spark, TELEMETRY, rows))
        for rows in (first_batch, second_batch, second_batch, [])
    ]
    assert insert_counts == [1, 1, 0, 0]
    assert values(store.read(UNIQUE_READINGS), "leitura_em", "vibracao_mm_s") == [
        (NOW, 9.0),
        (NOW + HOUR, 2.0),
    ]


@pytest.mark.usefixtures("strained")
def test_append_batch_scans_existing_readings_once_for_batch_dates_only(
    store, scanned_readings
):
    initial_batch = [
        make_reading(f"M{number}", NOW - age * DAY)
        for number in range(50)
        for age in (0, 1)
    ]
    null_key_batch = [make_reading(None), make_reading(at=None)]
    overlapping_batch = [
        *null_key_batch,
        *[make_reading("M0")] * 100,
        make_reading("new"),
        make_reading("new"),
        make_reading(""),
    ]
    batches = [
        initial_batch,
        overlapping_batch,
        null_key_batch,
        [],
        [make_reading(at=NOW + DAY)],
    ]
    assert [
        append_batch(store, make_dataframe(store.spark, TELEMETRY, rows))
        for rows in batches
    ] == [100, 2, 0, 0, 1]
    assert scanned_readings.value == 50


@pytest.mark.parametrize("count", [300, 1_200])
def test_rows_per_task_stay_bounded_as_batch_size_grows(store, configure, count):
    configure({MAX_GROUP_ROWS_SETTING: "10"})
    same_day_readings = [
        make_reading(at=NOW + step * MICROSECOND) for step in range(count)
    ]
    insert_counts = [
        append_batch(store, make_dataframe(store.spark, TELEMETRY, rows))
        for rows in (same_day_readings[::6], same_day_readings)
    ]
    assert insert_counts == [count // 6, count - count // 6]
    assert (
        max(
            values(
                store.read(UNIQUE_READINGS).groupBy(F.input_file_name()).count(),
                "count",
            )
        )
        <= 200
    )


def test_bulk_load_numbers_orders_by_open_time_and_records_rejection_reasons(
    store, tmp_path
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
    valid_row = {column: order()[column] for column in shared_columns} | {
        "data_abertura": NOW
    }
    row_overrides = [
        {"horas_indisponivel": 2.675},
        {"data_abertura": NOW - DAY, "horas_indisponivel": -1.0},
        {"horas_indisponivel": float("nan")},
        {"solicitante_id": 9},
        {"status": "aberta"},
        {"titulo": None},
    ]
    import_rows = [
        valid_row | {"linha": line} | overrides
        for line, overrides in enumerate(row_overrides, start=1)
    ]
    folder = write_tables(
        tmp_path,
        order_imports=import_rows,
        people=[person()],
        work_orders=[order(999_998)],
    )
    loaded_df = order_history_bulk_load(store.spark, folder, target=store.root)
    assert values(loaded_df, "linha", "numero", "horas_indisponivel") == [
        (1, "OS-2025-1000000", Decimal("2.68")),
        (2, "OS-2025-999999", Decimal("-1.00")),
    ]
    store.refresh()
    reasons = [
        "horas_indisponivel: range",
        "solicitante_id: unknown",
        "status: enum",
        "titulo: required",
    ]
    assert values(store.read(QUARANTINED_LINES), "motivo") == reasons


def test_audit_backfill_creates_valid_transitions_and_floors_to_microseconds(
    store, tmp_path
):
    started_before_opened = order(
        1, "AGUARDANDO_PT", data_abertura=NOW, data_inicio=NOW - MICROSECOND
    )
    audit_df = backfill.backfill_order_audit(
        store.spark,
        write_tables(tmp_path / "reversed", work_orders=[started_before_opened]),
    )
    assert values(audit_df, "passo", "criado_em") == [
        (1, NOW),
        (2, NOW - MICROSECOND),
        (3, NOW - MICROSECOND),
    ]

    folder = write_tables(
        tmp_path / "plain",
        work_orders=[order(1), order(2, "CONCLUIDA"), order(3, "CANCELADA")],
    )
    backfill.backfill_order_audit(store.spark, folder, target=store.root)
    store.refresh()
    assert values(store.read(STATUS_HISTORY), "id") == list(range(1, 9))
    assert check_transitions(store.spark, with_store_overlay(folder, store)).isEmpty()


def test_backfilled_permits_are_never_self_approved(spark, tmp_path):
    supervisors = [
        person(1, "SUPERVISOR"),
        person(2, "SUPERVISOR"),
        person(3, "SUPERVISOR", unidade="South"),
    ]
    units = {1: "North", 2: "North", 3: "South"}
    orders = [
        order(person_id, "CONCLUIDA", solicitante_id=person_id, unidade=unit)
        for person_id, unit in units.items()
    ]
    folder = write_tables(
        tmp_path, people=supervisors, work_orders=orders, equipment=[machine(tipo=None)]
    )
    assert values(
        backfill.backfill_missing_permits(spark, folder), "ordem_id", "aprovador_id"
    ) == [(1, 2), (2, 1)]


def test_predictive_orders_require_planner_and_can_be_requested_by_tag(store, tmp_path):
    tables = {
        "telemetry": make_drift_readings(),
        "equipment": [machine(), machine("silent")],
    }
    assert predictive_orders(
        store.spark, write_tables(tmp_path / "nobody", people=[person()], **tables)
    ).isEmpty()
    folder = write_tables(
        tmp_path / "planned", people=[person(1, "PLANEJADOR")], **tables
    )
    for tag, expected in [(None, ("silent", "P3")), ("M", ("M", "P4"))]:
        new_orders_df = predictive_orders(
            store.spark, folder, target=store.root, tag=tag
        )
        assert values(new_orders_df, "equipamento_tag", "prioridade") == [expected]
    store.refresh()
    events_df = with_store_overlay(folder, store)(STATUS_HISTORY)
    assert values(events_df, "entidade_id", "para_status") == [
        (10**15 + 1, "ABERTA"),
        (10**15 + 2, "ABERTA"),
    ]


def test_purge_deletes_only_rows_with_exact_load_test_marker(spark, tmp_path):
    titles = ["[carga] one", " [carga]", "[CARGA]", "a [carga]", "c"]
    comments = ["gerador de carga", "gerador de carga ", None]
    folder = write_tables(
        tmp_path,
        work_orders=[
            order(order_id, titulo=title) for order_id, title in enumerate(titles)
        ],
        status_history=[
            make_event(event_id, None, "ABERTA", comentario=comment)
            for event_id, comment in enumerate(comments)
        ],
    )
    store = open_store(spark, folder, None, WORK_ORDERS, STATUS_HISTORY)
    assert purge_load_test(store) == {"work_orders": 1, "status_history": 1}
    assert purge_load_test(store) == {"work_orders": 0, "status_history": 0}


def test_permit_append_supports_schema_evolution(store):
    old_schema = WORK_PERMITS.without("requer_loto")
    with store.transaction() as transaction:
        transaction.replace(
            old_schema, make_dataframe(store.spark, old_schema, [make_permit(1)])
        )
    for _ in range(2):
        permits_df = append_flagged_permits(
            store,
            make_dataframe(
                store.spark, WORK_PERMITS, [make_permit(2, requer_loto=True)]
            ),
        )
        assert values(permits_df, "id", "requer_loto") == [(1, False), (2, True)]
    assert store.read(LOCKOUTS).isEmpty()


def test_served_scores_match_full_recompute_after_new_and_late_readings(
    spark, tmp_path
):
    history = [
        make_reading(tag, NOW - age * DAY, vibracao_mm_s=2 + age / 50)
        for tag in "AB"
        for age in range(5, 20)
    ]
    folder = write_tables(
        tmp_path, telemetry=history, equipment=[machine(tag) for tag in "ABC"]
    )
    lake_store = open_store(spark, folder, None, TELEMETRY)
    serving_store = get_serving_store(lake_store)
    run_turn(lake_store, serving_store, folder, NOW)
    spike = make_reading("A", NOW, vibracao_mm_s=6.0)
    late_reading = make_reading("B", NOW - 40 * DAY, vibracao_mm_s=9.0)
    served_df = ingest_readings_and_refresh(
        lake_store,
        serving_store,
        folder,
        make_dataframe(spark, TELEMETRY, [spike, late_reading, make_reading("C")]),
        NOW,
    )
    columns = EQUIPMENT_HEALTH.columns
    assert_same_rows(
        served_df.select(*columns),
        compute_current_health(spark, with_store_overlay(folder, lake_store)).select(
            *columns
        ),
    )
    assert values(served_df.filter("health_score < score_antes"), "tag", "risco") == [
        ("A", "CRITICO"),
        ("B", "MEDIO"),
    ]
