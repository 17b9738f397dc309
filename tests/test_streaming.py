"""Tests for streaming jobs that read a landing directory: late data, restarts and failures."""

import threading
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from keelwatch.functions.clock import DAY, HOUR, SECOND
from keelwatch.jobs.master import equipment_search_with_fallback
from keelwatch.operators.skew import MAX_GROUP_ROWS_SETTING
from keelwatch.plans.telemetry import equipment_trend_summary
from keelwatch.schemas import (
    EQUIPMENT_CHANGES,
    LINKED_REQUESTS,
    QUERY_LATENCY,
    STATUS_HISTORY,
    TELEMETRY,
)
from keelwatch.session import TIMESTAMP_SETTING
from keelwatch.sources.store import Store
from keelwatch.streaming import enrichment, handover
from keelwatch.streaming.audit import (
    SEEN_EVENTS,
    stream_audit_validate,
    stream_live_backlog,
)
from keelwatch.streaming.handover import batch_stream_handover
from keelwatch.streaming.read_load import stream_load_metrics
from keelwatch.streaming.requests import stream_apply_requests
from keelwatch.streaming.runner import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    Intake,
    StreamJob,
)
from keelwatch.streaming.sync import stream_sync_continuous
from keelwatch.streaming.telemetry import (
    stream_daily_telemetry,
    stream_degradation_alerts,
)
from tests.building import (
    NOW,
    change,
    make_drift_readings,
    make_event,
    write_landing_file,
    machine,
    order,
    person,
    make_reading,
    make_request,
    timing,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def follow(store, tmp_path):
    """Return a job runner factory. Each run writes a landing file, restarts the job and returns its output table."""

    def make_runner(job, table, **source_tables):
        source_dir = write_tables(tmp_path / "source", **source_tables)

        def ingest(*rows):
            intake = Intake(write_landing_file(tmp_path / "landing", table, list(rows)))
            return job(store.spark, source_dir, target=store.root, intake=intake)

        return ingest

    return make_runner


def test_reading_years_late_updates_daily_aggregate(follow):
    ingest = follow(stream_daily_telemetry, TELEMETRY)
    ingest(make_reading(at=NOW - 999 * DAY), make_reading())
    daily_df = ingest(
        make_reading(at=NOW - 999 * DAY, vibracao_mm_s=3.0), make_reading(None)
    )
    assert values(daily_df, "leituras", "vibracao_mm_s") == [(1, 2.0), (2, 2.5)]


def test_readings_beyond_max_lateness_are_dropped(follow):
    ingest = follow(partial(stream_daily_telemetry, max_lateness="2 days"), TELEMETRY)
    ingest(make_reading(at=NOW - 9 * DAY), make_reading(at=NOW - DAY), make_reading())
    daily_df = ingest(make_reading(at=NOW - 9 * DAY), make_reading(at=NOW - DAY))
    assert [count for _, count in values(daily_df, "data", "leituras")] == [1, 2, 1]


@pytest.mark.parametrize(
    ("job", "table", "row", "column", "expected"),
    [
        (stream_daily_telemetry, TELEMETRY, make_reading(), "leituras", 2),
        (stream_load_metrics, QUERY_LATENCY, timing(5.0), "consultas_por_s", 0.2),
    ],
    ids=["with state", "without state"],
)
def test_crash_after_commit_does_not_double_count(
    follow, monkeypatch, job, table, row, column, expected
):
    original_commit_batch = StreamJob.commit_batch

    def commit_and_crash(*args):
        original_commit_batch(*args)
        raise OSError("made-up crash")

    ingest = follow(job, table)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(StreamJob, "commit_batch", commit_and_crash)
        ingest(row)
    assert values(ingest(row), column) == [expected]


def test_replay_is_idempotent(store, small_tables):
    first_run_df = stream_load_metrics(store.spark, small_tables, target=store.root)
    assert_same_rows(
        stream_load_metrics(store.spark, small_tables, target=store.root), first_run_df
    )
    store.refresh()
    assert store.mark("batch:load_metrics") >= 1


def test_live_job_ingests_new_files_until_duration_elapses(store, tmp_path):
    landing_dir = write_landing_file(tmp_path / "landing", TELEMETRY, [make_reading()])
    staging_dir = write_landing_file(tmp_path / "draft", TELEMETRY, [make_reading()])
    threading.Timer(
        2,
        (tmp_path / staging_dir / "0.parquet").rename,
        [f"{landing_dir}/later.parquet"],
    ).start()
    intake = Intake(landing_dir, pause_seconds=0.5, duration_seconds=4)
    daily_df = stream_daily_telemetry(store.spark, {}, target=store.root, intake=intake)
    assert values(daily_df, "leituras") == [2]
    assert not store.spark.streams.active


def test_late_reading_retracts_alert(follow):
    ingest = follow(
        stream_degradation_alerts,
        TELEMETRY,
        telemetry=[make_reading(at=NOW - 20 * DAY)],
    )
    alerts_df = ingest(
        make_reading(vibracao_mm_s=3.0), make_reading("no baseline", vibracao_mm_s=9.0)
    )
    assert values(alerts_df) == [("M", NOW, 1, 0.5, 0.0)]
    assert values(ingest(make_reading(at=NOW + HOUR, vibracao_mm_s=1.0))) == []


def test_out_of_order_update_does_not_restore_deleted_equipment(follow):
    ingest = follow(
        stream_sync_continuous,
        EQUIPMENT_CHANGES,
        equipment=[machine(tag) for tag in "ABC"],
    )
    ingest(
        change(5, "delete", "A"),
        change(5, "insert", "B", nome="Back"),
        change(9, "update_preimage", "C"),
    )
    serving_df = ingest(change(4, "update_postimage", "A"), change(5, "delete", "B"))
    assert values(serving_df, "tag", "nome", "commit_version") == [
        ("B", "Back", 5),
        ("C", "Machine C", None),
    ]


def test_late_event_fills_gap_in_status_history(follow):
    ingest = follow(stream_audit_validate, STATUS_HISTORY)
    audit_columns = ["status", "eventos", "ilegais", "quebras"]
    audit_df = ingest(
        make_event(1, None, "ABERTA"),
        make_event(3, "PLANEJADA", "CANCELADA"),
        make_event(4, None, "LOTO_APLICADO"),
    )
    assert values(audit_df, *audit_columns) == [("CANCELADA", 2, 0, 1)]
    assert values(ingest(make_event(2, "ABERTA", "PLANEJADA")), *audit_columns) == [
        ("CANCELADA", 3, 0, 0)
    ]


def test_backlog_drops_empty_groups_and_ignores_stale_events(follow):
    ingest = follow(
        stream_live_backlog, STATUS_HISTORY, work_orders=[order(1, prioridade="P1")]
    )
    backlog_df = ingest(
        make_event(1, None, "ABERTA"), make_event(5, None, "ABERTA", entidade_id=9)
    )
    assert values(backlog_df) == [("North", "ABERTA", 1, 1)]
    assert values(ingest(make_event(3, "PLANEJADA", "CANCELADA"))) == []
    assert values(ingest(make_event(2, "ABERTA", "PLANEJADA"))) == []


def test_late_latency_records_update_exact_percentiles(follow):
    ingest = follow(stream_load_metrics, QUERY_LATENCY)
    ingest(timing(1.0), timing(4.0), timing(15_000.0, ok=False, ts=NOW + 10 * SECOND))
    metrics_df = ingest(timing(2.0), timing(3.0, ts=NOW + 9 * SECOND), timing(None))
    assert values(metrics_df) == [
        (NOW, 0.4, 3.0, 4.0, 0),
        (NOW + 10 * SECOND, 0.0, 0.0, 0.0, 1),
    ]


def test_request_stream_keeps_state_and_deduplicates_across_batches(follow):
    ingest = follow(
        stream_apply_requests, LINKED_REQUESTS, people=[person()], equipment=[machine()]
    )
    create_request = make_request(
        1,
        "criar_os",
        equipamento_tag="M",
        tipo="CORRETIVA",
        prioridade="P1",
        titulo="Leak",
    )
    ingest(create_request)
    outcomes_df = ingest(
        create_request,
        make_request(2, "mudar_os", ordem_ref=1, version=1, para_status="PLANEJADA"),
    )
    assert values(outcomes_df, "request_id", "criado_id", "status") == [
        (1, 1, "PLANEJADA"),
        (2, None, "PLANEJADA"),
    ]


def test_enrichment_recovers_from_failed_cycle_without_data_loss(
    store, tmp_path, monkeypatch, caplog
):
    original_run_turn = enrichment.run_turn
    attempts = []

    def fail_first_attempt(*args):
        attempts.append(args)
        if len(attempts) == 1:
            raise OSError("made-up outage")
        return original_run_turn(*args)

    monkeypatch.setattr(enrichment, "run_turn", fail_first_attempt)
    source_dir = write_tables(
        tmp_path,
        telemetry=make_drift_readings(vibracao_mm_s=4.0),
        equipment=[machine()],
        work_orders=[order()],
    )
    summary_df = enrichment.continuous_enrichment(
        store.spark, source_dir, target=store.root, intake=Intake(deliveries=2)
    )
    assert values(summary_df) == [("North", 1, None, 100.0, 31.3, 1, 0)]
    assert "made-up outage" in caplog.text


def test_enrichment_picks_up_new_orders_without_new_readings(store, tmp_path):
    intake = Intake(
        write_landing_file(tmp_path / "landing", TELEMETRY, make_drift_readings())
    )
    for orders, expected_score in [([], 100.0), ([order()], 95.0)]:
        source_dir = write_tables(
            tmp_path / "source", equipment=[machine()], work_orders=orders
        )
        summary_df = enrichment.continuous_enrichment(
            store.spark, source_dir, target=store.root, intake=intake
        )
        assert values(summary_df, "backlog_os", "health_score_medio") == [
            (len(orders), expected_score)
        ]


def test_live_enrichment_sleeps_between_cycles_until_duration_limit(
    store, tmp_path, monkeypatch
):
    sleep_durations = []
    monkeypatch.setattr(
        enrichment,
        "time",
        SimpleNamespace(
            sleep=sleep_durations.append, monotonic=lambda: sum(sleep_durations)
        ),
    )
    intake = Intake(
        write_landing_file(tmp_path / "landing", TELEMETRY, make_drift_readings()),
        pause_seconds=60,
        duration_seconds=100,
    )
    source_dir = write_tables(tmp_path / "source", equipment=[machine()])
    enrichment.continuous_enrichment(
        store.spark, source_dir, target=store.root, intake=intake
    )
    store.refresh()
    assert (sleep_durations, values(store.read(enrichment.CYCLE_REPORTS), "volta")) == (
        [60],
        [1, 2],
    )


@pytest.mark.parametrize(
    ("count", "is_shuffled"), [(2, True), (20, False), (MAX_OPEN_FILES, True)]
)
def test_large_batch_with_few_date_partitions_is_written_without_shuffle(
    store, tmp_path, configure, monkeypatch, count, is_shuffled
):
    configure({MAX_GROUP_ROWS_SETTING: "10", OPEN_FILES_SETTING: "0"})
    original_parquet = DataFrameWriter.parquet
    writes = []

    def record_write(writer, *args, **kwargs):
        df = writer._df
        plan = df._jdf.queryExecution().executedPlan().toString()
        writes.append(
            ("Exchange" in plan, int(df.sparkSession.conf.get(OPEN_FILES_SETTING)))
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    readings = [
        make_reading(at=None),
        *(make_reading(at=NOW - days_ago * DAY) for days_ago in range(count)),
    ]
    source_dir = write_tables(
        tmp_path / "source", telemetry=readings, equipment=[machine()]
    )
    enrichment.continuous_enrichment(
        store.spark, source_dir, target=store.root, intake=Intake(deliveries=1)
    )
    store.refresh()
    assert writes[:2] == [(False, MAX_OPEN_FILES), (is_shuffled, MAX_OPEN_FILES)]
    assert (
        store.read(TELEMETRY).count(),
        store.spark.conf.get(OPEN_FILES_SETTING),
    ) == (count + 1, "0")


def test_in_order_events_are_counted_without_reading_stored_events(follow, monkeypatch):
    original_read, tables_read = Store.read, []
    monkeypatch.setattr(
        Store,
        "read",
        lambda self, table, **kwargs: tables_read.append(table)
        or original_read(self, table, **kwargs),
    )
    ingest = follow(stream_audit_validate, STATUS_HISTORY)
    ingest(make_event(1, None, "ABERTA"), make_event(2, "ABERTA", "CONCLUIDA"))
    audit_df = ingest(
        make_event(3, "CONCLUIDA", "ABERTA"), make_event(4, "PLANEJADA", "CANCELADA")
    )
    assert values(audit_df) == [("OS", 1, "CANCELADA", 4, 2, 1)]
    assert tables_read and SEEN_EVENTS not in tables_read


def test_equipment_search_reads_stream_synced_master_data(follow, store):
    follow(stream_sync_continuous, EQUIPMENT_CHANGES, equipment=[machine()])(
        change(1, "insert", "new")
    )
    results_df = equipment_search_with_fallback(
        store.spark, {}, target=store.root, term="NEW"
    )
    assert values(results_df, "fonte", "tag") == [("LAKEHOUSE_SYNCED", "new")]


def test_backfill_to_stream_handover_deduplicates_overlapping_rows(store, tmp_path):
    old_reading, new_reading = make_drift_readings(vibracao_mm_s=4.0)
    source_dir = write_tables(
        tmp_path / "source",
        telemetry=[old_reading],
        equipment=[machine(), machine("gone")],
    )
    for _ in range(2):
        write_landing_file(
            tmp_path / "landing/telemetry",
            TELEMETRY,
            [old_reading, new_reading, new_reading],
        )
        write_landing_file(
            tmp_path / "landing/equipment_changes",
            EQUIPMENT_CHANGES,
            [change(1, "delete", "gone")],
        )
        serving_df = batch_stream_handover(
            store.spark,
            source_dir,
            target=store.root,
            intake=Intake(f"{tmp_path}/landing"),
        )
        assert values(serving_df) == [
            ("M", "Machine M", "North", 36.3, "CRITICO", NOW, 2, 2, 4.0)
        ]


def test_stored_readings_have_arrival_time_statistics_despite_int96_setting(
    store, tmp_path, configure
):
    configure({TIMESTAMP_SETTING: "INT96"})
    source_dir = write_tables(
        tmp_path / "source", telemetry=make_drift_readings(), equipment=[machine()]
    )
    batch_stream_handover(
        store.spark, source_dir, target=store.root, intake=Intake(deliveries=1)
    )
    row_groups = (
        pq.read_metadata(path).row_group(0)
        for path in Path(store.root, TELEMETRY.name).rglob("*.parquet")
    )
    arrival_stats = [
        row_group.column(TELEMETRY.columns.index("recebido_em")).statistics
        for row_group in row_groups
    ]
    assert {statistics and statistics.max for statistics in arrival_stats} == {
        NOW - 11 * DAY,
        NOW,
    }
    assert store.spark.conf.get(TIMESTAMP_SETTING) == "INT96"


def test_daily_aggregation_reads_written_files_in_same_transaction(
    store, tmp_path, monkeypatch
):
    captured_dfs = []

    def capture_and_fail(transaction, readings, **kwargs):
        captured_dfs.append(readings)
        raise OSError("made-up outage")

    monkeypatch.setattr(handover, "add_readings", capture_and_fail)
    old_reading = make_reading(at=NOW - 11 * DAY)
    source_dir = write_tables(
        tmp_path / "source", telemetry=[old_reading, old_reading], equipment=[machine()]
    )
    with pytest.raises(OSError, match="made-up outage"):
        batch_stream_handover(store.spark, source_dir, target=store.root)
    store.refresh()
    assert not store.exists(TELEMETRY)
    assert values(captured_dfs[0], "tag") == ["M"]
    assert [
        f"{store.root}/{TELEMETRY.name}/" in path
        for path in captured_dfs[0].inputFiles()
    ] == [True]
