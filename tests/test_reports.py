"""Test reports and screens on small datasets with hand-computed results, covering ties, nulls and boundaries."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from keelwatch.functions.clock import DAY, HOUR, MICROSECOND, SECOND
from keelwatch.jobs.master import equipment_change_feed
from keelwatch.plans import (
    audit,
    backlog,
    drift,
    integrity,
    orders,
    people,
    permits,
    read_load,
    telemetry,
)
from keelwatch.workflow import batch
from tests.building import (
    NOW,
    change,
    make_drift_readings,
    make_event,
    make_lockout,
    machine,
    order,
    make_permit,
    person,
    make_reading,
    make_request,
    timing,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a query on tables containing only the given rows and collects the named columns."""

    def run_query(query, columns: str = "", **tables) -> list:
        return values(
            query(spark, write_tables(tmp_path_factory.mktemp("source"), **tables)),
            *columns.split(),
        )

    return run_query


def make_permit_event(
    id: int, permit_id: int, status: str, created_at: datetime
) -> dict:
    return make_event(
        id, None, status, entidade="PT", entidade_id=permit_id, criado_em=created_at
    )


def test_decision_time_uses_earliest_events_in_whole_seconds(run):
    history = [
        make_permit_event(1, 1, "SOLICITADA", NOW + SECOND - MICROSECOND),
        make_permit_event(2, 1, "REJEITADA", NOW + HOUR + 18 * SECOND),
        make_permit_event(3, 1, "APROVADA", NOW + 9 * HOUR),
        make_permit_event(4, 2, "APROVADA", NOW),
        make_permit_event(5, 3, "APROVADA", NOW),
        make_permit_event(6, 4, "APROVADA", NOW),
        make_event(7, None, "SOLICITADA", entidade_id=2),
    ]
    permit_rows = [
        make_permit(1),
        make_permit(2),
        make_permit(3, tipo="ALTURA"),
        make_permit(4, ordem_id=9),
        make_permit(5),
    ]
    actual = run(
        audit.permit_decision_time,
        status_history=history,
        work_permits=permit_rows,
        work_orders=[order()],
    )
    assert actual == [("North", "ALTURA", 1, None), ("North", "GERAL", 2, 1.01)]


def test_time_in_status_ignores_consecutive_duplicate_events(run):
    steps = [
        ("ABERTA", 0),
        ("ABERTA", 1),
        ("LOTO_APLICADO", 2),
        ("PLANEJADA", 3),
        ("ABERTA", 3),
        ("CANCELADA", 4),
    ]
    history = [
        make_event(id, None, status, criado_em=NOW + hours * HOUR)
        for id, (status, hours) in enumerate(steps)
    ]
    assert run(audit.time_in_status, status_history=history) == [
        ("OS", "ABERTA", 2, 0, 2.0, 2.0, 3.0),
        ("OS", "CANCELADA", 0, 1, None, None, None),
        ("OS", "PLANEJADA", 1, 0, 0.0, 0.0, 0.0),
    ]


def test_latest_history_event_breaks_ties_by_highest_id(run):
    history = [
        make_event(2, None, "PLANEJADA", criado_em=NOW),
        make_event(1, None, "ABERTA", criado_em=NOW),
    ]
    history += [
        make_permit_event(3, 1, "LOTO_APLICADO", NOW),
        make_permit_event(4, 2, "APROVADA", NOW),
    ]
    tables = {
        "status_history": history,
        "work_orders": [order()],
        "work_permits": [make_permit()],
    }
    assert run(audit.check_status_against_history, **tables) == [
        ("OS", 1, "mismatch", "ABERTA", "PLANEJADA"),
        ("PT", 1, "no_history", "SOLICITADA", None),
        ("PT", 2, "no_row", None, "APROVADA"),
    ]


def test_permit_board_limits_only_last_column_and_breaks_ties_by_highest_id(run):
    permit_rows = [make_permit(id, "ENCERRADA") for id in range(1, 14)]
    permit_rows += [
        make_permit(20, "EM_EXECUCAO"),
        make_permit(21, "EM_EXECUCAO", validade_fim=NOW),
        make_permit(22, "SUSPENSA"),
    ]
    board = run(
        permits.permit_board,
        "id posicao total_coluna",
        work_permits=permit_rows,
        work_orders=[order()],
    )
    assert board == [
        *((id, 14 - id, 13) for id in range(2, 14)),
        (20, 1, 2),
        (21, 2, 2),
    ]


def test_lockout_gate_flags_missing_and_unremoved_lockouts(run):
    permit_rows = [
        make_permit(1, "APROVADA", requer_loto=True),
        make_permit(2, "APROVADA"),
        make_permit(3, "CANCELADA"),
        make_permit(4),
    ]
    lockouts = [
        make_lockout(1, removido_em=NOW),
        make_lockout(2, permissao_id=3),
        make_lockout(3, permissao_id=9),
    ]
    assert run(permits.lockout_gate, work_permits=permit_rows, lockouts=lockouts) == [
        (1, "APROVADA", 0, True, False),
        (2, "APROVADA", 0, False, False),
        (3, "CANCELADA", 1, False, True),
    ]


def test_hazard_profile_deduplicates_per_permit_and_treats_malformed_json_as_empty(run):
    permit_rows = [
        make_permit(1, "REJEITADA", riscos='["a","a","A",null]'),
        make_permit(2, riscos='["a"],"x":1'),
        make_permit(3),
    ]
    actual = run(
        permits.permit_hazard_profile,
        "risco permissoes rejeitadas",
        work_permits=permit_rows,
    )
    assert actual == [("A", 1, 1), ("a", 1, 1), (None, 2, 0)]


def test_permit_search_treats_percent_sign_as_literal(run):
    tables = {
        "work_orders": [order(1, titulo="At 100%"), order(2, titulo="At 1000")],
        "people": [person()],
    }
    permit_rows = [
        make_permit(1),
        make_permit(2, ordem_id=2),
        make_permit(3, solicitante_id=9),
    ]
    assert run(permits.permit_search, "id", work_permits=permit_rows, **tables) == [1]


def test_edit_and_approval_built_from_serving_rows_are_applied(run):
    tables = {
        "work_orders": [order(version=7)],
        "work_permits": [make_permit(version=3, riscos='["a"]] junk')],
    }
    tables["people"] = [person(1), person(2, "SEGURANCA")]
    ((order_id, order_version, active_permit_number),) = run(
        orders.order_list, "id version pt_ativa.numero", **tables
    )
    ((permit_number, permit_version, hazards),) = run(
        permits.permit_serving_view, "numero version riscos", **tables
    )
    assert (permit_number, hazards) == (active_permit_number, [])
    requests = [
        make_request(
            1, "editar_os", ordem_id=order_id, version=order_version, titulo="Edited"
        ),
        make_request(
            2, "aprovar", permissao_id=1, version=permit_version, usuario_id=2
        ),
    ]
    for job in (batch.edit_orders_versioned, batch.decide_permits):
        assert run(job, "resultado", app_requests=requests, **tables) == ["applied"]


def test_case_file_includes_all_order_records_and_excludes_orphans(run):
    tables = {
        "people": [person()],
        "work_orders": [order(5)],
        "work_permits": [
            make_permit(1, ordem_id=5, solicitante_id=9, aprovador_id=1),
            make_permit(5, ordem_id=9),
        ],
        "lockouts": [
            make_lockout(1),
            make_lockout(2, aplicado_por=9),
            make_lockout(3, permissao_id=5),
        ],
        "status_history": [
            make_event(1, None, "REJEITADA", entidade="PT", comentario="No\nplan"),
            make_event(2, None, "ABERTA", entidade_id=5, comentario=""),
            make_event(3, None, "ABERTA"),
        ],
    }
    columns = "registro id ordem_id permissao_id pessoa_nome aprovador_nome comentario"
    assert run(orders.order_case_file, columns, **tables) == [
        ("bloqueio", 1, 5, 1, "Person 1", None, None),
        ("evento", 1, 5, 1, None, None, "No\nplan"),
        ("evento", 2, 5, None, None, None, ""),
        ("ordem", 5, 5, None, "Person 1", None, None),
        ("permissao", 1, 5, 1, None, "Person 1", None),
    ]


def test_second_page_starts_after_25_tied_orders(run):
    order_rows = [order(id, "CONCLUIDA", titulo="BOMBA") for id in range(1, 27)] + [
        order(0, titulo="Bomba")
    ]
    assert run(
        orders.order_list_page, "posicao id total paginas", work_orders=order_rows
    ) == [(26, 1, 26, 2)]
    assert run(orders.order_list_page, work_orders=order_rows[1:]) == []


def test_order_lookup_deduplicates_ids(run):
    requests = [
        make_request(request_id, "editar_os", ordem_id=id)
        for request_id, id in enumerate([1, 1, None, 2])
    ]
    actual = run(
        orders.order_lookup,
        "ordem_id encontrada version",
        app_requests=requests,
        work_orders=[order()],
    )
    assert actual == [(1, True, 1), (2, False, None)]


def test_order_is_stale_only_after_more_than_20_seconds(run):
    cutoff = NOW - 20 * SECOND
    order_rows = [
        order(1, atualizado_em=cutoff - MICROSECOND),
        order(2, atualizado_em=cutoff),
        order(3, "CANCELADA"),
    ]
    permit_rows = [
        make_permit(1),
        make_permit(2, "APROVADA"),
        make_permit(3, "REJEITADA"),
    ]
    assert run(
        orders.stale_orders_queue,
        "id pt_id",
        work_orders=order_rows,
        work_permits=permit_rows,
    ) == [(1, 2)]


def test_first_valid_cancellation_cascades_to_pending_permits(run):
    requests = [
        make_request(
            id, "mudar_os", ordem_id=1, version=version, para_status="CANCELADA"
        )
        for id, version in {1: 9, 2: 1, 3: 1}.items()
    ]
    tables = {
        "work_orders": [order()],
        "work_permits": [make_permit(1, "APROVADA"), make_permit(2, "EM_EXECUCAO")],
    }
    actual = run(
        batch.cascade_cancel_permits, app_requests=requests, people=[person()], **tables
    )
    assert actual == [
        (1, 1, "APROVADA", "CANCELADA", 2, 1, "OS cancelada", NOW + 2 * SECOND)
    ]


def test_mttr_includes_cancelled_corrective_orders_and_skips_null_hours(run):
    downtime = {"horas_indisponivel": Decimal("1.5")}
    order_rows = [
        order(1),
        order(2, "CANCELADA", **downtime),
        order(3, tipo="PREVENTIVA", equipamento_tag="m", **downtime),
    ]
    assert run(backlog.backlog_mttr_by_equipment, work_orders=order_rows) == [
        ("M", 1, 1.5),
        ("m", 1, None),
    ]


def test_slowest_repairs_includes_negative_durations_and_breaks_ties_by_code_point(run):
    order_rows = [
        order(
            id,
            "CONCLUIDA",
            equipamento_tag=tag,
            data_inicio=NOW,
            data_conclusao=hours and NOW + hours * HOUR,
        )
        for id, (tag, hours) in enumerate([("a", 1), ("B", 3), ("B", -1), ("C", None)])
    ]
    assert run(backlog.slowest_repairs, work_orders=order_rows) == [
        (1, "B", 1.0, 2),
        (2, "a", 1.0, 1),
    ]


def test_downtime_excludes_order_opened_exactly_three_years_ago(run):
    cutoff = datetime(2022, 6, 30, 18, tzinfo=UTC)
    order_rows = [
        order(1, data_abertura=cutoff, horas_indisponivel=Decimal(1)),
        order(2, data_abertura=cutoff + MICROSECOND),
    ]
    assert run(backlog.unit_status_downtime, work_orders=order_rows) == [
        ("North", "ABERTA", 1, None)
    ]


def test_workload_separates_people_with_same_name_and_sorts_unknown_roles_last(run):
    people_rows = [
        person(1, "ESTAGIARIO"),
        person(2, nome="Sam"),
        person(3, nome="Sam"),
        person(4, ativo=False),
    ]
    tables = {
        "work_orders": [order(responsavel_id=1)],
        "work_permits": [make_permit(1, "APROVADA", aprovador_id=3)],
    }
    columns = "posicao id os_solicitadas os_atribuidas pts_aprovadas_ativas"
    actual = run(people.people_workload, columns, people=people_rows, **tables)
    assert actual == [(1, 2, 0, 0, 0), (2, 3, 0, 0, 1), (3, 1, 1, 1, 0)]


def test_coverage_counts_distinct_timestamps_duplicates_and_days_without_data(run):
    readings = [make_reading(at=NOW - 2 * DAY, signals=(None,) * 4)] * 3 + [
        make_reading("m"),
        make_reading(at=None),
    ]
    columns = "data instantes repetidas dias_sem_dados"
    days = run(
        telemetry.telemetry_coverage, columns, telemetry=readings, equipment=[machine()]
    )
    assert len(days) == 30 and [day[1:] for day in days[-4:]] == [
        (0, 0, 27),
        (1, 2, 0),
        (0, 0, 1),
        (0, 0, 2),
    ]


def test_last_readings_breaks_ties_by_value_and_keeps_duplicates(run):
    readings = [
        make_reading(vibracao_mm_s=value) for value in [1.0] * 30 + [2.0, float("inf")]
    ]
    actual = run(
        telemetry.last_readings_per_machine, "posicao vibracao_mm_s", telemetry=readings
    )
    assert actual == [(1, 2.0), *((position, 1.0) for position in range(2, 31))]


def test_sensor_faults_reports_first_matching_reason(run):
    readings = [
        make_reading(at=NOW - 11 * DAY, signals=(1.0, None, 0.0, 1.0)),
        make_reading(signals=(None, 1.0, 1.0, 1.0)),
    ]
    readings += [
        make_reading("late", NOW - DAY - MICROSECOND),
        make_reading("just", NOW - 12 * DAY),
        make_reading("just", NOW - DAY),
    ]
    equipment_rows = list(map(machine, ["M", "just", "late", "new"]))
    assert run(
        drift.sensor_faults,
        "tag problema",
        telemetry=readings,
        equipment=equipment_rows,
    ) == [
        *(
            ("M", fault)
            for fault in ("no_baseline", "no_recent_values", "zero_baseline")
        ),
        *[("late", "silent")] * 4,
        *[("new", "never_reported")] * 4,
    ]


def test_degrading_report_excludes_equipment_with_any_open_order(run):
    readings = [
        row
        for tag in "MN"
        for row in make_drift_readings(tag, vibracao_mm_s=1.0, temperatura_c=None)
    ]
    order_rows = [
        order(1, "CANCELADA"),
        order(2, equipamento_tag="N", tipo="PREVENTIVA"),
    ]
    tables = {
        "telemetry": readings,
        "equipment": list(map(machine, "MN")),
        "work_orders": order_rows,
    }
    assert run(drift.degrading_without_order, **tables) == [
        ("M", "Machine M", "North", None, -50.0, None)
    ]


def test_change_feed_omits_changes_with_no_net_effect(run):
    changes = [
        change(1, "delete", "A"),
        change(1, "insert", "A"),
        change(1, "insert", "C"),
        change(2, "delete", "C"),
    ]
    changes.append(change(1, "insert", "B", nome=None))
    actual = run(
        equipment_change_feed,
        "change_type nome",
        equipment=[*map(machine, "AB")],
        equipment_changes=changes,
    )
    assert actual == [("update_postimage", None), ("update_preimage", "Machine B")]


def test_inventory_includes_empty_tables_and_treats_lockout_removal_as_update(run):
    actual = run(
        integrity.table_inventory,
        "linhas atualizado_em",
        lockouts=[make_lockout(1), make_lockout(2, removido_em=NOW)],
    )
    assert actual == [*[(0, None)] * 6, (2, NOW)]


def test_domain_checks_validate_imported_and_stored_boundary_values(run):
    shared_columns = [
        "equipamento_tag",
        "unidade",
        "tipo",
        "prioridade",
        "status",
        "origem",
        "solicitante_id",
        "data_abertura",
    ]
    overrides = [
        {"titulo": "😀  ", "horas_indisponivel": 999_999.99},
        {"titulo": "😀😀", "tipo": None, "origem": "manual"},
    ]
    imports = [
        {name: order()[name] for name in shared_columns} | fields | {"linha": line}
        for line, fields in enumerate(overrides)
    ]
    violations = [
        (1, "origem", "enum"),
        (1, "tipo", "required"),
        (1, "titulo", "length"),
    ]
    assert run(integrity.check_import_domains, order_imports=imports) == violations
    permit_rows = [
        make_permit(1, validade_horas=24),
        make_permit(2, validade_horas=25, aprovador_id=1),
    ]
    assert run(
        integrity.check_stored_domains, "id regra", work_permits=permit_rows
    ) == [(2, "range"), (2, "separation")]


def test_uniqueness_check_covers_only_active_permits_and_lockouts(run):
    permit_rows = [
        make_permit(1, "APROVADA"),
        make_permit(2),
        make_permit(3, "EM_EXECUCAO"),
    ]
    lockouts = [
        make_lockout(1),
        make_lockout(2, cadeado_numero="CD-1", removido_em=NOW),
        make_lockout(3, cadeado_numero="CD-1 "),
    ]
    actual = run(
        integrity.check_unique_rules, work_permits=permit_rows, lockouts=lockouts
    )
    assert actual == [("active_permit", "1", 2, 1, 3)]


def test_foreign_key_check_respects_entity_type_and_allows_nulls(run):
    history = [
        make_event(id, None, "ABERTA", entidade=entity)
        for id, entity in enumerate(["OS", "PT", "os"])
    ]
    tables = {
        "work_orders": [order()],
        "people": [person(ativo=False)],
        "equipment": [machine("m")],
    }
    actual = run(
        integrity.check_foreign_keys,
        "coluna id valor",
        status_history=history,
        **tables,
    )
    assert actual == [("entidade_id", 1, "1"), ("equipamento_tag", 1, "M")]


def test_load_report_distinguishes_median_from_p50(run):
    timings = [
        *map(timing, [1.0, 2.0, 3.0, 4.2, float("nan")]),
        timing(9.0, ok=False, consulta="broken"),
    ]
    actual = run(read_load.read_load_report, query_latency=timings)
    assert actual == [
        ("broken", 0, 1, None, None, None, None),
        ("list", 4, 0, 2.6, 2.5, 3.0, 4.2),
    ]


def test_throughput_window_end_is_exclusive(run):
    window_end = NOW + 10 * SECOND
    timings = [
        timing(1.0),
        timing(2.0, ts=window_end - MICROSECOND),
        timing(None, ts=window_end, ok=False),
    ]
    assert run(read_load.read_load_throughput, query_latency=timings) == [
        (NOW, 0.2, 2.0, 2.0, 0),
        (window_end, 0, 0, 0, 1),
    ]


def test_top_statements_groups_before_truncating_to_90_characters(run):
    prefix = "x" * 90
    latencies = {
        f"{prefix} a": 100.0,
        f"{prefix}\n\t a": 150.0,
        f"{prefix} b": 250.0,
        None: 999.0,
    }
    timings = [timing(ms, comando=statement) for statement, ms in latencies.items()]
    assert run(read_load.top_statements, query_latency=timings) == [
        (1, prefix, 2, 125.0, 0.3),
        (2, prefix, 1, 250.0, 0.3),
    ]
