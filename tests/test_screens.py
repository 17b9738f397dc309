"""Test optional filters, predicate pushdown and column pruning in the screen queries."""

import re

import pytest

from keelwatch.functions.clock import DAY
from keelwatch.plans.drift import degrading_equipment
from keelwatch.plans.equipment import (
    equipment_detail_view,
    equipment_health_view,
    fleet_composition,
)
from keelwatch.plans.orders import order_detail_view, order_list, order_timeline
from keelwatch.plans.panel import (
    orders_opened_closed_daily,
    panel_live_counts,
    panel_unit_cards,
    panel_worst_equipment,
)
from keelwatch.plans.permits import permit_expiry, permit_list_recent
from keelwatch.sources.tables import read_table
from tests.building import (
    NOW,
    make_drift_readings,
    make_event,
    machine,
    order,
    make_permit,
    person,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("screens"),
        people=[person()],
        equipment=[
            machine("A"),
            machine("B", unidade="South", nome="Bomba"),
            machine("C", nome=None),
        ],
        telemetry=[
            *make_drift_readings("A"),
            *make_drift_readings("B", vibracao_mm_s=5.0),
        ],
        work_orders=[
            order(id, unidade="South" if id > 3 else "North", equipamento_tag="A")
            for id in range(1, 6)
        ],
        work_permits=[
            make_permit(1, "ENCERRADA", ordem_id=2, criada_em=NOW - 99 * DAY),
            make_permit(2, ordem_id=4),
        ],
        status_history=[
            make_event(1, None, "ABERTA", entidade_id=2),
            make_event(2, None, "SOLICITADA", entidade="PT"),
        ],
    )


def test_order_list_applies_filters_and_pagination(spark, folder):
    def get_page(**filters) -> list:
        page_df = order_list(spark, folder, page_size=2, **filters)
        return values(page_df, "posicao", "id", "pt_ativa.numero", "total", "paginas")

    assert get_page(page=1) == [(1, 5, None, 5, 3), (2, 4, "PT-2025-00002", 5, 3)]
    assert get_page(page=2, unit="North") == [(3, 1, None, 3, 2)]
    assert get_page(page=1, term="os-%3") == [(1, 3, None, 1, 1)]
    assert get_page(page=9) == get_page(page=10**6) == [(None, None, None, 5, 3)]


def test_filtered_permit_list_includes_permits_older_than_30_days(spark, folder):
    assert values(permit_list_recent(spark, folder), "id") == [2]
    assert values(permit_list_recent(spark, folder, unit="North"), "id") == [1]


def test_health_view_sorts_unscored_equipment_last_and_applies_filters(spark, folder):
    assert values(equipment_health_view(spark, folder), "posicao", "tag") == [
        (1, "B"),
        (2, "A"),
        (3, "C"),
    ]
    assert values(
        equipment_health_view(spark, folder, unit="North", risk="MEDIO"), "tag"
    ) == ["A"]
    assert values(equipment_health_view(spark, folder, term="BOMBA"), "tag") == ["B"]


def test_detail_views_filter_by_equipment_tag_or_order_id(spark, folder):
    assert values(
        equipment_detail_view(spark, folder, tag="C"), "tag", "tendencia", "ordens"
    ) == [("C", [], [])]
    assert values(order_detail_view(spark, folder, order_id=1), "id", "permissoes") == [
        (1, [])
    ]
    assert values(order_timeline(spark, folder, order_id=2), "posicao", "entidade") == [
        (1, "OS"),
        (2, "PT"),
    ]


def test_units_sort_alphabetically_across_case_and_accents(spark, tmp_path):
    units = ["Delta", "Eco", "Éco", "eco", "Écran", "fox"]
    source_dir = write_tables(
        tmp_path,
        equipment=[machine(str(unit), unidade=unit) for unit in [*units, None]],
    )
    sorted_units = [
        unit
        for _, unit in values(
            fleet_composition(spark, source_dir), "posicao_unidade", "unidade"
        )
    ]
    assert sorted_units == ["Delta", "Eco", "eco", "Éco", "Écran", "fox", None]


def test_dashboard_returns_zeros_for_empty_tables(spark, tmp_path):
    source_dir = write_tables(tmp_path)
    assert values(panel_live_counts(spark, source_dir)) == [(0,) * 6]
    assert (
        values(
            orders_opened_closed_daily(spark, source_dir, days=7),
            "abertas",
            "concluidas",
        )
        == [(0, 0)] * 7
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tables, capsys):
    permit_expiry(spark, tables).explain("formatted")
    assert re.search(
        r"PushedFilters: .*In\(status.*LessThan\(validade_fim", capsys.readouterr().out
    )
    degrading_equipment(spark, tables).explain("formatted")
    read_schemas = "".join(re.findall(r"ReadSchema: .*", capsys.readouterr().out))
    assert (
        "temperatura_c" in read_schemas
        and "pressao_bar" not in read_schemas
        and "descricao" not in read_schemas
    )
