"""Test approximate aggregates against exact results, and random assignment for uniformity and determinism."""

from collections import Counter

import pytest

from keelwatch.definitions import load_sql_definition
from keelwatch.functions.clock import DAY, MINUTE
from keelwatch.plans.people import assign_technician
from keelwatch.plans.read_load import latency_percentiles_approx
from keelwatch.plans.telemetry import (
    BAND_QUANTILES,
    reporting_machines_approx,
    signal_quantiles_approx,
)
from tests.building import (
    NOW,
    order,
    person,
    make_reading,
    timing,
    values,
    write_tables,
)
from tests.comparing import connect_duckdb


@pytest.fixture(params=["sf0.1", "rough"])
def folder(request, test_data, rough_tables) -> str:
    return rough_tables if request.param == "rough" else str(test_data / request.param)


def assert_near_quantile(
    estimate: float, samples: list[float], quantile: float, slack: float
) -> None:
    assert estimate in samples
    assert sum(sample < estimate for sample in samples) <= (quantile + slack) * len(
        samples
    )
    assert sum(sample <= estimate for sample in samples) >= (quantile - slack) * len(
        samples
    )


def test_signal_quantiles_are_within_rank_error(spark, folder):
    sql = load_sql_definition("signal_samples")
    exact = {
        (machine_type, signal): samples
        for machine_type, signal, samples in connect_duckdb(folder).sql(sql).fetchall()
    }
    estimated = values(signal_quantiles_approx(spark, folder))
    assert {row[:2]: row[2] for row in estimated} == {
        group: len(samples) for group, samples in exact.items()
    }
    for machine_type, signal, _, *estimates in estimated:
        for estimate, quantile in zip(estimates, BAND_QUANTILES.values(), strict=True):
            assert_near_quantile(
                estimate, exact[machine_type, signal], quantile, slack=0.002
            )


def test_latency_percentiles_are_within_rank_error(spark, folder):
    sql = load_sql_definition("latency_samples")
    exact = {
        (query, minute): samples
        for query, minute, samples in connect_duckdb(folder).sql(sql).fetchall()
    }
    estimated = values(latency_percentiles_approx(spark, folder))
    assert len(estimated) == len(exact)
    for query, minute, count, p50, p95 in estimated:
        samples = exact[query, minute and minute.timestamp()]
        assert count == len(samples)
        assert_near_quantile(p50, samples, 0.5, slack=0.01)
        assert_near_quantile(p95, samples, 0.95, slack=0.01)


def test_machine_counts_are_within_five_percent(spark, folder):
    sql = load_sql_definition("reporting_machines")
    exact = connect_duckdb(folder).sql(sql).fetchall()
    estimated = values(reporting_machines_approx(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_estimates_are_exact_for_small_groups_and_exclude_invalid_rows(spark, tmp_path):
    nan = float("nan")
    invalid_signals = (None, float("inf"), None, None)
    telemetry = [
        *(
            make_reading("M", signals=(float(value), None, nan, None), unidade="North")
            for value in (3, 1, 2, 2)
        ),
        make_reading(None, None, (4.0, None, None, None)),
        *(
            make_reading(tag, NOW - DAY, invalid_signals, unidade="North", tipo="BOMBA")
            for tag in ("M", "m", "M ", "")
        ),
    ]
    latency_log = [
        *map(timing, (1.0, 2.0, 2.0, nan, None)),
        timing(9.0, ts=NOW + MINUTE),
        timing(15_000.0, ok=False),
    ]
    folder = write_tables(tmp_path, telemetry=telemetry, query_latency=latency_log)

    assert values(signal_quantiles_approx(spark, folder)) == [
        (None, "vibracao_mm_s", 5, 1.0, 2.0, 4.0, 4.0)
    ]
    assert values(
        reporting_machines_approx(spark, folder), "data", "leituras", "maquinas"
    ) == [
        ((NOW - DAY).date(), 4, 4),
        (NOW.date(), 4, 1),
        (None, 8, 4),
    ]
    assert values(latency_percentiles_approx(spark, folder).drop("consulta")) == [
        (NOW, 3, 2.0, 2.0),
        (NOW + MINUTE, 1, 9.0, 9.0),
        (None, 4, 2.0, 9.0),
    ]


def test_technician_assignment_is_uniform_within_unit_and_independent_of_row_order(
    spark, tmp_path
):
    people = [
        *map(person, range(1, 5)),
        person(5, ativo=False),
        person(6, "SUPERVISOR"),
        person(7, unidade="north"),
    ]
    ineligible_orders = [order(-1, "CONCLUIDA"), order(-2, responsavel_id=1)]
    orders = [
        *(order(4 * order_id) for order_id in range(1, 801)),
        order(0, unidade="South"),
        *ineligible_orders,
    ]
    assignments = values(
        assign_technician(
            spark, write_tables(tmp_path / "one", people=people, work_orders=orders)
        )
    )
    assert assignments[0] == (0, "South", 0, None)
    assignment_counts = Counter(
        technician
        for _, _, candidate_count, technician in assignments
        if candidate_count == 4
    )
    assert (
        set(assignment_counts) == {1, 2, 3, 4}
        and sum(assignment_counts.values()) == 800
    )
    assert all(150 <= count <= 250 for count in assignment_counts.values())
    reversed_folder = write_tables(
        tmp_path / "two", people=people[::-1], work_orders=orders[::-1]
    )
    assert values(assign_technician(spark, reversed_folder)) == assignments
