"""Test time-window queries on random histories where most timestamps fall on or next to a window boundary."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from keelwatch.catalog import get_query_catalog
from keelwatch.definitions import load_sql_definition
from keelwatch.functions.clock import DAY, HOUR, MICROSECOND
from keelwatch.jobs.enrichment import stored_drifts
from keelwatch.plans.drift import compute_signal_drifts
from keelwatch.plans.telemetry import clean_readings
from keelwatch.schemas import TELEMETRY
from keelwatch.sources.tables import read_table
from keelwatch.streaming.enrichment import continuous_enrichment
from keelwatch.streaming.runner import Intake
from tests.building import (
    NORMAL_SIGNALS,
    NOW,
    machine,
    order,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write random tables with timestamps within a microsecond of six-hour boundaries.

    Telemetry ranges from sparse to dense across machines.
    """
    rng = random.Random(seed)

    def generate_timestamp() -> datetime:
        return (
            NOW
            - rng.randrange(-2, 35 * 4) * 6 * HOUR
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND
        )

    def generate_signals() -> tuple:
        return tuple(
            rng.uniform(0.9, 1.1) * baseline if rng.random() > 0.05 else None
            for baseline in NORMAL_SIGNALS
        )

    tags = [f"M{i}" for i in range(40)]
    telemetry = [
        make_reading(
            tag,
            event_time,
            generate_signals(),
            recebido_em=event_time + rng.choice([0, 0, 0, 1, 12]) * DAY,
        )
        for tag in tags
        for event_time in [
            generate_timestamp() for _ in range(rng.choice([2, 8, 30, 300]))
        ]
    ]
    orders = [
        order(
            order_id,
            rng.choice(["ABERTA", "CANCELADA", "CONCLUIDA", "CONCLUIDA"]),
            equipamento_tag=rng.choice(tags),
            data_abertura=generate_timestamp(),
            data_inicio=generate_timestamp(),
            data_conclusao=rng.choice(
                [None, generate_timestamp(), generate_timestamp()]
            ),
            horas_indisponivel=Decimal(rng.randrange(2_000)) / 100,
            atualizado_em=generate_timestamp(),
        )
        for order_id in range(200)
    ]
    return write_tables(
        output_dir,
        telemetry=telemetry,
        equipment=list(map(machine, tags)),
        work_orders=orders,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("edges"), seed=0)


@pytest.mark.parametrize(
    "name", ["signal_deviation", "health_score_history", "repair_effect"]
)
def test_query_matches_sql_definition_at_window_boundaries(spark, folder, name):
    assert_matches_sql(
        get_query_catalog()[name](spark, folder), folder, load_sql_definition(name)
    )


def test_incremental_drifts_match_full_recomputation(spark, store, folder):
    continuous_enrichment(spark, folder, target=store.root, intake=Intake(deliveries=4))
    store.refresh()
    expected_df = compute_signal_drifts(
        clean_readings(read_table(spark, folder, TELEMETRY))
    )
    assert_same_rows(stored_drifts(store).select(*expected_df.columns), expected_df)
