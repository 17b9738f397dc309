"""Test health scores, diagnoses and KPIs on inputs whose expected results can be calculated by hand."""

import random
from datetime import date

import pytest

from keelwatch.definitions import load_sql_definition
from keelwatch.functions.clock import DAY, HOUR, MICROSECOND, MINUTE
from keelwatch.operators.skew import MAX_GROUP_ROWS_SETTING
from keelwatch.plans.clipping import robust_baseline
from keelwatch.plans.drift import degrading_equipment, signal_deviation
from keelwatch.plans.health import compute_current_health, health_strict_missing
from keelwatch.plans.health_history import health_score_history
from keelwatch.plans.repairs import repair_effect
from keelwatch.signals import PRESSURE, VIBRATION
from tests.building import (
    NORMAL_SIGNALS,
    NOW,
    make_drift_readings,
    machine,
    order,
    make_reading,
    values,
    write_tables,
)
from tests.comparing import assert_matches_sql

# Per-signal multipliers at the end of a ten-day ramp, mapped to the expected health score and risk class.
RAMP_CASES = {
    (2.20, 1.00, 1.00, 1.00): (24.5, "CRITICO"),
    (1.40, 1.15, 1.00, 1.00): (60.8, "MEDIO"),
    (1.70, 1.00, 1.00, 1.00): (56.0, "ALTO"),
    (1.00, 1.00, 0.80, 1.00): (64.1, "MEDIO"),
    (1.00, 1.10, 1.00, 1.00): (74.8, "MEDIO"),
    (1.00, 1.00, 1.00, 1.20): (68.5, "MEDIO"),
    (1.00, 1.00, 1.00, 1.00): (100.0, "BAIXO"),
}


def make_ramp_readings(tag: str, factors: tuple) -> list[dict]:
    """Build 30 days of readings at 10-minute intervals, with linear drift over the last 10 days."""
    total_steps, ramp_steps = 30 * 144, 10 * 144
    ramp_fractions = (
        max(0, step - (total_steps - ramp_steps)) / ramp_steps
        for step in range(total_steps)
    )
    return [
        make_reading(
            tag,
            NOW - (total_steps - step) * 10 * MINUTE,
            tuple(
                baseline * (1 + (factor - 1) * fraction)
                for baseline, factor in zip(NORMAL_SIGNALS, factors, strict=True)
            ),
        )
        for step, fraction in enumerate(ramp_fractions)
    ]


def test_linear_drift_produces_expected_scores(spark, tmp_path):
    readings = [
        row
        for factors in RAMP_CASES
        for row in make_ramp_readings(str(factors), factors)
    ]
    folder = write_tables(
        tmp_path,
        telemetry=readings,
        equipment=[machine(str(factors)) for factors in RAMP_CASES],
    )
    expected = sorted(
        (str(factors), *outcome) for factors, outcome in RAMP_CASES.items()
    )
    assert (
        values(compute_current_health(spark, folder), "tag", "health_score", "risco")
        == expected
    )


def test_baseline_end_is_exclusive_and_recent_window_start_is_inclusive(
    spark, tmp_path
):
    vibration_by_age = {
        10 * DAY + MICROSECOND: 1.0,
        10 * DAY: 50.0,
        6 * HOUR + MICROSECOND: 50.0,
        6 * HOUR: 3.0,
    }
    readings = [
        make_reading(at=NOW - age, vibracao_mm_s=value)
        for age, value in vibration_by_age.items()
    ]
    folder = write_tables(
        tmp_path,
        telemetry=[
            *readings,
            make_reading(vibracao_mm_s=float("inf")),
            make_reading(at=None),
        ],
    )
    vibration_df = signal_deviation(spark, folder).filter("sinal = 'vibracao_mm_s'")
    assert values(vibration_df, "ultima_leitura", "base", "recente", "desvio") == [
        (NOW, 1.0, 3.0, 2.0)
    ]


def test_undefined_deviation_scores_100_unless_scoring_is_strict(spark, tmp_path):
    null_pressure = make_drift_readings("dead", vibracao_mm_s=5.0, pressao_bar=None)
    zero_current = [row | {"corrente_a": 0.0} for row in make_drift_readings("zero")]
    machines = [machine(tag) for tag in ("dead", "new", "silent", "zero")]
    folder = write_tables(
        tmp_path,
        telemetry=[*null_pressure, make_reading("new"), *zero_current],
        equipment=machines,
    )
    assert values(
        compute_current_health(spark, folder), "tag", "health_score", "principal_sinal"
    ) == [
        ("dead", 100.0, "Vibração 150% acima da linha de base"),
        ("new", 100.0, None),
        ("zero", 100.0, "Operação dentro da linha de base"),
    ]
    assert values(health_strict_missing(spark, folder)) == [
        ("dead", 1, 1.5, None, None),
        ("new", 4, None, None, None),
        ("silent", 4, None, None, None),
        ("zero", 1, 0.0, None, None),
    ]
    assert values(degrading_equipment(spark, folder), "tag", "desvio_vibracao_pct") == [
        ("dead", 150.0)
    ]


def test_diagnosis_reports_worst_signal_and_breaks_ties_by_signal_order(
    spark, tmp_path
):
    readings = [
        *make_drift_readings("leak", pressao_bar=65.0),
        *make_drift_readings("tie", vibracao_mm_s=4.0, temperatura_c=75.0),
        *make_drift_readings("wreck", vibracao_mm_s=27.25),
    ]
    folder = write_tables(
        tmp_path,
        telemetry=readings,
        equipment=[machine(tag) for tag in ("leak", "tie", "wreck")],
    )
    assert values(
        compute_current_health(spark, folder),
        "health_score",
        "principal_sinal",
        "recomendacao",
    ) == [
        (0.0, "Vibração 1,262% acima da linha de base", VIBRATION.advice),
        (32.5, "Vibração 100% acima da linha de base", VIBRATION.advice),
        (36.3, "Pressão 35% abaixo da linha de base", PRESSURE.advice),
    ]


def test_only_open_corrective_orders_reduce_score(spark, tmp_path):
    orders = [
        order(1),
        order(2, "SUSPENSA"),
        order(3, "CONCLUIDA"),
        order(4, tipo="PREVENTIVA"),
    ]
    folder = write_tables(
        tmp_path,
        telemetry=make_drift_readings(),
        equipment=[machine()],
        work_orders=orders,
    )
    assert values(
        compute_current_health(spark, folder), "os_corretivas_abertas", "health_score"
    ) == [(2, 90.0)]


def test_score_history_matches_sql_with_gaps_and_readings_at_cutoff(spark, tmp_path):
    ages = [
        30 * DAY,
        19 * DAY,
        12 * DAY,
        9 * DAY + HOUR,
        9 * DAY,
        9 * DAY - HOUR,
        2 * DAY,
        -HOUR,
    ]
    readings = [
        make_reading(at=NOW - age, vibracao_mm_s=2 + index / 4)
        for index, age in enumerate(ages)
    ]
    orders = [
        order(1, "CANCELADA", data_abertura=NOW - 5 * DAY, atualizado_em=NOW - 3 * DAY)
    ]
    machines = [machine(), machine("late")]
    folder = write_tables(
        tmp_path,
        telemetry=[*readings, make_reading("late")],
        equipment=machines,
        work_orders=orders,
    )
    assert_matches_sql(
        health_score_history(spark, folder),
        folder,
        load_sql_definition("health_score_history"),
    )


@pytest.mark.parametrize(
    "start", [NOW - 3 * DAY, NOW - 3 * DAY - 18 * HOUR], ids=["evening", "midnight"]
)
def test_repair_effect_uses_exactly_one_day_before_and_after(spark, tmp_path, start):
    end = start + DAY
    before = {
        start - DAY - MICROSECOND: 1e300,
        start - DAY: 3.0,
        start - MICROSECOND: 5.0,
        start: 1e300,
    }
    after = {
        end: 1e300,
        end + MICROSECOND: 0.5,
        end + DAY: 1.5,
        end + DAY + MICROSECOND: 1e300,
    }
    folder = write_tables(
        tmp_path,
        telemetry=[
            make_reading(at=timestamp, vibracao_mm_s=value)
            for timestamp, value in (before | after).items()
        ],
        work_orders=[order(1, "CONCLUIDA", data_inicio=start, data_conclusao=end)],
    )
    assert values(repair_effect(spark, folder)) == [
        (1, "M", "CORRETIVA", 2, 2, 4.0, 1.0, 0.25)
    ]


@pytest.mark.parametrize("limit", ["100000", "1"], ids=["plain", "hot"])
def test_sigma_clipping_drops_one_outlier_per_pass_and_preserves_constant_series(
    spark, tmp_path, configure, limit
):
    configure({MAX_GROUP_ROWS_SETTING: limit})
    series = {
        "constant": [0.1] * 30,
        "single": [7.0],
        "spiky": [1.0, 3.0] * 15 + [1e2, 1e4, 1e6],
    }
    baseline = [
        make_reading(tag, NOW - 20 * DAY, vibracao_mm_s=value)
        for tag, samples in series.items()
        for value in samples
    ]
    folder = write_tables(
        tmp_path, telemetry=baseline + [make_reading(tag) for tag in series]
    )

    def get_dropped_counts(passes: int) -> list:
        clipped_df = robust_baseline(spark, folder, passes=passes).filter(
            "sinal = 'vibracao_mm_s'"
        )
        return values(clipped_df, "tag", "descartadas")

    assert get_dropped_counts(10) == [("constant", 0), ("single", 0), ("spiky", 3)]
    assert get_dropped_counts(2)[-1] == ("spiky", 2)


@pytest.mark.parametrize("limit", ["100000", "10"], ids=["plain", "hot"])
def test_sigma_clipping_keeps_values_at_exactly_three_sigma_in_any_row_order(
    spark, tmp_path, configure, limit
):
    configure(
        {MAX_GROUP_ROWS_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    series = {
        str(seed): random.Random(seed).sample([10.0] * 17 + [7.0, 13.0], 19)
        for seed in range(40)
    }
    baseline = [
        make_reading(tag, NOW - 20 * DAY, vibracao_mm_s=value)
        for tag, samples in series.items()
        for value in samples
    ]
    folder = write_tables(
        tmp_path, telemetry=baseline + [make_reading(tag) for tag in series]
    )
    assert values(robust_baseline(spark, folder), "mantidas") == [19] * 160
