"""Evaluate the models on held-out data."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelwatch.definitions import load_sql_definition
from keelwatch.functions.clock import DAY, HOUR
from keelwatch.models.anomaly import NORMAL_BEHAVIOUR, telemetry_anomaly_model
from keelwatch.models.failure_risk import failure_risk_model
from keelwatch.models.registry import MODEL_QUALITY
from keelwatch.models.repair_hours import repair_hours_model
from keelwatch.schemas import EQUIPMENT, TELEMETRY, WORK_ORDERS
from keelwatch.sources.tables import read_tables
from tests.building import NOW, machine, order, make_reading, values, write_tables
from tests.comparing import connect_duckdb

CUTOFF = NOW - 7 * DAY


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs that the scores rank correctly."""
    ranks = pd.Series(scores).rank()
    positives = sum(labels)
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_failure_risk_meets_auc_and_calibration_thresholds_on_holdout_week(
    store, tables
):
    predictions = values(failure_risk_model(store.spark, tables, target=store.root))
    assert [row[:2] for row in predictions] == connect_duckdb(tables).sql(
        load_sql_definition("failed_machines")
    ).fetchall()
    _, labels, probabilities = map(list, zip(*predictions, strict=True))
    assert area_under_roc(labels, probabilities) >= 0.75
    assert abs(sum(probabilities) - sum(labels)) / len(labels) <= 0.12
    store.refresh()
    metrics = dict(values(store.read(MODEL_QUALITY), "medida", "valor"))
    assert metrics["roc_auc"] == pytest.approx(
        area_under_roc(labels, probabilities), abs=1e-3
    )


def test_failure_risk_has_no_data_leakage_from_after_cutoff(spark, small_tables):
    telemetry_df, equipment_df, orders_df = read_tables(
        spark, small_tables, TELEMETRY, EQUIPMENT, WORK_ORDERS
    )
    tables_as_of_cutoff = {
        "telemetry": telemetry_df.where(
            (F.col("leitura_em") <= CUTOFF) & (F.col("recebido_em") <= CUTOFF)
        ),
        "equipment": equipment_df,
        "work_orders": orders_df.where(F.col("data_abertura") <= CUTOFF).withColumn(
            "status", F.lit("ABERTA")
        ),
    }
    full_data_predictions = dict(
        values(failure_risk_model(spark, small_tables), "tag", "prob_falha")
    )
    cutoff_predictions = dict(
        values(failure_risk_model(spark, tables_as_of_cutoff), "tag", "prob_falha")
    )
    assert full_data_predictions == pytest.approx(cutoff_predictions, abs=1e-6)


def test_failure_risk_learns_that_drift_precedes_failure(spark, tmp_path):
    def make_history(tag: str, drift_lag_days: int | None) -> list[dict]:
        """Build daily readings up to the cutoff, doubling vibration for five days ending `drift_lag_days` before it."""
        drift_ages = (
            range(drift_lag_days, drift_lag_days + 5)
            if drift_lag_days is not None
            else ()
        )
        return [
            make_reading(
                tag, CUTOFF - age * DAY, vibracao_mm_s=4.0 if age in drift_ages else 2.0
            )
            for age in range(30)
        ]

    lag_by_tag = {
        f"{cohort} {n}": lag
        for cohort, lag in [("earlier", 7), ("next", 0), ("steady", None)]
        for n in range(10)
    }
    failures = [
        order(order_id, equipamento_tag=tag, data_abertura=CUTOFF + (1 - lag) * DAY)
        for order_id, (tag, lag) in enumerate(lag_by_tag.items())
        if lag is not None
    ]
    edge_cases = [
        make_reading("dead", CUTOFF, (None, float("nan"), float("inf"), 0.0)),
        make_reading("late", CUTOFF, recebido_em=NOW),
    ]
    folder = write_tables(
        tmp_path,
        telemetry=[
            *edge_cases,
            *(row for tag, lag in lag_by_tag.items() for row in make_history(tag, lag)),
        ],
        equipment=[machine(tag) for tag in [*lag_by_tag, "dead", "late"]],
        work_orders=failures,
    )
    predictions = values(failure_risk_model(spark, folder))
    assert [tag for tag, _, _ in predictions] == sorted([*lag_by_tag, "dead"])
    for tag, failed, probability in predictions:
        assert failed == tag.startswith("next") == (probability > 0.5), (
            tag,
            probability,
        )


def test_repair_hours_model_learns_multiplicative_effects_and_is_robust_to_outliers(
    spark, tmp_path
):
    typical_hours = {
        ("CORRETIVA", "North"): 8,
        ("PREVENTIVA", "North"): 2,
        ("CORRETIVA", "South"): 24,
    }
    train_rows = [
        (*features, hours * factor)
        for features, hours in typical_hours.items()
        for factor in [0, *[1] * 50, 900]
    ]
    holdout_rows = [
        ("PREVENTIVA", "South", 6),
        ("CORRETIVA", "North", 8),
        ("unheard of", "Nowhere", 1),
    ]
    orders = [
        order(
            order_id,
            "CONCLUIDA",
            tipo=order_type,
            unidade=unit,
            horas_indisponivel=hours,
            data_conclusao=completed_at,
        )
        for start_id, rows, completed_at in [
            (0, holdout_rows, NOW),
            (len(holdout_rows), train_rows, NOW - 400 * DAY),
        ]
        for order_id, (order_type, unit, hours) in enumerate(rows, start_id)
    ]
    folder = write_tables(tmp_path, work_orders=orders)
    predicted = dict(values(repair_hours_model(spark, folder), "id", "horas_previstas"))
    assert (predicted[0], predicted[1]) == pytest.approx((6, 8), rel=0.05)
    assert 2 < predicted[2] < 24


def test_repair_hours_model_outperforms_median_baseline(spark, tables):
    repairs = (
        connect_duckdb(tables)
        .sql(load_sql_definition("recorded_downtimes"))
        .df()
        .set_index("id")
    )
    predicted = pd.Series(
        dict(values(repair_hours_model(spark, tables), "id", "horas_previstas"))
    )
    actual = repairs.hours[~repairs.past].sort_index()
    assert list(predicted.index) == list(actual.index)
    assert (actual - predicted).abs().mean() <= 0.5 * (
        actual - repairs.hours[repairs.past].median()
    ).abs().mean()


def test_anomaly_model_detects_days_with_signal_shifts(spark, tables):
    predictions = values(telemetry_anomaly_model(spark, tables))
    expected = (
        connect_duckdb(tables).sql(load_sql_definition("shifted_days")).fetchall()
    )
    assert [row[:3] for row in predictions] == [row[:3] for row in expected]
    assert (
        area_under_roc([row[3] for row in expected], [row[3] for row in predictions])
        >= 0.95
    )


def test_anomaly_scores_are_finite_for_zero_variance_signal(store, tmp_path):
    train_rows = [
        make_reading(at=NOW - 25 * DAY - hour * HOUR, corrente_a=0.0)
        for hour in range(20)
    ]
    holdout_rows = [
        make_reading(at=NOW - DAY, corrente_a=0.0),
        make_reading(corrente_a=1e300),
        make_reading("too new"),
    ]
    folder = write_tables(tmp_path, telemetry=train_rows + holdout_rows)
    normal_score, anomalous_score = values(
        telemetry_anomaly_model(store.spark, folder, target=store.root), "anomalia"
    )
    assert normal_score == 0 and 100 < anomalous_score < float("inf")
    store.refresh()
    assert values(store.read(NORMAL_BEHAVIOUR), "tag") == ["M"]


def test_models_return_predictions_without_training_data(spark, tmp_path):
    repair = order(
        1,
        "CONCLUIDA",
        data_conclusao=NOW,
        horas_indisponivel=3,
        equipamento_tag="unknown",
    )
    folder = write_tables(
        tmp_path,
        telemetry=[make_reading(at=CUTOFF)],
        equipment=[machine()],
        work_orders=[repair],
    )
    assert values(failure_risk_model(spark, folder)) == [("M", False, 0.5)]
    assert 0 <= values(repair_hours_model(spark, folder), "horas_previstas")[0] < 1


def test_same_shift_scores_higher_on_low_variance_machine(spark, tmp_path):
    train_rows = [
        make_reading(
            tag, NOW - 25 * DAY - step * HOUR, vibracao_mm_s=2 + noise * (step - 10)
        )
        for tag, noise in {"noisy": 0.015, "steady": 0.0005}.items()
        for step in range(21)
    ]
    holdout_rows = [make_reading(tag, vibracao_mm_s=2.1) for tag in ("noisy", "steady")]
    scores_df = telemetry_anomaly_model(
        spark, write_tables(tmp_path, telemetry=train_rows + holdout_rows)
    )
    (_, noisy_score), (_, steady_score) = values(scores_df, "tag", "anomalia")
    assert steady_score > 4 * noisy_score
