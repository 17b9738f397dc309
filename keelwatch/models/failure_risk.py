"""Predict from telemetry which machines will need a corrective order within a week.

Readings are aggregated once, to a median per machine, signal and day on which they became available. Medians are
robust to spikes, and each cutoff uses only the days before it, which prevents data leakage.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.clock import DAY, DEFAULT_AS_OF, ceil_days_between
from keelwatch.functions.numbers import relative_change
from keelwatch.functions.status import is_corrective
from keelwatch.models.registry import log_quality_metrics, save_model
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint
from keelwatch.plans.telemetry import clean_readings
from keelwatch.schemas import EQUIPMENT, TELEMETRY, WORK_ORDERS
from keelwatch.signals import SIGNAL_COLUMNS, SIGNALS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_tables

HORIZON_DAYS = 7

# Days before a cutoff at which the baseline window ends, and at which drift is also measured to compute its growth.
BASELINE_LAG_DAYS = 6
GROWTH_LAG_DAYS = 2

# Scales of the tanh severity features, which let the linear model fit a nonlinear response.
SEVERITY_KNOTS = (0.15, 0.4, 1.0)

MEDIAN_ACCURACY = 1_000


def failure_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    cutoff: datetime = DEFAULT_AS_OF - HORIZON_DAYS * DAY,
    training_cutoffs: int = 5,
) -> DataFrame:
    """Return each machine's predicted probability of failing in the week after `cutoff`, with the actual outcome.

    A failure is a corrective order. A logistic regression is trained on one example per machine at each of the last
    `training_cutoffs` daily cutoffs whose label window ends by `cutoff`; their features cover all earlier readings.
    The model is saved in the store at `target`, with its evaluation metrics for the predicted week.
    """
    telemetry_df, equipment_df, orders_df = read_tables(
        spark, source, TELEMETRY, EQUIPMENT, WORK_ORDERS
    )
    training_days = [-HORIZON_DAYS - offset for offset in range(training_cutoffs)]
    examples_df = checkpoint(
        _build_examples(
            telemetry_df, equipment_df, orders_df, cutoff, [*training_days, 0]
        )
    )

    # Add one all-zero example per class so the fit is defined when the history has a single class or is empty.
    zero_features = F.array_repeat(F.lit(0.0), len(_features()))
    prior_df = spark.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("falhou"), zero_features.alias("inputs")
    )
    train_df = _to_ml_input(
        union_all([examples_df.filter(F.col("cutoff") < 0), prior_df])
    )
    store = Store(spark, target)
    model, model_path = save_model(
        store, "failure-risk", LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
    )

    scored_df = model.transform(_to_ml_input(examples_df.filter(F.col("cutoff") == 0)))
    predictions_df = scored_df.select(
        "tag", "falhou", vector_to_array(F.col("probability"))[1].alias("prob_falha")
    )
    log_quality_metrics(store, model_path, _evaluate_predictions(predictions_df))
    return predictions_df


def _build_examples(
    telemetry_df: DataFrame,
    equipment_df: DataFrame,
    orders_df: DataFrame,
    as_of: datetime,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Build one row per cutoff and machine with readings by that cutoff. Day 0 is the day that ends at `as_of`."""
    exploded_cutoffs = F.explode(F.lit(list(cutoffs)))
    age_days = F.col("cutoff") - F.col("day")

    readings_df = clean_readings(telemetry_df).filter(
        (F.col("leitura_em") <= as_of) & (F.col("recebido_em") <= as_of)
    )
    available_day = ceil_days_between(as_of, F.greatest("leitura_em", "recebido_em"))
    daily_df = readings_df.groupBy("tag", available_day.alias("day")).agg(
        *(
            F.percentile_approx(column, 0.5, MEDIAN_ACCURACY).alias(column)
            for column in SIGNAL_COLUMNS
        )
    )
    daily_by_cutoff = (
        daily_df.withColumn("cutoff", exploded_cutoffs)
        .filter(age_days >= 0)
        .groupBy("tag", "cutoff")
    )
    signal_stats_df = daily_by_cutoff.agg(
        _worst_severity(age_days, 0).alias("severity"),
        _worst_severity(age_days, GROWTH_LAG_DAYS).alias("earlier_severity"),
        F.min(age_days).alias("silent_days"),
    )

    opened_day = ceil_days_between(as_of, "data_abertura")
    failures_by_day = orders_df.filter(is_corrective()).groupBy(
        F.col("equipamento_tag").alias("tag"), opened_day.alias("day")
    )
    failures_by_cutoff = (
        failures_by_day.count()
        .withColumn("cutoff", exploded_cutoffs)
        .groupBy("tag", "cutoff")
    )
    failure_stats_df = failures_by_cutoff.agg(
        F.bool_or(age_days.between(-HORIZON_DAYS, -1)).alias("falhou"),
        F.bool_or(age_days.between(0, HORIZON_DAYS - 1)).alias("just_failed"),
        F.sum(F.when(age_days >= 0, F.col("count"))).alias("past_failures"),
    )
    machines_df = signal_stats_df.join(equipment_df, "tag", "left_semi").join(
        failure_stats_df, ["tag", "cutoff"], "left"
    )
    return (
        machines_df.fillna(0)
        .fillna(False)
        .select("tag", "cutoff", "falhou", F.array(*_features()).alias("inputs"))
    )


def _worst_severity(age_days: Column, lag_days: int) -> Column:
    """Return an aggregate of the largest signal drift from baseline on the latest day at least `lag_days` old.

    The baseline is the median of the daily values, so recovery after a repair isn't mistaken for new drift.
    The arctangent preserves the order of severities while preventing outliers from dominating the fit.
    """
    severities = []
    for signal in SIGNALS:
        value = F.col(signal.column)
        baseline = F.coalesce(
            F.median(F.when(age_days >= BASELINE_LAG_DAYS, value)), F.avg(value)
        )
        latest = F.min_by(
            value, F.when(value.isNotNull() & (age_days >= lag_days), age_days)
        )
        severities.append(F.abs(relative_change(latest, baseline)) / signal.sensitivity)
    return F.atan(F.nanvl(F.zeroifnull(F.greatest(*severities)), F.lit(float("inf"))))


def _features() -> list[Column]:
    growth = F.col("severity") - F.col("earlier_severity")
    just_failed = F.col("just_failed").cast("double")
    severity_features = [F.tanh(F.col("severity") / knot) for knot in SEVERITY_KNOTS]
    return [
        *severity_features,
        F.tanh(growth / SEVERITY_KNOTS[0]),
        # Interaction terms: drift that already led to a corrective order is a weak predictor of the next one.
        *(just_failed * severity for severity in severity_features),
        F.log1p("past_failures"),
        F.log1p("silent_days"),
    ]


def _to_ml_input(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumns(
        {
            "features": array_to_vector(F.col("inputs")),
            "label": F.col("falhou").cast("double"),
        }
    )


def _evaluate_predictions(predictions_df: DataFrame) -> dict[str, float | None]:
    labelled_df = predictions_df.withColumn("label", F.col("falhou").cast("double"))
    failure_rate, mean_probability = labelled_df.agg(
        F.avg("label"), F.avg("prob_falha")
    ).first()
    has_both_classes = failure_rate is not None and 0 < failure_rate < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob_falha")
    return {
        "roc_auc": evaluator.evaluate(labelled_df) if has_both_classes else None,
        "failing_share": failure_rate,
        "mean_probability": mean_probability,
    }
