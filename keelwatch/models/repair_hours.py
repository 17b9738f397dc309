"""Predict a work order's downtime from the features available when it is opened.

Downtimes are long-tailed and the effects on them are multiplicative, so the model is log-linear. Converted back to
hours, its prediction estimates the median, which keeps the absolute error low.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.status import is_concluded
from keelwatch.models.registry import log_quality_metrics, save_model
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint
from keelwatch.schemas import EQUIPMENT, WORK_ORDERS
from keelwatch.sources.store import Store
from keelwatch.sources.tables import Source, read_tables

TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)

# With feature hashing, an unseen or missing value has no effect instead of raising an error.
NUM_HASHED_FEATURES = 512

# Shorter downtimes are clamped to this value so that the logarithm is always defined.
MIN_REPAIR_HOURS = 0.01


def repair_hours_model(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
    factors: Sequence[str] = ("tipo", "machine_type", "unidade"),
) -> DataFrame:
    """Train on the orders concluded before `trained_until`, and predict downtime for the later ones.

    The `factors` can be any of `tipo`, `prioridade`, `origem`, `unidade`, `machine_type` and `criticidade`. The
    model is saved in the store at `target`, with its holdout error and that of a median baseline.
    """
    orders_df, equipment_df = read_tables(spark, source, WORK_ORDERS, EQUIPMENT)
    machines_df = equipment_df.selectExpr(
        "tag AS equipamento_tag", "tipo AS machine_type", "criticidade"
    )
    examples_df = (
        orders_df.filter(is_concluded() & F.isnotnull("horas_indisponivel"))
        .join(machines_df, "equipamento_tag", "left")
        .withColumn("hours", F.col("horas_indisponivel").cast("double"))
    )
    is_training = F.col("data_conclusao") < trained_until
    train_df = examples_df.filter(is_training)
    holdout_df = examples_df.filter(~is_training)

    overall_median = train_df.agg(_median_hours()).first()[0] or 0.0
    store = Store(spark, target)
    model, model_path = save_model(
        store, "repair-hours", _fit(train_df, list(factors), overall_median)
    )

    predictions_df = model.transform(holdout_df).withColumn(
        "horas_previstas", F.exp("prediction")
    )
    errors_df = predictions_df.agg(
        F.avg(F.abs(F.col("hours") - F.col("horas_previstas"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("hours") - overall_median)).alias(
            "mean_absolute_error_of_median"
        ),
    )
    log_quality_metrics(store, model_path, errors_df.first().asDict())
    return predictions_df.select(
        "id", F.col("horas_indisponivel").alias("horas_reais"), "horas_previstas"
    )


def _fit(
    train_df: DataFrame, factors: list[str], overall_median: float
) -> PipelineModel:
    """Group orders by `factors` and fit a regression on each group's log median downtime, weighted by group size."""
    medians_df = train_df.groupBy(*factors).agg(
        _median_hours().alias("hours"), F.count("*").alias("weight")
    )
    # Add one row with null features at the overall median so the fit is defined when the training set is empty.
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(overall_median).alias("hours"), F.lit(1).alias("weight")
    )
    labelled_df = union_all([medians_df, prior_df]).withColumn(
        "label", F.log(F.greatest("hours", F.lit(MIN_REPAIR_HOURS)))
    )
    hasher = FeatureHasher(
        inputCols=factors, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    return PipelineModel(
        [hasher, estimator.fit(hasher.transform(checkpoint(labelled_df)))]
    )


def _median_hours() -> Column:
    return F.percentile_approx("hours", 0.5)
