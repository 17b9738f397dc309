"""Signal baselines with outliers removed by iterative sigma clipping.

Each iteration is a single aggregation: the readings stay distributed and only the clipping bounds move between
executors. Machines whose series have all converged are excluded from later iterations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.conditions import any_of
from keelwatch.operators.reshape import union_all
from keelwatch.operators.scratch import checkpoint, checkpoint_with_metrics
from keelwatch.operators.skew import join_summary
from keelwatch.plans.drift import is_baseline, get_last_reading_times
from keelwatch.plans.telemetry import clean_readings
from keelwatch.schemas import TELEMETRY
from keelwatch.signals import SIGNAL_COLUMNS
from keelwatch.sources.tables import Source, read_table

SERIES_KEY = ["tag", "sinal"]

# Values exactly at the clipping threshold are kept. The threshold is widened by these fractions of itself and of
# the mean, which exceeds any rounding error caused by floating-point summation order.
REACH_TOLERANCE, MEAN_TOLERANCE = 1e-9, 1e-13


def robust_baseline(
    spark: SparkSession, source: Source, *, sigmas: float = 3.0, passes: int = 10
) -> DataFrame:
    """Compute per-machine signal baselines that are robust to sensor spikes.

    Each iteration permanently drops values more than `sigmas` sample standard deviations from the mean of the
    remaining values. This repeats until convergence, at most `passes` times. The result has one row per machine and
    signal, with the kept and dropped counts, the clipped mean `base` and the unclipped mean `base_bruta`.
    """
    readings = clean_readings(read_table(spark, source, TELEMETRY))
    baseline = join_summary(readings, get_last_reading_times(readings), ["tag"]).filter(
        is_baseline()
    )
    values = checkpoint(baseline.select("tag", *SIGNAL_COLUMNS))

    agg_exprs = [
        _clipping_stats(column, sigmas).alias(f"summary_{column}")
        for column in SIGNAL_COLUMNS
    ]
    clip_exprs = [
        f"if({column} BETWEEN summary_{column}.low AND summary_{column}.high, {column}, NULL) AS {column}"
        for column in SIGNAL_COLUMNS
    ]
    has_outliers = any_of(
        F.col(f"summary_{column}.drops_more") for column in SIGNAL_COLUMNS
    )
    iteration_stats = []
    while True:
        stats, metrics = checkpoint_with_metrics(
            values.groupBy("tag").agg(*agg_exprs), open=F.count_if(has_outliers)
        )
        iteration_stats.append(stats)
        if not metrics["open"] or len(iteration_stats) > passes:
            break
        unconverged = join_summary(values, stats.filter(has_outliers), ["tag"])
        values = checkpoint(unconverged.selectExpr("tag", *clip_exprs))

    final_stats = union_all(
        [
            *(
                prior_stats.filter(~has_outliers)
                for prior_stats in iteration_stats[:-1]
            ),
            stats,
        ]
    )
    raw_stats = _unpivot_series_stats(iteration_stats[0], "total", "base_bruta").filter(
        F.col("total") > 0
    )
    clipped = raw_stats.join(
        _unpivot_series_stats(final_stats, "mantidas", "base"), SERIES_KEY
    )
    return clipped.selectExpr(
        *SERIES_KEY, "mantidas", "total - mantidas AS descartadas", "base", "base_bruta"
    )


def _clipping_stats(column: str, sigmas: float) -> Column:
    """Aggregate a column into its count, mean, next clipping bounds and whether any value lies outside them."""
    mean = F.avg(column)
    min_value = F.min(column)
    max_value = F.max(column)
    threshold = (
        F.stddev_samp(column) * sigmas * (1 + REACH_TOLERANCE)
        + F.abs(mean) * MEAN_TOLERANCE
    )
    max_deviation = F.when(min_value < max_value, threshold)
    # Clamp the bounds to the range of the remaining values, so that dropped values are never readmitted.
    lower_bound = F.greatest(mean - max_deviation, min_value)
    upper_bound = F.least(mean + max_deviation, max_value)
    return F.struct(
        F.count(column).alias("count"),
        mean.alias("mean"),
        lower_bound.alias("low"),
        upper_bound.alias("high"),
        ((lower_bound > min_value) | (upper_bound < max_value))
        .eqNullSafe(True)
        .alias("drops_more"),
    )


def _unpivot_series_stats(stats: DataFrame, count_col: str, mean_col: str) -> DataFrame:
    series = stats.toDF("tag", *SIGNAL_COLUMNS).unpivot(
        "tag", SIGNAL_COLUMNS, "sinal", "summary"
    )
    return series.selectExpr(
        *SERIES_KEY, f"summary.count AS {count_col}", f"summary.mean AS {mean_col}"
    )
