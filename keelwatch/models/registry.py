"""Persist trained models and their evaluation metrics in a store."""

import logging
from collections.abc import Mapping
from typing import TypeVar

from pyspark.ml.util import MLWritable

from keelwatch.operators.reshape import explode_variants
from keelwatch.operators.scratch import unique_name
from keelwatch.schemas import DOUBLE, STRING, Table, optional, required
from keelwatch.sources.store import Store

log = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLWritable)

MODEL_QUALITY = Table(
    "model_quality",
    ["modelo", "medida"],
    [
        required("modelo", STRING, "Folder of the saved model"),
        required("medida", STRING, "What was measured on the held-out rows"),
        optional("valor", DOUBLE, "Its value; null if there was nothing to measure"),
    ],
)


def save_model(store: Store, name: str, model: Model) -> tuple[Model, str]:
    """Save a model to a unique path. Return the reloaded model and its path, so scoring uses the persisted version."""
    model_path = f"{store.root}/models/{unique_name(name)}"
    model.write().session(store.spark).save(model_path)
    return type(model).read().session(store.spark).load(model_path), model_path


def log_quality_metrics(
    store: Store, model_path: str, metrics: Mapping[str, float | None]
) -> None:
    log.info("Held-out quality of %s: %s", model_path, metrics)
    metric_rows = explode_variants(
        {"modelo": model_path, "medida": name, "valor": value}
        for name, value in metrics.items()
    )
    with store.transaction() as transaction:
        transaction.append(
            MODEL_QUALITY, store.spark.range(1, numPartitions=1).select(metric_rows)
        )
