"""Model registry that stores trained models and their evaluation metrics in the warehouse."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel

from starmart.sources.warehouse import Load, Snapshot

log = logging.getLogger(__name__)

# Spark estimators require an iteration limit. This is effectively unlimited, so they stop only on convergence.
MAX_ITERATIONS = 2**31 - 1


def save_model(load: Load, name: str, model: PipelineModel) -> PipelineModel:
    """Save ``model`` as the current version of ``name`` and return the reloaded copy.

    Score with the returned copy. It matches what later runs will load and omits the training summary, which references
    the session and cannot be serialized to executors once that session has observed metrics.
    """
    model_dir = f"models/{name}/{uuid.uuid4().hex}"
    model.save(load.warehouse.folder.path(model_dir))
    load.notes[f"model/{name}"] = model_dir
    load.notes[f"iterations/{name}"] = _get_iteration_count(model)
    log.info(
        "Model %s converged after %d iterations", name, load_iteration_count(load, name)
    )
    return load_model(load, name)


def load_model(snapshot: Snapshot, name: str) -> PipelineModel:
    """Load the current version of the named model for scoring."""
    return PipelineModel.load(
        snapshot.warehouse.folder.path(snapshot.notes[f"model/{name}"])
    )


def load_iteration_count(snapshot: Snapshot, name: str) -> int:
    """Return the number of iterations the current model version took to converge, or 0 if it needed none."""
    return snapshot.notes[f"iterations/{name}"]


def _get_iteration_count(model: PipelineModel) -> int:
    last_stage = model.stages[-1]
    if not getattr(last_stage, "hasSummary", False):
        return 0
    return (
        last_stage.summary.numIter
        if isinstance(last_stage, KMeansModel)
        else last_stage.summary.totalIterations
    )


def report_metrics(load: Load, name: str, **metrics: float | None) -> None:
    """Log a model's evaluation metrics and store them with the load. A metric is ``None`` if it cannot be computed."""
    log.info("Model %s: %s", name, metrics)
    load.notes[f"metrics/{name}"] = metrics


def load_metrics(snapshot: Snapshot, name: str) -> dict[str, float | None]:
    return snapshot.notes[f"metrics/{name}"]
