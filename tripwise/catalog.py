"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripwise.plans import (
    assessment,
    exploration,
    featurization,
    forecasting,
    ingest,
    preparation,
    quality,
    staged,
    training,
    workflow,
)
from tripwise.streaming import deliveries, feed, listings, predictions

_DATA_MODULES = (ingest, preparation, quality, exploration, featurization)
_MODEL_MODULES = (training, forecasting, assessment, workflow, staged)
_STREAMING_MODULES = (deliveries, feed, listings, predictions)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (*_DATA_MODULES, *_MODEL_MODULES, *_STREAMING_MODULES)
    for name in module.__all__
}
