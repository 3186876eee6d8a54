"""Deterministic training data preparation and a registry for models and their test metrics."""

import logging
import uuid
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame

from rosterloom.sources.files import Journal
from rosterloom.sources.scratch import materialize
from rosterloom.sources.tables import Store

log = logging.getLogger(__name__)

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 100_000


def prepare_training_data(examples: DataFrame, *keys: str) -> DataFrame | None:
    """Return the ``train`` split, deterministically partitioned and sorted, or None if empty.

    MLlib samples and aggregates per partition, so reproducible training needs a stable layout.
    """
    train_df = examples.filter("split = 'train'")
    row_count = train_df.count()
    if not row_count:
        return None
    num_partitions = max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION)
    return materialize(
        train_df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


class FittedModel(NamedTuple):
    """A model and its feature and label settings. ``model`` is None without training data."""

    model: Model | None
    settings: dict


class ModelRegistry:
    """Versioned storage for one model under ``models/NAME``. The latest version is current."""

    def __init__(self, store: Store, name: str, model_class: type[Model]):
        self.name = name
        self.kind = model_class
        self.path = f"{store.path}/models/{name}"
        self.versions = Journal(store.spark, f"{self.path}/versions")
        self.scores = Journal(store.spark, f"{self.path}/scores")

    def save(self, fitted: FittedModel) -> None:
        folder = uuid.uuid4().hex if fitted.model else None
        if folder:
            fitted.model.save(f"{self.path}/{folder}")
        self.versions.write(
            len(self.versions), {"folder": folder, "settings": fitted.settings}
        )

    def load(self) -> FittedModel:
        if not len(self.versions):
            raise FileNotFoundError(f"no model has been stored at {self.path}")
        entry = self.versions.read(len(self.versions) - 1)
        model = entry["folder"] and self.kind.load(f"{self.path}/{entry['folder']}")
        return FittedModel(model, entry["settings"])

    def report(self, metrics: dict) -> None:
        """Save and log the current version's test metrics."""
        self.scores.write(
            len(self.scores), {"version": len(self.versions) - 1, **metrics}
        )
        log.info("%s on the test rows: %s", self.name, metrics)
