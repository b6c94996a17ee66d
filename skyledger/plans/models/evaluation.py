"""Training results and the train/test split used to evaluate models on held-out data."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.regression import LinearModel

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A model with its predictions and test metrics. Metrics are None if the test set is empty."""

    name: str
    model: LinearModel
    predictions: DataFrame
    scores: Mapping[str, float | None]

    def reported(self) -> DataFrame:
        """Log the test metrics and return the predictions."""
        logger.info("%s: %s", self.name, dict(self.scores))
        return self.predictions


def split_by_day() -> Column:
    """Hold out every fifth day of the month, so that both splits cover all stations and seasons."""
    return F.when(F.day("date") % 5 == 0, "test").otherwise("train")
