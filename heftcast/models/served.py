"""The common serving interface for models stored as weights and for trained pipelines."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when, zeroifnull

from heftcast.features import CURRENT, FEATURES, FLAG_FEATURES, ServiceGeneration
from heftcast.functions.categories import encode_features

_NUMERIC_FEATURES = [feature for feature in FEATURES if feature not in FLAG_FEATURES]


@dataclass(frozen=True, eq=False)
class ServedModel(ABC):
    """A model that scores forms, births or any other rows with the six raw feature columns."""

    model_id: str | None

    @property
    def usable(self) -> bool:
        """Whether the model can produce predictions."""
        return True

    def id_column(self) -> Column:
        """Return the model ID as a literal `model_id` column."""
        return lit(self.model_id).cast("string").alias("model_id")

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prediction` to a batch or stream. It is null if any numeric feature is missing."""


@dataclass(frozen=True, eq=False)
class TrainedModel(ServedModel):
    """A fitted pipeline together with its feature encoding."""

    pipeline: PipelineModel
    generation: ServiceGeneration = CURRENT

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode the features as in the training table and add the pipeline's `prediction`."""
        features_df = df.select(struct("*").alias("_row"), *FEATURES).withColumns(
            {name: zeroifnull(col(name).cast("long")) for name in _NUMERIC_FEATURES}
        )
        scored_df = self.pipeline.transform(
            features_df.withColumns(encode_features(self.generation))
        )
        return scored_df.select("_row.*", "prediction").withColumn(
            "prediction", when(has_all_numeric_features(), col("prediction"))
        )


def has_all_numeric_features() -> Column:
    """Return whether all numeric features are non-null. Unlike flags, they are required."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in _NUMERIC_FEATURES))
