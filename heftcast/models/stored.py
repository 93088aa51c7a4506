"""Scoring with the models stored in the `model_weights` table.

A stored model is a linear term plus one hidden layer, with one table row per unit. Each unit
computes a weighted sum of the six features, encoding a flag as 1 if set and 0 otherwise. Rectified
units then apply ReLU. The prediction is the sum of the unit outputs, weighted by `out_weight`. A
model with no units or with a non-finite parameter is *unusable* and predicts null.

Scoring also supports streaming, and needs no shuffle if the weights are small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    every,
    expr,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from heftcast.features import FEATURES, LABEL
from heftcast.functions.categories import numeric_features
from heftcast.functions.numbers import is_finite
from heftcast.models.served import ServedModel, has_all_numeric_features
from heftcast.operators.joins import split_for_broadcast, can_broadcast, lookup_join
from heftcast.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# One weight column per feature, in `FEATURES` order.
WEIGHT_COLUMNS = (
    "w_male",
    "w_age",
    "w_plurality",
    "w_weeks",
    "w_cigarette",
    "w_alcohol",
)

# Models with up to this many units are inlined as a single Spark expression. The generated code
# for a larger model could exceed the JVM's method size limit for JIT compilation.
MAX_INLINED_UNITS = 24

_NUMERIC_COLUMNS = ("out_weight", "bias", *WEIGHT_COLUMNS)
# Layout of a unit's parameter vector. `floor` is 0 for rectified units and -inf otherwise.
_UNIT_FIELDS = ("floor", *_NUMERIC_COLUMNS)
_INPUT_COLUMNS = tuple(f"_input_{feature}" for feature in FEATURES)


@dataclass(frozen=True, eq=False)
class StoredModel(ServedModel):
    """A single model from the weights table.

    Attributes:
        weights: The model's rows in that table, or None if the model is unusable.
        formula: The prediction as a SQL expression, if the model is small enough to inline.
    """

    weights: DataFrame | None = None
    formula: str | None = None

    @classmethod
    def load(cls, weights: DataFrame, model_id: str | None) -> StoredModel:
        """Load a model by ID. An unknown or null ID returns an unusable model."""
        model_weights = weights.where(col("model_id") == lit(model_id))
        # Non-finite units sort first, so a limited fetch is enough to check both validity and size.
        units = (
            _prepare_units(model_weights)
            .orderBy("is_finite", "unit_id")
            .take(MAX_INLINED_UNITS + 1)
        )
        if not units or not units[0].is_finite:
            return cls(model_id)
        if len(units) > MAX_INLINED_UNITS:
            return cls(model_id, model_weights)
        return cls(model_id, model_weights, " + ".join(map(_unit_output_sql, units)))

    @classmethod
    def newest(cls, versions: DataFrame, weights: DataFrame) -> StoredModel:
        """Load the most recently registered model, breaking ties by smallest ID."""
        latest = (
            versions.orderBy(desc("created_at"), "model_id").select("model_id").first()
        )
        return cls.load(weights, latest.model_id if latest else None)

    @property
    def usable(self) -> bool:
        """Whether the model can produce predictions."""
        return self.weights is not None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prediction` to a DataFrame with the six raw feature columns."""
        if not self.usable:
            return df.withColumn("prediction", lit(None).cast("double"))
        if self.formula:
            return _with_prediction(df, expr(self.formula))
        assigned_df = df.withColumn("_model_id", lit(self.model_id))
        return predict_each(assigned_df, self.weights, "_model_id").drop("_model_id")


def predict_each(
    df: DataFrame, weights: DataFrame, model_column: str = "model_id"
) -> DataFrame:
    """Add `prediction`, scoring each row with the model whose ID is in `model_column`.

    Weights small enough to broadcast are applied to Arrow batches with NumPy, which is several
    times faster than Spark's interpreted array functions. Otherwise, each row is joined with its
    model's units and scored with those array functions.
    """
    if can_broadcast(weights):
        return _with_prediction(
            df,
            _batch_prediction_column(
                df, _load_valid_models(weights), col(model_column)
            ),
        )

    models_df = (
        _prepare_units(weights)
        .groupBy(col("model_id").alias(model_column))
        .agg(
            sort_array(collect_list(struct("unit_id", *_UNIT_FIELDS))).alias("_units"),
            every("is_finite").alias("usable"),
        )
        .where("usable")
        .drop("usable")
    )
    preactivation = _preactivation_sql(
        *(f"unit.{field}" for field in ("bias", *WEIGHT_COLUMNS))
    )
    unit_output = f"unit.out_weight * greatest(unit.floor, {preactivation})"
    prediction = expr(f"aggregate(_units, 0D, (total, unit) -> total + {unit_output})")
    joined_df = lookup_join(df, models_df, [model_column], small=False)
    return _with_prediction(joined_df, prediction).drop("_units")


def evaluate_all_models(births: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the `births` count, `mae` and `rmse` of every usable model on the same labelled rows.

    To avoid a cross join, each task scores its batches with all models and emits only partial
    error sums. Weights too large for a single broadcast are processed in multiple passes.
    """
    inputs = [value.cast("double") for value in numeric_features().values()]
    examples = births.select(*inputs, LABEL)
    partial_sums = [
        materialize(_compute_error_sums(examples, _load_valid_models(chunk)))
        for chunk in split_for_broadcast(weights, "model_id")
    ]
    count = F.sum("births")
    return (
        reduce(DataFrame.union, partial_sums)
        .groupBy("model_id")
        .agg(
            count.alias("births"),
            (F.sum("absolute") / count).alias("mae"),
            sqrt(F.sum("squared") / count).alias("rmse"),
        )
    )


def _compute_error_sums(
    examples: DataFrame, models: Mapping[str, np.ndarray]
) -> DataFrame:
    broadcast_models = examples.sparkSession.sparkContext.broadcast(models)

    def sum_partition_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = 0
        error_sums = np.zeros((2, len(broadcast_models.value)))
        for batch in batches:
            *inputs, labels = (column.to_numpy() for column in batch.columns)
            # Deduplicate before scoring: a batch has far fewer distinct feature vectors than rows.
            unique_inputs, inverse_indices = np.unique(
                np.stack(inputs), axis=1, return_inverse=True
            )
            count += len(labels)
            for index, units in enumerate(broadcast_models.value.values()):
                errors = labels - _predict(units, unique_inputs)[inverse_indices]
                error_sums[:, index] += np.abs(errors).sum(), errors @ errors
        if count and broadcast_models.value:
            columns = [
                list(broadcast_models.value),
                [count] * len(broadcast_models.value),
                *error_sums,
            ]
            yield pa.record_batch(
                columns, ["model_id", "births", "absolute", "squared"]
            )

    schema = "model_id string, births long, absolute double, squared double"
    return examples.mapInArrow(sum_partition_errors, schema)


def _prepare_units(weights: DataFrame) -> DataFrame:
    max_abs_value = greatest(*map(F.abs, _NUMERIC_COLUMNS))
    floor = when(col("rectified"), 0.0).otherwise(-math.inf)
    return weights.withColumns({"floor": floor, "is_finite": is_finite(max_abs_value)})


def _load_valid_models(weights: DataFrame) -> dict[str, np.ndarray]:
    units = _prepare_units(weights).toArrow().to_pandas().sort_values("unit_id")
    return {
        model_id: model_units[list(_UNIT_FIELDS)].to_numpy()
        for model_id, model_units in units.groupby("model_id")
        if model_units["is_finite"].all()
    }


def _preactivation_sql(bias: str, *weights: str) -> str:
    terms = [
        f"{weight} * {value}"
        for weight, value in zip(weights, _INPUT_COLUMNS, strict=True)
    ]
    return f"({' + '.join([bias, *terms])})"


def _unit_output_sql(unit: Row) -> str:
    out_weight, *coefficients = (
        f"double('{unit[field]}')" for field in _NUMERIC_COLUMNS
    )
    preactivation = _preactivation_sql(*coefficients)
    # Equivalent to greatest(preactivation, 0). Because the subexpression occurs twice, Spark's
    # codegen extracts it into a separate method, which keeps the stage's main method small.
    activation = (
        f"(({preactivation} + abs({preactivation})) * 0.5D)"
        if unit.rectified
        else preactivation
    )
    return f"{out_weight} * {activation}"


def _with_prediction(df: DataFrame, prediction: Column) -> DataFrame:
    """Evaluate `prediction` over `_INPUT_COLUMNS`. Rows missing a numeric feature get null."""
    # Non-nullable inputs avoid a null check on every operation in the generated code.
    inputs = {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in zip(_INPUT_COLUMNS, numeric_features().values(), strict=True)
    }
    # Spark skips subexpression elimination inside a branch, so propagate null by multiplying.
    masked_prediction = prediction * when(has_all_numeric_features(), 1.0)
    return (
        df.withColumns(inputs)
        .withColumn("prediction", masked_prediction)
        .drop(*_INPUT_COLUMNS)
    )


def _batch_prediction_column(
    df: DataFrame, models: Mapping[str, np.ndarray], model_id: Column
) -> Column:
    broadcast_models = df.sparkSession.sparkContext.broadcast(models)

    @arrow_udf("double")
    def predict(model_ids: pa.Array, *inputs: pa.Array) -> pa.Array:
        return _predict_batch(broadcast_models.value, model_ids, np.stack(inputs))

    return predict(model_id, *_INPUT_COLUMNS)


def _predict_batch(
    models: Mapping[str, np.ndarray], model_ids: pa.Array, inputs: np.ndarray
) -> pa.Array:
    encoded_ids = model_ids.dictionary_encode(null_encoding="encode")
    codes = encoded_ids.indices.to_numpy()
    predictions = np.zeros(len(codes))
    null_mask = np.ones(len(codes), bool)
    for code, model_id in enumerate(encoded_ids.dictionary.to_pylist()):
        if model_id in models:
            row_indices = np.flatnonzero(codes == code)
            predictions[row_indices] = _predict(
                models[model_id], inputs[:, row_indices]
            )
            null_mask[row_indices] = False
    return pa.array(predictions, mask=null_mask)


def _predict(units: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Compute predictions, summing in the same order as the SQL paths for identical results."""
    floor, out_weight, preactivation, *weights = units.T[:, :, None]
    for weight, values in zip(weights, inputs, strict=True):
        preactivation = preactivation + weight * values
    return sum(out_weight * np.maximum(floor, preactivation))
