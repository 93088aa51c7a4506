"""The steps of an end-to-end training run, each persisted so that a restarted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heftcast.features import CURRENT, LABEL, TEST, VALIDATE, ServiceGeneration
from heftcast.models.network import WIDE_DEEP_GRID
from heftcast.models.registry import Registry
from heftcast.models.regressors import COMBINED_GRID, Recipe
from heftcast.models.training_set import SPLIT, TrainingSet, check_label
from heftcast.models.trials import Budget, search
from heftcast.operators import births, metrics
from heftcast.operators.metrics import MAE, STANDARD_METRICS
from heftcast.operators.routing import FULL_TRAFFIC_PERCENT
from heftcast.operators.selection import DEFAULT_THRESHOLDS
from heftcast.plans.preparation import (
    EXTRACTED,
    PREPARED,
    read_valid_births,
    training_rows,
)
from heftcast.plans.training import DEFAULT_SEARCH_BUDGET
from heftcast.session import create_empty_df, materialize
from heftcast.sources.tables import compute_table_fingerprint
from heftcast.sources.workspace import CommittedWrite, Workspace

logger = logging.getLogger(__name__)

TUNING_GRIDS = {"trees": COMBINED_GRID, "network": WIDE_DEEP_GRID}


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a training run. Only `cap` may be None or an empty string.

    Attributes:
        source: Name of the source table of birth records.
        cap: Maximum number of births to prepare.
        split_hash: Hash function used to assign data splits, `md5` or `fingerprint`.
        label: Numeric column of the prepared table to predict.
        features: Feature columns to train on. If empty, the six default features are used.
        feature_kinds: Maps prepared feature columns to `categorical`, `numeric` or `auto`.
        nonlinear_part: Component that the combined candidate adds to its linear model, `trees` or
            `network`.
        metric: Standard metric used to select and gate the best model.
        thresholds: Per-metric thresholds that the best model must pass.
        traffic_percentage: Percentage of the endpoint's traffic routed to a released model.
        reuse: Whether to reuse a step's persisted output if its inputs and settings are unchanged.
    """

    source: str = "natality"
    extracted_table: str = EXTRACTED
    prepared_table: str = PREPARED
    after_year: int = CURRENT.after_year
    cap: int | None = None
    split_hash: str = "md5"
    label: str = LABEL
    features: Sequence[str] = ()
    feature_kinds: Mapping[str, str] = field(default_factory=dict)
    nonlinear_part: str = "trees"
    tuning_budget: Budget = Budget()
    search_budget: Budget = DEFAULT_SEARCH_BUDGET
    metric: str = MAE
    thresholds: Mapping[str, float] = field(default_factory=DEFAULT_THRESHOLDS.copy)
    model_name: str = "birth-weight"
    aliases: Sequence[str] = ("v1",)
    endpoint_name: str = "birth-weight-endpoint"
    traffic_percentage: int = FULL_TRAFFIC_PERCENT
    reuse: bool = False

    def __post_init__(self) -> None:
        required = {name: value for name, value in vars(self).items() if name != "cap"}
        if missing := [name for name, value in required.items() if value in (None, "")]:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        if unknown := sorted({self.metric, *self.thresholds} - set(STANDARD_METRICS)):
            raise ValueError(
                f"unknown metrics {unknown}; choose from {list(STANDARD_METRICS)}"
            )
        if self.nonlinear_part not in TUNING_GRIDS:
            raise ValueError(f"nonlinear_part must be one of {list(TUNING_GRIDS)}")


class TrainingRun:
    """A single attempt at a training run in a workspace.

    Each step's output is persisted with its inputs and settings. The inputs identify the exact
    write that the step read, so rerunning a step invalidates all downstream steps. Attempts share
    state only through storage.

    Attributes:
        reused: Maps each completed step to whether its persisted output was reused.
    """

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        settings: RunSettings,
        generation: ServiceGeneration = CURRENT,
    ) -> None:
        self.workspace = workspace
        self.settings = settings
        self.registry = Registry(workspace)
        self.reused: dict[str, bool] = {}
        self._data_dir = data_dir
        self._generation = generation
        self._saved: dict[str, CommittedWrite] = {}
        self._fitted: dict[str, PipelineModel] = {}
        self._held_out: DataFrame | None = None

    @cached_property
    def extracted(self) -> CommittedWrite:
        """The output of the `extract` step: the table of valid births."""
        spark = self.workspace.spark
        settings = self.settings
        table = self.settings.extracted_table

        def extract(**metadata: Any) -> None:
            valid_df = read_valid_births(
                spark, self._data_dir, settings.after_year, settings.source
            )
            self.workspace.replace_table(table, valid_df, **metadata)

        fingerprint = compute_table_fingerprint(spark, self._data_dir, settings.source)
        return self._step(
            "extract", table, extract, fingerprint, after_year=settings.after_year
        )

    @cached_property
    def prepared(self) -> CommittedWrite:
        """The output of the `prepare` step: the training table."""
        settings = self.settings
        table = self.settings.prepared_table
        generation = self._generation

        def prepare(**metadata: Any) -> None:
            extracted_df = self.workspace.read_table(settings.extracted_table)
            training_df = training_rows(
                extracted_df, generation, settings.cap, settings.split_hash
            )
            partition_columns = [generation.split_column]
            self.workspace.replace_table(
                table, training_df, partition_by=partition_columns, **metadata
            )

        return self._step(
            "prepare",
            table,
            prepare,
            self.extracted.location,
            generation=generation.name,
            cap=settings.cap,
            split_hash=settings.split_hash,
        )

    @cached_property
    def data(self) -> TrainingSet:
        """The training set, aggregated once from the prepared table for all candidates."""
        settings = self.settings
        generation = self._generation
        # Fail fast on an invalid label, before any table is written.
        source_df = read_valid_births(
            self.workspace.spark, self._data_dir, source=settings.source
        )
        features = settings.features or generation.feature_columns
        check_label(
            births.build_training_table(source_df, generation), settings.label, features
        )
        prepared_df = self.workspace.read_table(self.prepared.name)
        return TrainingSet(
            prepared_df, generation, settings.feature_kinds, settings.label, features
        )

    @property
    def models(self) -> dict[str, PipelineModel]:
        """The candidate models trained by this attempt or an earlier one."""
        return {
            candidate: self._fitted.get(candidate)
            or self.workspace.load_model(artifact.name)
            for candidate, artifact in self._saved.items()
            if artifact.notes["train_births"]
        }

    @property
    def held_out(self) -> DataFrame:
        """The VALIDATE and TEST births with one prediction column per candidate.

        The result is materialized because the exact median of a large split takes multiple passes.
        """
        if self._held_out is None:
            self._held_out = materialize(
                self.data.side_by_side(self.models, [VALIDATE, TEST])
            )
        return self._held_out

    def fit(self, candidate: str, recipe: Recipe) -> CommittedWrite:
        """Run the `train <candidate>` step by fitting a single recipe."""
        return self._train(candidate, recipe.fit, recipe=_recipe_to_dict(recipe))

    def tune(
        self, candidate: str, recipes: Sequence[Recipe], budget: Budget, metric: str
    ) -> CommittedWrite:
        """Run the `train <candidate>` step as a hyperparameter search, persisting all trials."""

        def fit_best_model(training_set: TrainingSet) -> PipelineModel:
            search_result = search(training_set, recipes, budget, by=metric)
            self.workspace.replace_table(
                self._table(f"{candidate}_trials"), search_result.report()
            )
            return search_result.best.model

        recipe_dicts = [_recipe_to_dict(recipe) for recipe in recipes]
        return self._train(
            candidate,
            fit_best_model,
            recipes=recipe_dicts,
            budget=asdict(budget),
            by=metric,
        )

    def evaluate(self) -> DataFrame:
        """Write each trained candidate's standard and relative metrics on VALIDATE and TEST."""
        label = self.settings.label
        if any(artifact.notes["train_births"] for artifact in self._saved.values()):
            scored_df = self.data.by_model(self.held_out)
        else:
            schema = f"model string, {SPLIT} string, {label} double, prediction double"
            scored_df = create_empty_df(self.workspace.spark, schema)
        metrics_df = metrics.regression_metrics(
            scored_df, ["model", SPLIT], label, relative=True
        )
        return self.workspace.replace_table(self._table("metrics"), metrics_df)

    def release(
        self,
        candidate: str,
        metrics_df: DataFrame,
        traffic_percentage: int | None = None,
    ) -> str:
        """Register and deploy a trained candidate, and return its version.

        Args:
            traffic_percentage: Percentage of the endpoint's traffic to route to the model.
                Defaults to the value in the run settings.
        """
        version = self.register(candidate, metrics_df, self.settings.endpoint_name)
        percentage = (
            self.settings.traffic_percentage
            if traffic_percentage is None
            else traffic_percentage
        )
        self.registry.deploy_releases(percentage)
        return version

    def register(
        self, candidate: str, metrics_df: DataFrame, endpoint_name: str | None = None
    ) -> str:
        """Register a trained candidate with its TEST metrics, and return its version."""
        settings = self.settings
        test_metrics_df = metrics_df.filter(
            (col("model") == candidate) & (col(SPLIT) == TEST)
        )
        metrics_row = test_metrics_df.select(*STANDARD_METRICS).first()
        return self.registry.publish(
            self._saved[candidate],
            settings.model_name,
            framework=candidate,
            aliases=settings.aliases,
            metrics=metrics_row.asDict() if metrics_row else {},
            metadata={
                "label": settings.label,
                "feature_kinds": json.dumps(self.data.kinds),
                "metrics_split": TEST,
                "generation": self._generation.name,
                "prepared_table": self.prepared.location,
                "comparison_metric": settings.metric,
                "thresholds_json": json.dumps(dict(settings.thresholds)),
            },
            released_to=endpoint_name,
        )

    def _table(self, name: str) -> str:
        return f"training.{self._generation.name}_{name}"

    def _train(
        self,
        candidate: str,
        fit_fn: Callable[[TrainingSet], PipelineModel],
        **settings: Any,
    ) -> CommittedWrite:
        """Save the model returned by `fit_fn`. If the TRAIN split is empty, write only metadata."""
        name = f"models.{self._generation.name}_{candidate}"

        def train(**metadata: Any) -> None:
            save_fn = None
            if self.data.train_births:
                self._fitted[candidate] = fit_fn(self.data)
                save_fn = self._fitted[candidate].save
            self.workspace.store(
                name, save_fn, train_births=self.data.train_births, **metadata
            )

        settings |= {
            "label": self.settings.label,
            "features": list(self.settings.features),
            "feature_kinds": dict(self.settings.feature_kinds),
        }
        artifact = self._step(
            f"train {candidate}", name, train, self.prepared.location, **settings
        )
        self._saved[candidate], self._held_out = artifact, None
        return artifact

    def _step(
        self,
        step_name: str,
        name: str,
        step_fn: Callable[..., None],
        inputs: str | None,
        **settings: Any,
    ) -> CommittedWrite:
        """Run `step_fn` unless the existing output under `name` can be reused.

        Reuse must be enabled, the inputs must be known, and the inputs and settings must match.
        """
        lineage = json.loads(json.dumps({"inputs": inputs, "settings": settings}))
        existing_write = (
            self.workspace.find(name) if self.settings.reuse and inputs else None
        )
        reused = (
            existing_write is not None and existing_write.notes.get("origin") == lineage
        )
        if not reused:
            step_fn(origin=lineage)
        logger.info("step %s %s", step_name, "was reused" if reused else "is done")
        self.reused[step_name] = reused
        return self.workspace.get(name)


def _recipe_to_dict(recipe: Recipe) -> dict[str, Any]:
    return {"kind": recipe.kind, **asdict(recipe)}
