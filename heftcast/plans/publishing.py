"""End-to-end training pipelines, from raw birth records to a registered and deployed model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from heftcast.features import (
    AUTOMATIC,
    CANDIDATE_MODELS,
    COMBINED,
    CURRENT,
    FEATURES,
    LABEL,
    LEGACY,
    TEST,
    VALIDATE,
)
from heftcast.models.encoding import CATEGORICAL, NUMERIC
from heftcast.models.linear import LeastSquares
from heftcast.models.registry import Registry
from heftcast.models.regressors import AUTOMATIC_SEARCH, Combined, Linear
from heftcast.models.training_set import SPLIT, TrainingSet
from heftcast.models.trials import Budget, search
from heftcast.operators import births, routing
from heftcast.operators.joins import lookup_join, compute_on_distinct
from heftcast.operators.metrics import MAE, MSE, R2, RMSE
from heftcast.operators.releases import FIRST_VERSION
from heftcast.operators.selection import (
    LEGACY_THRESHOLDS,
    decide_on_holdout,
    passes_quality_gate,
)
from heftcast.plans.preparation import (
    EXTRACTED_LEGACY,
    PREPARED_LEGACY,
    read_valid_births,
)
from heftcast.plans.requests import quarantine_invalid_forms
from heftcast.plans.scoring import load_serving_context
from heftcast.plans.training_run import TUNING_GRIDS, RunSettings, TrainingRun
from heftcast.session import run_in_parallel, create_local_df
from heftcast.sources.tables import scan_table
from heftcast.sources.workspace import Output, Workspace

LEGACY_SETTINGS = RunSettings(
    extracted_table=EXTRACTED_LEGACY,
    prepared_table=PREPARED_LEGACY,
    after_year=LEGACY.after_year,
    feature_kinds=dict.fromkeys(FEATURES, CATEGORICAL)
    | {"mother_age": NUMERIC, "gestation_weeks": NUMERIC},
    thresholds=LEGACY_THRESHOLDS,
    model_name="birth-weight-legacy",
    endpoint_name="birth-weight-legacy-endpoint",
)

ROLLOUT_SETTINGS = RunSettings(traffic_percentage=30)

GESTATION_SETTINGS = RunSettings(
    label="gestation_weeks",
    features=(
        LABEL,
        *(name for name in CURRENT.feature_columns if name != "gestation_weeks"),
    ),
    metric=R2,
    thresholds={R2: 0.35},
    model_name="gestation-weeks",
)

_REPORTED_METRICS = {
    "validate_mae": (VALIDATE, MAE),
    "test_mae": (TEST, MAE),
    "test_rmse": (TEST, RMSE),
    "test_r2": (TEST, R2),
}


def train_select_publish(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    run: RunSettings = RunSettings(),
) -> DataFrame:
    """Prepare births, train two candidates, and release the best if it passes the quality gate.

    The combined candidate is tuned and the automatic one is chosen by model search, both on the
    same prepared table. The best model on VALIDATE is gated on TEST. If it passes, it is registered
    with its metrics and deployed to the endpoint, which is created if missing. Otherwise the
    registry is unchanged. Returns one row per candidate.
    """
    training_run = TrainingRun(Workspace.open(spark, output), data_dir, run)
    metrics_df, decision = _train_and_compare_candidates(training_run)
    best_model = decision.best_model
    version = training_run.release(best_model, metrics_df) if decision.deploy else None
    is_published = F.col("selected") & lit(decision.deploy)
    return _build_leaderboard(training_run, metrics_df, best_model).withColumns(
        {
            "published": is_published,
            "version": when(is_published, version).cast("string"),
        }
    )


def train_select_deploy_legacy(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    run: RunSettings = LEGACY_SETTINGS,
) -> DataFrame:
    """Run the legacy training pipeline, which deploys only if the automatic model is selected.

    The endpoint is created even if nothing is deployed. Returns one row per candidate.
    """
    training_run = TrainingRun(Workspace.open(spark, output), data_dir, run, LEGACY)
    metrics_df, decision = _train_and_compare_candidates(training_run)
    should_deploy = decision.deploy and decision.best_model == AUTOMATIC
    if should_deploy:
        training_run.release(AUTOMATIC, metrics_df)
    else:
        training_run.registry.ensure_endpoint(run.endpoint_name)
    leaderboard_df = _build_leaderboard(
        training_run, metrics_df, decision.best_model
    ).drop("test_rmse", "test_r2")
    return leaderboard_df.withColumn("deployed", F.col("selected") & lit(should_deploy))


def train_chosen_label(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    run: RunSettings = GESTATION_SETTINGS,
) -> DataFrame:
    """Train both candidates on any numeric label, `gestation_weeks` by default.

    The best model on VALIDATE is registered, with its label and encoding, if it passes the quality
    gate on TEST. It is not deployed, because endpoints serve birth weight predictions. Returns one
    row per held-out birth, with both candidates' predictions.
    """
    training_run = TrainingRun(Workspace.open(spark, output), data_dir, run)
    metrics_df, decision = _train_and_compare_candidates(training_run)
    if decision.deploy:
        training_run.register(decision.best_model, metrics_df)
    models = training_run.models
    prediction_cols = {
        name: F.col(name) if models else lit(None) for name in CANDIDATE_MODELS
    }
    return training_run.held_out.select(
        "row_id",
        SPLIT,
        F.col(run.label).cast("double").alias("label"),
        *(
            col.cast("double").alias(f"{name}_prediction")
            for name, col in prediction_cols.items()
        ),
        lit(decision.best_model).alias("best_model"),
        lit(decision.deploy).alias("published"),
    )


def serve_trained_model(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    run: RunSettings = ROLLOUT_SETTINGS,
) -> DataFrame:
    """Release a linear and then a combined model to one endpoint, and score form requests with it.

    Each model that passes the quality gate on TEST is registered and deployed. The combined model
    gets the run's traffic percentage, and earlier releases keep the rest. Serving loads the
    persisted endpoint, traffic split and models. Writes `serving.trained_model_forms`, with one row
    per distinct valid request, and quarantines invalid requests. Predictions are null if no model
    has been released.
    """
    workspace = Workspace.open(spark, output)
    training_run = TrainingRun(workspace, data_dir, run)
    traffic_by_recipe = {
        LeastSquares(): routing.FULL_TRAFFIC_PERCENT,
        Combined(): run.traffic_percentage,
    }
    for recipe in traffic_by_recipe:
        training_run.fit(recipe.kind, recipe)
    metrics_df = training_run.evaluate()
    passes_gate = passes_quality_gate(
        F.col(run.metric), run.thresholds.get(run.metric), run.metric
    )
    passing_models = {
        row.model
        for row in metrics_df.filter((F.col(SPLIT) == TEST) & passes_gate).collect()
    }
    for recipe, percent in traffic_by_recipe.items():
        if recipe.kind in passing_models:
            training_run.release(recipe.kind, metrics_df, percent)

    raw_requests_df = scan_table(spark, data_dir, "form_requests")
    valid_df = quarantine_invalid_forms(
        workspace, raw_requests_df, "trained_model_forms"
    )
    requests_df = valid_df.select("request_id", *FEATURES).distinct()
    serving_context = load_serving_context(spark, data_dir, workspace.root)
    endpoint_requests_df = requests_df.withColumn(
        "endpoint_name", lit(run.endpoint_name)
    )
    routed_df = routing.route_traffic(
        endpoint_requests_df, serving_context.endpoints, serving_context.splits
    )
    versions_df = training_run.registry.versions().select(
        "model_id",
        F.col("framework").alias("model"),
        F.col("metrics")[MAE].alias("test_mae"),
    )
    predictions_df = lookup_join(
        serving_context.predict_each(routed_df), versions_df, ["model_id"]
    )
    return workspace.replace_table(
        "serving.trained_model_forms",
        predictions_df.select(
            "request_id", "model", "traffic_percent", "test_mae", "prediction"
        ),
    )


def resume_training_run(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Simulate a restart: stop after preparation, resume, rerun, then change the year cutoff.

    Reports which steps each attempt reused. To resume a real run, set `RunSettings.reuse`.
    """
    workspace = Workspace.open(spark, output)
    base_settings = RunSettings(reuse=True)
    attempts = [
        (base_settings, False),
        (base_settings, True),
        (base_settings, True),
        (replace(base_settings, after_year=LEGACY.after_year), True),
    ]
    report_rows = []
    for attempt_number, (settings, should_train) in enumerate(attempts, start=1):
        training_run = TrainingRun(workspace, data_dir, settings)
        for step, table in (
            ("extract", training_run.extracted),
            ("prepare", training_run.prepared),
        ):
            row_count = workspace.read_table(table.name).count()
            report_rows.append(
                (attempt_number, step, training_run.reused[step], row_count)
            )
        if should_train:
            saved_model = training_run.fit(Linear.kind, Linear())
            reused = training_run.reused[f"train {Linear.kind}"]
            report_rows.append(
                (attempt_number, "train", reused, saved_model.notes["train_births"])
            )
    return create_local_df(
        spark, report_rows, "attempt int, step string, reused boolean, row_count bigint"
    )


def publish_and_score(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    name: str = RunSettings.model_name,
    aliases: Sequence[str] = RunSettings.aliases,
    recipe: Combined = Combined(),
) -> DataFrame:
    """Train and publish one model, reload it from the registry and score form requests with it.

    Writes `serving.published_model_forms`, with one row per distinct valid request, and quarantines
    invalid requests.
    """
    workspace = Workspace.open(spark, output)
    raw_requests_df = scan_table(spark, data_dir, "form_requests")
    valid_df = quarantine_invalid_forms(
        workspace, raw_requests_df, "published_model_forms"
    )
    requests_df = valid_df.select("request_id", *FEATURES).distinct()

    training_set = TrainingSet(
        births.build_training_table(read_valid_births(spark, data_dir))
    )
    best_trial = search(training_set, [recipe], Budget(), by="validate_mae").best
    if best_trial.model:
        registry = Registry(workspace)
        version = registry.publish(
            workspace.save_model("models.published", best_trial.model),
            name,
            framework=recipe.kind,
            aliases=aliases,
            metrics={MAE: best_trial.validate_mae, RMSE: best_trial.validate_rmse},
            metadata={
                "metrics_split": VALIDATE,
                "train_births": str(training_set.train_births),
                "settings": json.dumps(asdict(recipe)),
            },
        )
        model = registry.load_model(name, version)
        scored_df = compute_on_distinct(requests_df, FEATURES, model.transform)
    else:
        version = FIRST_VERSION
        scored_df = requests_df.withColumn("prediction", lit(None).cast("double"))
    return workspace.replace_table(
        "serving.published_model_forms",
        scored_df.select("request_id", lit(version).alias("version"), "prediction"),
    )


def _train_and_compare_candidates(training_run: TrainingRun) -> tuple[DataFrame, Row]:
    """Train both candidates in parallel and return their metrics and the deployment decision."""
    settings = training_run.settings
    tuning_metric = (
        "validate_rmse" if settings.metric in (MSE, RMSE, R2) else "validate_mae"
    )
    search_configs = [
        (
            COMBINED,
            TUNING_GRIDS[settings.nonlinear_part],
            settings.tuning_budget,
            tuning_metric,
        ),
        (AUTOMATIC, AUTOMATIC_SEARCH, settings.search_budget, "validate_rmse"),
    ]
    # Accessing `data` runs the shared upstream steps once, before the two threads need them.
    spark = training_run.data.births.sparkSession
    run_in_parallel(
        spark,
        lambda args: training_run.tune(*args),
        search_configs,
        len(search_configs),
    )
    metrics_df = training_run.evaluate()
    threshold = settings.thresholds.get(settings.metric)
    decision_df = decide_on_holdout(
        metrics_df, [], settings.metric, threshold, fallback=COMBINED
    )
    return metrics_df, decision_df.first()


def _build_leaderboard(
    training_run: TrainingRun, metrics_df: DataFrame, best_model: str
) -> DataFrame:
    candidates_df = create_local_df(
        metrics_df.sparkSession,
        [(name, *training_run.data.sizes.values()) for name in CANDIDATE_MODELS],
        "model string, train_rows bigint, validate_rows bigint, test_rows bigint",
    )
    pivoted_metrics_df = metrics_df.groupBy("model").agg(
        *(
            F.max(when(F.col(SPLIT) == split, F.col(metric))).alias(column)
            for column, (split, metric) in _REPORTED_METRICS.items()
        )
    )
    leaderboard_df = candidates_df.join(pivoted_metrics_df, "model", "left")
    return leaderboard_df.withColumn("selected", F.col("model") == best_model)
