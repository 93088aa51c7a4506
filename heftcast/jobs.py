"""Job registry, grouped by model lifecycle stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from heftcast.plans import (
    evaluation,
    explanation,
    monitoring,
    preparation,
    profiling,
    publishing,
    release,
    requests,
    scoring,
    training,
)
from heftcast.streaming import latency, notifications
from heftcast.streaming import monitoring as live_monitoring
from heftcast.streaming import scoring as live_scoring

Job = Callable[..., DataFrame]

STAGES: dict[str, tuple[Job, ...]] = {
    "Prepare": (
        preparation.extract_births,
        preparation.prepare_births,
        preparation.prepare_births_legacy,
        preparation.audit_staging_tables,
        preparation.cap_births,
        preparation.split_births_fingerprint,
        preparation.training_view,
        live_scoring.stream_prepare_births,
    ),
    "Profile": (
        profiling.split_plurality_summary,
        profiling.extract_rejection_report,
        profiling.split_key_audit,
        profiling.feature_distribution_by_split,
        profiling.risk_band_summary,
        profiling.request_feature_drift,
    ),
    "Train": (
        publishing.train_select_publish,
        publishing.train_select_deploy_legacy,
        publishing.train_chosen_label,
        publishing.serve_trained_model,
        publishing.resume_training_run,
        publishing.publish_and_score,
        training.encode_features,
        training.fit_linear_baseline,
        training.train_combined_model,
        training.tune_combined_model,
        training.train_wide_deep_network,
        training.tune_wide_deep_network,
        training.search_automatic_model,
    ),
    "Evaluate": (
        evaluation.regression_metrics,
        evaluation.relative_metrics,
        evaluation.approx_median_error,
        evaluation.segment_metrics,
        evaluation.band_confusion,
        evaluation.collect_eval_metrics,
        evaluation.evaluate_and_gate,
        evaluation.select_best_models,
        evaluation.select_best_models_legacy,
        evaluation.best_model_per_state,
        evaluation.evaluate_registered_models,
    ),
    "Release": (
        release.release_selected_models,
        release.register_model_versions,
        release.get_or_create_endpoints,
        release.update_traffic_splits,
        release.shift_traffic,
        release.roll_back_traffic,
        release.traffic_split_audit,
        release.model_version_usage,
        release.list_serving_endpoints,
        scoring.compare_rollout_models,
        scoring.validate_serving,
    ),
    "Read requests": (
        requests.validate_form_requests,
        requests.encode_form_requests,
        requests.display_labels,
        requests.risk_factors,
        requests.encode_instances,
        requests.instance_vocabulary_audit,
        requests.decode_responses,
    ),
    "Serve": (
        scoring.score_form_requests,
        scoring.predict_births,
        scoring.score_holdout_batch,
        scoring.attach_deployments,
        scoring.route_requests,
        scoring.score_routed_requests,
        evaluation.band_predictions,
        live_scoring.stream_score_requests,
        live_scoring.stream_score_across_releases,
        live_scoring.stream_score_live_rollout,
    ),
    "Explain": (
        explanation.explain_form_requests,
        explanation.explain_call_instances,
        explanation.explain_births,
        explanation.sampled_shapley,
        training.explain_trained_model,
        explanation.attribution_report,
        explanation.rank_attributions,
        explanation.attribution_waterfall,
        explanation.attribution_additivity_check,
        explanation.feature_importance,
        explanation.attribution_by_value,
        live_scoring.stream_attribution_values,
    ),
    "Monitor": (
        monitoring.monitoring_dashboard,
        monitoring.error_alerts,
        monitoring.latency_alerts,
        monitoring.alert_incidents,
        monitoring.revision_health,
        monitoring.approx_latency_p99,
        live_monitoring.stream_monitoring_dashboard,
        live_monitoring.stream_error_alerts,
        live_monitoring.stream_late_requests,
        live_monitoring.stream_response_bands,
        latency.stream_latency_alerts,
        notifications.stream_alert_notifications,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in STAGES.values() for job in jobs}
