"""Registry of jobs by topic and name.

A job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also take an `output_dir`, which defaults to the session's scratch space.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from haulsight.analytics import (
    conditions,
    costs,
    dashboard,
    drivers,
    extracts,
    groups,
    patterns,
    ranking,
    score_quality,
    trends,
    uncertainty,
    vehicles,
)
from haulsight.maintenance import (
    compaction,
    history,
    merges,
    refresh,
    releases,
    weather_totals,
)
from haulsight.models import (
    durations,
    effects,
    explain,
    predictors,
    rates,
    rule_tree,
    score_models,
    segments,
)
from haulsight.plans import (
    analyse,
    export,
    extra_columns,
    ingest,
    run,
    spreadsheets,
    transform,
    trip_level,
    validate,
)
from haulsight.quality import (
    cleaning,
    deliveries,
    lateness,
    profile,
    reconciliation,
    repair,
    violations,
)
from haulsight.streaming import duty, files, incidents, register, speeding, trips

Job = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Job, ...]] = {
    "From CSV files to exports": (
        run.full_run,
        run.resume_stopped_run,
        ingest.ingest_sources,
        ingest.stage_trips_csv,
        ingest.replace_staged_tables,
        spreadsheets.ingest_spreadsheet_exports,
        spreadsheets.infer_trip_dates,
        extra_columns.carry_extra_columns,
        validate.validate_sources,
        validate.validation_gate,
        transform.build_analytical_table,
        transform.risk_factor_summary,
        transform.partition_counts,
        trip_level.trip_level_table,
        analyse.risk_analysis_report,
        export.dashboard_export,
        export.export_analytical_csv,
        export.export_any_query,
    ),
    "Data quality": (
        deliveries.csv_rejects,
        deliveries.schema_drift,
        deliveries.csv_column_types,
        deliveries.load_health_history,
        lateness.feed_lateness,
        profile.column_profile,
        profile.null_spot_check,
        profile.approx_measure_quantiles,
        profile.unscored_categories,
        violations.duplicate_keys,
        violations.range_violations,
        violations.orphan_keys,
        violations.custom_rule_checks,
        violations.join_fanout_audit,
        cleaning.quarantine_trips,
        repair.repair_sources,
        reconciliation.damage_cost_reconciliation,
    ),
    "Keeping tables current": (
        merges.upsert_trips,
        merges.merge_incident_changes,
        refresh.refresh_changed_months,
        weather_totals.maintain_weather_summary,
        history.driver_history,
        history.fatigue_at_trip_start,
        releases.publish_warehouse_version,
        compaction.compact_landed_trips,
    ),
    "Dashboard": (
        dashboard.kpi_summary,
        dashboard.summary_stats,
        dashboard.weather_incident_rate,
        dashboard.weather_summary,
        dashboard.time_road_summary,
        dashboard.incident_heatmap,
        dashboard.severity_distribution,
        dashboard.incident_type_frequency,
        dashboard.incident_detail,
        conditions.incident_rate_cube,
        trends.monthly_kpi_trend,
        trends.rate_change_breakdown,
        trends.incident_rate_spikes,
        extracts.approx_active_fleet,
        extracts.dashboard_sample,
    ),
    "Risk factors": (
        ranking.ranked_risk_factors,
        ranking.top_incident_drivers,
        ranking.ranking_after_cleaning,
        ranking.top_factors_by_segment,
        uncertainty.factor_confidence_intervals,
        score_quality.risk_correlation_matrix,
        score_quality.factor_lift_by_score,
        score_quality.factor_auc,
        score_quality.factor_pair_interactions,
        score_quality.composite_risk_deciles,
        score_quality.score_drift,
        conditions.category_association,
        conditions.adjusted_speeding_effect,
        patterns.frequent_incident_conditions,
    ),
    "Drivers, vehicles and costs": (
        drivers.driver_scorecard,
        drivers.driver_observed_vs_expected,
        drivers.driver_rolling_exposure,
        drivers.rate_by_consecutive_days,
        drivers.driving_time_breaches,
        vehicles.vehicle_watchlist,
        vehicles.vehicle_incident_survival,
        groups.driver_vehicle_groups,
        costs.damage_cost_distribution,
        costs.costliest_incidents,
        costs.driver_cost_concentration,
    ),
    "Models": (
        score_models.incident_model_odds,
        score_models.incident_model_backtest,
        score_models.preventable_incidents,
        score_models.stepwise_factor_selection,
        rule_tree.risk_rule_tree,
        predictors.incident_probability,
        predictors.damage_cost_model,
        predictors.severity_classifier,
        explain.explain_incident_model,
        effects.driver_vehicle_effects,
        rates.condition_relativities,
        rates.incident_forecast,
        segments.driver_segments,
        durations.unusual_trip_durations,
    ),
    "Streams, replayed from recorded feeds": (
        files.stream_ingest_files,
        trips.stream_land_trips,
        trips.stream_quality_monitor,
        trips.stream_score_trips,
        trips.stream_factor_ranking,
        speeding.stream_speeding_windows,
        speeding.stream_speeding_alerts,
        incidents.stream_match_incidents,
        incidents.stream_incident_totals,
        duty.stream_driver_sessions,
        register.stream_current_drivers,
    ),
}
JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def writes_tables(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters
