"""Ready-to-run jobs over a folder of event tables.

Each job takes a SparkSession and the folder that holds `shop_events.parquet`
(and, where needed, `event_uploads.parquet` and `scenario_grid.parquet`) and
returns a DataFrame, using the default settings: at least 2 events per
visitor, CLV settings 100 / 120 / 20, an at-risk threshold of 0.7, the date
range 2022-06-01 to 2022-06-07, a 5,000-visitor sample with seed 42.

Within one SparkSession the fitted model is cached per input folder and
settings, so a series of reports over the same
log reads and aggregates it once. `build_scored_users` always rebuilds.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import config as C
from churnkit.operators import events as E
from churnkit.operators import activity as A
from churnkit.operators import offers as O
from churnkit.operators import reports as R
from churnkit.operators import scenarios as S
from churnkit.operators import visits as V
from churnkit.plans.checkpoints import run_id, store_root
from churnkit.plans.model import ChurnModel
from churnkit.plans import history as H
from churnkit.plans import learned as L
from churnkit.plans import store as ST
from churnkit.plans.store import store_scored_users
from churnkit.sources import events as SRC
from churnkit.sources import stored_uploads as OLD
from churnkit.sources import uploads as UP

START = dt.date(2022, 6, 1)
END = dt.date(2022, 6, 7)
SAMPLE_SIZE = 5000
SEED = 42
ACTION_SEGMENTS = (C.HIGH_RISK, C.MEDIUM_RISK)
WHAT_IF = C.Scenario(recency_reduction=50.0)

_lock = threading.Lock()
_models: dict[tuple, ChurnModel] = {}
_qualities: dict[tuple, SRC.TimestampQuality] = {}


def events_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/shop_events.parquet"


def uploads_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/event_uploads.parquet"


def grid_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/scenario_grid.parquet"


def _input_key(spark: SparkSession, path: str) -> tuple:
    """Changes when a file under `path` is added, removed or rewritten; only the file list is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(F.count("*"), F.sum("length"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return (id(spark), path, tuple(state))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with rows lacking a valid time dropped.

    The time-quality check (which rejects a log without any valid time) runs
    once per session and input file list.
    """
    path = events_path(data_dir)
    key = _input_key(spark, path)
    events = SRC.read_events_parquet(spark, path).select(*C.EVENT_COLUMNS)
    with _lock:
        known = _qualities.get(key)
    kept, quality = SRC.drop_invalid_timestamps(events, "drop", known)
    with _lock:
        _qualities[key] = quality
    return kept


def model(spark: SparkSession, data_dir: str, params: C.ModelParams = C.ModelParams(), refit: bool = False) -> ChurnModel:
    """The fitted model of a folder's event log, cached per session, input files and settings."""
    path = events_path(data_dir)
    key = _input_key(spark, path) + (params,)
    with _lock:
        if not refit and key in _models:
            return _models[key]
        same_log = None if refit else next((known for k, known in _models.items() if k[:-1] == key[:-1]), None)
    if same_log:  # fitted with other settings; its visitor rollup serves these, too
        fitted = ChurnModel.fit_materialized(same_log.rollup, params)
    else:
        fitted = ChurnModel.fit(valid_events(spark, data_dir), params)
    with _lock:
        for old in [k for k in _models if k[:2] == key[:2] and k[-1] == params]:  # of files that have changed since, or a refit
            _models.pop(old).rollup.unpersist()
        _models[key] = fitted
    return fitted


def clear_cache() -> None:
    """Forget every cached model and quality check and release its memory."""
    with _lock:
        for fitted in _models.values():
            fitted.rollup.unpersist()
        _models.clear()
        _qualities.clear()


# -- loading and event-level queries -----------------------------------------------------


def ingest_event_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(spark, data_dir)


def timestamp_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return SRC.timestamp_quality(SRC.read_events_parquet(spark, events_path(data_dir)))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.dataset_profile(valid_events(spark, data_dir))


def filter_min_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.filter_min_events(valid_events(spark, data_dir), 2)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.filter_date_range(valid_events(spark, data_dir), START, END)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.active_users(valid_events(spark, data_dir), START, END)


def event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.event_preview(valid_events(spark, data_dir), START, END, 10)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.sample_users(valid_events(spark, data_dir), SAMPLE_SIZE, SEED)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_activity(valid_events(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.event_type_counts(valid_events(spark, data_dir))


def event_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.event_value_counts(valid_events(spark, data_dir))


def daily_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_activity_stats(valid_events(spark, data_dir))


# -- model tables ----------------------------------------------------------------------


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).features()


def population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).population_quantiles()


def churn_raw_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).raw_scores()


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).scores()


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).scored().select("visitorid", "churn_probability", "risk_segment")


def churn_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).scored().select("visitorid", "churn_cause", "recommendation")


def build_scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the scored-visitor table from the raw log and store it; returns the stored table."""
    fitted = model(spark, data_dir, refit=True)
    return store_scored_users(fitted.scored(), f"{store_root(spark)}/tables/scored_users")


# -- reports ---------------------------------------------------------------------------


def churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.churn_overview(model(spark, data_dir).scores(), C.DEFAULT_THRESHOLD)


def at_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.at_risk_users(model(spark, data_dir).scored(), C.DEFAULT_THRESHOLD)


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transaction_stats(model(spark, data_dir).scored(), C.DEFAULT_THRESHOLD)


def churn_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.churn_histogram(model(spark, data_dir).scores(), 20)


def risk_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_segment_counts(model(spark, data_dir).scored())


def weekly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_churn_trend(valid_events(spark, data_dir), model(spark, data_dir).scores())


def attach_scores_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.attach_scores_to_events(valid_events(spark, data_dir), model(spark, data_dir).scores())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feature_correlations(model(spark, data_dir).scores())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feature_importance(R.feature_correlations(model(spark, data_dir).scores()))


def feature_distribution_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feature_distribution_by_segment(model(spark, data_dir).scored(), "recency")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feature_summary(model(spark, data_dir).scores())


def clv_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clv_risk_map(model(spark, data_dir).scored(), 20)


def rfm_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rfm_map(model(spark, data_dir).scored(), 20)


def segment_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_action_report(model(spark, data_dir).scored(), ACTION_SEGMENTS)


def segment_cause_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.segment_cause_matrix(model(spark, data_dir).scored(), C.DEFAULT_THRESHOLD)


def high_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = model(spark, data_dir)
    return R.high_value_at_risk(fitted.scores(), fitted.stats.p75_clv, C.DEFAULT_THRESHOLD, 10)


def recent_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_high_risk(model(spark, data_dir).scored(), C.DEFAULT_THRESHOLD, 100)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview_by_key(model(spark, data_dir).scores(), 10)


def sampled_churn_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures on a reproducible 5,000-visitor sample; reference time and cuts come from it."""
    sampled = E.sample_users(valid_events(spark, data_dir), SAMPLE_SIZE, SEED)
    return R.churn_overview(ChurnModel.fit(sampled).scores(), C.DEFAULT_THRESHOLD)


# -- scenarios -------------------------------------------------------------------------


def scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = model(spark, data_dir)
    return S.scenario_scores(fitted.features(), WHAT_IF, fitted.stats.max_frequency)


def _base_avg_clv(fitted: ChurnModel) -> float | None:
    return R.churn_overview(fitted.scores()).select("avg_clv").first()[0]


def scenario_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = model(spark, data_dir)
    scen = S.scenario_scores(fitted.features(), WHAT_IF, fitted.stats.max_frequency)
    return S.scenario_revenue_at_risk(scen, _base_avg_clv(fitted), C.DEFAULT_THRESHOLD)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = model(spark, data_dir)
    return S.threshold_sweep(S.scenario_scores(fitted.features(), WHAT_IF, fitted.stats.max_frequency))


def scenario_grid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = model(spark, data_dir)
    grid = spark.read.parquet(grid_path(data_dir))
    return S.scenario_grid_comparison(fitted.features(), grid, _base_avg_clv(fitted), fitted.stats.max_frequency)


def scenario_threshold_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = model(spark, data_dir)
    grid = spark.read.parquet(grid_path(data_dir))
    return S.scenario_threshold_surface(fitted.features(), grid, fitted.stats.max_frequency)


# -- exports ---------------------------------------------------------------------------


def _export_dir(spark: SparkSession) -> str:
    return f"{store_root(spark)}/exports/{run_id()}"


def export_high_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.export_high_risk_users(model(spark, data_dir).scored(), _export_dir(spark), C.DEFAULT_THRESHOLD)


def export_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.export_user_features(model(spark, data_dir).scored(), _export_dir(spark))


def export_segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.export_segment_users(model(spark, data_dir).scored(), _export_dir(spark), ACTION_SEGMENTS)


def export_segment_users_all_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action list of every scored visitor, as when no segment is chosen."""
    return ST.export_segment_users(model(spark, data_dir).scored(), _export_dir(spark))


# -- uploads ---------------------------------------------------------------------------


def _parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return UP.parse_uploads(spark.read.parquet(uploads_path(data_dir)))


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed_uploads(spark, data_dir)


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return UP.upload_validation_report(_parsed_uploads(spark, data_dir))


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{store_root(spark)}/uploads/{run_id()}"
    return UP.ingest_csv_uploads(_parsed_uploads(spark, data_dir), out)


def incremental_upload_append(spark: SparkSession, data_dir: str) -> DataFrame:
    store = UP.EventStore(spark, f"{store_root(spark)}/event_store/{run_id()}")
    store.ensure_base(valid_events(spark, data_dir))
    return store.append_uploads(_parsed_uploads(spark, data_dir)).store


def score_uploaded_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded event files to scored visitors in one run; visitor keys are text, so numbers, UUIDs and names all do."""
    parsed = UP.parse_uploads(spark.read.parquet(uploads_path(data_dir)), text_visitors=True)
    rows = UP.accept_uploads(parsed).rows
    # An empty key is no visitor; its rows still count for the latest time of the log.
    return ChurnModel.fit(rows.withColumn("visitorid", F.nullif("visitorid", F.lit("")))).scored()


def migrate_stored_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Take the Parquet files that an older application stored over into a new event store."""
    store = UP.EventStore(spark, f"{store_root(spark)}/event_store/{run_id()}")
    store.ensure_base(OLD.read_stored_uploads(spark, folder))
    return store.read()


# -- how customers develop -----------------------------------------------------------------


def risk_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.risk_segment_migration(valid_events(spark, data_dir))


def churn_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.churn_score_backtest(valid_events(spark, data_dir))


def cart_recovery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.cart_recovery_list(valid_events(spark, data_dir), model(spark, data_dir).scores())


def newly_at_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who became at risk once the uploads were appended to the event log."""
    log_with_uploads = incremental_upload_append(spark, data_dir)
    return H.newly_at_risk_users(model(spark, data_dir).scores(), ChurnModel.fit(log_with_uploads).scored())


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visitor_sessions(valid_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.cohort_retention(valid_events(spark, data_dir))


def reengagement_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.reengagement_offers(valid_events(spark, data_dir), model(spark, data_dir).scored())


def learned_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's learned chance of being lost; the model for current visitors is stored beside the tables."""
    return L.learn_churn(valid_events(spark, data_dir), f"{store_root(spark)}/models/churn/{run_id()}").scores


# -- approximate variants for very large logs -------------------------------------------
# Those on scored visitors use a model whose cut points, but for the p99 caps, come from sketches.

APPROXIMATE = C.ModelParams(approximate_quantiles=True)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.active_users(valid_events(spark, data_dir), START, END, approximate=True)


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.dataset_profile(valid_events(spark, data_dir), approximate=True)


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = model(spark, data_dir, APPROXIMATE)
    return fitted.population_quantiles(fitted.approximate_quantiles())


def approx_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir, APPROXIMATE).scored().select("visitorid", "churn_probability", "risk_segment")


def approx_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feature_summary(model(spark, data_dir, APPROXIMATE).scores(), approximate=True)


def approx_weekly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact figures: visitors are counted once a week anyway, so an estimate would save nothing."""
    return R.weekly_churn_trend(valid_events(spark, data_dir), model(spark, data_dir, APPROXIMATE).scores())


# -- stored report requests --------------------------------------------------------------


def report_request_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored report request answered at its own settings."""
    from churnkit.plans.requests import report_request_overview as run

    requests = spark.read.parquet(f"{data_dir.rstrip('/')}/report_requests.parquet")
    return run(valid_events(spark, data_dir), requests)


def profile_feature_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the feature that each stored report request names, per risk segment."""
    from churnkit.plans.requests import profile_feature_by_segment as run

    return run(valid_events(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/report_requests.parquet"))
