"""Named queries over a folder of source tables.

Each function takes a session and the folder holding the tables
(``competitions``, ``standings_payloads``, ``raw_standings``,
``snapshot_manifest``, ``validation_log``, ``standings_fact``, ``team_codes``,
``logo_assets``) and returns a DataFrame.  Jobs that write tables write them
below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.operators import audit, catalog, dimension, history, quality, report, verdicts
from snapdeck.plans import dimension as dimension_job
from snapdeck.plans import ingest as ingest_job
from snapdeck.plans import replay, serving
from snapdeck.plans import versions as versions_job
from snapdeck.session import work_folder
from snapdeck.sources.tables import read_table, table_path
from snapdeck.streaming import freshness as freshness_stream
from snapdeck.streaming import ingest as ingest_stream


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def default_load_time(manifest: DataFrame) -> Column:
    """The next daily run after the latest landing: the following day at 06:00."""
    day = manifest.select(F.max(F.to_date("landed_at"))).scalar()
    return (F.date_add(day, 1).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(6), F.lit(0), F.lit(0)))


# Catalog -------------------------------------------------------------------

def snapshot_catalog(spark, root):
    return catalog.snapshot_catalog(_t(spark, root, "snapshot_manifest"),
                                    _t(spark, root, "competitions"))


def invalid_snapshot_names(spark, root):
    return catalog.invalid_snapshot_names(_t(spark, root, "snapshot_manifest"),
                                          _t(spark, root, "competitions"))


def late_snapshot_landings(spark, root, max_delay_days: int = 1):
    return catalog.late_snapshot_landings(_t(spark, root, "snapshot_manifest"),
                                          _t(spark, root, "competitions"), max_delay_days)


def missing_snapshot_dates(spark, root, as_of=None):
    return catalog.missing_snapshot_dates(_t(spark, root, "snapshot_manifest"),
                                          _t(spark, root, "competitions"), as_of)


def competition_freshness(spark, root):
    return catalog.competition_freshness(_t(spark, root, "standings_fact"),
                                         _t(spark, root, "snapshot_manifest"))


def pending_snapshots(spark, root):
    return catalog.pending_snapshots(_t(spark, root, "snapshot_manifest"),
                                     _t(spark, root, "validation_log"))


# Quality -------------------------------------------------------------------

def _mrc(spark, root):
    return (_t(spark, root, "snapshot_manifest"), _t(spark, root, "raw_standings"),
            _t(spark, root, "competitions"))


def snapshot_profiles(spark, root):
    return quality.snapshot_profiles(*_mrc(spark, root))


def batch_gate(spark, root):
    return quality.batch_gate(quality.snapshot_profiles(*_mrc(spark, root)))


def raw_ingest_violations(spark, root):
    return quality.raw_ingest_violations(*_mrc(spark, root))


def ingest_failure_messages(spark, root):
    return quality.ingest_failure_messages(*_mrc(spark, root))


def entity_count_violations(spark, root):
    return quality.entity_count_violations(*_mrc(spark, root))


def null_stat_violations(spark, root):
    return quality.null_stat_violations(_t(spark, root, "raw_standings"))


def minimum_violations(spark, root, lo: float = 1.0):
    return quality.minimum_violations(_t(spark, root, "raw_standings"), lo)


def duplicate_team_violations(spark, root):
    return quality.duplicate_team_violations(_t(spark, root, "raw_standings"))


def winpct_range_violations(spark, root):
    return quality.winpct_range_violations(_t(spark, root, "raw_standings"))


def missing_season_snapshots(spark, root):
    return quality.missing_season_snapshots(_t(spark, root, "raw_standings"))


def snapshot_date_mismatches(spark, root):
    return quality.snapshot_date_mismatches(_t(spark, root, "raw_standings"))


def approx_team_count(spark, root):
    return quality.approx_team_count(_t(spark, root, "raw_standings"))


def failed_snapshot_rows(spark, root):
    return quality.failed_snapshot_rows(*_mrc(spark, root))


def stage_passed_snapshots(spark, root, loaded_at=None):
    manifest, raw, comps = _mrc(spark, root)
    stamp = default_load_time(manifest) if loaded_at is None else loaded_at
    return quality.stage_passed_snapshots(manifest, raw, comps, stamp)


def unloaded_snapshot_rows(spark, root, loaded_at=None):
    manifest, raw, comps = _mrc(spark, root)
    stamp = default_load_time(manifest) if loaded_at is None else loaded_at
    return quality.unloaded_snapshot_rows(manifest, raw, comps,
                                          _t(spark, root, "standings_fact"), stamp)


# Validation log -------------------------------------------------------------

def current_verdicts(spark, root):
    return verdicts.current_verdicts(_t(spark, root, "validation_log"))


def failed_snapshots(spark, root):
    return verdicts.failed_snapshots(_t(spark, root, "validation_log"))


def stale_verdicts(spark, root):
    return verdicts.stale_verdicts(_t(spark, root, "validation_log"), *_mrc(spark, root))


# Fact audits ----------------------------------------------------------------

def torn_fact_dates(spark, root):
    return history.torn_fact_dates(_t(spark, root, "standings_fact"),
                                   _t(spark, root, "competitions"))


def fact_duplicate_keys(spark, root):
    return history.fact_duplicate_keys(_t(spark, root, "standings_fact"))


def load_batches(spark, root):
    return history.load_batches(_t(spark, root, "standings_fact"))


def fact_vs_raw_differences(spark, root):
    return history.fact_vs_raw_differences(_t(spark, root, "standings_fact"),
                                           _t(spark, root, "raw_standings"))


def loads_per_snapshot(spark, root):
    return audit.loads_per_snapshot(_t(spark, root, "standings_fact"))


def team_name_variants(spark, root):
    return audit.team_name_variants(_t(spark, root, "raw_standings"), _t(spark, root, "standings_fact"),
                                    _t(spark, root, "team_codes"))


def snapshot_lifecycle(spark, root):
    return audit.snapshot_lifecycle(*[_t(spark, root, name) for name in (
        "standings_payloads", "competitions", "snapshot_manifest", "validation_log", "standings_fact")])


def implausible_standings(spark, root):
    return audit.implausible_standings(*_mrc(spark, root))


def standings_versions(spark, root):
    """Write the history of all standings into a fresh table and return it."""
    return versions_job.record_versions(
        spark, _t(spark, root, "standings_fact"), _t(spark, root, "raw_standings"),
        _t(spark, root, "snapshot_manifest"), _t(spark, root, "competitions"), work_folder(spark, "standings-versions"))


# Standings over time ----------------------------------------------------------


# Report ---------------------------------------------------------------------

def _fact(spark, root):
    return _t(spark, root, "standings_fact")


def filtered_standings(spark, root, slicers=report.NO_SLICERS):
    return report.filtered_standings(_fact(spark, root), slicers)


def team_count(spark, root):
    return report.team_count(_fact(spark, root))


def team_count_latest(spark, root):
    return report.team_count_latest(_fact(spark, root))


def most_wins(spark, root):
    return report.most_wins(_fact(spark, root))


def most_losses(spark, root):
    return report.most_losses(_fact(spark, root))


def most_wins_record(spark, root):
    return report.most_wins_record(_fact(spark, root))


def most_losses_record(spark, root):
    return report.most_losses_record(_fact(spark, root))


def freshness(spark, root):
    return report.freshness(_fact(spark, root))


def standings_scatter_latest_load(spark, root):
    return report.standings_scatter_latest_load(_fact(spark, root))


def standings_scatter_latest_date(spark, root):
    return report.standings_scatter_latest_date(_fact(spark, root))


def latest_standings(spark, root):
    return report.latest_standings(_fact(spark, root))


def latest_loaded_standings(spark, root):
    return report.latest_loaded_standings(_fact(spark, root))


def winpct_diverging_scores(spark, root):
    return report.winpct_diverging_scores(_fact(spark, root))


def slicer_bounds(spark, root):
    return report.slicer_bounds(_fact(spark, root))


def slicer_team_choices(spark, root):
    return report.slicer_team_choices(_fact(spark, root))


def team_trend(spark, root):
    return report.team_trend(_fact(spark, root))


def team_totals(spark, root):
    return report.team_totals(_fact(spark, root))


def team_extremes(spark, root):
    return report.team_extremes(_fact(spark, root))


def teams_having_avg_winpct(spark, root, threshold: float = 0.5):
    return report.teams_having_avg_winpct(_fact(spark, root), threshold)


def top_teams_by_max_wins(spark, root, k: int = 3):
    return report.top_teams_by_max_wins(_fact(spark, root), k)


def team_daily_changes(spark, root):
    return report.team_daily_changes(_fact(spark, root))


def games_behind(spark, root):
    return report.games_behind(_fact(spark, root))


def standings_positions(spark, root):
    return report.standings_positions(_fact(spark, root))


# Payloads -------------------------------------------------------------------

def _payloads(spark, root):
    return _t(spark, root, "standings_payloads")


def ingest_payloads(spark, root):
    """Run the ingest job into fresh tables below the checkpoint folder; return the rows written."""
    work = work_folder(spark, "ingest-payloads")
    result = ingest_job.ingest_payloads(
        spark, _payloads(spark, root), _t(spark, root, "competitions"),
        os.path.join(work, "raw"), os.path.join(work, "quarantine"),
        os.path.join(work, "violations"))
    return result.rows


# Dimension ------------------------------------------------------------------

def logo_asset_index(spark, root):
    return dimension.logo_asset_index(_t(spark, root, "logo_assets"))


def logo_data_uris(spark, root):
    return dimension.logo_data_uris(_t(spark, root, "logo_assets"))


def oversized_logo_uris(spark, root):
    return dimension.oversized_logo_uris(_t(spark, root, "logo_assets"))


def team_code_violations(spark, root):
    return dimension.team_code_violations(_t(spark, root, "team_codes"),
                                          _t(spark, root, "competitions"))


def missing_logo_variants(spark, root):
    return dimension.missing_logo_variants(_t(spark, root, "team_codes"),
                                           _t(spark, root, "logo_assets"))


def standings_with_team_logos(spark, root):
    return dimension.standings_with_team_logos(_fact(spark, root), _t(spark, root, "team_codes"))


def unmatched_fact_teams(spark, root):
    return dimension.unmatched_fact_teams(_fact(spark, root), _t(spark, root, "team_codes"))


def refresh_team_dimension(spark, root):
    """Run the dimension refresh into a fresh table; return the rows written."""
    work = work_folder(spark, "dimension")
    result = dimension_job.refresh_team_dimension(
        spark, _t(spark, root, "team_codes"), _t(spark, root, "logo_assets"),
        _t(spark, root, "competitions"), os.path.join(work, "dim_team"))
    return result.rows


# Jobs over the whole history --------------------------------------------------

def replay_daily_loads(spark, root):
    return replay.replay_daily_loads(*_mrc(spark, root))


def publish_serving_views(spark, root):
    fact_view, _ = serving.publish_serving_views(
        spark, table_path(spark, root, "standings_fact"), table_path(spark, root, "validation_log"))
    return fact_view


# Streams --------------------------------------------------------------------

def stream_competition_freshness(spark, root):
    """Run the freshness stream until it has read every landing; return its result table."""
    work = work_folder(spark, "stream-freshness")
    out = os.path.join(work, "result")
    q = freshness_stream.run_competition_freshness(spark, root, out, os.path.join(work, "ckpt"))
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_ingest_payloads(spark, root):
    """Run the ingest stream until it has read every response; return the raw table it kept."""
    from snapdeck.sources.tables import read_raw

    work = work_folder(spark, "stream-ingest")
    raw_path = os.path.join(work, "raw")
    q = ingest_stream.run_stream_ingest(
        spark, root, _t(spark, root, "competitions"), raw_path, os.path.join(work, "kept"),
        os.path.join(work, "quarantine"), os.path.join(work, "ckpt"))
    q.awaitTermination()
    return read_raw(spark, raw_path).drop(spec.RAW_PARTITION)
