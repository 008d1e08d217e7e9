"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

import pytest

from datadir import data_root
from oracle import diff, duckdb_rows, spark_rows

from listenlake import jobs
from listenlake.operators import (artists, asof, charts, dimensions, facts, overlaps, plays, quality, recommendations, reports,
                                  responses, sessions)
from listenlake.plans import daily, event_facts, initial, refresh
from listenlake.sources import lake, warehouse
from listenlake.streaming import jobs as stream_jobs

CASES = {
    "track_dimension": (jobs.track_dimension, dimensions.TRACK_DIMENSION_SQL),
    "track_dimension_dedup": (jobs.track_dimension_dedup, dimensions.TRACK_DIMENSION_DEDUP_SQL),
    "date_dimension": (jobs.date_dimension, dimensions.DATE_DIMENSION_SQL),
    "surrogate_keys": (jobs.surrogate_keys, dimensions.SURROGATE_KEYS_SQL),
    "catalogue_duplicates": (jobs.catalogue_duplicates, dimensions.CATALOGUE_DUPLICATES_SQL),
    "catalogue_anomalies": (jobs.catalogue_anomalies, quality.CATALOGUE_ANOMALIES_SQL),
    "warehouse_create": (jobs.warehouse_create, warehouse.WAREHOUSE_COLUMNS_SQL),
    "initial_load": (jobs.initial_load, initial.INITIAL_LOAD_SQL),
    "daily_backfill": (jobs.daily_backfill, daily.DAILY_BACKFILL_SQL),
    "fact_full_rebuild": (jobs.fact_full_rebuild, daily.FACT_FULL_REBUILD_SQL),
    "validated_lake_load": (jobs.validated_lake_load, lake.VALIDATED_LAKE_LOAD_SQL),
    "lake_append": (jobs.lake_append, lake.LAKE_APPEND_SQL),
    "play_durations": (jobs.play_durations, plays.PLAY_DURATIONS_SQL),
    "play_marks": (jobs.play_marks, plays.PLAY_MARKS_SQL),
    "orphan_stops": (jobs.orphan_stops, plays.ORPHAN_STOPS_SQL),
    "date_key": (jobs.date_key, facts.DATE_KEY_SQL),
    "user_key_lookup": (jobs.user_key_lookup, facts.USER_KEY_LOOKUP_SQL),
    "track_key_lookup": (jobs.track_key_lookup, facts.TRACK_KEY_LOOKUP_SQL),
    "fact_trackplays": (jobs.fact_trackplays, facts.FACT_TRACKPLAYS_SQL),
    "fact_trackplays_unique_tracks": (jobs.fact_trackplays_unique_tracks,
                                      facts.FACT_TRACKPLAYS_UNIQUE_TRACKS_SQL),
    "event_validation": (jobs.event_validation, quality.EVENT_VALIDATION_SQL),
    "lake_duplicate_events": (jobs.lake_duplicate_events, quality.LAKE_DUPLICATE_EVENTS_SQL),
    "partition_date_mismatch": (jobs.partition_date_mismatch, quality.PARTITION_DATE_MISMATCH_SQL),
    "fact_quality_summary": (jobs.fact_quality_summary, quality.FACT_QUALITY_SUMMARY_SQL),
    "midnight_split_plays": (jobs.midnight_split_plays, quality.MIDNIGHT_SPLIT_PLAYS_SQL),
    "unknown_users": (jobs.unknown_users, quality.UNKNOWN_USERS_SQL),
    "unknown_tracks": (jobs.unknown_tracks, quality.UNKNOWN_TRACKS_SQL),
    "date_key_coverage": (jobs.date_key_coverage, quality.DATE_KEY_COVERAGE_SQL),
    "lake_fact_reconcile": (jobs.lake_fact_reconcile, daily.LAKE_FACT_RECONCILE_SQL),
    "lake_day_inventory": (jobs.lake_day_inventory, quality.LAKE_DAY_INVENTORY_SQL),
    "profile_duplicates": (jobs.profile_duplicates, quality.PROFILE_DUPLICATES_SQL),
    "run_request_check": (jobs.run_request_check, quality.RUN_REQUEST_CHECK_SQL),
    "user_listening_totals": (jobs.user_listening_totals, reports.USER_LISTENING_TOTALS_SQL),
    "top_tracks_per_user": (jobs.top_tracks_per_user, reports.TOP_TRACKS_PER_USER_SQL),
    "top_artists_per_user": (jobs.top_artists_per_user, reports.TOP_ARTISTS_PER_USER_SQL),
    "top_genres_per_user": (jobs.top_genres_per_user, reports.TOP_GENRES_PER_USER_SQL),
    "listening_by_weekday": (jobs.listening_by_weekday, reports.LISTENING_BY_WEEKDAY_SQL),
    "track_daily_listeners": (jobs.track_daily_listeners, reports.TRACK_DAILY_LISTENERS_SQL),
    "listening_sessions": (jobs.listening_sessions, sessions.LISTENING_SESSIONS_SQL),
    "stream_lake_ingest": (stream_jobs.stream_lake_ingest, lake.LAKE_APPEND_SQL),
    "stream_event_validation": (stream_jobs.stream_event_validation, quality.EVENT_VALIDATION_SQL),
    "stream_play_durations": (stream_jobs.stream_play_durations, plays.PLAY_DURATIONS_SQL),
    "stream_fact_load": (stream_jobs.stream_fact_load, daily.FACT_FULL_REBUILD_SQL),
    "track_recommendations": (jobs.track_recommendations, recommendations.TRACK_RECOMMENDATIONS_SQL),
    "user_dimension_refresh": (jobs.user_dimension_refresh, refresh.USER_DIMENSION_REFRESH_SQL),
    "catalogue_refresh": (jobs.catalogue_refresh, refresh.CATALOGUE_REFRESH_SQL),
    "artist_fan_rank": (jobs.artist_fan_rank, artists.ARTIST_FAN_RANK_SQL),
    "artist_year_in_review": (jobs.artist_year_in_review, artists.ARTIST_YEAR_IN_REVIEW_SQL),
    "fact_user_events": (jobs.fact_user_events, event_facts.FACT_USER_EVENTS_SQL),
    "landed_file_builds": (jobs.landed_file_builds, asof.LANDED_FILE_BUILDS_SQL),
    "weekly_chart": (jobs.weekly_chart, charts.WEEKLY_CHART_SQL),
    "shared_accounts": (jobs.shared_accounts, overlaps.SHARED_ACCOUNTS_SQL),
    "response_screening": (jobs.response_screening, responses.RESPONSE_SCREENING_SQL),
    "search_items_first_page": (jobs.search_items_first_page, responses.SEARCH_ITEMS_FIRST_PAGE_SQL),
    "search_items_flatten": (jobs.search_items_flatten, responses.SEARCH_ITEMS_FLATTEN_SQL),
    "genre_seeds_extract": (jobs.genre_seeds_extract, responses.GENRE_SEEDS_SQL),
    "track_details_extract": (jobs.track_details_extract, responses.TRACK_DETAILS_SQL),
}

DAY_CASES = {
    "daily_transform": (jobs.daily_transform, daily.DAILY_TRANSFORM_SQL),
    "lake_day_scan": (jobs.lake_day_scan, lake.LAKE_DAY_SCAN_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, tables):
    job, sql = CASES[name]
    folder = f"{data_root()}/{tables}"
    assert diff(spark_rows(job(spark, folder)), duckdb_rows(folder, sql)) == ""


@pytest.mark.parametrize("name", sorted(DAY_CASES))
def test_day_job_matches_sql(spark, name):
    job, sql = DAY_CASES[name]
    folder = f"{data_root()}/sf0.01"
    assert diff(spark_rows(job(spark, folder)), duckdb_rows(folder, sql)) == ""
