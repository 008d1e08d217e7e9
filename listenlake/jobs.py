"""Named jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw parquet tables
(``user_events``, ``raw_tracks``, ``user_profiles``, ``api_responses``,
``run_dates``) and returns the job's result as a DataFrame. They are the entry
points a scheduler or a notebook calls; the operators they compose live in
``listenlake.operators`` and the multi-step loads in ``listenlake.plans``.

Jobs that write (lakes, warehouse tables) do so in a fresh folder under the
session's warehouse directory and a fresh database, and return what they wrote
read back, so runs never interfere with each other.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators import (artists, asof, charts, dimensions, facts, overlaps, plays, quality, recommendations, reports,
                                  responses, sessions, synthetic)
from listenlake.plans import daily, event_facts, initial, refresh, repair
from listenlake.schemas import FACT_COLUMNS, LAKE_COLUMNS
from listenlake.session import work_root
from listenlake.sources import lake as lake_io
from listenlake.sources import warehouse
from listenlake.sources.tables import read_table

DEFAULT_DAY = dt.date(2024, 3, 15)
DEFAULT_SEED = 0


# ---------------------------------------------------------------- inputs

def events_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "user_events")


def track_dim(spark: SparkSession, tables: str) -> DataFrame:
    return dimensions.track_dimension(read_table(spark, tables, "raw_tracks"))


def user_dim(spark: SparkSession, tables: str) -> DataFrame:
    track_pool = dimensions.track_pool(track_dim(spark, tables), seed=DEFAULT_SEED)
    return dimensions.user_dimension(read_table(spark, tables, "user_profiles"), track_pool)


def user_keys(spark: SparkSession, tables: str) -> DataFrame:
    return dimensions.user_keys(read_table(spark, tables, "user_profiles"))


def whole_lake_plays(spark: SparkSession, tables: str) -> DataFrame:
    return plays.play_durations(events_table(spark, tables))


def whole_lake_facts(spark: SparkSession, tables: str) -> DataFrame:
    return facts.fact_rows_from_plays(whole_lake_plays(spark, tables), user_keys(spark, tables),
                                      track_dim(spark, tables))


def calendar(spark: SparkSession) -> DataFrame:
    return dimensions.date_dimension(spark)


def scratch_folder(spark: SparkSession, tag: str) -> str:
    """A new, empty folder for one job run under the session's warehouse directory."""
    return f"{work_root(spark)}/{tag}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, tag: str) -> tuple[str, str]:
    """A new database name and its folder."""
    name = f"ll_{tag}_{uuid.uuid4().hex[:8]}"
    return name, scratch_folder(spark, name)


def loaded_warehouse(spark: SparkSession, tables: str, tag: str) -> str:
    """A fresh database holding the dimensions of an initial load; returns its name."""
    db, location = fresh_database(spark, tag)
    initial.initial_load(spark, read_table(spark, tables, "raw_tracks"),
                         read_table(spark, tables, "user_profiles"), db, location,
                         seed=DEFAULT_SEED)
    return db


# ---------------------------------------------------------------- dimensions

def track_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Track dimension: key from the row id, artists split on ';'."""
    return track_dim(spark, tables)


def track_dimension_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Track dimension keeping the lowest-key row per track id."""
    return dimensions.track_dimension_dedup(track_dim(spark, tables))


def user_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """User dimension with gap-free keys by name and the shared track pool."""
    return user_dim(spark, tables)


def date_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Calendar 2018-01-01..2028-01-01, widened to every event date."""
    return dimensions.date_dimension(spark, events=events_table(spark, tables))


def surrogate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Gap-free keys 1..N over profiles in name order."""
    return user_keys(spark, tables).select("user_dim_id", "user_id", "name")


def track_pool(spark: SparkSession, tables: str) -> DataFrame:
    """The repeatable random share of catalogue rows as one sorted id list."""
    return dimensions.track_pool(track_dim(spark, tables), seed=DEFAULT_SEED)


def active_users(spark: SparkSession, tables: str) -> DataFrame:
    """A repeatable random tenth of the user dimension for one day."""
    return dimensions.active_users(user_dim(spark, tables), DEFAULT_DAY, seed=DEFAULT_SEED)


def catalogue_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Track ids listed in several catalogue rows."""
    return dimensions.catalogue_duplicates(read_table(spark, tables, "raw_tracks"))


def user_tracklists(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's working list of 5..30 tracks from the pool (or invented)."""
    return synthetic.user_tracklists(user_dim(spark, tables), 5, 30, seed=DEFAULT_SEED)


# ---------------------------------------------------------------- warehouse and daily loads

def warehouse_create(spark: SparkSession, tables: str) -> DataFrame:
    """Create a warehouse that already holds dimensions and facts once more, and describe its columns.

    Creating must not touch stored rows, so the job fails if any table lost some.
    """
    db = loaded_warehouse(spark, tables, "create")
    daily.full_rebuild(spark, db, events_table(spark, tables))
    before = warehouse.table_sizes(spark, db)
    warehouse.create_warehouse(spark, db)
    if warehouse.table_sizes(spark, db) != before:
        raise RuntimeError(f"creating {db} again changed its rows")
    return warehouse.describe_warehouse(spark, db)


def initial_load(spark: SparkSession, tables: str) -> DataFrame:
    """Create the warehouse and load the three dimensions; their row counts."""
    db = loaded_warehouse(spark, tables, "initial")
    return initial.dimension_counts(spark, db)


def daily_generate(spark: SparkSession, tables: str) -> DataFrame:
    """Synthetic events of the default day appended to a fresh lake, read back."""
    db = loaded_warehouse(spark, tables, "generate")
    lake_path = scratch_folder(spark, "lake")
    daily.generate_day(spark, db, lake_path, DEFAULT_DAY, seed=DEFAULT_SEED)
    return lake_io.read_lake(spark, lake_path).where(lake_io.day_filter(DEFAULT_DAY))


def daily_transform(spark: SparkSession, tables: str) -> DataFrame:
    """Facts of the default lake day; its partition is replaced in a fresh warehouse."""
    db = loaded_warehouse(spark, tables, "transform")
    result = daily.transform_day(spark, db, events_table(spark, tables), DEFAULT_DAY)
    return result.rows


def daily_run(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the default day into a copy of the lake, then transform it."""
    db = loaded_warehouse(spark, tables, "run")
    lake_path = scratch_folder(spark, "lake")
    lake_io.copy_lake(events_table(spark, tables), lake_path)
    return daily.daily_run(spark, db, lake_path, DEFAULT_DAY, seed=DEFAULT_SEED).rows


def daily_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Transform every valid requested day into an empty fact table; the table after."""
    db = loaded_warehouse(spark, tables, "backfill")
    progress = scratch_folder(spark, "backfill_progress")
    daily.backfill(spark, db, events_table(spark, tables), read_table(spark, tables, "run_dates"),
                   progress)
    return spark.table(f"{db}.fct_trackplays").select(*FACT_COLUMNS)


def fact_full_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the fact table from the whole lake; the table after."""
    db = loaded_warehouse(spark, tables, "rebuild")
    daily.full_rebuild(spark, db, events_table(spark, tables))
    return spark.table(f"{db}.fct_trackplays").select(*FACT_COLUMNS)


def user_dimension_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles merged into a user dimension that so far holds the listeners of stored plays; the table after."""
    db, location = fresh_database(spark, "users")
    warehouse.create_warehouse(spark, db, location)
    refresh.merge_listeners(spark, events_table(spark, tables), db)
    refresh.merge_profiles(spark, read_table(spark, tables, "user_profiles"), db)
    return spark.table(f"{db}.dim_users").drop("track_ids")


def catalogue_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The track dimension brought up to date from landed track look-ups; the table after."""
    db, location = fresh_database(spark, "catalogue")
    warehouse.create_warehouse(spark, db, location)
    warehouse.overwrite_dimension(spark, track_dim(spark, tables), f"{db}.dim_tracks")
    refresh.merge_track_details(spark, track_details_extract(spark, tables), db)
    return spark.table(f"{db}.dim_tracks")


def lake_repair(spark: SparkSession, tables: str) -> DataFrame:
    """All events in a lake as they were stored, put in order; the lake after."""
    lake_path = scratch_folder(spark, "lake")
    lake_io.copy_lake(events_table(spark, tables), lake_path)
    repair.repair_lake(spark, lake_path, scratch_folder(spark, "repair"))
    return lake_io.read_lake(spark, lake_path).select(*LAKE_COLUMNS)


def fact_user_events(spark: SparkSession, tables: str) -> DataFrame:
    """All valid events loaded into the event-level fact table, the others into quarantine; the facts after."""
    db = loaded_warehouse(spark, tables, "eventfacts")
    event_facts.load_event_facts(spark, events_table(spark, tables), db)
    return spark.table(f"{db}.{event_facts.FACTS}")


def validated_lake_load(spark: SparkSession, tables: str) -> DataFrame:
    """Valid events appended to a fresh lake (rejects quarantined); the lake after."""
    lake_path = scratch_folder(spark, "lake")
    quarantine_path = scratch_folder(spark, "quarantine")
    lake_io.load_validated(events_table(spark, tables), lake_path, quarantine_path)
    return lake_io.read_lake(spark, lake_path).select(*LAKE_COLUMNS)


def lake_append(spark: SparkSession, tables: str) -> DataFrame:
    """All events appended once to a fresh lake, read back."""
    lake_path = scratch_folder(spark, "lake")
    lake_io.append_events(events_table(spark, tables), lake_path)
    return lake_io.read_lake(spark, lake_path).select(*LAKE_COLUMNS)


def lake_day_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The seven event columns of the default lake day."""
    return lake_io.scan_day(events_table(spark, tables), DEFAULT_DAY)


# ---------------------------------------------------------------- plays and facts

def play_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Timed plays per (user, track, start) over the whole event table."""
    return whole_lake_plays(spark, tables)


def play_marks(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with its previous time, play start and own milliseconds."""
    return plays.play_marks(events_table(spark, tables))


def orphan_stops(spark: SparkSession, tables: str) -> DataFrame:
    """Stops with no earlier event time in their user and track sequence."""
    return plays.orphan_stops(events_table(spark, tables))


def date_key(spark: SparkSession, tables: str) -> DataFrame:
    """Plays with their UTC yyyyMMdd start key."""
    return facts.with_date_key(whole_lake_plays(spark, tables))


def user_key_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Plays with user ids swapped for user keys (NULL when unknown)."""
    return facts.lookup_user_keys(whole_lake_plays(spark, tables), user_keys(spark, tables)).select(
        "user_dim_id", "track_id", "play_start_ts", "play_duration_ms")


def track_key_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Plays with track ids swapped for track keys; unknown tracks dropped."""
    return facts.lookup_track_keys(whole_lake_plays(spark, tables), track_dim(spark, tables)).select(
        "user_id", "track_dim_id", "play_start_ts", "play_duration_ms")


def fact_trackplays(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-lake play facts: user key, track key, milliseconds, start date key."""
    return whole_lake_facts(spark, tables)


def fact_trackplays_unique_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-lake play facts against the de-duplicated track dimension."""
    return facts.fact_rows_from_plays(
        whole_lake_plays(spark, tables), user_keys(spark, tables),
        dimensions.track_dimension_dedup(track_dim(spark, tables)))


# ---------------------------------------------------------------- quality checks

def event_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every event with the first rule it breaks, or NULL."""
    return quality.validate_events(events_table(spark, tables))


def catalogue_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue rows with malformed artists, titles, durations or genres."""
    return quality.catalogue_anomalies(read_table(spark, tables, "raw_tracks"))


def lake_duplicate_events(spark: SparkSession, tables: str) -> DataFrame:
    """Event ids stored more than once."""
    return quality.duplicate_events(events_table(spark, tables))


def partition_date_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Rows stored under a day other than their UTC event date."""
    return quality.partition_date_mismatch(events_table(spark, tables))


def fact_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One row of fact health figures."""
    p = whole_lake_plays(spark, tables)
    f = facts.fact_rows_from_plays(p, user_keys(spark, tables), track_dim(spark, tables))
    return quality.fact_quality_summary(p, f)


def midnight_split_plays(spark: SparkSession, tables: str) -> DataFrame:
    """Plays that end on a later UTC day than they start."""
    return quality.midnight_split_plays(whole_lake_plays(spark, tables))


def unknown_users(spark: SparkSession, tables: str) -> DataFrame:
    """Listener ids without a delivered profile, with event counts."""
    return quality.unknown_users(events_table(spark, tables),
                                 read_table(spark, tables, "user_profiles"))


def unknown_tracks(spark: SparkSession, tables: str) -> DataFrame:
    """Track ids missing from the catalogue, with event and listener counts."""
    return quality.unknown_tracks(events_table(spark, tables),
                                  read_table(spark, tables, "raw_tracks"))


def date_key_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows per date key and whether the calendar holds the key."""
    return quality.date_key_coverage(whole_lake_facts(spark, tables), calendar(spark))


def lake_fact_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Per lake day: rows, plays, fact rows produced and written by its daily transform."""
    return daily.lake_fact_reconcile(events_table(spark, tables), user_keys(spark, tables),
                                     track_dim(spark, tables))


def lake_day_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """The lake's day partitions with rows, listeners and time range."""
    return quality.lake_day_inventory(events_table(spark, tables))


def profile_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Listener ids delivered in more than one profile row."""
    return quality.profile_duplicates(read_table(spark, tables, "user_profiles"))


def run_request_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each requested run's date checked strictly and against the lake's days."""
    return quality.run_request_check(read_table(spark, tables, "run_dates"),
                                     events_table(spark, tables))


def landed_file_builds(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed event file with the fact build that took it in and the one it missed."""
    return asof.landed_file_builds(read_table(spark, tables, "landing_log"), read_table(spark, tables, "run_dates"))


# ---------------------------------------------------------------- listening reports

def _dated_facts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.dated_facts(whole_lake_facts(spark, tables))


def user_listening_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per listener and year: plays, milliseconds, distinct tracks."""
    return reports.user_listening_totals(_dated_facts(spark, tables))


def top_tracks_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Each listener's five most-played tracks."""
    return reports.top_tracks_per_user(_dated_facts(spark, tables))


def top_artists_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Each listener's five most-played artists."""
    return reports.top_artists_per_user(_dated_facts(spark, tables), track_dim(spark, tables))


def top_genres_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Each listener's three most-played genres."""
    return reports.top_genres_per_user(_dated_facts(spark, tables), track_dim(spark, tables))


def listening_by_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Plays, time and listeners per day of week."""
    return reports.listening_by_weekday(_dated_facts(spark, tables), calendar(spark))


def track_daily_listeners(spark: SparkSession, tables: str) -> DataFrame:
    """Exact plays, time and listeners per track and day."""
    return reports.track_daily_listeners(_dated_facts(spark, tables))


def approx_track_daily_listeners(spark: SparkSession, tables: str) -> DataFrame:
    """Plays per track and day with an approximate listener count."""
    return reports.approx_track_daily_listeners(_dated_facts(spark, tables))


def approx_play_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 95th percentile play length per track."""
    return reports.approx_play_duration_quantiles(whole_lake_facts(spark, tables))


def listening_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each listener's plays split into sessions at pauses longer than 30 minutes."""
    return sessions.listening_sessions(whole_lake_plays(spark, tables))


def year_in_review(spark: SparkSession, tables: str) -> DataFrame:
    """Per listener and year: totals and favourite track, artist, genre and weekday."""
    return reports.year_in_review(_dated_facts(spark, tables), track_dim(spark, tables),
                                  calendar(spark), user_keys(spark, tables))


def shared_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Listeners with plays running at the same time."""
    return overlaps.shared_accounts(whole_lake_plays(spark, tables))


def _credited_plays(spark: SparkSession, tables: str) -> DataFrame:
    return artists.credited_plays(whole_lake_plays(spark, tables), dimensions.track_dimension_dedup(track_dim(spark, tables)))


def artist_year_in_review(spark: SparkSession, tables: str) -> DataFrame:
    """Per artist and year: plays, time, listeners, top track and biggest day."""
    return artists.artist_year_in_review(_credited_plays(spark, tables))


def artist_fan_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Each listener's favourite artist of the year and their place among its listeners."""
    return artists.artist_fan_rank(_credited_plays(spark, tables))


def weekly_chart(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly charts of the 100 most-played tracks, with their earlier ranks."""
    return charts.weekly_chart(whole_lake_plays(spark, tables), read_table(spark, tables, "raw_tracks"))


def track_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Ten unheard tracks for each listener, with the heard track that led to each."""
    heard = recommendations.heard_tracks(events_table(spark, tables), read_table(spark, tables, "raw_tracks"))
    return recommendations.track_recommendations(heard)


# ---------------------------------------------------------------- synthetic data

def _taken_ids(spark: SparkSession, tables: str) -> DataFrame:
    users = read_table(spark, tables, "user_profiles").select(F.col("user_id").alias("taken_id"))
    tracks = read_table(spark, tables, "raw_tracks").select(F.col("track_id").alias("taken_id"))
    return users.unionByName(tracks)


def synthetic_ids(spark: SparkSession, tables: str) -> DataFrame:
    """10,000 repeatable user ids clear of every delivered user and track id."""
    return synthetic.synthetic_ids(spark, 10_000, "user", DEFAULT_SEED, _taken_ids(spark, tables))


def synthetic_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """10,000 invented profiles with user ids clear of the delivered ones."""
    taken = read_table(spark, tables, "user_profiles").select(F.col("user_id").alias("taken_id"))
    return synthetic.synthetic_profiles(spark, 10_000, DEFAULT_SEED, taken)


def synthetic_clickstream(spark: SparkSession, tables: str) -> DataFrame:
    """One day of capped synthetic events for the day's active users."""
    users = user_dim(spark, tables)
    active = dimensions.active_users(users, DEFAULT_DAY, seed=DEFAULT_SEED)
    start = dt.datetime.combine(DEFAULT_DAY, dt.time(), dt.timezone.utc)
    return synthetic.synthetic_clickstream(active, start, start + dt.timedelta(days=1), cap=100,
                                           seed=DEFAULT_SEED)


def synthetic_clickstream_ids(spark: SparkSession, tables: str) -> DataFrame:
    """An hour of synthetic events for every delivered user id, tracks invented."""
    ids = (read_table(spark, tables, "user_profiles").select("user_id").distinct()
           .select("user_id", F.lit(None).cast("array<string>").alias("track_ids")))
    start = dt.datetime.combine(DEFAULT_DAY, dt.time(), dt.timezone.utc)
    return synthetic.synthetic_clickstream(ids, start, start + dt.timedelta(hours=1), cap=None,
                                           seed=DEFAULT_SEED)


def synthetic_month_seed(spark: SparkSession, tables: str) -> DataFrame:
    """A month of daily synthetic events for 10,000 invented users in a fresh lake."""
    db, location = fresh_database(spark, "seed")
    lake_path = scratch_folder(spark, "lake")
    daily.seed_month(spark, read_table(spark, tables, "raw_tracks"), db, location, lake_path,
                     users=10_000, first_day=dt.date(2024, 3, 1), last_day=dt.date(2024, 3, 31),
                     seed=DEFAULT_SEED)
    return lake_io.read_lake(spark, lake_path).select(*LAKE_COLUMNS)


# ---------------------------------------------------------------- landed API pages

def response_screening(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed page with its endpoint kind and reject reason."""
    return responses.screen_responses(read_table(spark, tables, "api_responses")).drop("body")


def search_items_first_page(spark: SparkSession, tables: str) -> DataFrame:
    """Items of the first page of each search."""
    return responses.search_items(read_table(spark, tables, "api_responses"), max_pages=1)


def search_items_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Items of up to five followed pages per search, in page order."""
    return responses.search_items(read_table(spark, tables, "api_responses"), max_pages=5)


def genre_seeds_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Genre seeds listed by usable genre-seed pages."""
    return responses.genre_seeds(read_table(spark, tables, "api_responses"))


def track_details_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Tracks returned by usable track-lookup pages."""
    return responses.track_details(read_table(spark, tables, "api_responses"))


