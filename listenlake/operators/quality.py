"""Data-quality checks over landed events, profiles, the catalogue and run requests.

Every check aggregates before it joins (partial aggregation runs map-side), so a
listener, track or event id holding a large share of rows is combined inside
each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.rules import event_reject_reason, parse_run_date
from listenlake.functions.timefuncs import date_of_parts, utc_date
from listenlake.operators.dimensions import CALENDAR_CTE
from listenlake.operators.facts import FACTS_CTE
from listenlake.operators.plays import MARKED_EVENTS_CTE
from listenlake.schemas import EVENT_COLUMNS, LAKE_COLUMNS, PROFILE_COLUMNS


def _count() -> F.Column:
    return F.count(F.lit(1))


def validate_events(events: DataFrame, strict: bool = False) -> DataFrame:
    """The seven event columns plus ``reject_reason`` (NULL for a valid event).

    With ``strict`` the job fails on the first rejected row instead.
    """
    reason = event_reject_reason()
    if strict:
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(
            F.lit("rejected event "), F.coalesce(F.col("event_id"), F.lit("<no id>")),
            F.lit(": "), reason))).cast("string")
    return events.select(*EVENT_COLUMNS, reason.alias("reject_reason"))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids stored more than once: copies, distinct full rows, first time."""
    return (events.groupBy("event_id")
            .agg(_count().alias("copies"),
                 F.countDistinct(F.struct(*LAKE_COLUMNS)).alias("distinct_rows"),
                 F.min("event_ts").alias("first_event_ts"))
            .where(F.col("copies") >= 2))


def partition_date_mismatch(events: DataFrame) -> DataFrame:
    """Rows whose partition day differs from the UTC date of their event time."""
    pdate = date_of_parts("event_year", "event_month", "event_day")
    edate = utc_date("event_ts")
    return (events.select("event_id", "event_ts", pdate.alias("partition_date"),
                          edate.alias("event_date"))
            .where(F.col("partition_date").isNotNull() & F.col("event_date").isNotNull()
                   & (F.col("partition_date") != F.col("event_date"))))


def unknown_users(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listener ids in the events with no delivered profile, with their event rows."""
    counts = (events.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(_count().alias("event_rows")))
    return counts.join(profiles.select("user_id"), "user_id", "left_anti")


def unknown_tracks(events: DataFrame, raw_tracks: DataFrame) -> DataFrame:
    """Track ids in the events missing from the catalogue, with rows and listeners."""
    counts = (events.where(F.col("track_id").isNotNull())
              .groupBy("track_id").agg(_count().alias("event_rows"),
                                       F.countDistinct("user_id").alias("distinct_users")))
    return counts.join(raw_tracks.select("track_id"), "track_id", "left_anti")


def profile_duplicates(profiles: DataFrame) -> DataFrame:
    """Listener ids delivered in more than one profile row."""
    return (profiles.groupBy("user_id")
            .agg(_count().alias("row_count"),
                 F.countDistinct(F.struct(*PROFILE_COLUMNS)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2))


def lake_day_inventory(events: DataFrame) -> DataFrame:
    """Per lake day partition: rows, listeners and first/last event time."""
    return (events.withColumn("lake_date", date_of_parts("event_year", "event_month", "event_day"))
            .groupBy("lake_date")
            .agg(_count().alias("row_count"),
                 F.countDistinct("user_id").alias("distinct_users"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts")))


def lake_days(events: DataFrame) -> DataFrame:
    """Distinct dates present in the lake's partition values."""
    return (events.select(date_of_parts("event_year", "event_month", "event_day")
                          .alias("lake_date"))
            .where(F.col("lake_date").isNotNull()).distinct())


def run_request_check(run_dates: DataFrame, events: DataFrame) -> DataFrame:
    """Check each requested run's date: missing, malformed, or a day with no lake rows."""
    parsed = parse_run_date(F.col("data_date"))
    needs_date = F.col("job") != "initial_load"
    checked = run_dates.select(
        "run_id", "job", "data_date",
        F.when(needs_date, parsed).alias("run_date"))
    days = lake_days(events).withColumn("_present", F.lit(True))
    joined = checked.join(days, checked["run_date"] == days["lake_date"], "left")
    reason = (F.when(~needs_date, F.lit(None).cast("string"))
              .when(F.col("data_date").isNull() | (F.col("data_date") == ""), F.lit("missing_date"))
              .when(F.col("run_date").isNull(), F.lit("bad_date"))
              .when(F.col("_present").isNull(), F.lit("no_lake_day")))
    return joined.select("run_id", "job", "data_date", "run_date", reason.alias("reject_reason"))


def fact_quality_summary(plays: DataFrame, facts: DataFrame) -> DataFrame:
    """One row of fact health figures: counts of plays, rows, NULL keys and durations."""
    dur = F.col("play_duration_ms")
    fact_stats = facts.agg(
        _count().alias("fact_rows"),
        F.count_if(F.col("user_dim_id").isNull()).alias("null_user_key"),
        F.count_if(F.col("play_start_date_dim_id").isNull()).alias("null_date_key"),
        F.count_if(dur.isNull()).alias("null_duration"),
        F.count_if(dur == 0).alias("zero_duration"),
        F.count_if(dur > F.lit(2147483647)).alias("above_int_range"),
        F.sum(dur).alias("total_duration_ms"))
    play_stats = plays.agg(_count().alias("plays"))
    return play_stats.crossJoin(fact_stats).select(
        "plays", "fact_rows", "null_user_key", "null_date_key", "null_duration",
        "zero_duration", "above_int_range", "total_duration_ms")


def midnight_split_plays(plays: DataFrame) -> DataFrame:
    """Plays that end on a later UTC day than they start."""
    end = F.timestamp_micros(F.unix_micros("play_start_ts") + F.col("play_duration_ms") * 1000)
    return (plays.where(F.col("play_start_ts").isNotNull() & F.col("play_duration_ms").isNotNull())
            .withColumn("end_date", utc_date(end))
            .where(F.col("end_date") > utc_date("play_start_ts"))
            .select("user_id", "track_id", "play_start_ts", "play_duration_ms", "end_date"))


def date_key_coverage(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows per date key and whether the key is a calendar day.

    The calendar has one row per day of a fixed span, so it is broadcast.
    """
    per_key = (facts.where(F.col("play_start_date_dim_id").isNotNull())
               .groupBy("play_start_date_dim_id").agg(_count().alias("fact_rows")))
    cal = calendar.select(F.col("date_dim_id"), F.lit(True).alias("_in"))
    joined = per_key.join(F.broadcast(cal),
                          per_key["play_start_date_dim_id"] == cal["date_dim_id"], "left")
    return joined.select("play_start_date_dim_id", "fact_rows",
                         F.coalesce(F.col("_in"), F.lit(False)).alias("in_calendar"))



# Catalogue rules, checked in this order: the first failing one is reported.
CATALOGUE_RULES = ("missing_artists", "bad_artist_list", "missing_title", "padded_title",
                   "bad_duration", "unnormalised_genre")
_EDGE_SPACE = r"^\s+|\s+$"


def _padded(col: str) -> F.Column:
    return F.col(col) != F.regexp_replace(F.col(col), _EDGE_SPACE, "")


def catalogue_anomalies(raw_tracks: DataFrame) -> DataFrame:
    """Catalogue rows breaking a catalogue rule: the first rule broken and how many.

    Rules: artists NULL or blank; an artist piece that is empty or has spaces
    at its edges ('a;;b', 'a; b', 'a;'); track name NULL; track or album name
    with white space at either end; duration NULL or not positive; genre NULL
    or not already lower case without surrounding white space. A row-level
    check: no shuffle.
    """
    row_id = raw_tracks.columns[0]
    pieces = F.split(F.col("artists"), ";")
    checks = [
        F.col("artists").isNull() | (F.regexp_replace("artists", _EDGE_SPACE, "") == ""),
        F.exists(pieces, lambda a: (a == "") | (a != F.regexp_replace(a, _EDGE_SPACE, ""))),
        F.col("track_name").isNull(),
        _padded("track_name") | _padded("album_name"),
        F.col("duration_ms").isNull() | (F.col("duration_ms") <= 0),
        F.col("track_genre").isNull()
        | (F.col("track_genre") != F.lower(F.regexp_replace("track_genre", _EDGE_SPACE, ""))),
    ]
    flags = [F.coalesce(c, F.lit(False)) for c in checks]
    first = F.lit(None).cast("string")
    for rule, flag in reversed(list(zip(CATALOGUE_RULES, flags))):
        first = F.when(flag, F.lit(rule)).otherwise(first)
    count = sum((f.cast("int") for f in flags[1:]), flags[0].cast("int"))
    return (raw_tracks.select(F.col(row_id).cast("bigint").alias("row_index"), "track_id",
                              first.alias("anomaly"), count.alias("anomaly_count"))
            .where(F.col("anomaly").isNotNull()))

# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
EVENT_VALIDATION_SQL = """
SELECT event_id, event_ts, event_name, ipv4, user_id, user_agent, track_id,
       CASE WHEN event_id IS NULL OR event_ts IS NULL OR event_name IS NULL OR ipv4 IS NULL
                 OR user_id IS NULL OR user_agent IS NULL OR track_id IS NULL THEN 'missing_field'
            WHEN NOT regexp_full_match(user_id, '[0-9a-fA-F]{22}') THEN 'bad_user_id'
            WHEN event_name NOT IN ('play', 'stop') THEN 'bad_event_name'
       END AS reject_reason
FROM user_events"""

LAKE_DUPLICATE_EVENTS_SQL = """
SELECT event_id, count(*) AS copies,
       count(DISTINCT row(event_id, event_ts, event_name, ipv4, user_id, user_agent, track_id,
                          event_year, event_month, event_day)) AS distinct_rows,
       min(event_ts) AS first_event_ts
FROM user_events GROUP BY event_id HAVING count(*) >= 2"""

PARTITION_DATE_MISMATCH_SQL = """
SELECT event_id, event_ts, make_date(event_year, event_month, event_day) AS partition_date,
       CAST(timezone('UTC', event_ts) AS DATE) AS event_date
FROM user_events
WHERE event_ts IS NOT NULL AND event_year IS NOT NULL AND event_month IS NOT NULL
  AND event_day IS NOT NULL
  AND make_date(event_year, event_month, event_day) <> CAST(timezone('UTC', event_ts) AS DATE)"""

UNKNOWN_USERS_SQL = """
SELECT user_id, count(*) AS event_rows FROM user_events
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL)
GROUP BY user_id"""

UNKNOWN_TRACKS_SQL = """
SELECT track_id, count(*) AS event_rows, count(DISTINCT user_id) AS distinct_users FROM user_events
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM raw_tracks WHERE track_id IS NOT NULL)
GROUP BY track_id"""

PROFILE_DUPLICATES_SQL = """
SELECT user_id, count(*) AS row_count,
       count(DISTINCT row(user_id, username, name, sex, address, mail, birthdate)) AS distinct_rows
FROM user_profiles GROUP BY user_id HAVING count(*) >= 2"""

LAKE_DAY_INVENTORY_SQL = """
SELECT CASE WHEN event_year IS NOT NULL AND event_month IS NOT NULL AND event_day IS NOT NULL
            THEN make_date(event_year, event_month, event_day) END AS lake_date,
       count(*) AS row_count, count(DISTINCT user_id) AS distinct_users,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM user_events GROUP BY 1"""

RUN_REQUEST_CHECK_SQL = """
WITH parsed AS (
    SELECT *, CASE WHEN job <> 'initial_load'
                        AND regexp_full_match(data_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(data_date, '%Y-%m-%d') AS DATE) END AS run_date
    FROM run_dates
), days AS (
    SELECT DISTINCT make_date(event_year, event_month, event_day) AS d FROM user_events
    WHERE event_year IS NOT NULL AND event_month IS NOT NULL AND event_day IS NOT NULL
)
SELECT run_id, job, data_date, run_date,
       CASE WHEN job = 'initial_load' THEN NULL
            WHEN data_date IS NULL OR data_date = '' THEN 'missing_date'
            WHEN run_date IS NULL THEN 'bad_date'
            WHEN run_date NOT IN (SELECT d FROM days) THEN 'no_lake_day'
       END AS reject_reason
FROM parsed"""


FACT_QUALITY_SUMMARY_SQL = FACTS_CTE + """
SELECT (SELECT count(*) FROM plays) AS plays, count(*) AS fact_rows,
       count(*) FILTER (WHERE user_dim_id IS NULL) AS null_user_key,
       count(*) FILTER (WHERE play_start_date_dim_id IS NULL) AS null_date_key,
       count(*) FILTER (WHERE play_duration_ms IS NULL) AS null_duration,
       count(*) FILTER (WHERE play_duration_ms = 0) AS zero_duration,
       count(*) FILTER (WHERE play_duration_ms > 2147483647) AS above_int_range,
       CAST(sum(play_duration_ms) AS BIGINT) AS total_duration_ms
FROM facts"""

MIDNIGHT_SPLIT_PLAYS_SQL = f"""WITH {MARKED_EVENTS_CTE}
SELECT user_id, track_id, play_start_ts, play_duration_ms,
       CAST(make_timestamp(epoch_us(play_start_ts) + play_duration_ms * 1000) AS DATE) AS end_date
FROM plays
WHERE play_start_ts IS NOT NULL AND play_duration_ms IS NOT NULL
  AND CAST(make_timestamp(epoch_us(play_start_ts) + play_duration_ms * 1000) AS DATE)
      > CAST(timezone('UTC', play_start_ts) AS DATE)"""

DATE_KEY_COVERAGE_SQL = FACTS_CTE + ", " + CALENDAR_CTE + """
SELECT play_start_date_dim_id, count(*) AS fact_rows,
       play_start_date_dim_id IN (SELECT date_dim_id FROM calendar) AS in_calendar
FROM facts WHERE play_start_date_dim_id IS NOT NULL GROUP BY play_start_date_dim_id"""

CATALOGUE_ANOMALIES_SQL = r"""
WITH flagged AS (
    SELECT row_index, track_id,
        coalesce(artists IS NULL OR regexp_replace(artists, '^\s+|\s+$', '', 'g') = '', false) AS f1,
        coalesce(list_bool_or(list_transform(string_split(artists, ';'),
                 lambda a: a = '' OR a <> regexp_replace(a, '^\s+|\s+$', '', 'g'))), false) AS f2,
        track_name IS NULL AS f3,
        coalesce(track_name <> regexp_replace(track_name, '^\s+|\s+$', '', 'g'), false)
            OR coalesce(album_name <> regexp_replace(album_name, '^\s+|\s+$', '', 'g'), false) AS f4,
        coalesce(duration_ms IS NULL OR duration_ms <= 0, false) AS f5,
        coalesce(track_genre IS NULL
                 OR track_genre <> lower(regexp_replace(track_genre, '^\s+|\s+$', '', 'g')), false) AS f6
    FROM raw_tracks
)
SELECT row_index, track_id,
       CASE WHEN f1 THEN 'missing_artists' WHEN f2 THEN 'bad_artist_list'
            WHEN f3 THEN 'missing_title' WHEN f4 THEN 'padded_title'
            WHEN f5 THEN 'bad_duration' WHEN f6 THEN 'unnormalised_genre' END AS anomaly,
       CAST(f1 AS INTEGER) + CAST(f2 AS INTEGER) + CAST(f3 AS INTEGER) + CAST(f4 AS INTEGER)
           + CAST(f5 AS INTEGER) + CAST(f6 AS INTEGER) AS anomaly_count
FROM flagged WHERE f1 OR f2 OR f3 OR f4 OR f5 OR f6"""
