"""Synthetic listeners, tracklists and play/stop clickstreams, built on executors.

Used to seed and load-test a warehouse of any size. Every random value is a hash
of (seed, purpose, row key, step), so output is repeatable under any
partitioning and nothing is generated on the driver.

Event clock, per user: a cursor starts at ``start``; each event time is uniform
in [cursor, min(end, cursor + 10 min)]; after a play the cursor moves to that
time plus 10..150 s (never past ``end``), after a stop to that time plus 1..10
whole minutes. Generation ends when the cursor reaches ``end`` or the cap is met,
so the last event may be a play. Events alternate play, stop, play, ...; each
play/stop pair uses one track drawn from the user's working list.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.draws import draw_hash, draw_hex, draw_int, draw_unit

_MASK44 = (1 << 44) - 1
_FEISTEL_ROUNDS = 4

MICROS = 1_000_000
STEP_WINDOW_MICROS = 600 * MICROS          # an event lands within 10 minutes of the cursor
PLAY_GAP_SECONDS = (10, 150)               # cursor gap after a play
STOP_GAP_MINUTES = (1, 10)                 # cursor gap after a stop
TRACKLIST_SIZE = (5, 30)                   # working list size per user

# Made-up word lists for invented profiles (not real people).
FIRST_NAMES = ["Ada", "Bruno", "Chiara", "Dmitri", "Elif", "Farah", "Goran", "Hana",
               "Ivo", "Jun", "Kaia", "Luis", "Mira", "Nils", "Oona", "Priya", "Quinn",
               "Rafael", "Sana", "Tomas", "Uma", "Viktor", "Wen", "Yara", "Zeno"]
LAST_NAMES = ["Alder", "Brook", "Castell", "Dunmore", "Eskola", "Ferreira", "Grau",
              "Holm", "Ionescu", "Jansen", "Kovac", "Lindqvist", "Moreau", "Novak",
              "Okafor", "Petrov", "Quist", "Rossi", "Silva", "Tanaka", "Ueda", "Varga"]
STREETS = ["Maple Row", "Harbour Lane", "Quarry Road", "Linden Street", "Mill Court",
           "Orchard Way", "Station Hill", "Beacon Street", "Tanner Close", "Vale Road"]
CITIES = ["Northwick", "Eastmere", "Southport", "Westfold", "Lakeside", "Highbury",
          "Riverton", "Stonebridge", "Fairhaven", "Ashford"]
MAIL_DOMAINS = ["example.com", "example.net", "example.org", "mail.example"]
# Made-up client strings: a template filled with a version drawn per user.
USER_AGENT_TEMPLATES = [
    "Mozilla/5.0 (X11; Linux x86_64) ListenPlayer/{v}",
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) ListenPlayer/{v}",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 13_4) ListenPlayer/{v}",
    "ListenApp/{v} (Android 14; Pixel)",
    "ListenApp/{v} (iOS 17.2; iPhone)",
]


def _pick(words: list[str], seed: int, purpose: str, *keys: Column | str) -> Column:
    idx = draw_int(1, len(words), seed, purpose, *keys).cast("int")
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx)


def permuted_hex22(x: Column, seed: int, purpose: str) -> Column:
    """22 lower-case hex characters from a bijection of the 88-bit value of ``x``.

    A 4-round Feistel network over two 44-bit halves with xxhash64 rounds is a
    permutation, so distinct inputs always give distinct ids.
    """
    left = F.shiftright(x.cast("bigint"), 44).bitwiseAND(F.lit(_MASK44))
    right = x.cast("bigint").bitwiseAND(F.lit(_MASK44))
    for r in range(_FEISTEL_ROUNDS):
        mixed = draw_hash(seed, f"{purpose}:round{r}", right).bitwiseAND(F.lit(_MASK44))
        left, right = right, left.bitwiseXOR(mixed)
    return F.lower(F.concat(F.lpad(F.hex(left), 11, "0"), F.lpad(F.hex(right), 11, "0")))


def _clear_ids(numbers: DataFrame, n_col: str, domain: int, seed: int, purpose: str,
               taken: DataFrame | None) -> DataFrame:
    """``id`` for each ``n``: the first permuted candidate not in ``taken`` (lower-cased).

    Candidate ``a`` of ``n`` permutes ``(a << 44) + n * 2 + domain``; all candidates
    are distinct, so the chosen ids are too. Numbers whose candidate is taken draw
    the next one until none is left.
    """
    left, attempt, chosen = numbers.select(n_col), 0, None
    while True:
        x = F.lit(attempt << 44) + F.col(n_col) * 2 + F.lit(domain)
        drawn = left.select(n_col, permuted_hex22(x, seed, purpose).alias("id"))
        if taken is None:
            return drawn
        ids = taken.select(F.lower(F.col("taken_id")).alias("id")).distinct()
        free = drawn.join(ids, "id", "left_anti").select(n_col, "id")
        chosen = free if chosen is None else chosen.unionByName(free)
        left = drawn.join(ids, "id", "left_semi").select(n_col)
        if left.isEmpty():
            return chosen
        attempt += 1


def synthetic_ids(spark: SparkSession, n: int, kind: str, seed: int = 0,
                  taken: DataFrame | None = None) -> DataFrame:
    """``n`` rows (n, id): 22-hex ids, distinct and clear of ``taken.taken_id``.

    User and track ids of the same seed never coincide (separate domains).
    """
    if kind not in ("user", "track"):
        raise ValueError("kind must be 'user' or 'track'")
    numbers = spark.range(1, n + 1).withColumnRenamed("id", "n")
    return _clear_ids(numbers, "n", 0 if kind == "user" else 1, seed, "synthetic_ids",
                      taken).select("n", "id")


def synthetic_profiles(spark: SparkSession, n: int, seed: int = 0,
                       taken: DataFrame | None = None,
                       anchor: str | dt.date = "2024-01-01") -> DataFrame:
    """``n`` invented listener profiles shaped like delivered ones, with no NULLs.

    Birthdates fall 13..100 years before ``anchor``; user ids are clear of
    ``taken.taken_id``.
    """
    anchor_d = dt.date.fromisoformat(str(anchor))
    ids = synthetic_ids(spark, n, "user", seed, taken)
    k = ["n"]
    first = _pick(FIRST_NAMES, seed, "first", *k)
    last = _pick(LAST_NAMES, seed, "last", *k)
    sex = F.when(draw_unit(seed, "sex", *k) < 0.5, F.lit("F")).otherwise(F.lit("M"))
    handle = F.concat(F.lower(first), F.lit("."), F.lower(last), F.col("n").cast("string"))
    address = F.concat(draw_int(1, 400, seed, "house", *k).cast("string"), F.lit(" "),
                       _pick(STREETS, seed, "street", *k), F.lit("\n"),
                       _pick(CITIES, seed, "city", *k), F.lit(" "),
                       F.lpad(draw_int(0, 99999, seed, "zip", *k).cast("string"), 5, "0"))
    age_days = draw_int(13 * 366, 100 * 365, seed, "age", *k).cast("int")
    return ids.select(
        F.col("id").alias("user_id"), handle.alias("username"),
        F.concat(first, F.lit(" "), last).alias("name"), sex.alias("sex"), address.alias("address"),
        F.concat(handle, F.lit("@"), _pick(MAIL_DOMAINS, seed, "domain", *k)).alias("mail"),
        F.date_sub(F.lit(anchor_d), age_days).alias("birthdate"))


def one_row_per_listener(users: DataFrame, key: str | None = None) -> DataFrame:
    """``users`` with one row for each ``user_id``, that of the lowest ``key``, and ``_who``, which tells them apart.

    Rows without a ``user_id`` are listeners of their own unless they are equal.
    """
    columns = list(dict.fromkeys([*([key] if key else []), "user_id", "track_ids"]))
    who = F.coalesce("user_id", F.concat(F.lit("row "), F.xxhash64(*columns).cast("string")))
    return (users.groupBy(who.alias("_who")).agg(F.min(F.struct(*columns)).alias("_row")).select("_who", "_row.*"))


def _check_bounds(min_tracks: int, max_tracks: int) -> None:
    if min_tracks < 0 or min_tracks > max_tracks:
        raise ValueError("need 0 <= min_tracks <= max_tracks")


def invented_tracks(size: Column, seed: int, key: Column) -> Column:
    """``size`` invented 22-hex track ids for one row."""
    return F.when(size <= 0, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), size.cast("int")),
                    lambda j: draw_hex(22, seed, "invented_track", key, j)))


def _shuffled_prefix(pool: Column, size: Column, seed: int, key: Column) -> Column:
    tagged = F.transform(pool, lambda x, i: F.struct(
        draw_hash(seed, "tracklist_order", key, i).alias("h"), x.alias("v")))
    ordered = F.transform(F.array_sort(tagged), lambda s: s["v"])
    return F.when(size <= 0, F.array().cast("array<string>")).otherwise(
        F.slice(ordered, 1, size.cast("int")))


def user_tracklists(users: DataFrame, min_tracks: int = 5, max_tracks: int = 30, seed: int = 0,
                    key: str = "user_id") -> DataFrame:
    """Each row's working list: ``track_ids`` drawn without replacement from its pool.

    With a pool of P ids the size is uniform in [min, min(max, P)] and a pool
    smaller than ``min`` is an error; an empty pool gives min..max invented ids.
    """
    _check_bounds(min_tracks, max_tracks)
    k = F.col(key)
    pool = F.coalesce(F.col("track_ids"), F.array().cast("array<string>"))
    p = F.size(pool)
    hi = F.least(F.lit(max_tracks), p)
    size_pool = draw_int(F.lit(min_tracks), hi, seed, "tracklist_size", k)
    size_new = draw_int(min_tracks, max_tracks, seed, "tracklist_size", k)
    chosen = (F.when(p == 0, invented_tracks(size_new, seed, k))
              .when(p < min_tracks, F.raise_error(F.lit("min_tracks exceeds the track pool"))
                    .cast("array<string>"))
              .otherwise(_shuffled_prefix(pool, size_pool, seed, k)))
    return users.select("user_id", chosen.alias("track_ids"))


def _parse_bound(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        out = value
    else:
        try:
            out = dt.datetime.fromisoformat(str(value))
        except ValueError as exc:
            raise ValueError(f"bad time bound {value!r}") from exc
    if out.tzinfo is None:
        out = out.replace(tzinfo=dt.timezone.utc)
    return out


def max_steps(start: dt.datetime, end: dt.datetime, cap: int | None) -> int:
    """Upper bound on events per user: two events advance the clock at least 70 s."""
    window = (end - start).total_seconds()
    bound = 2 * (math.ceil(window / (PLAY_GAP_SECONDS[0] + 60 * STOP_GAP_MINUTES[0])) + 1)
    return bound if cap is None else min(cap, bound)


def _event_times(start_us: int, end_us: int, steps: int, seed: int, key: Column) -> Column:
    """Array of event times (epoch micros) from the cursor fold for one user."""
    end_c = F.lit(end_us).cast("bigint")

    def step(acc, i):
        cursor, times = acc["cursor"], acc["times"]
        hi = F.least(end_c, cursor + F.lit(STEP_WINDOW_MICROS))
        active = cursor < hi
        u = draw_unit(seed, "event_time", key, i)
        ts = cursor + F.floor(u * (hi - cursor)).cast("bigint")
        is_play = (i % 2) == 0
        play_gap = draw_int(PLAY_GAP_SECONDS[0], PLAY_GAP_SECONDS[1], seed, "play_gap", key, i) * MICROS
        stop_gap = draw_int(STOP_GAP_MINUTES[0], STOP_GAP_MINUTES[1], seed, "stop_gap", key, i) * (60 * MICROS)
        nxt = F.when(is_play, F.least(end_c, ts + play_gap)).otherwise(ts + stop_gap)
        return F.when(active, F.struct(nxt.alias("cursor"),
                                       F.concat(times, F.array(ts)).alias("times"))).otherwise(acc)

    init = F.struct(F.lit(start_us).cast("bigint").alias("cursor"),
                    F.array().cast("array<bigint>").alias("times"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(steps - 1)), init, step)["times"]


def synthetic_clickstream(users: DataFrame, start: str | dt.datetime, end: str | dt.datetime,
                          cap: int | None = None, seed: int = 0, key: str | None = None) -> DataFrame:
    """Alternating play/stop events for each (user_id, track_ids) row between two times.

    Rows that share a user id are one listener with one stream. ``key`` names a
    column that tells listeners apart for the draws (default ``user_id``); a NULL
    user id gets an invented one. ``cap`` None is
    unlimited; odd caps round down; a cap below 2 is an error.
    """
    t0, t1 = _parse_bound(start), _parse_bound(end)
    if t0 > t1:
        raise ValueError("start must not be after end")
    if cap is not None:
        if cap < 2:
            raise ValueError("cap must be at least 2 (or None for no cap)")
        cap -= cap % 2
    start_us = int(t0.timestamp() * MICROS)
    end_us = int(t1.timestamp() * MICROS)
    run = f"{start_us}:{end_us}"
    if start_us == end_us:
        steps = 0
    else:
        steps = max_steps(t0, t1, cap)
    users = one_row_per_listener(users, key)
    k = F.col(key or "_who")
    # Each user costs a fold of up to ``steps`` clock steps: spread users over
    # every core instead of leaving a small user table in one partition.
    spark = users.sparkSession
    slots = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    users = users.repartition(slots, k)
    work = users.select(
        F.coalesce(F.col("user_id"), draw_hex(22, seed, "invented_user", k)).alias("user_id"),
        k.alias("_key"),
        F.coalesce(F.col("track_ids"), F.array().cast("array<string>")).alias("_pool"))
    kc = F.col("_key")
    p = F.size("_pool")
    size = F.when(p == 0, draw_int(*TRACKLIST_SIZE, seed, "tracklist_size", kc)).otherwise(
        F.least(draw_int(*TRACKLIST_SIZE, seed, "tracklist_size", kc), p))
    tracks = F.when(p == 0, invented_tracks(size, seed, kc)).otherwise(
        _shuffled_prefix(F.col("_pool"), size, seed, kc))
    octets = [draw_int(1 if i == 0 else 0, 254 if i == 0 else 255, seed, f"ipv4:{run}:{i}", kc)
              .cast("string") for i in range(4)]
    agent = F.replace(_pick(USER_AGENT_TEMPLATES, seed, f"agent:{run}", kc), F.lit("{v}"),
                      F.concat_ws(".", draw_int(1, 30, seed, f"agent_major:{run}", kc).cast("string"),
                                  draw_int(0, 9, seed, f"agent_minor:{run}", kc).cast("string")))
    per_user = work.select(
        "user_id", "_key", tracks.alias("_tracks"),
        F.concat_ws(".", *octets).alias("ipv4"), agent.alias("user_agent"),
        (_event_times(start_us, end_us, steps, seed, kc) if steps > 0
         else F.array().cast("array<bigint>")).alias("_times"))
    # The outer form keeps Spark from inferring a "non-empty _times" filter and
    # pushing it (with the whole clock fold) below the repartition.
    events = (per_user.select("*", F.posexplode_outer("_times").alias("_i", "_us"))
              .where(F.col("_us").isNotNull()))
    pair = (F.col("_i") / 2).cast("int")
    track_idx = draw_int(F.lit(1), F.size("_tracks"), seed, f"pair_track:{run}", kc, pair).cast("int")
    return events.select(
        draw_hex(64, seed, f"event_id:{run}", kc, F.col("_i")).alias("event_id"),
        F.timestamp_micros("_us").alias("event_ts"),
        F.when(F.col("_i") % 2 == 0, F.lit("play")).otherwise(F.lit("stop")).alias("event_name"),
        "ipv4", "user_id", "user_agent",
        F.element_at("_tracks", track_idx).alias("track_id"))
