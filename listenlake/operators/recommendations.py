"""Tracks for each listener from what listeners of the same tracks play.

Two tracks are alike by the listeners they share: common listeners over all
listeners of either. Pairs are counted from the lists of ordinary listeners, at
most ``heavy`` tracks each, so their number grows with the plays. A listener with
a longer list, such as a test account that plays the whole catalogue, would pair
nearly all tracks. Such heavy listeners are not expanded:

* a pair counted anyway adds the heavy listeners that both tracks have;
* tracks that share heavy listeners alone are compared by their *circle*, the set
  of heavy listeners, since within two circles similarity depends on nothing but
  the number of listeners of each track.

A listener who heard ``n`` tracks needs only the first ``n - 1 + top`` neighbours of
each: at most ``n - 1`` of those are heard, and the rest fill the list. So no offer
counts that is less alike than the last of them, for any heard track. Neighbours are
stored in steps of doubling length, so a join reads no more than twice as many.

Between reading and naming, listeners and tracks are numbers in the order of their
ids: pairs and offers are many times the plays, and short rows keep them small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.keys import dense_ordered_keys
from listenlake.session import require_checkpoint_dir

TOP = 10
HEAVY = 1000
# Offers to a listener are ranked in one more group for every so many heard tracks.
SHARE = 100


def heard_tracks(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct ``user_id`` and ``track_id`` of plays of catalogue tracks by known listeners."""
    played = events.where((F.col("event_name") == "play") & F.col("user_id").isNotNull()).select("user_id", "track_id").distinct()
    return played.join(catalogue.select("track_id").distinct(), "track_id", "left_semi")


def _similarity(common: Column, one: Column, other: Column) -> Column:
    return common / (one + other - common)


def _step(place: Column) -> Column:
    """Places 1, 2-3, 4-7, 8-15 ... as 0, 1, 2, 3 ..."""
    return F.floor(F.log2(place + 0.5)).cast("int")


def _stepped(rows: DataFrame, by: str, *order: Column) -> DataFrame:
    return rows.withColumn("step", _step(F.row_number().over(Window.partitionBy(by).orderBy(*order))))


def _last_step(top: int) -> Column:
    """The step up to which a listener of ``tracks`` tracks needs the neighbours of each."""
    return _step(F.col("tracks") - 1 + top)


def _numbered(heard: DataFrame, column: str, count: str, number: str) -> DataFrame:
    """Each ``column`` of ``heard`` once, with its ``count`` of rows and its ``number`` in code-point order."""
    return dense_ordered_keys(heard.groupBy(column).agg(F.count(F.lit(1)).alias(count)), [column, count], number)


def track_neighbours(heard: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """Pairs of tracks with at least two common listeners, one of them ordinary: ``track``, ``other``, ``similarity``.

    ``heard`` has ``user``, ``track``, the listener's ``tracks`` and the track's ``listeners``.
    """
    light = heard.where(F.col("tracks") <= heavy).select("user", "track")
    pairs = (light.join(light.withColumnRenamed("track", "other"), "user").where("track < other")
             .groupBy("track", "other").agg(F.count(F.lit(1)).alias("shared")))
    known = heard.groupBy("track").agg(F.first("listeners").alias("listeners"), F.collect_list(
        F.when(F.col("tracks") > heavy, F.col("user"))).alias("circle"))
    far = known.select(F.col("track").alias("other"), F.col("listeners").alias("far_listeners"), F.col("circle").alias("far_circle"))
    common = F.col("shared") + F.size(F.array_intersect("circle", "far_circle"))
    alike = (pairs.join(known, "track").join(far, "other").withColumn("common", common).where("common >= 2")
             .withColumn("similarity", _similarity(F.col("common"), F.col("listeners"), F.col("far_listeners"))))
    swapped = F.struct(F.col("other").alias("track"), F.col("track").alias("other"), "similarity")
    return alike.select(F.inline(F.array(F.struct("track", "other", "similarity"), swapped)))


def least_similarity(heard: DataFrame, neighbours: DataFrame, top: int = TOP) -> DataFrame:
    """``user`` and ``least``, a similarity that ``top`` unheard tracks reach; listeners without such tracks are left out.

    ``neighbours`` has the ``step`` of each neighbour. Where a track fills the last
    step that a listener needs, its neighbours up to there hold ``top`` unheard ones.
    """
    filled = (neighbours.groupBy("track", "step").agg(F.min("similarity").alias("least"), F.count(F.lit(1)).alias("length"))
              .where(F.col("length") == F.pow(F.lit(2), F.col("step"))))
    return (heard.select("user", "track", _last_step(top).alias("step")).join(filled, ["track", "step"])
            .groupBy("user").agg(F.max("least").alias("least")))


def circle_offers(heard: DataFrame, least: DataFrame, top: int = TOP, heavy: int = HEAVY) -> DataFrame:
    """What heavy listeners alone make alike: ``user``, ``tracks``, ``offered``, ``because`` and ``similarity``.

    Pairs that have ordinary listeners in common as well are more alike than
    stated here, and :func:`track_neighbours` has them.
    """
    members = heard.where(F.col("tracks") > heavy).groupBy("track").agg(
        F.sort_array(F.collect_list("user")).alias("circle"), F.first("listeners").alias("listeners")).where(F.size("circle") >= 2)
    spread = members.select("circle").distinct().select("circle", F.explode("circle").alias("user"))
    meeting = (spread.join(spread.withColumnRenamed("circle", "far_circle"), "user").groupBy("circle", "far_circle")
               .agg(F.count(F.lit(1)).alias("common")).where("common >= 2"))
    # Of all tracks a listener heard in a circle, the one with the fewest listeners is most alike to any other.
    closest = heard.join(members.select("track", "circle"), "track").groupBy("user", "circle").agg(
        F.min(F.struct("listeners", "track")).alias("own"), F.first("tracks").alias("tracks")).join(least, "user", "left")
    wanted = closest.join(meeting, "circle").select(
        "user", "tracks", "least", "own", "common", F.col("far_circle").alias("circle"),
        F.explode(F.sequence(F.lit(0), _step(F.col("tracks") + top))).alias("step"))
    offered = _stepped(members, "circle", F.col("listeners"), F.col("track")).select(
        "circle", "step", F.col("track").alias("offered"), "listeners")
    similarity = _similarity(F.col("common"), F.col("own.listeners"), F.col("listeners"))
    return (wanted.join(offered, ["circle", "step"]).withColumn("similarity", similarity).where("similarity >= coalesce(least, 0)")
            .select("user", "tracks", "offered", F.col("own.track").alias("because"), "similarity"))


def track_recommendations(heard: DataFrame, top: int = TOP, heavy: int = HEAVY) -> DataFrame:
    """Each listener's ``top`` unheard tracks by their similarity to the most similar heard one.

    ``heard`` has distinct ``user_id`` and ``track_id``, neither NULL. Tracks are
    alike only with two common listeners or more. Ties go to the lower track id,
    for the offered track and for ``because_track_id``. Results do not depend on
    ``heavy``. Writes the heard tracks and their numbers to the checkpoint folder.
    """
    require_checkpoint_dir(heard.sparkSession)
    heard = heard.select("user_id", "track_id").checkpoint()
    users, tracks = _numbered(heard, "user_id", "tracks", "user"), _numbered(heard, "track_id", "listeners", "track")
    counted = heard.join(tracks, "track_id").join(users, "user_id").select("user", "track", "tracks", "listeners").checkpoint()
    neighbours = _stepped(track_neighbours(counted, heavy), "track", F.desc("similarity"), F.col("other"))
    least = least_similarity(counted, neighbours, top)
    wanted = counted.join(least, "user", "left").select(
        "user", "track", "tracks", "least", F.explode(F.sequence(F.lit(0), _last_step(top))).alias("step"))
    offers = wanted.join(neighbours, ["track", "step"]).where("similarity >= coalesce(least, 0)").select(
        "user", "tracks", F.col("other").alias("offered"), F.col("track").alias("because"), "similarity")
    # Heard tracks take part as more alike than any other can be, and are then left out.
    known = counted.select("user", "tracks", F.col("track").alias("offered"), F.col("track").alias("because"), F.lit(2.0).alias("similarity"))
    # Dealt once, by listener: each part then finds the best reasons and its own first ranks in place, and only those move on.
    best = (offers.unionByName(circle_offers(counted, least, top, heavy)).unionByName(known)
            .select("user", "offered", "because", "similarity", (F.col("offered") % (F.floor(F.col("tracks") / SHARE) + 1)).alias("part"))
            .repartition("user", "part").groupBy("user", "part", "offered")
            .agg(F.min(F.struct((-F.col("similarity")).alias("less"), "because")).alias("best")).where("best.less >= -1"))
    ranks = Window.partitionBy("user").orderBy("best.less", "offered")
    ranked = best.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top).select(
        "user", "rank", F.col("offered").alias("track"), "best.because", (-F.col("best.less")).alias("similarity"))
    reasons = tracks.select(F.col("track").alias("because"), F.col("track_id").alias("because_track_id"))
    return (ranked.join(tracks, "track").join(reasons, "because").join(users, "user")
            .select("user_id", "rank", "track_id", "because_track_id", "similarity"))


# Expected-result SQL (DuckDB, over views named after the raw tables) used by the tests.
TRACK_RECOMMENDATIONS_SQL = """
WITH heard AS (
    SELECT DISTINCT user_id, track_id FROM user_events
    WHERE event_name = 'play' AND user_id IS NOT NULL AND track_id IN (SELECT track_id FROM raw_tracks)
), listeners AS (
    SELECT track_id, count(*) AS n FROM heard GROUP BY track_id
), common AS (
    SELECT a.track_id, b.track_id AS other, count(*) AS n
    FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.track_id <> b.track_id
    GROUP BY ALL HAVING count(*) >= 2
), alike AS (
    SELECT c.track_id, c.other, c.n / (a.n + b.n - c.n) AS similarity
    FROM common c JOIN listeners a USING (track_id) JOIN listeners b ON b.track_id = c.other
), offers AS (
    SELECT h.user_id, a.other AS track_id, h.track_id AS because_track_id, a.similarity
    FROM heard h JOIN alike a USING (track_id)
    WHERE NOT EXISTS (SELECT 1 FROM heard k WHERE k.user_id = h.user_id AND k.track_id = a.other)
    QUALIFY row_number() OVER (PARTITION BY h.user_id, a.other ORDER BY a.similarity DESC, h.track_id) = 1
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, track_id) AS INTEGER) AS rank,
       track_id, because_track_id, similarity
FROM offers
QUALIFY rank <= 10"""
