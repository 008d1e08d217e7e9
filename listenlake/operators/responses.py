"""Landed catalogue API pages: screening and flattening, one row per page or item.

Input table: ``(request_id, page_no, url, status, content_type, body)``, one row
per fetched page. Parsing uses Spark's JSON functions on executors; every
request is small (a handful of pages), so per-request windows stay bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# URL path endings that identify each kind of catalogue endpoint.
GENRE_SEEDS_PATH = "/recommendations/available-genre-seeds"
SEARCH_PATH = "/search"
TRACKS_PATH = "/tracks"

_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"

GENRES_BODY = "struct<genres: array<string>>"


def endpoint_kind() -> Column:
    path = F.regexp_extract(F.col("url"), _PATH, 1)
    return (F.when(path.endswith(GENRE_SEEDS_PATH), F.lit("genres"))
            .when(path.endswith(SEARCH_PATH), F.lit("search"))
            .when(path.endswith(TRACKS_PATH), F.lit("tracks"))
            .otherwise(F.lit("other")))


def _is_one_object(body: Column) -> Column:
    # Inside a wrapper, text after the object breaks the JSON instead of being ignored.
    wrapped = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.coalesce((wrapped == F.array(F.lit("body"))) & F.json_object_keys(body).isNotNull() & F.try_parse_json(body).isNotNull(), F.lit(False))


def _entries(body: Column) -> Column:
    """The top-level keys of a JSON object with their values, whatever those are."""
    return F.try_variant_get(F.try_parse_json(body), "$", "map<string, variant>")


def _search_values_have_items(body: Column) -> Column:
    return F.coalesce(F.forall(F.map_values(_entries(body)), lambda value: F.coalesce(
        F.array_contains(F.json_object_keys(F.to_json(value)), "items"), F.lit(False))), F.lit(False))


def reject_reason() -> Column:
    """First reason a page cannot be used, or NULL."""
    body = F.col("body")
    keys = F.json_object_keys(body)
    kind = F.col("kind")
    missing = (((kind == "genres") & ~F.array_contains(keys, "genres"))
               | ((kind == "search") & ~_search_values_have_items(body)))
    return (F.when(F.col("status") >= 400, F.lit("http_error"))
            .when(F.col("content_type").isNull()
                  | ~F.col("content_type").contains("application/json"), F.lit("not_json"))
            .when(~_is_one_object(body), F.lit("bad_json"))
            .when(missing, F.lit("missing_key")))


def screen_responses(responses: DataFrame) -> DataFrame:
    """Every page with its endpoint ``kind`` and ``reject_reason``."""
    kinded = responses.withColumn("kind", endpoint_kind())
    return kinded.select("request_id", "page_no", "url", "status", "kind",
                         reject_reason().alias("reject_reason"), "body")


def _consistent_pages(pages: DataFrame, reject_whole_request: bool) -> DataFrame:
    """One row per (request_id, page_no) of requests whose copies agree.

    A request is dropped when one of its pages comes with two different bodies,
    or, with ``reject_whole_request``, when any of its pages is rejected.
    """
    per_page = pages.groupBy("request_id", "page_no").agg(
        F.countDistinct(F.coalesce(F.col("body"), F.lit("\u0000null"))).alias("_bodies"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("_rejected"),
        F.first("body", ignorenulls=True).alias("body"))
    bad = (F.col("_bodies") > 1)
    if reject_whole_request:
        bad = bad | (F.col("_rejected") > 0)
    w = Window.partitionBy("request_id")
    return (per_page.withColumn("_bad", F.max(bad.cast("int")).over(w))
            .where(F.col("_bad") == 0).select("request_id", "page_no", "body"))


def search_items(responses: DataFrame, max_pages: int = 5) -> DataFrame:
    """Items of followed search pages (page_no 1..max_pages), in page then list order.

    Columns: request_id, item_type, item_pos (1-based per request and type),
    item_id, item_name, both NULL for an item that is no object. Items are not
    de-duplicated; empty lists give no rows.
    """
    screened = screen_responses(responses)
    used = screened.where((F.col("kind") == "search") & (F.col("page_no") >= 1)
                          & (F.col("page_no") <= max_pages))
    pages = _consistent_pages(used, reject_whole_request=True)
    typed = pages.select("request_id", "page_no",
                         F.explode(_entries(F.col("body"))).alias("item_type", "_v"))
    items = typed.select("request_id", "page_no", "item_type",
                         F.posexplode(F.try_variant_get("_v", "$.items", "array<variant>")).alias("_pos", "_item"))
    w = Window.partitionBy("request_id", "item_type").orderBy("page_no", "_pos")
    return items.select("request_id", "item_type",
                        F.row_number().over(w).cast("int").alias("item_pos"),
                        F.try_variant_get("_item", "$.id", "string").alias("item_id"),
                        F.try_variant_get("_item", "$.name", "string").alias("item_name"))


def _usable(responses: DataFrame, kind: str) -> DataFrame:
    screened = screen_responses(responses)
    ok = screened.where((F.col("kind") == kind) & F.col("reject_reason").isNull())
    return _consistent_pages(ok, reject_whole_request=False)


def genre_seeds(responses: DataFrame) -> DataFrame:
    """Genre seeds of usable genre-seed pages: (request_id, genre_pos, genre)."""
    pages = _usable(responses, "genres")
    genres = pages.select("request_id", "page_no",
                          F.posexplode(F.from_json("body", GENRES_BODY)["genres"])
                          .alias("_pos", "genre"))
    w = Window.partitionBy("request_id").orderBy("page_no", "_pos")
    return genres.select("request_id", F.row_number().over(w).cast("int").alias("genre_pos"),
                         "genre")


def track_details(responses: DataFrame) -> DataFrame:
    """One row per returned track of usable track-lookup pages.

    item_pos counts list positions from 1, NULL entries included.
    """
    pages = _usable(responses, "tracks")
    tracks = pages.select("request_id", "page_no",
                          F.posexplode(F.try_variant_get(F.try_parse_json("body"), "$.tracks", "array<variant>"))
                          .alias("_pos", "_t"))
    w = Window.partitionBy("request_id").orderBy("page_no", "_pos")
    return (tracks.withColumn("item_pos", F.row_number().over(w).cast("int"))
            .where(F.col("_t").isNotNull() & ~F.is_variant_null("_t"))
            .select("request_id", "item_pos", *[F.try_variant_get("_t", f"$.{name}", kind).alias(column) for name, kind, column in (
                ("id", "string", "track_id"), ("name", "string", "track_name"), ("duration_ms", "int", "duration_ms"),
                ("popularity", "int", "popularity"))]))


# Expected-result SQL (DuckDB, over an ``api_responses`` view) used by the tests.
SCREENED_CTE = r"""
pages AS (
    SELECT *, row_number() OVER () AS rid,
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
               AS is_object
    FROM api_responses
), kinded AS (
    SELECT *, CASE WHEN ends_with(path, '/recommendations/available-genre-seeds') THEN 'genres'
                   WHEN ends_with(path, '/search') THEN 'search'
                   WHEN ends_with(path, '/tracks') THEN 'tracks'
                   ELSE 'other' END AS kind
    FROM pages
), search_values AS (
    SELECT rid, bool_and(coalesce(
               json_type(json_extract(body, '$."' || key || '"')) = 'OBJECT'
               AND list_contains(json_keys(json_extract(body, '$."' || key || '"')), 'items'),
               false)) AS ok
    FROM (SELECT rid, body, unnest(json_keys(body)) AS key FROM kinded
          WHERE kind = 'search' AND is_object)
    GROUP BY rid
), screened AS (
    SELECT k.*, CASE
        WHEN status >= 400 THEN 'http_error'
        WHEN content_type IS NULL OR NOT contains(content_type, 'application/json') THEN 'not_json'
        WHEN NOT is_object THEN 'bad_json'
        WHEN kind = 'genres' AND NOT list_contains(json_keys(body), 'genres') THEN 'missing_key'
        WHEN kind = 'search' AND NOT coalesce(s.ok, true) THEN 'missing_key'
    END AS reject_reason
    FROM kinded k LEFT JOIN search_values s USING (rid)
)"""

RESPONSE_SCREENING_SQL = f"""WITH {SCREENED_CTE}
SELECT request_id, page_no, url, status, kind, reject_reason FROM screened"""


def _search_items_sql(max_pages: int) -> str:
    return f"""WITH {SCREENED_CTE},
used AS (SELECT * FROM screened WHERE kind = 'search' AND page_no BETWEEN 1 AND {max_pages}),
bad_requests AS (
    SELECT request_id FROM used GROUP BY request_id, page_no
    HAVING count(DISTINCT coalesce(body, chr(0))) > 1 OR count(reject_reason) > 0
), good AS (
    SELECT DISTINCT request_id, page_no, body FROM used
    WHERE request_id NOT IN (SELECT request_id FROM bad_requests)
), typed AS (
    SELECT request_id, page_no, key AS item_type,
           json_extract(body, '$."' || key || '".items') AS items
    FROM (SELECT *, unnest(json_keys(body)) AS key FROM good)
), items AS (
    SELECT request_id, page_no, item_type, i AS pos, json_extract(items, '$[' || (i - 1) || ']') AS item
    FROM (SELECT *, unnest(generate_series(1, CAST(json_array_length(items) AS BIGINT))) AS i FROM typed
          WHERE json_array_length(items) > 0)
)
SELECT request_id, item_type,
       CAST(row_number() OVER (PARTITION BY request_id, item_type ORDER BY page_no, pos) AS INTEGER)
           AS item_pos,
       json_extract_string(item, '$.id') AS item_id, json_extract_string(item, '$.name') AS item_name
FROM items"""


SEARCH_ITEMS_FIRST_PAGE_SQL = _search_items_sql(1)
SEARCH_ITEMS_FLATTEN_SQL = _search_items_sql(5)


def _usable_pages_sql(kind: str) -> str:
    return f"""WITH {SCREENED_CTE},
ok AS (SELECT * FROM screened WHERE kind = '{kind}' AND reject_reason IS NULL),
bad_requests AS (
    SELECT request_id FROM ok GROUP BY request_id, page_no
    HAVING count(DISTINCT coalesce(body, chr(0))) > 1
), good AS (
    SELECT DISTINCT request_id, page_no, body FROM ok
    WHERE request_id NOT IN (SELECT request_id FROM bad_requests)
)"""


GENRE_SEEDS_SQL = _usable_pages_sql("genres") + """,
listed AS (
    SELECT request_id, page_no, i AS pos, json_extract_string(body, '$.genres[' || (i - 1) || ']') AS genre
    FROM (SELECT *, unnest(generate_series(1, CAST(json_array_length(body, '$.genres') AS BIGINT))) AS i FROM good
          WHERE json_array_length(body, '$.genres') > 0)
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY page_no, pos) AS INTEGER)
           AS genre_pos, genre
FROM listed"""

TRACK_DETAILS_SQL = _usable_pages_sql("tracks") + """,
listed AS (
    SELECT request_id, page_no, i AS pos, json_extract(body, '$.tracks[' || (i - 1) || ']') AS t
    FROM (SELECT *, unnest(generate_series(1, CAST(json_array_length(body, '$.tracks') AS BIGINT))) AS i FROM good
          WHERE json_type(body, '$.tracks') = 'ARRAY' AND json_array_length(body, '$.tracks') > 0)
), numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY page_no, pos) AS INTEGER)
               AS item_pos
    FROM listed
)
SELECT request_id, item_pos, json_extract_string(t, '$.id') AS track_id,
       json_extract_string(t, '$.name') AS track_name,
       TRY_CAST(json_extract(t, '$.duration_ms') AS INTEGER) AS duration_ms,
       TRY_CAST(json_extract(t, '$.popularity') AS INTEGER) AS popularity
FROM numbered WHERE json_type(t) <> 'NULL'"""
