"""Screening and flattening of landed catalogue pages (bodies are made up)."""

import json

from listenlake.operators import responses

SCHEMA = "request_id bigint, page_no int, url string, status int, content_type string, body string"
API = "https://api.example.test/v1"
JSON = "application/json; charset=utf-8"


def page(request, no, items_by_type, status=200, ctype=JSON, body=None):
    if body is None:
        body = json.dumps({k: {"href": "x", "items": v, "next": None} for k, v in items_by_type.items()})
    return (request, no, f"{API}/search?q=a&offset={no}", status, ctype, body)


def test_screening_reasons(spark):
    rows = [page(1, 1, {"tracks": []}, status=500),
            page(2, 1, {}, body="<html>oops</html>", ctype="text/html"),
            page(3, 1, {}, body='{"tracks": {"items": [1, 2'),
            page(4, 1, {}, body='{"error": {"status": 500}}'),
            (5, 1, f"{API}/recommendations/available-genre-seeds", 200, JSON, '{"nope": []}'),
            (6, 1, f"{API}/tracks?ids=a", 200, JSON, '{"x": 1}'),
            page(7, 1, {"tracks": [{"id": "a", "name": "A"}]}, ctype=None)]
    got = {r.request_id: (r.kind, r.reject_reason) for r in
           responses.screen_responses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("search", "http_error"), 2: ("search", "not_json"),
                   3: ("search", "bad_json"), 4: ("search", "missing_key"),
                   5: ("genres", "missing_key"), 6: ("tracks", None), 7: ("search", "not_json")}


def test_search_flatten_orders_pages_and_types(spark):
    rows = [page(1, n, {"tracks": [{"id": f"t{n}a", "name": "x"}, {"id": f"t{n}b"}],
                        "artists": [] if n == 1 else [{"id": f"a{n}", "name": "y"}]})
            for n in range(1, 7)]
    rows.append(rows[0])  # an identical copy of page 1 counts once
    rows.append(page(2, 1, {"tracks": [{"id": "z"}]}))
    rows.append(page(2, 2, {"tracks": []}, status=429))
    rows.append(page(3, 1, {"tracks": [{"id": "p"}]}))
    rows.append(page(3, 1, {"tracks": [{"id": "q"}]}))  # same page, other body
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in responses.search_items(df, 5).collect())
    tracks = [r for r in got if r[1] == "tracks"]
    assert [r[2:4] for r in tracks] == [(i + 1, f"t{1 + i // 2}{'ab'[i % 2]}") for i in range(10)]
    assert [r[3] for r in got if r[1] == "artists"] == ["a2", "a3", "a4", "a5"]
    assert {r[0] for r in got} == {1}
    first = responses.search_items(df, 1).collect()
    # request 2's rejected page 2 is not used when only first pages count
    assert sorted(r.item_id for r in first) == ["t1a", "t1b", "z"]
    assert [r.item_name for r in first if r.item_id == "t1b"] == [None]


def test_genres_and_track_details(spark):
    rows = [(1, 1, f"{API}/recommendations/available-genre-seeds", 200, JSON,
             '{"genres": ["pop", "Hip Hop ", "k-pop"]}'),
            (1, 1, f"{API}/recommendations/available-genre-seeds", 200, JSON,
             '{"genres": ["pop", "Hip Hop ", "k-pop"]}'),
            (2, 1, f"{API}/recommendations/available-genre-seeds", 200, JSON, '{"genres": ["a"]}'),
            (2, 1, f"{API}/recommendations/available-genre-seeds", 200, JSON, '{"genres": ["b"]}'),
            (3, 1, f"{API}/tracks?ids=a,b,c", 200, JSON,
             '{"tracks": [{"id": "a", "name": "A", "duration_ms": 1000, "popularity": 5}, null, '
             '{"id": "c"}]}'),
            (4, 1, f"{API}/tracks?ids=x", 200, JSON, '{"other": []}')]
    df = spark.createDataFrame(rows, SCHEMA)
    genres = sorted(tuple(r) for r in responses.genre_seeds(df).collect())
    assert genres == [(1, 1, "pop"), (1, 2, "Hip Hop "), (1, 3, "k-pop")]
    tracks = sorted(tuple(r) for r in responses.track_details(df).collect())
    assert tracks == [(3, 1, "a", "A", 1000, 5), (3, 3, "c", None, None, None)]


def test_odd_bodies(spark):
    whole = '{"tracks": {"items": [{"id": "a", "name": "A"}]}}'
    bodies = [whole + " trailing", whole + whole, json.dumps({"tracks": whole}), "[1]", '{"tracks": null}', whole,
              json.dumps({"tracks": {"items": ["x", {"id": "b"}, None, {"id": 7, "name": "C"}]}, "albums": {"items": None}})]
    pages = spark.createDataFrame([page(at, 1, {}, body=body) for at, body in enumerate(bodies)], SCHEMA)
    reasons = {row.request_id: row.reject_reason for row in responses.screen_responses(pages).collect()}
    assert [reasons[at] for at in range(7)] == ["bad_json", "bad_json", "missing_key", "bad_json", "missing_key", None, None]
    items = [tuple(row) for row in responses.search_items(pages).orderBy("request_id", "item_pos").collect()]
    assert items == [(5, "tracks", 1, "a", "A"), (6, "tracks", 1, None, None), (6, "tracks", 2, "b", None),
                     (6, "tracks", 3, None, None), (6, "tracks", 4, "7", "C")]


def test_track_details_keep_what_is_right(spark):
    body = json.dumps({"tracks": [{"id": "a", "name": "A", "duration_ms": 5}, None, 3, {"id": "b", "duration_ms": "long", "popularity": 9}]})
    pages = spark.createDataFrame([(1, 1, f"{API}/tracks?ids=a", 200, JSON, body)], SCHEMA)
    found = [tuple(row) for row in responses.track_details(pages).orderBy("item_pos").collect()]
    assert found == [(1, 1, "a", "A", 5, None), (1, 3, None, None, None, None), (1, 4, "b", None, None, 9)]
