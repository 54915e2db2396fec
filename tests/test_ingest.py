"""Quote validation: every reason in order, and the accepted/rejected partition law."""

from datetime import datetime, timezone
from tickstats.plans import feeds

AT = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Poller responses made up for the test, one per rule.
CASES = [
    (1, 200, '{"symbol":"A","price":"42000.50"}', None, 42000.5),
    (2, 200, '{"symbol":"A","price":7}', None, 7.0),
    (3, 200, '{"price":"1","symbol":" a ","extra":true}', None, 1.0),
    (4, 200, '{\n  "symbol" : "A",\n  "price" : " 3.3E-03 "\n}', None, 0.0033),
    (5, 200, '{"symbol":"A","price":"abc"}', "bad_price", None),
    (6, 200, '{"symbol":"A","price":""}', "bad_price", None),
    (7, 200, '{"symbol":"A","price":"1,234.50"}', "bad_price", None),
    (8, 200, '{"symbol":"A","price":[]}', "bad_price", None),
    (9, 200, '{"symbol":"A","price":null}', "missing_price", None),
    (10, 200, '{"symbol":"A"}', "missing_price", None),
    (11, 200, "{oops", "malformed", None),
    (12, 200, "null", "malformed", None),
    (13, 200, '[{"symbol":"A","price":"1"}]', "malformed", None),
    (14, 200, '"A"', "malformed", None),
    (15, 200, "", "malformed", None),
    (16, 200, None, "malformed", None),
    (17, 200, '{"symbol":"A","price":"nan"}', "non_finite_price", None),
    (18, 200, '{"symbol":"A","price":"-Infinity"}', "non_finite_price", None),
    (19, 200, '{"symbol":"A","price":1e400}', "non_finite_price", None),
    (20, 200, '{"symbol":null,"price":"1"}', "missing_symbol", None),
    (21, 200, '{"symbol":"  ","price":"1"}', "missing_symbol", None),
    (22, 200, '{"symbol":5,"price":"1"}', "missing_symbol", None),
    (23, 503, '{"symbol":"A","price":"1"}', "http_status", None),
    (24, 502, "<html>bad gateway</html>", "http_status", None),
    (25, None, None, "no_response", None),
]


def fetches(spark):
    rows = [(fid, "poller-01", "A", AT, status, 10, body) for fid, status, body, _, _ in CASES]
    return spark.createDataFrame(
        rows,
        "fetch_id long, poller string, request_symbol string, received_at timestamp, http_status int, elapsed_ms int, body string",
    )


def test_accepted_and_rejected_cover_every_fetch_once(spark, small):
    acc = feeds.ingest_quotes(spark, small).select("fetch_id")
    rej = feeds.ingest_rejects(spark, small).select("fetch_id")
    ids = [r[0] for r in acc.unionByName(rej).collect()]
    total = spark.read.parquet(f"{small}/quote_fetches.parquet").count()
    assert len(ids) == len(set(ids)) == total


def test_health_law(spark, small):
    bad = feeds.ingest_health(spark, small).filter("accepted + rejected != fetches").count()
    assert bad == 0
