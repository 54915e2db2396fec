"""Message decoding and quarantine reasons on made-up landed messages."""

from datetime import datetime, timezone

from tickstats.operators import messages as msg

AT = datetime(2025, 3, 3, 0, 1, 0, tzinfo=timezone.utc)

# Landed statistics messages made up for the test.
VALUES = [
    (1, '{"timestamp":"2025-03-03T00:01:00.000Z","symbol":"A","stats":[{"window":"30s","avg_price":1.5,"std_price":0.1},{"window":"1m","avg_price":1.4}]}', None, 2),
    (2, '{"timestamp":"2025-03-03T00:01:00.123456+00:00","symbol":"A","stats":[{"window":"2h","avg_price":1}]}', None, 1),
    (3, '{"timestamp":"2025-03-03 00:01:00","symbol":"A","stats":[]}', None, 0),
    (4, '{"timestamp":"2025-03-03T00:01:00","symbol":"A","stats":[{"window":"30s"}]}', "bad_timestamp", 0),
    (5, '{"timestamp":"2025-03-03T00:01:00.000Z","symbol":null,"stats":[]}', "bad_symbol", 0),
    (6, '{"timestamp":"2025-03-03T00:01:00.000Z","symbol":"A","stats":{}}', "bad_array", 0),
    (7, '{"timestamp":"2025-03-03T00:01:00.000Z","symbol":"A","sta', "malformed", 0),
    (8, None, "null_value", 0),
    (9, '{"symbol":"A","stats":[]}', "bad_timestamp", 0),
    (10, '{"timestamp":"2025-03-03T00:01:00.000Z","symbol":"A","stats":[5,{"window":1},{"window":" 1m"}]}', None, 1),
]


def messages(spark):
    rows = [(mid, 0, mid, AT, v) for mid, v, _, _ in VALUES]
    return spark.createDataFrame(rows, "msg_id long, topic_partition int, topic_offset long, arrival_time timestamp, value string")


def test_reasons(spark):
    got = {r["msg_id"]: r["reason"] for r in msg.classify_messages(messages(spark), msg.STATS_FIELD).collect()}
    assert got == {mid: reason for mid, _, reason, _ in VALUES}


def test_entries(spark):
    rows = msg.decode_stats(messages(spark)).collect()
    per = {}
    for r in rows:
        per[r["msg_id"]] = per.get(r["msg_id"], 0) + 1
    assert per == {mid: n for mid, _, _, n in VALUES if n}
    first = {r["window"]: r for r in rows if r["msg_id"] == 1}
    assert first["1m"]["std_price"] is None and first["30s"]["std_price"] == 0.1
    assert {r["window"] for r in msg.known_labels(msg.decode_stats(messages(spark))).collect()} == {"30s", "1m"}
