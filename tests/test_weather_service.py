"""Parsing stored weather-service answers, request lists and the newest-answer merge."""

import datetime as dt

from flightcast.operators.enrich import clean_weather
from flightcast.sources import weather_service as ws

D = dt.date
T = dt.datetime

# Answers made up for the test: good, typed oddly, errors, empty, malformed.
PAYLOADS = [
    (1, '{"locations": {"Z, AA": {"values": [{"wspd": 10.5, "visibility": 9, "weathertype": "w", '
        '"conditions": "Rain, Overcast"}, {"wspd": 99}]}, "A, AA": {"values": [{"wspd": 1}]}}}'),
    (2, '{"locations": {"Z, AA": {"values": [{"wspd": "10", "visibility": null, "conditions": 3}]}}}'),
    (3, '{"errorCode": 999, "message": "limit"}'),
    (4, '{"locations": {}}'),
    (5, '{"locations": {"Z, AA": {"values": []}}}'),
    (6, '<html>502</html>'),
    (7, '{"locations": {"Z, AA": {"values": [{"wspd": 1.0'),
]


def _responses(spark, rows):
    return spark.createDataFrame(
        [(rid, "Z, AA", D(2020, 1, 1), T(2020, 1, 2, 0, 0, rid), p) for rid, p in rows],
        "request_id bigint, city_name string, fl_date date, requested_at timestamp, payload string")


def test_parse_rules(spark):
    got = {r["request_id"]: r for r in ws.parse_responses(_responses(spark, PAYLOADS)).collect()}
    assert got[1]["parsed"] and got[1]["wspd"] == 10.5 and got[1]["visibility"] == 9.0
    assert got[1]["conditions"] == "Rain, Overcast" and got[1]["weathertype"] == "w"
    assert got[2]["parsed"] and got[2]["wspd"] is None and got[2]["visibility"] is None
    assert got[2]["conditions"] is None
    for rid in (3, 4, 5, 6, 7):
        assert not got[rid]["parsed"] and got[rid]["wspd"] is None


def test_newest_usable_answer_wins(spark):
    rows = [(1, '{"locations": {"Z, AA": {"values": [{"wspd": 1, "conditions": "Clear"}]}}}'),
            (2, '{"locations": {"Z, AA": {"values": [{"wspd": 2, "conditions": " "}]}}}'),
            (3, '{"errorCode": 1}')]
    parsed = ws.parse_responses(_responses(spark, rows))
    weather = spark.createDataFrame([(D(2020, 1, 1), "Z, AA", 9.0, 9.0, None, "Snow"),
                                     (D(2020, 1, 2), "Z, AA", 8.0, 8.0, None, "Rain")],
                                    "fl_date date, city_name string, wspd double, visibility double, "
                                    "weathertype string, conditions string")
    clean, _ = clean_weather(weather)
    merged = {(r["fl_date"], r["source"]): r for r in ws.upsert_weather(clean, parsed).collect()}
    assert merged[(D(2020, 1, 1), "response")]["wspd"] == 2.0
    assert merged[(D(2020, 1, 1), "response")]["conditions"] is None
    assert merged[(D(2020, 1, 2), "weather")]["wspd"] == 8.0
    assert len(merged) == 2


def test_requests_skip_covered_pairs(spark):
    pairs = spark.createDataFrame([(D(2020, 1, 1), "Z, AA"), (D(2020, 1, 2), "Z, AA"), (D(2020, 1, 3), "Z, AA")],
                                  "fl_date date, city_name string")
    weather = spark.createDataFrame([(D(2020, 1, 2), "Z, AA", None, None, None, None)],
                                    "fl_date date, city_name string, wspd double, visibility double, "
                                    "weathertype string, conditions string")
    parsed = ws.parse_responses(_responses(spark, [(1, PAYLOADS[0][1])]))
    req = ws.missing_requests(pairs, weather, parsed).collect()
    assert [r["fl_date"] for r in req] == [D(2020, 1, 3)]
    r = req[0]
    assert (r["start_datetime"], r["end_datetime"], r["aggregate_hours"], r["unit_group"]) == \
        ("2020-01-03T00:00:00", "2020-01-03T23:59:00", 24, "metric")


def test_conflicting_city_days_are_set_aside(spark):
    weather = spark.createDataFrame(
        [(D(2020, 1, 1), "A", 1.0, None, None, "Rain"), (D(2020, 1, 1), "A", 1.0, None, None, "Rain"),
         (D(2020, 1, 2), "A", 1.0, None, None, "Rain"), (D(2020, 1, 2), "A", 2.0, None, None, "Rain"),
         (D(2020, 1, 3), "A", None, None, None, "")],
        "fl_date date, city_name string, wspd double, visibility double, weathertype string, conditions string")
    clean, conflicts = clean_weather(weather)
    assert sorted(r["fl_date"] for r in clean.collect()) == [D(2020, 1, 1), D(2020, 1, 3)]
    assert clean.where("fl_date = '2020-01-03'").first()["conditions"] is None
    assert conflicts.count() == 2


def test_invalid_answers_are_not_parsed(spark):
    good = '{"locations": {"A": {"values": [{"wspd": 1.5}]}}}'
    # Made-up answers that resemble a valid one.
    bad = [good + " trailing", good + good, good.replace('"', "'"), good[:-1], '{"locations": "A"}', None, "",
           '{"locations": {"A": {"values": "[1]"}}}', '{"locations": {"A": {"values": {"wspd": 1}}}}', f"{good}, 1"]
    rows = [(i, "A", None, None, text) for i, text in enumerate([good, *bad])]
    df = spark.createDataFrame(rows, "request_id bigint, city_name string, fl_date date, requested_at timestamp, payload string")
    assert {r.request_id for r in ws.parse_responses(df).where("parsed").collect()} == {0}
