"""Schedule jobs on small tables made up for the tests: clock and calendar borders, and unusable aircraft codes."""

import datetime

import pytest

from compare import assert_same
from flightcast.jobs import schedule
from flightcast.schemas import FLIGHTS, FLIGHTS_TEST, PASSENGERS, WEATHER

DAY = datetime.date(2020, 3, 1)


@pytest.fixture
def folder(spark, tmp_path):
    def write(**tables):
        schemas = {"flights": FLIGHTS, "flights_test": FLIGHTS_TEST, "weather": WEATHER, "passengers": PASSENGERS}
        for name, schema in schemas.items():
            rows = [tuple(row.get(c) for c in schema.fieldNames()) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def _leg(number, origin, dest, dep, arr, delay=None, tail="N1"):
    return dict(fl_date=DAY, mkt_carrier_fl_num=number, origin_airport_id=origin, dest_airport_id=dest, crs_dep_time=dep,
                crs_arr_time=arr, arr_delay=delay, tail_num=tail)


def test_turnaround_follows_local_clocks(spark, folder):
    flights = [
        _leg(1, 10, 20, 800, 900, 5.0), _leg(2, 10, 20, 830, 900, 15.0),  # both arrive at 9:00
        _leg(3, 30, 20, 1000, 955, 40.0),  # flies west: arrives before it departs, by local clocks
        _leg(4, 20, 40, 900, 1100), _leg(5, 20, 40, 1000, 1200), _leg(6, 20, 40, 1001, 1200), _leg(7, 20, 40, 2400, 100),
        _leg(8, 20, 40, 815, 1200), _leg(9, 20, 40, 1075, 1200), _leg(10, 10, 20, 700, 800, 9.0, " "), _leg(11, 20, 40, 900, 1000, None, " "),
    ]
    path = folder(flights=flights, flights_test=[_leg(12, 20, 40, 930, 1100)])
    got = {r.mkt_carrier_fl_num: (r.turn_minutes, r.inbound_arr_delay) for r in schedule.aircraft_turnaround(spark, path).collect()}
    assert len(got) == 12
    assert got[4] == (0, 10.0) and got[5] == (60, 10.0) and got[6] == (6, 40.0) and got[7] == (845, 40.0) and got[12] == (30, 10.0)
    assert got[8] == got[9] == got[11] == got[1] == (None, None)
    assert_same(schedule.aircraft_turnaround(spark, path), schedule.AIRCRAFT_TURNAROUND_SQL, path)


def test_expected_weather_at_calendar_borders(spark, folder):
    date = datetime.date
    asked = [dict(fl_date=d, origin_city_name="A", dest_city_name="B") for d in (date(2020, 2, 29), date(2020, 1, 2), date(2019, 12, 30))]
    days = [date(2019, 2, 21), date(2019, 2, 20), date(2019, 3, 7), date(2019, 3, 8), date(2016, 3, 7), date(2016, 3, 8),
            date(2018, 12, 26), date(2018, 12, 25), date(2019, 1, 6), date(2020, 2, 28), date(2019, 12, 29)]
    weather = [dict(fl_date=d, city_name="A", wspd=float(i), conditions="Rain, Overcast" if i % 2 else None) for i, d in enumerate(days)]
    path = folder(flights=asked, weather=weather)
    got = {(r.fl_date, r.city_name): r.n_days for r in schedule.expected_weather(spark, path).collect()}
    assert got[date(2020, 2, 29), "A"] == 3  # 21 February to 7 March 2019, and 7 March 2016
    assert got[date(2020, 1, 2), "A"] == 2 and got[date(2019, 12, 30), "A"] == 3 and got[date(2020, 1, 2), "B"] == 0
    assert_same(schedule.expected_weather(spark, path), schedule.EXPECTED_WEATHER_SQL, path)


def test_risk_uses_the_closest_level_with_enough_flights(spark, folder):
    def past(n, **columns):
        return [dict(fl_date=datetime.date(2020, 2, 20), arr_delay=float(i), mkt_unique_carrier="X", **columns) for i in range(n)]

    flights = past(30, mkt_carrier_fl_num=1, origin_airport_id=1, dest_airport_id=2) + past(
        29, mkt_carrier_fl_num=2, origin_airport_id=1, dest_airport_id=2) + past(29, mkt_carrier_fl_num=3, origin_airport_id=3, dest_airport_id=4)
    late = [dict(r, fl_date=datetime.date(2020, 2, 24), arr_delay=900.0) for r in flights]  # less than a week before
    asked = [dict(fl_date=DAY, mkt_unique_carrier="X", mkt_carrier_fl_num=n, origin_airport_id=o, dest_airport_id=d)
             for n, o, d in [(1, 1, 2), (2, 1, 2), (1, 1, 9), (3, 3, 4), (None, None, None)]]
    path = folder(flights=flights + late, flights_test=asked)
    got = schedule.schedule_delay_risk(spark, path).collect()
    assert sorted((r.level, r.n_past) for r in got) == [("all", 88), ("all", 88), ("flight", 30), ("origin", 59), ("route", 59)]
    assert next(r.median_delay for r in got if r.level == "flight") == 14.5


def test_empty_tables(spark, folder):
    path = folder()
    assert [(r.n_checked, r.n_failed) for r in schedule.audit_flight_times(spark, path).collect()] == [(0, 0)] * 6
    for job in (schedule.aircraft_turnaround, schedule.expected_weather, schedule.route_load_history, schedule.schedule_delay_risk):
        assert job(spark, path).count() == 0
