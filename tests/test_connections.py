from __future__ import annotations

from contrail.operators.connections import MISSED_CONNECTIONS_SQL, missed_connections
from tests.helpers import duck_over_df, flights_from, rows_of


def leg(origin, destination, leaves, due, late_out=0, late_in=0, **other) -> dict:
    return {
        "YEAR": 2021, "MONTH": 3, "DAY": 31, "AIRLINE": "AA", "ORIGIN_AIRPORT": origin, "DESTINATION_AIRPORT": destination,
        "SCHEDULED_DEPARTURE": leaves, "SCHEDULED_ARRIVAL": due, "DEPARTURE_DELAY": late_out, "ARRIVAL_DELAY": late_in,
    } | other


def test_connections_at_the_limits(spark):
    into = leg("A", "H", 800, 1000, late_in=31)
    out = [leg("H", "B", t, 1500) for t in (1029, 1030, 1031, 1300, 1301)]
    # From 30 to 180 minutes: three connections. The first is missed by a minute; arriving as it leaves is not.
    assert rows_of(missed_connections(flights_from(spark, [into, *out]))) == [("AA", "H", 3, 1)]


def test_odd_flights(spark):
    rows = [
        leg("A", "H", 2200, 30, late_in=100),  # due the next day
        leg("H", "B", 110, 300, DAY=1, MONTH=4),
        leg("H", "B", 110, 300, DAY=1, MONTH=4),  # a repeat
        leg("H", "C", 110, 300, DAY=1, MONTH=4),
        leg("H", "D", 110, 300, DAY=1, MONTH=4, AIRLINE="aa"),
        leg("H", "E", 170, 300, DAY=1, MONTH=4),  # no such clock time
        leg("H", "E", 110, 300, DAY=31, MONTH=4),  # no such date
        leg("H", "E", 110, None, DAY=1, MONTH=4, ARRIVAL_DELAY=None),  # diverted, but it left
        leg("H", "E", 110, 300, DAY=1, MONTH=4, DEPARTURE_DELAY=None),
        leg("A", None, 2200, 30),
        leg(None, "B", 110, 300, DAY=1, MONTH=4),
        leg("A", "H", 2200, 30, AIRLINE=None),
        leg("H", "B", 110, 300, AIRLINE=None, DAY=1, MONTH=4),
    ]
    flights = flights_from(spark, rows)
    assert rows_of(missed_connections(flights)) == [("AA", "H", 3, 3)] == duck_over_df(MISSED_CONNECTIONS_SQL, flights=flights)
    assert missed_connections(flights.limit(0)).count() == 0
