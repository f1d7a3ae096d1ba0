"""The airline jobs on hand-built inputs: the brief's sample and edge cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.plans.delay_rating import (
    delay_rating_correlation, delay_rating_summary, rating_by_delay_band,
)
from aerolake.plans.occupancy import occupancy_all, occupancy_booked, route_occupancy

D = dt.date(2025, 1, 1)


@pytest.fixture
def sample(spark):
    # Made-up flights, passengers and ratings for the test.
    flights = spark.createDataFrame([
        ("AA101", "JFK", "LAX", D, 200), ("AA102", "LAX", "ORD", D, 180),
        ("AA103", "ORD", "MIA", D, 150), ("AA104", "MIA", "JFK", D, 120)], schemas.FLIGHTS)
    passengers = spark.createDataFrame([
        (1, "AA101", "Ana", "ESP", 100, None), (2, "AA101", "Ben", "USA", 100, None),
        (3, "AA102", "Cai", "CHN", 100, None), (4, "AA103", "Dov", "ISR", 100, None),
        (5, "AA103", "Eva", "DEU", 100, None), (6, "AA104", "Fay", "GBR", 100, None)],
        schemas.PASSENGERS)
    delays = spark.createDataFrame([
        ("AA101", "JFK", "LAX", 30), ("AA102", "LAX", "ORD", 0),
        ("AA103", "ORD", "MIA", 45), ("AA104", "MIA", "JFK", 10)], schemas.FLIGHT_DELAYS)
    feedback = spark.createDataFrame([
        (1, "AA101", "C1", 4, dt.datetime(2025, 1, 2), None),
        (2, "AA101", "C2", 3, dt.datetime(2025, 1, 2), None),
        (3, "AA102", "C3", 5, dt.datetime(2025, 1, 2), None),
        (4, "AA103", "C4", 2, dt.datetime(2025, 1, 2), None),
        (5, "AA103", "C5", 3, dt.datetime(2025, 1, 2), None),
        (6, "AA104", "C6", 5, dt.datetime(2025, 1, 2), None)], schemas.FEEDBACK)
    return flights, passengers, delays, feedback


def by_flight(df, *cols):
    return {r["flight_number"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_golden_occupancy(sample):
    flights, passengers, _, _ = sample
    rounded = by_flight(occupancy_all(flights, passengers), "passenger_count", "occupancy_rate")
    assert rounded == {"AA101": (2, 1.0), "AA102": (1, 0.56), "AA103": (2, 1.33), "AA104": (1, 0.83)}
    raw = by_flight(occupancy_booked(flights, passengers), "occupancy_rate")
    assert raw == {"AA101": (1.0,), "AA102": (0.5555555555555556,),
                   "AA103": (1.3333333333333335,), "AA104": (0.8333333333333334,)}


def test_golden_summary(sample):
    _, _, delays, feedback = sample
    got = by_flight(delay_rating_summary(delays, feedback), "average_delay", "average_rating")
    assert got == {"AA101": (30.0, 3.5), "AA102": (0.0, 5.0), "AA103": (45.0, 2.5),
                   "AA104": (10.0, 5.0)}


def test_occupancy_edge_cases(spark):
    flights = spark.createDataFrame([
        ("EMPTY", "A", "B", D, 100), ("NULLCAP", "A", "B", D, None), ("ZERO", "A", "B", D, 0),
        ("OVER", "A", "B", D, 2), ("TIE", "A", "B", D, 800), ("ORDER", "A", "B", D, 160),
        (None, "A", "B", D, 100), ("ZERO", "A", "B", D, 0)], schemas.FLIGHTS)
    bookings = (["NULLCAP", "ZERO", "TIE"] + ["OVER"] * 3 + ["ORDER"] * 23 + [None, "UNKNOWN", "zero "])
    passengers = spark.createDataFrame(
        [(i, f, "n", "X", 1, None) for i, f in enumerate(bookings)], schemas.PASSENGERS)
    rows = occupancy_all(flights, passengers).collect()
    assert len(rows) == 8  # one per schedule row, repeats kept
    got = {(r["flight_number"], r["capacity"], r["passenger_count"], r["occupancy_rate"]) for r in rows}
    assert got == {("EMPTY", 100, 0, 0.0), ("NULLCAP", 0, 1, 0.0), ("ZERO", 0, 1, 0.0),
                   ("OVER", 2, 3, 150.0), ("TIE", 800, 1, 0.13), ("ORDER", 160, 23, 14.37),
                   (None, 100, 0, 0.0)}
    booked = {(r["flight_number"], r["capacity"], r["passenger_count"], r["occupancy_rate"])
              for r in occupancy_booked(flights, passengers).collect()}
    assert booked == {("NULLCAP", None, 1, 0.0), ("ZERO", 0, 1, float("inf")),
                      ("OVER", 2, 3, 150.0), ("TIE", 800, 1, 0.125),
                      ("ORDER", 160, 23, 14.374999999999998)}


def test_booked_rows_are_all_rows_with_bookings(spark, small_dir):
    from aerolake.sources.tables import read_table

    flights, passengers = read_table(spark, small_dir, "flights"), read_table(spark, small_dir, "passengers")
    booked = occupancy_booked(flights, passengers).select("flight_number", "date", "passenger_count")
    every = (occupancy_all(flights, passengers).where(F.col("passenger_count") > 0)
             .select("flight_number", "date", "passenger_count"))
    assert booked.exceptAll(every).count() == 0 and every.exceptAll(booked).count() == 0


def test_summary_edge_cases(spark):
    delays = spark.createDataFrame([
        ("R", "A", "B", 10), ("R", "A", "B", 20), ("R", "A", "B", None), ("N", "A", "B", 5),
        ("M", "A", "B", None), (None, "A", "B", 7)], schemas.FLIGHT_DELAYS)
    feedback = spark.createDataFrame([
        (1, "R", "C", 1, dt.datetime(2025, 1, 1), None), (2, "R", "C", 2, dt.datetime(2025, 1, 1), None),
        (3, "M", "C", None, dt.datetime(2025, 1, 1), None), (4, None, "C", 4, dt.datetime(2025, 1, 1), None)],
        schemas.FEEDBACK)
    rows = [(r["flight_number"], r["average_delay"], r["average_rating"])
            for r in delay_rating_summary(delays, feedback).collect()]
    assert sorted(rows, key=repr) == sorted([
        ("R", 15.0, 1.5), ("R", 15.0, 1.5), ("R", 15.0, 1.5), ("N", 5.0, None),
        ("M", None, None), (None, None, None)], key=repr)


def test_correlation_and_bands(spark):
    delays = spark.createDataFrame([("A", "x", "y", 0), ("B", "x", "y", 10), ("C", "x", "y", 90)],
                                   schemas.FLIGHT_DELAYS)
    fb = [(i, f, "C", r, dt.datetime(2025, 1, 1), None)
          for i, (f, r) in enumerate([("A", 5), ("B", 4), ("C", 1), ("C", 9), ("C", None)])]
    feedback = spark.createDataFrame(fb, schemas.FEEDBACK)
    corr = delay_rating_correlation(delays, feedback).first()
    # Means per flight: delays 0, 10, 90; ratings 5, 4 and (1 + 9) / 2 = 5 (no range check).
    expected = float(np.corrcoef([0, 10, 90], [5, 4, 5])[0, 1])
    assert corr["flight_numbers"] == 3 and corr["correlation"] == pytest.approx(expected)
    bands = {r["band"]: (r["feedback_rows"], r["average_rating"])
             for r in rating_by_delay_band(delays, feedback).collect()}
    assert bands == {"on_time": (1, 5.0), "1_15": (1, 4.0), "over_60": (1, 1.0)}
    single = delay_rating_correlation(delays.where("flight_number = 'A'"), feedback).first()
    assert single["flight_numbers"] == 1 and single["correlation"] is None


def test_route_occupancy(sample):
    flights, passengers, _, _ = sample
    routes = route_occupancy(occupancy_all(flights, passengers)).collect()
    assert sum(r["bookings"] for r in routes) == 6 and len(routes) == 4
