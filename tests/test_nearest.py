"""Trips without zone ids take the nearest zone in reach."""

from cabspark.operators.nearest import assign_zones
from tests.compare import TRIPS_SCHEMA


def test_nearest_zone_by_hand(spark):
    zones = spark.createDataFrame(
        [(0.0, 0.0, 9), (0.0, 0.0, 4), (0.02, 0.0, 5), (179.99, 0.0, 6), (None, 1.0, 7), (10.0, 90.0, 8)],
        "x double, y double, locationid bigint",
    )
    cases = [  # start_lon, start_lat, zone id before and after
        (0.001, 0.0, None, 4),  # two zones at one place: the smaller id
        (0.019, 0.0, None, 5),
        (0.001, 0.0, 77, 77),  # an id that is there stays
        (-179.99, 0.0, None, 6),  # across the date line
        (200.0, 89.99, None, 8),  # over the pole
        (0.0, 0.05, None, None),  # 5.6 km away
        (None, 0.0, None, None),
        (float("nan"), 0.0, None, None),
    ]
    rows = [(None, None, i, None, lon, lat, None, None, before, None, None, None) for i, (lon, lat, before, _) in enumerate(cases)]
    found = assign_zones(spark.createDataFrame(rows, TRIPS_SCHEMA), zones).collect()
    assert {r.passenger_count: r.pulocationid for r in found} == {i: c[3] for i, c in enumerate(cases)}
    assert len(found) == len(cases) and all(r.dolocationid is None for r in found)
