"""How far cars must at least drive empty to be back where riders board.

Trips are summed to the zone pairs and zones of each provider and day. One day's
balance is a few dozen zones, so each day is solved on its own, however many trips it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.geometry import EARTH_RADIUS_MILES, haversine_miles
from tripmart.sources.files import stored

DAY = ["provider", "trip_date"]


def least_miles(spare: np.ndarray, lacking: np.ndarray, miles: np.ndarray) -> float:
    """The smallest total distance that takes all spare cars (per row) to where cars are lacking (per column).

    Cars go one shipment at a time along the shortest way that is left, which
    may reroute earlier shipments. Prices per row and column keep every remaining way's length at 0 or more.
    """
    spare, lacking, moved = spare.copy(), lacking.copy(), np.zeros(miles.shape, dtype=np.int64)
    row_price, column_price = np.zeros(len(spare)), np.zeros(len(lacking))
    for start in range(len(spare)):
        while spare[start]:
            reach, came_from = miles[start] - row_price[start] - column_price, np.full(len(lacking), start)
            rows, columns = {start: (0.0, -1)}, []
            while True:
                open_reach = reach.copy()
                open_reach[columns] = np.inf
                end = int(open_reach.argmin())
                if lacking[end]:
                    break
                columns.append(end)
                for row in np.flatnonzero(moved[:, end]):
                    if row not in rows:
                        rows[row] = (reach[end], end)
                        onward = reach[end] + miles[row] - row_price[row] - column_price
                        onward[columns] = np.inf
                        came_from[onward < reach] = row
                        reach = np.minimum(reach, onward)
            length = reach[end]
            for row, (at, _) in rows.items():
                row_price[row] += length - at
            column_price[columns] -= length - reach[columns]
            way, column = [], end
            while column >= 0:
                row = came_from[column]
                way.append((row, column))
                column = rows[row][1]
            cars = min([spare[start], lacking[end]] + [moved[row, column] for (row, _), (_, column) in zip(way, way[1:])])
            for row, column in way:
                moved[row, column] += cars
            for (row, _), (_, column) in zip(way, way[1:]):
                moved[row, column] -= cars
            spare[start] -= cars
            lacking[end] -= cars
    return float((moved * miles).sum())


def miles_between(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle miles from every zone (lat, lon in degrees) of a to every zone of b."""
    (lat1, lon1), (lat2, lon2) = (np.radians(x[["lat", "lon"]].to_numpy().T) for x in (a, b))
    lat, lon = lat2 - lat1[:, None], lon2 - lon1[:, None]
    h = np.sin(lat / 2) ** 2 + np.cos(lat1)[:, None] * np.cos(lat2) * np.sin(lon / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.minimum(1, np.sqrt(h)))


def day_returns(zones: pd.DataFrame) -> pd.DataFrame:
    """Cars that have to move, and their least total distance, from the balance of each zone on one day."""
    spare, lacking = zones[zones["balance"] > 0], zones[zones["balance"] < 0]
    miles = least_miles(spare["balance"].to_numpy(), -lacking["balance"].to_numpy(), miles_between(spare, lacking))
    return zones[DAY].head(1).assign(cars_moved=spare["balance"].sum(), empty_miles=miles)


def empty_return_miles(scoped: DataFrame) -> DataFrame:
    """Per provider and day: trips, cars left in zones with more dropoffs than pickups, miles ridden and least miles back.

    Miles are straight lines between zone centroids, 0 within a zone. Trips with an end that has no coordinates are left out.
    """
    start, end = (F.struct(F.col(f"{e}Zone").alias("zone"), F.col(f"{e}Lat").alias("lat"), F.col(f"{e}Lon").alias("lon")) for e in ("PU", "DO"))
    day = F.to_date("tpep_pickup_datetime").alias("trip_date")
    located = scoped.where("PULat is not null and PULon is not null and DOLat is not null and DOLon is not null")
    pairs = stored(located.groupBy("provider", day, start.alias("a"), end.alias("b")).agg(F.count("*").alias("n")), "daily-zone-pairs")
    miles = F.when(F.col("a.zone") == F.col("b.zone"), 0.0).otherwise(haversine_miles(*(F.col(c) for c in ("a.lat", "a.lon", "b.lat", "b.lon"))))
    days = pairs.groupBy(*DAY).agg(F.sum("n").alias("trip_count"), F.sum(F.col("n") * miles).alias("ridden_miles"))
    ends = F.explode(F.array(F.struct(F.col("b").alias("at"), F.col("n").alias("cars")), F.struct(F.col("a").alias("at"), (-F.col("n")).alias("cars"))))
    zones = pairs.select(*DAY, ends.alias("e")).groupBy(*DAY, "e.at").agg(F.sum("e.cars").alias("balance")).where("balance <> 0")
    schema = "provider string, trip_date date, cars_moved bigint, empty_miles double"
    returns = zones.select(*DAY, "at.lat", "at.lon", "balance").groupBy(*DAY).applyInPandas(day_returns, schema)
    moved, empty = F.coalesce("cars_moved", F.lit(0)).alias("cars_moved"), F.coalesce("empty_miles", F.lit(0.0)).alias("empty_miles")
    return days.join(returns, DAY, "left").select(*DAY, "trip_count", moved, "ridden_miles", empty)
