"""Views of the daily table in space: neighbouring stations and the air between them."""

from __future__ import annotations

from itertools import product
from math import degrees, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.expressions import is_finite, pearson
from airshed.operators.groups import linked_groups, stored
from airshed.operators.selection import period_rows
from airshed.operators.statistics import PM10_DAILY_LIMIT

#: Radius of the sphere on which distances are measured, in metres.
EARTH_RADIUS = 6_371_000.0


def metres_between(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance of two positions given in degrees (haversine formula)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half_lat, half_lon = F.sin((a - b) / 2), F.sin((F.radians(lon_a) - F.radians(lon_b)) / 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(half_lat * half_lat + F.cos(a) * F.cos(b) * half_lon * half_lon)))


def _placed(daily: DataFrame) -> DataFrame:
    return daily.where(is_finite("lat") & is_finite("lon") & is_finite("avg_PM2_5"))


def _near_pairs(stations: DataFrame, distance: float) -> DataFrame:
    """Pairs of stations at most ``distance`` metres apart, each in both orders and with itself.

    Space is cut into cubes with edges of that length.  Stations that near lie in the
    same cube or in neighbouring ones, at any latitude, so each is compared with those
    of 27 cubes only.
    """
    lat, lon, edge = F.radians("lat"), F.radians("lon"), max(distance, 1.0) * 1.000001
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    placed = stations.select("location", "lat", "lon", *[F.floor(x * EARTH_RADIUS / edge).alias(c) for c, x in zip("xyz", axes)])
    steps = F.array(*[F.struct(*[F.lit(s).alias(f"d{c}") for c, s in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)])
    a = placed.select(*[F.col(c).alias(f"{c}_a") for c in ("location", "lat", "lon")], "x", "y", "z")
    b = (placed.select("*", F.inline(steps))
         .select(*[F.col(c).alias(f"{c}_b") for c in ("location", "lat", "lon")], *[(F.col(c) + F.col(f"d{c}")).alias(c) for c in "xyz"]))
    return (a.join(b, ["x", "y", "z"]).drop("x", "y", "z")
            .withColumn("distance_m", metres_between("lat_a", "lon_a", "lat_b", "lon_b"))
            .where(F.col("distance_m") <= distance))


def station_pair_correlation(daily: DataFrame, distance: float = 1500.0) -> DataFrame:
    """Pearson correlation of the daily PM2.5 of stations at most ``distance`` metres apart.

    A sensor that disagrees with all its neighbours is likely at fault.  A site that
    moved counts as one station per position.  Pairs without common days stay, with a
    null correlation, as do pairs of which one side never changes.
    """
    days = _placed(daily).groupBy("location", "lat", "lon", "date").agg(F.avg("avg_PM2_5").alias("value"))
    pairs = _near_pairs(days.select("location", "lat", "lon").distinct(), distance).where("location_a < location_b")
    sides = [days.select(*[F.col(c).alias(f"{c}_{side}") for c in ("location", "lat", "lon")], "date", F.col("value").alias(f"value_{side}"))
             for side in "ab"]
    keys = ["location_a", "lat_a", "lon_a", "location_b", "lat_b", "lon_b"]
    common = (pairs.select(*keys).join(sides[0], keys[:3]).join(sides[1], [*keys[3:], "date"])
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("common_days"), pearson("value_a", "value_b").alias("correlation")))
    return (pairs.join(common, keys, "left")
            .select(*keys, "distance_m", F.coalesce("common_days", F.lit(0)).alias("common_days"), "correlation"))


def pollution_surface(daily: DataFrame, year: int, month: int, cell: float = 0.005, radius: float = 3000.0) -> DataFrame:
    """Estimated PM2.5 in every grid cell with a station within ``radius`` metres of its centre.

    The estimate is the mean of those stations' values over the period, weighted by the
    inverse square of their distance (1 m at least).  Cells are ``cell`` degrees wide and
    numbered from latitude and longitude 0, from -180 up to 180 degrees of longitude.  Each station is sent to the cells around it
    only; weights are summed before the shuffle.
    """
    points = _placed(period_rows(daily, year, month)).groupBy("location", "lat", "lon").agg(F.avg("avg_PM2_5").alias("value"))
    high = degrees(radius / EARTH_RADIUS)
    # a circle is widest somewhat polewards of its centre; one that holds a pole spans all longitudes
    wide = F.when(F.abs("lat") + high < 90, F.degrees(F.asin(F.least(F.lit(1.0), sin(radius / EARTH_RADIUS) / F.cos(F.radians("lat")))))).otherwise(180.0)

    def cells(at: Column, reach: Column) -> Column:
        return F.sequence(F.floor((at - reach) / cell) - 1, F.floor((at + reach) / cell) + 1)

    # a circle may cross the date line: its cells lie around the station's longitude or a full turn away
    lon = F.pmod(F.col("lon") + 180, F.lit(360.0)) - 180
    around = F.array_distinct(F.flatten(F.array(*[cells(lon + turn, wide) for turn in (-360, 0, 360)])))
    on_map = F.filter(around, lambda x: ((x + 0.5) * cell >= -180) & ((x + 0.5) * cell < 180))

    near = (points.withColumn("lat_cell", F.explode(cells(F.col("lat"), F.lit(high)))).withColumn("lon_cell", F.explode(on_map))
            .withColumns({"lat_mid": (F.col("lat_cell") + 0.5) * cell, "lon_mid": (F.col("lon_cell") + 0.5) * cell})
            .withColumn("metres", metres_between("lat", "lon", "lat_mid", "lon_mid")).where(F.col("metres") <= radius)
            .withColumn("weight", 1 / F.pow(F.greatest("metres", F.lit(1.0)), 2)))
    mean = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    return (near.groupBy("lat_cell", "lon_cell")
            .agg(F.count(F.lit(1)).alias("points"),
                 # rounding must not carry the mean past its own values
                 F.least(F.greatest(mean, F.min("value")), F.max("value")).alias("pm2_5"))
            .select("lat_cell", "lon_cell", ((F.col("lat_cell") + 0.5) * cell).alias("lat"), ((F.col("lon_cell") + 0.5) * cell).alias("lon"),
                    "points", "pm2_5"))


def pollution_events(daily: DataFrame, limit: float = PM10_DAILY_LIMIT, radius: float = 2000.0, gap: int = 1, least: int = 3) -> DataFrame:
    """City-wide pollution events: days of high PM10 at several stations near each other.

    A station is a site at one position.  Its days above ``limit`` are neighbours of those
    at most ``radius`` metres and ``gap`` days away.  One whose neighbours, itself included, belong to ``least`` sites or more is at
    the core of an event, and cores that neighbour each other belong to the same event
    (density clustering, DBSCAN).  One row per event: its first core (by date, site and position), its last
    date, distinct sites, core days, and their mean and largest PM10.

    Only stations near each other are compared, and only on their high days.
    """
    station, near = ["location", "lat", "lon"], ["location_b", "lat_b", "lon_b"]
    days = stored(daily.where(is_finite("lat") & is_finite("lon") & is_finite("avg_PM10"))
                  .groupBy(*station, "date").agg(F.avg("avg_PM10").alias("PM10")).where(F.col("PM10") > limit)
                  .withColumn("id", F.struct("date", *station)), "high-days")
    pairs = _near_pairs(days.select(*station).distinct(), radius).select(*[F.col(f"{c}_a").alias(c) for c in station], *near)
    around = days.select("id", *station, F.explode(F.sequence(F.date_sub("date", gap), F.date_add("date", gap))).alias("date_b")).join(pairs, station)
    other = days.select(F.col("id").alias("other"), F.col("date").alias("date_b"), *[F.col(c).alias(f"{c}_b") for c in station])
    neighbours = stored(around.join(other, [*near, "date_b"]).select("id", "other"), "neighbouring-days")
    cores = stored(neighbours.groupBy("id").agg(F.count_distinct("other.location").alias("sites")).where(F.col("sites") >= least).select("id"), "core-days")
    links = neighbours.where("id <= other").join(cores, "id", "left_semi").join(cores.withColumnRenamed("id", "other"), "other", "left_semi")
    events = linked_groups(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return (days.select("id", "PM10").join(events, "id").groupBy("group")
            .agg(F.max("id.date").alias("last_date"), F.count_distinct("id.location").alias("locations"), F.count(F.lit(1)).alias("station_days"),
                 F.avg("PM10").alias("mean_PM10"), F.max("PM10").alias("peak_PM10"))
            .select(F.col("group.date").alias("first_date"), *[F.col(f"group.{c}").alias(c) for c in station], "last_date", "locations", "station_days", "mean_PM10", "peak_PM10"))
