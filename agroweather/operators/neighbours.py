"""Stations compared with, and completed from, the stations around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.operators.rolling import by

EARTH_RADIUS_KM = 6371.0
# Code that loggers send before they are configured; many devices share it.
DEFAULT_LOGGER = "EM-000000"
FIGURES = ("temp_min_c", "temp_max_c", "temp_mean_c", "rain_mm")


def temperature_departures(daily: DataFrame, stations: DataFrame, margin_c: float = 5.0) -> DataFrame:
    """Station-days whose mean temperature departs from the median of their
    region's stations that day by more than ``margin_c``.

    A window holds one row per station of a region and day.
    """
    regions = stations.filter(F.col("region_code").isNotNull()).select("station_id", "region_code")
    peers = Window.partitionBy("region_code", "day")
    days = daily.filter(F.col("temp_mean_c").isNotNull()).select("station_id", "day", "temp_mean_c")
    compared = days.join(regions, "station_id").withColumns({
        "regional_median_c": F.median("temp_mean_c").over(peers), "stations": F.count(F.lit(1)).over(peers)})
    compared = compared.withColumn("departure_c", F.col("temp_mean_c") - F.col("regional_median_c"))
    return compared.filter(F.abs("departure_c") > margin_c).select(
        "region_code", "day", "station_id", "temp_mean_c", "regional_median_c", "departure_c", "stations")


def usable_places(stations: DataFrame) -> DataFrame:
    """Coordinates of the stations that have valid ones and stand for a single
    device."""
    return stations.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
        & (F.col("station_code") != DEFAULT_LOGGER)).select("station_id", "latitude", "longitude")


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance between two places given in degrees."""
    north = F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2)
    east = F.sin(F.radians(F.col(lon2) - F.col(lon1)) / 2)
    half = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cube(side_km: float) -> Column:
    """The cube of a grid through the globe that holds a place.  Places at most
    ``side_km`` apart lie in the same or touching cubes, at the poles and the
    date line too."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # A little wider than the distance, so rounding cannot part two places.
    per_cube = EARTH_RADIUS_KM / (side_km * 1.0001)
    return F.struct(F.floor(F.cos(lat) * F.cos(lon) * per_cube).alias("x"),
                    F.floor(F.cos(lat) * F.sin(lon) * per_cube).alias("y"),
                    F.floor(F.sin(lat) * per_cube).alias("z"))


def missing_days(daily: DataFrame) -> DataFrame:
    """Station and day of every calendar day without a reading between a
    station's first and last day."""
    following = F.lead("day").over(by(["station_id"], "day"))
    gaps = daily.select("station_id", "day", following.alias("following")).filter(F.datediff("following", "day") > 1)
    return gaps.select("station_id", F.explode(
        F.sequence(F.date_add("day", 1), F.date_sub("following", 1))).alias("day"))


def nearest_reports(missing: DataFrame, daily: DataFrame, places: DataFrame, within_km: float) -> DataFrame:
    """Adds ``lent``: distance, station and figures of the nearest station that
    reported on the missing day, NULL if none lies ``within_km``.

    ``places`` holds station_id, latitude and longitude.  Stations meet by day
    and grid cube, so no station is compared with the whole network.
    """
    cubes = places.withColumn("cube", cube(within_km))
    around = cubes.toDF("station_id", "own_latitude", "own_longitude", "own")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(f"own.{axis}") - 1, F.col(f"own.{axis}") + 1)))
    around = around.withColumn("cube", F.struct("x", "y", "z")).drop("own", "x", "y", "z")
    around = around.join(cubes.select("cube").distinct(), "cube")
    lenders = daily.join(cubes, "station_id").withColumnRenamed("station_id", "lender")
    met = missing.select("station_id", "day").join(around, "station_id").join(lenders, ["day", "cube"])
    met = met.withColumn("distance_km", distance_km("own_latitude", "own_longitude", "latitude", "longitude"))
    nearest = met.filter(F.col("distance_km") <= within_km).groupBy("station_id", "day").agg(
        F.min(F.struct("distance_km", "lender", *FIGURES)).alias("lent"))
    return missing.join(nearest, ["station_id", "day"], "left")


def outage_filled_daily_series(daily: DataFrame, stations: DataFrame, near_km: float = 10.0,
                               within_km: float = 100.0) -> DataFrame:
    """Every calendar day from a station's first to its last, days without
    readings taking the figures of the nearest station that reported.

    The search first looks ``near_km`` around, then ``within_km`` for the days
    still open, so dense areas are not searched widely.  Stations without valid
    coordinates and unconfigured loggers neither lend nor borrow.  ``daily`` is
    read several times and should be a stored table.
    """
    places = usable_places(stations)
    daily = daily.select("station_id", "day", *FIGURES)
    near = nearest_reports(missing_days(daily), daily, places, near_km)
    far = nearest_reports(near.filter("lent IS NULL").drop("lent"), daily, places, within_km)
    filled = near.filter("lent IS NOT NULL").unionByName(far).select(
        "station_id", "day", F.col("lent.lender").alias("filled_from"), "lent.distance_km",
        *[f"lent.{c}" for c in FIGURES])
    own = daily.withColumns({"filled_from": F.lit(None).cast("long"), "distance_km": F.lit(None).cast("double")})
    return own.select(filled.columns).unionByName(filled)
