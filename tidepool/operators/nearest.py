"""The nearest of many places, without comparing each with each.

Places are points on the unit sphere, filed in cubes of every size from the whole sphere
down to a few metres. The smallest cube that a point shares with any place bounds the
distance of its nearest one; that lies in a cube of about this size around the point or
beside it. Straight lines through the sphere order distances as great circles do, and
cubes know neither poles nor a date line.

A place is filed in every size of cube, so the filed places are many times as large as the
table they come from, by whose size Spark would judge them. They are therefore joined by
merging, never sent whole to the driver and every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
#: Halvings from a cube around the whole sphere (4 radii wide) to one of 6 metres.
SMALLEST = 22
AXES = ("x", "y", "z")


def great_circle_m(lat_a: str | Column, lon_a: str | Column, lat_b: str | Column, lon_b: str | Column) -> Column:
    """Distance in metres between two positions in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = lambda angle: F.pow(F.sin(angle / F.lit(2.0)), F.lit(2.0))
    h = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lon_b) - F.radians(lon_a))
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _with_axes(df: DataFrame) -> DataFrame:
    """Positions on the unit sphere, moved so that none is negative."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    one = F.lit(1.0)
    return df.withColumns({"x": F.cos(lat) * F.cos(lon) + one, "y": F.cos(lat) * F.sin(lon) + one, "z": F.sin(lat) + one})


def _cube(axis: str, level: Column) -> Column:
    return F.floor(F.col(axis) * F.pow(F.lit(2.0), level) / F.lit(4.0))


def _in_cubes(df: DataFrame) -> DataFrame:
    """One row for each point and cube around it: ``level`` and the cube's place ``cx``, ``cy``, ``cz``."""
    levels = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(SMALLEST))))
    return levels.withColumns({f"c{a}": _cube(a, F.col("level")) for a in AXES})


def nearest_places(points: DataFrame, places: DataFrame, within: str, point: str, place: str) -> DataFrame:
    """``within``, ``point``, ``place`` and ``distance_m``: the nearest place of each point in the same group.

    Both tables have ``within``, ``latitude`` and ``longitude`` in degrees and a name column; all
    rows with a NULL in these are left out, and so are points whose group has no place. Ties go
    to the first name in code-point order.
    """
    complete = lambda df, name: _with_axes(df.select(within, name, "latitude", "longitude").dropna())
    asked = complete(points, point)
    cube = [within, "level", "cx", "cy", "cz"]
    filed = _in_cubes(complete(places, place))
    chord2 = sum(((F.col(a) - F.col(f"one.{a}")) * (F.col(a) - F.col(f"one.{a}")) for a in AXES), F.lit(0.0))
    some = filed.groupBy(*cube).agg(F.min(F.struct(*AXES)).alias("one"))
    bounds = _in_cubes(asked).join(some.hint("merge"), cube).groupBy(within, point, "latitude", "longitude", *AXES).agg(
        F.min(F.sqrt(chord2)).alias("bound"))
    # The smallest cubes at least as wide as the bound, and a little more for rounding.
    width = F.greatest(F.col("bound") * F.lit(1.000001), F.lit(4.0 / 2**SMALLEST))
    level = F.greatest(F.floor(F.log2(F.lit(4.0) / width)), F.lit(0)).cast("int")
    around = bounds.withColumn("level", F.least(level, F.lit(SMALLEST)))
    for a in AXES:
        here = _cube(a, F.col("level"))
        around = around.withColumn(f"c{a}", F.explode(F.sequence(here - F.lit(1), here + F.lit(1))))
    near = around.drop(*AXES).join(
        filed.select(*cube, place, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")).hint("merge"), cube)
    distance = great_circle_m("latitude", "longitude", "_lat", "_lon")
    return near.groupBy(within, point).agg(F.min(F.struct(distance.alias("distance_m"), F.col(place).alias("name"))).alias("n")).select(
        within, point, F.col("n.name").alias(place), "n.distance_m")
