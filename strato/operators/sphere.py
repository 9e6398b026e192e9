"""Distances and neighbours on the Earth taken as a sphere, without comparing all pairs.

Positions are turned into points on the unit sphere in three dimensions and sorted into cubic cells.
There a distance is a straight chord, and neither the poles nor the 180th meridian is a special
case: what is near on the ground is near in space.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
#: Cell numbers along one axis are kept in this many bits.
AXIS_BITS = 21
#: Sides of the cells in which the nearest position is sought, from half the radius to 6 km.
SIDES = (1 / 2, 1 / 16, 1 / 128, 1 / 1024)
#: So few cells of these sides cover the sphere (some 4,000) that each task can have them all.
FEW_CELLS = 1 / 16
SLACK = 1e-12


def valid_position(latitude: str, longitude: str) -> Column:
    """Whether coordinates are finite and in range; false for null."""
    inside = (F.abs(F.col(latitude)) <= 90) & (F.abs(F.col(longitude)) <= 180)
    return F.coalesce(inside & ~F.isnan(latitude) & ~F.isnan(longitude), F.lit(False))


def with_point(rows: DataFrame, latitude: str, longitude: str) -> DataFrame:
    """``rows`` with the position's point on the unit sphere in ``x``, ``y`` and ``z``."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def chord(km: float) -> float:
    """The straight distance on the unit sphere for one along its surface."""
    return 2 * math.sin(min(km / RADIUS_KM, math.pi) / 2)


def distance_km(squared_chord: Column) -> Column:
    """The distance along the surface for a squared chord."""
    return 2 * RADIUS_KM * F.asin(F.least(F.sqrt(squared_chord) / 2, F.lit(1.0)))


def squared_chord(a: str = "", b: str = "") -> Column:
    """The squared chord between two points whose columns have the prefixes ``a`` and ``b``."""
    return sum(((F.col(a + c) - F.col(b + c)) * (F.col(a + c) - F.col(b + c)) for c in AXES), start=F.lit(0.0))


def _index(value: Column, side: float) -> Column:
    return F.floor(value / side).cast("long")


def _pack(axes: list[Column]) -> Column:
    half = 1 << (AXIS_BITS - 1)
    x, y, z = (a + half for a in axes)
    return F.shiftleft(x, 2 * AXIS_BITS).bitwiseOR(F.shiftleft(y, AXIS_BITS)).bitwiseOR(z)


def _unpack(cell: Column) -> list[Column]:
    mask, half = (1 << AXIS_BITS) - 1, 1 << (AXIS_BITS - 1)
    return [F.shiftright(cell, bits).bitwiseAND(mask) - half for bits in (2 * AXIS_BITS, AXIS_BITS, 0)]


def cell(side: float) -> Column:
    """The number of the cell of the point in ``x``, ``y`` and ``z``."""
    return _pack([_index(F.col(c), side) for c in AXES])


def squared_range(of: Column, side: float, prefix: str = "") -> tuple[Column, Column]:
    """The least and greatest squared chord from a point to anything in cell ``of``."""
    near, far = F.lit(0.0), F.lit(0.0)
    for axis, n in zip(AXES, _unpack(of), strict=True):
        low = F.col(prefix + axis) - n * side
        high = low - side
        gap = F.greatest(-low, high, F.lit(0.0))
        reach = F.greatest(F.abs(low), F.abs(high))
        near, far = near + gap * gap, far + reach * reach
    return near, far


def cells_within(radius: float) -> Column:
    """The cells, of side ``radius``, that hold what is at most the chord ``radius`` from a point."""
    own = [_index(F.col(c), radius) for c in AXES]
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    around = F.array(*[_pack([a + s for a, s in zip(own, step, strict=True)]) for step in steps])
    return F.filter(around, lambda c: squared_range(c, radius)[0] <= radius * radius * (1 + SLACK))


def _all_cells(side: float) -> Column:
    """The cells that hold some part of the sphere."""
    numbers = range(math.floor(-1 / side), math.floor(1 / side) + 1)
    half = 1 << (AXIS_BITS - 1)
    found = []
    for axes in ((i, j, k) for i in numbers for j in numbers for k in numbers):
        low = sum(max(n, -n - 1, 0) ** 2 for n in axes) * side * side
        high = sum(max(abs(n), abs(n + 1)) ** 2 for n in axes) * side * side
        if low <= 1 + SLACK and high >= 1 - SLACK:
            x, y, z = (n + half for n in axes)
            found.append(F.lit(x << 2 * AXIS_BITS | y << AXIS_BITS | z))
    return F.array(*found)


def nearest(points: DataFrame, positions: DataFrame) -> DataFrame:
    """For each row of ``points`` (latitude, longitude), the nearest row of ``positions`` as ``found``, and ``distance_km``.

    Both hold valid coordinates, each pair once.  The search goes from large cells to small ones.  In every cell one
    position stands for all; cells that begin beyond the nearest of these are given up, so
    each point keeps few cells, and only positions in the last of them are compared.
    Without positions there are no rows.
    """
    stored = with_point(positions.select("latitude", "longitude", F.struct("*").alias("found")), "latitude", "longitude")
    stored = stored.select("found", *AXES, *[cell(s).alias(f"cell{n}") for n, s in enumerate(SIDES)])
    search = with_point(points.select("latitude", "longitude"), "latitude", "longitude")
    point = Window.partitionBy("latitude", "longitude")
    for n, side in enumerate(SIDES):
        outer = [f"cell{n - 1}"] if n else []
        one = F.min(F.struct(*AXES)).alias("one")
        cells = stored.groupBy(f"cell{n}", *outer).agg(one).select(f"cell{n}", *outer, *[F.col("one")[c].alias(f"one_{c}") for c in AXES])
        cells = F.broadcast(cells) if side >= FEW_CELLS else cells
        search = (search if outer else search.withColumn(f"cell{n}", F.explode(_all_cells(side)))).join(cells, outer or [f"cell{n}"])
        search = search.withColumn("near", squared_range(F.col(f"cell{n}"), side)[0])
        search = search.withColumn("least", F.min(squared_chord("", "one_")).over(point))
        search = search.filter(F.col("near") <= F.col("least") * (1 + SLACK) + SLACK * SLACK).select("latitude", "longitude", *AXES, f"cell{n}")
    last = f"cell{len(SIDES) - 1}"
    pairs = search.join(stored.select(last, "found", *[F.col(c).alias(f"to_{c}") for c in AXES]), last)
    best = pairs.groupBy("latitude", "longitude").agg(F.min_by(F.struct("found", squared_chord("", "to_").alias("d")), squared_chord("", "to_")).alias("b"))
    return best.select("latitude", "longitude", "b.found", distance_km(F.col("b.d")).alias("distance_km"))


def neighbour_means(rows: DataFrame, when: str, value: str, radius_km: float, parts: int = 8) -> DataFrame:
    """Per row of ``rows`` (latitude, longitude, ``when``, ``value``), the number and mean of its neighbours.

    Neighbours are the other positions of the same ``when`` at most ``radius_km`` away.  Small cells that lie wholly
    within the radius are added as one sum; only those that its edge cuts are looked into, so crowded areas
    do not need all pairs.  Rows without neighbours are left out.  Each (position, ``when``) comes once.

    Each row is repeated for every cell it reaches.  Size estimates do not know that, so the joins are told to
    shuffle: a broadcast would gather the repeated rows in the driver.
    """
    radius = chord(radius_km)
    small = radius / parts
    stored = with_point(rows, "latitude", "longitude").withColumns({"small": cell(small), "large": cell(radius)})
    cells = stored.groupBy(when, "large", "small").agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    key = ["latitude", "longitude", when, value]
    near, far = squared_range(F.col("small"), small)
    limit = radius * radius
    reached = stored.select(*key, *AXES, F.explode(cells_within(radius)).alias("large")).join(cells.hint("merge"), [when, "large"])
    reached = reached.withColumns({"near": near, "far": far}).filter(F.col("near") <= limit * (1 + SLACK))
    whole = F.col("far") <= limit * (1 - SLACK)
    sums = reached.filter(whole).select(*key, "n", "total")
    others = stored.select(when, "small", "large", *[F.col(c).alias(f"to_{c}") for c in AXES], F.col(value).alias("total"))
    cut = reached.filter(~whole).select(*key, *AXES, "small", "large").join(others.hint("merge"), [when, "small", "large"])
    cut = cut.filter(squared_chord("", "to_") <= limit).select(*key, F.lit(1).cast("long").alias("n"), "total")
    # A position is within its own radius: it is taken off again.
    found = sums.unionByName(cut).groupBy(*key).agg((F.sum("n") - 1).alias("neighbours"), (F.sum("total") - F.col(value)).alias("total"))
    return found.filter("neighbours > 0").select(*key, "neighbours", (F.col("total") / F.col("neighbours")).alias("neighbour_mean"))


def weighted_grid(rows: DataFrame, when: str, value: str, radius_km: float, step: int) -> DataFrame:
    """``value`` on a regular grid: per ``when`` and centre of a cell of ``step`` degrees, the mean of what is near.

    Every position of that ``when`` at most ``radius_km`` away counts with 1/d², d in km and at least 1.
    Grid points with none are left out.  The grid has the same few points whatever the table holds.
    """
    radius, wide = chord(radius_km), 360 // step
    centre = lambda n, low: (n * step + low + step / 2).cast("double")
    grid = rows.sparkSession.range(180 // step * wide).select(
        centre(F.expr(f"id div {wide}"), -90).alias("grid_lat"), centre(F.col("id") % wide, -180).alias("grid_lon")
    )
    grid = with_point(grid, "grid_lat", "grid_lon").withColumn("cell", cell(radius))
    grid = grid.select("grid_lat", "grid_lon", "cell", *[F.col(c).alias(f"to_{c}") for c in AXES])
    near = with_point(rows, "latitude", "longitude").select(when, value, *AXES, F.explode(cells_within(radius)).alias("cell"))
    pairs = near.join(F.broadcast(grid), "cell").withColumn("d2", squared_chord("", "to_")).filter(F.col("d2") <= radius * radius)
    km = F.greatest(distance_km(F.col("d2")), F.lit(1.0))
    weighed = pairs.withColumn("weight", 1 / (km * km)).groupBy(when, "grid_lat", "grid_lon")
    mean = F.sum(F.col(value) * F.col("weight")) / F.sum("weight")
    return weighed.agg(F.count("*").alias("positions"), F.greatest(F.least(mean, F.max(value)), F.min(value)).alias(value))
