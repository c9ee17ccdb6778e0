"""Nearest sites and polygons on a plane, without comparing every point with each of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.session import materialize

SITES_PER_CELL = 2


def _cell(col: str, size: float) -> Column:
    return F.floor(F.col(col) / size)


def nearest_sites(points: DataFrame, sites: DataFrame, key: str) -> DataFrame:
    """``points`` with the ``key`` of the nearest of ``sites`` and the ``distance`` to it.

    Both frames have columns x and y. Points meet the sites of the nine grid cells
    around them. A site found within one cell's width is the nearest of all; the other
    points go on with cells twice as wide. Ties go to the smallest key. Points without
    coordinates are left out, and without sites the result is empty.
    """
    located = sites.where(F.col(key).isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy(
        F.col("x").alias("site_x"), F.col("y").alias("site_y")).agg(F.min(key).alias(key))
    count, left, right, low, high = located.agg(
        F.count(F.lit(1)), F.min("site_x"), F.max("site_x"), F.min("site_y"), F.max("site_y")).first()
    open_points = materialize(points.where("x IS NOT NULL AND y IS NOT NULL"), "points")
    columns = [*points.columns, key, "distance"]
    done = open_points.withColumns({key: F.lit(None).cast(sites.schema[key].dataType),
                                    "distance": F.lit(None).cast("double")}).select(columns).where("false")
    if not count:
        return done
    size = max(right - left, high - low, 1) / max(1.0, math.sqrt(count / SITES_PER_CELL))
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    while not open_points.isEmpty():
        places = open_points.select("x", "y").distinct().withColumn("step", F.explode(around)).select(
            "x", "y", (_cell("x", size) + F.col("step.i")).alias("cx"), (_cell("y", size) + F.col("step.j")).alias("cy"))
        gridded = located.withColumns({"cx": _cell("site_x", size), "cy": _cell("site_y", size)})
        apart = (F.col("x") - F.col("site_x")) ** 2 + (F.col("y") - F.col("site_y")) ** 2
        best = places.join(gridded, ["cx", "cy"]).groupBy("x", "y").agg(
            F.min(F.struct(apart.alias("apart"), key)).alias("best")).where(F.col("best.apart") < size * size)
        reached = materialize(open_points.join(best, ["x", "y"], "left"), "nearest")
        found = reached.where("best IS NOT NULL").select(
            *points.columns, F.col(f"best.{key}").alias(key), F.sqrt("best.apart").alias("distance")).select(columns)
        done = done.unionByName(found)
        open_points = reached.where("best IS NULL").select(points.columns)
        size *= 2
    return done


# A polygon is cut into about so many grid cells along its longer side.
CELLS_PER_POLYGON = 8
# Cells on a border are cut further until they hold about so many places, at most so many times.
PLACES_PER_CELL = 64
MOST_CUTS = 5


def _sides(corners: str) -> Column:
    """The sides of a polygon as structs (x1, y1, x2, y2), the last corner joined to the first."""
    def side(corner: Column, at: Column) -> Column:
        following = F.get(corners, (at + 1) % F.size(corners))
        return F.struct(corner["x"].cast("double").alias("x1"), corner["y"].cast("double").alias("y1"),
                        following["x"].cast("double").alias("x2"), following["y"].cast("double").alias("y2"))
    return F.transform(corners, side)


def polygon_area(corners: str) -> Column:
    """The area inside a list of corners (x, y), in either direction."""
    # Measured from the first corner, so that far-off coordinates cost no digits.
    x, y = (F.get(corners, F.lit(0))[c].cast("double") for c in "xy")
    parts = F.transform(_sides(corners), lambda s: (s.x1 - x) * (s.y2 - y) - (s.x2 - x) * (s.y1 - y))
    return F.abs(F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)) / 2


def _holds(sides: str, x: Column, y: Column) -> Column:
    """Whether the point is on one of the sides, or the ray to its left meets an odd number of them."""
    def turn(s: Column) -> Column:
        return (s.x2 - s.x1) * (y - s.y1) - (x - s.x1) * (s.y2 - s.y1)

    def on_side(s: Column) -> Column:
        return (turn(s) == 0) & x.between(F.least(s.x1, s.x2), F.greatest(s.x1, s.x2)) & y.between(
            F.least(s.y1, s.y2), F.greatest(s.y1, s.y2))

    def met(s: Column) -> Column:
        return F.when(s.y1 <= y, (s.y2 > y) & (turn(s) < 0)).otherwise((s.y2 <= y) & (turn(s) > 0))

    return F.exists(sides, on_side) | (F.size(F.filter(sides, met)) % 2 == 1)


CELL = ["level", "cx", "cy"]


def _places(points: DataFrame) -> DataFrame:
    """The distinct places of ``points`` with their number of points."""
    return points.where("x IS NOT NULL AND y IS NOT NULL").groupBy("x", "y").agg(F.count(F.lit(1)).alias("points"))


def _levels(cells: DataFrame) -> list[int]:
    return [r.level for r in cells.select("level").distinct().collect()]


def _in_cells(places: DataFrame, levels: list[int]) -> DataFrame:
    """``places`` with their cell in the grid of each level, whose width is 2 to the power of the level."""
    return places.withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumns(
        {f"c{c}": F.floor(F.col(c) / F.pow(F.lit(2.0), "level")) for c in "xy"})


def _inside() -> Column:
    return _holds("sides", F.col("x").cast("double"), F.col("y").cast("double"))


def _sides_beside() -> Column:
    """The sides that a point in the cell has to be tested against: in the cell or to its left."""
    width = F.pow(F.lit(2.0), "level")
    left, bottom = F.col("cx") * width, F.col("cy") * width
    return F.filter("sides", lambda s: (F.least(s.x1, s.x2) <= left + width) & (
        F.greatest(s.y1, s.y2) >= bottom) & (F.least(s.y1, s.y2) <= bottom + width))


def _gridded(polygons: DataFrame, key: str, corners: str, along: int = CELLS_PER_POLYGON) -> DataFrame:
    """(key, level, cx, cy, sides): the cells around each polygon, about ``along`` on its longer side."""
    outlined = polygons.where(F.size(corners) > 0).select(F.col(key), _sides(corners).alias("sides"))
    low_x, low_y = F.array_min("sides.x1"), F.array_min("sides.y1")
    high_x, high_y = F.array_max("sides.x1"), F.array_max("sides.y1")
    extent = F.greatest(high_x - low_x, high_y - low_y, F.lit(2.0 ** -20))
    leveled = outlined.withColumn("level", F.ceil(F.log2(extent / along)).cast("int"))

    def cells(low: Column, high: Column) -> Column:
        width = F.pow(F.lit(2.0), "level")
        return F.explode(F.sequence(F.floor(low / width), F.floor(high / width)))

    return leveled.withColumn("cy", cells(low_y, high_y)).withColumn("cx", cells(low_x, high_x)).select(
        key, *CELL, _sides_beside().alias("sides")).where(F.size("sides") > 0)


def polygon_cells(polygons: DataFrame, key: str, finest: int, corners: str = "corners") -> DataFrame:
    """(key, level, cx, cy, whole, sides): cells that cover each polygon once, whole ones and those on its border.

    Cells start at half the polygon's size. Those on a border are cut in four down to the
    level ``finest``, but at most ``MOST_CUTS`` times, so a polygon's cells are bounded.
    """
    width = F.pow(F.lit(2.0), "level")
    left, bottom = F.col("cx") * width, F.col("cy") * width

    def touches(s: Column) -> Column:
        turns = [(s.x2 - s.x1) * (y - s.y1) - (x - s.x1) * (s.y2 - s.y1)
                 for x in (left, left + width) for y in (bottom, bottom + width)]
        return (F.greatest(s.x1, s.x2) >= left) & (F.least(s.x1, s.x2) <= left + width) & (
            F.greatest(s.y1, s.y2) >= bottom) & (F.least(s.y1, s.y2) <= bottom + width) & (
            F.least(*turns) <= 0) & (F.greatest(*turns) >= 0)

    def settled(cells: DataFrame) -> DataFrame:
        # No side touches a cell that is wholly inside or outside, so any of its corners tells which.
        state = F.when(F.exists("sides", touches), "border").when(
            _holds("sides", left, bottom), "whole")
        cells = cells.withColumn("state", F.explode(F.array(state))).where("state IS NOT NULL")
        whole = F.col("state") == "whole"
        return materialize(cells.select(key, *CELL, "last", whole.alias("whole"), F.when(~whole, F.col("sides")).alias("sides")), "cells")

    # Few polygons may have many cells, so they are spread over all tasks first.
    spread = polygons.repartition(4 * polygons.sparkSession.sparkContext.defaultParallelism)
    cells = settled(_gridded(spread, key, corners, 2).withColumns(
        {"whole": F.lit(False), "last": F.greatest(F.lit(finest), F.col("level") - MOST_CUTS)}))
    quarters = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1)])
    cut = ~F.col("whole") & (F.col("level") > F.col("last"))
    done = cells.where(~cut)
    while not cells.where(cut).isEmpty():
        cells = settled(cells.where(cut).withColumn("quarter", F.explode(quarters)).select(
            key, (F.col("level") - 1).alias("level"), (2 * F.col("cx") + F.col("quarter.i")).alias("cx"),
            (2 * F.col("cy") + F.col("quarter.j")).alias("cy"), "last", "whole", "sides").withColumn("sides", _sides_beside()))
        done = done.unionByName(cells.where(~cut))
    return done.drop("last")


def _level_for(places: DataFrame) -> int:
    """The level whose cells hold about ``PLACES_PER_CELL`` places where most of them are."""
    n, left, right, low, high = places.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    room = max(float(right - left), 1.0) * max(float(high - low), 1.0) if n else 1.0
    level = math.floor(math.log2(room * PLACES_PER_CELL / max(n, 1)) / 2)
    cells = _in_cells(places, [level]).groupBy(*CELL).agg(F.count(F.lit(1)).cast("double").alias("n"))
    crowd = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 1.0
    return level - max(0, round(math.log2(crowd / PLACES_PER_CELL) / 2))


def points_in_polygons(points: DataFrame, polygons: DataFrame, key: str, corners: str = "corners") -> DataFrame:
    """(key, x, y, points): every distinct place of ``points`` that lies in a polygon, with its number of points.

    ``points`` has columns x and y. ``corners`` lists the corners (x, y) of a polygon whose
    sides don't cross; the last one is joined to the first. Borders and corners belong to
    the polygon. A place in several polygons has a row for each; points without coordinates
    and polygons without corners have none.

    Each polygon is cut into the cells of a grid whose width, a power of two, follows the
    polygon's own size. A cell keeps only the sides that a point in it has to be tested
    against, so large, small and finely drawn polygons can be mixed. Places meet polygons by
    cell, once for each grid in use.
    """
    gridded = _gridded(polygons, key, corners)
    met = _in_cells(_places(points), _levels(gridded))
    return met.join(gridded, CELL).where(_inside()).select(key, "x", "y", "points")


def count_in_polygons(points: DataFrame, polygons: DataFrame, key: str, corners: str = "corners") -> DataFrame:
    """(key, points, exclusive): the points in each polygon, and those of them that lie in no other one.

    Polygons and borders are as in ``points_in_polygons``, whose rows this adds up without
    listing them. A grid cell wholly inside a polygon adds its points at once. Only places
    in cells on a border are tested, and these cells get smaller as places get denser, so
    the work doesn't grow with the product of points and polygons. Polygons without points
    have no row.
    """
    places = materialize(_places(points), "places")
    cells = polygon_cells(polygons, key, _level_for(places), corners)
    whole, border = cells.where("whole"), cells.where("NOT whole")
    met = _in_cells(places, _levels(cells))
    # Shuffled by cell, so that a place's polygons are counted where they are found. The
    # tests are the costly part: one pass adds them up by place and by polygon.
    tested = met.join(border.hint("merge"), CELL).where(_inside()).select("x", "y", "points", key, F.col("points").alias("n"), F.col(key).alias("holder"))
    tested = materialize(tested.groupingSets([["x", "y", "points"], [key]], "x", "y", "points", key).agg(
        F.grouping("x").alias("by_polygon"), F.count(F.lit(1)).alias("polygons"), F.max("holder").alias("holder"), F.sum("n").alias("n")),
        "border_places")
    totals = met.groupBy(*CELL).agg(F.sum("points").alias("points"))
    counted = whole.join(totals, CELL).select(key, "points").unionByName(
        tested.where("by_polygon = 1").select(key, F.col("n").alias("points")))
    # The greatest key of all that hold a place is the only one if there is just one.
    around = met.join(whole.groupBy(*CELL).agg(F.count(F.lit(1)).alias("polygons"), F.max(key).alias("holder")), CELL).select(
        "x", "y", "points", "polygons", "holder").unionByName(
        tested.where("by_polygon = 0").select("x", "y", "points", "polygons", "holder"))
    alone = around.groupBy("x", "y", "points").agg(F.sum("polygons").alias("polygons"), F.max("holder").alias(key)).where("polygons = 1")
    both = counted.withColumn("exclusive", F.lit(0)).unionByName(
        alone.select(key, F.lit(0).alias("points"), F.col("points").alias("exclusive")))
    return both.groupBy(key).agg(F.sum("points").alias("points"), F.sum("exclusive").alias("exclusive"))
