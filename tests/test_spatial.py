"""Polygon joins against a plain test of every point with every polygon."""

import math
import random

import pytest

from tablekit.operators.spatial import count_in_polygons, points_in_polygons, polygon_area, polygon_cells
from tablekit.plans.trade import zone_densities


def inside(x, y, corners):
    """In whole numbers: on the border, or an odd number of sides to the left."""
    odd = False
    for (x1, y1), (x2, y2) in zip(corners, corners[1:] + corners[:1]):
        turn = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        if not turn and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
        if (y1 <= y) != (y2 <= y):
            odd ^= turn < 0 if y2 > y1 else turn > 0
    return odd


def star(draw, x, y, size, corners):
    """A polygon around a middle point with corners at growing angles, so its sides never cross."""
    angles = sorted(draw.random() * 2 * math.pi for _ in range(corners))
    radii = [size * draw.uniform(0.2, 1) for _ in angles]
    return [(round(x + r * math.cos(a)), round(y + r * math.sin(a))) for r, a in zip(radii, angles)]


def made_up(draw):
    polygons = [star(draw, draw.randrange(300), draw.randrange(-200, 300), 2 ** draw.randrange(3, 9), draw.randrange(3, 60)) for _ in range(60)]
    polygons += [[(0, 0), (64, 0), (64, 64), (0, 64)], [(0, 64), (64, 64), (64, 0), (0, 0), (0, 0)], [(5, 5)], [(0, 7), (9, 7)], []]
    points = [(draw.randrange(-100, 400), draw.randrange(-100, 400)) for _ in range(1500)]
    points += [c for p in polygons for c in p] + [(0, 0)] * 50 + [(10**7, 5), (None, 1), (1, None)]
    return points, polygons


def test_points_in_polygons_match_brute_force(spark):
    points, polygons = made_up(random.Random(1))
    zones = spark.createDataFrame(list(enumerate(polygons)), "zone int, corners array<struct<x: int, y: int>>")
    got = points_in_polygons(spark.createDataFrame(points, "x int, y int"), zones, "zone").collect()
    places = {p for p in points if None not in p}
    assert {(r.zone, r.x, r.y): r.points for r in got} == {
        (i, x, y): points.count((x, y)) for i, p in enumerate(polygons) for x, y in places if inside(x, y, p)}
    assert len(got) == len({(r.zone, r.x, r.y) for r in got})


def test_zone_densities_match_brute_force(spark):
    points, polygons = made_up(random.Random(2))
    polygons = [p for p in polygons if len(p) > 3] + [[(900, 900), (901, 900), (901, 901)]]
    zones = spark.createDataFrame(list(enumerate(polygons)), "s_suppkey int, corners array<struct<x: int, y: int>>")
    holds = {p: [i for i, c in enumerate(polygons) if inside(*p, c)] for p in set(points) if None not in p}
    for r in zone_densities(spark.createDataFrame(points, "x int, y int"), zones).collect():
        corners = polygons[r.s_suppkey]
        area = abs(sum(a * d - c * b for (a, b), (c, d) in zip(corners, corners[1:] + corners[:1]))) / 2
        mine = [p for p in points if r.s_suppkey in holds.get(p, [])]
        assert r.area == pytest.approx(area)
        assert (r.customers, r.exclusive) == (len(mine), sum(len(holds[p]) == 1 for p in mine))
        assert r.density == (round(10 * math.log(len(mine) / area)) if mine else None)


def test_no_points_or_polygons(spark):
    points = spark.createDataFrame([(1, 2)], "x int, y int")
    zones = spark.createDataFrame([(1, [(0, 0), (4, 0), (0, 9)])], "zone int, corners array<struct<x: int, y: int>>")
    assert points_in_polygons(points, zones, "zone").count() == 1
    assert points_in_polygons(points.limit(0), zones, "zone").count() == 0
    assert points_in_polygons(points, zones.limit(0), "zone").count() == 0
    assert zones.select(polygon_area("corners")).first()[0] == 18


def test_dense_points_are_counted_by_cells(spark):
    draw = random.Random(3)
    polygons = [star(draw, draw.randrange(120), draw.randrange(120), 100, 9) for _ in range(12)]
    points = [(x, y) for x in range(120) for y in range(120)]
    zones = spark.createDataFrame(list(enumerate(polygons)), "zone int, corners array<struct<x: int, y: int>>")
    holds = {p: [i for i, c in enumerate(polygons) if inside(*p, c)] for p in points}
    got = {r.zone: (r.points, r.exclusive) for r in count_in_polygons(spark.createDataFrame(points, "x int, y int"), zones, "zone").collect()}
    want = {i: (sum(i in h for h in holds.values()), sum(h == [i] for h in holds.values())) for i in range(len(polygons))}
    assert got == {i: n for i, n in want.items() if n[0]}
    # Only places in border cells are tested one by one. Cells of a quarter of the width must leave far less room there.
    # Level 2 is the finest that polygons of this size are cut to.
    room = [sum(4 ** r.level for r in polygon_cells(zones, "zone", finest).where("NOT whole").collect()) for finest in (4, 2)]
    assert room[1] < 0.4 * room[0]
