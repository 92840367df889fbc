"""Great-circle distance and a metric grid for spatial equi-joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def cell_height_deg(radius_m: float) -> float:
    """Height in degrees of grid rows that are at least ``radius_m`` high."""
    return math.degrees(radius_m / EARTH_RADIUS_M) * 1.0001


def grid_row(lat: Column, radius_m: float) -> Column:
    return F.floor(lat / F.lit(cell_height_deg(radius_m))).cast("long")


def grid_cell(row: Column, lon: Column, radius_m: float) -> Column:
    """The cell of ``lon`` in grid row ``row``.

    Cells of a row are wide enough that two places at most ``radius_m`` apart,
    one in the row and one in it or next to it, lie in the same or in adjacent
    cells. They get wider towards the poles, so this holds at every latitude.
    """
    height = F.lit(cell_height_deg(radius_m))
    farthest = F.least(F.lit(90.0), F.greatest(F.abs(row - 1), F.abs(row + 2)) * height)
    narrow = math.sin(radius_m / EARTH_RADIUS_M / 2) / F.greatest(F.cos(F.radians(farthest)), F.lit(1e-12))
    width = F.degrees(2 * F.asin(F.least(F.lit(1.0), narrow))) * F.lit(1.0001)
    return F.floor(lon / width).cast("long")
