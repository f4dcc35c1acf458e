"""Angles, distances and grid cells as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def wrap_angle(a: Column) -> Column:
    """Wrap an angle in radians to (-pi, pi]; -pi becomes pi."""
    return a - F.lit(TWO_PI) * F.ceil((a - F.lit(math.pi)) / F.lit(TWO_PI))


def wrap_positive(a: Column) -> Column:
    """Wrap an angle to [0, 2*pi)."""
    return F.pmod(a, F.lit(TWO_PI))


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance; written as sqrt(dx*dx + dy*dy) so every engine rounds alike."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def grid_cell(v: Column, extent: float, cells: int) -> Column:
    """Cell index of a coordinate on a grid of ``cells`` cells over [0, extent)."""
    return F.floor(v / F.lit(float(extent)) * F.lit(float(cells))).cast("int")


def cell_key(v: Column, size: float | Column) -> Column:
    """Index of a square spatial-hash cell of side ``size``."""
    s = size if isinstance(size, Column) else F.lit(float(size))
    return F.floor(v / s).cast("long")
