"""Lane-corridor expressions: parse the recorded JSON once, then use higher-order functions.

A corridor is the array of lane points ahead of a vehicle (about 1 m apart).  The
recorded table keeps it as JSON text; everything here works on the parsed
``array<struct>`` so one parse feeds every feature and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.geometry import wrap_angle
from pyspark.sql.types import ArrayType, StructType

from lanewise.schemas import CORRIDOR, CORRIDOR_POINT


def parse_corridor(text: Column, fields: tuple[str, ...] | None = None) -> Column:
    """Parsed corridor points in order.

    NULL when the text is NULL, empty, invalid JSON or not a JSON array (``from_json``
    would otherwise wrap a bare object into a one-element array); ``[]`` gives an empty
    array.  A field of the wrong type becomes NULL inside its point.  ``fields`` keeps
    only the named point fields, which makes parsing markedly cheaper.
    """
    schema = CORRIDOR
    if fields is not None:
        point = StructType([f for f in CORRIDOR_POINT.fields if f.name in fields])
        schema = ArrayType(point)
    is_array = F.ltrim(text).startswith("[")
    return F.when(is_array, F.from_json(text, schema))


def nearest_distance(corridor: Column, x: Column, y: Column) -> Column:
    """Least Euclidean distance from (x, y) to a corridor point with both coordinates.

    NULL for a NULL or empty corridor or one without a complete point.
    """
    pts = F.filter(corridor, lambda p: p["x"].isNotNull() & p["y"].isNotNull())
    return F.array_min(
        F.transform(
            pts,
            lambda p: F.sqrt((x - p["x"]) * (x - p["x"]) + (y - p["y"]) * (y - p["y"])),
        )
    )


def first_point(corridor: Column) -> Column:
    """First corridor point, NULL for an empty or NULL corridor (no ANSI index error)."""
    return F.get(corridor, 0)


def heading_error(corridor: Column, heading: Column) -> Column:
    """|wrap(heading - first point heading)|, a missing point heading counting as 0.0."""
    p = first_point(corridor)
    ph = F.coalesce(p["heading"], F.lit(0.0))
    return F.when(p.isNotNull(), F.abs(wrap_angle(heading - ph)))


def upcoming_limit(corridor: Column, horizon: int = 20) -> Column:
    """Least speed limit over the first ``horizon`` points; a missing limit counts as 999."""
    head = F.slice(corridor, 1, horizon)
    return F.array_min(F.transform(head, lambda p: F.coalesce(p["speed_limit"], F.lit(999.0))))


def nearest_point(corridor: Column, x: Column, y: Column) -> Column:
    """Struct(d2, idx, px, py, ph) of the nearest complete corridor point, ties lowest index."""
    indexed = F.transform(
        corridor,
        lambda p, i: F.struct(
            ((x - p["x"]) * (x - p["x"]) + (y - p["y"]) * (y - p["y"])).alias("d2"),
            i.alias("idx"),
            p["x"].alias("px"),
            p["y"].alias("py"),
            p["heading"].alias("ph"),
        ),
    )
    complete = F.filter(indexed, lambda s: s["d2"].isNotNull())
    return F.array_min(complete)
