"""Point-in-polygon assignment of facilities to districts.

Boundaries arrive as nested lists: polygons, each a list of closed rings (the
first the outside, later ones holes), each a list of ``(x, y)`` points in planar
degrees. The join works in three declarative steps:

1. Flatten every ring into edges (one row per consecutive point pair).
2. Index each edge by the horizontal latitude bands it spans. A point only
   needs the edges of its own state in its own band whose latitude range holds
   it, so the join is an equi-join on ``(state, band)`` followed by a range
   filter, never a cross product.
3. Per point and district, count the edges crossed by a ray running east from
   the point (even-odd rule over all rings of all polygons, so holes work) and
   test whether the point lies exactly on an edge. Inside means an odd count or
   on an edge, so a border point belongs to every district it touches.

The edge table derives from the boundary table, whose size is fixed by the
number of districts, and is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Height in degrees of the latitude bands that index the edges. None fits the
# height to the boundaries (see fitted_band_height); a number fixes it.
DEFAULT_BAND_HEIGHT = None
# Band heights tried, coarsest first, when the height is fitted.
BAND_HEIGHTS = (0.25, 0.1, 0.05, 0.025, 0.01, 0.005)
# A finer height is chosen only while the mean number of edges per (state,
# band) is still more than this factor, plus one edge, above the finest
# candidate's mean.
BAND_TOLERANCE = 1.1
# Largest banded edge table that is broadcast; beyond it the join shuffles on (state, band).
MAX_BROADCAST_EDGES = 2_000_000

NUMERIC_CODE = r"^[0-9]+$"
AT_LARGE_CODE = "00"


def district_edges(shapes: DataFrame) -> DataFrame:
    """One row per edge of every ring of every polygon of every boundary row."""
    polygons = shapes.select("state", F.col("cd118fp").alias("district"),
                             F.posexplode("coordinates").alias("polygon", "rings"))
    rings = polygons.select("state", "district", "polygon",
                            F.posexplode("rings").alias("ring", "points"))
    edges = rings.select(
        "state", "district", "polygon", "ring",
        F.posexplode(F.arrays_zip(
            F.slice("points", 1, F.greatest(F.size("points") - 1, F.lit(0))),
            F.slice("points", 2, F.greatest(F.size("points") - 1, F.lit(0))),
        )).alias("edge", "pair"))
    return edges.select(
        "state", "district",
        F.col("polygon").cast("int").alias("polygon"),
        F.col("ring").cast("int").alias("ring"),
        F.col("edge").cast("int").alias("edge"),
        (F.col("ring") > 0).alias("is_hole"),
        F.col("pair.0.x").alias("x1"), F.col("pair.0.y").alias("y1"),
        F.col("pair.1.x").alias("x2"), F.col("pair.1.y").alias("y2"),
    )


def district_bounds(shapes: DataFrame) -> DataFrame:
    """Bounding box of each boundary row over all points of all rings."""
    pts = (shapes.select("state", F.col("cd118fp").alias("district"),
                         F.explode(F.flatten(F.flatten("coordinates"))).alias("p")))
    return pts.groupBy("state", "district").agg(
        F.min("p.x").alias("min_x"), F.max("p.x").alias("max_x"),
        F.min("p.y").alias("min_y"), F.max("p.y").alias("max_y"))


def _banded_edges(shapes: DataFrame, band_height: float) -> DataFrame:
    """Edges indexed by latitude band, each carrying its district's bounding box.

    The box lets the join drop every district whose box misses the point, so
    a point meets only the edges of the few districts that could hold it.
    """
    boxes = district_bounds(shapes).select(
        "state", "district", F.col("min_x").alias("box_min_x"), F.col("max_x").alias("box_max_x"))
    e = district_edges(shapes).join(boxes, ["state", "district"])
    lo_y, hi_y = F.least("y1", "y2"), F.greatest("y1", "y2")
    return e.select(
        "state", "district", "x1", "y1", "x2", "y2", "box_min_x", "box_max_x",
        lo_y.alias("min_y"), hi_y.alias("max_y"),
        F.least("x1", "x2").alias("min_x"), F.greatest("x1", "x2").alias("max_x"),
        F.explode(F.sequence(F.floor(lo_y / band_height), F.floor(hi_y / band_height)))
        .alias("band"))


def fitted_band_height(shapes: DataFrame, heights=BAND_HEIGHTS,
                       tolerance: float = BAND_TOLERANCE) -> float:
    """The coarsest band height at which finer bands would no longer thin out the edges.

    A point is tested against the edges of its own (state, band), so the mean
    edge count per band is the work per point. Detailed boundaries keep
    getting thinner bands as the height shrinks and are given a fine height;
    coarse ones stop improving early and keep a coarse height, which keeps
    the edge table small. One aggregate over the boundary table (its size is
    fixed by the number of districts) measures every candidate at once. The
    height never changes which districts hold a point. Remembered per
    session for the same boundary plan.
    """
    key = (id(shapes.sparkSession), shapes.semanticHash(), tuple(heights), tolerance)
    if key not in _FITTED:
        edges = district_edges(shapes)
        lo_y, hi_y = F.least("y1", "y2"), F.greatest("y1", "y2")
        per_height = edges.select("state", lo_y.alias("lo"), hi_y.alias("hi"),
                                  F.explode(F.array(*[F.lit(float(h)) for h in heights])).alias("h"))
        banded = per_height.select("state", "h", F.explode(F.sequence(
            F.floor(F.col("lo") / F.col("h")), F.floor(F.col("hi") / F.col("h")))).alias("band"))
        mean = {r["h"]: r["m"] for r in
                banded.groupBy("h", "state", "band").count()
                .groupBy("h").agg(F.avg("count").alias("m")).collect()}
        finest = mean.get(float(min(heights)))
        if finest is None:
            _FITTED[key] = max(heights)
        else:
            _FITTED[key] = max(h for h in heights
                               if mean.get(float(h), 0.0) <= tolerance * finest + 1.0)
    return _FITTED[key]


_FITTED: dict = {}


def banded_edge_rows(shapes: DataFrame, band_height: float | None = DEFAULT_BAND_HEIGHT) -> int:
    """Exact row count of the banded edge table, from one narrow aggregate over the boundaries.

    Each edge contributes one row per latitude band it spans; the sum runs
    over the ring arrays with higher-order functions, without building the
    table. The count is remembered per session for the same boundary plan.
    """
    if band_height is None:
        band_height = fitted_band_height(shapes)
    key = (id(shapes.sparkSession), shapes.semanticHash(), band_height)
    if key not in _EDGE_ROWS:
        h = F.lit(float(band_height))

        def ring_rows(ring):
            n = F.greatest(F.size(ring) - 1, F.lit(0))
            per_edge = F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n), lambda a, b: (
                F.floor(F.greatest(a["y"], b["y"]) / h) - F.floor(F.least(a["y"], b["y"]) / h) + 1))
            return F.aggregate(per_edge, F.lit(0).cast("long"), lambda acc, x: acc + x)

        rows = F.aggregate(F.transform(F.flatten("coordinates"), ring_rows), F.lit(0).cast("long"),
                           lambda acc, x: acc + x)
        _EDGE_ROWS[key] = shapes.select(F.sum(rows).alias("n")).first()["n"] or 0
    return _EDGE_ROWS[key]


_EDGE_ROWS: dict = {}


def points_in_districts(points: DataFrame, shapes: DataFrame,
                        band_height: float | None = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Pairs ``(point_id, state, district)`` for every boundary row holding the point.

    ``points`` has columns ``point_id``, ``state``, ``x``, ``y``; a point is only
    tested against the boundaries of its own state. Points with a NULL
    coordinate match nothing.
    """
    if band_height is None:
        band_height = fitted_band_height(shapes)
    edges = _banded_edges(shapes, band_height)
    if banded_edge_rows(shapes, band_height) <= MAX_BROADCAST_EDGES:
        edges = F.broadcast(edges)
    pts = (points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
           .withColumn("band", F.floor(F.col("y") / band_height)))
    cand = pts.join(edges, ["state", "band"]).where(
        (F.col("y") >= F.col("min_y")) & (F.col("y") <= F.col("max_y"))
        & (F.col("x") <= F.col("max_x"))
        & (F.col("x") >= F.col("box_min_x")) & (F.col("x") <= F.col("box_max_x")))
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    cross = dx * (F.col("y") - F.col("y1")) - dy * (F.col("x") - F.col("x1"))
    on_edge = (F.col("x") >= F.col("min_x")) & (cross == 0)
    straddles = (F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y"))
    # The east-pointing ray crosses the edge when the edge straddles the
    # point's latitude and meets it east of the point.
    crosses = F.when(straddles, F.col("x") < F.col("x1") + (F.col("y") - F.col("y1")) * dx / dy)
    hits = cand.groupBy("point_id", "state", "district").agg(
        F.max(on_edge.cast("int")).alias("on_edge"),
        F.sum(F.coalesce(crosses, F.lit(False)).cast("int")).alias("crossings"))
    return (hits.where((F.col("on_edge") == 1) | (F.col("crossings") % 2 == 1))
            .select("point_id", "state", "district"))


def at_large_states(shapes: DataFrame) -> DataFrame:
    """States whose only boundary code is the at-large code '00'.

    A plain sum rather than ``count_if``: ``count_if`` introduces a named
    common expression whose name differs per use, which keeps Spark from
    reusing this aggregate's shuffle when a plan places facilities twice.
    """
    other = F.when(F.coalesce(F.col("cd118fp") != AT_LARGE_CODE, F.lit(False)), 1).otherwise(0)
    return (shapes.groupBy("state")
            .agg(F.sum(other).alias("other"))
            .where(F.col("other") == 0)
            .select("state"))


def numeric_districts(shapes: DataFrame) -> DataFrame:
    """Distinct ``(state, district)`` with a numeric code, as two digits."""
    return (shapes.where(F.col("cd118fp").rlike(NUMERIC_CODE))
            .select("state", F.format_string("%02d", F.col("cd118fp").cast("int")).alias("district"))
            .distinct())


def facility_districts(facilities: DataFrame, shapes: DataFrame,
                       band_height: float | None = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Assign facilities to districts of their own state; only matched pairs.

    ``facilities`` has ``registry_id``, ``state``, ``lon``, ``lat``. In an
    at-large state every facility goes to '00' without a spatial test; in other
    states each numeric district whose polygon holds or touches the point.
    Non-numeric codes are never assigned.
    """
    at_large = at_large_states(shapes)
    numeric_shapes = (shapes.where(F.col("cd118fp").rlike(NUMERIC_CODE))
                      .join(at_large, "state", "left_anti"))
    spatial = facilities.join(at_large, "state", "left_anti").select(
        F.col("registry_id").alias("point_id"), "state",
        F.col("lon").alias("x"), F.col("lat").alias("y"))
    matched = points_in_districts(spatial, numeric_shapes, band_height).select(
        F.col("point_id").alias("registry_id"), "state",
        F.format_string("%02d", F.col("district").cast("int")).alias("district"))
    large = facilities.join(at_large, "state", "left_semi").select(
        "registry_id", "state", F.lit(AT_LARGE_CODE).alias("district"))
    return matched.unionByName(large)


def assign_districts(registry: DataFrame, shapes: DataFrame,
                     band_height: float | None = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Every active facility with each district it falls in, or one NULL-district row."""
    from .facilities import active_registry
    active = active_registry(registry).select(
        "registry_id", F.col("fac_state").alias("state"),
        F.col("fac_long").alias("lon"), F.col("fac_lat").alias("lat"))
    matched = facility_districts(active, shapes, band_height)
    unmatched = active.join(matched, "registry_id", "left_anti").select(
        "registry_id", "state", F.lit(None).cast("string").alias("district"))
    return matched.unionByName(unmatched)


def district_extent(shapes: DataFrame, registry: DataFrame,
                    band_height: float | None = DEFAULT_BAND_HEIGHT) -> DataFrame:
    """Bounding box of each boundary row and the mean point of the active facilities inside it."""
    from .facilities import active_registry
    pts = active_registry(registry).select(
        F.col("registry_id").alias("point_id"), F.col("fac_state").alias("state"),
        F.col("fac_long").alias("x"), F.col("fac_lat").alias("y"))
    inside = points_in_districts(pts, shapes, band_height).join(
        pts.select("point_id", "x", "y"), "point_id")
    stats = inside.groupBy("state", "district").agg(
        F.count(F.lit(1)).alias("facilities"),
        # Exact decimal means, so the result does not depend on row order.
        F.avg(F.col("x").cast("decimal(38,9)")).cast("double").alias("mean_lon"),
        F.avg(F.col("y").cast("decimal(38,9)")).cast("double").alias("mean_lat"))
    return (district_bounds(shapes).join(stats, ["state", "district"], "left")
            .select("state", "district", "min_x", "max_x", "min_y", "max_y",
                    F.coalesce("facilities", F.lit(0)).cast("long").alias("facilities"),
                    "mean_lon", "mean_lat"))
