import random

from regulens.operators import spatial as sp

from .builders import registry, ring, shapes, square


def _assign(spark, points, shape_rows, band=0.25):
    reg = registry(spark, [{"registry_id": f"{i:012d}", "fac_state": st, "fac_long": x, "fac_lat": y}
                           for i, (st, x, y) in enumerate(points)])
    out = sp.assign_districts(reg, shapes(spark, shape_rows), band)
    return sorted((int(r.registry_id), r.district) for r in out.collect())


def test_inside_hole_border_outside(spark):
    # District 01: square 0..2 with a hole 0.5..1.5; district 02: square 2..4 sharing the edge x=2.
    rows = [("AB", "01", [[square(0, 0, 2, 2), square(0.5, 0.5, 1.5, 1.5)]]),
            ("AB", "02", [[square(2, 0, 4, 2)]])]
    pts = [("AB", 0.25, 0.25), ("AB", 1.0, 1.0), ("AB", 2.0, 1.0), ("AB", 5.0, 1.0),
           ("AB", 0.5, 1.0), ("AB", None, None)]
    assert _assign(spark, pts, rows) == [(0, "01"), (1, None), (2, "01"), (2, "02"), (3, None),
                                         (4, "01"), (5, None)]


def test_at_large_non_numeric_and_other_state(spark):
    rows = [("AK", "00", [[square(0, 0, 1, 1)]]),
            ("AB", "01", [[square(0, 0, 1, 1)]]), ("AB", "ZZ", [[square(1, 0, 2, 1)]])]
    # At-large states take '00' without a spatial test; 'ZZ' is never assigned;
    # a point is only tested against its own state's districts.
    pts = [("AK", 50.0, 50.0), ("AB", 1.5, 0.5), ("CD", 0.5, 0.5), ("AB", 0.5, 0.5)]
    assert _assign(spark, pts, rows) == [(0, "00"), (1, None), (2, None), (3, "01")]


def test_multipart_and_concave(spark):
    concave = ring((0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3), (0, 0))
    rows = [("AB", "01", [[concave], [square(10, 10, 11, 11)]])]
    pts = [("AB", 0.5, 2.0), ("AB", 1.5, 2.0), ("AB", 2.5, 2.0), ("AB", 10.5, 10.5), ("AB", 1.5, 1.0)]
    assert _assign(spark, pts, rows) == [(0, "01"), (1, None), (2, "01"), (3, "01"), (4, "01")]


def _inside_brute(x, y, polys):
    """Even-odd rule with an on-edge test, point by point, for comparison."""
    crossings, on_edge = 0, False
    for poly in polys:
        for ring in poly:
            for a, b in zip(ring, ring[1:]):
                x1, y1, x2, y2 = a["x"], a["y"], b["x"], b["y"]
                if (min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
                        and (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0):
                    on_edge = True
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
    return on_edge or crossings % 2 == 1


def test_random_points_match_brute_force(spark):
    rnd = random.Random(7)
    concave = ring((0, 0), (4, 0), (4, 4), (2, 1.5), (0, 4), (0, 0))
    polys = {"01": [[concave, square(0.5, 0.5, 1.0, 1.0)]], "02": [[square(4, 0, 6, 4)]]}
    rows = [("AB", k, v) for k, v in polys.items()]
    pts = [("AB", round(rnd.uniform(-1, 7), 2), round(rnd.uniform(-1, 5), 2)) for _ in range(300)]
    pts += [("AB", 4.0, 2.0), ("AB", 2.0, 1.5), ("AB", 0.5, 0.75)]
    expected = sorted([(i, k) for i, (_, x, y) in enumerate(pts) for k, v in polys.items()
                       if _inside_brute(x, y, v)])
    got = [p for p in _assign(spark, pts, rows, band=0.3) if p[1] is not None]
    assert got == expected


def test_edges_and_extent(spark):
    rows = [("AB", "01", [[square(0, 0, 2, 2), square(0.5, 0.5, 1.5, 1.5)]]),
            ("AB", "ZZ", [[square(2, 0, 4, 2)], [square(5, 5, 6, 6)]])]
    edges = sp.district_edges(shapes(spark, rows))
    assert edges.count() == 16
    assert edges.where("is_hole").count() == 4
    reg = registry(spark, [{"registry_id": "000000000001", "fac_long": 0.25, "fac_lat": 0.25},
                           {"registry_id": "000000000002", "fac_long": 3.0, "fac_lat": 1.0},
                           {"registry_id": "000000000003", "fac_long": 1.75, "fac_lat": 1.75}])
    ext = {r.district: r for r in sp.district_extent(shapes(spark, rows), reg).collect()}
    assert (ext["ZZ"].min_x, ext["ZZ"].max_x, ext["ZZ"].max_y) == (2.0, 6.0, 6.0)
    assert ext["01"].facilities == 2 and ext["01"].mean_lon == 1.0
    assert ext["ZZ"].facilities == 1


def _zigzag_district():
    # District 01 is bounded on the east by a saw-tooth of 400 teeth between
    # latitudes 0 and 1, so a 1-degree band holds far more than the edge bound.
    east = [(2.0 + 0.1 * (i % 2), i / 400) for i in range(401)]
    outline = [(0.0, 0.0)] + east + [(0.0, 1.0), (0.0, 0.0)]
    return [("AB", "01", [[ring(*outline)]]), ("AB", "02", [[square(2.2, 0, 3, 1)]])]


def test_fitted_band_height_follows_boundary_detail(spark):
    detailed = sp.fitted_band_height(shapes(spark, _zigzag_district()))
    assert detailed < 0.25
    coarse = sp.fitted_band_height(shapes(spark, [("AB", "01", [[square(0, 0, 2, 2)]])]))
    assert coarse == 0.25


def test_band_height_never_changes_assignment(spark):
    rnd = random.Random(7)
    pts = [("AB", rnd.uniform(-0.2, 3.2), rnd.uniform(-0.1, 1.1)) for _ in range(300)]
    pts += [("AB", 2.0, 0.0), ("AB", 2.1, 1 / 400), ("AB", 2.2, 0.5)]
    rows = _zigzag_district()
    fitted = _assign(spark, pts, rows, band=None)
    assert fitted == _assign(spark, pts, rows, band=1.0) == _assign(spark, pts, rows, band=0.01)
    assert any(d == "01" for _, d in fitted) and any(d == "02" for _, d in fitted)
