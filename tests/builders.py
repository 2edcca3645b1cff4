"""Small hand-made raw tables for unit tests."""

from __future__ import annotations

import datetime as dt

from regulens.sources.tables import SCHEMAS

REGISTRY_FIELDS = [f.name for f in SCHEMAS["facility_registry"].fields]


def registry(spark, rows: list[dict]):
    """Registry rows; unspecified fields are active, located and enrolled nowhere."""
    base = {"fac_name": "PLANT", "fac_state": "AB", "fac_county": "ONE", "dfr_url": "u",
            "fac_lat": 0.5, "fac_long": 0.5, "fac_active_flag": "Y", "air_flag": "N",
            "npdes_flag": "N", "rcra_flag": "N", "ghg_flag": "N",
            "caa_3yr_compl_qtrs_history": None, "cwa_13qtrs_compl_history": None,
            "rcra_3yr_compl_qtrs_history": None, "caa_formal_action_count": None,
            "cwa_formal_action_count": None, "rcra_formal_action_count": None,
            "wkb_geometry": bytearray(b"\x01"), "fac_derived_cd113": None}
    data = []
    for r in rows:
        full = dict(base, **r)
        data.append(tuple(full.get(f) for f in REGISTRY_FIELDS))
    return spark.createDataFrame(data, SCHEMAS["facility_registry"])


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1},
            {"x": x0, "y": y0}]


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def shapes(spark, rows: list[tuple]):
    """Boundary rows ``(state, code, [polygon, ...])``, each polygon a list of rings."""
    return spark.createDataFrame(rows, SCHEMAS["district_shapes"])


def inspections(spark, rows: list[tuple]):
    """Rows ``(activity_id, registry_id, program, date)``."""
    ts = dt.datetime(2025, 1, 1)
    data = [(a, r, p, f"S{r}", d, None, None, ts) for a, r, p, d in rows]
    return spark.createDataFrame(data, SCHEMAS["inspection_records"])


def inspection_rows(spark, rows: list[tuple]):
    """Rows ``(activity_id, registry_id, program, source_id, date)``."""
    ts = dt.datetime(2025, 1, 1)
    data = [(a, r, p, s, d, None, None, ts) for a, r, p, s, d in rows]
    return spark.createDataFrame(data, SCHEMAS["inspection_records"])
