"""Row comparison of a Spark job against a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("facility_registry", "facility_registry_previous", "inspection_records", "violation_records", "effluent_reports",
          "penalty_records", "ghg_reports", "permit_links", "county_names", "inflation_rates",
          "district_shapes", "legislator_docs", "committee_docs")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if hasattr(v, "as_py"):
        v = v.as_py()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalize(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, con, sql: str, limit: int = 5):
    """Return a list of differences (empty when both sides hold the same rows)."""
    cols = spark_df.columns
    left = normalize([tuple(r) for r in spark_df.collect()])
    rel = con.sql(sql)
    dcols = [c for c in rel.columns]
    right = normalize(rel.fetchall())
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: {cols} vs {dcols}")
    if left != right:
        ls, rs = set(left), set(right)
        only_l = [r for r in left if r not in rs][:limit]
        only_r = [r for r in right if r not in ls][:limit]
        problems.append(f"rows differ: spark {len(left)} duckdb {len(right)}; "
                        f"only spark {only_l}; only duckdb {only_r}")
    return problems
