"""Plan shape: no Python UDFs, no cartesian products, predicates and pruning at the scan."""

import contextlib
import io

import pytest

from regulens.plans import jobs

PLANNED = ["rate_per_1000", "facility_counts", "yearly_inspections", "region_percentiles",
           "top_violators", "event_series", "period_change", "trend_comparison",
           "county_percentiles", "assign_districts", "facilities_with_events"]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scans(plan, table):
    """The detail blocks of the Parquet scans of one table in a formatted plan."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, tiny_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tiny_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, tiny_dir):
    scans = _scans(_plan(jobs.yearly_inspections(spark, tiny_dir)), "inspection_records")
    assert scans and all("lead_agency" not in s and "activity_type" not in s for s in scans)


def test_state_filter_reaches_registry_scan(spark, tiny_dir):
    from pyspark.sql import functions as F
    df = jobs.facility_counts(spark, tiny_dir).where(F.col("state") == "AB")
    plan = _plan(df)
    placement = [s for s in _scans(plan, "facility_registry") if "fac_long" in s]
    assert placement and all("EqualTo(fac_state,AB)" in s for s in placement)


def test_permits_stream_past_the_registry(spark, tiny_dir):
    """No task gathers permits or sorts them before they have met the registry and are spread."""
    tree = _plan(jobs.facilities_with_events(spark, tiny_dir)).split("\n\n")[0].splitlines()
    join = next(i for i, line in enumerate(tree) if "Join" in line)
    assert "ShuffledHashJoin" in tree[join]
    assert not [line for line in tree[join:] if "Aggregate" in line or "Sort" in line]
    # The next step towards the root, past the projection, spreads the joined rows.
    assert next(line for line in reversed(tree[:join]) if "Project" not in line).split("- ")[-1].startswith("Exchange")
