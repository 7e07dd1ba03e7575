"""Physical plans: no Python UDFs, no cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from claimlake.jobs import fills as jf
from claimlake.jobs import gold as jg
from claimlake.jobs import labels as jl
from claimlake.jobs import marts as jm
from claimlake.jobs import patients as jp

LAZY_JOBS = [
    jf.dedupe_raw_fills,
    jf.rejected_split,
    jf.duplicate_claims,
    jf.incremental_scan,
    jg.fills_by_drug_class,
    jg.measures_by_channel_and_payer,
    jg.star_join,
    jg.point_in_time_patients,
    jg.plan_mismatch,
    jg.calendar_dimension,
    jp.current_patients,
    jp.latest_patient_rows,
    jl.flattened_labels,
    jl.latest_labels,
    jm.opioid_review,
    jm.plan_cost_trend,
    jm.reject_rate,
    jm.refill_gaps,
    jm.top_opioid_prescribers,
    jm.distinct_patients_by_month,
    jm.plan_paid_quantiles,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, tiny_tables, job):
    text = plan_text(job(spark, tiny_tables))
    for node in FORBIDDEN:
        assert node not in text, f"{job.__name__} plans {node}"


def test_file_marks_read_only_the_file_times(spark, tiny_tables):
    text = plan_text(jf.high_water_marks(spark, tiny_tables))
    assert "ReadSchema: struct<_file_modified_at:timestamp>" in text


def test_incremental_scan_pushes_file_time_filter(spark, tiny_tables):
    text = plan_text(jf.incremental_scan(spark, tiny_tables))
    assert "PushedFilters" in text and "_file_modified_at" in text.split("PushedFilters", 1)[1]


def test_formulary_lookup_is_broadcast_once_small(spark, tiny_tables):
    df = jg.fills_by_drug_class(spark, tiny_tables)
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
