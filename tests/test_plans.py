"""Checks common to all jobs: they handle an empty source and their physical plans scale."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from scanwise.cli import jobs
from scanwise.plans import advice, reports
from scanwise.sources.extract import extract_query_log
from tests.support import run_concurrently, write_source

JOBS_REQUIRING_HISTORY = ("predict_job_duration", "predict_job_failure")
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|windowspecdefinition\([^,]* (?:ASC|DESC)"
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def on_empty_source(spark, tmp_path_factory):
    """Run every job on an empty source; return the outcomes and the plans of all results and intermediate writes."""
    source = write_source(tmp_path_factory.mktemp("empty"))
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    def run_job(job):
        result_df = job(spark, source)
        plans.append(get_physical_plan(result_df))
        return result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        return (
            run_concurrently(
                {name: partial(run_job, job) for name, job in jobs().items()}
            ),
            plans,
        )


@pytest.mark.parametrize("name", jobs())
def test_job_handles_empty_source(on_empty_source, name):
    outcome = on_empty_source[0][name]
    if name in JOBS_REQUIRING_HISTORY:
        assert "no finished jobs" in str(outcome.exception())
    else:
        assert outcome.result().num_rows == 0


@pytest.mark.parametrize(
    "name", [name for name in jobs() if name not in JOBS_REQUIRING_HISTORY]
)
def test_documented_columns_match_output_schema(on_empty_source, name):
    job_docs = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    columns = ", ".join(on_empty_source[0][name].result().column_names)
    assert re.search(rf"^\| `{name}` \| .+ \| {columns} \|$", job_docs, re.MULTILINE)


def test_plans_have_no_cross_joins_python_udfs_or_global_windows(on_empty_source):
    assert [
        plan for plan in on_empty_source[1] if UNSCALABLE_PLAN_PATTERN.search(plan)
    ] == []


def test_template_filters_do_not_recompute_template(spark, sample):
    assert (
        get_physical_plan(advice.rec_materialization(spark, sample)).count(
            "lower(if ((Contains(query_text"
        )
        == 1
    )


def test_usage_rollup_prunes_unused_text_columns(spark, sample):
    plan = get_physical_plan(reports.usage_rollup(spark, sample))
    assert "query_text" not in plan and "labels_json" not in plan
