"""Plan shape: built-in expressions only, no cartesian products, scans read only needed columns."""

import pytest

from concordia.plans import jobs
from tests.conftest import data_root

PLANNED = ["masters_table_build", "employee_count_qa", "naics_qa", "relationship_delivery_changed",
           "contact_lookup_build", "sibling_relationships", "approx_contact_lookup", "masters_literal_not_in",
           "relationship_delivery"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_and_no_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.unmatched_contact_domains(spark, f"{data_root()}/sf0.001"))
    assert "isSuspended" not in plan and "primaryCountry" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    folder = f"{data_root()}/sf0.001"
    before = sorted(map(tuple, jobs.employee_count_qa(spark, folder).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.employee_count_qa(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_live_status_filter_reaches_the_companies_scan(spark):
    plan = _plan(jobs.employee_count_qa(spark, f"{data_root()}/sf0.001"))
    assert "In(company_status, [active,whitelist])" in plan
