"""Test that text jobs expressible in SQL match their reference queries."""

import pytest

from shelfcast.llm import jobs, jobs_sql
from tests.compare import assert_same_table
from tests.llm.samples import run_text_sql


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "page_archive", "repeated_lines", "near_duplicates"],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_same_table(
        getattr(jobs, name)(spark, sample_dir),
        run_text_sql(getattr(jobs_sql, name.upper()), sample_dir),
    )
