"""Check that Python workers receive pages in small Arrow batches, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from rosterloom.functions import markup
from rosterloom.jobs import JOBS
from rosterloom.sources.scratch import materialize, spill
from tests import brute_force
from tests.helpers import assert_rows, settings, write_inputs
from tests.made_up import make_edge_case_tables

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PARSING_JOBS = [
    "listing_completeness",
    "roster_build",
    "roster_upsert",
    "crawl_gaps",
    "stats_build",
    "stats_upsert",
    "opponent_rank",
    "full_refresh",
    "refresh_resume",
    "curated_republish",
]


def batch_sizes(spark):
    """Return the byte size of each page's Arrow batch, for 100 pages of 100 KB in one partition."""
    batch_size_udf = arrow_udf(
        lambda pages: pa.array([pages.nbytes] * len(pages)), "bigint"
    )
    return spark.range(100, numPartitions=1).select(
        batch_size_udf(expr("rpad(id, 100000)")).alias("size")
    )


@pytest.mark.parametrize("keep", [materialize, spill])
def test_materialization_uses_small_batches(spark, keep):
    page_count, max_batch_bytes = (
        keep(batch_sizes(spark)).selectExpr("count(*)", "max(size)").first()
    )
    assert page_count == 100 and max_batch_bytes < 2_500_000
    assert batch_sizes(spark).agg(F.max("size")).first()[0] >= 10_000_000


def test_session_batch_size_takes_precedence(spark):
    with settings(spark, {BATCH_SETTING: "300000"}):
        assert spill(batch_sizes(spark)).agg(F.max("size")).first()[0] < 500_000


@pytest.fixture(scope="module")
def long_pages_dir(tmp_path_factory):
    """Write synthetic tables, padding each fetch log to about 40 MB with leading HTML comments."""
    tables = make_edge_case_tables(seed=3)
    for name in ("listing_fetches", "profile_fetches"):
        comment = f"<!--{'x' * (40_000_000 // len(tables[name]))}-->"
        tables[name] = [
            row | {"html": comment + row["html"]} if row.get("html") else row
            for row in tables[name]
        ]
    return write_inputs(tmp_path_factory.mktemp("long_pages"), **tables)


@pytest.mark.parametrize("job", PARSING_JOBS)
def test_jobs_parse_pages_in_small_batches(spark, long_pages_dir, monkeypatch, job):
    def check_batch_size(pages):
        if pages.nbytes > 4_000_000:
            raise MemoryError(f"a batch of {pages.nbytes} bytes")
        return [pages]

    monkeypatch.setattr(markup, "_portions", check_batch_size)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows(
            JOBS[job](spark, long_pages_dir), getattr(brute_force, job)(long_pages_dir)
        )
