"""Published editions: complete after a stop, and equal to the reports they are made from."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans.publishing import publish_tables, published_tables
from tarmac.session import job_dir


def test_stopped_run_leaves_the_earlier_edition(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tarmac-publish-"), "site")
    edition = lambda n: {"a": spark.range(n), "b": spark.range(n).select(F.col("id") * 10)}
    publish_tables(spark, edition(3), folder)
    broken = edition(5) | {"b": spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))}
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, broken, folder)
    assert {name: t.count() for name, t in published_tables(spark, folder, ["a", "b"]).items()} == {"a": 3, "b": 3}
    publish_tables(spark, edition(0), folder)
    assert {name: t.count() for name, t in published_tables(spark, folder, ["a", "b"]).items()} == {"a": 0, "b": 0}


def test_views_equal_their_reports(spark, sf0001):
    sizes = {r.view: r.row_count for r in jobs.publish_dashboard_tables(spark, sf0001).collect()}
    tables = published_tables(spark, job_dir(spark, "publish_dashboard_tables", sf0001), list(sizes))
    assert len(sizes) == 12
    for name, table in tables.items():
        report = getattr(jobs, name)(spark, sf0001)
        assert table.columns == report.columns and table.count() == sizes[name] == report.count()
