"""Every job with a reference statement returns the rows DuckDB computes from the same tables.

The `odd` folder is a small copy of the tables with extra NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from churnkit.plans import jobs
from churnkit.plans.reference_sql import QUERIES
from churnkit.streaming import jobs as streaming_jobs

# The upload stream and the takeover of stored files need files made first; the batch ingest that they must equal is checked here.
LIBRARY_JOBS = sorted(n for n in QUERIES if (hasattr(jobs, n) or hasattr(streaming_jobs, n)) and n != "migrate_stored_uploads")
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data = os.path.join(data_root, folder)
    df = getattr(jobs, name, None) or getattr(streaming_jobs, name)
    df = df(spark, data)
    actual = [tuple(r) for r in df.collect()]
    expected = duck_rows(data, QUERIES[name], df.columns)
    assert_same_rows(actual, expected, name)
