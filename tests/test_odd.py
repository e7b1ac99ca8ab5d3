"""The reports on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from loglens.plans import reference_sql as ref
from loglens.plans import runs
from tests import test_core, test_reports
from tests.conftest import TABLES, assert_same

CASES = test_core.CASES + test_reports.CASES + [
    (runs.read_interval_counts, ref.READ_INTERVAL_COUNTS_SQL, False),
    (runs.saved_count_rejects, ref.SAVED_COUNT_REJECTS_SQL, False),
    (runs.ranked_error_intervals_resume, ref.RANKED_ERROR_INTERVALS_RESUME_SQL, True),
]


@pytest.fixture(scope="module")
def odd_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_reference(spark, odd_duck, odd_folder, query, sql, ordered):
    assert_same(query(spark, odd_folder), odd_duck, sql, ordered=ordered)
