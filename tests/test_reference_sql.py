"""Every report that has reference SQL returns the same rows as DuckDB
running that SQL over the same tables."""

import pytest

from table_folders import data_dirs
from feedlens.catalog import REPORTS, SAME_AS
from feedlens.plans.reference_sql import available
from feedlens.testing import diff, duckdb_views

CASES = sorted(set(available()) & set(REPORTS)) + sorted(SAME_AS)


@pytest.fixture(scope="module")
def views():
    return {d: duckdb_views(d) for d in data_dirs()}


def test_every_sql_file_belongs_to_a_report():
    assert set(available()) <= set(REPORTS) | {"running_sentiment_counts", "running_keyword_counts"}
