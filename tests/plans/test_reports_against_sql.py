"""Tests that every report with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from shelfledger.plain_sql import get_report_sql
from shelfledger.reports import REPORTS
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name, report in REPORTS.items() if get_report_sql(report)]
)
def test_report_matches_its_sql(spark, tables, name):
    report = REPORTS[name]
    assert_matches_sql(report(spark, tables), get_report_sql(report), tables)
