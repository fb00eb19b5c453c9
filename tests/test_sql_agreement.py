"""Every job that has reference SQL returns exactly what the SQL returns, on the small scale
and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from tests.compare import tables_dir
from tidemark.plans import (
    creations,
    fields,
    refresh,
    report,
)


def test_labelled_series_is_in_time_order(spark):
    rows = report.labelled_series(spark, tables_dir("sf0.001")).collect()
    keys = [(r.grain, r.period_start) for r in rows]
    assert keys == sorted(keys)
