"""Published versions of the daily series. All rows are made up for the tests."""

from datetime import date

import pytest

from tests.rows import activity_frame, event, write_tables
from tidemark.plans import growth, revisions

D1, D2, D8, D9 = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 8), date(2024, 1, 9)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _tables(spark, folder):
    rows = [event(i, "2024-01-01T05:00:00Z") for i in range(2)]
    rows += [event(i, "2024-01-08T05:00:00Z") for i in range(10, 14)]
    rows += [event(20, "2024-01-01T23:30:00Z", source_file="2024-01-09-0.json"),  # a late event of the first day
             event(21, "2024-01-08T23:30:00Z", type_="PushEvent", source_file="2024-01-09-0.json"),
             event(22, "N/A", source_file="2024-01-02-0.json")]
    return write_tables(spark, folder, activity=activity_frame(spark, rows))


def test_a_late_event_revises_its_day_and_the_rate_a_week_later(spark, scratch_dir):
    found = revisions.published_revisions(spark, _tables(spark, scratch_dir))
    assert _rows(found) == [(D1, D1, 2, 0.0), (D1, D9, 3, 0.0), (D8, D8, 4, 1.0), (D8, D9, 4, (4 - 3) / 3)]


def test_the_series_reads_back_as_published_on_a_date(spark, scratch_dir):
    tables = _tables(spark, scratch_dir)
    found = revisions.published_revisions(spark, tables)
    assert _rows(revisions.as_published(found, D2)) == [(D1, 2, 0.0)]
    assert _rows(revisions.as_published(found, D8)) == [(D1, 2, 0.0), (D8, 4, 1.0)]
    assert _rows(revisions.as_published(found)) == _rows(growth.daily_growth(spark, tables))


def test_recorded_versions_equal_those_derived_at_once(spark, scratch_dir):
    derived = revisions.published_revisions(spark, _tables(spark, scratch_dir))
    root = f"{scratch_dir}/kept"
    for day in (D1, D2, D8, D8, D9):  # one version is recorded twice
        before = _rows(revisions.read_revisions(spark, root).where(f"known_on < '{day}'"))
        revisions.record_version(revisions.as_published(derived, day), root, day)
        assert _rows(revisions.read_revisions(spark, root).where(f"known_on < '{day}'")) == before
    assert _rows(revisions.read_revisions(spark, root)) == _rows(derived)
    with pytest.raises(ValueError):
        revisions.record_version(revisions.as_published(derived, D2), root, D2)
