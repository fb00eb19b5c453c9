"""Small hand-made feed tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import gzip
import json
import os

ACTIVITY_DDL = ("id STRING, type STRING, created_at STRING, "
                "payload STRUCT<ref_type: STRING, object: STRING>, "
                "actor STRUCT<id: BIGINT, login: STRING>, repo STRUCT<id: BIGINT, name: STRING>, "
                "org STRUCT<id: BIGINT, login: STRING>, source_file STRING")


def event(i, created_at, type_="CreateEvent", ref_type="repository", obj=None, actor=1, repo=None,
          org=None, source_file=None):
    """One activity row; the archive defaults to the event's own hour."""
    if source_file is None:
        source_file = (f"{created_at[:10]}-{int(created_at[11:13])}.json"
                       if created_at and len(created_at) >= 13 and created_at[11:13].isdigit() else "2024-01-01-0.json")
    payload = None if (ref_type is None and obj is None) else (ref_type, obj)
    return (str(i), type_, created_at, payload, (actor, f"user{actor}"), (repo if repo is not None else i, f"o/r{i}"),
            None if org is None else (org, f"org{org}"), source_file)


def activity_frame(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_DDL)


def write_tables(spark, folder, **tables):
    """Write DataFrames as ``<folder>/<name>.parquet``; returns ``folder``."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def as_json_line(row) -> str:
    id_, type_, created_at, payload, actor, repo, org, _ = row
    obj = {"id": id_, "type": type_, "created_at": created_at,
           "actor": {"id": actor[0], "login": actor[1]}, "repo": {"id": repo[0], "name": repo[1]}}
    if payload is not None:
        obj["payload"] = {"ref_type": payload[0], "object": payload[1]}
    if org is not None:
        obj["org"] = {"id": org[0], "login": org[1]}
    return json.dumps(obj)


def write_archives(folder, rows, extra_lines=None, gz=True):
    """Write rows as hourly archive files named by their source_file; returns the paths."""
    os.makedirs(folder, exist_ok=True)
    files = {}
    for r in rows:
        files.setdefault(r[-1], []).append(as_json_line(r))
    for name, lines in (extra_lines or {}).items():
        files.setdefault(name, []).extend(lines)
    paths = []
    for name, lines in files.items():
        path = os.path.join(folder, name + (".gz" if gz else ""))
        opener = gzip.open if gz else open
        with opener(path, "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        paths.append(path)
    return sorted(paths)


# Daily creation counts with the growth each day must get (week-over-week), and the same by month.
GROWTH_DAYS = [
    ("2023-12-31", 27, 0.0), ("2024-01-01", 10, 0.0), ("2024-01-02", 4, 0.0), ("2024-01-08", 15, 0.5),
    ("2024-01-09", 1, -0.75), ("2024-01-10", 6, 0.0), ("2024-01-15", 15, 0.0), ("2024-01-29", 3, 0.0),
    ("2024-02-05", 6, 1.0), ("2024-04-01", 9, 0.0),
]
GROWTH_MONTHS = [("2023-12-01", 27, 0.0), ("2024-01-01", 54, 1.0), ("2024-02-01", 6, -48 / 54),
                 ("2024-04-01", 9, 0.0)]


def growth_rows():
    """Creation events realising GROWTH_DAYS, spread over the hours of each day."""
    rows, i = [], 0
    for day, n, _ in GROWTH_DAYS:
        for k in range(n):
            rows.append(event(i, f"{day}T{k % 24:02d}:{k % 60:02d}:00Z"))
            i += 1
    return rows
