"""Streaming counts: the result does not depend on batch boundaries and survives a restart."""

import os

from pyspark.errors import StreamingQueryException

from tests.rows import as_json_line, growth_rows
from tidemark.streaming import daily_counts, watermarked


def _write_chunks(folder, lines, per_file):
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(lines), per_file):
        path = os.path.join(folder, f"chunk-{i:06d}.txt")
        with open(path, "w") as fh:
            fh.write("\n".join(lines[i:i + per_file]) + "\n")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _lines():
    # Made-up lines: events plus a blank line and a truncated object.
    return [as_json_line(r) for r in growth_rows()] + ["", '{"type": "CreateEvent", "created_at": "2024-0']


def _run(spark, folder, work, per_file, fail_at=None):
    _write_chunks(folder, _lines(), per_file)
    totals = os.path.join(work, "totals")
    fired = []

    def hook(batch_id):
        if batch_id == fail_at and not fired:
            fired.append(batch_id)
            raise RuntimeError("simulated failure before the batch commit")

    def start():
        return daily_counts.start_daily_counts(spark, daily_counts.stream_lines(spark, folder), totals,
                                               os.path.join(work, "ckpt"), after_batch=hook)

    q = start()
    try:
        q.awaitTermination()
    except StreamingQueryException:
        start().awaitTermination()
    return sorted((str(r.period_start), r.event_count) for r in daily_counts.read_day_totals(spark, totals).collect())


def test_totals_independent_of_batches_and_restarts(spark, scratch_dir):
    big = _run(spark, os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "wa"), per_file=1000)
    small = _run(spark, os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "wb"), per_file=7, fail_at=3)
    assert big == small
    assert sum(n for _, n in big) == len(growth_rows())


def test_headline_and_watermarked_counts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    _write_chunks(folder, _lines(), 40)
    history = os.path.join(scratch_dir, "history")
    spark.createDataFrame([("2024-06-01", 4)], "d STRING, event_count BIGINT").selectExpr(
        "to_date(d) AS period_start", "event_count").write.parquet(history)
    head = os.path.join(scratch_dir, "head")
    daily_counts.start_daily_counts(spark, daily_counts.stream_lines(spark, folder), os.path.join(scratch_dir, "t"),
                                    os.path.join(scratch_dir, "c1"), history_table=history,
                                    headline_table=head).awaitTermination()
    h = daily_counts.read_headline(spark, head).first()
    assert (str(h.period_start), h.event_count, h.count_label) == ("2024-06-01", 4, "4")
    sink = os.path.join(scratch_dir, "sink")
    watermarked.start_closed_day_counts(spark, daily_counts.stream_lines(spark, folder), sink,
                                        os.path.join(scratch_dir, "c2")).awaitTermination()
    emitted = {str(r.period_start): r.event_count for r in spark.read.parquet(sink).collect()}
    assert emitted and all(v > 0 for v in emitted.values())
    assert "2024-04-01" not in emitted


def test_closed_counts_and_corrections_add_up_to_all_events(spark, scratch_dir):
    from tests.rows import event

    folder, sink, totals = (os.path.join(scratch_dir, x) for x in ("in", "sink", "totals"))
    on_time = [event(d * 10 + i, f"2024-01-{d:02d}T10:00:00Z") for d in range(2, 12) for i in range(3)]
    late = [event(900 + i, f"2024-01-0{1 + i % 3}T09:00:00Z") for i in range(7)]
    _write_chunks(folder, [as_json_line(r) for r in on_time + late], 6)
    lines = lambda: daily_counts.stream_lines(spark, folder)
    watermarked.start_closed_day_counts(spark, lines(), sink, os.path.join(scratch_dir, "c1")).awaitTermination()
    daily_counts.start_daily_counts(spark, lines(), totals, os.path.join(scratch_dir, "c2")).awaitTermination()
    closed = spark.read.parquet(sink)
    missing = {str(r.period_start): r.event_count for r in watermarked.corrections(closed, daily_counts.read_day_totals(spark, totals)).collect()}
    assert missing == {"2024-01-01": 3, "2024-01-02": 2, "2024-01-03": 2}
    assert {r.event_count for r in closed.collect()} == {3}


def test_counts_keep_their_state_in_few_partitions(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    _write_chunks(folder, _lines(), 1000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for name, start in (("totals", daily_counts.start_daily_counts), ("closed", watermarked.start_closed_day_counts)):
            checkpoint = os.path.join(scratch_dir, f"{name}-checkpoint")
            start(spark, daily_counts.stream_lines(spark, folder), os.path.join(scratch_dir, name), checkpoint).awaitTermination()
            assert len([p for p in os.listdir(os.path.join(checkpoint, "state", "0")) if p.isdigit()]) == 8
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
