"""Streaming jobs: restart without loss or double counting, first arrivals once."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from loglens import streaming
from loglens.functions.clock import bucket_of, clock_ms
from loglens.operators.records import known_level_records
from loglens.operators.reports import rank_interval_counts
from loglens.plans import core, incremental
from loglens.session import with_settings
from loglens.sources import corpus
from loglens.sources.tables import SCHEMAS, read_table


def _landing(spark, folder, target):
    """Lay the delivered lines out as one file per ingest day, in arrival order."""
    lines = read_table(spark, folder, "log_lines")
    days = sorted(r.d for r in lines.select(F.to_date("ingested_at").alias("d")).distinct().collect())
    paths = []
    for i, day in enumerate(days):
        path = os.path.join(target, f"day={i:03d}")
        lines.where(F.to_date("ingested_at") == F.lit(day)).coalesce(1).sortWithinPartitions("ingested_at").write.parquet(path)
        paths.append(path)
    return paths


def _copy_into(src_dirs, landing):
    os.makedirs(landing, exist_ok=True)
    for src in src_dirs:
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"{os.path.basename(src)}-{name}"))


def test_level_counts_survive_restart(spark, folder, tmp_path):
    days = _landing(spark, folder, str(tmp_path / "days"))
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    files = read_table(spark, folder, "log_files")
    half = len(days) // 2
    _copy_into(days[:half], landing)
    stream = streaming.read_line_stream(spark, landing, max_files_per_trigger=1)
    streaming.publish_each_batch(
        streaming.level_counts_stream(stream), streaming.visible_level_counts, lambda: files, out, ck, available_now=True
    ).awaitTermination()
    first = {r.level: r.n_messages for r in streaming.read_published(spark, out).collect()}
    _copy_into(days[half:], landing)
    stream = streaming.read_line_stream(spark, landing, max_files_per_trigger=1)
    streaming.publish_each_batch(
        streaming.level_counts_stream(stream), streaming.visible_level_counts, lambda: files, out, ck, available_now=True
    ).awaitTermination()
    final = {r.level: r.n_messages for r in streaming.read_published(spark, out).collect()}
    assert final == {r.level: r.n_messages for r in core.level_counts(spark, folder).collect()}
    assert all(first[k] <= final[k] for k in first)


def test_error_ranking_stream(spark, folder, tmp_path):
    days = _landing(spark, folder, str(tmp_path / "days"))
    landing = str(tmp_path / "landing")
    _copy_into(days, landing)
    stream = streaming.read_line_stream(spark, landing, max_files_per_trigger=2)
    files = read_table(spark, folder, "log_files")
    q = streaming.publish_each_batch(
        streaming.error_intervals_stream(stream), streaming.visible_error_counts, lambda: files, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True
    )
    q.awaitTermination()
    got = rank_interval_counts(streaming.read_published(spark, str(tmp_path / "out"))).collect()
    assert got == core.ranked_error_intervals(spark, folder).collect()


def test_first_arrivals_once_after_restart(spark, folder, tmp_path):
    days = _landing(spark, folder, str(tmp_path / "days"))
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    half = len(days) // 2
    _copy_into(days[:half], landing)
    streaming.start_first_arrivals(streaming.read_line_stream(spark, landing, 1), out, ck, available_now=True).awaitTermination()
    _copy_into(days[half:], landing)
    streaming.start_first_arrivals(streaming.read_line_stream(spark, landing, 1), out, ck, available_now=True).awaitTermination()
    got = streaming.read_first_arrivals(spark, out)
    assert got.count() == got.select("line_id").distinct().count()
    want = (
        read_table(spark, folder, "log_lines").groupBy("line_id").agg(F.min("ingested_at").alias("ingested_at"))
    )
    assert got.select("line_id", "ingested_at").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("line_id", "ingested_at")).count() == 0


def test_incremental_merge_resumes_and_is_idempotent(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    lines = read_table(spark, folder, "log_lines")
    dates = incremental.batch_dates(lines)
    cut = dates[len(dates) // 2]
    early = lines.where(F.to_date("ingested_at") < F.lit(cut))
    partial = incremental.incremental_level_counts_merge
    # Fold the first half, then everything: only the missing batches run.
    visible_early = corpus.visible_deliveries(early, read_table(spark, folder, "log_files"))

    def to_records(batch):
        return known_level_records(batch).select("line_id", bucket_of(clock_ms("clock"), 30).alias("bucket"), "level")

    incremental.fold_daily_batches(
        spark, store, visible_early, to_records, ["bucket", "level"], "n_messages",
        "bucket BIGINT, level STRING, n_messages BIGINT",
    )
    assert incremental.committed_batches(spark, store) == incremental.batch_dates(visible_early)
    final = partial(spark, folder, store=store).collect()
    assert final == core.level_counts_by_interval(spark, folder).collect()
    committed = incremental.committed_batches(spark, store)
    before = sorted(incremental.read_counts(spark, store, "").collect())
    assert not incremental.merge_batch(
        spark, store, committed[0], to_records(visible_early), ["bucket", "level"], "n_messages",
        "bucket BIGINT, level STRING, n_messages BIGINT",
    )
    assert incremental.committed_batches(spark, store) == committed
    assert sorted(incremental.read_counts(spark, store, "").collect()) == before


def test_bounded_dedupe_state_gives_same_counts(spark, folder, tmp_path):
    days = _landing(spark, folder, str(tmp_path / "days"))
    landing = str(tmp_path / "landing")
    _copy_into(days, landing)
    stream = streaming.read_line_stream(spark, landing, max_files_per_trigger=3)
    files = read_table(spark, folder, "log_files")
    # Copies in these tables arrive within a few days of each other.
    q = streaming.publish_each_batch(
        streaming.level_counts_stream(stream, dedupe_horizon="10 days"), streaming.visible_level_counts, lambda: files,
        str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True,
    )
    q.awaitTermination()
    got = {r.level: r.n_messages for r in streaming.read_published(spark, str(tmp_path / "out")).collect()}
    assert got == {r.level: r.n_messages for r in core.level_counts(spark, folder).collect()}


def test_incremental_merge_takes_days_in_any_order_and_lines_that_come_later(spark, tmp_path):
    # Made-up lines: the day each arrived on, and its bucket.
    store, schema = str(tmp_path / "store"), "bucket BIGINT, n BIGINT"

    def fold(day, *ids):
        records = spark.createDataFrame([(i, i % 2) for i in ids], "line_id BIGINT, bucket BIGINT")
        return incremental.merge_batch(spark, store, day, records, ["bucket"], "n", schema)

    assert fold("2026-01-01", 1, 2)
    assert fold("2026-01-03", 5, 2)
    assert fold("2026-01-02", 3, 4)
    assert fold("2026-01-01", 1, 2, 6)  # the first day has grown
    assert not fold("2026-01-03", 5, 2)
    assert sorted(map(tuple, incremental.read_counts(spark, store, schema).collect())) == [(0, 3), (1, 3)]


def test_days_are_folded_from_one_read_of_their_lines(spark, tmp_path):
    # Made-up lines: id, bucket, and the day in March on which each arrived.
    rows = [
        (1, 0, 1), (2, 1, 1), (2, 1, 1), (None, 0, 1), (None, 0, 1),
        (2, 1, 2), (3, 0, 2), (3, 1, 2), (None, 0, 2),
        (3, 0, 3), (1, 5, 3), (4, 1, 3),
    ]
    read = spark.sparkContext.accumulator(0)

    def arrive(row):
        read.add(1)
        return row[0], row[1], datetime.datetime(2026, 3, row[2], 12)

    lines = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(arrive), "line_id BIGINT, bucket BIGINT, ingested_at TIMESTAMP_NTZ"
    )
    store = str(tmp_path / "store")
    counts = incremental.fold_daily_batches(
        spark, store, lines, lambda day: day.select("line_id", "bucket"), ["bucket"], "n", "bucket BIGINT, n BIGINT"
    )
    # Lines without an id count once for each day and bucket.
    assert sorted(map(tuple, counts.collect())) == [(0, 4), (1, 3)]
    assert incremental.committed_batches(spark, store) == ["2026-03-01", "2026-03-02", "2026-03-03"]
    assert read.value == len(rows)


def test_folding_days_again_adds_only_new_lines(spark, tmp_path):
    # Made-up lines: id, bucket, and the day in March on which each arrived.
    store, schema = str(tmp_path / "store"), "bucket BIGINT, n BIGINT"

    def fold(*rows):
        arrived = [(i, bucket, datetime.datetime(2026, 3, day, 12)) for i, bucket, day in rows]
        lines = spark.createDataFrame(arrived, "line_id BIGINT, bucket BIGINT, ingested_at TIMESTAMP_NTZ")
        counts = incremental.fold_daily_batches(
            spark, store, lines, lambda day: day.select("line_id", "bucket"), ["bucket"], "n", schema
        )
        assert not os.path.exists(f"{store}/incoming") or not os.listdir(f"{store}/incoming")
        return sorted(map(tuple, counts.collect())), incremental.committed_batches(spark, store)

    assert fold() == ([], [])
    first = [(1, 0, 1), (2, 1, 1), (2, 1, 2), (3, 1, 2)]
    after = [(0, 1), (1, 2)], ["2026-03-01", "2026-03-02"]
    assert fold(*first) == after
    assert fold(*first) == after
    assert fold(*first, (4, 0, 1), (4, 0, 3), (5, 2, 3)) == ([(0, 2), (1, 2), (2, 1)], ["2026-03-01", "2026-03-02", "2026-03-03"])


def test_a_merge_reads_the_list_of_commits_once(spark, tmp_path, monkeypatch):
    # Made-up lines and their buckets.
    store, schema, lists = str(tmp_path / "store"), "bucket BIGINT, n BIGINT", []
    read = incremental._commits
    monkeypatch.setattr(incremental, "_commits", lambda *of: lists.append(of) or read(*of))
    for i, day in enumerate(("2026-01-01", "2026-01-02")):
        records = spark.createDataFrame([(i, 7)], "line_id BIGINT, bucket BIGINT")
        assert incremental.merge_batch(spark, store, day, records, ["bucket"], "n", schema)
        assert len(lists) == i + 1
    assert [tuple(r) for r in incremental.read_counts(spark, store, schema).collect()] == [(7, 2)]


def test_no_matching_errors_give_an_empty_ranking(spark, folder):
    assert incremental.incremental_error_interval_merge(spark, folder, pattern="no such token").collect() == []


def test_a_running_stream_sees_new_manifest_rows(spark, tmp_path):
    # Made-up lines and files; file 2 comes while the stream runs, and file 1 turns out to be hidden.
    at = datetime.datetime(2026, 3, 8, 0, 10)
    landing, manifest = str(tmp_path / "landing"), str(tmp_path / "manifest")

    def add(file_id, path, *ids):
        line = "00:00:01.000 [t] INFO x"
        row = (file_id, "h", path, at.date(), False, 1, at)
        spark.createDataFrame([row], SCHEMAS["log_files"]).write.mode("append").parquet(manifest)
        spark.createDataFrame([(i, file_id, i, "h", at, line) for i in ids], SCHEMAS["log_lines"]).write.mode("append").parquet(landing)

    def latest(out):
        return [tuple(r) for r in streaming.read_published(spark, out).collect()]

    add(1, "logs/a.log", 1, 2)
    stream, out = streaming.read_line_stream(spark, landing), str(tmp_path / "out")
    query = streaming.publish_each_batch(
        streaming.level_counts_by_interval_stream(stream), streaming.visible_interval_counts,
        lambda: spark.read.parquet(manifest), out, str(tmp_path / "ck"), processing_time="0 seconds",
    )
    try:
        query.processAllAvailable()
        assert latest(out) == [(at.date(), 0, "INFO", 2)]
        add(2, "logs/b.log", 3, 4, 4, 5)
        query.processAllAvailable()
        assert latest(out) == [(at.date(), 0, "INFO", 5)]
        add(1, "logs/.a.log", 1)
        query.processAllAvailable()
        assert latest(out) == [(at.date(), 0, "INFO", 3)]
    finally:
        query.stop()


def test_state_is_kept_outside_the_heap_in_few_parts(spark, tmp_path):
    # Made-up lines of one file.
    at = datetime.datetime(2026, 3, 8, 0, 10)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines = [(i, 1, i, "h", at, "00:00:01.000 [t] INFO x") for i in (1, 2, 2)]
    spark.createDataFrame(lines, SCHEMAS["log_lines"]).write.parquet(landing)
    files = spark.createDataFrame([(1, "h", "logs/a.log", at.date(), False, 1, at)], SCHEMAS["log_files"])
    stream = streaming.read_line_stream(with_settings(spark, {"spark.sql.shuffle.partitions": 200}), landing)
    query = streaming.publish_each_batch(
        streaming.level_counts_stream(stream), streaming.visible_level_counts, lambda: files, out, str(tmp_path / "ck"), available_now=True
    )
    query.awaitTermination()
    state = query.recentProgress[0]["stateOperators"]
    assert len(state) == 2
    for operator in state:
        assert operator["numShufflePartitions"] <= 2 * spark.sparkContext.defaultParallelism
        assert any(name.startswith("rocksdb") for name in operator["customMetrics"])
    assert [tuple(r) for r in streaming.read_published(spark, out).collect()] == [("INFO", 2)]
