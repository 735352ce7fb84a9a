"""Compaction, reconciliation and repair of the window log."""

from __future__ import annotations

import os

import pytest

from roadflow import operators as ops
from roadflow.jobs import main
from roadflow.plans import messages, window_store
from roadflow.schemas import WINDOW_LOG_COLUMNS
from tests.conftest import data_dir


def rows(df):
    """The rows as text, in which NaN equals NaN."""
    return sorted(repr(tuple(r)) for r in df.select(sorted(df.columns)).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compaction_keeps_current_windows_and_its_laws(spark, scratch, folder):
    root, again = data_dir(folder), os.path.join(scratch, "window_log.parquet")
    log = spark.read.parquet(os.path.join(root, "window_log.parquet"))
    report = window_store.compact_window_store(spark, root, again).collect()
    compacted = spark.read.parquet(again)
    assert compacted.schema == log.schema and rows(compacted) == rows(ops.current_windows(log))
    assert rows(ops.latest_status(compacted)) == rows(ops.latest_status(log))
    assert all(r.rows_before == r.rows_after + r.superseded + r.repeats for r in report)
    assert sum(r.rows_before for r in report) == log.count() and sum(r.repeats + r.superseded for r in report) > 0
    assert all(r.repeats == r.superseded == 0 for r in window_store.compact_window_store(spark, scratch).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_store_agrees_with_the_topic_but_for_its_own_windows(spark, scratch, folder):
    root, store = data_dir(folder), os.path.join(scratch, "window_log.parquet")
    spark.read.parquet(os.path.join(root, "window_log.parquet")).write.parquet(store)
    spark.read.parquet(os.path.join(root, "road_messages.parquet")).write.parquet(os.path.join(scratch, "road_messages.parquet"))
    before = rows(spark.read.parquet(store))
    added = rows(window_store.repair_window_store(spark, scratch, store))
    assert added and rows(spark.read.parquet(store)) == sorted(before + added)
    main(["repair-window-store", "--root", scratch, "--store", store])
    assert spark.read.parquet(store).count() == len(before) + len(added)
    left = window_store.reconcile_window_store(spark, scratch).collect()
    assert {r.problem for r in left} <= {"missing_in_topic"} and all(r.topic_vehicles is None for r in left)


def test_store_filled_from_the_topic_has_no_problems(spark, scratch):
    topic = data_dir("odd")
    spark.read.parquet(os.path.join(topic, "road_messages.parquet")).write.parquet(os.path.join(scratch, "road_messages.parquet"))
    filled = messages.backfill_window_sums(spark, topic).selectExpr("*", "3L AS batch_id")
    filled.union(filled.selectExpr(*WINDOW_LOG_COLUMNS[:3], "1L", "avg_speed", "2L")).write.parquet(os.path.join(scratch, "window_log.parquet"))
    assert window_store.reconcile_window_store(spark, scratch).collect() == []


def test_repair_fills_an_empty_store_from_batch_0(spark, scratch):
    store = os.path.join(scratch, "store")
    spark.read.parquet(os.path.join(data_dir("odd"), "window_log.parquet")).where("false").write.parquet(store)
    added = window_store.repair_window_store(spark, data_dir("odd"), store)
    assert rows(added.drop("batch_id")) == rows(messages.backfill_window_sums(spark, data_dir("odd")))
    assert {r.batch_id for r in added.select("batch_id").distinct().collect()} == {0}
