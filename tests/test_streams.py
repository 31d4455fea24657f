"""Streams: their results equal the batch jobs', and a restart with new files neither loses nor repeats anything."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lotwise.operators import lifecycle as lc
from lotwise.plans import  lifecycle, pages
from lotwise.schemas import LISTING_COLUMNS
from lotwise.streaming import snapshots
from lotwise.streaming import pages as page_stream


def _land(table, folder: str, name: str) -> None:
    """Write one file into a landing folder, later files getting later modification times."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet")
    time.sleep(1.1)


def test_ad_stream_resumes_without_loss_or_repeats(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    table = pq.read_table(f"{data_dir}/listing_pages.parquet")
    ids = sorted(table.column("page_id").to_pylist())
    cut = ids[len(ids) // 2]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(table.filter(pc.less(table["page_id"], cut)), landing, "a")
    first = page_stream.stream_ads(spark, landing, out, max_files=1).count()
    _land(table.filter(pc.greater_equal(table["page_id"], cut)), landing, "b")
    got = page_stream.stream_ads(spark, landing, out, max_files=1)
    again = page_stream.stream_ads(spark, landing, out, max_files=1)
    expected = pages.listing_page_extract(spark, data_dir)
    assert 0 < first < got.count() == expected.count() == again.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_snapshot_stream_ends_with_the_replayed_state_across_a_restart(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    table = pq.read_table(f"{data_dir}/listing_snapshots.parquet")
    runs = spark.read.parquet(f"{data_dir}/crawl_runs.parquet")
    master = spark.read.parquet(f"{data_dir}/master_state.parquet")
    run_ids = sorted(set(table.column("run_id").to_pylist()))
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for r in run_ids[: len(run_ids) // 2]:
        _land(table.filter(pc.equal(table["run_id"], r)), landing, f"run{r}")
    snapshots.stream_state(spark, landing, runs, master, out, max_files=2)
    applied_before = snapshots.StateStore(spark, out, master).applied()
    for r in run_ids[len(run_ids) // 2:]:
        _land(table.filter(pc.equal(table["run_id"], r)), landing, f"run{r}")
    state = snapshots.stream_state(spark, landing, runs, master, out, max_files=2)
    applied_after = snapshots.StateStore(spark, out, master).applied()
    assert applied_before is not None and applied_after > applied_before
    history = lifecycle.history(spark, data_dir)
    last = history.agg(F.max("k")).first()[0]
    final = history.where((F.col("k") == last) & F.col("status").isin("new", "present")).select(*state.columns)
    assert state.count() == final.count() > 0
    assert state.exceptAll(final).count() == 0 and final.exceptAll(state).count() == 0
    states = spark.read.parquet(f"{out}/state").select("as_of").distinct().count()
    assert states == history.select("k").distinct().count()


def test_snapshot_stream_takes_runs_in_pieces_and_rows_that_land_late(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    table = pq.read_table(f"{data_dir}/listing_snapshots.parquet")
    runs = spark.read.parquet(f"{data_dir}/crawl_runs.parquet")
    master = spark.read.parquet(f"{data_dir}/master_state.parquet")
    ids = [r["run_id"] for r in lc.complete_runs(runs).orderBy("k").limit(6).collect()]
    runs = runs.where(F.col("run_id").isin(ids))
    table = table.filter(pc.is_in(table["run_id"], pa.array(ids)))
    number = pa.array(range(table.num_rows))
    # The second run lands half now and half at the very end; the others are split over two calls.
    late = pc.and_(pc.equal(table["run_id"], ids[1]), pc.greater(pc.bit_wise_and(number, 1), 0))
    early = pc.and_(pc.invert(late), pc.less(number, table.num_rows // 2))
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for name, rows in (("a", early), ("b", pc.invert(pc.or_(late, early))), ("c", late)):
        _land(table.filter(rows), landing, name)
        state = snapshots.stream_state(spark, landing, runs, master, out)
    history = lc.replay_history(master, runs, spark.read.parquet(f"{data_dir}/listing_snapshots.parquet"))
    last = history.agg(F.max("k")).first()[0]
    final = history.where((F.col("k") == last) & F.col("status").isin("new", "present")).select(*state.columns)
    assert state.exceptAll(final).count() == 0 and final.exceptAll(state).count() == 0 < final.count()


def test_a_batch_reads_the_runs_it_needs(spark, scratch):
    """Made-up rows of three runs; the last batch brings one more row of the newest run."""
    runs = spark.createDataFrame([(i, "Sedan", dt.datetime(2025, 3, i), "complete") for i in (1, 2, 3)], "run_id bigint, body_type string, as_of timestamp_ntz, outcome string")
    master = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in LISTING_COLUMNS))
    store = snapshots.StateStore(spark, scratch, master)
    rows = lambda *found: spark.createDataFrame(
        [(r, dt.datetime(2025, 3, r), None, i, "Sedan", str(i), *["1"] * 10) for r, i in found], snapshots.SNAPSHOT_SCHEMA)
    assert store.apply(runs, store.stage(rows((1, 7), (2, 7), (3, 7)), 0)) == [1, 2, 3]
    landed = store.stage(rows((3, 8)), 1)
    assert landed == {3} == store.stage(rows((3, 8)), 1)  # a batch that is repeated after a restart
    read = {f.split("run_id=")[1][0] for f in store.staged([3]).inputFiles()}
    assert read == {"3"} and store.staged([3]).count() == 2
    assert store.apply(runs, landed) == [3]
    assert {r.listing_id: r.status for r in store.state().collect()} == {7: "present", 8: "new"}
