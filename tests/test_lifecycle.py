"""Listing lifecycle: parsers, the snapshot diff, sinks, and the history replay against a run-by-run loop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.functions import number_from_text, relative_age_seconds, seed_count_from_text, seed_price_from_text
from lotwise.operators import lifecycle as lc
from lotwise.plans import lifecycle as jobs
from lotwise.schemas import LISTING_COLUMNS, ddl
from tests.compare import assert_same, duck

CASES = [
    ("listing_clean", jobs.listing_clean, jobs.LISTING_CLEAN_SQL, ["listing_id"]),
    ("master_seed", jobs.master_seed, jobs.MASTER_SEED_SQL, ["listing_id"]),
    ("relative_age", jobs.relative_age, jobs.RELATIVE_AGE_SQL, ["last_updated"]),
    ("text_numbers", jobs.text_numbers, jobs.TEXT_NUMBERS_SQL, ["field", "text"]),
    ("snapshot_diff", jobs.snapshot_diff, jobs.SNAPSHOT_DIFF_SQL, ["listing_id"]),
    ("vanished_listings", jobs.vanished_listings, jobs.VANISHED_LISTINGS_SQL, ["listing_id"]),
    ("sink_rejects", jobs.sink_rejects, jobs.SINK_REJECTS_SQL, ["listing_id"]),
    ("snapshot_validation", jobs.snapshot_validation, jobs.SNAPSHOT_VALIDATION_SQL, ["run_id"]),
    ("insert_if_absent", jobs.insert_if_absent, jobs.INSERT_IF_ABSENT_SQL, ["listing_id"]),
    ("listing_upsert", jobs.listing_upsert, jobs.LISTING_UPSERT_SQL, ["listing_id"]),
    ("live_price_check", jobs.live_price_check, jobs.LIVE_PRICE_CHECK_SQL, ["listing_id"]),
    ("daily_listing_ingest", jobs.daily_listing_ingest, jobs.DAILY_LISTING_INGEST_SQL, ["listing_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql, keys):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(sql, data_dir), keys, exempt=[("time_to_sell", 0.01)])


def test_parsers_golden(spark):
    # Made-up page texts covering units, case, no-break spaces and junk.
    texts = ["Updated 2 hours ago", "Updated 1.5 weeks ago", "45 MINS", "3days 4 hrs", "Updated about 1 month ago",
             "Updated a day ago", None, "Updated 2wks ago", "Updated 3 days ago", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(relative_age_seconds("t")).collect()]
    assert got == [7200.0, 907200.0, 2700.0, 259200.0, 0.0, 0.0, 0.0, 0.0, 259200.0, 0.0]
    nums = ["PKR 2,850,000", "PKR 28.5 lacs", "45,000 km", "Rs. 100", "-5", "Call", "1.2.3", "1,20,000 km", "1.5 kWh"]
    df = spark.createDataFrame([(t,) for t in nums], "t string")
    rows = df.select(number_from_text("t"), seed_price_from_text("t"), seed_count_from_text("t")).collect()
    assert [r[0] for r in rows] == [2850000.0, 28.5, 45000.0, 0.1, 5.0, None, None, 120000.0, 1.5]
    assert rows[4][1] == -5.0 and rows[8][2] == 15.0


def test_diff_truth_table(spark):
    as_of = dt.datetime(2025, 5, 6, 12, 0)
    cols = ddl(LISTING_COLUMNS)

    def row(i, date, last=None):
        return (i, f"T{i}", 1e6, 1.0, "Petrol", 1300.0, "Manual", "Lahore", last, 2018, date, None, None)

    prev = spark.createDataFrame([row(1, dt.datetime(2025, 5, 1)), row(2, dt.datetime(2025, 4, 26)), row(4, None), row(5, None)], cols)
    cur = spark.createDataFrame([row(1, dt.datetime(2025, 5, 6, 10)), row(3, dt.datetime(2025, 4, 26, 12)), row(5, dt.datetime(2025, 5, 5, 12))], cols)
    got = {r.listing_id: r for r in lc.snapshot_diff(prev, cur, F.lit("2025-05-06 12:00:00").cast("timestamp_ntz")).collect()}
    assert {i: r.status for i, r in got.items()} == {1: "present", 2: "sold", 3: "new", 4: "sold", 5: "present"}
    assert got[1].date_posted == dt.datetime(2025, 5, 1) and got[5].date_posted is None
    assert got[2].time_to_sell == 10.5 and got[4].time_to_sell is None
    assert got[3].date_posted == dt.datetime(2025, 4, 26, 12) and as_of


def _loop_replay(spark, data_dir):
    """The daily step applied run after run, the way the state is advanced one day at a time."""
    runs = spark.read.parquet(f"{data_dir}/crawl_runs.parquet")
    snaps = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    state = spark.read.parquet(f"{data_dir}/master_state.parquet")
    out = []
    for r in lc.complete_runs(runs).orderBy("k").collect():
        raw = snaps.where(F.col("run_id") == r.run_id).drop("as_of").withColumn("as_of", jobs.ntz_literal(r.as_of))
        clean = lc.clean_snapshot(lc.first_per_listing(raw, keys=("as_of",)))
        diff = lc.snapshot_diff(state, clean, jobs.ntz_literal(r.as_of)).cache()
        out += [(r.run_id, x.listing_id, x.status, x.date_posted, x.time_to_sell) for x in diff.collect()]
        state = spark.createDataFrame(lc.next_state(diff).collect(), state.schema)
    return out


def test_replay_equals_run_by_run(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    want = sorted(_loop_replay(spark, data_dir), key=lambda t: (t[0], t[1]))
    got = sorted(
        ((r.run_id, r.listing_id, r.status, r.date_posted, r.time_to_sell) for r in jobs.history(spark, data_dir).collect()),
        key=lambda t: (t[0], t[1]),
    )
    assert len(got) == len(want)
    assert got == want


def test_presence_runs_brute_force(spark, data_root):
    data_dir = f"{data_root}/odd"
    runs = spark.read.parquet(f"{data_dir}/crawl_runs.parquet")
    order = [r.run_id for r in lc.complete_runs(runs).orderBy("k").collect()]
    seen = {}
    for r in spark.read.parquet(f"{data_dir}/listing_snapshots.parquet").select("run_id", "listing_id").distinct().collect():
        if r.run_id in order:
            seen.setdefault(int(r.listing_id), set()).add(order.index(r.run_id))
    want = set()
    for lid, ks in seen.items():
        ks = sorted(ks)
        start = prev = ks[0]
        for k in ks[1:] + [None]:
            if k is None or k != prev + 1:
                ended = order[prev + 1] if prev + 1 < len(order) else None
                want.add((lid, order[start], order[prev], prev - start + 1, ended))
                start = k
            prev = k
    got = {tuple(r) for r in jobs.listing_presence_runs(spark, data_dir).collect()}
    assert got == want


def test_status_counts_laws(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    counts = {r.run_id: r for r in jobs.daily_status_counts(spark, data_dir).collect()}
    snaps = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    distinct = dict(snaps.groupBy("run_id").agg(F.countDistinct("listing_id")).collect())
    for run_id, r in counts.items():
        assert r.new + r.present == distinct[run_id]


def test_ingest_refuses_and_is_idempotent(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    runs = spark.read.parquet(f"{data_dir}/crawl_runs.parquet")
    snaps = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    master = spark.read.parquet(f"{data_dir}/master_state.parquet")
    store = jobs.stored_listings(spark, data_dir, f"{scratch}/store")
    bad = runs.where(F.col("outcome") != "complete").first().asDict()
    with pytest.raises(lc.SnapshotRefused):
        jobs.advance_state(spark, master, snaps.where(F.col("run_id") == bad["run_id"]), bad, store, scratch)
    run = jobs.run_info(runs)
    with pytest.raises(lc.SnapshotRefused):
        jobs.advance_state(spark, master, snaps.where(F.lit(False)), run, store, scratch)
    assert store.current() is None
    raw = snaps.where(F.col("run_id") == run["run_id"])
    first = sorted(map(tuple, jobs.advance_state(spark, master, raw, run, store, scratch).collect()))
    stored = store.read().count()
    again = sorted(map(tuple, jobs.advance_state(spark, master, raw, run, store, scratch).collect()))
    assert first == again and store.read().count() == stored
    base = spark.read.parquet(f"{data_dir}/car_listings.parquet").count()
    assert stored > base


def _rows(df):
    """Rows as sortable tuples, NaN written as a marker so that equal rows compare equal."""
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)


def test_insert_if_absent_rerun_adds_nothing(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    a = jobs.insert_if_absent(spark, data_dir, out_dir=scratch).count()
    b = jobs.insert_if_absent(spark, data_dir, out_dir=scratch).count()
    assert a == b
    u1 = _rows(jobs.listing_upsert(spark, data_dir, out_dir=f"{scratch}/u"))
    u2 = _rows(jobs.listing_upsert(spark, data_dir, out_dir=f"{scratch}/u"))
    assert u1 == u2


def test_replay_leaves_out_columns_that_are_not_wanted(spark, sf0001):
    whole, part = (jobs.history(spark, sf0001, texts=t) for t in (None, ("title",)))
    assert [c for c in whole.columns if c not in part.columns] == ["price", "mileage", "fuel", "engine", "transmission", "city", "last_updated", "year"]
    assert sorted(map(str, part.collect())) == sorted(map(str, whole.select(*part.columns).collect()))
    plan = jobs.daily_status_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "run_id" in plan and "transmission" not in plan


def test_an_ad_on_every_page_is_one_row_before_rows_of_a_listing_meet(spark):
    rows = spark.range(4000).selectExpr("1 as k", "if(id % 2 = 0, 7, id) as listing_id", "4000 - id as pos", "concat('t', id) as title")
    got = lc.without_many_repeats(rows, ("k",))
    assert got.count() == 2000 and got.where("listing_id = 7").select("pos", "title").collect() == [(2, "t3998")]


def test_tasks_of_the_replay_follow_the_rows(spark, sf0001, monkeypatch):
    whole = jobs.history(spark, sf0001)
    monkeypatch.setattr(lc, "SORTED_ROWS", 100)
    many = jobs.history(spark, sf0001)
    rows = spark.read.parquet(f"{sf0001}/listing_snapshots.parquet").count()
    sizes = many.groupBy(F.spark_partition_id()).count().collect()
    assert rows > 3000 and len(sizes) > rows // 200
    assert sorted(map(str, many.collect())) == sorted(map(str, whole.collect()))


def test_an_ad_of_many_runs_keeps_its_rows_where_no_run_repeats_it(spark):
    rows = spark.range(3000).selectExpr("id % 3 as k", "5L as listing_id", "id as pos", "'t' as title")
    assert lc.without_many_repeats(rows, ("k",)).count() == 3000
    assert lc.without_many_repeats(rows, ("k",), most=999).count() == 3
