"""Listing lifecycle jobs: clean the first complete crawl, diff it against the state, store it, replay the history.

Jobs that write take their output folder from the session's shared folder (a fresh one per call) unless one is
given, and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import lifecycle as lc
from lotwise.operators import market, pages, pricing
from lotwise.schemas import LISTING_COLUMNS, LISTING_NAMES, STORED_LISTING_NAMES, ddl
from lotwise.session import job_dir
from lotwise.sources import sinks
from lotwise.sources.keyed import KeyedTable
from lotwise.sources.tables import read_table, table_path


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "crawl_runs")


def _snapshots(spark, data_dir):
    return read_table(spark, data_dir, "listing_snapshots")


def _master(spark, data_dir):
    return read_table(spark, data_dir, "master_state")


def first_run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the first complete run, with its ``as_of``."""
    return lc.snapshot_of(_snapshots(spark, data_dir), lc.first_complete_run(_runs(spark, data_dir)))


def listing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing rows of the first complete crawl, one per listing."""
    return lc.clean_snapshot(lc.first_per_listing(first_run_rows(spark, data_dir), keys=("as_of",)))


def relative_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored age text with its age in seconds."""
    return lc.relative_ages(_snapshots(spark, data_dir))


def text_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored price, mileage and engine text with its daily and seeding values."""
    return lc.text_numbers(_snapshots(spark, data_dir))


def master_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first listing state seeded from the first complete crawl."""
    return lc.seed_state(lc.first_per_listing(first_run_rows(spark, data_dir), keys=("as_of",)))


def _as_of(spark, data_dir):
    return lc.first_complete_run(_runs(spark, data_dir)).select("as_of").scalar()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, present and sold labels of the stored state against the first complete crawl."""
    return lc.snapshot_diff(_master(spark, data_dir), listing_clean(spark, data_dir), _as_of(spark, data_dir))


def vanished_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """State listings missing from the first complete crawl."""
    return lc.vanished_listings(_master(spark, data_dir), first_run_rows(spark, data_dir))


def sink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff rows the stored table refuses for a missing posting time."""
    return lc.sink_rejects(snapshot_diff(spark, data_dir))


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and listing counts per crawl run and whether it may change the state."""
    return lc.validate_runs(_runs(spark, data_dir), _snapshots(spark, data_dir))


def stored_listings(spark: SparkSession, data_dir: str, root: str) -> sinks.VersionedTable:
    """The stored listing table, versioned under ``root`` on top of the table in ``data_dir``."""
    return sinks.VersionedTable(spark, root, base_path=table_path(data_dir, "car_listings"))


def updated_listings(spark: SparkSession, data_dir: str, root: str) -> KeyedTable:
    """The same table kept under ``root`` for writes that also update stored rows."""
    return KeyedTable(spark, root, read_table(spark, data_dir, "car_listings"), "listing_id")


def insert_if_absent(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored table after inserting the diff rows whose listing id it lacks; stored rows win."""
    root = out_dir or job_dir(spark, "insert_if_absent")
    table = stored_listings(spark, data_dir, f"{root}/car_listings")
    diff = snapshot_diff(spark, data_dir)
    sinks.insert_if_absent(table, diff, "listing_id", not_null=["date_posted"])
    return table.read().select(*STORED_LISTING_NAMES)


def listing_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored table after writing the diff rows in update mode, keeping each stored row's dealer cost."""
    root = out_dir or job_dir(spark, "listing_upsert")
    table = updated_listings(spark, data_dir, f"{root}/car_listings")
    table.upsert(snapshot_diff(spark, data_dir), not_null=["date_posted"], keep=["cost_basis"])
    return table.read().select(*STORED_LISTING_NAMES)


def ntz_literal(ts) -> "F.Column":
    """A zone-less timestamp literal, exact to the microsecond whatever the clock zone of this process."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_stamp() -> "F.Column":
    """A row's snapshot time as the name of its state's folder, to the microsecond."""
    return F.date_format("as_of", "yyyyMMdd'T'HHmmssSSSSSS")


def _stamp(ts) -> str:
    return ts.strftime("%Y%m%dT%H%M%S%f")


def advance_state(
    spark: SparkSession,
    state: DataFrame,
    raw: DataFrame,
    run: dict,
    store: sinks.VersionedTable,
    out_dir: str,
) -> DataFrame:
    """Advance the listing state by one crawl run and return the next state, read back from storage.

    ``run`` holds the run's ``run_id``, ``as_of`` and ``outcome``. An incomplete run, a snapshot without a
    ``listing_id`` column or without rows is refused before anything is written. Then: keep the first row per listing
    by ``pos``, clean it, stage it as CSV, diff it against ``state``, insert the unseen listings into ``store`` (rows
    without a posting time are refused) and write the next state under the run's ``as_of``. Every write is keyed by
    the run, so running the same run again writes the same state and stores nothing twice.
    """
    if run.get("outcome") != "complete":
        raise lc.SnapshotRefused(f"run {run.get('run_id')} is {run.get('outcome')}, not complete")
    if "listing_id" not in raw.columns:
        raise lc.SnapshotRefused("snapshot has no listing_id column")
    if raw.isEmpty():
        raise lc.SnapshotRefused(f"run {run.get('run_id')} has no rows")
    stamp = _stamp(run["as_of"])
    state_path = f"{out_dir}/state/as_of={stamp}"
    if sinks.path_exists(spark, f"{state_path}/_SUCCESS"):
        return spark.read.parquet(state_path)
    as_of = ntz_literal(run["as_of"])
    cleaned = lc.clean_snapshot(lc.first_per_listing(raw.drop("as_of").withColumn("as_of", as_of), keys=("as_of",)))
    sinks.write_csv(cleaned, f"{out_dir}/stage/as_of={stamp}")
    diff_path = f"{out_dir}/diff/as_of={stamp}"
    lc.snapshot_diff(state, cleaned, as_of).write.mode("overwrite").parquet(diff_path)
    diff = spark.read.parquet(diff_path)
    sinks.insert_if_absent(store, diff, "listing_id", not_null=["date_posted"])
    lc.next_state(diff).write.mode("overwrite").parquet(state_path)
    return spark.read.parquet(state_path)


def run_info(runs: DataFrame, run_id: int | None = None) -> dict:
    """One run's ``run_id``, ``as_of`` and ``outcome``; by default the first complete run. A one-row collect."""
    if run_id is None:
        row = lc.first_complete_run(runs).join(runs.select("run_id", "outcome"), "run_id").first()
    else:
        row = runs.where(F.col("run_id") == run_id).select("run_id", "as_of", "outcome").first()
    return row.asDict()


def daily_listing_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Advance the stored state by the first complete crawl: stage, diff, store unseen listings, write the state."""
    root = out_dir or job_dir(spark, "daily_listing_ingest")
    runs = _runs(spark, data_dir)
    run = run_info(runs)
    raw = _snapshots(spark, data_dir).where(F.col("run_id") == run["run_id"])
    store = stored_listings(spark, data_dir, f"{root}/car_listings")
    return advance_state(spark, _master(spark, data_dir), raw, run, store, root).select(*LISTING_NAMES)


def history(spark: SparkSession, data_dir: str, texts: tuple[str, ...] | None = None) -> DataFrame:
    """The replayed diff of every complete run, with all scraped columns or those in ``texts``."""
    return lc.replay_history(_master(spark, data_dir), _runs(spark, data_dir), _snapshots(spark, data_dir), texts=texts)


def snapshot_history_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay every complete run from the stored state; write every run's state under its ``as_of``.

    The replayed diff is written once and read back, which cuts the lineage; the states are then written in one
    partitioned write, one folder per ``as_of``.
    """
    root = out_dir or job_dir(spark, "snapshot_history_replay")
    with sinks.open_folders(spark):
        history(spark, data_dir).write.mode("overwrite").partitionBy("run_id").parquet(f"{root}/history")
    written = spark.read.parquet(f"{root}/history")
    states = written.where(F.col("status").isin("new", "present")).select(as_of_stamp().alias("as_of"), *LISTING_NAMES)
    with sinks.open_folders(spark):
        states.write.mode("overwrite").partitionBy("as_of").parquet(f"{root}/state")
    return written.select(F.col("run_id").cast("bigint").alias("run_id"), "listing_id", "status", "date_posted", "time_to_sell")


def listing_table_catch_up(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, most_runs: int | None = None
) -> DataFrame:
    """The stored listing table after every complete crawl run that was not yet applied, oldest first.

    Goes on from the last state under ``out_dir``, or from the stored starting state, and takes at most ``most_runs`` runs
    when given. All runs are replayed in one pass; a listing's latest row with a posting time is what writing run after run
    would leave in the table. The state after each run is written under its ``as_of``. The mark of a run is set last, so a
    call that failed half-way is repeated whole and changes nothing twice.
    """
    root = out_dir or job_dir(spark, "listing_table_catch_up")
    store, snapshots = updated_listings(spark, data_dir, f"{root}/car_listings"), _snapshots(spark, data_dir)
    done = [d.removeprefix("as_of=") for d in sinks.child_dirs(spark, f"{root}/applied")]
    state = _master(spark, data_dir)
    todo = lc.complete_runs(lc.runs_with_rows(_runs(spark, data_dir), snapshots)).withColumn("stamp", as_of_stamp()).orderBy("k")
    if done:
        state = spark.read.parquet(f"{root}/state/as_of={max(done)}").select(*LISTING_NAMES)
        todo = todo.where(F.col("stamp") > max(done))
    runs = (todo.limit(most_runs) if most_runs else todo).collect()  # one row per crawl
    if runs:
        chosen = _runs(spark, data_dir).where(F.col("run_id").isin([r["run_id"] for r in runs]))
        path = f"{root}/history/until={runs[-1]['stamp']}"
        lc.replay_history(state, chosen, snapshots).write.mode("overwrite").parquet(path)
        history = spark.read.parquet(path)
        accepted, _ = sinks.reject_missing(history, ["date_posted"])
        latest = accepted.groupBy("listing_id").agg(F.max_by(F.struct(*LISTING_NAMES), "k").alias("row")).select("row.*")
        store.upsert(latest, not_null=["date_posted"], keep=["cost_basis"])
        states = history.where(F.col("status") != "sold").select(as_of_stamp().alias("as_of"), *LISTING_NAMES)
        with sinks.open_folders(spark):
            states.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(f"{root}/state")
        for r in runs:
            sinks.touch(spark, f"{root}/applied/as_of={r['stamp']}/_DONE")
    return store.read().select(*STORED_LISTING_NAMES)


_STATES = f"{ddl(LISTING_COLUMNS)}, body_type STRING, as_of STRING"


def _write_by_run(rows: DataFrame, path: str) -> None:
    """Write ``rows`` into a folder per body type and snapshot time, replacing those folders only."""
    writer = rows.repartition("body_type", "as_of").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("body_type", "as_of").parquet(path)


def listing_page_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each body type's listing state after its last complete crawl, kept from the stored result pages.

    Every body type is crawled on its own and starts without a state. A call takes the complete runs that are later than
    the last one applied under ``out_dir``; runs without ads change nothing. Each run's diff and next state are written
    under its body type and ``as_of``. The runs are marked as applied last, so a call that failed is repeated whole.
    """
    root = out_dir or job_dir(spark, "listing_page_ingest")
    applied = sinks.VersionedTable(spark, f"{root}/applied", schema="body_type STRING, as_of STRING")

    def states() -> DataFrame:
        if not sinks.path_exists(spark, f"{root}/state"):
            return spark.createDataFrame([], _STATES)
        last = applied.read().groupBy("body_type").agg(F.max("as_of").alias("as_of"))
        return spark.read.schema(_STATES).parquet(f"{root}/state").join(last, ["body_type", "as_of"], "left_semi")

    last = applied.read().groupBy("body_type").agg(F.max("as_of").alias("last"))
    runs = read_table(spark, data_dir, "category_runs").join(last, "body_type", "left")
    runs = runs.where((F.col("outcome") == "complete") & (F.col("last").isNull() | (as_of_stamp() > F.col("last"))))
    if not runs.isEmpty():
        crawled = read_table(spark, data_dir, "category_pages").join(runs.select("run_id"), "run_id", "left_semi")
        ads = pages.listing_ads(crawled).join(crawled.select("page_id", "run_id", "fetched_at"), "page_id")
        staged = f"{root}/ads/{uuid.uuid4().hex}"
        ads.withColumn("pos", F.struct("fetched_at", "page_id", "pos")).write.parquet(staged)
        diff = lc.replay_history(states(), runs, spark.read.parquet(staged), by=("body_type",))
        _write_by_run(diff.withColumn("as_of", as_of_stamp()), f"{root}/diff")
        fresh = runs.select("body_type", as_of_stamp().alias("as_of"))
        stored = spark.read.schema(_STATES).parquet(f"{root}/diff").join(fresh, ["body_type", "as_of"], "left_semi")
        _write_by_run(stored.where("status != 'sold'"), f"{root}/state")
        applied.append(stored.select("body_type", "as_of").distinct())
    return states().select("body_type", *LISTING_NAMES)


def diff_csv_files(spark: SparkSession, snapshot: str, state: str, as_of: dt.datetime) -> DataFrame:
    """The labels of a crawl taken at ``as_of`` against the state before it, both handed over as CSV files.

    ``snapshot`` has the scraped texts, ``state`` the listing columns. Without a state file every listing is new. A
    missing or empty snapshot, or one without listing ids, is refused. Of a listing's rows the first read counts.
    """
    if not sinks.path_exists(spark, snapshot):
        raise lc.SnapshotRefused(f"no snapshot at {snapshot}")
    raw = sinks.read_csv_text(spark, snapshot)
    if "listing_id" not in raw.columns:
        raise lc.SnapshotRefused(f"{snapshot} has no listing_id column")
    if raw.isEmpty():
        raise lc.SnapshotRefused(f"{snapshot} has no rows")
    before = spark.createDataFrame([], ddl(LISTING_COLUMNS))
    if sinks.path_exists(spark, state):
        before = sinks.read_csv_text(spark, state).select(*[F.col(n).cast(t).alias(n) for n, t in LISTING_COLUMNS])
    at = ntz_literal(as_of)
    rows = raw.withColumn("pos", F.monotonically_increasing_id()).withColumn("as_of", at)
    return lc.snapshot_diff(before, lc.clean_snapshot(lc.first_per_listing(rows, keys=("as_of",))), at)


def sold_markdown_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best markdown per model by the sales that the crawl history shows, with a default dealer cost."""
    sold = history(spark, data_dir).where(F.col("status") == "sold").select(*LISTING_NAMES)
    curve = pricing.counted_curve(pricing.with_cost_basis(sold, salt=42))
    return pricing.markdown_recommendation(curve).select("title", "sales", "markdown", "avg_sell_time", "avg_margin")


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, present and sold counts per complete run of the replayed history."""
    return lc.status_counts(history(spark, data_dir, texts=()), _runs(spark, data_dir))


def replay_fast_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest-selling models per posting month, from sales inferred by the replayed history only."""
    sold = history(spark, data_dir, texts=("title",)).where((F.col("status") == "sold") & F.col("time_to_sell").isNotNull())
    return market.fast_movers(sold, fill=False)


def listing_presence_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken stretches of complete runs per listing and the run where each ended."""
    return lc.presence_runs(_snapshots(spark, data_dir), _runs(spark, data_dir))


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a listing's asking price over all crawl runs, partial ones included, read at full value."""
    return lc.price_changes(lc.full_prices(_snapshots(spark, data_dir)))


def live_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live ad's asking price against the median of the other live ads with its title, to find bargains."""
    return market.price_against_others(lc.live_ads(_snapshots(spark, data_dir), _runs(spark, data_dir)))


def selling_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each model's ads that are still unsold after each day, ads not yet sold included."""
    runs = lc.runs_with_rows(_runs(spark, data_dir), _snapshots(spark, data_dir))
    return lc.unsold_shares(lc.selling_times(history(spark, data_dir, texts=("title",)), runs))


def live_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing state after the last complete run, with that run's ``as_of`` and the price in rupees."""
    snapshots, runs = _snapshots(spark, data_dir), _runs(spark, data_dir)
    last = lc.last_complete_run(lc.runs_with_rows(runs, snapshots)).select("run_id")
    state = history(spark, data_dir).where(F.col("status").isin("new", "present")).join(last, "run_id", "left_semi")
    return state.drop("price").join(lc.live_ads(snapshots, runs).select("listing_id", "price"), "listing_id", "left")


def stored_price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listings, with prices that lost their unit word read again from the crawled texts."""
    stored = read_table(spark, data_dir, "car_listings").select(*STORED_LISTING_NAMES)
    return lc.repair_prices(stored, lc.full_prices(_snapshots(spark, data_dir)))


# SQL restatements over the tables. The number and age rules are written out once and reused.
_NUM = "CASE WHEN regexp_full_match(regexp_replace({c}, '[^0-9.]', '', 'g'), '[0-9]+\\.?[0-9]*|\\.[0-9]+') THEN CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DOUBLE) END"
_SEED_PRICE = "CASE WHEN regexp_full_match(regexp_replace({c}, '[^0-9.\\-]', '', 'g'), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(regexp_replace({c}, '[^0-9.\\-]', '', 'g') AS DOUBLE) END"
_SEED_COUNT = "CASE WHEN regexp_full_match(regexp_replace({c}, '[^0-9]', '', 'g'), '[0-9]+') THEN CAST(regexp_replace({c}, '[^0-9]', '', 'g') AS DOUBLE) END"
_AGE_RE = "'(?i)([0-9]+(?:\\.[0-9]+)?)[\\s\\x{{a0}}\\x{{2007}}\\x{{202f}}]*(day|hour|hr|min|week)'"
_AGE = (
    "coalesce(TRY_CAST(nullif(regexp_extract({c}, " + _AGE_RE + ", 1), '') AS DOUBLE) * "
    "CASE lower(regexp_extract({c}, " + _AGE_RE + ", 2)) WHEN 'day' THEN 86400 WHEN 'hr' THEN 3600 "
    "WHEN 'hour' THEN 3600 WHEN 'min' THEN 60 WHEN 'week' THEN 604800 END, 0.0)"
)
_FIRST_RUN = """first_run AS (SELECT run_id, as_of FROM crawl_runs WHERE outcome = 'complete' ORDER BY as_of, run_id LIMIT 1),
raw AS (SELECT s.* EXCLUDE (as_of), f.as_of FROM listing_snapshots s JOIN first_run f USING (run_id)),
firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY TRY_CAST(listing_id AS BIGINT) ORDER BY pos) AS rn
           FROM raw WHERE TRY_CAST(listing_id AS BIGINT) IS NOT NULL) WHERE rn = 1)"""


def _clean_sql(num: str, price: str, count: str, status: str) -> str:
    return f"""SELECT CAST(listing_id AS BIGINT) AS listing_id, nullif(title, '') AS title, {price.format(c='price')} AS price,
       {count.format(c='mileage')} AS mileage, nullif(fuel, '') AS fuel, {count.format(c='engine')} AS engine,
       nullif(transmission, '') AS transmission, nullif(city, '') AS city, nullif(last_updated, '') AS last_updated,
       TRY_CAST(year AS INTEGER) AS year,
       as_of - to_microseconds(CAST(round({_AGE.format(c='last_updated')} * 1000000) AS BIGINT)) AS date_posted,
       {status} AS status, CAST(NULL AS DOUBLE) AS time_to_sell
FROM firsts"""


LISTING_CLEAN_SQL = f"WITH {_FIRST_RUN}\n" + _clean_sql(_NUM, _NUM, _NUM, "CAST(NULL AS VARCHAR)")
MASTER_SEED_SQL = f"WITH {_FIRST_RUN}\n" + _clean_sql(_NUM, _SEED_PRICE, _SEED_COUNT, "'present'")

RELATIVE_AGE_SQL = f"SELECT last_updated, {_AGE.format(c='last_updated')} AS age_seconds FROM (SELECT DISTINCT last_updated FROM listing_snapshots)"

TEXT_NUMBERS_SQL = f"""
WITH t AS (SELECT DISTINCT field, text FROM (
  SELECT 'price' AS field, price AS text FROM listing_snapshots UNION ALL
  SELECT 'mileage', mileage FROM listing_snapshots UNION ALL SELECT 'engine', engine FROM listing_snapshots) WHERE text IS NOT NULL)
SELECT field, text, {_NUM.format(c='text')} AS value,
       CASE WHEN field = 'price' THEN {_SEED_PRICE.format(c='text')} ELSE {_SEED_COUNT.format(c='text')} END AS seed_value
FROM t
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {_FIRST_RUN}, s AS ({_clean_sql(_NUM, _NUM, _NUM, "CAST(NULL AS VARCHAR)")}),
p AS (SELECT * FROM master_state), a AS (SELECT as_of FROM first_run)
SELECT coalesce(s.listing_id, p.listing_id) AS listing_id,
  CASE WHEN s.listing_id IS NULL THEN p.title ELSE s.title END AS title,
  CASE WHEN s.listing_id IS NULL THEN p.price ELSE s.price END AS price,
  CASE WHEN s.listing_id IS NULL THEN p.mileage ELSE s.mileage END AS mileage,
  CASE WHEN s.listing_id IS NULL THEN p.fuel ELSE s.fuel END AS fuel,
  CASE WHEN s.listing_id IS NULL THEN p.engine ELSE s.engine END AS engine,
  CASE WHEN s.listing_id IS NULL THEN p.transmission ELSE s.transmission END AS transmission,
  CASE WHEN s.listing_id IS NULL THEN p.city ELSE s.city END AS city,
  CASE WHEN s.listing_id IS NULL THEN p.last_updated ELSE s.last_updated END AS last_updated,
  CASE WHEN s.listing_id IS NULL THEN p.year ELSE s.year END AS year,
  CASE WHEN p.listing_id IS NULL THEN s.date_posted ELSE p.date_posted END AS date_posted,
  CASE WHEN s.listing_id IS NULL THEN 'sold' WHEN p.listing_id IS NULL THEN 'new' ELSE 'present' END AS status,
  CASE WHEN s.listing_id IS NULL THEN round_even(date_diff('microsecond', p.date_posted, (SELECT as_of FROM a)) / 86400000000.0, 2) END
    AS time_to_sell
FROM p FULL OUTER JOIN s ON p.listing_id = s.listing_id
"""

VANISHED_LISTINGS_SQL = f"""
WITH {_FIRST_RUN}
SELECT listing_id FROM master_state WHERE listing_id NOT IN (SELECT TRY_CAST(listing_id AS BIGINT) FROM raw WHERE TRY_CAST(listing_id AS BIGINT) IS NOT NULL)
"""

SINK_REJECTS_SQL = f"SELECT listing_id, status, 'null date_posted' AS reason FROM ({SNAPSHOT_DIFF_SQL}) WHERE date_posted IS NULL"

SNAPSHOT_VALIDATION_SQL = """
SELECT r.run_id, r.as_of, r.outcome, coalesce(c.n, 0) AS rows, coalesce(c.d, 0) AS listings,
       r.outcome = 'complete' AND coalesce(c.n, 0) > 0 AS accepted
FROM crawl_runs r LEFT JOIN (SELECT run_id, count(*) AS n, count(DISTINCT listing_id) AS d FROM listing_snapshots GROUP BY run_id) c
USING (run_id)
"""

INSERT_IF_ABSENT_SQL = f"""
WITH d AS ({SNAPSHOT_DIFF_SQL})
SELECT * FROM car_listings
UNION ALL
SELECT d.*, CAST(NULL AS DOUBLE) AS cost_basis FROM d
WHERE d.date_posted IS NOT NULL AND d.listing_id NOT IN (SELECT listing_id FROM car_listings)
"""

LISTING_UPSERT_SQL = f"""
WITH d AS (SELECT * FROM ({SNAPSHOT_DIFF_SQL}) WHERE date_posted IS NOT NULL)
SELECT * FROM car_listings WHERE listing_id NOT IN (SELECT listing_id FROM d)
UNION ALL
SELECT d.*, c.cost_basis FROM d LEFT JOIN car_listings c USING (listing_id)
"""

DAILY_LISTING_INGEST_SQL = f"""SELECT listing_id, title, price, mileage, fuel, engine, transmission, city, last_updated, year, date_posted, status, time_to_sell
FROM ({SNAPSHOT_DIFF_SQL}) WHERE status IN ('new', 'present')"""

LIVE_PRICE_CHECK_SQL = (
    """
WITH filled AS (SELECT * FROM crawl_runs r WHERE outcome = 'complete' AND EXISTS (SELECT 1 FROM listing_snapshots s WHERE s.run_id = r.run_id)),
last_run AS (SELECT run_id FROM filled ORDER BY as_of DESC, run_id DESC LIMIT 1),
firsts AS (SELECT TRY_CAST(listing_id AS BIGINT) AS listing_id, title, price AS text,
                  row_number() OVER (PARTITION BY TRY_CAST(listing_id AS BIGINT) ORDER BY pos) AS rn
           FROM listing_snapshots JOIN last_run USING (run_id) WHERE TRY_CAST(listing_id AS BIGINT) IS NOT NULL),
ads AS (SELECT listing_id, title, round("""
    + _NUM.format(c="text")
    + """ * CASE WHEN text ILIKE '%crore%' THEN 10000000 WHEN text ILIKE '%lac%' OR text ILIKE '%lakh%' THEN 100000 ELSE 1 END) AS price
        FROM firsts WHERE rn = 1 AND title <> ''),
kept AS (SELECT * FROM ads WHERE price > 100000)
SELECT a.listing_id, a.title, a.price, count(b.listing_id) AS comparables, median(b.price) AS market_price,
       a.price / median(b.price) - 1 AS difference
FROM kept a LEFT JOIN kept b ON a.title = b.title AND a.listing_id <> b.listing_id
GROUP BY a.listing_id, a.title, a.price
"""
)
