"""Listing lifecycle: clean crawl snapshots, diff them against the active-listing state, and replay a crawl history.

A listing seen in today's complete snapshot but not in the state is ``new``; one in both is ``present`` and keeps the
state's posting time; one in the state but missing today is ``sold``, with its days to sell. The next state is every
``new`` and ``present`` row, so a listing that vanishes and returns is ``new`` again.

The history replay does not loop over runs. Each complete run gets its index k (the starting state is k = 0); per
listing, runs that follow one another without a gap form an island. The island's first row fixes the posting time,
its first run (k >= 1) says ``new``, later runs ``present``, and the run after its last says ``sold``. Windows per listing,
all over one shuffle and one sort of the cleaned rows, compute it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import (
    blank_to_null,
    days_between,
    full_price_from_text,
    minus_seconds,
    number_from_text,
    relative_age_seconds,
    round_half_even,
    seed_count_from_text,
    seed_price_from_text,
)
from lotwise.operators.market import PRICE_FLOOR
from lotwise.schemas import LISTING_COLUMNS, LISTING_NAMES, SCRAPED_FIELDS

# Texts copied as they are, with '' read as missing.
TEXT_FIELDS = ["title", "fuel", "transmission", "city", "last_updated"]
SORTED_ROWS = 400_000  # rows that a task of the history replay sorts, on average


class SnapshotRefused(ValueError):
    """A snapshot that must not change the listing state: empty, without a key, or from an incomplete run."""


def complete_runs(runs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Complete crawl runs numbered k = 1, 2, ... by ``as_of`` (then ``run_id``), for each value of ``by`` on its own.

    The run table has one row per crawl, so a single ordered window over it is cheap.
    """
    w = Window.partitionBy(*by).orderBy("as_of", "run_id")
    return runs.where(F.col("outcome") == "complete").select(
        "run_id", "as_of", *by, F.row_number().over(w).alias("k")
    )


def runs_with_rows(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The runs that stored any rows. A run without rows says nothing about which listings are gone."""
    return runs.join(snapshots.select("run_id").distinct(), "run_id", "left_semi")


def first_complete_run(runs: DataFrame) -> DataFrame:
    """The complete run with the smallest ``as_of``, as one row of ``run_id`` and ``as_of``."""
    return complete_runs(runs).where(F.col("k") == 1).select("run_id", "as_of")


def last_complete_run(runs: DataFrame) -> DataFrame:
    """The complete run with the largest ``as_of``, as one row of ``run_id`` and ``as_of``."""
    newest = F.max_by(F.struct("run_id", "as_of"), F.struct("as_of", "run_id")).alias("run")
    return runs.where(F.col("outcome") == "complete").agg(newest).where("run is not null").select("run.*")


def snapshot_of(snapshots: DataFrame, run: DataFrame) -> DataFrame:
    """The raw rows of the run(s) in ``run``, with the run's ``as_of``."""
    return snapshots.drop("as_of").join(run.select("run_id", "as_of"), "run_id")


def first_per_listing(raw: DataFrame, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """One raw row per listing (and per ``keys``): the one with the smallest ``pos``.

    ``min_by`` combines partially before the shuffle, so an ad repeated on every page (a promoted ad) is reduced in
    each map task instead of landing whole in one reducer.
    """
    fields = [c for c in raw.columns if c not in (*keys, "listing_id", "pos")]
    key = F.col("listing_id").cast("string").try_cast("bigint").alias("listing_id")
    first = raw.where(key.isNotNull()).groupBy(*keys, key).agg(
        F.min_by(F.struct(F.col("pos"), *[F.col(c) for c in fields]), F.col("pos")).alias("r")
    )
    return first.select(*keys, "listing_id", *[F.col(f"r.{c}").alias(c) for c in ["pos", *fields]])


def without_many_repeats(raw: DataFrame, keys: tuple[str, ...], most: int = 1000) -> DataFrame:
    """``raw`` with only the first row, by ``pos``, of each listing that has more than ``most`` rows for the same ``keys``.

    Such an ad, promoted on every page, would otherwise land whole in the task that gets its listing. The others pass
    unshuffled; those to reduce are found by counting keys alone, and only for listings that have so many rows in all.
    """
    many_rows = F.col("count") > most
    busy = F.broadcast(raw.groupBy("listing_id").count().where(many_rows).select("listing_id"))
    on = [*keys, "listing_id"]
    often = F.broadcast(raw.join(busy, "listing_id", "left_semi").groupBy(*on).count().where(many_rows).drop("count"))
    many = first_per_listing(raw.join(often, on, "left_semi"), keys=keys)
    return raw.join(often, on, "left_anti").unionByName(many)


def _typed(cols: dict[str, Column]) -> list[Column]:
    return [cols[n].cast(t).alias(n) for n, t in LISTING_COLUMNS]


def clean_snapshot(
    first_rows: DataFrame, as_of: Column | str = "as_of", keep: tuple[str, ...] = (), scale_units: bool = False
) -> DataFrame:
    """Typed listing rows from one raw row per listing: numbers parsed, posting time from the relative age.

    ``date_posted = as_of - age(last_updated)``; status and days to sell are null; colour and body type are dropped.
    Columns in ``keep`` (such as ``run_id``) are carried in front. With ``scale_units`` a price counts in full, '28.5 lacs'
    as 2,850,000; by default its unit word is dropped.
    """
    as_of = F.col(as_of) if isinstance(as_of, str) else as_of
    cols = {n: blank_to_null(n) for n in TEXT_FIELDS}
    cols.update(
        listing_id=F.col("listing_id"),
        price=full_price_from_text("price") if scale_units else number_from_text("price"),
        mileage=number_from_text("mileage"),
        engine=number_from_text("engine"),
        year=F.col("year").try_cast("int"),
        date_posted=minus_seconds(as_of, relative_age_seconds("last_updated")),
        status=F.lit(None),
        time_to_sell=F.lit(None),
    )
    return first_rows.select(*keep, *_typed(cols))


def seed_state(first_rows: DataFrame, as_of: Column | str = "as_of") -> DataFrame:
    """A first listing state from one raw row per listing, by the seeding rules: every listing ``present``.

    Prices keep digits, dots and minus signs; mileage and engine keep digits only.
    """
    as_of = F.col(as_of) if isinstance(as_of, str) else as_of
    cols = {n: blank_to_null(n) for n in TEXT_FIELDS}
    cols.update(
        listing_id=F.col("listing_id"),
        price=seed_price_from_text("price"),
        mileage=seed_count_from_text("mileage"),
        engine=seed_count_from_text("engine"),
        year=F.col("year").try_cast("int"),
        date_posted=minus_seconds(as_of, relative_age_seconds("last_updated")),
        status=F.lit("present"),
        time_to_sell=F.lit(None),
    )
    return first_rows.select(*_typed(cols))


def relative_ages(snapshots: DataFrame) -> DataFrame:
    """Each distinct age text, null included, with its age in seconds."""
    return snapshots.select("last_updated").distinct().select("last_updated", relative_age_seconds("last_updated").alias("age_seconds"))


def text_numbers(snapshots: DataFrame) -> DataFrame:
    """Each distinct (field, text) of price, mileage and engine with its daily and seeding values."""
    long = snapshots.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in ("price", "mileage", "engine")])
        ).alias("t")
    ).select("t.field", "t.text")
    seed = F.when(F.col("field") == "price", seed_price_from_text("text")).otherwise(seed_count_from_text("text"))
    return (
        long.where(F.col("text").isNotNull())
        .distinct()
        .select("field", "text", number_from_text("text").alias("value"), seed.alias("seed_value"))
    )


def snapshot_diff(state: DataFrame, snapshot: DataFrame, as_of: Column) -> DataFrame:
    """Label every listing of the state or the cleaned snapshot ``new``, ``present`` or ``sold``.

    Each output row is taken whole from one side: the snapshot's for new and present (with the state's posting time
    for present, even when null), the state's for sold, whose days to sell is ``as_of - date_posted`` in days,
    rounded to 2 places.
    """
    p = state.select("listing_id", F.struct(*LISTING_NAMES).alias("p"))
    s = snapshot.select("listing_id", F.struct(*LISTING_NAMES).alias("s"))
    j = p.join(s, "listing_id", "full_outer")
    status = F.when(F.col("s").isNull(), "sold").when(F.col("p").isNull(), "new").otherwise("present")
    j = j.withColumn("status", status)
    sold = F.col("status") == "sold"
    cols = {n: F.when(sold, F.col(f"p.{n}")).otherwise(F.col(f"s.{n}")) for n in LISTING_NAMES}
    cols["listing_id"] = F.col("listing_id")
    cols["date_posted"] = F.when(F.col("status") == "new", F.col("s.date_posted")).otherwise(F.col("p.date_posted"))
    cols["status"] = F.col("status")
    cols["time_to_sell"] = F.when(sold, round_half_even(days_between(as_of, F.col("p.date_posted")), 2))
    return j.select(*_typed(cols))


def next_state(diff: DataFrame) -> DataFrame:
    """The listing state after a diff: its ``new`` and ``present`` rows."""
    return diff.where(F.col("status").isin("new", "present")).select(*LISTING_NAMES)


def vanished_listings(state: DataFrame, snapshot_raw: DataFrame) -> DataFrame:
    """Listing ids of the state missing from a raw snapshot (ids read from text)."""
    seen = snapshot_raw.select(F.col("listing_id").cast("string").try_cast("bigint").alias("listing_id"))
    return state.select("listing_id").join(seen, "listing_id", "left_anti")


def sink_rejects(diff: DataFrame) -> DataFrame:
    """Diff rows the stored table refuses because their posting time is missing."""
    return diff.where(F.col("date_posted").isNull()).select(
        "listing_id", "status", F.lit("null date_posted").alias("reason")
    )


def validate_runs(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per crawl run: stored rows, distinct listings and whether the snapshot may change the state."""
    counts = snapshots.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("listing_id").alias("listings")
    )
    j = runs.join(counts, "run_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return j.select(
        "run_id",
        "as_of",
        "outcome",
        rows.alias("rows"),
        F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
        ((F.col("outcome") == "complete") & (rows > 0)).alias("accepted"),
    )


def replay_history(
    master: DataFrame, runs: DataFrame, snapshots: DataFrame, by: tuple[str, ...] = (), texts: tuple[str, ...] | None = None
) -> DataFrame:
    """The diff of every complete run with rows from a starting state, as if the daily step had run once per run in order.

    Returns ``run_id, as_of, k`` and the thirteen listing columns per (run, listing): ``new`` and ``present`` rows carry
    the run's cleaned values, ``sold`` rows the state row that was sold. With columns of ``runs`` and ``master`` in ``by``,
    such as a body type, each of their values has a state and runs of its own, and they follow ``k``. ``texts`` names the
    scraped columns that are wanted when not all are; the others are left out of the result, and of every shuffle.
    """
    numbered = complete_runs(runs_with_rows(runs, snapshots), by)
    raw = snapshots.drop("as_of", *by).join(numbered, "run_id")
    attrs = [n for n in LISTING_NAMES if n in SCRAPED_FIELDS and n != "listing_id" and (texts is None or n in texts)]
    fields = [f for f in SCRAPED_FIELDS if f in attrs or f == "last_updated"]  # the posting time comes from the age text
    key = F.col("listing_id").cast("string").try_cast("bigint").alias("listing_id")
    few = without_many_repeats(raw.select("k", "as_of", *by, key, "pos", *fields).where(key.isNotNull()), ("k", "as_of", *by))
    absent = {n: F.lit(None) for n in SCRAPED_FIELDS if n not in (*fields, *by, "listing_id")}
    columns = ["k", *by, "listing_id", "pos", *attrs, "date_posted"]
    seen = clean_snapshot(few.withColumns(absent), "as_of", keep=("k", *by, "pos")).select(*columns)
    typed = [F.col(n).cast(t).alias(n) for n, t in LISTING_COLUMNS]
    start = master.select(F.lit(0).alias("k"), *by, F.lit(None).cast(seen.schema["pos"].dataType).alias("pos"), *typed).select(*columns)
    # A listing's rows are brought together once, in the order that both windows need: its first row of each run stays.
    # Repeated texts shuffle small and sort large, so the number of tasks follows the rows: each then sorts in memory.
    n = snapshots.join(runs.select("run_id"), "run_id", "left_semi").count() + master.count()
    tasks = max(master.sparkSession.sparkContext.defaultParallelism, n // SORTED_ROWS + 1)
    together = start.unionByName(seen).repartition(tasks, *by, "listing_id")
    last_k = F.lag("k").over(Window.partitionBy(*by, "listing_id").orderBy("k", F.asc_nulls_last("pos")))
    rows = together.withColumn("last_k", last_k).where("k = 0 or last_k is null or last_k != k").drop("last_k", "pos")
    w = Window.partitionBy(*by, "listing_id").orderBy("k")
    prev_k, next_k = F.lag("k").over(w), F.lead("k").over(w)
    starts = prev_k.isNull() | (prev_k != F.col("k") - 1)
    island = F.last(F.when(starts, F.struct(F.col("k").alias("k0"), F.col("date_posted").alias("d0"))), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = rows.select(*rows.columns, island.alias("island"), (next_k.isNull() | (next_k != F.col("k") + 1)).alias("ends"))
    # Each row is live in its own run, and sold in the one after it when its island ends there. A listing of the last run would be
    # gone in a run that does not exist, and one of the starting state is live in run 0: the join with the runs drops both.
    live = F.struct(F.col("k"), F.when(F.col("k") == F.col("island.k0"), "new").otherwise("present").alias("status"))
    gone = F.struct((F.col("k") + 1).alias("k"), F.lit("sold").alias("status"))
    turn = F.explode(F.when(F.col("ends"), F.array(live, gone)).otherwise(F.array(live))).alias("turn")
    out = marked.select(*by, "listing_id", *attrs, F.col("island.d0").alias("date_posted"), turn)
    out = out.select("turn.*", *by, "listing_id", *attrs, "date_posted").join(numbered, ["k", *by])
    tts = F.when(F.col("status") == "sold", round_half_even(days_between(F.col("as_of"), F.col("date_posted")), 2))
    kept = {"listing_id", "date_posted", "status", "time_to_sell", *attrs}
    return out.select(
        "run_id", "as_of", "k", *by,
        *[(tts if n == "time_to_sell" else F.col(n)).cast(t).alias(n) for n, t in LISTING_COLUMNS if n in kept],
    )


def status_counts(history: DataFrame, runs: DataFrame) -> DataFrame:
    """New, present and sold counts per complete run of a replayed history."""
    counts = history.groupBy("run_id").agg(
        F.count_if(F.col("status") == "new").alias("new"),
        F.count_if(F.col("status") == "present").alias("present"),
        F.count_if(F.col("status") == "sold").alias("sold"),
    )
    done = complete_runs(runs).select("run_id", "as_of")
    j = done.join(counts, "run_id", "left")
    return j.select("run_id", "as_of", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new", "present", "sold")])


def presence_runs(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Each unbroken stretch of complete runs in which a listing was seen, and the run where it vanished."""
    numbered = complete_runs(runs_with_rows(runs, snapshots))
    seen = (
        snapshots.select("run_id", F.col("listing_id").cast("string").try_cast("bigint").alias("listing_id"))
        .where(F.col("listing_id").isNotNull())
        .join(numbered.select("run_id", "k"), "run_id")
        .select("listing_id", "k")
        .distinct()
    )
    grp = F.col("k") - F.row_number().over(Window.partitionBy("listing_id").orderBy("k"))
    islands = seen.withColumn("g", grp).groupBy("listing_id", "g").agg(
        F.min("k").alias("k0"), F.max("k").alias("k1"), F.count(F.lit(1)).cast("int").alias("runs")
    )
    ids = numbered.select("k", "run_id")
    first = ids.withColumnsRenamed({"k": "k0", "run_id": "first_run_id"})
    last = ids.withColumnsRenamed({"k": "k1", "run_id": "last_run_id"})
    ended = ids.withColumnsRenamed({"k": "k2", "run_id": "ended_run_id"})
    return (
        islands.join(first, "k0")
        .join(last, "k1")
        .withColumn("k2", F.col("k1") + 1)
        .join(ended, "k2", "left")
        .select("listing_id", "first_run_id", "last_run_id", "runs", "ended_run_id")
    )


def full_prices(snapshots: DataFrame) -> DataFrame:
    """Each listing's price in each run that shows one, in rupees: the row with the smallest ``pos`` counts."""
    key = F.col("listing_id").cast("string").try_cast("bigint").alias("listing_id")
    first = snapshots.groupBy("run_id", "as_of", key).agg(F.min_by("price", "pos").alias("text"))
    priced = first.select("listing_id", "run_id", "as_of", full_price_from_text("text").alias("price"))
    return priced.where("listing_id is not null and price is not null")


def live_ads(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """The ads of the last complete run that stored rows, one per listing: its id, title and price in rupees."""
    run = last_complete_run(runs_with_rows(runs, snapshots))
    rows = snapshot_of(snapshots.select("run_id", "listing_id", "pos", "title", "price"), run)
    first = first_per_listing(rows.drop("as_of"))
    return first.select("listing_id", blank_to_null("title").alias("title"), full_price_from_text("price").alias("price"))


def selling_times(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Every ad that began in a replayed history: its title, whole days until it was sold or last seen, and which of both.

    A listing that returns after it was sold is a new ad.
    """
    turns = history.where(F.col("status").isin("new", "sold"))
    ahead = F.lead("as_of").over(Window.partitionBy("listing_id").orderBy("k"))
    ads = turns.withColumn("sold_at", ahead).where("status = 'new' and title is not null")
    now = last_complete_run(runs).select(F.col("as_of").alias("now"))  # one row
    days = F.floor(days_between(F.coalesce("sold_at", "now"), "date_posted")).cast("int")
    return ads.crossJoin(F.broadcast(now)).select("title", days.alias("day"), F.col("sold_at").isNotNull().alias("sold"))


def unsold_shares(ads: DataFrame) -> DataFrame:
    """Per title and day of a sale, the share of ads that stay unsold beyond that day.

    An ad that is not yet sold counts among those at risk up to its age, so young stock does not pass for quick sales. The
    windows run over one row per title and day.
    """
    per_day = ads.groupBy("title", "day").agg(F.count("*").alias("ads"), F.count_if("sold").alias("sold"))
    at_risk = F.sum("ads").over(Window.partitionBy("title").orderBy(F.desc("day")))
    sales = per_day.withColumn("at_risk", at_risk).where("sold > 0")
    left = F.product(1 - F.col("sold") / F.col("at_risk")).over(Window.partitionBy("title").orderBy("day"))
    return sales.select("title", "day", "at_risk", "sold", left.alias("unsold_share"))


def price_changes(prices: DataFrame) -> DataFrame:
    """The runs in which a listing's price differs from the one before, with both prices and the relative change."""
    before = F.lag("price").over(Window.partitionBy("listing_id").orderBy("as_of", "run_id"))
    changed = prices.withColumn("old_price", before).where(F.col("old_price") != F.col("price"))
    change = F.when(F.col("old_price") != 0, F.col("price") / F.col("old_price") - 1)
    return changed.select("listing_id", "run_id", "as_of", "old_price", F.col("price").alias("new_price"), change.alias("change"))


def repair_prices(listings: DataFrame, prices: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """``listings`` with each price that is missing or not above ``floor`` replaced by the listing's first price above it.

    Where no run shows such a price the stored one stays.
    """
    found = prices.where(F.col("price") > floor).groupBy("listing_id").agg(
        F.min_by("price", F.struct("as_of", "run_id")).alias("_found")
    )
    good = (F.col("price") > floor) & ~F.isnan("price")
    price = F.when(good, F.col("price")).otherwise(F.coalesce("_found", "price"))
    return listings.join(found, "listing_id", "left").withColumn("price", price).select(*listings.columns)
