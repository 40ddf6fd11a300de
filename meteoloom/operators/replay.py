"""Replaying many loads at once, without a driver-side loop over loads.

**History replay.** Taking one snapshot run after each load, in load order,
only ever changes the keys that load touched: a key's staged row changes
only when a load carries it, and between its loads the open version already
equals its staged row. So each key's history depends only on its own
sequence of staged states:

* the staged row from the starting raw table, seen at the first run;
* then, at each load carrying the key, that load's row (which replaces every
  earlier row of the key; if it has no usable temperature the key has no
  staged row at that run and nothing happens).

A new version opens at a state that differs, in the tracked columns, from the
previous present state (for the first one: from the key's open versions in
the starting history, or when there is none). Each new version closes at the
next one. That is one shuffle by (city, day) and a few ordered windows, for
any number of loads, and a location refreshed every few minutes spreads over
many tasks because the key includes the day. Rows that landed twice meet in the
same windows, and versions that were closed before the first run pass by them.

**As-of raw tables.** The raw table as it stood after all loads up to a
given date is, per key, the row of the latest load on or before that date,
else the starting raw rows. Every candidate row knows the dates it is valid
for, so all dates are produced in one pass and grouped by (date, city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.functions import is_usable
from meteoloom.operators import loads as L
from meteoloom.operators import metrics as M
from meteoloom.operators import staging as S
from meteoloom.operators import summary as Y
from meteoloom.operators import tails as T

TRACKED = schemas.TRACKED


def _load_rows(loads: DataFrame) -> DataFrame:
    """One row per (key, load) in raw form; a conflicting load fails the job."""
    per = L.per_load_key(loads)
    city = L.fail_on_conflict(F.col("_conflict"), F.col("city"))
    return per.select(
        city.alias("city"),
        F.col("_v.latitude").alias("latitude"),
        F.col("_v.longitude").alias("longitude"),
        "weather_date",
        *[F.col(f"_v.{c}").alias(c) for c in schemas.RAW_MEASURES],
        F.col("_v.is_forecast").alias("is_forecast"),
        "ingested_at",
    )


def check_runs_after(history: DataFrame, loads: DataFrame) -> None:
    """Every load must be later than every version start (one tiny aggregate each)."""
    last = history.agg(F.max("valid_from")).collect()[0][0]
    first = loads.agg(F.min("ingested_at")).collect()[0][0]
    if last is not None and first is not None and first <= last:
        raise ValueError(f"load at {first} is not after the latest version start {last}")


def replay_history(raw: DataFrame, history: DataFrame, loads: DataFrame, check: bool = True) -> DataFrame:
    """The history after one snapshot run per load, in ascending load time."""
    if check:
        check_runs_after(history, loads)
    # The first run's time is one value, read with a tiny aggregate.
    first_run = loads.agg(F.min("ingested_at")).collect()[0][0]
    if first_run is None:
        return history.select(*schemas.HISTORY_COLUMNS)  # no loads, no runs
    # As text: a Python datetime literal would pass through the time zones.
    first = F.lit(first_run.isoformat(sep=" ")).cast("timestamp_ntz")

    # Staged state of each key at each run it is seen: the starting raw table's
    # staged row at the first run (priority 0), and each load's row (priority 1).
    base = S.stage(raw, along=schemas.KEY).select(
        *schemas.STAGED_COLUMNS, first.alias("_run"), F.lit(0).alias("_prio"), F.lit(True).alias("_usable"), F.lit(0).alias("_filled")
    )
    # Which values staging fills in: rows that differ only there are different rows.
    filled = sum(F.col(c).isNull().cast("int") * 2**i for i, c in enumerate(("temperature_mean", "precipitation_sum", "precipitation_hours")))
    rows = loads.repartition(*schemas.KEY).select(*schemas.RAW_COLUMNS, is_usable().alias("_usable"), filled.alias("_filled"))
    loaded = S.to_staged(rows, "_usable", "_filled").select(
        *schemas.STAGED_COLUMNS, F.col("ingested_at").alias("_run"), F.lit(1).alias("_prio"), "_usable", "_filled"
    )
    events = base.unionByName(loaded).withColumn("_side", F.lit(1))

    history = history.select(*schemas.HISTORY_COLUMNS)
    hist = history.where("valid_to IS NULL").repartition(*schemas.KEY).withColumn("_side", F.lit(0))
    for c in ("_run", "_prio", "_usable", "_filled"):
        hist = hist.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
    for c in ("scd_id", "updated_at", "valid_from", "valid_to"):
        events = events.withColumn(c, F.lit(None).cast(schemas.HISTORY[c].dataType))
    both = hist.unionByName(events)

    key = Window.partitionBy(*schemas.KEY)
    order = key.orderBy("_side", "_run", "_prio")
    # The starting raw row is superseded by a load row at the same (first) run.
    superseded = (F.col("_side") == 1) & (F.col("_prio") == 0) & (F.lead("_run").over(order) == F.col("_run"))
    # Rows of one load and key follow each other: each must repeat the one before, and only the first counts.
    row = F.struct("_filled", *schemas.STAGED_COLUMNS)
    again = (F.col("_prio") == 1) & (F.lag("_prio").over(order) == 1) & (F.lag("_run").over(order) == F.col("_run"))
    seen = both.select("*", superseded.alias("_superseded"), again.alias("_again"), F.lag(row).over(order).alias("_row_before"))
    again = F.coalesce("_again", F.lit(False))
    again = L.fail_on_conflict(again & ~row.eqNullSafe(F.col("_row_before")), again)
    present = seen.filter(
        ~again & ~F.coalesce("_superseded", F.lit(False)) & ((F.col("_side") == 0) | F.col("_usable"))
    ).drop("_superseded", "_again", "_row_before")

    vals = F.struct(*TRACKED)
    is_open = (F.col("_side") == 0) & F.col("valid_to").isNull()
    first_vals = F.first(F.when(F.col("_side") == 1, vals), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    nth_event = F.sum(F.col("_side")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    flagged = present.select(
        "*",
        F.count_if(is_open).over(key).alias("_n_open"),
        F.max((is_open & ~vals.eqNullSafe(first_vals)).cast("int")).over(key).alias("_open_differs"),
        nth_event.alias("_nth"),
        F.lag(vals).over(order).alias("_prev"),
    )
    opens = F.when(
        F.col("_nth") == 1, (F.col("_n_open") == 0) | (F.coalesce(F.col("_open_differs"), F.lit(0)) == 1)
    ).otherwise(~vals.eqNullSafe(F.col("_prev")))
    changed = flagged.withColumn("_opens", (F.col("_side") == 1) & opens).filter(
        (F.col("_side") == 0) | F.col("_opens")
    )

    # Each new version ends where the key's next new version starts; open
    # starting versions end at the key's first new version.
    first_new = F.min(F.when(F.col("_side") == 1, F.col("_run"))).over(key)
    next_new = F.lead("_run").over(order)
    new = F.col("_side") == 1
    run_text = F.col("_run").cast("string")
    current = changed.select(
        *schemas.STAGED_COLUMNS,
        F.when(new, F.md5(F.concat_ws("|", F.col("weather_id"), run_text))).otherwise(F.col("scd_id")).alias("scd_id"),
        F.when(new, F.col("_run")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(new, F.col("_run")).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(new, next_new)
        .when(F.col("valid_to").isNull(), first_new)
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
    )
    return current.unionByName(history.where("valid_to IS NOT NULL"))


def load_days(loads: DataFrame) -> list:
    """The UTC calendar days on which a load landed, in order.

    One value per calendar day, so the list grows with the span of days, not
    with the number of locations or loads.
    """
    return sorted(r[0] for r in loads.select(F.to_date("ingested_at")).distinct().collect())


def _days_array(days: list):
    return F.array(*[F.lit(d).cast("date") for d in days]) if days else F.array().cast("array<date>")


def summaries_as_of(raw: DataFrame, loads: DataFrame, keep=None) -> DataFrame:
    """The location summary after all loads up to the end of each load day.

    Cities no load touches keep their one summary on every day. For the
    others only the tail from the earliest loaded day on is rebuilt per day
    (see ``operators.tails``); the head's metrics are computed once.

    ``keep(df, name)`` may store an intermediate that several branches read
    (the merged load rows and the starting metrics) and return it read back;
    without it they are recomputed per branch.
    """
    keep = keep or (lambda df, name: df)
    by = ("as_of_date", "city")
    rows = keep(_load_rows(loads), "load_rows")
    days = load_days(rows)
    every_day = F.explode(_days_array(days)).alias("as_of_date")
    bounds = rows.groupBy("city").agg(F.min("weather_date").alias("_from"))
    base = keep(M.daily_metrics(S.stage(raw)), "base_metrics")

    quiet = Y.location_summary(base.join(bounds, "city", "left_anti")).select("*", every_day)

    context, carry = T.head_context(base, bounds)
    context = context.select("*", every_day)
    tail_raw = raw.join(bounds, "city").filter(F.col("weather_date") >= F.col("_from")).drop("_from")
    tail_staged = S.stage(raw_as_of_dates(tail_raw, rows, days, merged=True), "as_of_date")
    tail = T.tail_metrics(context, carry, tail_staged, by)
    metrics = context.select("as_of_date", *schemas.METRICS_COLUMNS).unionByName(
        tail.select("as_of_date", *schemas.METRICS_COLUMNS)
    )
    touched = Y.location_summary(metrics, by=by)
    return touched.unionByName(quiet.select("as_of_date", *schemas.SUMMARY_COLUMNS))


def raw_as_of_dates(raw: DataFrame, loads: DataFrame, days: list, merged: bool = False) -> DataFrame:
    """The raw table after all loads up to the end of each of ``days``, with ``as_of_date``.

    For each key the latest load of each day is valid from that day until the
    day before the key's next loaded day; the starting raw rows are valid
    until the key's first loaded day. Each candidate row is repeated for the
    listed days inside its validity, by exploding the filtered day list; no
    join is needed. ``merged`` says ``loads`` already holds one row per key
    and load.
    """
    per = (loads if merged else _load_rows(loads)).withColumn("_day", F.to_date("ingested_at"))
    # Starting raw rows are candidates from the beginning of time; all
    # candidates of a key are ordered in one window: the last load row of
    # each day is valid until the key's next loaded day, and the starting
    # rows (copies included) until the key's first loaded day.
    start = raw.select(*schemas.RAW_COLUMNS).withColumn("_day", F.lit("0001-01-01").cast("date"))
    both = per.withColumn("_load", F.lit(True)).unionByName(start.withColumn("_load", F.lit(False)))
    key = Window.partitionBy(*schemas.KEY)
    ordered = key.orderBy("_day", "_load", "ingested_at")
    next_day = F.lead("_day").over(ordered)
    first_load_day = F.min(F.when(F.col("_load"), F.col("_day"))).over(key)
    candidates = both.select(
        "*",
        F.when(F.col("_load"), next_day).otherwise(first_load_day).alias("_until"),
        (~F.col("_load") | (F.coalesce(next_day, F.lit("9999-12-31").cast("date")) != F.col("_day"))).alias("_last"),
    ).filter("_last")
    far = F.lit("9999-12-31").cast("date")
    valid = F.filter(
        _days_array(days), lambda d: (d >= F.col("_day")) & (d < F.coalesce(F.col("_until"), far))
    )
    return candidates.select(F.explode(valid).alias("as_of_date"), *schemas.RAW_COLUMNS)
