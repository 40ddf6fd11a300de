"""Recomputing only the changed tail of each city's series.

A load only ever touches days from its own first day on, so for each city
the rows before the earliest day any load carries (its *head*) are the same
in every version of the raw table, and so are their metrics: windows only
look back. Only the *tail* needs recomputing per version. What the tail's
windows need from the head is small and fixed:

* the last 30 head rows (the longest look-back of any window), and
* the dry spell still running at the end of the dropped part of the head,
  carried into the tail's spell count.

The summary additionally reads the head's latest observed day and the 30
calendar days before it, and all forecast rows; the context kept from the
head covers those too. Work per version is then proportional to the loaded
window, not to the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.operators import metrics as M
from meteoloom.operators import staging as S
from meteoloom.operators import summary as Y

CONTEXT_ROWS = M.BASELINE_ROWS
SERIES_COLUMNS = [c for c in schemas.STAGED_COLUMNS if c != "ingested_at"]


def head_context(base_metrics: DataFrame, bounds: DataFrame, days: int = Y.RECENT_DAYS, rows: int = CONTEXT_ROWS):
    """(context rows, carried spell) of every city with a boundary.

    ``bounds`` holds ``city`` and ``_from``, the first day that can change.
    Context rows are the head's suffix that later windows and the summary
    read, with their (final) metrics; the carry is the dry spell at the last
    head row before that suffix, 0 when there is none.
    """
    city = Window.partitionBy("city")
    head = (
        base_metrics.join(bounds, "city")
        .filter(F.col("weather_date") < F.col("_from"))
        .withColumn("_rn", F.row_number().over(city.orderBy("weather_date")))
    )
    is_obs = F.col("is_forecast") == F.lit(False)
    is_fc = F.col("is_forecast") == F.lit(True)
    start = F.least(
        F.date_sub(F.col("_from"), days),
        F.date_sub(F.max(F.when(is_obs, F.col("weather_date"))).over(city), days),
        F.date_sub(F.min(F.when(is_fc, F.col("weather_date"))).over(city), 1),
    )
    marked = head.withColumn(
        "_ctx", (F.col("_rn") > F.count(F.lit(1)).over(city) - rows) | (F.col("weather_date") > start)
    )
    carry = (
        marked.filter(~F.col("_ctx"))
        .groupBy("city")
        .agg(F.max_by(F.col("dry_spell_length_days"), F.col("_rn")).alias("_carry"))
    )
    context = marked.filter(F.col("_ctx")).drop("_rn", "_ctx", "_from")
    return context, carry


def tail_metrics(context: DataFrame, carry: DataFrame, tail_staged: DataFrame, by) -> DataFrame:
    """Metrics of the tail rows only, computed over context + tail per series.

    ``context`` and ``tail_staged`` carry the series columns ``by`` (the
    context already replicated per version); the context rows feed the
    windows and are dropped from the result.
    """
    extra = [c for c in by if c != "city"]
    cols = [*extra, *SERIES_COLUMNS]
    series = (
        context.select(*cols, F.lit(True).alias("_ctx"))
        .unionByName(tail_staged.select(*cols, F.lit(False).alias("_ctx")))
        .join(carry, "city", "left")
    )
    m = M.daily_metrics(series, by=by, carry="_carry", keep=("_ctx",))
    return m.filter(~F.col("_ctx")).drop("_ctx")


def refresh_metrics(existing: DataFrame, raw: DataFrame, loads: DataFrame) -> DataFrame:
    """The metrics of ``raw`` from ``existing`` (the metrics before ``loads`` were applied)."""
    kept, tail = refreshed_metrics(existing, raw, loads)
    return kept.unionByName(tail)


def refreshed_metrics(existing: DataFrame, raw: DataFrame, loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of ``existing`` that stay, recomputed rows): together the metrics of ``raw``, after ``loads`` were applied.

    Only each touched city's tail, from the earliest day the loads carry, is
    recomputed; every other row is kept as it was.
    """
    bounds = loads.groupBy("city").agg(F.min("weather_date").alias("_from"))
    context, carry = head_context(existing, bounds)
    tail_raw = raw.join(bounds, "city").filter(F.col("weather_date") >= F.col("_from")).drop("_from")
    tail = tail_metrics(context, carry, S.stage(tail_raw), ("city",))
    kept = (
        existing.join(bounds, "city", "left")
        .filter(F.col("_from").isNull() | (F.col("weather_date") < F.col("_from")))
        .select(*schemas.METRICS_COLUMNS)
    )
    return kept, tail.select(*schemas.METRICS_COLUMNS)
