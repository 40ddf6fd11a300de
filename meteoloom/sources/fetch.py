"""Calling the weather API for every request row, as a Spark job.

Requests are spread over ``partitions`` tasks (which caps the number of
concurrent calls) and each task calls the API for its rows with
``mapInPandas``. This is the one place Python runs per row: the work is
network I/O, not computation. The transport is a plain function so tests and
replays need no network; it receives the request row and returns
``(status, body)``. A failed call is recorded, not raised: the load step
quarantines any response whose status is not 200, which fails its whole
load.

Bodies should be saved once (publish the result) and read back, so task
retries or repeated actions do not call the API again.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoloom import schemas
from meteoloom.sources.payloads import classify, parse_payloads

TIMEOUT_SECONDS = 30

QUERY_FIELDS = ["latitude", "longitude", "daily_vars", "past_days", "forecast_days", "timezone", "temperature_unit", "precipitation_unit"]
PARAM_NAMES = {"daily_vars": "daily"}


def request_url(row: dict, url: str) -> str:
    params = {PARAM_NAMES.get(k, k): row[k] for k in QUERY_FIELDS}
    return f"{url}?{urllib.parse.urlencode(params)}"


def http_transport(url: str, timeout: float = TIMEOUT_SECONDS) -> Callable[[dict], tuple[int, str]]:
    """GET ``url`` with the request's query; HTTP errors and network failures become a status and a body."""

    def call(row: dict) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(request_url(row, url), timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return 0, json.dumps({"error": True, "reason": str(err)})

    return call


def fetch_payloads(
    requests: DataFrame,
    run_ts: str,
    transport: Callable[[dict], tuple[int, str]],
    partitions: int = 8,
    retries: int = 2,
) -> DataFrame:
    """One saved response per request row: run time in whole seconds, location, status, body.

    A request answered with a status other than 200 is sent again, at most
    ``retries`` times; the last answer is saved.
    """

    def call(row: dict) -> tuple[int, str]:
        found = transport(row)
        for _ in range(retries):
            if found[0] == 200:
                break
            found = transport(row)
        return found

    out_schema = schemas.PAYLOADS

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [call(row) for row in pdf.to_dict("records")]
            yield pd.DataFrame(
                {
                    "fetched_at": pd.Series([pd.Timestamp(run_ts).floor("s")] * len(pdf), dtype="datetime64[us]"),
                    "city": pdf["city"],
                    "latitude": pdf["latitude"],
                    "longitude": pdf["longitude"],
                    "status": pd.Series([r[0] for r in results], dtype="int32"),
                    "body": [r[1] for r in results],
                }
            )

    return requests.repartition(partitions).mapInPandas(fetch, out_schema).select(
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "city", "latitude", "longitude", "status", "body"
    )


PLACE = ["city", "latitude", "longitude"]


def fetch_in_rounds(
    requests: DataFrame, run_ts: str, transport: Callable[[dict], tuple[int, str]], keep: Callable[[DataFrame, str], DataFrame],
    rounds: int = 3, wait_seconds: float = 60, partitions: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Good answers to the requests, parsed, and the requests without one, with the last reason.

    Every round sends only what has no good answer yet, after a wait that gives the API
    time to recover. An answer is good when its body can be loaded, not just
    when its status is 200. The transport finds the round's number in the
    row's ``attempt``. ``keep(df, name)`` stores a round's answers and returns
    them read back, so no request is sent twice in a round.
    """
    answers = []
    for attempt in range(1, rounds + 1):
        if attempt > 1:
            time.sleep(wait_seconds)
        sent = fetch_payloads(requests.withColumn("attempt", F.lit(attempt)), run_ts, transport, partitions, retries=0)
        answers.append(keep(classify(parse_payloads(keep(sent, f"responses_{attempt}"))), f"answers_{attempt}"))
        failed = answers[-1].where("reason IS NOT NULL").groupBy(*PLACE).agg(F.min("reason").alias("reason"))
        if failed.isEmpty():
            break
        same = [requests[c].eqNullSafe(failed[c]) for c in PLACE]
        requests = requests.join(failed, same, "left_semi")
    good = answers[0]
    for more in answers[1:]:
        good = good.unionByName(more)
    return good.where("reason IS NULL"), failed
