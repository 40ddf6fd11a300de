"""Plain Python versions of staging, metrics, summary and checks, one city at a time."""

from __future__ import annotations

import datetime
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from meteoloom import schemas
from tests.helpers import duck

DAY = datetime.timedelta(days=1)


def records(frame: pd.DataFrame) -> list[dict]:
    frame = frame.astype(object).where(frame.notna(), None)
    rows = frame.to_dict("records")
    for r in rows:
        if isinstance(r["weather_date"], datetime.datetime):
            r["weather_date"] = r["weather_date"].date()
    return rows


def raw_rows(folder: str) -> list[dict]:
    return records(duck(folder).execute("select * from weather_raw").df())


def two(x: float | None) -> float | None:
    return None if x is None else float(nine(x).quantize(Decimal("0.01"), ROUND_HALF_UP))


def nine(x: float) -> Decimal:
    return Decimal(repr(float(x))).quantize(Decimal("1e-9"), ROUND_HALF_UP)


def mean(values: list) -> float | None:
    return statistics.fmean(values) if values else None


def staged(raw: list[dict]) -> list[dict]:
    newest: dict[tuple, dict] = {}

    def rank(r: dict) -> list:
        order = ["ingested_at", *(c for c in schemas.RAW_COLUMNS if c not in ("city", "weather_date", "ingested_at"))]
        return [(r[c] is not None, r[c] if r[c] is not None else 0) for c in order]

    for r in raw:
        key = r["city"], r["weather_date"]
        if r["temperature_mean"] is None and None in (r["temperature_max"], r["temperature_min"]):
            continue
        if key not in newest or rank(r) > rank(newest[key]):
            newest[key] = r
    out = []
    for (city, day), r in newest.items():
        middle = r["temperature_mean"] if r["temperature_mean"] is not None else (r["temperature_max"] + r["temperature_min"]) / 2
        out.append({
            "weather_id": f"{city}|{day}", "city": city, "latitude": r["latitude"], "longitude": r["longitude"], "weather_date": day,
            "temperature_max": r["temperature_max"], "temperature_min": r["temperature_min"], "temperature_mean": middle,
            "precipitation_mm": r["precipitation_sum"] or 0.0, "precipitation_hours": r["precipitation_hours"] or 0.0,
            "wind_speed_max_kmh": r["wind_speed_max"], "is_forecast": r["is_forecast"], "ingested_at": r["ingested_at"],
        })
    return out


def series(rows: list[dict]) -> list[list[dict]]:
    by_city = defaultdict(list)
    for r in rows:
        by_city[r["city"]].append(r)
    return [sorted(s, key=lambda r: r["weather_date"]) for s in by_city.values()]


def metrics(staged_rows: list[dict]) -> list[dict]:
    """Metrics rows, with the baseline they rest on."""
    out = []
    for days in series(staged_rows):
        temperature, rain, spell = [r["temperature_mean"] for r in days], [r["precipitation_mm"] for r in days], 0
        for i, r in enumerate(days):
            before = temperature[max(0, i - 30) : i]
            dry = int(rain[i] < 1.0)
            spell = spell + 1 if dry else 0
            spread = statistics.stdev(before) if len(before) > 1 else None
            apart = nine(temperature[i] - mean(before)) if before else None
            label = None
            if len(before) >= 14:
                side = "warmer" if apart > 0 else "cooler"
                label = f"Much {side} than normal" if abs(apart) >= 3 else f"{side.title()} than normal" if abs(apart) >= 1 else "Near normal"
            high, low = r["temperature_max"], r["temperature_min"]
            out.append({
                **r, "data_type": "Forecast" if r["is_forecast"] else "Observed", "diurnal_range": None if None in (high, low) else high - low,
                **{f"temp_ma_{n}d": two(mean(temperature[max(0, i + 1 - n) : i + 1])) for n in (3, 7, 30)},
                "temp_anomaly": two(apart) if len(before) >= 14 else None,
                "temp_anomaly_zscore": two(float(apart) / spread) if len(before) >= 14 and spread else None, "temp_anomaly_label": label,
                **{f"rainfall_{n}d_mm": two(sum(rain[max(0, i + 1 - n) : i + 1])) for n in (7, 30)},
                "is_dry_day": dry, "dry_spell_length_days": spell,
                "baseline_mean": mean(before), "baseline_stddev": spread, "baseline_days": len(before),
            })
    return out


def summary(metric_rows: list[dict]) -> list[dict]:
    out = []
    for days in series(metric_rows):
        seen, ahead = [r for r in days if r["is_forecast"] is False], [r for r in days if r["is_forecast"]]
        if not seen:
            continue
        last = seen[-1]
        month = [r for r in seen if r["weather_date"] > last["weather_date"] - 30 * DAY]

        def known(rows: list[dict], column: str) -> list:
            return [r[column] for r in rows if r[column] is not None]

        out.append({
            "city": last["city"], "latest_observed_date": last["weather_date"], "latest_temp_mean": last["temperature_mean"],
            "latest_temp_ma_7d": last["temp_ma_7d"], "latest_temp_anomaly": last["temp_anomaly"],
            "latest_temp_anomaly_label": last["temp_anomaly_label"], "current_dry_spell_days": last["dry_spell_length_days"],
            "avg_temp_30d": two(mean(known(month, "temperature_mean"))), "max_temp_30d": max(known(month, "temperature_max"), default=None),
            "min_temp_30d": min(known(month, "temperature_min"), default=None), "total_rain_30d_mm": two(sum(known(month, "precipitation_mm"))),
            "dry_days_30d": sum(r["is_dry_day"] for r in month), "longest_dry_spell_30d": max(r["dry_spell_length_days"] for r in month),
            "forecast_avg_temp": two(mean(known(ahead, "temperature_mean"))), "forecast_max_temp": max(known(ahead, "temperature_max"), default=None),
            "forecast_total_rain_mm": two(sum(known(ahead, "precipitation_mm"))) if ahead else None,
        })
    return out


def table(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame([[r[c] for c in columns] for r in rows], columns=columns)


def longest_dry_spells(metric_rows: list[dict]) -> list[dict]:
    out = []
    for days in series(metric_rows):
        length = max(r["dry_spell_length_days"] for r in days)
        if length:
            end = next(i for i, r in enumerate(days) if r["dry_spell_length_days"] == length)
            start, stop = days[end + 1 - length]["weather_date"], days[end]["weather_date"]
            out.append({"city": days[0]["city"], "longest_spell_rows": length, "spell_start": start, "spell_end": stop, "spell_days": (stop - start).days + 1})
    return out


def series_gaps(staged_rows: list[dict]) -> list[dict]:
    out = []
    for days in series(staged_rows):
        for a, b in zip(days, days[1:]):
            missing = (b["weather_date"] - a["weather_date"]).days - 1
            if missing:
                out.append({"city": a["city"], "gap_start": a["weather_date"] + DAY, "gap_end": b["weather_date"] - DAY, "missing_days": missing})
    return out


def failures(staged_rows: list[dict], metric_rows: list[dict], summary_rows: list[dict]) -> dict[tuple[str, str], int]:
    """Failure count of each of the fifteen checks."""
    tables = {"staged": staged_rows, "metrics": metric_rows, "summary": summary_rows}
    required = {"staged": ["weather_id", "city", "weather_date", "temperature_mean", "precipitation_mm"],
                "metrics": ["weather_id", "city", "dry_spell_length_days"], "summary": ["city"]}
    out = {(t, f"not_null_{c}"): sum(r[c] is None for r in tables[t]) for t, columns in required.items() for c in columns}
    for t, key in (("staged", "weather_id"), ("metrics", "weather_id"), ("summary", "city")):
        out[t, f"unique_{key}"] = sum(n > 1 for n in Counter(r[key] for r in tables[t]).values())
    out["staged", "min_not_above_max"] = len(min_above_max(staged_rows))
    out["metrics", "accepted_data_type"] = 0
    out["metrics", "metric_ranges"] = len(out_of_range(metric_rows))
    return out


def min_above_max(staged_rows: list[dict]) -> list[dict]:
    return [r for r in staged_rows if None not in (r["temperature_min"], r["temperature_max"]) and r["temperature_min"] > r["temperature_max"]]


def out_of_range(metric_rows: list[dict]) -> list[dict]:
    return [r for r in metric_rows if r["precipitation_mm"] < 0 or r["rainfall_7d_mm"] < r["precipitation_mm"] - 0.01]
