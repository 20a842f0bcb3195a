"""Brute-force reference implementations of the library's calculations, on plain Python rows."""

from __future__ import annotations

import csv
import re
import statistics
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

import numpy as np

from tests.shop import HOME_COUNTRY, LINE_SCHEMA

MEASURES = ("recency", "frequency", "revenue")


def group(rows, key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def filter_purchases(
    lines, start: str | None = None, end: str | None = None, country: str = HOME_COUNTRY
):
    lines = [
        line
        for line in lines
        if line["country"] == country and line["customer_id"] is not None
    ]
    if start:
        start, end = datetime.fromisoformat(f"{start}-01"), datetime.fromisoformat(
            f"{end}-01"
        )
        lines = [
            line
            for line in lines
            if line["invoice_ts"] and start <= line["invoice_ts"] < end
        ]
    return lines


def net_revenue(lines) -> Decimal:
    return sum(
        ((line["unit_price"] or 0) * (line["quantity"] or 0) for line in lines),
        Decimal(0),
    )


def customers(lines) -> list[dict]:
    """Compute RFM and purchase interval features for each customer with a timestamped line."""
    latest_ts = max(
        (line["invoice_ts"] for line in lines if line["invoice_ts"]), default=None
    )
    rows = []
    for customer_id, customer_lines in group(lines, "customer_id").items():
        times = [line["invoice_ts"] for line in customer_lines if line["invoice_ts"]]
        if not times:
            continue
        days = sorted({time.date() for time in times})
        gaps = [(later - earlier).days for earlier, later in pairwise(days)]
        row = {
            "customer_id": customer_id,
            "last_ts": max(times),
            "repeats": len(days) >= 4,
        }
        row |= {
            "recency": (latest_ts - max(times)).days,
            "frequency": len(times),
            "revenue": net_revenue(customer_lines),
        }
        if row["repeats"]:
            row |= {f"day_diff_{n}": sum(gaps[-n:]) for n in (1, 2, 3)}
            row |= {
                "day_diff_mean": statistics.fmean(gaps),
                "day_diff_std": statistics.stdev(gaps),
            }
        rows.append(row)
    return rows


def ltv_customers(lines) -> list[dict]:
    future_lines = group(filter_purchases(lines, "2011-06", "2011-12"), "customer_id")
    observed = customers(filter_purchases(lines, "2011-03", "2011-06"))
    return [
        row | {"future_revenue": net_revenue(future_lines[row["customer_id"]])}
        for row in observed
    ]


def trimmed_ltv_customers(lines) -> list[dict]:
    rows = ltv_customers(lines)
    threshold = np.quantile([float(row["future_revenue"]) for row in rows], 0.99)
    return [row for row in rows if float(row["future_revenue"]) < threshold]


def next_purchase_customers(lines) -> list[dict]:
    future_lines = group(filter_purchases(lines, "2011-09", "2011-12"), "customer_id")
    rows = [
        row
        for row in customers(filter_purchases(lines, "2011-03", "2011-09"))
        if row["repeats"]
    ]
    for row in rows:
        gaps = [
            (line["invoice_ts"] - row["last_ts"]).days
            for line in future_lines[row["customer_id"]]
        ]
        days = min(gaps, default=999)
        row |= {
            "next_purchase_days": days,
            "next_purchase_class": (days <= 20) + (days <= 50),
        }
    return rows


def nearest_centre_index(value, centres) -> int:
    return min(
        range(len(centres)), key=lambda i: (abs(float(value) - centres[i]), centres[i])
    )


def lloyd_kmeans(
    values, centres, keep_empty=False, iterations=300
) -> tuple[list[float], list[int]]:
    """Run Lloyd's algorithm on 1-D values and return the final centres and cluster sizes."""

    def assign_clusters():
        clusters = [[] for _ in centres]
        for value in values:
            clusters[nearest_centre_index(value, centres)].append(value)
        return clusters

    centres = list(centres)
    for _ in range(iterations):
        pairs = [
            (c, members)
            for c, members in zip(centres, assign_clusters())
            if members or keep_empty
        ]
        new_centres = [
            float(sum(members) / len(members)) if members else c for c, members in pairs
        ]
        if new_centres == centres:
            break
        centres = new_centres
    return centres, [len(members) for members in assign_clusters()]


def least_squared_error(values, k: int) -> float:
    """Return the minimum sum of squared errors over 1-D clusterings with at most `k` clusters."""
    points, weights = np.unique(np.array(values, float), return_counts=True)
    errors = np.full((len(points), len(points)), np.inf)
    for start in range(len(points)):
        x = points[start:] - points[start]
        w = weights[start:]
        errors[start, start:] = np.cumsum(w * x * x) - np.cumsum(
            w * x
        ) ** 2 / np.cumsum(w)
    min_errors = errors[0]
    for _ in range(k - 1):
        min_errors = (np.append(0, min_errors[:-1])[:, None] + errors).min(axis=0)
    return float(min_errors[-1])


def describe(values) -> dict:
    values = np.array(values, float)
    return {
        "customers": len(values),
        "mean": values.mean(),
        "std": values.std(ddof=1) if len(values) > 1 else None,
        "min_value": values.min(),
        **{f"p{pct}": np.percentile(values, pct) for pct in (25, 50, 75)},
        "max_value": values.max(),
    }


def correlation(rows, x_column: str, y_column: str) -> float | None:
    x, y = ([float(row[name]) for row in rows] for name in (x_column, y_column))
    return statistics.correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None


def drift_metrics(before, after) -> dict:
    baseline = np.array(before, float)
    current = np.array(after, float)
    rounded = [np.floor(values * 10_000 + 0.5 + 1e-6) for values in (baseline, current)]
    edges = np.sort(rounded[0])[(len(baseline) - 1) * np.arange(1, 10) // 10]
    counts = np.array(
        [np.bincount(np.searchsorted(edges, x), minlength=10) for x in rounded]
    )
    baseline_share, current_share = np.maximum(
        counts[:, counts.any(axis=0)], 0.5
    ) / counts.sum(axis=1, keepdims=True)
    psi = (
        (current_share - baseline_share) * np.log(current_share / baseline_share)
    ).sum()
    return {"mean_before": baseline.mean(), "mean_after": current.mean(), "psi": psi}


def classification_report(predictions, label: str) -> list[dict]:
    pairs = [(row[label], row["predicted"]) for row in predictions]
    rows = []
    for target in sorted({value for pair in pairs for value in pair}):
        true_positives = pairs.count((target, target))
        n_actual, n_predicted = (labels.count(target) for labels in zip(*pairs))
        precision = true_positives / max(n_predicted, 1)
        recall = true_positives / max(n_actual, 1)
        f1 = float(statistics.harmonic_mean([precision, recall]))
        rows.append((str(target), precision, recall, f1, n_actual))
    scores = np.array([row[1:4] for row in rows])
    support = [row[4] for row in rows]
    rows.append(("macro avg", *scores.mean(axis=0), len(pairs)))
    rows.append(
        ("weighted avg", *np.average(scores, axis=0, weights=support), len(pairs))
    )
    rows.append(("accuracy", *[accuracy(predictions, label)] * 3, len(pairs)))
    return [
        dict(zip(("label", "precision", "recall", "f1", "support"), row))
        for row in rows
    ]


def holdout_report(predictions, label: str) -> list[dict]:
    splits = group(predictions, "split")
    train_accuracy = classification_report(splits["train"], label)[-1] | {
        "label": "train accuracy"
    }
    return [*classification_report(splits["test"], label), train_accuracy]


def accuracy(predictions, label: str) -> float:
    return statistics.fmean(row[label] == row["predicted"] for row in predictions)


def parse_record(text: str) -> dict | str:
    """Parse a CSV record into a typed invoice line, or return its rejection reason."""
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        return "bad_shape"
    if len(fields) != 8 or text.count('"') % 2:
        return "bad_shape"
    record = {
        n: None if f in ("", "NA", "NaN") else f
        for n, f in zip(LINE_SCHEMA.names, fields)
    }
    if raw_ts := record["invoice_ts"]:
        try:
            ts_format = "%m/%d/%Y %H:%M" if "/" in raw_ts else "%Y-%m-%d %H:%M:%S"
            record["invoice_ts"] = datetime.strptime(raw_ts, ts_format)
        except ValueError:
            return "bad_date"
    for name in ("invoice_no", "quantity", "customer_id"):
        if number := record[name]:
            is_integer = re.fullmatch(r"-?[0-9]+(\.0)?", number)
            if not is_integer or not -(2**63) <= Decimal(number) < 2**63:
                return "bad_number"
            record[name] = int(Decimal(number))
    if price := record["unit_price"]:
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", price):
            return "bad_number"
        record["unit_price"] = price = Decimal(price)
        if abs(price) >= 10**14 or price != round(price, 4):
            return "bad_number"
    return record


def parse_file(delivery: dict) -> list[dict | str]:
    raw_records = re.split("\r?\n", delivery["content"].decode("latin-1"))[1:]
    return [parse_record(text) for text in raw_records if text]


def latest_deliveries(deliveries) -> list[dict]:
    versions_per_file = group(deliveries, "file_name").values()
    return [max(versions, key=lambda d: d["file_id"]) for versions in versions_per_file]


def accepted_lines(deliveries) -> list[dict]:
    return [
        {"file_id": delivery["file_id"], **record}
        for delivery in latest_deliveries(deliveries)
        for record in parse_file(delivery)
        if isinstance(record, dict)
    ]
