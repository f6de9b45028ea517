"""Reference pricing implementation using Python lists and a dense NumPy matrix."""

import re
from collections import defaultdict

import numpy as np

from tests.plain.store import extract_text_columns

NUMERIC_FEATURES = ("mileage", "engine_capacity", "power", "age", "mileage_per_year")
CATEGORICAL_FEATURES = ("brand", "fuel", "gearbox", "body")


def group_by_keys(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], dtype=float)


def _parse_number(text: str, allowed_chars: str) -> float:
    cleaned = "".join(char for char in text if char in allowed_chars)
    return float(cleaned) if cleaned.strip(".") and cleaned.count(".") < 2 else 0.0


def valid(offers: list[dict]) -> list[dict]:
    """Return the valid ``offers`` with derived features, regardless of active status."""
    rows = []
    for offer in offers:
        year_match = re.fullmatch(
            r"\s*(\d+(\.\d+)?)\s*", offer["year_raw"] or "", re.ASCII
        )
        row = offer | {
            "year": float(year_match[1]) if year_match else 0.0,
            "brand_model": None,
        }
        row["price"] = _parse_number(
            (offer["price_raw"] or "").replace(",", "."), "0123456789."
        )
        for name in ("mileage", "engine_capacity", "power"):
            text = (offer[f"{name}_raw"] or "").replace("cm3", "").removesuffix(".0")
            row[name] = _parse_number(text, "0123456789")
        if None not in (offer["brand"], offer["model"]):
            row["brand_model"] = f"{offer['brand']}_{offer['model']}"
        is_complete = row["price"] and row["engine_capacity"] and row["power"]
        if is_complete and 1980 < row["year"] <= 2025 and row["currency"] == "PLN":
            row["age"] = 2025 - row["year"]
            rows.append(row | {"mileage_per_year": row["mileage"] / (row["age"] + 1)})
    return rows


def filter_active_offers(offers: list[dict]) -> list[dict]:
    return [row for row in offers if row["is_active"]]


def from_records(records: list[dict]) -> list[dict]:
    valid_records = [
        row for row in records if row["attributes"] and row["url"] is not None
    ]
    return list(
        {
            row["scrape_id"]: row | extract_text_columns(row["attributes"])
            for row in valid_records
        }.values()
    )


def bounds(prices: np.ndarray) -> tuple[float, float]:
    q1, q3 = np.quantile(prices, [0.25, 0.75]).tolist()
    return max(0.0, q1 - (q3 - q1)), q3 + (q3 - q1)


class Market:
    def __init__(self, offers: list[dict]):
        rows = valid(offers)
        self.lower, self.upper = bounds(column(rows, "price"))
        self.averages = {}
        for segment, segment_rows in group_by_keys(
            self.price(offers), "brand_model"
        ).items():
            if segment is not None and len(segment_rows) >= 3:
                self.averages[segment] = float(
                    round(column(segment_rows, "price").mean())
                )
        self.targets = self.price(offers)
        self.training = filter_with_price_ratio(self.targets)

    def price(self, offers: list[dict]) -> list[dict]:
        """Return valid offers within the price bounds, adding segment average and price ratio."""
        rows = [
            row for row in valid(offers) if self.lower <= row["price"] <= self.upper
        ]
        for row in rows:
            average = self.averages.get(row["brand_model"])
            row.update(
                avg_price=average,
                price_ratio=row["price"] / average if average else None,
            )
        return rows

    def metrics(self) -> dict:
        ratios = column(self.training, "price_ratio")
        errors = Model(self.training).predict(self.training) - ratios
        return {
            "n_samples": len(ratios),
            "n_features": 5
            + sum(
                len(group_by_keys(self.targets, name)) for name in CATEGORICAL_FEATURES
            ),
            "n_segments": len(self.averages),
            **compute_error_metrics(errors),
            "r2": 1 - (errors**2).mean() / ratios.var() if np.ptp(ratios) else None,
            "price_ratio_mean": ratios.mean(),
            "price_ratio_std": ratios.std(ddof=1),
        }


def filter_with_price_ratio(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["price_ratio"] is not None]


def compute_error_metrics(errors: np.ndarray) -> dict:
    return {"rmse": np.sqrt((errors**2).mean()), "mae": np.abs(errors).mean()}


class Model:
    """Minimum-norm least-squares regression on standardized features, solved by SVD."""

    def __init__(self, training: list[dict], penalty: float = 0.0):
        self.levels = [
            (name, level)
            for name in CATEGORICAL_FEATURES
            for level in group_by_keys(training, name)
        ]
        self.names = [*NUMERIC_FEATURES, *[name for name, _ in self.levels]]
        features = self._matrix(training)
        ratios = column(training, "price_ratio")
        self.means = features.mean(axis=0)
        self.deviations = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
        )
        self.base = ratios.mean()
        ridge = np.sqrt(penalty * len(ratios)) * np.eye(len(self.names))
        target = np.concatenate([ratios - self.base, np.zeros(len(ridge))])
        self.weights = np.linalg.lstsq(
            np.vstack([self.scores(training), ridge]), target, 1e-12
        )[0]

    def scores(self, rows: list[dict]) -> np.ndarray:
        return (self._matrix(rows) - self.means) / self.deviations

    def predict(self, rows: list[dict]) -> np.ndarray:
        return self.base + self.scores(rows) @ self.weights

    def rate(self, rows: list[dict]) -> list[dict]:
        categories = [
            "Overpriced",
            "Slightly Overpriced",
            "Fair Price",
            "Good Deal",
            "Excellent Deal",
        ]
        rated_rows = []
        for row, ratio in zip(rows, self.predict(rows).tolist(), strict=True):
            rating = {
                "predicted_price": None,
                "value_score": None,
                "deal_category": categories[0],
            }
            if row["price_ratio"] is not None:
                score = 100 * (ratio - row["price_ratio"])
                rating = {
                    "predicted_price": ratio * row["avg_price"],
                    "value_score": score,
                    "deal_category": categories[
                        sum(score >= threshold for threshold in (-15, -5, 8, 15))
                    ],
                }
            rated_rows.append(row | rating | {"predicted_ratio": ratio})
        return rated_rows

    def _matrix(self, rows: list[dict]) -> np.ndarray:
        indicators = [
            [row[name] == level for row in rows] for name, level in self.levels
        ]
        return np.column_stack(
            [*[column(rows, name) for name in NUMERIC_FEATURES], *indicators]
        )


def rate_stored_offers(offers: list[dict]) -> list[dict]:
    training = Market(filter_active_offers(offers)).training
    return Model(training).rate(training)


def trim_segments(rows: list[dict]) -> list[dict]:
    summaries = []
    for segment, segment_rows in group_by_keys(rows, "brand_model").items():
        sizes, prices = [], column(segment_rows, "price")
        while len(prices) not in sizes:
            sizes.append(len(prices))
            lower, upper = bounds(prices)
            prices = prices[(prices >= lower - 1e-6) & (prices <= upper + 1e-6)]
        summaries.append(
            {
                "brand_model": segment,
                "rounds": len(sizes) - 1,
                "mean_price": prices.mean(),
            }
            | {"kept": sizes[-1], "removed": sizes[0] - sizes[-1]}
            | {"lower_bound": lower, "upper_bound": upper}
        )
    return [row for row in summaries if row["brand_model"] is not None]
