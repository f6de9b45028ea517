"""Synthetic store and feed data shared across test modules."""

import random

from forecourt.pricing.features import MODEL_FEATURES
from forecourt.pricing.market import Market
from tests.support import (
    make_car,
    day,
    create_df,
    make_search_link,
    make_offer,
    make_attributes,
    make_scraped_offer,
)


def make_attributes_with_title(title: str) -> list[dict]:
    return make_attributes(("Tytuł", title), ("Kolor", "Szary"))


def generate_overlapping_history(
    seed: int,
) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate offers, links and scraped records from a small set of URLs and searches.

    The low cardinality makes overlapping searches, timestamp ties and duplicates common.
    """
    rng = random.Random(seed)
    search_urls = ["s", "S", "t", "ż", "🚗", ""]
    urls = [*"abcdefghijklmnopqrstuvwxyz", "A", ""]
    offers = [
        make_offer(
            row_id,
            rng.choice([*urls[:14], "a", "a", "a", None]),
            search_url=rng.choice([*search_urls, "idle", None]),
            is_active=rng.choice([True, False, False, None]),
            last_seen=rng.choice([day(-1), day(99), None]),
        )
        for row_id in range(36)
    ]
    links, records = [], []
    for search_url in search_urls:
        for run_day in rng.sample(range(8), 5):
            listed_urls = rng.choices(urls, k=rng.choice([0, 3, 8, 14]))
            links += [make_search_link(search_url, run_day, url) for url in listed_urls]
            links.append(
                make_search_link(search_url, run_day, None, page_ok=rng.random() < 0.7)
            )
            for url in rng.choices([*listed_urls, "z", None], k=5):
                attributes = rng.choice(
                    [None, [], make_attributes_with_title(f"try {len(records)}")]
                )
                records += [
                    make_scraped_offer(
                        len(records), url, search_url, run_day, attributes
                    )
                ] * rng.randint(1, 2)
    rng.shuffle(links)
    return offers, links, records


def generate_cars(count: int, seed: int = 5) -> list[dict]:
    rng, cars = random.Random(seed), []
    for row_id in range(count):
        age = rng.randrange(15)
        power = rng.randrange(70, 200)
        brand = rng.choice(["Alfa", "Alfa", "alfa", "Beta", "Żuk"])
        cars.append(
            make_car(
                row_id,
                round(6000 * power**0.5 * 0.93**age * rng.uniform(0.85, 1.15)),
                brand=brand,
                model=rng.choice(["One", "Two"]),
                year_raw=str(2025 - age),
                mileage_raw=str(rng.randrange(20_000) * (age + 1)),
                engine_capacity_raw=rng.choice(["998", "1598", "1995"]),
                power_raw=str(power),
                # One fuel is perfectly collinear with one brand, so their weights are unidentifiable.
                fuel=(
                    "Prąd"
                    if brand == "Żuk"
                    else rng.choice(["Benzyna", "Diesel", "", None])
                ),
                body=rng.choice(["Kombi", "SUV", "null"]),
            )
        )
    return cars


def build_market(spark, cars: list[dict]) -> Market:
    return Market(create_df(spark, cars), ["row_id", "url", *MODEL_FEATURES])
