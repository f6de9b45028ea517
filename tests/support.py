"""Building small tables and comparing results. All offers, URLs and numbers are made up."""

import math
import re
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt import schema
from forecourt.queries.dataset import TABLES
from forecourt.sources.store import OfferStore

STORE_COLUMNS = [name for name in schema.OFFERS.names if name != "attributes"]


def day(number: float) -> datetime:
    return datetime(2025, 9, 1) + timedelta(days=number)


def make_attributes(*items: tuple) -> list[dict]:
    return [{"label": label, "value": value} for label, value in items]


def make_offer(row_id, url, **fields) -> dict:
    tracked = {
        "first_seen": day(-9),
        "last_seen": day(-1),
        "is_active": True,
        "search_url": "s",
    }
    return (
        dict.fromkeys(schema.OFFERS.names)
        | {"row_id": row_id, "url": url}
        | tracked
        | fields
    )


def make_car(row_id, price, **fields) -> dict:
    """An offer that is valid for pricing unless ``fields`` says otherwise."""
    texts = {
        "price_raw": str(price),
        "currency": "PLN",
        "brand": "Alfa",
        "model": "One",
        "year_raw": "2018",
        "mileage_raw": "90 000 km",
        "engine_capacity_raw": "1 598 cm3",
        "power_raw": "120 KM",
        "fuel": "Benzyna",
        "gearbox": "Manualna",
        "body": "Kombi",
    }
    return make_offer(row_id, f"u{row_id}") | texts | fields


def make_search_link(search_url, run_day, url, page_ok=True, late_days=0) -> dict:
    return {
        "search_url": search_url,
        "run_ts": day(run_day),
        "page_no": 1,
        "link_no": 1 if url else None,
        "url": url,
        "page_ok": page_ok,
        "received_at": day(run_day + late_days),
    }


def make_scraped_offer(scrape_id, url, search_url, run_day, attributes) -> dict:
    return {
        "scrape_id": scrape_id,
        "url": url,
        "search_url": search_url,
        "run_ts": day(run_day),
        "received_at": day(run_day),
        "attributes": attributes,
    }


def offer_to_attributes(row: dict) -> list[dict]:
    """The text columns of an offer as a scraper would have read them."""
    return make_attributes(
        *[(label, row[c]) for c, label in schema.SOURCE_LABELS.items() if row[c]]
    )


def create_arrow_table(rows: list[dict], columns) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(columns))


def create_df(spark, rows: list[dict], columns=schema.OFFERS) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, columns), columns)


def write_dataset(folder, **tables: list[dict]) -> str:
    """A data folder with these tables; all others are empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), columns),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_seeded_store(spark, folder, rows: list[dict]) -> OfferStore:
    pq.write_table(create_arrow_table(rows, schema.OFFERS), folder / "seed.parquet")
    return OfferStore(spark, folder / "store", seed=folder / "seed.parquet")


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(result: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in result.collect()]


def values(result: DataFrame, *columns: str) -> list:
    """The given columns as sorted tuples, or as plain values if there is just one."""
    found = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in result.select(*columns).collect()
    ]
    return sorted(found, key=repr)


def assert_rows_equal(
    result: DataFrame, expected: list[dict], tolerance: float = 1e-9
) -> None:
    """The same rows in any order, on the columns of ``result``; floats may differ slightly."""
    columns = result.columns
    floats = [name for name, kind in result.dtypes if kind == "double"]

    def order(row: dict) -> tuple:
        exact = repr([row[name] for name in columns if name not in floats])
        return exact, [-math.inf if row[name] is None else row[name] for name in floats]

    found = collect_rows(result)
    assert len(found) == len(expected)
    for got, wanted in zip(
        sorted(found, key=order), sorted(expected, key=order), strict=True
    ):
        for name in columns:
            if name in floats and None not in (got[name], wanted[name]):
                close = math.isclose(
                    got[name], wanted[name], rel_tol=tolerance, abs_tol=tolerance
                )
                assert close, (name, got, wanted)
            else:
                assert got[name] == wanted[name], (name, got, wanted)


@cache
def promised_columns() -> dict[str, list[tuple[str, str]]]:
    """Each query's column names and types."""
    texts = ", ".join(f"{name} string" for name in schema.TEXT_COLUMNS)
    listing = (
        Path(__file__).with_name("query_columns.txt").read_text().replace("\n    ", " ")
    )
    return {
        name: [
            tuple(column.split())
            for column in columns.replace("TEXTS", texts).split(", ")
        ]
        for name, columns in re.findall(r"(?m)^(\w+): (.*)", listing)
    }


def with_schema_check(query):
    """``query``, checking its columns whenever it is run."""

    def checked(spark, data_dir: str) -> DataFrame:
        result = query(spark, data_dir)
        assert result.dtypes == promised_columns()[query.__name__]
        return result

    return checked


def count_rows_written(version) -> dict[str, int]:
    """How many rows a version wrote for each table, rather than taking them over."""
    folders = [folder for folder in Path(version.path).iterdir() if folder.is_dir()]
    return {folder.name: pq.read_table(folder).num_rows for folder in folders}


def get_executed_plan(result: DataFrame) -> str:
    """The physical plan as it was really run."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def exchanged_bytes(result: DataFrame, kind: str = "Exchange") -> int:
    """What a result shuffles or broadcasts when it is run without adaptive execution."""

    def total(step) -> int:
        own = step.metrics().apply("dataSize").value() if step.nodeName() == kind else 0
        return own + sum(
            total(step.children().apply(n)) for n in range(step.children().size())
        )

    result.collect()
    return total(result._jdf.queryExecution().executedPlan())
