"""Schema definitions for the offer store and its input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps each text column to the source site's label, as used in pages, records and CSV files.
SOURCE_LABELS = {
    "title": "Tytuł",
    "price_raw": "Cena",
    "currency": "Waluta",
    "brand": "Marka pojazdu",
    "model": "Model pojazdu",
    "year_raw": "Rok produkcji",
    "mileage_raw": "Przebieg",
    "engine_capacity_raw": "Pojemność skokowa",
    "power_raw": "Moc",
    "fuel": "Rodzaj paliwa",
    "gearbox": "Skrzynia biegów",
    "body": "Typ nadwozia",
    "location": "Lokalizacja",
    "description": "Opis",
    "price_details": "Szczegóły ceny",
}

# Default value for offers whose page has no location.
UNKNOWN_LOCATION = "Nieznana"

# Only prices in this currency are compared.
HOME_CURRENCY = "PLN"

TRACKING_COLUMNS = ("url", "first_seen", "last_seen", "is_active", "search_url")
TEXT_COLUMNS = tuple(SOURCE_LABELS)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def struct_type(**fields: DataType) -> StructType:
    """Build a ``StructType`` with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PAIRS = ArrayType(struct_type(label=TEXT, value=TEXT))

OFFERS = struct_type(
    row_id=LONG,
    url=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    is_active=BOOLEAN,
    search_url=TEXT,
    **dict.fromkeys(TEXT_COLUMNS, TEXT),
    attributes=PAIRS,
)

SEARCH_LINKS = struct_type(
    search_url=TEXT,
    run_ts=TIMESTAMP,
    page_no=INT,
    link_no=INT,
    url=TEXT,
    page_ok=BOOLEAN,
    received_at=TIMESTAMP,
)

SCRAPED_OFFERS = struct_type(
    scrape_id=LONG,
    url=TEXT,
    search_url=TEXT,
    run_ts=TIMESTAMP,
    received_at=TIMESTAMP,
    attributes=PAIRS,
)

CRAWLS = struct_type(crawl_id=LONG, search_url=TEXT, run_ts=TIMESTAMP)

FETCHES = struct_type(
    fetch_id=LONG, url=TEXT, fetched_at=TIMESTAMP, http_status=INT, html=TEXT
)

SHEETS = struct_type(sheet_id=LONG, file_name=TEXT, loaded_at=TIMESTAMP, content=TEXT)

WEB_PAGES = struct_type(page_id=LONG, url=TEXT, html=TEXT)
