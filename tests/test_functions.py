from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from forecourt import schema
from forecourt.functions import display, parsing, times
from forecourt.functions import pairs as pair_functions
from tests.support import create_df, make_attributes, collect_rows


def assert_function_results(
    spark, column_fn, cases: dict, input_type=schema.TEXT
) -> None:
    input_df = create_df(
        spark,
        [{"given": value} for value in cases],
        schema.struct_type(given=input_type),
    )
    assert dict(input_df.select("given", column_fn(col("given"))).collect()) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def either_sql_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parse_price(spark):
    valid_cases = {
        "41 299,99": 41299.99,
        "41 300 zł": 41300,
        "96.500": 96.5,
        ",5": 0.5,
        "-7": 7,
    }
    invalid_cases = dict.fromkeys(
        [None, "", ".", "41.300,00", "do uzgodnienia", "NaN", "٤٢"], 0
    )
    assert_function_results(spark, parsing.parse_price, valid_cases | invalid_cases)


def test_parse_measure(spark):
    cases = {"1 596 cm3": 1596, "174 000 km": 174000, "124.0": 124, "1596.0cm3": 1596}
    edge_cases = {
        "124.0 KM": 1240,
        "124.0\n": 1240,
        "1.6": 16,
        "cm3": 0,
        "brak": 0,
        None: 0,
    }
    assert_function_results(spark, parsing.parse_measure, cases | edge_cases)


def test_parse_year(spark):
    valid_cases = {"2016": 2016, " 2016\t\n": 2016, "2016.0": 2016, "2016.5": 2016.5}
    invalid_cases = dict.fromkeys(
        [None, "", "2015d", "NaN", "2016.", "2e3", "-2016", " 2016"]
    )
    assert_function_results(spark, parsing.parse_year, valid_cases | invalid_cases)


def test_parse_time(spark):
    valid_cases = {
        "2025-10-05 02:30:00": datetime(2025, 10, 5, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
    }
    out_of_range = ["2025-02-29 00:00:00", "2025-01-01 24:00:00", "2025-01-01 00:00:60"]
    malformed = [
        "2025-01-01",
        " 2025-01-01 00:00:00",
        "2025-01-01 00:00:00.1234567",
        "",
        None,
    ]
    assert_function_results(
        spark, parsing.parse_time, valid_cases | dict.fromkeys(out_of_range + malformed)
    )


def test_parse_flag(spark):
    valid_cases = {"True": True, "TRUE": True, "1": True, "fAlSe": False, "0": False}
    assert_function_results(
        spark,
        parsing.parse_flag,
        valid_cases | dict.fromkeys(["yes", "t", " true", "1.0", None]),
    )


def test_display_rounds_half_to_even(spark):
    money_cases = {
        41300.5: "41,300",
        41301.5: "41,302",
        999.0: "999",
        -1200.0: "-1,200",
    }
    assert_function_results(spark, display.money_text, money_cases, schema.DOUBLE)
    score_cases = {
        12.25: "+12.2%",
        12.75: "+12.8%",
        0.0: "+0.0%",
        -0.04: "-0.0%",
        None: None,
    }
    assert_function_results(spark, display.score_text, score_cases, schema.DOUBLE)


def test_labels_are_truncated_by_code_points(spark):
    cases = {"🚗" * 18: "A " + "🚗" * 18, "🚗" * 19: "A " + "🚗" * 15 + "..."}
    assert_function_results(
        spark, lambda model: display.car_label(lit("A"), model), cases
    )


def test_days_and_weeks_ignore_daylight_saving(spark):
    start = times.timestamp_literal(datetime(2025, 10, 4, 2, 30))
    day_cases = {
        datetime(2025, 10, 5, 2, 29, 59, 999999): 0,
        datetime(2025, 10, 5, 2, 30): 1,
    }
    assert_function_results(
        spark,
        lambda end: times.full_days_between(start, end),
        day_cases,
        schema.TIMESTAMP,
    )
    week_cases = {
        datetime(2025, 9, 7, 23, 59): date(2025, 9, 1),
        datetime(2025, 9, 8): date(2025, 9, 8),
    }
    assert_function_results(
        spark, lambda _: times.week_start("given"), week_cases, schema.TIMESTAMP
    )


def test_duplicate_label_keeps_last_value_even_if_null(spark):
    attributes = make_attributes(
        ("Cena", "1"), ("b", "x"), (None, "?"), ("Moc", "2"), ("Moc", None), ("b", "y")
    )
    input_rows = [
        {
            "pairs": [
                *attributes,
                None,
                *make_attributes(("cena", "3"), ("", "e"), ("Cena", "4")),
            ]
        }
    ]
    pairs_col = col("pairs")
    result_df = create_df(
        spark, input_rows, schema.struct_type(pairs=schema.PAIRS)
    ).select(
        *pair_functions.text_columns(pairs_col),
        pair_functions.unmapped_pairs(pairs_col).alias("others")
    )
    (row,) = collect_rows(result_df)
    assert (row["price_raw"], row["power_raw"], row["title"]) == ("4", None, None)
    assert row["others"] == make_attributes(("", "e"), ("b", "y"), ("cena", "3"))
