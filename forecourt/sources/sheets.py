"""Reader for legacy store files: CSV sheets whose columns differ from file to file.

Spark's CSV source expects the same header in all files and silently repairs malformed quoting.
Here each sheet has its own header, and a corrupt sheet must not be partially loaded, so sheets
are parsed with regular expressions that strictly follow RFC 4180. Possessive quantifiers prevent
backtracking, so matching takes linear time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    forall,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.distributed.columns import with_columns_no_pushdown
from forecourt.functions.parsing import parse_flag, parse_time
from forecourt.functions.times import utc_now
from forecourt.schema import SOURCE_LABELS, TRACKING_COLUMNS

_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_NON_SEPARATOR_PATTERN = r'"[^"]*+"|[^",]++'


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into a sheets table with one row per file."""
    return files_as_sheets(spark.read.text(path, wholetext=True), col("value"))


def files_as_sheets(files_df: DataFrame, content: Column) -> DataFrame:
    """Convert a scan with one row per file to a sheets table, with ``loaded_at`` set to now."""
    file_name = col("_metadata.file_path")
    return files_df.select(
        xxhash64(file_name).alias("sheet_id"),
        file_name.alias("file_name"),
        utc_now().alias("loaded_at"),
        content.alias("content"),
    )


def unreadable_sheets(sheets_df: DataFrame) -> DataFrame:
    """Return the sheets that fail validation and are skipped entirely, each with a ``reason``."""
    validation_df = _split_records(sheets_df).select(
        "sheet_id", "file_name", _parse_error_reason().alias("reason")
    )
    return validation_df.filter(col("reason").isNotNull())


def parse_sheet_offers(
    sheets_df: DataFrame, unreadable_df: DataFrame | None = None
) -> DataFrame:
    """Parse all readable sheets into the offer schema, plus ``sheet_id`` and ``record_no``.

    Columns are matched by tracking column name or source label; non-empty cells of other columns
    become ``attributes``. Defaults apply only to columns missing from the header, never to empty
    cells. If ``unreadable_df`` is given, its sheets are excluded and the rest are not revalidated.
    """
    if unreadable_df is None:
        readable_df = _split_records(sheets_df).filter(_parse_error_reason().isNull())
    else:
        readable_df = _split_records(
            sheets_df.join(unreadable_df.select("sheet_id"), "sheet_id", "left_anti")
        )
    lines = posexplode("records").alias("record_no", "line")
    records_df = (
        readable_df.withColumn("header", _cells(get("records", 0)))
        .select("sheet_id", "loaded_at", "header", lines)
        .filter(col("record_no") > 0)
        .withColumn("cells", _cells(col("line")))
    )

    def get_cell(name: Column | str) -> Column:
        return get("cells", array_position("header", name).cast("int") - 1)

    def column_or_default(name: str, value: Column, default: Column) -> Column:
        return (
            when(array_position("header", name) > 0, value)
            .otherwise(default)
            .alias(name)
        )

    known_columns = lit([*TRACKING_COLUMNS, *SOURCE_LABELS.values()])
    attributes = transform(
        sort_array(array_except("header", known_columns)),
        lambda label: struct(label.alias("label"), get_cell(label).alias("value")),
    )
    return records_df.select(
        "sheet_id",
        "record_no",
        get_cell("url").alias("url"),
        column_or_default(
            "first_seen", parse_time(get_cell("first_seen")), col("loaded_at")
        ),
        column_or_default(
            "last_seen", parse_time(get_cell("last_seen")), col("loaded_at")
        ),
        column_or_default("is_active", parse_flag(get_cell("is_active")), lit(True)),
        get_cell("search_url").alias("search_url"),
        *[get_cell(label).alias(name) for name, label in SOURCE_LABELS.items()],
        F.filter(attributes, lambda attr: attr["value"].isNotNull()).alias(
            "attributes"
        ),
    )


def _split_records(sheets_df: DataFrame) -> DataFrame:
    """Add a ``records`` array of non-empty lines, without splitting on quoted line breaks."""
    content = regexp_replace(coalesce("content", lit("")), "\\A\ufeff", "")
    return with_columns_no_pushdown(
        sheets_df, {"records": regexp_extract_all(content, lit(_RECORD_PATTERN), 0)}
    )


def _parse_error_reason() -> Column:
    def count_separators(line: Column) -> Column:
        return length(regexp_replace(line, _NON_SEPARATOR_PATTERN, ""))

    separator_counts = array_distinct(transform("records", count_separators))
    return (
        when(size("records") == 0, "no header")
        .when(
            ~forall("records", lambda r: r.rlike(_VALID_QUOTING_PATTERN)),
            "misplaced or unclosed quote",
        )
        .when(size(separator_counts) > 1, "cell count differs from the header's")
    )


def _cells(line: Column) -> Column:
    """Split a well-formed record into unquoted cells. Empty cells become null."""

    def unquote(cell: Column) -> Column:
        inner = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
        return (
            when(cell.isin("", '""'), None)
            .when(cell.startswith('"'), inner)
            .otherwise(cell)
        )

    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    return transform(cells, unquote)
