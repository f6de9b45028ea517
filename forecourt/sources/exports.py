"""CSV exports for spreadsheet users.

Export folders are versioned like the store. A new export supersedes the previous one only once
it is complete, and no file in the caller's folder is ever deleted. ``CURRENT_EXPORT.txt`` in the
folder root is a human-readable pointer to the subfolder with the current files.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    to_csv,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from forecourt.distributed.actions import run_concurrently
from forecourt.distributed.columns import with_columns_no_pushdown, string_array_literal
from forecourt.schema import TEXT
from forecourt.sources.files import SharedPath
from forecourt.sources.versions import Version, VersionedFolder

# RFC 4180 with whitespace trimming disabled, so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Sheet size limits of common spreadsheet applications.
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

POINTER_FILE = "CURRENT_EXPORT.txt"

_SHEETS_FOLDER = "sheets"
_ROWS_PER_FILE = MAX_SHEET_ROWS - 1
_BYTES_PER_FILE = 64 * 2**20
# ``monotonically_increasing_id`` gives each partition this many consecutive ids.
_IDS_PER_PARTITION = 2**33


def compute_rows_per_file(avg_row_bytes: float) -> int:
    """Return a row limit that keeps each file small enough for a single task to read.

    Cells may contain line breaks, so the files are not splittable.
    """
    return max(1, min(_ROWS_PER_FILE, int(_BYTES_PER_FILE / avg_row_bytes)))


class CsvExport:
    """A published export: CSV files with the same header, ordered by file name."""

    def __init__(self, version: Version):
        self._version = version
        self._schema = StructType.fromJson(version.note["columns"])
        self.path = f"{version.path}/{_SHEETS_FOLDER}"

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        location: str,
        rows_per_file: int = _ROWS_PER_FILE,
        **reports: DataFrame,
    ) -> "CsvExport":
        """Export ``rows`` as CSV with the column names as the header.

        ``reports`` are small summary tables, published alongside the export as Parquet.
        """
        writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
        return cls._publish(
            rows.sparkSession, location, rows.schema, writer.csv, reports
        )

    @classmethod
    def write_wide(
        cls,
        rows: DataFrame,
        location: str,
        labels: Sequence[str],
        rows_per_file: int = _ROWS_PER_FILE,
    ) -> "CsvExport":
        """Export ``rows``, expanding the last column, a string map, into one column per label.

        Labels are passed to Spark as values rather than column names, so they may differ only
        by case, and the number of plan expressions does not grow with the number of labels.
        """
        schema = StructType(
            [*rows.schema[:-1], *(StructField(label, TEXT) for label in labels)]
        )
        write_sheets = partial(_write_wide_sheets, rows, labels, rows_per_file)
        return cls._publish(rows.sparkSession, location, schema, write_sheets, {})

    @classmethod
    def _publish(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        write_sheets: Callable[[str], None],
        reports: dict[str, DataFrame],
    ) -> "CsvExport":
        with VersionedFolder(spark, location).draft() as draft:
            draft.tables.clear()
            run_concurrently(
                spark,
                lambda: write_sheets(f"{draft.path}/{_SHEETS_FOLDER}"),
                lambda: draft.write_all(**reports),
            )
            draft.note["columns"] = schema.jsonValue()
        relative_path = f"{draft.path}/{_SHEETS_FOLDER}".removeprefix(
            f"{draft.location}/"
        )
        SharedPath(spark, f"{draft.location}/{POINTER_FILE}").set_text(
            f"{relative_path}\n"
        )
        return cls(draft)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> "CsvExport":
        version = VersionedFolder(spark, location).current()
        if not version.number:
            raise FileNotFoundError(f"{location} holds no export")
        return cls(version)

    def report(self, name: str) -> DataFrame:
        return self._version.read(name)

    def cells(self) -> DataFrame:
        """Read each record, headers included, as a ``cells`` string array. Empty cells are null."""
        return self._scan([TEXT] * len(self._schema), header=False).selectExpr(
            "array(*) AS cells"
        )

    def read(self, column_names: list[str] | None = None) -> DataFrame:
        """Read the export, optionally renaming to ``column_names``. Empty cells are null."""
        df = self._scan([field.dataType for field in self._schema])
        return df.toDF(*(column_names or self._schema.names))

    def _scan(self, types: list[DataType], header: bool = True) -> DataFrame:
        schema = StructType(
            [StructField(f"c{i}", dtype) for i, dtype in enumerate(types)]
        )
        options = {
            **_CSV_OPTIONS,
            "header": header,
            "multiLine": True,
            "mode": "FAILFAST",
        }
        reader = self._version.spark.read.options(**options, maxColumns=len(types) + 1)
        return reader.csv(self.path, schema)


def _write_wide_sheets(
    rows: DataFrame, labels: Sequence[str], rows_per_file: int, path: str
) -> None:
    *fixed_fields, map_field = rows.schema
    quoted_map = transform_values(
        map_field.name, lambda _, value: _quote_if_needed(value)
    )
    cells = concat(
        array(*map(_to_csv_cell, fixed_fields)),
        transform(
            string_array_literal(labels), lambda label: col(map_field.name)[label]
        ),
    )
    column_names = string_array_literal([*rows.columns[:-1], *labels])
    is_file_start = (
        monotonically_increasing_id() % _IDS_PER_PARTITION % rows_per_file == 0
    )
    header = when(
        is_file_start, array_join(transform(column_names, _quote_if_needed), ",")
    )
    lines_df = with_columns_no_pushdown(rows, {map_field.name: quoted_map}).select(
        concat_ws("\n", header, array_join(cells, ",", ""))
    )
    lines_df.write.option("maxRecordsPerFile", rows_per_file).text(path, lineSep="\n")
    SharedPath(rows.sparkSession, path).change_endings(".txt", ".csv")


def _to_csv_cell(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType == TEXT:
        return _quote_if_needed(value)
    return when(value.isNotNull(), to_csv(struct(value), _CSV_OPTIONS))


def _quote_if_needed(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)
