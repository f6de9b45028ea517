"""Reader for legacy store files saved as Excel workbooks.

Spark has no built-in Excel data source. Each file, which the format limits to about a million
rows, is converted to CSV text on an executor and then loaded like any other sheet.
"""

import csv
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from forecourt.schema import TEXT
from forecourt.sources.sheets import files_as_sheets

# Excel stores timestamps as fractional days since this epoch, with millisecond precision.
_EXCEL_EPOCH = datetime(1899, 12, 30)
_TIME_COLUMNS = ("first_seen", "last_seen")

_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``.xlsx`` file's first worksheet as a sheet. Corrupt files have null content."""
    to_csv_udf = udf(workbook_as_csv, TEXT, useArrow=True)
    return files_as_sheets(
        spark.read.format("binaryFile").load(path), to_csv_udf("content")
    )


def workbook_as_csv(workbook: bytes) -> str | None:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=csv.QUOTE_ALL)
    try:
        rows = _iter_rows(ZipFile(io.BytesIO(workbook)))
        header = next(rows, {})
        writer.writerow(_as_text(name) for name in header.values())
        for row in rows:
            writer.writerow(
                _as_text(row.get(col, ""), name) for col, name in header.items()
            )
    except _CORRUPT_WORKBOOK_ERRORS:
        return None
    return buffer.getvalue()


def _iter_rows(archive: ZipFile) -> Iterator[dict[str, str | float]]:
    """Yield each row's non-empty cells keyed by column letter, skipping empty rows."""
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = list(
            map(
                _join_text_runs,
                ElementTree.fromstring(archive.read("xl/sharedStrings.xml")),
            )
        )
    for _, row in ElementTree.iterparse(archive.open("xl/worksheets/sheet1.xml")):
        if row.tag.endswith("}row"):
            cells = {
                cell.attrib["r"].rstrip("0123456789"): _parse_cell_value(
                    cell, shared_strings
                )
                for cell in row
            }
            row.clear()
            if non_empty_cells := {
                col: value for col, value in cells.items() if value != ""
            }:
                yield non_empty_cells


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | float:
    raw_value = cell.findtext("{*}v")
    cell_type = cell.get("t", "n")
    if not raw_value:
        return _join_text_runs(cell)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    return float(raw_value) if cell_type == "n" else raw_value


def _join_text_runs(element: ElementTree.Element) -> str:
    return "".join(run.text or "" for run in element.iterfind(".//{*}t"))


def _as_text(value: str | float, column: str | float | None = None) -> str:
    if isinstance(value, str):
        return value
    if column in _TIME_COLUMNS:
        return (
            _EXCEL_EPOCH + timedelta(milliseconds=round(value * 86_400_000))
        ).isoformat()
    return repr(value).removesuffix(".0")
