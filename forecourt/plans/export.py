"""Export the store as CSV, using the source site's labels as column headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    explode,
    from_json,
    get,
    map_from_entries,
    octet_length,
    posexplode_outer,
    to_json,
    when,
)

from forecourt import schema
from forecourt.errors import ForecourtError
from forecourt.functions.pairs import deduplicate_pairs
from forecourt.operators.inventory import active_offers
from forecourt.plans.result import JobResult
from forecourt.schema import (
    INT,
    LONG,
    SOURCE_LABELS,
    TEXT,
    TRACKING_COLUMNS,
    struct_type,
)
from forecourt.sources.exports import CsvExport, compute_rows_per_file
from forecourt.sources.store import OfferStore
from forecourt.sources.tables import empty_table, repartition_small_input

_MANIFEST_SCHEMA = struct_type(
    column_name=TEXT, column_no=INT, filled_cells=LONG, total_rows=LONG
)


def export_offers(
    store: OfferStore, output: str, include_inactive: bool = False
) -> JobResult:
    """Export active offers, optionally including inactive ones, and return the rows read back.

    Extra attributes are serialized to one JSON column. Nothing is written if there are no rows.
    """
    offers = store.read() if include_inactive else active_offers(store.read())
    metrics = {"exported_rows": offers.count()}
    if not metrics["exported_rows"]:
        return JobResult("export", offers, metrics)
    serialized_offers = offers.withColumn("attributes", to_json("attributes"))
    rows_per_file = _estimate_rows_per_file(
        serialized_offers, len(serialized_offers.columns)
    )
    export = CsvExport.write(
        serialized_offers.withColumnsRenamed(SOURCE_LABELS), output, rows_per_file
    )
    exported_offers = export.read(schema.OFFERS.names)
    exported_offers = exported_offers.withColumn(
        "attributes", from_json("attributes", schema.PAIRS)
    )
    return JobResult("export", exported_offers, metrics, written_to=export.path)


def export_wide_sheet(
    store: OfferStore, output: str, max_columns: int | None = None
) -> JobResult:
    """Export all offers with one column per attribute label and return the export manifest.

    Raises ``ForecourtError`` if the width exceeds ``max_columns`` (e.g. a spreadsheet's limit).
    """
    offers = store.read()
    metrics = {"exported_rows": offers.count()}
    if not metrics["exported_rows"]:
        return JobResult(
            "wide export", empty_table(store.spark, _MANIFEST_SCHEMA), metrics
        )
    fixed_columns = [*TRACKING_COLUMNS, *SOURCE_LABELS.values()]
    extra_labels = _collect_extra_labels(offers, fixed_columns)
    if max_columns is not None and len(fixed_columns) + len(extra_labels) > max_columns:
        raise ForecourtError(
            f"The store has more attribute labels than a sheet of {max_columns} columns can hold. "
            "The plain export keeps them all, in one JSON column."
        )
    attribute_map = map_from_entries(deduplicate_pairs(col("attributes")))
    export_rows = repartition_small_input(offers).select(
        *TRACKING_COLUMNS, *SOURCE_LABELS, attribute_map
    )
    cell_values = offers.select(*TRACKING_COLUMNS, *SOURCE_LABELS, "attributes.value")
    rows_per_file = _estimate_rows_per_file(
        cell_values, len(fixed_columns) + len(extra_labels)
    )
    export = CsvExport.write_wide(
        export_rows.toDF(*fixed_columns, "by_label"),
        output,
        extra_labels,
        rows_per_file,
    )
    return JobResult(
        "wide export", _build_manifest(export), metrics, written_to=export.path
    )


def _estimate_rows_per_file(df: DataFrame, num_columns: int) -> int:
    avg_row_bytes = df.agg(avg(octet_length(concat_ws("", *df.columns)))).first()[0]
    return compute_rows_per_file(avg_row_bytes + num_columns)


def _collect_extra_labels(offers: DataFrame, fixed_columns: list[str]) -> list[str]:
    labels = offers.select(explode("attributes.label").alias("label"))
    extra_labels = labels.filter(~col("label").isin("", *fixed_columns)).distinct()
    return sorted(row["label"] for row in extra_labels.collect())


def _build_manifest(export: CsvExport) -> DataFrame:
    """Read an export back and return one row per column with its non-null and total counts."""
    # Data rows hold only timestamps in this column, so only a header can match its name.
    is_header = get("cells", TRACKING_COLUMNS.index("first_seen")).eqNullSafe(
        "first_seen"
    )
    cells = export.cells().withColumn("is_header", is_header)
    cells = cells.select("is_header", posexplode_outer("cells").alias("index", "cell"))
    cell_counts = cells.groupBy(
        "index", when(col("is_header"), col("cell")).alias("name")
    ).agg(
        count_if(~col("is_header") & col("cell").isNotNull()).alias("filled"),
        count_if(~col("is_header")).alias("rows"),
    )
    return (
        cell_counts.groupBy((col("index") + 1).alias("column_no"))
        .agg(
            F.max("name").alias("column_name"),
            F.sum("filled").alias("filled_cells"),
            F.sum("rows").alias("total_rows"),
        )
        .select(*_MANIFEST_SCHEMA.names)
    )
