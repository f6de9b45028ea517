"""Numerically stable aggregation of regression rows into sufficient statistics.

A *cell* is a combination of category levels. Least squares needs only each cell's weight and
mean, and the within-cell scatter. The scatter is stored as the triangular R factor of a QR
decomposition and merged across tasks. Sums of cross products would be simpler, but they square
the condition number, so one extreme mileage would destroy the precision of a whole feature.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, when, zeroifnull


def aggregate_cells(
    df: DataFrame,
    category_cols: Sequence[str],
    value_cols: Sequence[str],
    weight: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each ``by`` group into cells (total ``weight``, mean ``values``) and an R factor.

    R factor rows have a null weight. An input row whose weight is null or 0 creates its cell but
    does not affect the statistics.
    """
    keys = list(dict.fromkeys([*by, *category_cols]))
    input_df = df.select(
        *keys,
        when(weight > 0, weight).otherwise(0).cast("double").alias("weight"),
        array(*[zeroifnull(name).cast("double") for name in value_cols]).alias(
            "values"
        ),
    )
    aggregate = partial(_aggregate_batches, list(by), keys)
    schema = input_df.schema.toNullable()
    return (
        input_df.mapInArrow(aggregate, schema)
        .repartition(*keys)
        .mapInArrow(aggregate, schema)
    )


def to_value_matrix(cells: pa.Table, width: int) -> np.ndarray:
    return cells["values"].combine_chunks().flatten().to_numpy().reshape(-1, width)


def level_numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``column`` into per-row codes and levels, treating null as a level."""
    encoded = column.combine_chunks().dictionary_encode("encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def _aggregate_batches(
    by: list[str], keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partials = [
        _aggregate_table(pa.table(batch), by, keys) for batch in batches if len(batch)
    ]
    if partials:
        yield from _aggregate_table(pa.concat_tables(partials), by, keys).to_batches()


def _aggregate_table(table: pa.Table, by: list[str], keys: list[str]) -> pa.Table:
    width = len(table["values"][0])
    values = to_value_matrix(table, width)
    weights = table["weight"].fill_null(0).to_numpy()
    cell_first_rows, cell = _factorize_keys(table, keys)
    totals = np.bincount(cell, weights)
    # Shift by a row of the same cell so that a constant column has exactly zero scatter.
    means = np.zeros((len(totals), width))
    means[cell[weights > 0]] = values[weights > 0]
    rel_weights = weights / np.where(totals > 0, totals, 1)[cell]
    means += np.column_stack(
        [np.bincount(cell, rel_weights * x) for x in (values - means[cell]).T]
    )
    scatter = np.where(
        table["weight"].is_null().to_numpy()[:, None],
        values,
        np.sqrt(weights)[:, None] * (values - means[cell]),
    )

    group_first_rows, group = _factorize_keys(table, by)
    blocks = np.split(
        scatter[np.argsort(group, kind="stable")], np.cumsum(np.bincount(group))[:-1]
    )
    r_factors = [np.linalg.qr(block, mode="r") for block in blocks]
    scatter_rows = np.repeat(
        group_first_rows, [len(r_factor) for r_factor in r_factors]
    )
    matrix = np.vstack([means, *r_factors])
    lists = pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, width, np.int32), matrix.ravel()
    )
    return (
        table.select(keys)
        .take(np.concatenate([cell_first_rows, scatter_rows]))
        .append_column(
            "weight", [pa.array(totals), pa.nulls(len(scatter_rows), pa.float64())]
        )
        .append_column("values", lists)
    )


def _factorize_keys(table: pa.Table, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Group by ``keys`` and return each group's first row index and each row's group ID."""
    first_rows = np.zeros(1, np.int64)
    group_ids = np.zeros(len(table), np.int64)
    for key in keys:
        composite_key = group_ids * len(table) + level_numbers(table[key])[0]
        _, first_rows, group_ids = np.unique(
            composite_key, return_index=True, return_inverse=True
        )
    return first_rows, group_ids
