"""Small test corpora. All texts defined here are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import table

Rows = list[tuple[int | None, str | None]]

# Names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    *(
        "text_hash",
        "key",
        "row",
        "copy",
        "count",
        "length",
        "size",
        "start",
        "line",
        "content",
    ),
    *("kept", "score", "label", "found", "node", "held_out", "ids", "_digest", "a.b"),
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "to", "mi", "re", "żu", "Lo", "nei", "sta", "ö"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows() -> Rows:
    """Return rows with nulls, blank and very long texts, ties, duplicate rows and duplicate IDs."""
    return [
        (None, generate_text(901, 90)),
        (None, None),
        (900, None),
        (901, ""),
        (902, " \t\n\r\v\f"),
        (903, generate_text(901, 90)),
        *[(904, generate_text(904, 80))] * 3,
        (905, generate_text(905, 30)),
        (905, generate_text(906, 30)),
        (-7, "İSTANBUL ẞ é é 🚗\x00nul <|endoftext|> it's"),
        (2**62, generate_text(907, 60_000) + " " + "x" * 20_000),
    ]


def documents(spark, rows: Rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns: the clashing names and one all-null."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = [lit(f"own {name}").alias(name) for name in CLASHING_NAMES]
    docs = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    return docs.select("*", *extra_columns, lit(None).cast("string").alias("lang"))


def load_document_rows(data_root, scale: str = "sf0.001") -> Rows:
    return [
        (row["doc_id"], row["text"])
        for row in table(str(data_root / scale), "documents")
    ]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, converting list values to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def id_order(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id or 0


def assert_columns_pass_through(
    output_df: DataFrame, input_df: DataFrame
) -> list[tuple]:
    """Assert the schema and extra columns are unchanged; return the ``(doc_id, text)`` rows."""
    assert output_df.dtypes == input_df.dtypes
    rows = output_df.collect()
    assert all(
        row[2:] == (*(f"own {name}" for name in CLASHING_NAMES), None) for row in rows
    )
    return [row[:2] for row in rows]
