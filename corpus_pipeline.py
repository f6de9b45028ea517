"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory
containing ``labels.parquet`` and ``benchmark.parquet``. Every stage except the last filters rows
and preserves the input schema. The first stage drops null and blank texts and the second drops
duplicate rows. Null IDs are treated like any other ID, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import queries
from forecourt.llm.decontamination import decontaminate
from forecourt.llm.exact import drop_exact_duplicates
from forecourt.llm.minhash import drop_near_duplicates
from forecourt.llm.packing import assemble_sequences
from forecourt.llm.quality import drop_low_quality
from forecourt.session import build_session
from forecourt.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the k-nearest-neighbours classifier labels as low quality."""
    return drop_low_quality(docs, queries.train_quality_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, queries.table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into training sequences."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, compression="zstd")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packed_df = run(build_session(), args.corpus)
    assemble_sequences(packed_df, queries.SEQUENCE_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
