"""Score documents with a log-bilinear language model trained on the corpus itself.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end
token. Tokens are identified by a 64-bit hash, and all token counts are exact.

The neural model predicts *symbols* (token classes). The most frequent tokens each have a dedicated
symbol, and all other words are mapped to a symbol by suffix. Within a symbol, a token's probability
is proportional to its count plus 0.5, and each symbol reserves another 0.5 for unseen words. Token
probabilities therefore sum to one in every context, regardless of vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from forecourt.distributed.keyed import skew_join
from forecourt.llm.arrays import (
    Batches,
    binary_column,
    iter_chunks,
    to_values_and_offsets,
    list_column,
    map_batches,
    mix64,
)
from forecourt.llm.bilinear import Architecture, LogBilinear
from forecourt.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from forecourt.llm.words import Words
from forecourt.sources.scratch import materialize

_SMOOTHING = 0.5
_END_TOKEN = 0
_SUFFIX_BYTES = 3
_SYMBOL_DTYPE = "<u2"
_COUNT_CHUNK_BYTES = 2**24
_STATE_CHUNK_SIZE = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for distributed training. Each epoch reads all training documents.

    An epoch is split into ``merges`` rounds of parameter averaging. In each round, tasks start from
    the same weights and train on about ``task_tokens`` tokens each.
    """

    epochs: int = 1
    merges: int = 4
    task_tokens: int = 2**20


@dataclass(frozen=True)
class _Vocabulary:
    counts: DataFrame
    n_tokens: int
    n_distinct: int
    # Tokens with at least this count use the ``common`` broadcast lookup; the rest use a join.
    least_common: int
    common: Broadcast
    masses: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    architecture: Architecture | None = None,
    training: TrainingConfig | None = None,
    broadcast_tokens: int = 2**20,
) -> DataFrame:
    """Train a language model and return one row of scores per document.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model trains on rows where ``held_out`` is not true, including duplicates, and scores all
    rows. ``score`` is the log10 probability of the text. ``base_score`` is its log10 probability
    under smoothed unigram counts, and ``n_known`` counts tokens seen in training. A null or empty
    text has only the end token. Without training rows, all symbols are equally likely.

    Counts are broadcast for up to ``broadcast_tokens`` frequent tokens and for all tokens with a
    dedicated symbol. The remaining counts are joined, so this limit does not affect the result.
    """
    shape = architecture or Architecture()
    training = training or TrainingConfig()
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = select_keyed_texts(docs, is_held_out.alias("held_out"))
    vocabulary = _build_vocabulary(
        texts.where(~col("held_out")), shape, broadcast_tokens
    )
    encoded = map_batches(
        texts,
        partial(_encode_batches, shape, vocabulary.common),
        f"{DOC_KEY_SCHEMA}, held_out boolean, n_tokens long, n_common long, common_sum double, "
        "symbols binary, rare array<long>",
    )
    encoded = materialize(
        encoded.withColumn("row", monotonically_increasing_id()), "encoded"
    )
    state = _fit_model(encoded.where(~col("held_out")), vocabulary, shape, training)

    passthrough_columns = [
        "row",
        "doc_id",
        "held_out",
        "n_tokens",
        "n_common",
        "common_sum",
    ]
    broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
    scored = map_batches(
        encoded.select(*passthrough_columns, "symbols"),
        partial(_score_batches, shape, vocabulary.masses, broadcast_state),
        f"{encoded.select(*passthrough_columns).schema.toDDL()}, symbol_sum double",
    ).join(_aggregate_rare_tokens(encoded, vocabulary), "row", "left")
    n_tokens = col("n_tokens")
    n_known = col("n_common") + zeroifnull("n_rare")
    unseen_sum = (n_tokens - n_known) * math.log10(_SMOOTHING)
    log_count_sum = col("common_sum") + zeroifnull("rare_sum") + unseen_sum
    total_mass = vocabulary.n_tokens + _SMOOTHING * (vocabulary.n_distinct + 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - n_tokens * math.log10(total_mass)).alias("base_score"),
        (log_count_sum + col("symbol_sum")).alias("score"),
    )


def _build_vocabulary(
    texts: DataFrame, shape: Architecture, broadcast_tokens: int
) -> _Vocabulary:
    schema = "token long, symbol int, count long"
    partial_counts = map_batches(
        texts.select("text"), partial(_count_tokens, shape), schema
    )
    counts = partial_counts.groupBy("token").agg(
        F.min("symbol").alias("symbol"), F.sum("count").alias("count")
    )
    counts = materialize(counts, "token-counts")
    masses = np.full(shape.symbols, _SMOOTHING)
    n_tokens = 0
    n_distinct = 0
    by_symbol = counts.groupBy("symbol").agg(F.sum("count"), count("*"))
    for symbol, tokens, distinct_count in by_symbol.collect():
        masses[symbol] += tokens + _SMOOTHING * distinct_count
        n_tokens = n_tokens + tokens
        n_distinct = n_distinct + distinct_count

    count_threshold = _find_count_threshold(counts, broadcast_tokens)
    n_suffix_symbols = _num_suffix_symbols(shape)
    top_tokens = counts.orderBy(desc("count"), "token").limit(
        shape.symbols - n_suffix_symbols
    )
    is_common = col("count") >= count_threshold
    table = counts.where(is_common).union(top_tokens.where(~is_common)).toArrow()
    table = table.sort_by([("count", "descending"), ("token", "ascending")])
    tokens, symbols, frequencies = (
        column.to_numpy().copy() for column in table.columns
    )
    # Reassign the most frequent tokens from suffix symbols to dedicated symbols.
    top_indices = np.arange(min(len(tokens), shape.symbols - n_suffix_symbols))
    np.subtract.at(masses, symbols[top_indices], frequencies[top_indices] + _SMOOTHING)
    symbols[top_indices], masses[n_suffix_symbols + top_indices] = (
        n_suffix_symbols + top_indices,
        frequencies[top_indices] + _SMOOTHING,
    )
    lookup = (pd.Index(tokens), symbols, np.log10(frequencies + _SMOOTHING))
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(lookup)
    return _Vocabulary(
        counts, n_tokens, n_distinct, count_threshold, broadcast_lookup, masses
    )


def _find_count_threshold(counts: DataFrame, limit: int) -> int:
    """Find a count that at most ``limit`` tokens reach, using a histogram of a few hundred bins."""
    bins = counts.groupBy(floor(8 * log2("count"))).agg(F.max("count"), count("*"))
    for _, max_count, n_tokens in sorted(bins.collect(), reverse=True):
        if (limit := limit - n_tokens) < 0:
            return max_count + 1
    return 1


def _aggregate_rare_tokens(encoded: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    rare_counts = vocabulary.counts.where(col("count") < vocabulary.least_common).drop(
        "symbol"
    )
    occurrences = encoded.select("row", explode("rare").alias("token"))
    log_count = log10(col("count") + _SMOOTHING)
    return (
        skew_join(occurrences, rare_counts, ["token"], "inner")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log_count).alias("rare_sum"))
    )


def _fit_model(
    encoded: DataFrame,
    vocabulary: _Vocabulary,
    shape: Architecture,
    training: TrainingConfig,
) -> np.ndarray:
    state = shape.initial_state()
    n_partitions = max(
        vocabulary.n_tokens // (training.merges * training.task_tokens), 1
    )
    weighted_mean = Summarizer.mean(array_to_vector(col("values")), col("tokens"))
    for step in range(training.epochs * training.merges):
        in_current_round = (
            pmod(xxhash64(*DOC_KEY), lit(training.merges)) == step % training.merges
        )
        broadcast_state = encoded.sparkSession.sparkContext.broadcast(state)
        partition_states = map_batches(
            encoded.where(in_current_round).select("symbols").coalesce(n_partitions),
            partial(_train_partition, shape, vocabulary.masses, broadcast_state, step),
            "part long, tokens double, values array<float>",
        )
        averaged = partition_states.groupBy("part").agg(
            vector_to_array(weighted_mean, "float32").alias("values")
        )
        if len(state_chunks := averaged.toArrow().sort_by("part")):
            state = state_chunks["values"].combine_chunks().flatten().to_numpy()
        broadcast_state.destroy()
    return state


def _num_suffix_symbols(shape: Architecture) -> int:
    """Return the number of symbols reserved for word suffixes, which use the lowest ids."""
    return shape.symbols // 4


def _tokenize(
    texts: pa.Array, shape: Architecture
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, their suffix symbols and the token offsets of each text."""
    words = Words(texts)
    suffix_symbols = mix64(words.endings(_SUFFIX_BYTES)) % _num_suffix_symbols(shape)
    return (
        np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN),
        np.insert(suffix_symbols.astype(_SYMBOL_DTYPE), words.bounds[1:], 0),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(shape: Architecture, batches: Batches) -> Iterator[list]:
    for batch in iter_chunks(batches, _COUNT_CHUNK_BYTES):
        tokenized_chunks = [
            _tokenize(chunk["text"], shape)[:2] for chunk in iter_chunks([batch])
        ]
        tokens, symbols = map(np.concatenate, zip(*tokenized_chunks, strict=True))
        codes, distinct_tokens = pd.factorize(tokens, size_hint=len(tokens) // 8)
        symbol_by_code = np.zeros(len(distinct_tokens), np.int32)
        symbol_by_code[codes] = symbols
        yield [distinct_tokens, symbol_by_code, np.bincount(codes)]


def _encode_batches(
    shape: Architecture, common: Broadcast, batches: Batches
) -> Iterator[list]:
    common_tokens, common_symbols, common_log_counts = common.value
    for chunk in iter_chunks(batches):
        tokens, symbols, offsets = _tokenize(chunk["text"], shape)
        lookup_indices = common_tokens.get_indexer(tokens)
        is_common = lookup_indices >= 0
        log_counts = np.zeros(len(tokens))
        lookup_indices = lookup_indices[is_common]
        rare_indices = np.flatnonzero(~is_common)
        symbols[is_common], log_counts[is_common] = (
            common_symbols[lookup_indices],
            common_log_counts[lookup_indices],
        )
        rare_offsets = np.searchsorted(rare_indices, offsets)
        yield [
            *chunk.select([*DOC_KEY, "held_out"]).columns,
            np.diff(offsets),
            np.diff(offsets - rare_offsets),
            np.add.reduceat(log_counts, offsets[:-1]),
            binary_column(symbols, offsets),
            list_column(tokens[rare_indices], rare_offsets),
        ]


def _train_partition(
    shape: Architecture,
    masses: np.ndarray,
    state: Broadcast,
    step: int,
    batches: Batches,
) -> Iterator[list]:
    model = LogBilinear(shape, masses, state.value.copy())
    n_tokens = 0.0
    rng = np.random.default_rng([step, TaskContext.get().partitionId()])
    for chunk in iter_chunks(batches, 2**19, "symbols"):
        symbols, offsets = to_values_and_offsets(chunk["symbols"], _SYMBOL_DTYPE)
        model.train(symbols, offsets, rng)
        n_tokens += len(symbols)
    if n_tokens:
        starts = np.arange(0, len(model.state), _STATE_CHUNK_SIZE)
        state_chunks = list_column(model.state, np.append(starts, len(model.state)))
        yield [starts, np.full(len(starts), n_tokens), state_chunks]


def _score_batches(
    shape: Architecture, masses: np.ndarray, state: Broadcast, batches: Batches
) -> Iterator[list]:
    model = LogBilinear(shape, masses, state.value)
    log_masses = np.log(masses)
    for chunk in iter_chunks(batches, 2**16, "symbols"):
        symbols, offsets = to_values_and_offsets(chunk["symbols"], _SYMBOL_DTYPE)
        log_prob_per_mass = (
            model.log_probabilities(symbols, offsets) - log_masses[symbols]
        )
        yield [
            *chunk.columns[:-1],
            np.add.reduceat(log_prob_per_mass, offsets[:-1]) / math.log(10),
        ]
