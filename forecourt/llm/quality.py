"""Document quality scoring with weighted k-nearest neighbours (k-NN) in a latent semantic space.

Each text is represented as a bag of hashed terms: words, word shapes, and the distance to each
word's previous occurrence. Terms are weighted by inverse document frequency (IDF) over the whole
corpus and projected onto the top singular vectors of the labelled examples. Documents are then
compared with every example by exact cosine similarity, one block at a time, and the nearest
neighbours' votes are weighted by a power of their similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, log, xxhash64

from forecourt.distributed.batches import limit_arrow_batch_size
from forecourt.distributed.keyed import skew_join
from forecourt.llm.arrays import (
    Batches,
    binary_column,
    iter_chunks,
    map_batches,
    offsets_to_row_indices,
    mix64,
)
from forecourt.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
)
from forecourt.llm.words import Words
from forecourt.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3

_WORD_TERMS = 1024
_SHAPE_TERMS = 1016
_RECURRENCE_TERMS = 8
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS
# Word length is capped at this many bytes when computing word shapes.
_LONG_WORD_LENGTH = 9
_BLOCK_ROWS = 32
# Cosine similarities that differ only by rounding error are treated as ties.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the latent space projection and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        frequencies = term_frequencies(texts)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        vectors = _normalise_rows(frequencies @ self.projection)
        for start in range(0, len(vectors) if len(self.labels) else 0, _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            votes, weights = self._votes(vectors[block] @ self.examples.T)
            np.divide(votes, weights, out=scores[block], where=weights > 0)
        return np.where(frequencies.any(axis=1), scores, 0.0)

    def _votes(self, similarities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kth = -min(self.neighbours, len(self.labels))
        cutoff = np.partition(similarities, kth, axis=1)[:, kth, None]
        nearest = np.flatnonzero(
            similarities >= np.maximum(cutoff - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        row_indices, example_indices = np.divmod(nearest, len(self.labels))
        weights = similarities[row_indices, example_indices] ** self.sharpness
        sum_by_row = partial(np.bincount, row_indices, minlength=len(similarities))
        return sum_by_row(weights * self.labels[example_indices]), sum_by_row(weights)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 15,
    sharpness: float = 16,
) -> QualityModel:
    """Fit a quality model on ``labels``, which assigns 0 or 1 to a subset of ``doc_id`` values.

    ``max_examples`` caps the number of labelled documents that are collected and later broadcast;
    larger sets are sampled by hash. IDF weights are computed over all of ``docs``. Null labels,
    null ids and texts without words are ignored, and multiple labels for one id are averaged.

    Votes are weighted by cosine similarity to the power ``sharpness``, so that a few close examples
    of a rare document type are not outvoted by the more distant of the nearest ``neighbours``.
    """
    texts = select_keyed_texts(docs)
    mean_labels = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg(col(label_column).cast("double")).alias("label"))
        .dropna()
    )
    labelled = skew_join(
        texts.select(*DOC_KEY).distinct(), mean_labels, ["doc_id"], "inner"
    )
    sampled = materialize(
        labelled.orderBy(xxhash64(*DOC_KEY)).limit(max_examples), "examples"
    )
    examples = map_batches(
        texts.join(broadcast(sampled), list(DOC_KEY)),
        _vectorise_examples,
        f"{DOC_KEY_SCHEMA}, label double, terms binary",
    )
    examples = examples.distinct().select("terms", "label").collect()
    examples = sorted(example for example in examples if any(example.terms))

    idf = _inverse_document_frequencies(texts)
    tfidf = np.empty((len(examples), _NUM_TERMS), np.float32)
    for row, example in zip(tfidf, examples, strict=True):
        row[:] = np.frombuffer(example.terms, "<f2") * idf
    basis = _top_singular_vectors(_normalise_rows(tfidf), dimensions)
    return QualityModel(
        projection=idf[:, None] * basis,
        examples=_normalise_rows((tfidf @ basis).astype(np.float64)),
        labels=np.array([example.label for example in examples]),
        neighbours=neighbours,
        sharpness=sharpness,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1 based only on its text.

    All examples tied with the k-th nearest neighbour vote. A text without words scores 0. A text
    with no similar examples falls back to the mean label, or 0.5 if the model has no examples.
    """
    return docs.select("doc_id", _build_score_column(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_build_score_column(docs, model) >= threshold)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of ``sqrt(term count / word count)``, one row per text."""
    words = Words(texts, fold_case=False)
    row_indices = offsets_to_row_indices(words.bounds)
    terms = [
        (words.hashes % _WORD_TERMS).astype(np.int64),
        _WORD_TERMS + (_hash_word_shapes(words) % _SHAPE_TERMS).astype(np.int64),
        _WORD_TERMS
        + _SHAPE_TERMS
        + _recurrence_distances(words.hashes + row_indices.astype(np.uint64)),
    ]
    counts = np.bincount(
        (row_indices * _NUM_TERMS + terms).ravel(), minlength=len(texts) * _NUM_TERMS
    )
    return np.sqrt(
        counts.reshape(-1, _NUM_TERMS) / np.maximum(words.counts, 1)[:, None]
    )


def _classify_byte(code: int) -> int:
    """Classify a byte as uppercase, lowercase (including non-ASCII) or digit; others are unchanged."""
    character = chr(code) if code < 128 else "a"
    classes = {
        "A": character.isupper(),
        "a": character.islower(),
        "0": character.isdigit(),
    }
    return ord(
        next(
            (char_class for char_class, matches in classes.items() if matches),
            character,
        )
    )


_BYTE_CLASSES = np.array([_classify_byte(code) for code in range(256)])


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's length and the character classes of its first, middle and last bytes."""
    shapes = np.minimum(words.ends - words.starts, _LONG_WORD_LENGTH)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[positions]]
    return mix64(shapes)


def _recurrence_distances(word_hashes: np.ndarray) -> np.ndarray:
    """Return the distance to each word's previous occurrence, or 0 if none is in the lookback window."""
    distances = np.zeros(len(word_hashes), np.int64)
    for distance in range(_RECURRENCE_TERMS - 1, 0, -1):
        distances[distance:][
            word_hashes[distance:] == word_hashes[:-distance]
        ] = distance
    return distances


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def _top_singular_vectors(
    matrix: np.ndarray, n_vectors: int, n_iterations: int = 6
) -> np.ndarray:
    """Compute an orthonormal basis of the top right singular vectors by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, min(n_vectors, len(matrix))), np.float32
    )
    for _ in range(n_iterations):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    return basis


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    partial_counts = map_batches(
        texts.select("text"),
        _count_document_frequencies,
        "term long, holding long, documents long",
    )
    idf = log((F.sum("documents") + 1) / (F.sum("holding") + 1)) + 1
    idf_by_term = dict(partial_counts.groupBy("term").agg(idf).collect())
    return np.array([idf_by_term.get(term, 1.0) for term in range(_NUM_TERMS)])


def _count_document_frequencies(batches: Batches) -> Iterator[list]:
    doc_frequencies = np.zeros(_NUM_TERMS, np.int64)
    n_docs = 0
    for chunk in iter_chunks(batches):
        doc_frequencies += np.count_nonzero(term_frequencies(chunk["text"]), axis=0)
        n_docs += len(chunk)
    yield [np.arange(_NUM_TERMS), doc_frequencies, np.full(_NUM_TERMS, n_docs)]


def _vectorise_examples(batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        frequencies = term_frequencies(chunk["text"]).astype("<f2").ravel()
        offsets = np.arange(len(chunk) + 1) * _NUM_TERMS
        yield [
            *chunk.select([*DOC_KEY, "label"]).columns,
            binary_column(frequencies, offsets),
        ]


def _build_score_column(docs: DataFrame, model: QualityModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        local_model = QualityModel(**broadcast_params.value)
        chunks = iter_chunks([pa.record_batch([texts], ["text"])])
        return pa.array(
            np.concatenate(
                [[], *(local_model.scores(chunk["text"]) for chunk in chunks)]
            )
        )

    return quality_score(text_or_empty())
