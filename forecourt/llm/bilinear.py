"""A log-bilinear language model over a fixed vocabulary of symbols (Mnih and Teh, 2012).

The context embeddings are linearly projected to a predicted vector. A symbol's logit is its log
prior plus the dot product of its output embedding with that prediction. The model uses a two-level
hierarchical softmax over equal-sized groups, predicting a group and then a symbol within it, so
exact normalisation takes two small matrix multiplications per position. Both levels are trained
with noise-contrastive estimation (NCE), using the prior as the noise distribution.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges

_BATCH = 1024
# Positions in a tile share noise samples, so they can be scored with one matrix multiplication.
_TILE = 16
_TILES_PER_STEP = 192


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    The vocabulary has ``branching`` groups of ``branching`` symbols. Each symbol is predicted
    from the preceding ``context`` symbols.
    """

    branching: int = 64
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 5
    learning_rate: float = 0.15

    def __post_init__(self) -> None:
        if not 2 <= self.branching <= 256 or self.dimensions % 2:
            raise ValueError("branching must be from 2 to 256, and dimensions even")

    @property
    def symbols(self) -> int:
        return self.branching**2

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """Shapes of the input embeddings (including BOS), projection and output embeddings."""
        return [
            (self.symbols + 1, self.dimensions),
            (self.context * self.dimensions, self.dimensions),
            (self.symbols + self.branching, self.dimensions),
        ]

    def initial_state(self) -> np.ndarray:
        """Return weights that predict the prior, followed by Adagrad's squared-gradient sums."""
        input_shape, projection_shape, output_shape = self.shapes
        rng = np.random.default_rng(0)
        weights = np.concatenate(
            [
                rng.normal(0, 0.1, math.prod(input_shape)),
                rng.normal(0, projection_shape[0] ** -0.5, math.prod(projection_shape)),
                np.zeros(math.prod(output_shape)),
            ]
        )
        return np.concatenate([weights, np.ones_like(weights)]).astype(np.float32)


class LogBilinear:
    """A log-bilinear model backed by ``state``, which ``train`` updates in place.

    ``prior_weights`` are the unnormalised symbol priors. The output rows form softmax *nodes* of
    ``branching`` rows each: one node per group, followed by a root node that selects the group.
    """

    def __init__(
        self, architecture: Architecture, prior_weights: np.ndarray, state: np.ndarray
    ):
        self._shape, self.state = architecture, state
        self._weights, self._squares = (
            self._tables(half) for half in np.split(state, 2)
        )
        by_group = prior_weights.reshape(architecture.branching, -1)
        priors = np.vstack([by_group, by_group.sum(axis=1)])
        priors /= priors.sum(axis=1, keepdims=True)
        self._log_priors = np.log(priors).astype(np.float32)
        self._noise_edges = np.cumsum(priors)[:-1]
        self._cell_pairs = np.arange(
            priors.size * architecture.dimensions // 2
        ).reshape(priors.size, -1)

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given the preceding symbols in its text."""
        branching = self._shape.branching
        input_embeddings, projection, _ = self._weights
        contexts = self._contexts(symbols, offsets)
        predicted = (
            input_embeddings.take(contexts, axis=0).reshape(len(symbols), -1)
            @ projection
        )
        group_ids, member_ids = np.divmod(symbols, branching)
        log_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _BATCH):
            rows = slice(start, start + _BATCH)
            log_probs[rows] = self._log_softmax(
                branching, predicted[rows], group_ids[rows]
            )
        order = np.argsort(group_ids, kind="stable")
        for node, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(group_ids)))
        ):
            rows = order[start:end]
            log_probs[rows] += self._log_softmax(
                node, predicted.take(rows, axis=0), member_ids[rows]
            )
        return log_probs

    def train(
        self, symbols: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of mini-batch Adagrad over the given texts, in random order."""
        architecture = self._shape
        tiles = _build_shuffled_tiles(symbols // architecture.branching, rng)
        group_ids = (symbols[tiles[:, 0]] // architecture.branching).astype(np.int64)
        nodes = np.column_stack(
            [group_ids, np.full_like(group_ids, architecture.branching)]
        )
        nodes = np.repeat(nodes, architecture.noise_samples, axis=1)
        noise_rows = np.searchsorted(self._noise_edges, nodes + rng.random(nodes.shape))
        shared_rows = np.column_stack([architecture.symbols + group_ids, noise_rows])
        contexts = self._contexts(symbols, offsets)
        for start in range(0, len(tiles), _TILES_PER_STEP):
            positions, rows = (
                table[start : start + _TILES_PER_STEP] for table in (tiles, shared_rows)
            )
            self._step(
                contexts.take(positions, axis=0),
                symbols[positions],
                rows,
                positions >= 0,
            )

    def _step(
        self,
        contexts: np.ndarray,
        symbols: np.ndarray,
        shared_rows: np.ndarray,
        valid_mask: np.ndarray,
    ) -> None:
        """Run one NCE update. ``shared_rows`` holds each tile's true group row, then noise rows."""
        input_embeddings, projection, output_embeddings = self._weights
        context_vectors = input_embeddings.take(contexts, axis=0).reshape(
            symbols.size, -1
        )
        predicted = (context_vectors @ projection).reshape(*symbols.shape, -1)
        target_vectors = output_embeddings.take(symbols, axis=0)
        shared_vectors = output_embeddings.take(shared_rows, axis=0)
        target_errors = (
            self._is_data(np.einsum("tpd,tpd->tp", predicted, target_vectors)) - 1
        ) * valid_mask
        shared_errors = self._is_data(shared_vectors @ predicted.mT)
        shared_errors[:, 0] -= 1
        shared_errors *= valid_mask[:, None]

        target_errors = np.repeat(target_errors, target_vectors.shape[-1]).reshape(
            target_vectors.shape
        )
        target_vectors *= target_errors
        grad_predicted = np.add(
            shared_errors.mT @ shared_vectors, target_vectors, out=target_vectors
        ).reshape(len(context_vectors), -1)
        gradients = [
            np.zeros_like(input_embeddings),
            context_vectors.T @ grad_predicted,
            np.zeros_like(output_embeddings),
        ]
        self._add_rows(
            gradients[0],
            contexts,
            np.matmul(grad_predicted, projection.T, out=context_vectors),
        )
        self._add_rows(gradients[2], shared_rows, shared_errors @ predicted)
        self._add_rows(
            gradients[2], symbols, np.multiply(predicted, target_errors, out=predicted)
        )
        for weights, accumulator, gradient in zip(
            self._weights, self._squares, gradients, strict=True
        ):
            accumulator += np.square(gradient)
            gradient /= np.sqrt(accumulator)
            gradient *= self._shape.learning_rate
            weights -= gradient

    def _is_data(self, dot_products: np.ndarray) -> np.ndarray:
        """Return P(data | sample). The prior cancels out because it is the noise distribution."""
        return 0.5 + 0.5 * np.tanh(
            (dot_products - math.log(self._shape.noise_samples)) / 2
        )

    def _add_rows(
        self, table: np.ndarray, rows: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Scatter-add vectors into table rows, using a complex view to add two floats at a time."""
        pair_indices = self._cell_pairs.take(rows, axis=0)
        np.add.at(
            table.ravel().view("c8"), pair_indices.ravel(), vectors.ravel().view("c8")
        )

    def _log_softmax(
        self, node: int, predicted: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        start = node * self._shape.branching
        logits = self._weights[2][start : start + self._shape.branching] @ predicted.T
        logits += self._log_priors[node, :, None]
        logits -= logits.max(axis=0)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def _contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        contexts = np.empty((len(symbols), self._shape.context), np.int64)
        for lag in range(1, self._shape.context + 1):
            contexts[:, lag - 1] = np.roll(symbols, lag)
            bos_positions = concat_ranges(
                offsets[:-1], np.minimum(np.diff(offsets), lag)
            )
            contexts[bos_positions, lag - 1] = self._shape.symbols
        return contexts

    def _tables(self, values: np.ndarray) -> list[np.ndarray]:
        shapes = self._shape.shapes
        parts = np.split(values, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def _build_shuffled_tiles(
    group_ids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Split positions into shuffled single-group tiles, padding each group's last tile with -1."""
    order = rng.permutation(len(group_ids))
    order = order[np.argsort(group_ids[order], kind="stable")]
    counts = np.bincount(group_ids)
    tiles = np.insert(order, np.repeat(np.cumsum(counts), -counts % _TILE), -1).reshape(
        -1, _TILE
    )
    return tiles[rng.permutation(len(tiles))]
