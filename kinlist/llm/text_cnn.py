"""A small convolutional text classifier in NumPy, based on Kim (EMNLP 2014).

Each word is hashed to three rows of an embedding table: two for the full word, which halves the
impact of a collision, and one for its stem. Filters of several widths are convolved over the whole
text, followed by global max pooling and a logistic output layer.

Max pooling propagates gradients to only a few words, so rare words would be learnt slowly. The
first embedding dimension is therefore a count-based target encoding of how strongly the word
indicates the positive class. Training uses leave-one-out counts, so each text is encoded as an
unseen text would be.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinlist.llm.batches import counts_to_offsets, concat_ranges, iter_text_slices
from kinlist.llm.words import Words

TABLE_ROWS = 2**20
EMBEDDING_WIDTH = 4
STEM_BYTES = 5
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
TRAINING_STEPS = 300
BATCH_TEXTS = 32

_N_HASHES = 3
_N_INPUTS = _N_HASHES * EMBEDDING_WIDTH
_PADDING = max(FILTER_WIDTHS)
_FILTER_RATE, _EMBEDDING_RATE = 0.02, 0.02


class Tokens:
    """Embedding indices for a batch of texts. Each is padded with index 0, so none is empty."""

    def __init__(self, token_ids: np.ndarray, counts: np.ndarray):
        self.rows = token_ids
        self.counts = counts
        self.offsets = counts_to_offsets(counts)

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
        )
        word_hashes = words.hashes()
        hashes = np.column_stack(
            [word_hashes, word_hashes >> 32, words.hashes(STEM_BYTES) >> 16]
        )
        counts = words.counts + _PADDING
        token_ids = np.zeros((counts.sum(), _N_HASHES), np.int32)
        positions = concat_ranges(counts_to_offsets(counts)[:-1], words.counts)
        token_ids[positions] = hashes.astype(np.uint32) % (TABLE_ROWS - 1) + 1
        return cls(token_ids, counts)

    @classmethod
    def joined(cls, sequences: list[np.ndarray]) -> "Tokens":
        return cls(np.concatenate(sequences), np.array([len(ids) for ids in sequences]))


class TextCnn:
    """Binary CNN text classifier. An untrained model scores every text as 0."""

    def __init__(self):
        rng = np.random.default_rng(0)
        self.table = np.zeros((TABLE_ROWS, EMBEDDING_WIDTH), np.float32)
        shapes = [(width, FILTERS_PER_WIDTH, _N_INPUTS) for width in FILTER_WIDTHS]
        self.filters = [
            rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes
        ]
        for kernel in self.filters:
            kernel[:, :, ::EMBEDDING_WIDTH] += 1 / len(kernel)
        self.weights = np.full((len(FILTER_WIDTHS), FILTERS_PER_WIDTH), 0.2, np.float32)
        self.biases = np.zeros_like(self.weights)
        self.intercept = np.full(1, -np.inf, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        tokens = Tokens.of(texts)
        feature_maps = self._responses(self._embed(tokens))
        pooled = [
            np.maximum.reduceat(fmap, tokens.offsets[:-1], axis=1)
            for fmap in feature_maps
        ]
        return self._chances(np.stack(pooled))[1]

    def fit(
        self,
        texts: pa.ChunkedArray,
        labels: np.ndarray,
        positive_rate: float,
        order: np.ndarray,
    ) -> "TextCnn":
        """Train on texts with boolean labels, given the population's ``positive_rate``.

        Batches are sampled by position in ``order``, so the model does not depend on input order.
        Unless both classes are present, the model always predicts the only observed class.
        """
        class_indices = order[~labels[order]], order[labels[order]]
        if not all(map(len, class_indices)):
            self.intercept[0] = np.inf if labels.any() else -np.inf
            return self
        parts = (
            Tokens.of(chunk[rows])
            for chunk in texts.chunks
            for rows in iter_text_slices(chunk)
        )
        sequences = [
            ids for part in parts for ids in np.split(part.rows, part.offsets[1:-1])
        ]
        counts = np.zeros((TABLE_ROWS, 2), np.float32)
        for label, ids in zip(labels, sequences):
            counts[ids[:-_PADDING], int(label)] += 1
        base_rate = counts[:, 1].sum() / max(counts.sum(), 1)
        self.intercept[0] = -4
        rng = np.random.default_rng(0)
        optimiser = _Adam([*self.filters, self.biases, self.weights, self.intercept])
        # Batches are class-balanced; sample weights restore the population's positive rate.
        targets = np.repeat([0, 1], BATCH_TEXTS // 2)
        sample_weights = np.where(targets, positive_rate, 1 - positive_rate)
        for step in range(TRAINING_STEPS):
            sampled_indices = [
                rng.choice(indices, BATCH_TEXTS // 2) for indices in class_indices
            ]
            batch = Tokens.joined(
                [sequences[index] for index in np.concatenate(sampled_indices)]
            )
            one_hot = np.eye(2, dtype=np.float32)[targets].repeat(batch.counts, axis=0)[
                :, None
            ]
            leave_one_out_counts = (counts.take(batch.rows, axis=0) - one_hot).clip(
                min=0
            )
            inputs = self._embed(batch)
            inputs[:, ::EMBEDDING_WIDTH] = _wilson_excess(
                leave_one_out_counts, base_rate
            )
            gradients = self._learn(batch, inputs, targets, sample_weights)
            optimiser.step(gradients, _FILTER_RATE * (1 - step / TRAINING_STEPS))
        self.table[:, 0] = _wilson_excess(counts, base_rate)
        return self

    def _embed(self, tokens: Tokens) -> np.ndarray:
        return self.table.take(tokens.rows, axis=0).reshape(-1, _N_INPUTS)

    def _responses(self, inputs: np.ndarray) -> list[np.ndarray]:
        """Apply causal convolutions and return the feature maps for each filter width."""
        feature_maps = []
        for kernel in self.filters:
            fmap = kernel[0] @ inputs.T
            for lag in range(1, len(kernel)):
                fmap[:, lag:] += kernel[lag] @ inputs[:-lag].T
            feature_maps.append(fmap)
        return feature_maps

    def _chances(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = (pooled + self.biases[:, :, None]).clip(min=0)
        logits = (
            np.einsum("wf,wft->t", self.weights, features, dtype=float) + self.intercept
        )
        return features, np.exp(-np.logaddexp(0, -logits))

    def _learn(
        self,
        batch: Tokens,
        inputs: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
    ) -> list[np.ndarray]:
        """Update the embeddings selected by max pooling; return the other parameters' gradients."""
        feature_maps = np.stack(self._responses(inputs))
        text_maps = np.split(feature_maps, batch.offsets[1:-1], axis=2)
        argmax = (
            np.stack([fmap.argmax(axis=2) for fmap in text_maps], axis=2)
            + batch.offsets[:-1]
        )
        features, probs = self._chances(
            np.take_along_axis(feature_maps, argmax, axis=2)
        )
        errors = ((probs - targets) * sample_weights).astype(np.float32)
        pool_grads = self.weights[:, :, None] * errors * (features > 0)
        filter_grads = []
        for kernel, ends, output_grads in zip(self.filters, argmax, pool_grads):
            positions = ends - np.arange(len(kernel))[:, None, None]
            filter_grads.append(
                np.einsum("ft,bfti->bfi", output_grads, inputs[positions])
            )
            emb_grads = np.einsum("ft,bfi->bfti", output_grads, kernel).reshape(
                -1, EMBEDDING_WIDTH
            )
            np.subtract.at(
                self.table, batch.rows[positions].ravel(), _EMBEDDING_RATE * emb_grads
            )
        self.table[0] = 0
        return [
            *filter_grads,
            pool_grads.sum(axis=2),
            features @ errors,
            errors.sum(keepdims=True),
        ]


class _Adam:
    """Adam optimiser (Kingma and Ba). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._states = [(param, 0 * param, 0 * param) for param in parameters]
        self._n_steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _wilson_excess(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Return the scaled excess of the positive rate's Wilson lower bound over ``base_rate``."""
    negative = counts[..., 0]
    positive = counts[..., 1]
    total = negative + positive
    bound = (
        positive + 2 - 2 * np.sqrt(positive * negative / total.clip(min=1) + 1)
    ) / (total + 4)
    return (bound - base_rate).clip(min=0) / max(1 - base_rate, 0.01)
