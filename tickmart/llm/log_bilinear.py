"""A log-bilinear network (Mnih and Teh, 2012) with a class-factored output layer.

The context word embeddings are multiplied by position-specific matrices and summed into a predicted
embedding. Its dot products with the output embeddings adjust the unigram distribution, first over
classes and then over the words within the class. A class is a block of consecutive symbols.
"""

from dataclasses import dataclass

import numpy as np

from tickmart.llm import arrays

BATCH_TOKENS = 2048
NOISE_SAMPLES = 8
# Number of tokens that share noise samples, so the noise terms can be computed as matrix products.
NOISE_GROUP = 32
LEARNING_RATE = 0.2

_SCORE_BATCH_ROWS = 2048
_INITIAL_SCALE = 0.1
_INITIAL_ACCUMULATOR = 1.0


@dataclass
class LogBilinear:
    """Parameters and optimizer state of a log-bilinear network.

    ``unigram`` has one row of symbol probabilities per class. ``weights`` stacks the input, output and
    class embeddings and the position matrices. ``squares`` is the AdaGrad accumulator: the sum of squared
    gradients for each row of ``weights``.
    """

    unigram: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(cls, unigram: np.ndarray, context: int, width: int) -> "LogBilinear":
        """Create a network that predicts the ``unigram`` distribution regardless of the preceding ``context`` words."""
        n_rows = 2 * unigram.size + len(unigram) + context * width
        weights = np.zeros((n_rows, width), np.float32)
        weights[: unigram.size] = np.random.default_rng(0).normal(
            0, _INITIAL_SCALE, (unigram.size, width)
        )
        weights[-context * width :] = np.tile(np.eye(width), (context, 1))
        return cls(unigram, weights, np.full(n_rows, _INITIAL_ACCUMULATOR, np.float32))

    @property
    def context(self) -> int:
        """The number of preceding words used for each prediction."""
        return len(self._positions) // self.weights.shape[1]

    def as_vector(self) -> np.ndarray:
        """Flatten the weights and AdaGrad accumulators into a single state vector."""
        return np.concatenate([self.weights.ravel(), self.squares])

    def with_vector(self, vector: np.ndarray) -> "LogBilinear":
        """Return a new network from a state vector in the :meth:`as_vector` format."""
        weights, squares = np.split(vector.astype(np.float32), [self.weights.size])
        return LogBilinear(self.unigram, weights.reshape(self.weights.shape), squares)

    def learn(self, ngrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one shuffled pass of noise-contrastive estimation. Each column of ``ngrams`` is a context and its target."""
        n_tokens = ngrams.shape[1]
        n_groups = -(-n_tokens // NOISE_GROUP)
        shuffled = ngrams.T[
            np.resize(rng.permutation(n_tokens), n_groups * NOISE_GROUP)
        ]
        noise = rng.choice(
            self.unigram.size, (n_groups, NOISE_SAMPLES), p=self.unigram.ravel()
        )
        for start in range(0, len(shuffled), BATCH_TOKENS):
            batch = shuffled[start : start + BATCH_TOKENS]
            self._step(
                batch, noise[start // NOISE_GROUP :][: len(batch) // NOISE_GROUP]
            )

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log of each target's exactly normalised probability."""
        n_classes, class_size = self.unigram.shape
        class_ids, index_in_class = np.divmod(ngrams[-1], class_size)
        class_order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        offsets = arrays.lengths_to_offsets(np.bincount(class_ids, minlength=n_classes))
        class_layer = self._layer(2 * self.unigram.size, self.unigram.sum(axis=1))
        log_probs = np.empty(len(class_ids))
        for class_id in np.flatnonzero(np.diff(offsets)):
            word_layer = self._layer(
                self.unigram.size + class_id * class_size, self.unigram[class_id]
            )
            for start in range(
                offsets[class_id], offsets[class_id + 1], _SCORE_BATCH_ROWS
            ):
                token_idx = class_order[
                    start : min(start + _SCORE_BATCH_ROWS, offsets[class_id + 1])
                ]
                predicted = self._predict(self._inputs(ngrams[:-1, token_idx].T)).T
                class_log_probs = _log_softmax(class_layer @ predicted, class_id)
                log_probs[token_idx] = class_log_probs + _log_softmax(
                    word_layer @ predicted, index_in_class[token_idx]
                )
        return log_probs

    @property
    def _positions(self) -> np.ndarray:
        return self.weights[2 * self.unigram.size + len(self.unigram) :]

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        return self.weights.take(contexts, axis=0).reshape(len(contexts), -1)

    def _predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict target embeddings. The last component is fixed at 1, so that of an output embedding acts as its bias."""
        predicted = inputs @ self._positions
        predicted[:, -1] = 1
        return predicted

    def _layer(self, first_row: int, priors: np.ndarray) -> np.ndarray:
        layer = self.weights[first_row : first_row + len(priors)].copy()
        layer[:, -1] += np.log(np.maximum(priors, np.finfo(float).tiny))
        return layer

    def _step(self, batch: np.ndarray, noise: np.ndarray) -> None:
        """Take one NCE gradient step, discriminating targets from unigram noise at both the word and class level."""
        vocab_size = self.unigram.size
        class_size = self.unigram.shape[1]
        width = self.weights.shape[1]
        contexts = batch[:, :-1]
        targets = batch[:, -1].reshape(len(noise), NOISE_GROUP)
        inputs = self._inputs(contexts)
        predicted = self._predict(inputs).reshape(*targets.shape, width)
        rows, gradients, predicted_grad = [], [], 0
        for first_row, divisor in (vocab_size, 1), (2 * vocab_size, class_size):
            target_rows = first_row + targets // divisor
            noise_rows = first_row + noise // divisor
            target_emb = self.weights.take(target_rows, axis=0)
            noise_emb = self.weights.take(noise_rows, axis=0)
            target_logit_grad = (
                1
                - _nce_posterior(np.einsum("gtw,gtw->gt", predicted, target_emb))[
                    ..., None
                ]
            )
            noise_logit_grad = -_nce_posterior(predicted @ noise_emb.transpose(0, 2, 1))
            rows += [target_rows, noise_rows]
            gradients += [
                target_logit_grad * predicted,
                noise_logit_grad.transpose(0, 2, 1) @ predicted,
            ]
            predicted_grad = (
                predicted_grad
                + target_logit_grad * target_emb
                + noise_logit_grad @ noise_emb
            )
        predicted_grad = predicted_grad.reshape(-1, width)
        predicted_grad[:, -1] = 0
        rows += [
            contexts,
            np.arange(len(self.weights) - len(self._positions), len(self.weights)),
        ]
        gradients += [
            predicted_grad @ self._positions.T,
            inputs.T @ predicted_grad / NOISE_GROUP,
        ]
        self._ascend(
            np.concatenate(rows, axis=None), np.concatenate(gradients, axis=None)
        )

    def _ascend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        width = self.weights.shape[1]
        unique_rows = np.flatnonzero(np.bincount(rows) > 0)
        flat_indices = np.empty(self.weights.shape, np.int64)
        flat_indices[unique_rows] = np.arange(len(unique_rows) * width).reshape(
            -1, width
        )
        row_grads = (
            np.bincount(flat_indices.take(rows, axis=0).ravel(), gradients)
            .astype(np.float32)
            .reshape(-1, width)
        )
        self.squares[unique_rows] += np.einsum("rw,rw->r", row_grads, row_grads)
        self.weights[unique_rows] += (
            row_grads * (LEARNING_RATE / np.sqrt(self.squares[unique_rows]))[:, None]
        )


def _nce_posterior(log_ratios: np.ndarray) -> np.ndarray:
    """Return the posterior that a symbol is data rather than noise, given its log model-to-unigram probability ratio."""
    return 0.5 + 0.5 * np.tanh(0.5 * (log_ratios - np.float32(np.log(NOISE_SAMPLES))))


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
