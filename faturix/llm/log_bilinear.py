"""A log-bilinear trigram language model, trained with noise-contrastive estimation (NCE).

Each context token's embedding is multiplied by its position matrix. The sum predicts the embedding of the next
token, and a token's score is the dot product with its output embedding, plus a bias (Mnih and Teh, 2012).
"""

from dataclasses import dataclass

import numpy as np

CONTEXT_SIZE = 2
NOISE_SAMPLES = 8

# Examples in a group share their noise samples; each gradient step processes a mini-batch of groups.
_GROUP_SIZE = 16
_GROUPS_PER_STEP = 256


def _scatter_add(indices: np.ndarray, vectors: np.ndarray, size: int) -> np.ndarray:
    """Sum ``vectors`` by index into an array with ``size`` rows."""
    return np.stack(
        [np.bincount(indices, column, size) for column in vectors.T],
        axis=1,
        dtype=np.float32,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-30, 30)))


@dataclass(frozen=True)
class LogBilinear:
    """Model weights. ``log_prior`` is fixed: it is both the noise distribution and that of the untrained model."""

    log_prior: np.ndarray
    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(
        cls, prior_weights: np.ndarray, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model whose token probabilities are proportional to ``prior_weights`` in every context."""
        rng = np.random.default_rng(seed)
        return cls(
            log_prior=np.log(prior_weights / prior_weights.sum()),
            inputs=rng.normal(0, 0.1, (len(prior_weights), dimensions)).astype(
                np.float32
            ),
            positions=np.stack([np.eye(dimensions, dtype=np.float32)] * CONTEXT_SIZE),
            outputs=np.zeros((len(prior_weights), dimensions), np.float32),
            bias=np.zeros(len(prior_weights), np.float32),
        )

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.positions, self.outputs, self.bias

    def flat(self) -> np.ndarray:
        """Return a flattened copy of all trainable parameters."""
        return np.concatenate([param.ravel() for param in self.parameters])

    def with_flat(self, flat_params: np.ndarray) -> "LogBilinear":
        params = np.split(
            flat_params.astype(np.float32),
            np.cumsum([param.size for param in self.parameters])[:-1],
        )
        return LogBilinear(
            self.log_prior,
            *(new.reshape(old.shape) for new, old in zip(params, self.parameters))
        )

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        first_proj, second_proj = self.inputs @ self.positions
        return first_proj.take(contexts[0], axis=0) + second_proj.take(
            contexts[1], axis=0
        )

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the NCE loss. ``noise`` has one row of samples per group of examples."""
        vocab_size, dimensions = self.outputs.shape
        predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, dimensions)
        target_vectors = self.outputs.take(targets, axis=0)
        noise_vectors = self.outputs.take(noise, axis=0)

        # The prior cancels out of the odds between the model and the noise distribution.
        bias = self.bias - np.float32(np.log(noise.shape[1]))
        target_errors = (
            _sigmoid(np.einsum("ed,ed->e", predicted, target_vectors) + bias[targets])[
                :, None
            ]
            - 1
        )
        noise_errors = _sigmoid(
            grouped @ noise_vectors.swapaxes(1, 2) + bias[noise][:, None, :]
        )

        predicted_grads = target_errors * target_vectors + (
            noise_errors @ noise_vectors
        ).reshape(predicted.shape)
        context_grads = np.stack(
            [
                _scatter_add(token_ids, predicted_grads, vocab_size)
                for token_ids in contexts
            ]
        )
        output_ids = np.concatenate([targets, noise.ravel()])
        output_grads = [
            target_errors * predicted,
            (noise_errors.swapaxes(1, 2) @ grouped).reshape(-1, dimensions),
        ]
        errors = np.concatenate(
            [target_errors.ravel(), noise_errors.sum(axis=1).ravel()]
        )
        return (
            (context_grads @ self.positions.swapaxes(1, 2)).sum(axis=0),
            self.inputs.T @ context_grads,
            _scatter_add(output_ids, np.concatenate(output_grads), vocab_size),
            np.bincount(output_ids, errors, vocab_size).astype(np.float32),
        )

    def log_normalizers(self) -> np.ndarray:
        """Compute the log-sum-exp of all token scores for every pair of context tokens.

        A score is a sum over the two positions, so its exponential factorises, and one matrix multiplication
        sums over the vocabulary for all contexts at once.
        """
        first_exp, second_exp = np.exp(
            (self.inputs @ self.positions @ self.outputs.T).astype(np.float64)
        )
        return np.log(
            (first_exp * np.exp(self.log_prior + self.bias)) @ second_exp.T
        ).astype(np.float32)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray, log_normalizers: np.ndarray
    ) -> np.ndarray:
        """Return the normalised log probability (base e) of each target given its context."""
        scores = np.einsum(
            "ed,ed->e", self._predict(contexts), self.outputs.take(targets, axis=0)
        )
        return (
            scores
            + (self.log_prior + self.bias)[targets]
            - log_normalizers[contexts[0], contexts[1]]
        )


class Trainer:
    """Trains a copy of a model with AdaGrad."""

    def __init__(self, model: LogBilinear, learning_rate: float, seed: int):
        self.model = model.with_flat(model.flat())
        self.examples = 0
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = [np.ones_like(param) for param in model.parameters]

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one epoch over the shuffled examples, repeating a few to pad the last group."""
        num_groups = -(-len(targets) // _GROUP_SIZE)
        order = np.resize(
            self._random.permutation(len(targets)), (num_groups, _GROUP_SIZE)
        )
        noise = self._random.choice(
            len(self.model.bias),
            (num_groups, NOISE_SAMPLES),
            p=np.exp(self.model.log_prior),
        )
        for start in range(0, num_groups, _GROUPS_PER_STEP):
            group_slice = slice(start, start + _GROUPS_PER_STEP)
            batch = order[group_slice].ravel()
            gradients = self.model.gradients(
                contexts.take(batch, axis=1), targets[batch], noise[group_slice]
            )
            for param, sum_sq_grads, gradient in zip(
                self.model.parameters, self._squares, gradients
            ):
                sum_sq_grads += gradient * gradient
                param -= self._rate * gradient / np.sqrt(sum_sq_grads)
        self.examples += len(targets)
