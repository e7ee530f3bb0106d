"""Vectorized logistic context mixing.

See Mahoney, "Adaptive weighing of context models for lossless data compression", 2005. Bytes are encoded
bit by bit. For each bit, one predictor per context length looks up how often its context was followed
by 0 and by 1. A mixer sums their log-odds using weights selected by a gate, and an adaptive probability
map (APM) refines the result. The weights and APM are trained online by gradient descent on the coding cost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermogrid.llm import batches
from thermogrid.llm.context_counts import BIT_SHIFTS, Counts

# This byte never occurs in UTF-8, so it serves as both the end-of-text marker and the left padding for contexts.
END_BYTE = 0xFF
BLOCK_BYTES = 256

_PRIOR = 0.4
_CONFIDENT_COUNT = 16
_MAP_LEVELS = 25
_LOG_ODDS_LIMIT = 30
_TRAINING_RATE = 0.1


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Next-byte counts are kept per context, for each length in `orders` (in bytes).

    At most 2 ** `table_bits` counts, of at most 24 bytes each, are broadcast. The rest are joined,
    so this limit affects performance but never scores.
    `adaptation_rate` is the learning rate for adapting weights within a text; 0 disables adaptation.
    """

    orders: tuple[int, ...] = (0, 1, 2, 3, 4)
    table_bits: int = 22
    adaptation_rate: float = 0.1

    def __post_init__(self):
        if (
            not self.orders
            or not all(0 <= order <= 7 for order in self.orders)
            or not 12 <= self.table_bits <= 27
        ):
            raise ValueError("Orders run from 0 to 7, and table bits from 12 to 27.")

    @property
    def n_gates(self) -> int:
        return (len(self.orders) + 1) ** 2 * 8

    def untrained_parameters(self) -> np.ndarray:
        """Return the initial parameters: uniform weights for every gate, followed by an identity APM."""
        weights = np.full(self.n_gates * len(self.orders), 1 / len(self.orders))
        return np.concatenate([weights, np.zeros(256 * _MAP_LEVELS)]).astype(np.float32)

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the int64-packed n-gram ending at each byte and end-of-text marker, plus per-text offsets."""
        text_bytes, offsets = batches.flatten_text_bytes(pc.ascii_lower(texts))
        padded_bytes = np.concatenate(
            [
                np.full(7, END_BYTE, np.uint8),
                np.insert(text_bytes, offsets[1:], END_BYTE),
            ]
        )
        offsets = offsets + np.arange(len(offsets))
        ngrams = np.ndarray(offsets[-1], ">u8", padded_bytes, strides=(1,)).astype(
            np.uint64
        )
        for position in range(max(self.orders)):
            ngrams[
                offsets[:-1][np.diff(offsets) > position] + position
            ] |= ~_low_bytes_mask(position + 1)
        ngrams &= _low_bytes_mask(max(self.orders) + 1)
        return ngrams.view(np.int64), offsets

    def contexts(self, ngrams: np.ndarray) -> np.ndarray:
        """Pack the context of each n-gram's last byte into one key per order. A leading 1 bit encodes the length."""
        sentinel_bits = np.array([256**order for order in self.orders])
        return ngrams[:, None] >> 8 & sentinel_bits - 1 | sentinel_bits

    def context_column(self, ngram: Column) -> Column:
        """Return an n-gram's context keys as an array column. This is the Spark equivalent of `contexts`."""
        return F.array(
            *(
                F.shiftright(ngram, 8).bitwiseAND(256**order - 1) + 256**order
                for order in self.orders
            )
        )


class ContextMixer:
    """Predicts bits from context counts and mixer parameters. Log-odds refer to the observed bit.

    `rare_counts` must include every counted context of the input n-grams that is not in `frequent_counts`.
    """

    def __init__(
        self,
        config: ModelConfig,
        frequent_counts: Counts,
        parameters: np.ndarray,
        rare_counts: Counts | None = None,
    ):
        self.design = config
        self.table = frequent_counts
        self.parameters = parameters
        self.rare = rare_counts
        self.squared_gradients = np.full(len(parameters), 1e-8)

    def learn(self, ngrams: np.ndarray, sample_weights: np.ndarray) -> None:
        """Run one AdaGrad step, predicting each n-gram from leave-one-out counts."""
        inputs, weight_indices, map_indices, map_signs, log_odds = self._predict(
            ngrams, own_count=1
        )
        weighted_error = sample_weights[:, None] / (1 + np.exp(log_odds))
        n_parameters = len(self.parameters)
        gradient = np.bincount(
            weight_indices.ravel(),
            (inputs * weighted_error[..., None]).ravel(),
            n_parameters,
        )
        gradient += np.bincount(
            map_indices.ravel(), (map_signs * weighted_error).ravel(), n_parameters
        )
        self.squared_gradients += gradient**2
        self.parameters += _TRAINING_RATE * gradient / np.sqrt(self.squared_gradients)

    def evidence(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each predictor's log-odds followed by the trained mixer's output, per n-gram and bit."""
        inputs, *_, log_odds = self._predict(ngrams, own_count=0)
        return np.concatenate([inputs, log_odds[..., None]], axis=2)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, updating per-text weights with a gradient step after every block."""
        ngrams, offsets = self.design.grams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        n_inputs = len(self.design.orders)
        # The extra row pads each text's last block. Its zero inputs and saturated log-odds add no coding cost.
        features = np.zeros((len(unique_ngrams) + 1, 8, n_inputs + 1), np.float32)
        features[-1, :, -1] = _LOG_ODDS_LIMIT
        for start in range(0, len(unique_ngrams), 2048):
            features[:-1][start : start + 2048] = self.evidence(
                unique_ngrams[start : start + 2048]
            )

        sizes = np.diff(offsets)
        n_blocks = -(-sizes // BLOCK_BYTES)
        padded_indices = np.insert(
            encoded.indices.to_numpy(),
            np.repeat(offsets[1:], -sizes % BLOCK_BYTES),
            len(unique_ngrams),
        )
        blocks = padded_indices.reshape(-1, BLOCK_BYTES)
        block_offsets = batches.sizes_to_offsets(n_blocks)
        weights = np.zeros((len(sizes), n_inputs + 1, 1), np.float32)
        weights[:, -1] = 1
        nats = np.zeros(len(sizes))
        learning_rate = np.float32(self.design.adaptation_rate / (8 * BLOCK_BYTES))
        for step in range(n_blocks.max()):
            active_rows = np.flatnonzero(n_blocks > step)
            for rows in np.array_split(active_rows, -(-len(active_rows) // 32)):
                block_features = features.take(
                    blocks[block_offsets[rows] + step], axis=0
                ).reshape(len(rows), -1, n_inputs + 1)
                odds_against = np.exp(np.minimum(-(block_features @ weights[rows]), 80))
                inverse_prob = odds_against + 1
                nats[rows] += np.log(inverse_prob).sum(axis=(1, 2))
                weights[rows, :-1] += (
                    learning_rate
                    * (
                        block_features.transpose(0, 2, 1)
                        @ (odds_against / inverse_prob)
                    )[:, :-1]
                )
        return nats / np.log(2)

    def _predict(self, ngrams: np.ndarray, own_count: int) -> tuple[np.ndarray, ...]:
        contexts = self.design.contexts(ngrams)
        n_inputs = len(self.design.orders)
        counts = self.table.of_bits(contexts, ngrams)
        if self.rare is not None:
            counts += self.rare.of_bits(contexts, ngrams)
        same_bit_counts = np.maximum(counts[0] - own_count, 0)
        opposite_bit_counts = counts[1]
        inputs = np.log((same_bit_counts + _PRIOR) / (opposite_bit_counts + _PRIOR))
        # Select the gate by the number of contexts seen, the number seen often, and the bit position.
        total_counts = same_bit_counts + opposite_bit_counts
        ones = np.ones(n_inputs, np.float32)
        confidence_buckets = (
            (total_counts > 0) * np.float32(n_inputs + 1)
            + (total_counts >= _CONFIDENT_COUNT)
        ).reshape(-1, n_inputs) @ ones
        gates = confidence_buckets.astype(np.int32).reshape(-1, 8) * 8 + np.arange(
            8, dtype=np.int32
        )
        weight_indices = gates[..., None] * n_inputs + np.arange(
            n_inputs, dtype=np.int32
        )
        mixed_log_odds = np.einsum(
            "gbi,gbi->gb", self.parameters.take(weight_indices), inputs
        )
        # The APM corrects the log-odds of a 1 bit. It is indexed by their quantized level and the byte's preceding bits.
        bit_prefixes, bits = _split_last_byte(ngrams)
        signs = (2 * bits - 1).astype(np.float32)
        levels = np.clip(
            np.rint(mixed_log_odds * signs) + _MAP_LEVELS // 2, 0, _MAP_LEVELS - 1
        ).astype(np.int32)
        map_indices = (
            self.design.n_gates * n_inputs + bit_prefixes * _MAP_LEVELS + levels
        )
        refined_log_odds = np.clip(
            mixed_log_odds + signs * self.parameters.take(map_indices),
            -_LOG_ODDS_LIMIT,
            _LOG_ODDS_LIMIT,
        )
        return inputs, weight_indices, map_indices, signs, refined_log_odds


def _split_last_byte(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading 1) and value of each bit in the last byte, most significant bit first."""
    prefixes = ((ngrams[:, None] & 0xFF | 0x100) >> BIT_SHIFTS).astype(np.int32)
    return prefixes >> 1, prefixes & 1


def _low_bytes_mask(n_bytes: int) -> np.uint64:
    return np.uint64(256**n_bytes - 1)
