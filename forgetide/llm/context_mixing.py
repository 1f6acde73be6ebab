"""A bit-level language model using online logistic context mixing (Mahoney, 2005).

Several predictors estimate each bit of a text from the bits that followed the same hashed context in the corpus. Their
log-odds are summed with weights selected by a gate, and an adaptive probability map (APM) refines the sum. The weights
and APM start from their trained state and keep adapting throughout the text. Each bit is predicted before it is used
for an update, so the result is a true probability: an entropy coder could store the text in the reported bits.

Texts are normalized by lowercasing A-Z, joining words with single spaces and appending an end marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgetide.llm.context_table import (
    LOG_ODDS_UNIT,
    ContextTable,
    Counts,
    Entries,
    BroadcastHead,
    BatchesWithTails,
    count_contexts,
    count_windows,
)
from forgetide.llm.weight_table import HEAD_KEYS
from forgetide.llm.words import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    SPACE,
    explode_indices,
    mix64,
)
from forgetide.session import scratch_tables

_END = b"\n"
# Chunks are small enough to fit in the CPU cache, but large enough to amortize NumPy call overhead.
_BYTES_AT_ONCE, _STEPS_AT_ONCE = 1 << 15, 1 << 7

# The weights and APM are updated once per step of this many bytes, so all texts in a batch can advance in lockstep.
_STEP_BYTES = 128
_MIXER_RATE, _MAP_RATE = 0.003, 0.002
_MAP_LEVELS = 12
# The gate index is the number of these length thresholds that the current word has reached.
_GATE_LENGTHS = (1, 4)
_GATES = len(_GATE_LENGTHS) + 1


@dataclass(frozen=True)
class Contexts:
    """Predictor contexts: one per entry in ``orders`` (0 to 8 preceding bytes), plus the current word prefix."""

    orders: tuple[int, ...] = (2, 3, 5)

    def text_keys(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per chunk, the text index of each byte and the keys with shape (predictor, byte)."""
        for text_indices, history, next_bytes in _iter_byte_chunks(texts):
            yield text_indices, self.keys(history, next_bytes, _word_masks(history))

    def keys(
        self, history: np.ndarray, next_bytes: np.ndarray, word_masks: np.ndarray
    ) -> np.ndarray:
        """Return keys with shape (predictor, byte). ``word_masks`` selects the current word in each history."""
        keys = np.empty((len(self._salts), len(history)), np.uint64)
        for mask, salt, row in zip(
            [*self._masks, word_masks], self._salts, keys, strict=True
        ):
            _hash_contexts_in_place(
                np.bitwise_and(history, mask, out=row), salt, next_bytes
            )
        return keys.view(np.int64)

    def text_windows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per chunk, the window of each byte and the keys of word prefixes that fill or exceed their window.

        A window packs a byte and its ``max(orders)`` preceding bytes into 64 bits, so all orders must be below 8.
        """
        max_mask = self._masks.max(initial=0)
        for _, history, next_bytes in _iter_byte_chunks(texts):
            word_masks = _word_masks(history)
            long_idx = np.flatnonzero(word_masks >= max_mask)
            windows = ((history & max_mask) << 8 | next_bytes).view(np.int64)
            yield windows, _hash_contexts_in_place(
                (history & word_masks).take(long_idx),
                self._salts[-1],
                next_bytes.take(long_idx),
            )

    def window_keys(self, windows: np.ndarray, counts: np.ndarray) -> Iterator[Counts]:
        """Convert window counts to key counts for each predictor."""
        history = windows.view(np.uint64) >> 8
        next_bytes = windows.astype(np.uint8)
        for mask, salt in zip(self._masks, self._salts[:-1], strict=True):
            yield _hash_contexts_in_place(history & mask, salt, next_bytes), counts
        word_masks = _word_masks(history)
        is_short = word_masks < self._masks.max(initial=0)
        yield _hash_contexts_in_place(
            history[is_short] & word_masks[is_short],
            self._salts[-1],
            next_bytes[is_short],
        ), counts[is_short]

    @cached_property
    def _masks(self) -> np.ndarray:
        return LOW_BYTE_MASKS[list(self.orders)]

    @cached_property
    def _salts(self) -> np.ndarray:
        return mix64(np.arange(len(self.orders) + 1, dtype=np.uint64))


@dataclass(frozen=True)
class MixingModel:
    """A fitted model. ``start`` is the initial state for each text: the gated weights followed by the APM gains."""

    contexts: Contexts
    table: ContextTable
    start: np.ndarray


@dataclass(frozen=True)
class Coder:
    """Runs the model on one batch of texts, using the broadcast head and the tail entries joined to that batch."""

    contexts: Contexts
    head: BroadcastHead
    tail: Entries
    start: np.ndarray

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalized length in bytes."""
        steps = _InterleavedSteps(texts)
        mixers = _Mixers(np.tile(self.start, (len(texts), 1)))
        nats = np.concatenate(
            [
                np.log(inv_p[:, 0] * inv_p[:, 1]).sum(axis=1)
                for inv_p in self._mix(steps, mixers)
            ]
        )
        padding_nats = (_STEP_BYTES - steps.used) * 8 * math.log(2)
        return (
            np.bincount(steps.owners, nats - padding_nats)[steps.ranks] / math.log(2),
            steps.sizes,
        )

    def end_states(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's final mixer state and its normalized length in bytes."""
        steps = _InterleavedSteps(texts)
        mixers = _Mixers(np.tile(self.start, (len(texts), 1)))
        for _ in self._mix(steps, mixers):
            pass
        return mixers.states()[steps.ranks], steps.sizes

    def _mix(self, steps: _InterleavedSteps, mixers: _Mixers) -> Iterator[np.ndarray]:
        """Run ``mixers`` over all steps and yield inverse probabilities. Inputs are looked up lazily, per chunk."""
        for offset in range(0, len(steps.owners), _STEPS_AT_ONCE):
            chunk = slice(offset, offset + _STEPS_AT_ONCE)
            text_ranks, (inputs, gates) = steps.owners[chunk], self._inputs(
                steps.symbols(chunk), steps.used[chunk]
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(text_ranks[1:] == 0) + 1, len(text_ranks)]
            ):
                text_slice = slice(text_ranks[start], text_ranks[end - 1] + 1)
                yield mixers.predict_and_learn(
                    text_slice, inputs[start:end], gates[start:end]
                )

    def _inputs(
        self, symbols: np.ndarray, valid_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds indexed by step, nibble, predictor and bit, and the gate index of each byte."""
        history, next_bytes = _extract_histories(symbols)
        word_masks = _word_masks(history)
        keys = self.contexts.keys(history, next_bytes, word_masks)
        log_odds, missing_idx = self.head.look_up(keys.ravel())
        log_odds[missing_idx], _ = self.tail.search(keys.take(missing_idx))
        inputs = (
            log_odds.view(np.uint32)
            .reshape(len(keys), -1, _STEP_BYTES, 2)
            .transpose(1, 3, 0, 2)
            .copy()
        )
        gates = sum(
            (word_masks >= LOW_BYTE_MASKS[n]).view(np.uint8) for n in _GATE_LENGTHS
        ).reshape(-1, _STEP_BYTES)
        # Padding bytes match no gate, so they contribute to neither predictions nor updates.
        gates[np.arange(_STEP_BYTES) >= valid_lengths[:, None]] = 0xFF
        return inputs.view(np.int8), gates


class _InterleavedSteps:
    """Texts split into fixed-size steps in round-robin order: all first steps, then all second steps, and so on.

    ``ranks`` ranks the texts by descending length. ``owners`` holds the text rank of each step, so it counts up from 0
    in every round. ``used`` is the number of non-padding bytes in each step.
    """

    def __init__(self, texts: pa.Array) -> None:
        normalized = _as_read(texts)
        self.sizes = np.array([len(text) for text in normalized])
        self.ranks = np.argsort(np.argsort(-self.sizes))
        # Pad each text to whole steps with end markers, which also serve as the next text's initial history.
        step_counts = (self.sizes + 7) // _STEP_BYTES + 1
        padded = (
            text.ljust(n * _STEP_BYTES, _END)
            for text, n in zip(normalized, step_counts.tolist(), strict=True)
        )
        data = np.frombuffer(b"".join([_END * 8, *padded]), np.uint8)
        self._by_text = sliding_window_view(data, 8 + _STEP_BYTES)[::_STEP_BYTES]
        text_indices, step_indices = explode_indices(step_counts)
        self._order = np.lexsort((self.ranks[text_indices], step_indices))
        self.owners = self.ranks[text_indices[self._order]]
        self.used = np.clip(
            self.sizes[text_indices] - step_indices * _STEP_BYTES, 0, _STEP_BYTES
        )[self._order]

    def symbols(self, step_slice: slice) -> np.ndarray:
        """Return one row per step: eight bytes of history followed by the step's bytes."""
        return self._by_text[self._order[step_slice]]


class _Mixers:
    """Adaptive state for a batch of texts: gated weights per nibble and an APM per bit position.

    Inputs are log-odds in favour of the observed bit. The mixer and APM are odd functions, so this is equivalent to
    predicting a 1 and then comparing it with the observed bit.
    """

    def __init__(self, states: np.ndarray) -> None:
        weights, gains = np.hsplit(states, [-8 * _MAP_LEVELS])
        self._weights = weights.reshape(len(states), 2, _GATES, -1).copy()
        self._gate_numbers = np.arange(_GATES, dtype=np.uint8)[:, None]
        self._gains = gains.reshape(len(states), 8, _MAP_LEVELS).copy()
        map_indices = np.arange(_STEPS_AT_ONCE * 8, dtype=np.int32).reshape(-1, 2, 4)
        self._map_starts = np.tile(map_indices * _MAP_LEVELS, _STEP_BYTES)

    @staticmethod
    def untrained(num_predictors: int) -> np.ndarray:
        """Return a state that averages the predictors with equal weights."""
        weights = np.full((2, _GATES, num_predictors), 1 / num_predictors)
        return np.append(weights, np.ones(8 * _MAP_LEVELS)).astype(np.float32)

    def states(self) -> np.ndarray:
        return np.hstack(
            [params.reshape(len(params), -1) for params in (self._weights, self._gains)]
        )

    def predict_and_learn(
        self, text_slice: slice, quantized: np.ndarray, gates: np.ndarray
    ) -> np.ndarray:
        """Predict one step from (text, nibble, predictor, bit) inputs, update the state and return 1 / p per bit."""
        num_texts = len(quantized)
        weights = self._weights[text_slice]
        gains = self._gains[text_slice]
        inputs = quantized.astype(np.float32)[:, :, None]
        bit_gates = (gates * np.uint32(0x01010101)).view(np.uint8)[:, None, None, :]
        gate_mask = (bit_gates == self._gate_numbers).view(np.uint8).astype(np.float32)

        # For matrices this small, one matrix-vector product per gate is much faster than a matrix-matrix product.
        by_gate = ((weights * LOG_ODDS_UNIT)[:, :, :, None] @ inputs)[:, :, :, 0]
        logits = np.einsum("thgb,tgb->thb", by_gate, gate_mask[:, 0])
        logits.clip(0.01 - _MAP_LEVELS, _MAP_LEVELS - 0.01, out=logits)
        levels = np.abs(logits).astype(np.int32)
        levels += self._map_starts[:num_texts]
        levels = levels.astype(np.intp)
        odds_against = (-gains).take(levels, mode="wrap")
        odds_against *= logits
        inv_p = 1 + np.exp(odds_against, out=odds_against)
        errors = np.divide(odds_against, inv_p, out=odds_against)

        np.multiply(gate_mask, errors[:, :, None, :], out=by_gate)
        weights += _MIXER_RATE * LOG_ODDS_UNIT * (inputs @ by_gate[..., None])[..., 0]
        gains += _MAP_RATE * np.bincount(
            levels.ravel(), (errors * logits).ravel(), gains.size
        ).reshape(gains.shape)
        gains.clip(0.25, 2, out=gains)
        return inv_p


def fit_context_mixing(
    docs: DataFrame, contexts: Contexts = Contexts(), head_keys: int = HEAD_KEYS
) -> MixingModel:
    """Count the bytes that follow each context and fit the mixer weights, using all of ``docs`` for both.

    At most ``head_keys`` rows of the model are broadcast. The rest stay sharded and are joined. A model fitted on an
    empty corpus costs one bit per input bit.
    """
    if all(order < 8 for order in contexts.orders):
        counts_df, shard_bits = count_windows(
            docs, contexts.text_windows, contexts.window_keys
        )
    else:
        counts_df, shard_bits = count_contexts(docs, contexts.text_keys)
    # Use leave-one-out counts: predicting a byte from its own count would make the rarest contexts look most reliable.
    leave_one_out_df = counts_df.withColumn("log_odds", F.col("left_out"))
    initial_state = _fit_initial_state(
        docs, contexts, ContextTable(leave_one_out_df, shard_bits, head_keys)
    )
    return MixingModel(
        contexts, ContextTable(counts_df, shard_bits, head_keys), initial_state
    )


def score_texts(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``bits`` and ``bits_per_byte`` columns. A null or blank text is scored as just the end marker."""
    contexts = model.contexts
    head = model.table.head
    initial_state = model.start

    def score_batches(batches: BatchesWithTails) -> Iterator[dict]:
        for batch, tail in batches:
            bits, sizes = Coder(contexts, head.value, tail, initial_state).code_lengths(
                batch["text"]
            )
            yield {
                "document": batch["document"],
                "text": batch["text"],
                "bits": bits,
                "bits_per_byte": bits / sizes,
            }

    # Pass the text as a separate column; the document struct only records whether it was non-null.
    document = F.struct("*").withField("text", F.isnotnull("text")).alias("document")
    input_df = docs.drop("bits", "bits_per_byte").select(document, _salt(docs), "text")
    schema = StructType.fromDDL("text string, bits double, bits_per_byte double")
    schema.add("document", input_df.schema["document"].dataType.toNullable())
    text = F.when(
        F.col("document.text"),
        F.col("text").cast(docs.select("text").schema[0].dataType),
    )
    scored = model.table.map_with_tails(
        input_df, contexts.text_keys, score_batches, schema
    )
    restored = scored.withColumn("document", F.col("document").withField("text", text))
    return restored.select("document.*", "bits", "bits_per_byte")


def _salt(docs: DataFrame) -> Column:
    return F.hash("doc_id" if "doc_id" in docs.columns else F.lit(0)).alias("salt")


def _fit_initial_state(
    docs: DataFrame, contexts: Contexts, table: ContextTable
) -> np.ndarray:
    """Run an untrained mixer on each text and return the mean final state, weighted by text length in bytes."""
    head = table.head
    untrained = _Mixers.untrained(len(contexts.orders) + 1)

    def sum_final_states(batches: BatchesWithTails) -> Iterator[dict]:
        totals, total_bytes = np.zeros(len(untrained)), 0
        for batch, tail in batches:
            states, sizes = Coder(contexts, head.value, tail, untrained).end_states(
                batch["text"]
            )
            totals += sizes @ states
            total_bytes += sizes.sum()
        if total_bytes:
            yield {
                "place": range(len(totals)),
                "total": totals,
                "bytes": [total_bytes] * len(totals),
            }

    schema = StructType.fromDDL("place int, total double, bytes long")
    sums = table.map_with_tails(
        docs.select(_salt(docs), "text"), contexts.text_keys, sum_final_states, schema
    )
    # Materializing the result releases its upstream shuffle data immediately.
    with scratch_tables(docs.sparkSession) as materialize:
        means = materialize(
            sums.groupBy("place").agg((F.sum("total") / F.sum("bytes")).alias("mean"))
        ).collect()
    head.destroy()
    return (
        np.array([mean for _, mean in sorted(means)], np.float32)
        if means
        else untrained
    )


def _iter_byte_chunks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text index, eight-byte history and value of every normalized byte, in chunks."""
    normalized = _as_read(texts)
    lengths = np.array([(len(text), 8) for text in normalized]).ravel()
    segment_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    data = np.frombuffer(b"".join(_END * 8 + text for text in normalized), np.uint8)
    for start in range(0, len(data) - 8, _BYTES_AT_ONCE):
        history, next_bytes = _extract_histories(
            data[None, start : start + _BYTES_AT_ONCE + 8]
        )
        chunk_segment_ids = segment_ids[start : start + len(history)]
        is_text = chunk_segment_ids & 1 == 0
        yield chunk_segment_ids[is_text] >> 1, history[is_text], next_bytes[is_text]


def _extract_histories(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed eight-byte history and the value of each byte after the first eight in a row."""
    num_rows, width = symbols.shape
    # Big-endian puts the latest byte lowest, so one multiplication mixes a context of any length into the high bits.
    history = np.ndarray((num_rows, width - 8), ">u8", symbols, strides=(width, 1))
    return history.astype(np.uint64).ravel(), symbols[:, 8:].astype(np.uint64).ravel()


def _word_masks(history: np.ndarray) -> np.ndarray:
    """Return bitmasks selecting the bytes after the last space or end marker in each history."""
    symbols = history.view(np.uint8)
    delimiters = ((symbols == SPACE) | (symbols == _END[0])).view(np.uint64)
    return (delimiters - 1) & ~delimiters


def _hash_contexts_in_place(
    contexts: np.ndarray, salt: np.uint64, next_bytes: np.ndarray
) -> np.ndarray:
    """Overwrite the contexts of one predictor with their keys."""
    contexts ^= salt
    contexts *= GOLDEN_GAMMA
    contexts &= ~LOW_BYTE_MASKS[1]
    contexts |= next_bytes
    return contexts.view(np.int64)


def _as_read(texts: pa.Array) -> list[bytes]:
    return [
        b" ".join(text.lower().split()) + _END
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
