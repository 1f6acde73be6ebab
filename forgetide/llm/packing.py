"""Pack examples into training sequences under multiple capacity limits.

Each example consumes tokens, one segment and loss tokens, which makes this a vector bin packing problem. Sequences are
filled using the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011): among the pieces that still fit,
pick the one whose demand vector has the largest dot product with the remaining capacity, both normalized by the limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgetide.llm.columns import text_or_empty
from forgetide.llm.tasks import map_texts, prepare_workers
from forgetide.llm.tokens import ID_TYPE, SharedTokenizer

POOL_PIECES = 2_048

_SEQUENCES_PER_TASK = 1 << 33


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4_096
    segments: int = 128
    loss_tokens: int = 4_096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def cut_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize examples and split oversized ones into pieces that fit in a sequence.

    An example consists of the optional ``prompt`` column, which is excluded from the loss, then ``text`` and
    ``end_id``, so a null or empty text still yields one piece. Each piece has ``doc_id``, ``start``, ``length``,
    ``loss_tokens`` (the number of trailing tokens included in the loss), ``doc_tokens`` and ``token_ids``
    (little-endian uint32). Other columns are dropped. Only the driver needs the tokenizer file.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = examples.sparkSession.sparkContext.broadcast(
        SharedTokenizer(tokenizer_json)
    )
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            encoder, pieces = tokenizer.value.encoder, []
            encoded = zip(
                encoder.encode(batch["prompt"]),
                encoder.encode(batch["text"]),
                strict=True,
            )
            for row_index, (prompt_ids, text_ids) in enumerate(encoded):
                ids = prompt_ids + text_ids + end_bytes
                total_tokens = len(ids) // id_size
                for start, stop, loss_tokens in _iter_piece_bounds(
                    total_tokens, len(prompt_ids) // id_size, limits
                ):
                    pieces.append(
                        (
                            row_index,
                            start,
                            stop - start,
                            loss_tokens,
                            total_tokens,
                            ids[start * id_size : stop * id_size],
                        )
                    )
            row_indices, *columns = zip(*pieces, strict=True)
            yield dict(
                zip(
                    schema.names,
                    [batch["doc_id"].take(list(row_indices)), *columns],
                    strict=True,
                )
            )

    fields = StructType.fromDDL(
        "start long, length long, loss_tokens long, doc_tokens long, token_ids binary"
    )
    schema = StructType([examples.schema["doc_id"], *fields])
    prompts = text_or_empty(prompt) if prompt else F.lit("")
    return map_texts(
        examples.select("doc_id", prompts.alias("prompt"), "text"),
        tokenize_and_split,
        schema,
    )


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. IDs are unique but not consecutive.

    A single shuffle on a hash of all columns mixes the sources, then each task packs ``pool_pieces`` pieces at a time.
    Partitions are sorted and ties go to the first piece, so task retries produce the same sequences. The job fails if
    a single piece exceeds a limit.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in _iter_pools(batches, pool_pieces):
            sequence_ids, offsets = pack_pool(
                pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
            )
            packed = pool.append_column(
                "sequence_id", [sequence_ids + next_id]
            ).append_column("offset", [offsets])
            yield from packed.to_batches()
            next_id += int(sequence_ids.max()) + 1

    shuffle_key = F.xxhash64(*pieces.columns)
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return (
        pieces.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and the ``segments`` needed to build masks."""
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct(segment, "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(
        ids,
        limits.tokens * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.segment").alias("segments"),
    )


def pack_pool(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool with the dot-product heuristic and return each piece's zero-based sequence ID and offset."""
    capacity = np.array(astuple(limits), np.float64)
    demands = np.stack([lengths, np.ones(len(lengths)), loss_tokens])
    if not (demands <= capacity[:, None]).all():
        raise ValueError(f"a piece does not fit into an empty sequence under {limits}")
    sequence_ids = np.full(len(lengths), -1)
    offsets = np.zeros(len(lengths), np.int64)
    current_id, remaining = 0, capacity
    for _ in range(len(lengths)):
        fits = (sequence_ids < 0) & (demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            current_id = current_id + 1
            remaining = capacity
            fits = sequence_ids < 0
        best = np.where(fits, remaining / capacity**2 @ demands, -1).argmax()
        sequence_ids[best], offsets[best] = current_id, capacity[0] - remaining[0]
        remaining = remaining - demands[:, best]
    return sequence_ids, offsets


def _iter_piece_bounds(
    total_tokens: int, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, stop, loss token count) for each piece of an example, making each as long as the limits allow."""
    start = 0
    while start < total_tokens:
        loss_start = max(start, prompt_tokens)
        stop = min(total_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, stop, max(0, stop - loss_start)
        start = stop


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_size: int
) -> Iterator[pa.Table]:
    """Yield tables of ``pool_size`` rows. The last also includes the remainder, since a small pool packs poorly."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= 2 * pool_size:
            yield table[:pool_size]
            table = table[pool_size:]
        pending = table.to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)
