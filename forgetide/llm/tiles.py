"""Compare candidate sets by exact Jaccard similarity without materializing a row per pair.

Likely matches are grouped into blocks, and each block is split into cells of bounded size. A tile is a pair of cells
that one task compares using matrix multiplication. Each pair of sets belongs to exactly one tile, regardless of how
many signatures it shares, and each tile outputs one row per matched set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.llm.words import mark_run_starts
from forgetide.operators.skew import HotKeys, salted_join
from forgetide.session import Materializer

CELL_SETS = 512

_BLOCK_RADIUS = 3
_CELL_SHINGLES = 1 << 19
_SHINGLES_PER_PRODUCT = 4_096
_ROWS_AT_ONCE = 512
_TILE = ("block", "part", "other_block", "other_part")


def assign_blocks(probes: DataFrame, materialize: Materializer) -> DataFrame:
    """Assign each ``owner`` a ``block``: the smallest anchor reachable within a few hops over shared anchors.

    The assignment does not affect which matches are found. However, a single hop would scatter the periphery of a large
    cluster across many small blocks, and the cluster's cells would be shuffled to each of them.
    """
    edges = materialize(probes.select("owner", "anchor").distinct())
    hot_keys = HotKeys.of(edges, "anchor")
    blocks = edges.groupBy("owner").agg(F.min("anchor").alias("block"))
    for _ in range(_BLOCK_RADIUS - 1):
        anchor_blocks = materialize(
            edges.join(blocks, "owner")
            .groupBy("anchor")
            .agg(F.min("block").alias("block"))
        )
        blocks = (
            hot_keys.join(edges, anchor_blocks)
            .groupBy("owner")
            .agg(F.min("block").alias("block"))
        )
    return blocks


def split_into_cells(nodes: DataFrame, cell_sets: int) -> DataFrame:
    """Add ``parts`` (cells in the block) and ``part`` (cell index) to rows of ``node``, ``block``, ``n_shingles``."""
    cells_needed = F.greatest(
        F.count("*") / cell_sets, F.sum("n_shingles") / _CELL_SHINGLES
    )
    blocks = nodes.groupBy("block").agg(F.ceil(cells_needed).alias("parts"))
    return salted_join(nodes, blocks, "block").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts"))
    )


def in_crowd() -> Column:
    """Return whether a node's block has more than one cell."""
    return F.col("parts") > 1


def pivot_tiles(cells: DataFrame) -> DataFrame:
    """Pair every cell of a multi-cell block with that block's first cell."""
    large_block_cells = cells.filter(in_crowd()).select("block", "part").distinct()
    return large_block_cells.select(
        "block", F.lit(0).cast("long"), "block", "part"
    ).toDF(*_TILE)


def candidate_tiles(
    cells: DataFrame, probes: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the pairs of cells that share a signature, excluding pairs within a ``settled`` block."""
    signatures = materialize(
        probes.join(cells, "owner")
        .select("signature", "block", "part", "settled")
        .distinct()
    )
    # Nearly all signatures occur in a single cell, so they only require comparing that cell with itself.
    diagonal_tiles = cells.filter(~F.col("settled")).select(
        "block", "part", "block", "part"
    )
    shared_signatures = materialize(
        signatures.groupBy("signature")
        .count()
        .filter(F.col("count") > 1)
        .select("signature")
    )
    left = materialize(
        salted_join(signatures, shared_signatures, "signature", how="left_semi")
    )

    right = left.select(
        "signature",
        F.col("block").alias("other_block"),
        F.col("part").alias("other_part"),
    )
    hot_keys = HotKeys.crowded(left, "signature")
    same_block = F.col("block") == F.col("other_block")
    # Pair blocks first to avoid generating cell pairs within a settled block.
    block_pairs = hot_keys.join(left, right.drop("other_part").distinct()).filter(
        (F.col("block") < F.col("other_block")) | (same_block & ~F.col("settled"))
    )
    cell_pairs = hot_keys.spread(block_pairs).join(
        hot_keys.copy(right), [*hot_keys.join_key, "other_block"]
    )
    return (
        cell_pairs.filter(~same_block | (F.col("part") < F.col("other_part")))
        .select(*_TILE)
        .union(diagonal_tiles)
        .distinct()
    )


def compare(
    tiles: DataFrame, cells: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Compare the sets in each tile and return one row per tile and matched ``node``.

    ``other`` is the representative of the node's connected component in that tile, and ``links`` is its match count.
    ``sets`` provides each node's ``shingles`` and its number of ``copies``, each of which counts as a match.
    """
    is_two_sided = (F.col("block") != F.col("other_block")) | (
        F.col("part") != F.col("other_part")
    )
    sides = tiles.select(
        "*", F.explode(F.sequence(F.lit(0), is_two_sided.cast("int"))).alias("side")
    )
    cell_cols = [
        F.when(F.col("side") == 0, F.col(name))
        .otherwise(F.col(f"other_{name}"))
        .alias(name)
        for name in _TILE[:2]
    ]
    tile_cells = sides.select(
        F.concat_ws(" ", *_TILE).alias("tile"),
        is_two_sided.alias("two_sided"),
        "side",
        *cell_cols,
    )
    members = (
        cells.select("node", "block", "part")
        .join(tile_cells, ["block", "part"])
        .join(sets, "node")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            _, two_sided, sides, nodes, copies, shingles = zip(*rows, strict=True)
            adjacency = _links(
                shingles, sides.count(0) if two_sided[0] else None, percent
            )
            if (has_match := adjacency.any(axis=1)).any():
                nodes = np.array(nodes)
                columns = {
                    "node": nodes,
                    "other": nodes[_find_component_leaders(adjacency)],
                    "links": adjacency @ np.array(copies),
                }
                yield pa.record_batch(
                    {name: values[has_match] for name, values in columns.items()}
                )

    by_tile = members.select(
        "tile", "two_sided", "side", "node", "copies", "shingles"
    ).repartition("tile")
    return by_tile.sortWithinPartitions("tile", "side", "node").mapInArrow(
        compare_partition, "node long, other long, links long"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield from zip(
                *batch[start : start + _ROWS_AT_ONCE].to_pydict().values(), strict=True
            )


def _links(shingles: Sequence[bytes], split: int | None, percent: int) -> np.ndarray:
    """Return the adjacency matrix of sets whose Jaccard similarity meets the ``percent`` threshold.

    Sets before index ``split`` are compared with the rest. If ``split`` is None, all pairs are compared.
    """
    left, right = slice(split), slice(split, None)
    sizes = np.array([len(shingle_set) // 8 for shingle_set in shingles])
    hashes = np.frombuffer(b"".join(shingles), np.uint64)
    order = np.argsort(hashes)
    is_first = mark_run_starts(hashes[order])
    is_repeated = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_repeated]]
    columns = np.cumsum(is_first[is_repeated]) - 1

    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    adjacency = np.zeros((len(sizes), len(sizes)), bool)
    adjacency[left, right] = 100 * intersections >= percent * (
        sizes[left, None] + sizes[right] - intersections
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _find_component_leaders(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each set's connected component, using breadth-first search."""
    leaders = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = root = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            leaders[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return leaders
