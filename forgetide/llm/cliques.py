"""Link near-duplicates in a dense block without pairwise comparisons.

Jaccard distance is a metric, so by the triangle inequality all sets within half the distance threshold of a centre form
a clique, whose links can be counted without enumerating them. A block's centre is the set of shingles that occur in
the majority of the sets in its first cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.llm.tiles import in_crowd
from forgetide.operators.skew import salted_join
from forgetide.session import Materializer


def find_clique_links(
    cells: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    min_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return links in the ``tiles.compare`` schema for blocks with at least ``min_size`` sets near their centre."""

    def filter_near_centre(cell: pa.Table, centre_table: pa.Table) -> pa.Table:
        [centre], members = _decode_shingle_sets(centre_table), _decode_shingle_sets(
            cell
        )
        overlap = np.array(
            [
                len(np.intersect1d(member, centre, assume_unique=True))
                for member in members
            ]
        )
        union = np.array([len(member) for member in members]) + len(centre) - overlap
        return cell.select(["node", "block", "copies"]).filter(
            pa.array(200 * overlap >= (100 + threshold_pct) * union)
        )

    dense_sets = (
        cells.filter(in_crowd())
        .select("node", "block", "part", "parts")
        .join(sets, "node")
    )
    first_cells = dense_sets.filter(F.col("part") == 0).groupBy("block")
    centres = first_cells.applyInArrow(
        _compute_centre, "crowd long, cells long, shingles binary"
    )
    cell_centres = centres.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    ).groupBy("crowd", "cell")
    cogrouped = dense_sets.groupBy("block", "part").cogroup(cell_centres)
    near_centre = materialize(
        cogrouped.applyInArrow(filter_near_centre, "node long, block long, copies long")
    )

    aggregates = [
        F.min("node").alias("other"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("size"),
    ]
    cliques = (
        near_centre.groupBy("block").agg(*aggregates).filter(F.col("size") >= min_size)
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return salted_join(near_centre, cliques, "block").select(
        "node", "other", link_count
    )


def _compute_centre(cell: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(_decode_shingle_sets(cell)), return_counts=True
    )
    majority_shingles = shingles[2 * counts > len(cell)].tobytes()
    return pa.table(
        {
            "crowd": cell["block"][:1],
            "cells": cell["parts"][:1],
            "shingles": [majority_shingles],
        }
    )


def _decode_shingle_sets(table: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64) for shingles in table["shingles"].to_pylist()
    ]
