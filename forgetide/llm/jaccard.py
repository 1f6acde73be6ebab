"""Exact Jaccard self-join and near-duplicate removal on word shingles.

Identical texts are treated as one set. PartEnum signatures (``partenum``) select the candidate sets (``candidates``),
which are compared in bounded-size tiles (``tiles``). The resulting links are grouped into connected components.
No capping or sampling is applied. Each shingle is represented by a 64-bit hash.

Texts are tokenized on ASCII whitespace, ignoring ASCII case. A text shorter than the shingle width yields one shingle.
A text that is null or has no words yields no shingles and is never linked, even to its exact duplicates.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.graph.components import with_component_leaders
from forgetide.llm import tiles
from forgetide.llm.candidates import select_probe_signatures, find_shared_signatures
from forgetide.llm.cliques import find_clique_links
from forgetide.llm.columns import TEXT_KEY, text_key
from forgetide.llm.key_filter import BloomFilter
from forgetide.llm.partenum import PartEnum, ShingleSets
from forgetide.llm.tasks import annotate
from forgetide.operators.ordering import top_k_per_group
from forgetide.operators.skew import salted_join
from forgetide.session import Materializer, scratch_tables, materialize_as_table


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80, cell_sets: int = tiles.CELL_SETS
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns only ``doc_id``, ``n_shingles``, ``n_links`` (the number of other rows linked to this one) and
    ``component_id`` (the smallest id in the connected component, or null if all its ids are null).
    Links among highly similar near-duplicates are counted without pairwise comparison. Members of an oversized block
    whose similarity is close to the threshold must be compared with the entire block.
    """
    clustered = _cluster_documents(docs, width, percent, cell_sets, count_links=True)
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, cell_sets: int = tiles.CELL_SETS
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, preserving the input columns.

    Null ids sort last, and ties are broken by text digest. Texts already known to be connected are not compared, so
    the cost of a large near-duplicate cluster is roughly linear in its size.
    """
    dedup_key = F.struct(TEXT_KEY, "doc_id").alias("identity")
    clustered = _cluster_documents(docs, width, percent, cell_sets, count_links=False)
    canonical_keys = clustered.filter(
        F.col("first_text") & F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select(dedup_key)
    keyed_docs = docs.select(
        F.struct("*").alias("document"), text_key(), "doc_id"
    ).select("document", dedup_key)
    return (
        _deduplicate_by_identity(keyed_docs)
        .join(canonical_keys.distinct(), "identity", "left_semi")
        .select("document.*")
    )


def _deduplicate_by_identity(df: DataFrame) -> DataFrame:
    """Keep one row per ``identity``, deduplicating map-side first. A later join on that key reuses the shuffle."""
    return top_k_per_group(df, ["identity"], ["identity"], 1).drop("position")


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, cell_sets: int, count_links: bool
) -> DataFrame:
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    scheme = PartEnum(percent)
    keyed_docs = docs.select("doc_id", "text", text_key())
    docs_with_counts = annotate(
        keyed_docs,
        lambda texts: {"n_shingles": ShingleSets.of(texts, width).sizes},
        "n_shingles long",
    )

    with scratch_tables(docs.sparkSession) as store:
        shingle_counts = materialize_as_table(
            docs_with_counts.drop("text"), "shingle-counts"
        )
        distinct_texts = store(
            shingle_counts.filter(F.col("n_shingles") > 0)
            .groupBy(TEXT_KEY, "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
            .withColumns(
                {"owner": F.xxhash64(TEXT_KEY), "node": F.monotonically_increasing_id()}
            )
        )
        probes = _build_probes(keyed_docs, distinct_texts, scheme, width, store)
        nodes = store(
            distinct_texts.join(tiles.assign_blocks(probes, store), "owner").withColumn(
                "settled", F.lit(False)
            )
        )
        cells = store(tiles.split_into_cells(nodes, cell_sets))
        links = _link_candidates(
            cells,
            store(_build_shingle_sets(keyed_docs, cells, width)),
            probes,
            percent,
            cell_sets,
            count_links,
            store,
        )
        components = store(with_component_leaders(nodes, links, store))
        text_summary = materialize_as_table(
            _summarize_components(distinct_texts, components, links), "similar-texts"
        )

    return salted_join(shingle_counts, text_summary, TEXT_KEY, how="left").withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "first_text": F.coalesce("first_text", F.lit(True)),
            "n_links": F.zeroifnull("n_links"),
        }
    )


def _build_probes(
    keyed_docs: DataFrame,
    distinct_texts: DataFrame,
    scheme: PartEnum,
    width: int,
    store: Materializer,
) -> DataFrame:
    total_shingles = (
        distinct_texts.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    )
    hashed_texts = keyed_docs.select(F.xxhash64(TEXT_KEY).alias("owner"), "text")
    with scratch_tables(keyed_docs.sparkSession) as store_temp:
        shared_signatures = store_temp(
            find_shared_signatures(hashed_texts, scheme, width, total_shingles)
        )
        return store(select_probe_signatures(shared_signatures, distinct_texts, scheme))


def _build_shingle_sets(
    keyed_docs: DataFrame, cells: DataFrame, width: int
) -> DataFrame:
    """Build the candidates' shingle sets. The join key includes ``doc_id`` to avoid skew from exact duplicates."""
    broadcast_filter = keyed_docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(cells, "owner")
    )
    might_be_candidate = F.arrow_udf(
        lambda hashes: pa.array(broadcast_filter.value.may_hold(hashes.to_numpy())),
        "boolean",
    )
    join_key = F.struct(TEXT_KEY, "doc_id").alias("identity")
    prefiltered_docs = keyed_docs.filter(
        might_be_candidate(F.xxhash64(TEXT_KEY))
    ).select(join_key, "text")
    candidates = cells.select(
        join_key, "node", "copies", tiles.in_crowd().alias("in_crowd")
    )
    candidate_docs = _deduplicate_by_identity(prefiltered_docs).join(
        candidates, "identity"
    )
    shingle_sets = annotate(
        candidate_docs,
        lambda texts: {"shingles": ShingleSets.of(texts, width).as_bytes()},
        "shingles binary",
    )
    return shingle_sets.select("node", "copies", "in_crowd", "shingles")


def _link_candidates(
    cells: DataFrame,
    shingle_sets: DataFrame,
    probes: DataFrame,
    percent: int,
    cell_sets: int,
    count_links: bool,
    store: Materializer,
) -> DataFrame:
    """Compare the candidates, after first resolving groups within blocks that span more than one cell.

    With ``count_links``, each such group is a clique. Otherwise it is all nodes connected via the block's first cell.
    """
    nodes = cells.drop("part", "parts")
    large_block_sets = shingle_sets.filter("in_crowd")
    initial_links = []
    if not cells.filter(tiles.in_crowd()).isEmpty():
        if count_links:
            initial_links = [
                store(
                    find_clique_links(
                        cells, large_block_sets, percent, cell_sets, store
                    )
                )
            ]
            groups = initial_links[0].select("node", F.col("other").alias("leader"))
        else:
            initial_links = [
                store(
                    tiles.compare(
                        tiles.pivot_tiles(cells), cells, large_block_sets, percent
                    )
                )
            ]
            groups = store(
                with_component_leaders(nodes.select("node"), initial_links[0], store)
            )
        cells = store(
            tiles.split_into_cells(
                store(_assign_settled_blocks(nodes, groups, cell_sets)), cell_sets
            )
        )
    verified_links = store(
        tiles.compare(
            tiles.candidate_tiles(cells, probes, store), cells, shingle_sets, percent
        )
    )
    return reduce(DataFrame.union, initial_links, verified_links)


def _assign_settled_blocks(
    nodes: DataFrame, groups: DataFrame, cell_sets: int
) -> DataFrame:
    """Move each ``leader`` group with at least ``cell_sets`` nodes into its own block and mark it ``settled``."""
    large_groups = groups.groupBy("leader").count().filter(F.col("count") >= cell_sets)
    in_large_group = F.col("leader").isNotNull()
    return (
        nodes.join(
            salted_join(groups, large_groups, "leader", how="left_semi"), "node", "left"
        )
        .withColumns(
            {
                "settled": in_large_group,
                "block": F.when(in_large_group, F.xxhash64("leader")).otherwise(
                    F.col("block")
                ),
            }
        )
        .drop("leader")
    )


def _summarize_components(
    distinct_texts: DataFrame, components: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the component id, canonical-text flag and link count for each text with a duplicate or a link."""
    canonical = F.min(
        F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", TEXT_KEY)
    ).alias("first")
    canonical_by_node = salted_join(
        components.select("node", "leader"),
        components.groupBy("leader").agg(canonical),
        "leader",
    )
    return (
        distinct_texts.join(canonical_by_node, "node", "left")
        .filter(F.col("first").isNotNull() | (F.col("copies") > 1))
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            TEXT_KEY,
            F.coalesce("first.doc_id", "doc_id").alias("component_id"),
            (F.col("first")[TEXT_KEY] == F.col(TEXT_KEY)).alias("first_text"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
    )
