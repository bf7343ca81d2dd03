"""Connected components using union-find within hash partitions, with one shuffle per iteration.

Each link is sent to the partitions of both its endpoints. Each partition replaces its links with two-level trees:
nodes point to their component's smallest node in their own partition, and only those local roots point to the root.
This avoids skew by keeping a giant component spread across all partitions (Park, Myaeng and Kang,
"Partition Aware Connected Component Computation in Distributed Systems", 2016).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.tasks import ship_library
from funnelmill.workspace import materialize

LINK_SCHEMA = "node long, parent long, node_part long, parent_part long"

_NODES_PER_PARTITION = 2_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def choose_partition_count(num_nodes: int, num_cores: int) -> int:
    """Return a partition count that bounds partition size and uses all cores."""
    return num_cores + num_nodes // _NODES_PER_PARTITION


def union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each node pair in place, compressing paths so every node points to its component's smallest node."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def build_two_level_links(
    nodes: np.ndarray, roots: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Build the :data:`LINK_SCHEMA` rows that connect sorted ``nodes`` to their ``roots``, one per non-root node."""
    partition_ids = (
        (nodes.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(32)
    ).astype(np.int64) % parts
    _, local_roots, group_ids = np.unique(
        roots * parts + partition_ids, return_index=True, return_inverse=True
    )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    parents = np.where(
        local_roots[group_ids[non_roots]] == non_roots,
        roots[non_roots],
        local_roots[group_ids[non_roots]],
    )
    columns = [
        nodes[non_roots],
        nodes[parents],
        partition_ids[non_roots],
        partition_ids[parents],
    ]
    return pa.record_batch(columns, ["node", "parent", "node_part", "parent_part"])


def find_component_roots(links: DataFrame, num_nodes: int, parts: int) -> DataFrame:
    """Return each non-root ``node`` in ``links`` with its ``root``, the smallest node in its component."""

    def compress_partition(
        key: tuple[pa.Scalar, ...], partition_links: pa.Table
    ) -> pa.Table:
        node_ids, endpoints = np.unique(
            np.stack(
                [
                    partition_links["node"].to_numpy(),
                    partition_links["parent"].to_numpy(),
                ]
            ),
            return_inverse=True,
        )
        roots = np.arange(len(node_ids))
        union_pairs(roots, *endpoints)
        tree_links = build_two_level_links(node_ids, roots, parts)
        children, parents = (
            np.searchsorted(node_ids, tree_links[column].to_numpy())
            for column in ("node", "parent")
        )
        converged = np.array_equal(
            np.unique(endpoints[0] * len(node_ids) + endpoints[1]),
            children * len(node_ids) + parents,
        )
        root_ids = pa.array(
            node_ids[roots[children]],
            mask=tree_links["node_part"].to_numpy() != key[0].as_py(),
        )
        return pa.table(
            tree_links.append_column("root", root_ids).append_column(
                "settled", pa.repeat(converged, len(tree_links))
            )
        )

    ship_library(links.sparkSession)
    while True:
        replicated_links = links.select(
            "node",
            "parent",
            F.explode(F.array("node_part", "parent_part")).alias("part"),
        )
        compressed_links = replicated_links.groupBy("part").applyInArrow(
            compress_partition, f"{LINK_SCHEMA}, root long, settled boolean"
        )
        links = materialize(compressed_links, "components", about_rows=2 * num_nodes)
        if links.filter("NOT settled").count() == 0:
            return links.select("node", "root").dropna()
