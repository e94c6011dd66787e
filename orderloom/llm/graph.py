"""Connected components of linked documents or vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.operators.components import connected_components

# Target number of edges contracted per task, which takes roughly 200 MB of memory.
LINKS_PER_TASK = 2_000_000


def link_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component (``root``).

    ``links`` must be a materialized edge list with two id columns. Roots get no row of their own.
    Each task first contracts its partition into star graphs, which saves most iterations of the
    distributed algorithm.
    """
    edges = links.toDF("a", "b").repartition(links.count() // LINKS_PER_TASK + 1)
    return connected_components(
        edges.mapInArrow(_contract_edges, "node bigint, root bigint")
    )


def find_local_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest connected node for nodes 0 to ``n_nodes - 1``, given edges (a, b)."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = find_local_roots(*endpoints.reshape(2, -1), len(ids))
        yield pa.record_batch({"node": ids, "root": ids[roots]})
