"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in the longest path, and no step collects a node's neighbors. Between
iterations each task also runs union-find on its local edges, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from starload.operators.frames import union_all
from starload.operators.skew import salted_join
from starload.operators.union_find import union_components
from starload.sources.scratch import materialize

LINKS_PER_MERGE = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where `root` is the smallest node in its component.

    `edges` must have two columns of the same type, without nulls. Roots and isolated nodes are omitted.
    """
    links = _merge_locally(materialize(edges.toDF("node", "root")))
    while not _has_converged(links):
        links = _merge_locally(
            materialize(_small_star(materialize(_large_star(links))))
        )
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each link from its current root to the smallest node that root links to."""
    parents = links.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    return (
        salted_join(links, parents, ["root"])
        .select("node", coalesce("onward", "root").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to its smallest root."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        salted_join(links, min_roots, ["node"], "inner")
        .select(child, "least")
        .toDF("node", "root")
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    endpoints = union_all([links, links.select(col("root").alias("node"))])
    counts = endpoints.groupBy("node").agg(
        count("root").alias("roots"), count("*").alias("links")
    )
    return counts.filter("roots > 0 AND links > 1").isEmpty()


def _merge_locally(links: DataFrame) -> DataFrame:
    """Run union-find on chunks of about `LINKS_PER_MERGE` links, linking each node to its local component's minimum."""
    chunk_size = LINKS_PER_MERGE

    # Nested so that they are serialized with the task and executors do not need this package installed.
    def to_star_graphs(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        left, right = (
            pc.index_in(column, nodes).to_numpy() for column in batch.columns
        )
        roots = union_components(np.arange(len(nodes)), left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], schema=batch.schema
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield to_star_graphs(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield to_star_graphs(pa.concat_batches(chunk))

    return materialize(
        links.coalesce(1 + links.count() // chunk_size).mapInArrow(
            merge_partition, links.schema
        )
    )
