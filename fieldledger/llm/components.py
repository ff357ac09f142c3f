"""Connected components: of arrays inside a task, and of a link table across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.session import materialize


def array_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable index of each of ``n`` nodes under the links (a[i], b[i])."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        keep = label[a] != label[b]
        a, b = a[keep], b[keep]
        if np.array_equal(before, label):
            break
    return label


def link_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes share a root when links connect them.

    Each pass hooks every node to its smallest neighbour, follows the hooks twice and contracts the
    links, so the link table shrinks by a constant factor a pass. Node numbers should be in random order
    (hashes are). Every pass is written to the shared checkpoint folder; nothing is gathered.
    """
    links = materialize(links.where("a <> b").select("a", "b"), "links")
    hooks: list[DataFrame] = []
    while links.take(1):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hook = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                           .select("node", F.least("node", "low").alias("root")), "hooks")
        for _ in range(2):
            up = hook.select(F.col("node").alias("root"), F.col("root").alias("above"))
            hook = materialize(hook.join(up, "root").select("node", F.col("above").alias("root")), "hooks")
        hooks.append(hook)
        for end in ("a", "b"):
            links = links.join(hook.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    if not hooks:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = hooks[-1]
    for hook in reversed(hooks[:-1]):
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        roots = materialize(hook.join(above, "root", "left")
                            .select("node", F.coalesce("above", "root").alias("root")), "roots")
    return roots
