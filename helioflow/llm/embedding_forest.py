"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors of a group again and again by random directions, at the
mean of a cell's projections. Vectors close to a split go to both sides, so a pair near
the threshold is seldom torn apart, and hardly ever in all trees. Vectors meet only in
the leaves, where all pairs are compared. Comparing is cheap next to moving vectors: leaves
are large, and a group that fits into as many leaves as there are trees is compared whole.

Equal vectors are one node, however many rows hold them. A leaf that no longer shrinks,
because its vectors all lie close together, is compared block by block. A pair counts in
the first leaf that its two vectors share, so leaves report sums and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioflow.llm.components import connected
from helioflow.session import checkpoint_root

#: Trees, and vectors in a leaf at which a tree stops splitting.
TREES, LEAF_ROWS = 4, 16384
#: Half the width of the band that goes to both sides of a split, in standard deviations
#: of how far apart a random direction puts two vectors that just reach the threshold.
SPILL = 0.5
#: Splits made in one pass over the vectors.
SPLITS = 4
#: A cell that kept more than this share of its parent is not split again.
SHRINKS = 0.8
#: Vectors of a leaf that meet the others at once.
BLOCK_ROWS = 16384
#: Rows and columns of the cosines computed at once.
TILE = 512, 512


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _directions(tree: int, depth: int, size: int) -> np.ndarray:
    """SPLITS random directions, the same wherever they are asked for."""
    drawn = np.random.default_rng([tree, depth, size]).standard_normal((size, SPLITS))
    return drawn / np.linalg.norm(drawn, axis=0)


def _projector(depth: int, margin: float):
    """Where each vector lies along a tree's directions, and how wide the band of both sides is."""

    @F.arrow_udf("struct<at:array<double>,band:double>")
    def project(vectors: pa.Array, trees: pa.Array) -> pa.Array:
        at, band = np.zeros((len(vectors), SPLITS)), np.zeros(len(vectors))
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        which = trees.to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = _units(vectors.take(pa.array(rows)))
            band[rows] = margin / np.sqrt(size)
            for tree in np.unique(which[rows]):
                own = which[rows] == tree
                at[rows[own]] = units[own] @ _directions(int(tree), depth, int(size))
        offsets = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * SPLITS)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(at.ravel())), pa.array(band)], ["at", "band"])

    return project


def _sides(at: Column, middle: Column, band: Column, levels: Column) -> Column:
    """Numbers of the cells that a vector goes to when its cell is split ``levels`` times."""

    def split(codes: Column, i: int) -> Column:
        left = F.when(at[i] <= middle[i] + band, F.lit(0))
        right = F.when(at[i] >= middle[i] - band, F.lit(1))
        sides = F.filter(F.array(left, right), lambda s: s.isNotNull())
        return F.when(levels > i, F.flatten(F.transform(codes, lambda c: F.transform(sides, lambda s: c * 2 + s)))).otherwise(codes)

    return reduce(split, range(SPLITS), F.array(F.lit(1)))


def _leaves(nodes: DataFrame, margin: float, trees: int, leaf_rows: int) -> DataFrame:
    """``node, leaf, rows``: each node in every leaf that it falls into."""
    groups = nodes.groupBy("comparable").agg(F.count("*").alias("rows"))
    groups = groups.withColumn("trees", F.when(F.col("rows") > trees * leaf_rows, F.lit(trees)).otherwise(1))
    cells = nodes.select("node", "comparable").join(groups, "comparable")
    cells = cells.select("node", "rows", (F.col("trees") > 1).alias("grows"), F.explode(F.sequence(F.lit(1), "trees")).alias("tree"), "comparable")
    cells = cells.select("node", "tree", F.xxhash64("comparable", "tree").alias("cell"), "rows", "grows").checkpoint()
    done: list[DataFrame] = []
    depth = 0
    while True:
        done.append(cells.filter(~F.col("grows")).select("node", F.col("cell").alias("leaf"), "rows"))
        cells = cells.filter("grows")
        if cells.isEmpty():
            return reduce(DataFrame.union, done)
        placed = cells.join(nodes.select("node", "vector"), "node").withColumn("p", _projector(depth, margin)("vector", "tree"))
        placed = placed.select("node", "tree", "cell", "rows", "p").checkpoint()
        middles = placed.groupBy("cell").agg(F.array(*[F.avg(F.col("p.at")[i]) for i in range(SPLITS)]).alias("middle"))
        # A split leaves each side somewhat more than half of the cell.
        levels = F.least(F.ceil(F.log(F.col("rows") / (0.8 * leaf_rows)) / np.log(1.75)), F.lit(SPLITS))
        codes = _sides(F.col("p.at"), F.col("middle"), F.col("p.band"), levels)
        split = placed.join(middles, "cell").select("node", "tree", "cell", F.col("rows").alias("parent"), F.explode(codes).alias("code"))
        split = split.select("node", "tree", F.xxhash64("cell", "code").alias("cell"), "parent")
        sizes = split.groupBy("cell").agg(F.count("*").alias("rows"))
        grows = (F.col("rows") > leaf_rows) & (F.col("rows") <= SHRINKS * F.col("parent"))
        cells = split.join(sizes, "cell").select("node", "tree", "cell", "rows", grows.alias("grows")).checkpoint()
        depth += 1


def _first_shared(leaf: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two nodes have no smaller leaf in common; rows are the leaves of a node, padded with ``leaf``."""
    shared = np.zeros(len(a), dtype=bool)
    for i in range(a.shape[1]):
        column = a[:, i : i + 1]
        shared |= ((column < leaf) & (column == b)).any(axis=1)
    return ~shared


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions is connected to by links ``a, b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _close(first: np.ndarray, second: np.ndarray, threshold: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs whose cosine is ``threshold`` or more; each pair once if both sides are the same.

    Single precision settles all pairs but those within its error of the threshold,
    which are computed again in double precision.
    """
    error = (first.shape[1] + 8) * float(np.finfo(np.float32).eps)
    a, b = first.astype(np.float32), second.astype(np.float32)
    rows, columns = TILE
    for top in range(0, len(a), rows):
        for left in range(top // columns * columns if same else 0, len(b), columns):
            cosines = a[top : top + rows] @ b[left : left + columns].T
            found = np.flatnonzero(cosines >= threshold - error)
            i, j = np.divmod(found, cosines.shape[1])
            sure = cosines.ravel()[found] >= threshold + error
            i, j = i + top, j + left
            if same:
                once = i < j
                i, j, sure = i[once], j[once], sure[once]
            unsure = np.flatnonzero(~sure)
            sure[unsure] = np.einsum("ij,ij->i", first[i[unsure]], second[j[unsure]]) >= threshold
            yield i[sure], j[sure]


def _comparer(threshold: float):
    """Compares the vectors of a leaf, or of two of its blocks."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        leaf = group["leaf"][0].as_py()
        order = np.argsort(group["node"].to_numpy(), kind="stable")
        group = group.take(pa.array(order)).combine_chunks()
        nodes, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        units = _units(group["vector"].combine_chunks())
        lists = group["leaves"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        leaves = np.full((len(nodes), int(sizes.max())), leaf)
        leaves[np.arange(leaves.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, root = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
        for i, j in _close(units[first], units[second], threshold, low == high):
            x, y = first[i], second[j]
            if leaves.shape[1] > 1:
                new = _first_shared(leaf, leaves[x], leaves[y])
                x, y = x[new], y[new]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            apart = root[x] != root[y]
            if apart.any():
                # What is connected so far, as one link for each node.
                hung = np.flatnonzero(root != np.arange(len(nodes)))
                root = _roots(len(nodes), np.concatenate([hung, x[apart]]), np.concatenate([root[hung], y[apart]]))
        found = np.flatnonzero(links)
        return pa.table({"node": nodes[found], "links": links[found], "other": nodes[root[found]]})

    return compare


def _links(leaves: DataFrame, nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """``node, links, other`` for each leaf in which a node has links of its own."""
    placed = leaves.groupBy("node").agg(F.collect_set(F.struct("leaf", "rows")).alias("places"))
    placed = placed.join(nodes.select("node", "vector", "copies"), "node").withColumn("leaves", F.col("places.leaf"))
    spread = placed.select("node", "vector", "copies", "leaves", F.explode("places").alias("place"))
    blocks = F.ceil(F.col("place.rows") / block_rows).cast("int")
    spread = spread.withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    # Block b of a leaf meets every block, itself included.
    spread = spread.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = [F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high")]
    spread = spread.select("node", "vector", "copies", "leaves", "block", F.col("place.leaf").alias("leaf"), *met)
    return spread.groupBy("leaf", "low", "high").applyInArrow(_comparer(threshold), "node long, links long, other long")


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str = "label",
    threshold: float = 0.93,
    trees: int = TREES,
    leaf_rows: int = LEAF_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``key, n_links, component_id, kept`` for each row of ``vectors``.

    Two rows link when column ``within`` is equal and not NULL, their vectors have the
    same length, and the cosine is ``threshold`` or more. ``n_links`` counts the other
    rows that a row links with, ``component_id`` is the smallest key reachable by links,
    and ``kept`` marks the row that carries it. Every link found is real; a link may be
    missed if all trees part its two vectors.

    Rows whose vector is NULL, zero or holds NULL, NaN or infinite numbers, and rows
    without a key, link with nothing and are kept. Equal rows link with each other; those
    that also share the smallest key are all kept. Other columns are not read.
    """
    checkpoint_root(vectors.sparkSession)
    comparable = usable(F.col(vector)) & F.col(within).isNotNull() & F.col(key).isNotNull()
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.struct(F.col(within), F.size(vector)).alias("comparable"), comparable.alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("comparable", "vector")))
    nodes = rows.filter("usable").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("least"), F.first("vector").alias("vector"), F.first("comparable").alias("comparable")
    ).checkpoint()
    margin = SPILL * float(np.sqrt(2 - 2 * threshold))
    links = _links(_leaves(nodes, margin, trees, leaf_rows), nodes, threshold, block_rows).checkpoint()
    roots = connected(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    answers = nodes.select("node", "copies", "least").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    answers = answers.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = answers.groupBy("root").agg(F.min("least").alias("component"))
    answers = answers.join(least, "root").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component")
    found = rows.select("id", "node").join(answers, "node", "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(key),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
