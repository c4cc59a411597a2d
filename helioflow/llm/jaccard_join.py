"""Near-duplicate documents: an exact Jaccard join over sets of word n-grams.

The join is a sparse matrix product, documents by n-grams times its transpose, in
which only blocks that can hold a pair above the threshold are computed:

1. Documents with equal sets become one node.
2. N-grams are ranked by how many documents hold them. Two sets can only reach the
   threshold if they share some of their first, rarest n-grams (how many follows
   from their sizes), so only those columns are dealt out. Overlaps are added up, and
   pairs below their bound go; the others join nodes into candidate groups.
3. Each group's rows meet in blocks of bounded size, where overlap counts are added up
   column block by column block, and pairs that can no longer reach their bound go.

Nothing is dropped: the ranking only decides how much work is saved. Sets are compared
by 64-bit hashes of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioflow.llm.columns import unused_name
from helioflow.llm.components import connected
from helioflow.llm.packing import counted, edges_of, gathered, place_of
from helioflow.llm.words import SPACED, Words, in_portions, mix, windows
from helioflow.session import checkpoint_root

SHINGLE = 5
#: N-grams in fewer documents than this all rank as rare.
FREQUENT = 8
#: Most frequent n-grams whose rank is sent to the workers, 12 bytes each.
RANKED = 4_000_000
#: Of its n n-grams, a set must share n / SHARED_OF of the rarest with a partner.
SHARED_OF = 10
#: Pairs are counted in columns of at most so many nodes; larger ones are linked as a whole.
FEW = 16
ENOUGH = 1 << 32
#: Rows and n-grams of one block of the product.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 2_000_000
COLUMNS = 4096
#: Bytes of texts whose n-grams are in memory at once, at some twenty times that size.
PORTION = 4 << 20


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The ascending distinct n-gram hashes of each text."""
    found = Words(texts, SPACED)
    hashes = windows(found.hashes, size)
    for lo, hi in zip(found.first[:-1], found.first[1:], strict=True):
        n = hi - lo
        yield np.unique(hashes[lo : hi - size + 1]) if n >= size else windows(found.hashes[lo:hi], n) if n else hashes[:0]


def _key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    both = np.array([shingles.sum(), len(shingles)], dtype=np.uint64)
    return int(mix(mix(both).sum(keepdims=True)).view(np.int64)[0])


def _distinct_sets(texts: pa.Array, size: int) -> dict[int, np.ndarray]:
    return {_key(s): s for s in _sets(texts, size) if len(s)}


def document_sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``id, n_shingles, node``; node is NULL for documents without words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, most=PORTION):
            sets = [(len(s), _key(s) if len(s) else None) for s in _sets(batch["text"], size)]
            counts, nodes = zip(*sets, strict=True) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), pa.array(nodes, pa.int64())], ["id", "n_shingles", "node"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, n_shingles long, node long")


class _Ranks:
    """Document frequencies of frequent n-grams; all others count as 0."""

    def __init__(self, places: np.ndarray, counts: np.ndarray, parts: int):
        order = np.argsort(places)
        self.places, self.counts, self.parts = places[order], counts[order], parts

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.places):
            return np.zeros(len(hashes), dtype=np.uint32)
        places = place_of(hashes, self.parts)
        at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return np.where(self.places[at] == places, self.counts[at], 0)


def _ranks(docs: DataFrame, text: str, size: int, parts: int) -> _Ranks:
    most = max(1, RANKED // parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, most=PORTION):
            sets = list(_distinct_sets(batch["text"], size).values())
            if sets:
                yield counted(np.concatenate(sets), parts)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, counts = gathered(batches)
        keep = np.flatnonzero(counts >= FREQUENT)
        keep = keep[np.argsort(-counts[keep], kind="stable")[:most]]
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "keys": [keys[keep].tobytes()], "counts": [counts[keep].astype("<u4").tobytes()]})

    schema = "part int, keys binary, counts binary"
    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, schema).repartitionById(parts, "part").mapInArrow(frequent, schema).collect()
    places = [np.frombuffer(r["keys"], "<u4").astype(np.uint64) | np.uint64(r.part << 32) for r in rows]
    counts = [np.frombuffer(r["counts"], "<u4") for r in rows]
    return _Ranks(np.concatenate(places), np.concatenate(counts), parts)


def _runs(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ordered groups: where each starts, and the size of each."""
    first = np.flatnonzero(np.diff(groups, prepend=~groups[:1])) if len(groups) else np.empty(0, np.int64)
    return first, np.diff(first, append=len(groups))


class _Entries(NamedTuple):
    """Entries of the matrix, ordered by column, then node."""

    columns: np.ndarray
    nodes: np.ndarray
    #: How many of its dealt columns a node shares with any partner, at least.
    needs: np.ndarray
    #: Whether the column has many nodes, of which this one may stand for others.
    common: np.ndarray

    @classmethod
    def ordered(cls, *parts: np.ndarray) -> _Entries:
        # Of repeated entries the first stays: one marked common, if any is.
        order = np.lexsort((~parts[3], parts[1], parts[0]))
        entries = cls(*(p[order] for p in parts))
        repeats = (np.diff(entries.columns, prepend=~entries.columns[:1]) == 0) & (np.diff(entries.nodes, prepend=~entries.nodes[:1]) == 0)
        return cls(*(p[~repeats] for p in entries))

    def split(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which entries lie in common columns; of those, the first of each; and its node for all entries."""
        first, sizes = _runs(self.columns)
        if not len(first):
            return self.common, first, self.nodes
        common = np.logical_or.reduceat(self.common, first) | (sizes > FEW)
        return np.repeat(common, sizes), first[common], np.repeat(self.nodes[first], sizes)


def _pairs(entries: _Entries) -> pa.RecordBatch:
    """``a, b, shared, need`` for all nodes that share a column.

    Nodes of common columns are linked through one of them, and count as shared enough.
    """
    common, _, pivots = entries.split()
    star = common & (entries.nodes != pivots)
    few = _Entries(*(p[~common] for p in entries))
    a, b, need = [entries.nodes[star]], [pivots[star]], [np.zeros(int(star.sum()), np.int64)]
    for step in range(1, FEW):
        same = np.flatnonzero(few.columns[step:] == few.columns[:-step]) if len(few.columns) > step else np.empty(0, np.int64)
        if not len(same):
            break
        a.append(few.nodes[same + step])
        b.append(few.nodes[same])
        need.append(np.minimum(few.needs[same], few.needs[same + step]).astype(np.int64))
    a, b, need = np.concatenate(a), np.concatenate(b), np.concatenate(need)
    order = np.lexsort((b, a))
    a, b, need = a[order], b[order], need[order]
    first = np.flatnonzero((np.diff(a, prepend=~a[:1]) != 0) | (np.diff(b, prepend=~b[:1]) != 0))
    shared = np.add.reduceat(np.where(need == 0, ENOUGH, 1), first) if len(first) else first
    return _edges(a[first], b[first], shared, need[first])


def _edges(a: np.ndarray, b: np.ndarray, shared: np.ndarray, need: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (a, b, shared, need)], ["a", "b", "shared", "need"])


def _candidate_edges(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``a, b``: nodes that share enough of their rarest n-grams to reach the threshold.

    If two sets of n reach it, at most n - ceil(percent / 100 * n) n-grams of either are
    missing in the other; so of that many plus ``need`` of its rarest, ``need`` are shared.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = docs.sparkSession.sparkContext.broadcast(_ranks(docs, text, size, parts))
    packed = "part int, columns binary, nodes binary, needs binary, common boolean"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, most=PORTION):
            sets = _distinct_sets(batch["text"], size)
            if not sets:
                continue
            counts = ranks.value.of(np.concatenate(list(sets.values())))
            found: list[tuple] = []
            end = 0
            for node, shingles in sets.items():
                n = len(shingles)
                end += n
                need = max(1, n // SHARED_OF)
                take = n + (-n * percent) // 100 + need
                own = counts[end - n : end]
                first = np.argsort(own, kind="stable")[:take] if own.any() else np.arange(min(take, n))
                found.append((shingles[first], np.full(len(first), node), np.full(len(first), min(need, 65535), np.uint16), own[first] > 0))
            entries = _Entries.ordered(*(np.concatenate(p) for p in zip(*found, strict=True)))
            # Of a common column, one node of this batch goes on for all.
            common, first, pivots = entries.split()
            inner = common & (entries.nodes != pivots)
            if inner.any():
                a, b = np.unique(np.stack([entries.nodes[inner], pivots[inner]]), axis=1)
                yield _packed([int(a[0]) % parts], [b""], [np.stack([a, b]).tobytes()], [b""], [True])
            for kept, is_common in ((np.flatnonzero(~common), False), (first, True)):
                columns = entries.columns[kept]
                at = edges_of(columns, parts)
                spans = [(n, kept[i:j]) for n, (i, j) in enumerate(zip(at[:-1], at[1:], strict=True)) if j > i]
                yield _packed(
                    [n for n, _ in spans],
                    [entries.columns[k].astype("<u4").tobytes() for _, k in spans],
                    [entries.nodes[k].tobytes() for _, k in spans],
                    [entries.needs[k].tobytes() for _, k in spans],
                    [is_common] * len(spans),
                )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.uint16), np.empty(0, bool))]
        for batch in batches:
            for columns, nodes, needs, common in zip(batch["columns"], batch["nodes"], batch["needs"], batch["common"].to_pylist(), strict=True):
                node = np.frombuffer(nodes.as_buffer(), np.int64)
                if not columns.as_buffer().size:
                    a, b = node.reshape(2, -1)
                    yield _edges(a, b, np.full(len(a), ENOUGH), np.zeros(len(a), np.int64))
                else:
                    found.append((np.frombuffer(columns.as_buffer(), "<u4"), node, np.frombuffer(needs.as_buffer(), np.uint16), np.full(len(node), common)))
        yield _pairs(_Entries.ordered(*(np.concatenate(p) for p in zip(*found, strict=True))))

    dealt = docs.select(F.col(text).alias("text")).mapInArrow(deal, packed).repartitionById(parts, "part")
    pairs = dealt.mapInArrow(join, "a long, b long, shared long, need long").groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("need").alias("need"))
    return pairs.filter("shared >= need").select("a", "b")


def _packed(part: list, columns: list, nodes: list, needs: list, common: list) -> pa.RecordBatch:
    arrays = [pa.array(part, pa.int32()), *(pa.array(v, pa.binary()) for v in (columns, nodes, needs)), pa.array(common, pa.bool_())]
    return pa.RecordBatch.from_arrays(arrays, ["part", "columns", "nodes", "needs", "common"])


def linked(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """Which sets reach ``percent`` Jaccard similarity with which, as a symmetric matrix.

    ``side``: only pairs with different sides count. The product runs over blocks of
    shared columns; a row leaves when no partner can reach the bound set by their sizes.
    """
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    rows, column = rows[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    # overlap >= percent/100 * union, in whole numbers
    need = -(-percent * np.add.outer(sizes, sizes) // (100 + percent))
    left = np.bincount(rows, minlength=len(sets))
    alive = need <= np.minimum.outer(left, left)
    np.fill_diagonal(alive, False)
    if side is not None:
        alive &= side[:, None] != side[None, :]
    overlap = np.zeros(need.shape, dtype=np.int64)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        live = np.flatnonzero(alive.any(axis=1))
        if not len(live):
            break
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), dtype=np.float32)
        block[rows[lo:hi], column[lo:hi] - start] = 1
        left = left - np.bincount(rows[lo:hi], minlength=len(sets))
        part = block[live]
        overlap[np.ix_(live, live)] += (part @ part.T).astype(np.int64)
        alive &= overlap + np.minimum.outer(left, left) >= need
    return alive


def _links(table: pa.Table, percent: int) -> pa.Table:
    """``a, b, links``: each linked node, the smallest node it reaches here, and its links."""
    groups = np.array(table["group"].to_pylist(), dtype=np.int64)
    nodes = np.array(table["node"].to_pylist(), dtype=np.int64)
    sides = np.array(table["side"].to_pylist(), dtype=np.int64)
    order = np.lexsort((nodes, groups))
    repeats = np.concatenate([[False], (np.diff(groups[order]) == 0) & (np.diff(nodes[order]) == 0)])
    order = order[~repeats]
    out: list[tuple[int, int, int]] = []
    for members in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        if len(members) < 2:
            continue
        sets = [np.frombuffer(table["shingles"][int(i)].as_buffer(), np.uint64) for i in members]
        across = table["across"][int(members[0])].as_py()
        matrix = linked(sets, percent, sides[members] if across else None)
        label = np.arange(len(members))
        while True:
            lower = np.minimum(label, np.where(matrix, label[None, :], len(label)).min(axis=1))
            if (lower == label).all():
                break
            label = lower
        degree = matrix.sum(axis=1)
        out += [(int(nodes[members[i]]), int(nodes[members[label[i]]]), int(degree[i])) for i in np.flatnonzero(degree)]
    a, b, links = zip(*out, strict=True) if out else ((), (), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(links, pa.int64())})


def _product(docs: DataFrame, members: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Links inside candidate groups. ``members``: ``id, node, n_shingles, root``, one row per node."""
    groups = members.groupBy("root").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("cells"))
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("cells") / BLOCK_SHINGLES)).cast("int")
    total = groups.agg(F.sum("cells")).first()[0] or 0
    # Small groups share tasks; those of a large group go to a task for each pair of its blocks.
    shared = F.pmod(F.xxhash64("root"), F.lit(-(-total // BLOCK_SHINGLES) + 1))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(groups.select("root", blocks.alias("blocks")), "root").withColumn("side", side)
    wanted = placed.select(F.col("id").alias("_id"), F.col("node").alias("_node"), "root", "blocks", "side", F.when(F.col("blocks") == 1, shared).otherwise(F.col("root")).alias("task"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_portions(batches, most=PORTION):
            kept = [(i, s.tobytes()) for i, (s, node) in enumerate(zip(_sets(batch["text"], size), batch["node"].to_pylist(), strict=True)) if len(s) and _key(s) == node]
            rows = batch.select(["node", "group", "blocks", "side", "task"]).take(pa.array([i for i, _ in kept], pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([s for _, s in kept], pa.binary())], [*rows.schema.names, "shingles"])

    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("text")).join(wanted.hint("shuffle_hash"), "_id")
    packed = texts.select("text", F.col("_node").alias("node"), F.col("root").alias("group"), "blocks", "side", "task").mapInArrow(
        pack, "node long, group long, blocks int, side int, task long, shingles binary"
    )
    pairs = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "group", "side", "task", "shingles",
        F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), (F.col("other") != F.col("side")).alias("across"),
    )
    return pairs.groupBy("task", "i", "j").applyInArrow(lambda table: _links(table, percent), "a long, b long, links long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id, n_links`` for every document.

    A document's set holds its distinct runs of ``size`` words (A-Z lower-cased, cut at
    white space), or all its words as one run if it has fewer. Documents link when
    their sets' intersection is at least ``percent`` of the union; ``component_id`` is the
    smallest key reachable over links, the document's own included. ``n_links`` counts
    the different sets that the document's set links with. NULL, empty and blank texts
    have an empty set and link with nothing. Rows that share a key are compared one by
    one; rows without a key take part through equal texts only.
    """
    checkpoint_root(docs.sparkSession)
    sets = document_sets(docs, key, text, size).checkpoint()
    nodes = sets.filter("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"))
    groups = connected(_candidate_edges(docs, text, size, percent))
    groups = groups.union(groups.select("root", "root").distinct())
    members = nodes.join(groups, "node").checkpoint()
    links = _product(docs, members, key, text, size, percent).checkpoint()
    roots = connected(links)
    # Linked nodes only: all others are their own component.
    degree = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    joined = members.drop("root").join(degree, "node").join(roots, "node", "left").select("node", "id", "n_links", F.coalesce("root", "node").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("id").alias("linked_id"))
    joined = joined.join(smallest, "root").select("node", "linked_id", "n_links")
    classes = nodes.join(joined, "node", "left").select("node", F.coalesce("linked_id", "id").alias("class_id"), "n_links")
    return sets.join(classes, "node", "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest key.

    Rows are told apart by key and text, so a row that shares its key with a duplicate
    stays, and of rows that share both one stays. Rows without a key and documents
    without words all stay.
    """
    row = unused_name(docs, "row")
    told = docs.withColumn(row, F.when(F.col(key).isNotNull(), F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))))
    classes = near_duplicates(told, row, text, size, percent).filter((F.col("n_shingles") > 0) & F.col(row).isNotNull())
    kept = told.join(classes.filter(F.col("component_id") < F.col(row)).select(row).distinct(), row, "left_anti")
    repeated = classes.groupBy(row).agg(F.count("*").alias("rows")).filter("rows > 1").select(row)
    if not repeated.isEmpty():
        kept = kept.join(repeated, row, "left_anti").unionByName(kept.join(repeated, row, "left_semi").dropDuplicates([row]))
    return kept.select(*docs.columns)
