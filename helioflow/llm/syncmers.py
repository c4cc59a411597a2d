"""Document fingerprints from closed syncmers, in DataFrame functions only.

A closed syncmer is a run of tokens whose smallest inner run (by hash) is its first or
its last one. Whether a run is chosen depends on its own tokens alone, so two texts
choose the same anchors wherever they agree, whatever surrounds the passage. A
fingerprint keeps every anchor whose hash lies below a fixed bound, and where it first
occurs, so it grows with the text; short texts fill up with their next smallest hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens: words, cut into pieces of 16 characters, and single characters of scripts
#: written without spaces.
TOKEN = r"[\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF]|[^\s\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF]{1,16}"
#: Anchors kept of a text with few hashes below the bound, if it has so many.
FEWEST = 32
#: An anchor is a packed number: 39 bits of hash, then 24 bits of relative position.
_PLACES = 1 << 24
#: Every anchor with a hash below this one is kept: one in sixteen.
BOUND = 1 << 35
#: Shared anchors count only if they moved by at most this share of the text.
MOST_SHIFT = 0.25


def anchors(text: Column | str) -> Column:
    """The packed anchors of a text, by hash: all below BOUND, and at least FEWEST if there are so many.

    A text without any, of at most three tokens, is one anchor as a whole. NULL and
    empty texts have none.
    """
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def chosen(hashes: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            middle, last = F.get(hashes, i + 1), F.get(hashes, i + 2)
            edge = last.isNotNull() & ((first <= middle) | (last <= middle))
            return F.when(edge, _packed(F.xxhash64(first, middle, last), i / F.size(hashes) * _PLACES))

        return F.array_compact(F.transform(hashes, anchor))

    def or_whole(found: Column) -> Column:
        whole = F.when(column != "", F.array(_packed(F.xxhash64(column), F.lit(0)))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(found) > 0, found).otherwise(whole)

    hashes = F.transform(F.regexp_extract_all(column, F.lit(TOKEN), F.lit(0)), lambda token: F.xxhash64(token))
    return _once(_once(F.sort_array(_once(_once(hashes, chosen), or_whole)), _firsts), _kept)


def _firsts(ordered: Column) -> Column:
    """The first of each hash in sorted anchors."""
    return F.filter(ordered, lambda x, i: (i == 0) | (_hash(x) != _hash(F.get(ordered, i - 1))))


def _kept(ordered: Column) -> Column:
    below = F.size(F.filter(ordered, lambda x: _hash(x) < BOUND))
    return F.slice(ordered, F.lit(1), F.greatest(F.lit(FEWEST), below))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _packed(run: Column, place: Column) -> Column:
    return F.shiftrightunsigned(run, 25) * _PLACES + place.cast("long")


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, 24)


def fingerprint(packed: Column | str) -> Column:
    """Anchors as text, 16 hexadecimal digits each."""
    return F.array_join(F.transform(packed, lambda a: F.lpad(F.lower(F.hex(a)), 16, "0")), "")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of anchors that two texts have in common, from 0 to 1.

    Of the hashes that a fingerprint of both together would keep, those count that both
    have at about the same place. Two texts without anchors are alike.
    """
    left, right = (F.col(a) if isinstance(a, str) else a for a in (left, right))
    shift = int(_PLACES * MOST_SHIFT)

    def share(merged: Column) -> Column:
        # Each side has a hash once, so common ones are neighbours.
        def common(last: Column) -> Column:
            return F.filter(merged, lambda x, i: (_hash(x) <= last) & (_hash(x) == _hash(F.get(merged, i - 1))) & (x - F.get(merged, i - 1) <= shift))

        return _once(_kept(_firsts(merged)), lambda all_kept: F.size(_once(_hash(F.element_at(all_kept, -1)), common)) / F.size(all_kept))

    return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(_once(F.sort_array(F.concat(left, right)), share))


def with_next_text(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row that follows by ``key``; the first follows the last.

    Rows are dealt to ranges of keys and ordered inside each; the first row of every
    range also visits the range before it. NULL keys come first, and rows that share a
    key are ordered by their text.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    bounds = docs.select(order.cast("double").alias("k")).approxQuantile("k", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<double>")
    placed = docs.withColumns({"_order": order, "_range": F.size(F.filter(edges, lambda b: b < order.cast("double"))), "_visits": F.lit(False)})
    firsts = [tuple(r) for r in placed.groupBy("_range").agg(F.min("_order")).sort("_range").collect()]
    before = {first: firsts[n - 1][0] for n, (_, first) in enumerate(firsts)}
    if not before:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    pairs = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    visitors = placed.filter(F.col("_order").isin(list(before))).withColumns({"_range": pairs[F.col("_order")], "_visits": F.lit(True)})
    window = "partition by _range order by _visits, _order, " + ", ".join(f"xxhash64({c})" for c in columns)
    following = placed.union(visitors).withColumns({f"next_{c}": F.expr(f"lead({c}) over ({window})") for c in columns})
    return following.filter("not _visits").drop("_order", "_range", "_visits")
