"""Ranked lexical search, term at a time with a limited set of accumulators.

A task holds the postings of one portion of the documents. For each search it takes the
terms from the rarest on and adds their weights up, one accumulator for each document.
Once the terms still to come cannot lift a new document to the k-th best sum reached so
far, no accumulator is added; those that exist are still brought up to their exact score.
The best of all portions are then ranked together.

Scores are integers, so they do not depend on how the documents are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioflow.llm.words import ALPHANUMERIC, Words, in_portions

#: Distinct terms of the searches that are sent to the workers at once, about 20 bytes each.
BLOCK_TERMS = 2_000_000


class _Searches(NamedTuple):
    """Searches by number, and the terms of all of them by ascending hash."""

    terms: np.ndarray
    #: For each search, the places of its terms in ``terms``.
    asked: list[np.ndarray]


class _Postings:
    """Where the terms of some searches occur in a portion of the documents."""

    def __init__(self, texts: pa.Array, terms: np.ndarray):
        words = Words(texts, ALPHANUMERIC)
        #: Terms of each document, with repeats.
        self.lengths = words.counts.astype(np.int64)
        doc = np.repeat(np.arange(len(words)), words.counts)
        at = np.minimum(np.searchsorted(terms, words.hashes), max(0, len(terms) - 1))
        known = terms[at] == words.hashes if len(terms) else np.zeros(len(at), dtype=bool)
        pairs, self.times = np.unique(at[known] * len(words) + doc[known], return_counts=True)
        self.docs = pairs % max(1, len(words))
        #: Postings of term t: edges[t] to edges[t + 1].
        self.edges = np.searchsorted(pairs, np.arange(len(terms) + 1) * len(words))


def _statistics(texts: DataFrame, searches) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each asked term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = searches.value.terms
        filled = total = 0
        held = np.zeros(len(terms), dtype=np.int64)
        for batch in in_portions(batches):
            postings = _Postings(batch["text"], terms)
            filled += int((postings.lengths > 0).sum())
            total += int(postings.lengths.sum())
            held += np.diff(postings.edges)
        some = np.flatnonzero(held)
        ids, counts = np.concatenate([[-2, -1], some]), np.concatenate([[filled, total], held[some]])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64())], ["term", "n"])

    summed = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(searches.value.terms) + 2, dtype=np.int64)
    held[summed["term"].to_numpy() + 2] = summed["n"].to_numpy()
    return int(held[0]), int(held[1]), held[2:]


def _best(asked: np.ndarray, weights: np.ndarray, postings: _Postings, norm: np.ndarray, place: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents for one search and their exact scores; ``place`` settles ties."""
    gains = []
    for term in asked:
        span = slice(postings.edges[term], postings.edges[term + 1])
        docs, times = postings.docs[span], postings.times[span]
        if len(docs):
            gains.append((docs, weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[docs]))))
    gains.sort(key=lambda g: len(g[0]))
    bounds = np.cumsum([0, *(int(gain.max()) for _, gain in reversed(gains))])[::-1]
    sums = np.zeros(len(norm), dtype=np.int64)
    open_to_new, exists = True, np.zeros(len(norm), dtype=bool)
    for (docs, gain), bound in zip(gains, bounds, strict=False):
        if open_to_new:
            reached = sums[exists]
            # Equal sums could still win by their key, so only a smaller bound closes the set.
            open_to_new = len(reached) < k or bound >= np.partition(reached, -k)[-k]
        if open_to_new:
            exists[docs] = True
            sums[docs] += gain
        else:
            held = exists[docs]
            sums[docs[held]] += gain[held]
    found = np.flatnonzero(sums > 0)
    if len(found) > k:
        found = found[np.lexsort((place[found], -sums[found]))[:k]]
    return found, sums[found]


def _search(docs: DataFrame, searches, k: int) -> DataFrame:
    """``search, key, score`` of the best of each portion; ``docs`` has columns ``key, text``."""
    filled, total, held = _statistics(docs.select("text"), searches)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(h) + 1))) for h in held], dtype=np.int64)
    known = docs.sparkSession.sparkContext.broadcast(weights)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, asked = searches.value
        for batch in in_portions(batches):
            postings = _Postings(batch["text"], terms)
            norm = 50 + 50 * postings.lengths * filled // max(1, total)
            place = np.argsort(pc.array_sort_indices(batch["key"], null_placement="at_start").to_numpy())
            for number, wanted in enumerate(asked):
                rows, scores = _best(wanted, known.value, postings, norm, place, k)
                if len(rows):
                    columns = [pa.array(np.full(len(rows), number), pa.int64()), batch["key"].take(pa.array(rows)), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, ["search", "key", "score"])

    key = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(find, f"search long, key {key}, score long")


def _load(items: DataFrame) -> tuple[list, _Searches]:
    """The ids of some searches, and their distinct terms."""
    table = items.toArrow()
    words = Words(table["text"], ALPHANUMERIC)
    terms = np.unique(words.hashes)
    spans = zip(words.first[:-1], words.first[1:], strict=True)
    return table["id"].to_pylist(), _Searches(terms, [np.searchsorted(terms, np.unique(words.hashes[a:b])) for a, b in spans])


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """``item, rank, key, score``: the ``k`` best documents for the text of each row of ``items``.

    Terms are runs of letters, digits and characters beyond ASCII, with only A-Z
    lower-cased. A document scores above 0 if it shares a term that not every document
    holds. The score grows with rare terms and, ever more slowly, with their repeats, and
    falls with the document's length. Equal scores rank by ascending key.

    NULL and empty texts find nothing and are never found, and leave the statistics alone.
    Repeated rows of ``items`` are searched once; an id with several texts has a ranking
    for each. Repeated documents rank one behind the other. Searches go to the workers in
    blocks of at most about ``block_terms`` terms. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = items.select(F.col(item).alias("id"), F.col(item_text).alias("text")).filter(F.octet_length("text") > 0).distinct()
    # A term has one byte at least and one between it and the next.
    size = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    blocks = math.ceil(size / block_terms) or 1
    found = []
    for block in range(blocks):
        ids, searches = _load(items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block))
        best = _search(docs, spark.sparkContext.broadcast(searches), k)
        order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc("key"))
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(ids)), f"search long, id {items.schema['id'].dataType.simpleString()}")
        found.append(best.join(F.broadcast(names), "search").select(F.col("id").alias(item), "rank", F.col("key").alias(key), "score"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
