"""Ranked search, tokenizer alignment and vector near-duplicates against plain Python versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioflow.llm import embedding_forest, perfect_hash, ranked_search, tokenizer_alignment
from helioflow.session import checkpoint_root

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 4))) for _ in range(150)]
    plain = [" ".join(draw.choices(words, k=draw.choice([2, 8, 30]))) for _ in range(60)]
    odd = [None, "", "  ", "...", "a  b\n\tc ", "▁x", "漢字 👍 <s> <|endoftext|>", "\0", plain[0], plain[0].upper(), "x" * 5000]
    return plain + odd + [" ".join(draw.choices(words, k=6000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd texts, a repeated row, a row without id, and a column that carries an output's name."""
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    return spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, rank string").repartition(4).persist()


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(docs, items, k):
    """Every document's full score, from the definition."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    filled, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    for item, text in items:
        scores = []
        for doc, found in counted:
            norm = 50 + 50 * sum(found.values()) * filled // max(1, total)
            weights = {w: math.floor(1000 * math.log((2 * filled + 2) / (2 * held[w] + 1))) for w in set(terms(text)) & set(found)}
            scores.append((-sum(w * (10**9 * found[t] // (1000 * found[t] + 20 * norm)) for t, w in weights.items()), -1 if doc is None else doc))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        yield from ((item, n, None if doc < 0 else doc, -score) for n, (score, doc) in enumerate(best, 1))


@pytest.mark.parametrize("block_terms", [ranked_search.BLOCK_TERMS, 40])
def test_search_ranks_like_full_scoring(spark, docs, texts, block_terms):
    items = [(1, texts[2]), (1, texts[3]), (2, texts[4].upper()), (3, None), (4, ""), (5, "unheard 漢字"), (6, texts[-1]), (None, "漢字")]
    frame = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = ranked_search.ranked_search(docs, frame, k=7, block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = ranked([(r.doc_id, r.text) for r in docs.collect()], items, 7)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_search_of_nothing(spark, docs):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked_search(docs.limit(0), items).isEmpty()
    assert ranked_search.ranked_search(docs, items.limit(0)).isEmpty()


def test_perfect_hash_numbers_every_key_once():
    draw = np.random.default_rng(1)
    keys = [np.unique(draw.integers(0, 1 << 63, n).astype(np.uint64)) for n in (1, 0, 5000, 70)]
    sizes, bits = zip(*map(perfect_hash.build, keys), strict=True)
    number = perfect_hash.PerfectHash(list(sizes), np.concatenate(bits))
    parts = np.repeat(np.arange(4), list(map(len, keys)))
    numbers = number(np.concatenate(keys), parts)
    assert sorted(numbers) == list(range(len(parts)))
    # Numbers of a part follow those of the parts before it.
    assert (np.diff(parts[np.argsort(numbers)]) >= 0).all()


def aligned(texts):
    """Rows of the alignment from the tokenizers' own output, token by token."""
    tokenizers = pytest.importorskip("tokenizers")
    sentencepiece = pytest.importorskip("sentencepiece")
    first = tokenizers.Tokenizer.from_file(FIRST)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    pieces = tokenizer_alignment.read_tokenizers(FIRST, SECOND)
    rows, held = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = first.encode(whole.decode(), add_special_tokens=False).ids, second.encode(text or "")
        sides = [[pieces.first_pieces[i] for i in a], [pieces.second_pieces[i] for i in b]]
        if not text or any(b"".join(side) != whole for side in sides):
            rows.append(None)
            continue
        spans = []
        for side in sides:
            ends = np.cumsum(list(map(len, side))).tolist()
            spans.append(list(zip([0, *ends], ends, strict=False)))
        links, j = [], 0
        for i, (low, high) in enumerate(spans[0]):
            while j and spans[1][j][0] > low:
                j -= 1
            while spans[1][j][1] <= low:
                j += 1
            while j < len(b) and spans[1][j][0] < high:
                links.append((a[i], b[j]))
                j += 1
            j -= 1
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = []
        for low, high in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(n) for n, (s, e) in zip(ids, span, strict=True) if low <= s and e <= high) for ids, span in zip((a, b), spans, strict=True)))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        held.update(set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for row in rows:
        if row is None:
            yield (0, 0, 0, 0, "", 0, 0)
        else:
            links = row[3]
            yield (*row[:3], len(links), row[4], sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))


@pytest.mark.parametrize("block_bytes", [tokenizer_alignment.BLOCK_BYTES, 4000])
def test_alignment_matches_token_spans(docs, block_bytes):
    texts = docs.withColumn("alignment", F.lit("clash")).withColumn("others", F.col("text")).withColumn("row", F.col("text"))
    found = tokenizer_alignment.with_alignment(texts, tokenizer_alignment.read_tokenizers(FIRST, SECOND), block_bytes=block_bytes)
    assert found.columns == ["doc_id", "rank", "others", "row", "alignment"]
    rows = docs.collect()
    want = [(r.doc_id, *values) for r, values in zip(rows, aligned(r.text for r in rows), strict=True)]
    assert sorted(((r.doc_id, *r.alignment) for r in found.collect()), key=repr) == sorted(want, key=repr)


def test_alignment_of_nothing(docs):
    assert tokenizer_alignment.with_alignment(docs.limit(0), tokenizer_alignment.read_tokenizers(FIRST, SECOND)).isEmpty()


def neighbours(rows, threshold):
    """Links and components of ``(id, vector, label)`` rows by comparing every pair."""
    good = [v is not None and None not in v and np.isfinite(v).all() and np.any(v) and y is not None and i is not None for i, v, y in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for i, (_, v, y) in enumerate(rows):
        for j in range(i):
            if good[i] and good[j] and y == rows[j][2] and len(v) == len(rows[j][1]) and np.dot(v, rows[j][1]) >= threshold * np.linalg.norm(v) * np.linalg.norm(rows[j][1]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) if good[r] else rows[r][0] for r in set(root)}
    return sorted(((rows[i][0], links[i], least[root[i]]) for i in range(len(rows))), key=repr)


@pytest.fixture(scope="module")
def vectors():
    """Scattered vectors, near copies of some, a dense heap, and odd rows."""
    draw = np.random.default_rng(7)
    base = draw.standard_normal((300, 16))
    near = base[:60] + draw.standard_normal((60, 16)) * 0.2
    heap = draw.standard_normal(16) + draw.standard_normal((150, 16)) * 0.02
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near, heap]))]
    rows += [(i + 1000, rows[3][1], 1) for i in range(20)]
    bad = [None, [0.0] * 16, [1.0, None], [float("nan")] * 2, [float("inf"), 1.0], []]
    rows += [(2000 + i, v, 1) for i, v in enumerate(bad)]
    return rows + [(3000, rows[3][1], None), (None, rows[3][1], 1), (3, rows[3][1], 1), (3001, [1.0, 2.0], 1), (3002, [2.0, 4.0], 1)]


@pytest.mark.parametrize("leaf_rows", [embedding_forest.LEAF_ROWS, 40])
def test_vector_links_match_all_pairs(spark, vectors, leaf_rows):
    frame = spark.createDataFrame([(*r, "x") for r in vectors], "vec_id long, embedding array<float>, label int, node string").repartition(3)
    found = embedding_forest.near_duplicate_vectors(frame, leaf_rows=leaf_rows, block_rows=64)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    have, want = found.collect(), neighbours(vectors, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id or r.vec_id is None) for r in have)
    total = sum(w[1] for w in want)
    if leaf_rows > len(vectors):
        assert sorted(((r.vec_id, r.n_links, r.component_id) for r in have), key=repr) == want
    # Trees this deep for so few vectors miss a pair now and then, and never invent one.
    assert 0.98 * total <= sum(r.n_links for r in have) <= total


def test_vectors_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_forest.near_duplicate_vectors(frame).isEmpty()


def test_small_groups_of_vectors_are_one_leaf(spark):
    checkpoint_root(spark)
    vector, comparable = F.array(F.cos("id"), F.sin("id")), F.struct(F.lit(1), F.lit(2))
    nodes = spark.range(300).select(F.col("id").alias("node"), vector.alias("vector"), comparable.alias("comparable"))
    assert embedding_forest._leaves(nodes, 0.1, trees=4, leaf_rows=100).count() == 300
    assert embedding_forest._leaves(nodes, 0.1, trees=4, leaf_rows=50).count() >= 1200
