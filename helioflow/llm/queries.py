"""One ready-made job per operator over a folder of corpus tables.

Each takes ``(spark, sf_dir)`` and works on the whole tables: ``documents`` (doc_id, text,
lang, source, n_chars), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding, label). Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.llm import (
    byte_pairs,
    decontamination,
    embedding_forest,
    jaccard_join,
    language_model,
    quality_rules,
    ranked_search,
    secret_scans,
    syncmers,
    token_counts,
    token_files,
    tokenizer_alignment,
    toxicity,
)
from helioflow.llm.labelled import held_out
from helioflow.session import ship_library, work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of every text by the multilingual byte-level vocabulary, decoded again, as digests."""
    ship_library(spark)
    round_trip = byte_pairs.byte_pair_columns(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")).round_trip
    docs = table(spark, sf_dir, "documents").select("doc_id", round_trip("text").alias("bpe"))
    return docs.select(
        "doc_id",
        (F.octet_length("bpe.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2("bpe.decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and whether it is contaminated."""
    ship_library(spark)
    found = decontamination.with_contamination(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        decontamination.hit_words("contamination").alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("contamination").alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every text and of the text with its last quarter taken from the next document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = syncmers.with_next_text(docs.withColumn("anchors", syncmers.anchors("text")), "doc_id", ["text", "anchors"])
    n_chars = F.length("text")
    replaced = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - replaced), F.substring("next_text", F.lit(1), replaced))
    docs = docs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "anchors", "next_anchors")
    docs = docs.withColumn("edited_anchors", syncmers.anchors("edited"))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint("anchors").alias("fingerprint"),
        syncmers.fingerprint("edited_anchors").alias("edited_fingerprint"),
        syncmers.likeness("anchors", "edited_anchors").alias("near_edited"),
        syncmers.likeness("anchors", "next_anchors").alias("near_next"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by sets of five-word runs."""
    ship_library(spark)
    return jaccard_join.near_duplicates(table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every text, and which texts exceed a context of 2048 tokens."""
    ship_library(spark)
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all token ids as compressed files in document order and reads them back."""
    ship_library(spark)
    path = work_dir(spark, "token-files") + "/ids"
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every text: counts by known format, their places, and all reported places."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    found = secret_scans.with_secrets(docs)
    known = F.filter("secrets", lambda s: s["rank"] < len(secret_scans.KNOWN))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(form.kind) for form in secret_scans.KNOWN],
        F.sha2(secret_scans.listing(known), 256).alias("base_sha256"),
        secret_scans.listing("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every text, learned from the labels of two thirds of the documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    kept_back = held_out("doc_id", 3, 1)
    score = quality_rules.quality_scorer(docs, table(spark, sf_dir, "labels").filter(~kept_back))
    return score(docs).select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every text, learned from the labels of four fifths of the documents."""
    ship_library(spark)
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    kept_back = held_out("doc_id", 5, 0)
    score = toxicity.toxicity_scorer(docs, table(spark, sf_dir, "labels").filter(~kept_back))
    scored = docs.select("doc_id", kept_back.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every text by a model of six sevenths of the documents."""
    ship_library(spark)
    kept_back = held_out("doc_id", 7, 2)
    scored = language_model.with_scores(table(spark, sf_dir, "documents").select("doc_id", "text"), ~kept_back)
    fields = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", kept_back.alias("held_out"), *[f"lm.{f}" for f in fields])


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best, to find its sources and paraphrases."""
    ship_library(spark)
    return ranked_search.ranked_search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), k=50)


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every text, to carry a model from one to the other."""
    ship_library(spark)
    tokenizers = tokenizer_alignment.read_tokenizers(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    found = tokenizer_alignment.with_alignment(table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizers)
    fields = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return found.select("doc_id", *[f"alignment.{f}" for f in fields])


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates among the vectors of each label, and the one to keep of each group."""
    ship_library(spark)
    return embedding_forest.near_duplicate_vectors(table(spark, sf_dir, "embeddings"))
