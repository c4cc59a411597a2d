"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, the documents that the stage before it left and
the folder of the corpus tables, and returns a DataFrame. ``run`` writes what each stage
returns and reads it again for the next, so a failure repeats one stage at most. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.llm.byte_pairs import byte_pair_columns
from helioflow.llm.decontamination import decontaminated
from helioflow.llm.jaccard_join import one_per_group
from helioflow.llm.queries import table, tokenizer_file
from helioflow.llm.secret_scans import redacted
from helioflow.llm.toxicity import toxicity_scorer
from helioflow.session import bound_arrow_batches, ship_library, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic, learned from the table of labels."""
    ship_library(spark)
    bound_arrow_batches(spark)
    score = toxicity_scorer(docs, table(spark, sf_dir, "labels"))
    return docs.filter(score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near-duplicates."""
    ship_library(spark)
    bound_arrow_batches(spark)
    return one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more occurs in the benchmark."""
    ship_library(spark)
    bound_arrow_batches(spark)
    return decontaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts and brings ``n_chars`` up to date; every document stays."""
    masked = redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text (little-endian unsigned 32-bit integers), and whether they decode to it."""
    ship_library(spark)
    bound_arrow_batches(spark)
    round_trip = byte_pair_columns(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")).round_trip
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "lang", "source", text.alias("text"), round_trip("text").alias("bpe"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("bpe.ids") / 4).cast("long").alias("n_tokens"),
        "bpe.ids",
        (F.col("bpe.decoded") == F.encode("text", "UTF-8")).alias("decodes"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns what the last one wrote."""
    docs = table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
