"""Queries that run each corpus operator on a full stored table with production settings.

The data directory contains the Parquet tables `documents` (`doc_id`, `text`), `labels` (`doc_id`,
`quality`), `benchmark` (`item_id`, `text`), `embeddings` (`vec_id`, `embedding`), `pages`
(`page_id`, `url`) and `url_labels` (`url`, `blocked`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from heftcast.llm.decontamination import flag_contaminated
from heftcast.llm.frames import assign_fold
from heftcast.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from heftcast.llm.language_model import fit_language_model, score_documents
from heftcast.llm.line_templates import drop_template_lines
from heftcast.llm.packing import pack_documents
from heftcast.llm.pivot_search import build_index, quantize, search
from heftcast.llm.quality import QualityModel, fit_quality_model, score_quality
from heftcast.llm.repeated_spans import remove_repeated_spans
from heftcast.llm.surrogates import replace_personal_data
from heftcast.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls

NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_ID = 2
QUERY_SAMPLE_INTERVAL = 100
SURROGATE_KEY_SETTING = "spark.heftcast.surrogates.secret"
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained without the `held_out` fold."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold("doc_id", NUM_FOLDS) == 1
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked, training on the stored URL labels."""
    return compute_url_verdicts(
        *(read_table(spark, data_dir, name) for name in ("pages", "url_labels"))
    )


def compute_url_verdicts(pages: DataFrame, url_labels: DataFrame) -> DataFrame:
    """Classify pages by `URL_RULES`, falling back to a model fitted on `url_labels`."""
    return classify_urls(pages, fit_url_model(url_labels), URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with personal data replaced by surrogate values.

    The key is read from the session config `spark.heftcast.surrogates.secret`. The default is
    public and only suitable for testing: anyone with the key can verify guesses of the original
    values.
    """
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, "public trial key")
    return replace_personal_data(read_table(spark, data_dir, "documents"), secret_key)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, dropping lines whose template recurs across documents."""
    return drop_template_lines(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of every 100th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    pieces = pack_with_production_tokenizer(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_with_production_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the production tokenizer, loaded from `$TOKENIZER_DIR` by default."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        docs, os.path.join(resolved_dir, TOKENIZER_FILENAME), end_id=END_ID
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a hash of the remainder."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.9)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality model trained without the `held_out` fold's labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_model_from_stored_labels(spark, data_dir)).select(
        "doc_id",
        (assign_fold("doc_id", NUM_FOLDS) == 0).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def fit_model_from_stored_labels(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the stored labels, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        assign_fold("doc_id", NUM_FOLDS) != 0
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)
