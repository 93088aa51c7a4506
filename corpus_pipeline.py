"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the documents output by the previous stage, and the data directory.
All stages except the last preserve their input columns, including any extra ones. Rows with a null
`doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the row with the maximum
`text` value. Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, struct, when

from heftcast.llm.decontamination import find_leaks
from heftcast.llm.frames import join_on_doc_id, deduplicate_by_key
from heftcast.llm.jaccard_join import cluster_near_duplicates
from heftcast.llm.line_templates import find_recurring_lines, remove_lines
from heftcast.llm.quality import score_quality
from heftcast.llm.queries import (
    QUALITY_THRESHOLD,
    pack_with_production_tokenizer,
    read_table,
    fit_model_from_stored_labels,
)
from heftcast.session import build_session
from heftcast.sources.workspace import Output, Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the line classifier scores below `QUALITY_THRESHOLD`."""
    docs = _deduplicate_docs(docs)
    scores = score_quality(docs, fit_model_from_stored_labels(spark, sf_dir))
    return _exclude_docs(docs, scores.filter(col("score") < QUALITY_THRESHOLD))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching a recurring template and drop documents left blank as a result."""
    docs = _deduplicate_docs(docs)
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = join_on_doc_id(rows, find_recurring_lines(docs), "left")
    rows = rows.withColumn("text", remove_lines(col("row.text"), col("dropped")))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", text_length)
    is_unchanged = isnull("dropped")
    rows = rows.filter(is_unchanged | col("text").rlike(r"\S"))
    return rows.withColumn(
        "row", when(~is_unchanged, updated_row).otherwise(rows.row)
    ).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest `doc_id` in each cluster."""
    docs = _deduplicate_docs(docs)
    return _exclude_docs(
        docs, cluster_near_duplicates(docs).filter(col("component_id") != col("doc_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _deduplicate_docs(docs)
    return _exclude_docs(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences, returning segments with their IDs."""
    return pack_with_production_tokenizer(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: Output = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to `corpus.<stage>`.

    Args:
        output: The output workspace. Defaults to a new directory under `spark.checkpoint.dir`.
    """
    workspace = Workspace.open(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = workspace.replace_table(
            f"corpus.{stage_name}", stage_fn(spark, docs, sf_dir)
        )
    return docs


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text")


def _exclude_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", struct("*").alias("row"))
    return join_on_doc_id(
        rows, rejected_docs.select("doc_id").distinct(), "left_anti"
    ).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for the result of every stage")
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
