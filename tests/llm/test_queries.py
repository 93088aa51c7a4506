"""Test the operators with production settings on realistic sample tables."""

import hashlib
import zlib

import pytest

from heftcast.llm import __main__ as command_line
from heftcast.llm import queries
from heftcast.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.llm import brute_force
from tests.llm.corpus import by_id
from tests.support import assert_same_rows, query_duckdb, collect_as_dicts


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] for row in query_duckdb(sample_dir, "FROM documents")
    }


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    rows = by_id(queries.language_model_scores(spark, sample_dir))
    train_ids = [doc_id for doc_id in texts if assign_fold(doc_id) != 1]
    expected = brute_force.unigram_scores(map(texts.get, train_ids), texts)
    assert {row["train_tokens"] for row in rows.values()} == {
        sum(expected[n][0] for n in train_ids)
    }
    for doc_id, (n_tokens, n_known, base_score) in expected.items():
        expected_values = (assign_fold(doc_id) == 1, n_tokens, n_known)
        assert tuple(rows[doc_id].values())[1:4] == expected_values
        assert rows[doc_id]["base_score"] == pytest.approx(base_score)
    held_out = [row for row in rows.values() if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain > 0.2 * sum(row["n_tokens"] for row in held_out)


def test_quality_classifier_has_high_recall_on_held_out_documents(spark, sample_dir):
    rows = by_id(queries.quality_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (assign_fold(doc_id) == 0) for doc_id, row in rows.items()
    )
    for label in (0, 1):
        label_rows = query_duckdb(sample_dir, f"FROM labels WHERE quality = {label}")
        held_out = [
            rows[label_row["doc_id"]]
            for label_row in label_rows
            if assign_fold(label_row["doc_id"]) == 0
        ]
        assert sum(row["predicted"] == label for row in held_out) >= 0.9 * len(held_out)


def test_nearest_embeddings_cli_matches_reference_sql(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["nearest_embeddings", sample_dir, f"{tmp_path}/found"])
    actual = collect_as_dicts(spark.read.parquet(f"{tmp_path}/found"))
    assert_same_rows(actual, query_duckdb(sample_dir, NEAREST_EMBEDDINGS))


def test_repeated_span_report_matches_brute_force(spark, sample_dir, texts):
    rows = by_id(queries.repeated_span_report(spark, sample_dir))
    for doc_id, (spans, retained_bytes) in brute_force.repeated_spans(
        texts, 100
    ).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert tuple(rows[doc_id].values()) == (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            digest,
        )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, texts
):
    def normalize_text(text):
        return "".join(filter(str.isalpha, text.lower()))

    items = [
        normalize_text(row["text"])
        for row in query_duckdb(sample_dir, "FROM benchmark")
    ]
    normalized_texts = {doc_id: normalize_text(text) for doc_id, text in texts.items()}
    rows = by_id(queries.benchmark_contamination(spark, sample_dir))
    flagged_ids = {doc_id for doc_id, row in rows.items() if row["contaminated"]}
    assert flagged_ids and flagged_ids == {
        n
        for n in normalized_texts
        if any(item in normalized_texts[n] for item in items)
    }
