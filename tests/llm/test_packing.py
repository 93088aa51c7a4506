"""Test that sequence packing is lossless and orders documents along the Hilbert curve."""

import os
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from heftcast.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tests.llm.brute_force import group_and_sort
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    build_corpus_with_edge_cases,
)
from tests.support import assert_same_rows, collect_as_dicts


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(rows):
    return np.frombuffer(b"".join(row["ids"] for row in rows), "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_round_trip_documents_and_fill_sequences(spark, name):
    docs, texts = build_corpus_with_edge_cases(
        spark, {n: f"It's {generate_text(n, 9 * n)}, 1984." for n in range(20)}
    )
    chunks_df = pack_documents(
        docs, get_tokenizer_path(name), end_id=2, sequence_length=500
    )
    rows = collect_as_dicts(chunks_df)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    by_document = group_and_sort(rows, "doc_id", "start")
    assert by_document.keys() == texts.keys()
    for doc_id, chunks in by_document.items():
        expected = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        assert unpack_token_ids(chunks) == expected and {
            row["doc_tokens"] for row in chunks
        } == {len(expected)}
        assert all(a["start"] + a["length"] == b["start"] for a, b in pairwise(chunks))

    by_sequence = group_and_sort(rows, "sequence_id", "offset")
    sequences = assemble_sequences(chunks_df, pad_id=7, sequence_length=500).orderBy(
        "sequence_id"
    )
    *full_sequences, last_sequence = sequences = collect_as_dicts(sequences)
    assert {row["n_tokens"] for row in full_sequences} == {500} and last_sequence[
        "sequence_id"
    ] == len(full_sequences)
    for sequence in sequences:
        chunks = by_sequence[sequence["sequence_id"]]
        assert (
            sequence["offsets"]
            == np.cumsum([0] + [row["length"] for row in chunks])[:-1].tolist()
        )
        assert unpack_token_ids([sequence]) == unpack_token_ids(chunks) + [7] * (
            500 - sequence["n_tokens"]
        )


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, nothing_broadcast
):
    texts = {
        n: replace_random_words(generate_text(n % 6, 400), n, 2) for n in range(90)
    }
    results = [
        collect_as_dicts(
            pack_documents(
                documents(spark, texts, num_partitions), get_tokenizer_path(), end_id=2
            )
        )
        for num_partitions in (1, 4)
    ]
    assert_same_rows(*results)
    sorted_chunks = sorted(
        results[0], key=lambda row: (row["sequence_id"], row["offset"])
    )
    assert all(a["curve_key"] <= b["curve_key"] for a, b in pairwise(sorted_chunks))
    assert (
        sum(a["doc_id"] % 6 != b["doc_id"] % 6 for a, b in pairwise(sorted_chunks)) < 20
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    chunks_df = pack_documents(
        documents(spark, dict.fromkeys(range(4))), get_tokenizer_path(), end_id=2
    )
    assert (
        unpack_token_ids(collect_as_dicts(assemble_sequences(chunks_df, pad_id=0)))
        == [2] * 4
    )


def test_empty_corpus_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), get_tokenizer_path(), end_id=2
    ).isEmpty()
