"""End-to-end pipeline tests with one case per stage, edge-case rows and column name collisions."""

from pathlib import Path

import pytest

import corpus_pipeline
from heftcast.llm.frames import ScratchStorage
from heftcast.session import create_local_df
from heftcast.sources.workspace import Workspace
from tests.llm.corpus import (
    by_id,
    replace_random_words,
    generate_text,
    build_corpus_with_edge_cases,
)
from tests.llm.test_quality import (
    LABELS_SCHEMA,
    make_low_quality_text,
    make_high_quality_text,
)

FOOTER = "Thanks for reading, and please come again."
ARTICLE = f"{generate_text('article', 300).capitalize()}."
ITEM = f"{generate_text('item', 20).capitalize()}."
LOW_QUALITY_IDS = range(0, 100, 5)
TEXTS = {
    n: make_low_quality_text(n) if n in LOW_QUALITY_IDS else make_high_quality_text(n)
    for n in range(100)
}
TEXTS |= {n: f"{make_high_quality_text(n)}\n{FOOTER}" for n in range(100, 108)} | {
    108: FOOTER
}
TEXTS |= {
    110: ARTICLE,
    111: ARTICLE,
    112: replace_random_words(ARTICLE, 0, 2),
    120: f"{make_high_quality_text(123)}\n{ITEM}",
}


def write_tables(spark, data_dir, docs):
    labels_df = create_local_df(
        spark, [(n, int(n not in LOW_QUALITY_IDS)) for n in range(100)], LABELS_SCHEMA
    )
    benchmark_df = create_local_df(spark, [(1, ITEM)], "item_id long, text string")
    for name, df in {
        "documents": docs,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark):
    return build_corpus_with_edge_cases(spark, TEXTS)[0].selectExpr(
        "*", "BIGINT(length(text)) AS n_chars"
    )


@pytest.fixture(scope="module")
def stages(spark, corpus, tmp_path_factory):
    """Run the pipeline and return each stage's output table, keyed by stage name."""
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), corpus)
    workspace = Workspace(spark, f"{data_dir}/output")
    corpus_pipeline.run(spark, data_dir, workspace)
    return {
        name: workspace.read_table(f"corpus.{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_drops_only_expected_documents(stages):
    remaining_ids, dropped_by_stage = set(TEXTS), []
    for stage_df in stages.values():
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in stage_df.select("doc_id").collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(LOW_QUALITY_IDS), {108}, {111, 112}, {120}, set()]


def test_line_removals_propagate_and_schema_is_preserved(stages, corpus):
    assert all(
        stage_df.dtypes == corpus.dtypes for stage_df in list(stages.values())[:-1]
    )
    rows = by_id(stages["decontamination"])
    assert [rows[n]["text"] for n in (100, 101)] == [
        TEXTS[100],
        make_high_quality_text(101),
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows.values() if row["text"]
    )
    assert {(row["row"], row["dropped"], row["score"]) for row in rows.values()} == {
        ("x",) * 3
    }
    assert {row.doc_id for row in stages["packing"].collect()} == rows.keys()


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, corpus.limit(0))
    ).isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    conf_before = spark.conf.getAll
    dirs_before = set(checkpoint_dir.glob("scratch-*"))
    with ScratchStorage(spark) as scratch:
        assert all(
            str(checkpoint_dir) in path
            for path in scratch.keep(spark.range(3)).inputFiles()
        )
    assert (set(checkpoint_dir.glob("scratch-*")), spark.conf.getAll) == (
        dirs_before,
        conf_before,
    )
