"""Test line template detection and removal. All test lines are synthetic."""

import re

import pytest

from heftcast.llm.line_templates import TemplateTreeConfig, drop_template_lines
from tests.llm.corpus import (
    by_id,
    documents,
    generate_text,
    build_corpus_with_edge_cases,
)
from tests.support import get_physical_plan


def make_unique_line(n):
    return generate_text(f"own {n}", 12)


# Each case maps a document number to one line of that document.
RECURRING_LINE_CASES = {
    "equal lines": lambda n: "All rights reserved.",
    "other spacing": lambda n: f"Share{' ' * n}\tthis page\r",
    "numbers": lambda n: f"Page {n} of 12, updated at 10:0{n} by the editors",
    "addresses": lambda n: f"Write to {generate_text(n, 1)}@example.org for a copy",
    "free fields": lambda n: f"Posted by {generate_text(n, 1).title()} in {generate_text(n + 50, 1)} with comments",
}
UNIQUE_LINE_CASES = {
    "same opening": lambda n: f"It was the {generate_text(n, 9)}",
    "rows of numbers": lambda n: f"{n} {n + 1} {n * 7} total",
    "too few documents": lambda n: f"Seen in half of them, {'odd' if n % 2 else 'even and so on'}",
    "blank": lambda n: "  ",
    "repeated within": lambda n: "\n".join([generate_text(n, 3)] * 9),
}
LINE_CASES = RECURRING_LINE_CASES | UNIQUE_LINE_CASES


def make_case_texts(case):
    base_id = 10 * list(LINE_CASES).index(case)
    return {
        base_id + n: f"{make_unique_line(base_id + n)}\n{LINE_CASES[case](n)}\n"
        for n in range(1, 9)
    }


@pytest.fixture(scope="module")
def cleaned(spark):
    texts = {
        doc_id: text
        for case in LINE_CASES
        for doc_id, text in make_case_texts(case).items()
    }
    docs, texts = build_corpus_with_edge_cases(spark, texts)
    return by_id(drop_template_lines(docs)), texts


@pytest.mark.parametrize("case", RECURRING_LINE_CASES)
def test_keeps_recurring_template_only_in_first_document(cleaned, case):
    rows, texts = cleaned
    first_id, *other_ids = make_case_texts(case)
    assert rows[first_id]["text"] == texts[first_id]
    for doc_id in other_ids:
        assert (rows[doc_id]["text"], rows[doc_id]["n_dropped"]) == (
            f"{make_unique_line(doc_id)}\n",
            1,
        )


def test_preserves_non_template_lines_and_edge_case_rows(cleaned):
    rows, texts = cleaned
    assert rows.keys() == texts.keys()
    for doc_id in texts.keys() - {
        doc_id for case in RECURRING_LINE_CASES for doc_id in make_case_texts(case)
    }:
        assert (rows[doc_id]["text"], rows[doc_id]["n_dropped"]) == (
            texts[doc_id] or "",
            0,
        )


def test_keep_first_false_drops_all_occurrences_without_python_udfs(
    spark, nothing_broadcast
):
    config = TemplateTreeConfig(min_documents=2, keep_first=False)
    result_df = drop_template_lines(
        documents(spark, {1: "menu\nmenu", 2: "menu\nstory"}), config
    )
    assert sorted(map(tuple, result_df.collect())) == [(1, "", 2), (2, "story", 1)]
    assert not re.search("Python|Arrow", get_physical_plan(result_df))


def test_empty_corpus_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()


def make_template_lines(prefix, fixed_words, names):
    """Generate one line per name from a template. Lines with the same prefix share a tree leaf."""
    first, second, third = fixed_words.split()
    return [
        f"{prefix} by {name} {first} {generate_text(f'{fixed_words} {n}', 1)} {second} {third}"
        for n, name in enumerate(names)
    ]


NAMES = [generate_text(f"name {n}", 1).title() for n in range(8)]
# Each case lists the lines of one tree leaf, grouped by template.
CROWDED_LEAF_CASES = {
    "beside a hot line": [
        make_template_lines("Posted", "in with comments", [*NAMES, "Staff"]),
        ["Posted by Staff on our main site"] * 40,
    ],
    "five templates": [
        make_template_lines("Sent", generate_text(n, 3), NAMES) for n in range(5)
    ],
    "fields that recur too": [
        make_template_lines("Drawn", "in with comments", NAMES[:6] * 5 + NAMES[6:]),
        ["Drawn by Staff on our main site"] * 200,
    ],
    "names more common than templates": [
        make_template_lines("Read", generate_text(n, 3), NAMES) for n in range(30)
    ],
    "split by a hot line's token": [
        make_template_lines("Filed", "in with comments", NAMES[:4] + ["Staff"] * 4),
        ["Filed by Staff in news with comments"] * 40,
    ],
    "each token in another hot line": [
        make_template_lines("Made", "in with comments", NAMES),
        ["Made by Us in our main site"] * 40,
        ["Made by Them on paper with ink"] * 40,
        ["Made by You for all their comments"] * 40,
        ["Made by Staff at the head office"] * 400,
    ],
    "lines without a template": [
        ["Told by Staff on our main site"] * 40,
        *([f"Told by {NAMES[n % 2]} {generate_text(n, 4)}"] for n in range(20)),
        *(
            [line]
            for line in make_template_lines("Told", "in with comments", NAMES[:4])
        ),
    ],
}


@pytest.fixture(scope="module")
def busy_leaves(spark):
    lines = [
        (case, line)
        for case in CROWDED_LEAF_CASES
        for template in CROWDED_LEAF_CASES[case]
        for line in template
    ]
    texts = {doc_id: line for doc_id, (_, line) in enumerate(lines)}
    rows = by_id(drop_template_lines(documents(spark, texts)))
    retained_lines = {case: [] for case in CROWDED_LEAF_CASES}
    for doc_id, (case, _) in enumerate(lines):
        retained_lines[case] += rows[doc_id]["text"].splitlines()
    return retained_lines


@pytest.mark.parametrize("case", CROWDED_LEAF_CASES)
def test_keeps_one_line_per_template_in_crowded_leaf(busy_leaves, case):
    assert busy_leaves[case] == [template[0] for template in CROWDED_LEAF_CASES[case]]
