"""Tests for verbatim, reformatted and reparameterized benchmark leaks, on synthetic questions."""

import pytest

from heftcast.llm.decontamination import flag_contaminated
from heftcast.session import create_local_df
from tests.llm.corpus import (
    by_id,
    documents,
    generate_text,
    build_corpus_with_edge_cases,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the old mill and meets {1} at the gate. Then {5} carries {3} baskets "
    "back along the river while {1} rests. How far does {6} walk altogether?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", 3, 12, "miles", "Tom", "Tom")
PASSAGE = generate_text("passage", 60)
SHORT = generate_text("short", 6)
TABLE = "Oslo 12 Lima 7 Cairo 9 Perth 4 Quito 8 Hanoi 3 Accra 5"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, SHORT),
    (5, TABLE),
    (6, None),
    (7, "solo"),
]
# Every 8-token window contains a slot, so a slot value of a different length shifts every window.
SLOT_DENSE_TEMPLATE = "{0} buys {2} pens for {3} and sells {1} some for {4} apiece. Does {5} owe {1} money?"
BENCHMARK_ITEMS.append(
    (8, SLOT_DENSE_TEMPLATE.format("Tom", "Ann Lee", 25, "$5", "$2", "Tom"))
)
MULTI_TOKEN_VALUES = ("twenty-two", "two hundred euros", "3.5 million yen")
# More than half of the tokens are slots.
RACE_TEMPLATE = "{} drives {} in {} hours and {} drives {} in {} hours. Who is faster?"
BENCHMARK_ITEMS.append(
    (9, RACE_TEMPLATE.format("Tom", "60 miles", 2, "Ann", "90 miles", 3))
)
# The first windows are mostly slots even after adjacent slots are merged.
SHARES_TEMPLATE = "{} has {}, {} has {}, {} has {}. Who has the most?"
BENCHMARK_ITEMS.append((10, SHARES_TEMPLATE.format("Tom", 3, "Ann", 5, "Bob", 7)))
RACE_VARIANT = RACE_TEMPLATE.format("Mei", "80 km", 4, "Omar", "70 km", 5)
MIXED_UNITS_RACE_VARIANT = RACE_VARIANT.replace(
    "70 km in 5 hours", "70 yards in 5 days"
)
CHINESE_TEMPLATE = "小明有{}个苹果，吃掉一些以后还剩{}个，他吃了几个？"
UNSEGMENTED_TEXTS = {
    11: "世界上最长的河流是哪一条，它流经哪些国家？",
    12: "コーヒーをいちばん多く作っている国はどこですか。",
    13: "แม่น้ำสายใดยาวที่สุดในโลก",
}
BENCHMARK_ITEMS += [
    *UNSEGMENTED_TEXTS.items(),
    (14, CHINESE_TEMPLATE.format(12, 5)),
    (15, "你好"),
]


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id"
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    snippets = {
        "verbatim": ORIGINAL_QUESTION,
        "reformatted": ORIGINAL_QUESTION.upper()
        .replace(" ", "\n")
        .replace(".", " ..."),
        "new values": QUESTION_TEMPLATE.format(
            "Mei", "Omar", "7.5", "nine", "km", "Mei", "Mei"
        ),
        "a name split up": QUESTION_TEMPLATE.format(
            "Mei", "Omar", 7, 9, "km", "Joe", "Sue"
        ),
        "names merged": QUESTION_TEMPLATE.format(
            "Mei", "Mei", 7, 9, "km", "Mei", "Mei"
        ),
        "two variants": " ".join(
            QUESTION_TEMPLATE.format(name, "Bo", 1, 2, "km", name, name)
            for name in ("Al", "Cy")
        ),
        "other lengths": SLOT_DENSE_TEMPLATE.format(
            "Mary Jane", "Bo", *MULTI_TOKEN_VALUES, "Mary Jane"
        ),
        "a long name split up": SLOT_DENSE_TEMPLATE.format(
            "Mary Jane", "Bo", *MULTI_TOKEN_VALUES, "Jane Mary"
        ),
        "long names merged": SLOT_DENSE_TEMPLATE.format(
            "Li Na Wu", "Li Na Wu", *MULTI_TOKEN_VALUES, "Li Na Wu"
        ),
        "mostly slots": RACE_VARIANT,
        "mostly slots, one in ten off": RACE_VARIANT.replace("4 hours", "1 hour"),
        "mostly slots, units split up": MIXED_UNITS_RACE_VARIANT,
        "mostly slots, names merged": RACE_TEMPLATE.format(
            "Mei", "80 km", 4, "Mei", "70 km", 5
        ),
        "mostly slots, beside a lookalike": f"{MIXED_UNITS_RACE_VARIANT} {RACE_VARIANT}",
        "dense opening": SHARES_TEMPLATE.format("Mei", 4, "Omar", 9, "Sue", 2),
        "dense opening alone": "Mei has 4, Omar has 9, Sue has 2.",
        "chinese": f"请回答{UNSEGMENTED_TEXTS[11]}答案如下",
        "japanese": f"では{UNSEGMENTED_TEXTS[12][:9]}\n{UNSEGMENTED_TEXTS[12][9:]}",
        "thai": f"คำถาม{UNSEGMENTED_TEXTS[13]}ครับ",
        "chinese, new values": f"例题{CHINESE_TEMPLATE.format(30, '7.5')}",
        "other chinese": "世界上最长的桥梁在哪里，它是什么时候建成的？",
        "short chinese": "你好",
        "two items": f"{ORIGINAL_QUESTION} {PASSAGE}",
        "excerpt": " ".join(PASSAGE.split()[20:33]),
        "phrase": " ".join(PASSAGE.split()[20:32]),
        "short item": SHORT,
        "same table": TABLE,
        "other table": "Rome 1 Bern 2 Kyiv 3 Doha 4 Baku 5 Riga 6 Suva 7",
    }
    texts = {
        i: f"{generate_text(i, 30)}. {snippet} {generate_text(-i, 9)}"
        for i, snippet in enumerate(snippets.values())
    }
    docs_df, texts = build_corpus_with_edge_cases(spark, texts)
    rows = by_id(flag_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)))
    assert rows.keys() == texts.keys()
    return {case: rows.pop(i) for i, case in enumerate(snippets)} | {"others": rows}


@pytest.mark.parametrize(
    ("case", "item_id", "reparameterized"),
    [
        ("verbatim", 1, False),
        ("reformatted", 1, False),
        ("new values", 1, True),
        ("two variants", 1, True),
        ("other lengths", 8, True),
        ("mostly slots", 9, True),
        ("mostly slots, one in ten off", 9, True),
        ("mostly slots, beside a lookalike", 9, True),
        ("dense opening", 10, True),
        ("chinese", 11, False),
        ("japanese", 12, False),
        ("thai", 13, False),
        ("chinese, new values", 14, True),
        ("short item", 4, False),
        ("same table", 5, False),
    ],
)
def test_flags_complete_benchmark_items(verdicts, case, item_id, reparameterized):
    row = verdicts[case]
    assert (row["contaminated"], row["item_id"], row["coverage"]) == (True, item_id, 1)
    assert (row["reparameterized"], row["n_items"]) == (reparameterized, 1)


@pytest.mark.parametrize(
    "case",
    [
        "a name split up",
        "names merged",
        "a long name split up",
        "long names merged",
        "mostly slots, units split up",
        "mostly slots, names merged",
        "dense opening alone",
        "other chinese",
        "short chinese",
        "phrase",
        "other table",
    ],
)
def test_does_not_flag_near_misses(verdicts, case):
    assert not verdicts[case]["contaminated"]


def test_reports_partial_and_multiple_matches(verdicts):
    assert (verdicts["excerpt"]["item_id"], verdicts["excerpt"]["matched_tokens"]) == (
        2,
        13,
    )
    assert (verdicts["two items"]["n_items"], verdicts["two items"]["item_id"]) == (
        2,
        2,
    )


def test_does_not_flag_edge_case_rows(verdicts):
    assert not any(row["contaminated"] for row in verdicts["others"].values())


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert flag_contaminated(
        documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    unmatched_df = flag_contaminated(
        documents(spark, {1: ORIGINAL_QUESTION}), make_benchmark_df(spark, [])
    )
    assert [row.contaminated for row in unmatched_df.collect()] == [False]
