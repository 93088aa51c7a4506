"""Small synthetic corpora for the tests."""

import random

from heftcast.session import create_local_df
from tests.support import collect_as_dicts

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()

# Column names that the operators use for their own intermediate results.
COLLIDING_COLUMN_NAMES = (
    "row score position count tokens hash size data dropped lines kind rank".split()
)


def generate_text(seed, num_words):
    """Generate random lowercase words. Different seeds give unrelated texts at any length."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(f"{seed} {index}", 1)
    return " ".join(words)


def make_edge_case_rows():
    """Return edge-case rows that every operator must handle, and the deduplicated text per id."""
    long_text = "\n".join(generate_text(f"long {line}", 40) for line in range(1_500))
    texts = {
        -7: generate_text("negative", 30),
        9_000: None,
        9_001: "",
        9_002: " \t\r\n\x0b\x0c ",
        9_003: "solo",
        9_004: "ÄÖ Ünï\u00a0cödé 漢字 🙂 \x00 <|endoftext|> İ\u2003x",
        9_005: long_text,
        9_006: "z" * 30_000,
        9_007: "twice " + generate_text("twice", 30),
        9_008: "b wins",
        2**62: generate_text("huge id", 30),
    }
    extra_rows = [
        (9_007, texts[9_007]),
        (9_008, "a loses"),
        (9_008, None),
        (None, generate_text("no id", 30)),
    ]
    return [*texts.items(), *extra_rows], texts


def documents(spark, rows, num_partitions=3):
    """Build a corpus DataFrame from (id, text) pairs, with extra columns to expose name clashes."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"'x' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    ).repartition(num_partitions)


def build_corpus_with_edge_cases(spark, texts):
    """Return a corpus DataFrame of the texts plus the edge-case rows, and all its texts by id."""
    edge_case_rows, edge_case_texts = make_edge_case_rows()
    return documents(spark, [*texts.items(), *edge_case_rows]), texts | edge_case_texts


def by_id(df, key="doc_id"):
    """Collect the rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = collect_as_dicts(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
