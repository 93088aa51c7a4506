"""Remove boilerplate lines by mining templates with a fixed-depth parse tree, as log parsers do.

The tree follows He et al., "Drain: an online log parsing approach with fixed depth tree" (2017),
but is built from counts so that it does not depend on line order:

1. URLs and tokens containing a digit or an @ are masked with wildcards, giving the line's *shape*.
2. Each shape is assigned to a *leaf* by its token count and then by its leading tokens.
3. Within a leaf, tokens that are infrequent at their position are masked too. This gives the
   *template*, so "Posted by Ann on Monday" and "Posted by Raj on Friday" count as the same line.
4. Shapes without a recurring template are regrouped by the rarer tokens they share, and step 3 is
   repeated per group until no groups remain. A leaf can therefore hold any number of templates, and
   its frequent lines do not hide the others.

Only built-in Spark expressions are used, and only line hashes are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_except,
    array_join,
    array_remove,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from heftcast.functions.strict_json import evaluate_once
from heftcast.llm.frames import ScratchStorage, join_on_doc_id, select_clean_texts
from heftcast.session import create_empty_df, materialize

WILDCARD = "<*>"

_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for template mining and line removal.

    Attributes:
        leading_tokens: The tree depth below the token-count level. A capitalised token after the
            first is likely a name, so it takes the wildcard branch.
        min_documents: The minimum document frequency of a recurring template or a frequent token.
        usual_share: The minimum fraction of a group's occurrences that must have a token at a given
            position for that token to count as frequent.
        constant_share: The minimum fraction of a line's tokens that must remain unmasked. Otherwise
            the line is left unchanged, so rows of numbers do not collapse into one template.
        keep_first: Keep a template's lines in the document with the lowest id that contains it, so
            that heavily duplicated text remains in the corpus once.
    """

    leading_tokens: int = 3
    min_documents: int = 5
    usual_share: float = 0.25
    constant_share: float = 0.5
    keep_first: bool = True


def drop_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return `doc_id`, `text` with recurring lines removed, and `n_dropped`.

    A document that loses all its lines is kept with an empty text.
    """
    text, dropped = col("text"), col("dropped")
    return join_on_doc_id(
        select_clean_texts(docs), find_recurring_lines(docs, config), "left"
    ).select(
        "doc_id",
        remove_lines(text, dropped).alias("text"),
        zeroifnull(array_size(dropped)).cast("long").alias("n_dropped"),
    )


def find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return `doc_id` and `dropped` (sorted 0-based line numbers) for documents with lines to drop.

    Lines are split on line feeds. Blank lines are kept, and repeats within a document count once.
    """
    texts_df = select_clean_texts(docs).select(
        "doc_id", split("text", "\n").alias("lines")
    )
    with ScratchStorage(docs.sparkSession) as scratch:
        lines_df = scratch.keep(_extract_line_shapes(texts_df, config))
        lines_df = lines_df.join(
            scratch.keep(_mine_templates(texts_df, lines_df, config, scratch)),
            "shape",
            "left",
        )
        template = coalesce("template", "shape").alias("template")
        lines_df = scratch.keep(lines_df.select(template, "doc_id", "line"))
        doc_counts_df = lines_df.groupBy("template").agg(
            count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first")
        )
        recurring_df = scratch.keep(
            doc_counts_df.filter(col("documents") >= config.min_documents)
        )
        dropped_df = lines_df.join(recurring_df, "template")
        if config.keep_first:
            dropped_df = dropped_df.filter(col("doc_id") != col("first"))
        line_numbers = sort_array(collect_list("line")).alias("dropped")
        return materialize(dropped_df.groupBy("doc_id").agg(line_numbers))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`, or return it unchanged if `line_numbers` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(isnull(line_numbers), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )


def _with_tokens(lines_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Replace the `content` column with the `tokens` of its shape."""
    content, words = col("content"), col("words")
    # Splitting on a single literal character avoids a regex and is several times faster.
    normalized = replace(replace(content, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    masked = transform(
        words, lambda word: _wildcard_if(word.rlike(_VARIABLE_TOKEN_PATTERN), word)
    )
    lines_df = lines_df.withColumn("words", array_remove(split(normalized, " "), ""))
    lines_df = lines_df.withColumn(
        "masked", when(content.rlike(_VARIABLE_TOKEN_PATTERN), masked)
    )
    tokens = when(
        _has_enough_constants(col("masked"), config), col("masked")
    ).otherwise(words)
    return lines_df.withColumn("tokens", tokens).drop("content", "words", "masked")


def _wildcard_if(is_variable: Column, token: Column) -> Column:
    return when(is_variable, WILDCARD).otherwise(token)


def _has_enough_constants(tokens: Column, config: TemplateTreeConfig) -> Column:
    num_constants = array_size(array_remove(tokens, WILDCARD))
    return num_constants >= config.constant_share * array_size(tokens)


def _extract_line_shapes(texts_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return `doc_id`, `line` number, `leaf` and `shape` for every non-blank line."""
    lines_df = texts_df.select("doc_id", posexplode("lines").alias("line", "content"))
    lines_df = _with_tokens(lines_df.filter(col("content").rlike(r"\S")), config)
    prefix_tokens = transform(
        F.slice("tokens", 1, config.leading_tokens),
        lambda token, i: _wildcard_if((i > 0) & token.rlike(r"^\p{Lu}\p{Ll}"), token),
    )
    leaf = xxhash64(size("tokens"), prefix_tokens)
    return lines_df.select(
        "doc_id", "line", leaf.alias("leaf"), xxhash64("tokens").alias("shape")
    )


def _mine_templates(
    texts_df: DataFrame,
    lines_df: DataFrame,
    config: TemplateTreeConfig,
    scratch: ScratchStorage,
) -> DataFrame:
    """Return the `template` of every shape that matches a more general, recurring template.

    This requires a leaf with multiple shapes and enough documents, which is rare in prose. Tokens
    are re-read and counted only for those leaves, using one example line per shape.
    """
    doc_shapes_df = lines_df.groupBy("leaf", "shape", "doc_id").agg(
        F.min("line").alias("line")
    )
    shapes_df = doc_shapes_df.groupBy("leaf", "shape").agg(
        count("*").alias("documents"),
        F.min("doc_id").alias("doc_id"),
        min_by("line", "doc_id").alias("line"),
    )
    shapes_df = scratch.keep(shapes_df)
    leaves_df = shapes_df.groupBy("leaf").agg(
        count("*").alias("size"), F.sum("documents").alias("all")
    )
    leaves_df = leaves_df.filter(
        (col("size") > 1) & (col("all") >= config.min_documents)
    )
    line_refs = collect_list(struct("line", "leaf", "shape", "documents", "all")).alias(
        "wanted"
    )
    line_refs_df = shapes_df.join(leaves_df, "leaf").groupBy("doc_id").agg(line_refs)
    example_lines = transform(
        "wanted", lambda ref: ref.withField("content", col("lines")[ref["line"]])
    )
    examples_df = _with_tokens(
        join_on_doc_id(texts_df, line_refs_df).select(inline(example_lines)), config
    )

    # A field is a hash of (leaf, position, token), so a set of fields identifies a template.
    fields = transform(
        "tokens", lambda token, i: when(token != WILDCARD, xxhash64("leaf", i, token))
    )
    members_df = examples_df.select(
        col("leaf").alias("group"),
        "all",
        "shape",
        "documents",
        ceil(config.constant_share * size("tokens")).cast("int").alias("needed"),
        array_compact(fields).alias("fields"),
    )
    members_df = scratch.keep(members_df)
    shape_docs_df = scratch.keep(
        lines_df.select("shape", "doc_id").join(members_df, "shape", "left_semi")
    )
    templates_df = create_empty_df(texts_df.sparkSession, "shape long, template long")
    while not members_df.isEmpty():
        proposals_df = scratch.keep(_propose_templates(members_df, config))
        assigned_df = scratch.keep(
            _select_templates(proposals_df, shape_docs_df, config)
        )
        templates_df = templates_df.unionByName(assigned_df)
        members_df = scratch.keep(
            _split_into_subgroups(
                proposals_df.join(assigned_df, "shape", "left_anti"), config
            )
        )
    return templates_df


def _propose_templates(members_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Propose a `template` per shape and group if the shape has at least `needed` frequent fields.

    `fields` is filtered to those that recur in the group and sorted rarest first; the last
    `constants` entries are the frequent ones. Shapes with too few recurring fields cannot match any
    template in the group and are dropped.
    """
    fields_df = members_df.withColumn("field", explode("fields")).drop("fields")
    support_df = fields_df.groupBy("group", "field").agg(
        F.sum("documents").alias("uses")
    )
    fields_df = fields_df.join(
        support_df.filter(col("uses") >= config.min_documents), ["group", "field"]
    )
    is_frequent = col("uses") >= config.usual_share * col("all")
    proposals_df = fields_df.groupBy(
        "group", "all", "shape", "documents", "needed"
    ).agg(
        sort_array(collect_list(struct("uses", "field")))["field"].alias("fields"),
        count_if(is_frequent).cast("int").alias("constants"),
        bit_xor(when(is_frequent, col("field"))).alias("template"),
    )
    template = when(col("constants") >= col("needed"), col("template"))
    return proposals_df.filter(size("fields") >= col("needed")).withColumn(
        "template", template
    )


def _select_templates(
    proposals_df: DataFrame, shape_docs_df: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Assign each `shape` its highest-support template, if that ends up in enough documents."""
    candidates_df = proposals_df.filter(isnotnull("template"))
    candidates_df = candidates_df.select(
        "shape", "documents", "template", "constants"
    ).distinct()
    support_df = candidates_df.groupBy("template").agg(F.sum("documents").alias("uses"))
    best_template = F.max(struct("uses", "constants", "template"))["template"].alias(
        "template"
    )
    selected_df = (
        candidates_df.join(support_df, "template").groupBy("shape").agg(best_template)
    )
    doc_counts_df = shape_docs_df.join(selected_df, "shape").groupBy("template")
    doc_counts_df = doc_counts_df.agg(count_distinct("doc_id").alias("documents"))
    recurring_df = doc_counts_df.filter(col("documents") >= config.min_documents)
    return selected_df.join(recurring_df, "template", "left_semi")


def _split_into_subgroups(
    proposals_df: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Regroup shapes by each infrequent field that could be the rarest constant of a template.

    This puts all shapes of a template in one subgroup, whatever else they share with other lines.
    Shapes with enough frequent fields also form their own subgroup for the next iteration. Every
    subgroup is strictly smaller than its parent group, which guarantees termination.
    """
    num_anchors = size("fields") - greatest(col("needed") - 1, col("constants"))
    anchors = F.slice("fields", 1, num_anchors)
    anchors = when(isnull("template"), anchors).otherwise(
        array_append(anchors, proposals_df.group)
    )
    members_df = proposals_df.withColumn("anchor", explode(anchors))
    # Key each subgroup by its shapes to deduplicate subgroups reached through multiple fields.
    subgroups_df = members_df.groupBy(
        "group", "anchor", col("all").alias("before")
    ).agg(
        bit_xor("shape").alias("subgroup"),
        count("*").alias("size"),
        F.sum("documents").alias("all"),
    )
    support_in_range = col("all").between(config.min_documents, col("before") - 1)
    subgroups_df = subgroups_df.filter((col("size") > 1) & support_in_range)
    members_df = members_df.drop("all").join(subgroups_df, ["group", "anchor"])
    members_df = members_df.groupBy(
        col("subgroup").alias("group"), "all", "shape", "documents", "needed"
    )
    # `first` is safe here: every duplicate has all the fields that recur in the subgroup.
    return members_df.agg(first("fields").alias("fields"))
