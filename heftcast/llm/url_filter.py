"""Allow or block URLs using rules, falling back to logistic regression when no rule matches.

The model's features are hashed character n-grams of a URL's host and path. Parsing, training and
scoring use built-in Spark expressions, and classification requires no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    tanh,
    transform,
    translate,
    when,
    xxhash64,
)

from heftcast.llm.descent import minimize
from heftcast.session import materialize

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_INTERCEPT_INDEX = 0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule must say {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    def fits(self) -> Column:
        """Return whether the rule matches a row's `host` and `path`."""
        host_matches = concat(lit("."), "host").endswith(f".{self.host.lower()}")
        return host_matches & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Model weights: the intercept, then one per hash bucket. A positive margin predicts block."""

    weights: np.ndarray


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the host and path. The host follows the first `://` and is ASCII-lowercased.

    Both are empty if the URL is null or does not contain `://`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return translate(host, _UPPER, _LOWER).alias("host"), path.alias("path")


def fit_url_model(
    labeled_urls: DataFrame,
    *,
    buckets: int = 2**14,
    max_urls: int = 100_000,
    penalty: float = 1e-4,
    steps: int = 16,
) -> UrlModel:
    """Train on `url` and the boolean `blocked` label, aggregating each step's gradient in Spark.

    Rows with nulls and duplicate rows are dropped. Empty input yields a model that allows all URLs.

    Args:
        max_urls: Maximum number of training rows, sampled deterministically by URL hash.
    """
    train_df = labeled_urls.select(
        "url", col("blocked").cast("boolean").cast("double")
    ).dropna()
    train_df = (
        train_df.distinct().orderBy(xxhash64("url"), "url", "blocked").limit(max_urls)
    )
    parsed = train_df.select("blocked", *split_url(col("url")))
    parsed = parsed.repartition(
        labeled_urls.sparkSession.sparkContext.defaultParallelism
    )
    examples = materialize(
        parsed.select("blocked", _hashed_ngram_features(buckets).alias("features"))
    )
    num_examples = max(examples.count(), 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin, label = col("margin"), col("blocked")
        loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
        scored = examples.withColumn("margin", _margin(weights)).select(
            "features", loss.alias("loss"), (_logistic(margin) - label).alias("error")
        )
        terms = scored.withColumn("scale", _l2_scale()).withColumn(
            "bucket", explode(array_append("features", _INTERCEPT_INDEX))
        )
        feature_value = when(col("bucket") == _INTERCEPT_INDEX, 1.0).otherwise(
            col("scale")
        )
        bucket_sums = terms.groupBy("bucket").agg(
            F.sum(feature_value * col("error")), F.sum("loss")
        )
        gradient = penalty * weights
        total_loss = penalty * (weights @ weights) / 2
        for bucket, gradient_sum, loss_sum in bucket_sums.collect():
            gradient[bucket] += gradient_sum / num_examples
            total_loss += loss_sum / num_examples if bucket == _INTERCEPT_INDEX else 0
        return total_loss, gradient

    return UrlModel(minimize(objective, buckets + 1, evaluations=steps, tolerance=1e-3))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    key: str = "page_id",
) -> DataFrame:
    """Classify the `url` of every row, including duplicate rows and rows with a null key.

    The longest matching rule takes precedence. Ties go to the longer host, then to block rules.

    Returns:
        The key, `host`, `path`, `rule` (host and path of the applied rule, or null), `verdict`
        (from the rule if any, otherwise from the model) and the model's `block_probability`.
    """
    rule_matches = [
        when(rule.fits(), array(lit(rule.host + rule.path), lit(rule.verdict)))
        for rule in sorted(rules, key=_precedence, reverse=True)
    ]
    parsed = pages.select(col(key).alias("key"), *split_url(col("url")))
    scored = parsed.withColumn(
        "features", _hashed_ngram_features(len(model.weights) - 1)
    ).withColumns(
        {
            "winner": coalesce(*rule_matches, lit(None).cast("array<string>")),
            "block_probability": _logistic(_margin(model.weights)),
        }
    )
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        col("key").alias(key),
        "host",
        "path",
        col("winner")[0].alias("rule"),
        coalesce(col("winner")[1], model_verdict).alias("verdict"),
        "block_probability",
    )


def _precedence(rule: Rule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK


def _hashed_ngram_features(num_buckets: int) -> Column:
    """Return the distinct n-gram buckets of `host` and `path`, each padded with boundary markers."""

    def hash_ngrams(column_name: str) -> Column:
        padded = concat(lit("^"), lower(column_name), lit("$"))
        # A lookahead extracts overlapping n-grams in a single scan, regardless of URL length.
        patterns = (lit(f"(?s)(?=(.{{{length}}}))") for length in _NGRAM_LENGTHS)
        ngrams = [regexp_extract_all(padded, pattern, 1) for pattern in patterns]
        return transform(
            concat(*ngrams),
            lambda ngram: pmod(F.hash(lit(column_name), ngram), lit(num_buckets)) + 1,
        )

    return array_union(hash_ngrams("host"), hash_ngrams("path"))


def _l2_scale() -> Column:
    """Return the factor that scales a URL's binary feature vector to unit L2 norm."""
    return 1 / sqrt(greatest(size("features"), lit(1)))


def _margin(weights: np.ndarray) -> Column:
    # A JSON literal is constant-folded into one array; a list would add an expression per weight.
    weight_array = from_json(
        lit(json.dumps(weights.round(9).tolist())), "array<double>"
    )
    weight_sum = aggregate(
        "features", lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
    )
    return weight_sum * _l2_scale() + float(weights[_INTERCEPT_INDEX])


def _logistic(margin: Column) -> Column:
    return (1 + tanh(margin / 2)) / 2
