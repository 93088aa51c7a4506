"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from heftcast.operators.joins import can_broadcast
from heftcast.session import materialize, get_shared_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()
_ROW_GROUP_BYTES = 32 * 2**20


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the largest `order_col` for each key.

    The key column is checked first, to avoid shuffling wide rows when there are no duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    max_row = max_by(struct("*"), struct(order_col, to_json(struct("*"))))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def select_clean_texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id, with `text` coerced to non-null, valid UTF-8."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return deduplicate_by_key(
        df.select(col(key).cast("long"), text.alias("text")), key, "text"
    )


def join_on_doc_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a wide DataFrame with a narrow lookup table that has at most one row per `doc_id`.

    The lookup table is materialized and, if small enough, broadcast to avoid shuffling the wide rows.
    """
    lookup_df = materialize(lookup_df)
    hinted_df = (
        broadcast(lookup_df) if can_broadcast(lookup_df) else lookup_df.hint("merge")
    )
    return df.join(hinted_df, "doc_id", how)


def assign_fold(key: str, n_folds: int) -> Column:
    """Return a fold number that any engine can reproduce: CRC-32 of the id string modulo `n_folds`."""
    return crc32(col(key).cast("string")) % n_folds


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values beyond double precision."""
    return call_function("div", dividend, lit(divisor))


class ScratchStorage:
    """Intermediate Parquet tables in a new folder of their own below `spark.checkpoint.dir`.

    They survive the loss of any executor and, unlike checkpoints, are compressed and can be read by
    column. The folder goes at the end of a `with` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *error: object) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet, clean up its shuffle files, and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        with _eager_shuffle_cleanup(self._spark):
            writer.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query finishes instead of waiting for garbage collection."""
    with _CONF_LOCK:
        was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        if was_unset:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
