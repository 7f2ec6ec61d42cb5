"""Shared utilities for text operators. A corpus has a bigint ``doc_id`` and a ``text`` column."""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.scratch import RollingCheckpoint, materialize, scratch_scope

log = logging.getLogger(__name__)

# Matches words delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Bitmap size of ``bloom_prefilter`` in 64-bit words, which also caps the broadcast row count.
_SIEVE_WORDS = 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id are dropped because results cannot reference them. For duplicate ids, the
    row whose text sorts last is kept. Both cases log a warning. The initial check reads only ids.
    """
    invalid_ids = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if not invalid_ids.count():
        return docs
    log.warning("Some rows lack a doc_id or repeat one; each id counts once.")
    row_struct = F.struct("*")
    selected_row = F.max_by(row_struct, F.struct("text", F.to_json(row_struct))).alias(
        "row"
    )
    return (
        docs.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(selected_row)
        .select("row.*")
    )


def select_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per occurrence of its ``doc_id`` in ``ids``."""
    selected_ids = ids.select("doc_id").alias("wanted")
    join_condition = F.col("docs.doc_id") == F.col("wanted.doc_id")
    return (
        deduplicate_by_doc_id(docs)
        .alias("docs")
        .join(selected_ids, join_condition)
        .select("docs.*")
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, words: int = _SIEVE_WORDS
) -> DataFrame:
    """Keep the rows whose integer ``key`` may be in ``keys_df``, without shuffling ``df``.

    The keys are hashed into a fixed-size bitmap, so an exact join must follow to remove false
    positives. A saturated bitmap filters out fewer rows but does not affect correctness.
    """
    return df.join(*_build_bitmap_filter(keys_df, key, words), "left_semi")


def join_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Join texts to a materialised subset of their ids, prefiltering to minimise the shuffle.

    The id table grows with the corpus, so it is never broadcast.
    """
    return bloom_prefilter(texts, ids, "doc_id").join(ids.hint("merge"), "doc_id")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is not in ``ids``.

    The corpus is scanned twice, but only rows that match the Bloom filter are shuffled.
    """
    docs = deduplicate_by_doc_id(docs).alias("docs")
    excluded_ids = materialise(ids.select("doc_id"))
    bitmap, is_set = _build_bitmap_filter(excluded_ids, "doc_id", _SIEVE_WORDS)
    join_condition = F.col("docs.doc_id") == F.col("unwanted.doc_id")
    candidates = docs.join(bitmap, is_set, "left_semi")
    false_positives = candidates.join(
        excluded_ids.hint("merge").alias("unwanted"), join_condition, "left_anti"
    )
    return docs.join(bitmap, is_set, "left_anti").union(false_positives)


def encode_utf8(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 bytes of ``text``, treating null text as empty."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based uniform value in (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        2**52
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and clean up its shuffle files.

    Text shuffles are as large as the corpus and would otherwise accumulate across steps.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def apply_steps(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply the steps in order, checkpointing after each and keeping only the latest checkpoint.

    A step's intermediate data is deleted as soon as its result is written.
    """
    spark = df.sparkSession
    checkpoint = RollingCheckpoint(spark)
    for step in steps:
        with scratch_scope(spark):
            transformed = step(df)
            with _shuffle_cleanup_enabled(spark):
                df = checkpoint.replace(transformed)
    return df


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes to limit per-task memory use."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func(*values)`` over the rows of ``df``, using Arrow for data transfer."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            rows = zip(*(column.to_pylist() for column in batch.columns))
            if results := [result for row in rows for result in func(*row)]:
                columns = map(pa.array, zip(*results), arrow_schema.types)
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _build_bitmap_filter(
    keys_df: DataFrame, key: str, words: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of at most ``words`` rows and the join condition that probes it."""
    key_hash = F.xxhash64(F.col(key).cast("bigint"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .alias("bitmap")
    )
    is_set = (word_index == F.col("bitmap.word")) & (
        bit_mask.bitwiseAND(F.col("bitmap.bits")) != 0
    )
    return F.broadcast(bitmap), is_set


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
