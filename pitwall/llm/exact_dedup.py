"""Exact deduplication against a minimal perfect hash index of previously seen texts.

The index has one slot per distinct SHA-256 digest in the history, storing the full digest and the
id of the canonical (retained) document. A lookup hits if the stored digest matches. Texts missing
from the history are deduplicated against each other. A document is dropped only after a
byte-for-byte comparison with its canonical document.

The index is a table of bounded-size shards and is never broadcast. Duplicate digests are aggregated
into a single lookup before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    encode_utf8,
    deduplicate_by_doc_id,
    bloom_prefilter,
    materialise,
    exclude_ids,
)
from pitwall.llm.perfect_hash import PerfectHash
from pitwall.operators.joins import join_group_summary

KEYS_PER_SHARD = 50_000

_INDEX_SCHEMA = (
    "shard int, levels array<binary>, digests array<binary>, winners array<bigint>"
)


def build_index(history: DataFrame, shard_keys: int = KEYS_PER_SHARD) -> DataFrame:
    """Build a digest index with about ``shard_keys`` texts per row. It can be saved as Parquet.

    Among identical texts, the document with the largest ``doc_id`` is canonical.
    """
    return _build_digest_index(
        _digests(encode_utf8(deduplicate_by_doc_id(history))), shard_keys
    )


def find_duplicates_in_history(
    docs: DataFrame, index: DataFrame, history: DataFrame
) -> DataFrame:
    """Find duplicates within ``docs`` and against the ``index`` built from ``history``.

    A text found in the history keeps its canonical document; a new text uses its largest
    ``doc_id``. An id must not refer to different documents in the two tables. The output schema
    matches ``find_copies``, with ``group_size`` counting rows of ``docs``. If a canonical document
    was changed or removed after indexing, its text is treated as new.
    """
    texts = encode_utf8(deduplicate_by_doc_id(docs))
    matches = _look_up(_digests(texts), index)
    candidates = matches.filter("in_history OR doc_id != keep_id")
    new_texts = _prefilter_candidate_texts(texts, candidates)
    history_texts = _prefilter_candidate_texts(
        encode_utf8(deduplicate_by_doc_id(history)), candidates.filter("in_history")
    )
    originals = history_texts.selectExpr("*", "true AS in_history").union(
        new_texts.selectExpr("*", "false")
    )
    return _resolve_duplicates(
        matches, _find_hash_collisions(candidates, new_texts, originals)
    )


def find_copies(docs: DataFrame, shard_keys: int = KEYS_PER_SHARD) -> DataFrame:
    """Group identical texts and mark the largest ``doc_id`` in each group as kept.

    The upper half of the id range serves as the history, since larger ids take precedence. That
    half is indexed, and every document is looked up in the index.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.
    Null text is treated as empty, and texts are compared in full regardless of length. Null and
    duplicate ids are handled as in ``deduplicate_by_doc_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = encode_utf8(deduplicate_by_doc_id(docs))
    digests = _digests(texts)
    min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    history = digests.filter(F.col("doc_id") >= ((min_id or 0) + (max_id or 0)) // 2)
    matches = _look_up(digests, _build_digest_index(history, shard_keys))
    candidates = matches.filter("doc_id != keep_id")
    candidate_texts = _prefilter_candidate_texts(texts, candidates)
    return _resolve_duplicates(
        matches, _find_hash_collisions(candidates, candidate_texts, candidate_texts)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_copies`` marks as kept, preserving all columns."""
    return exclude_ids(docs, find_copies(docs).filter("NOT kept"))


def _digests(texts: DataFrame) -> DataFrame:
    return materialise(
        texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    )


def _deduplicate_and_shard(digests: DataFrame, shards: int) -> DataFrame:
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")
    return (
        digests.groupBy("digest")
        .agg(F.max("doc_id").alias("newest"))
        .withColumn("shard", shard)
    )


def _build_digest_index(digests: DataFrame, shard_keys: int) -> DataFrame:
    shuffle_partitions = int(
        digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = max(shuffle_partitions, math.ceil(digests.count() / shard_keys))
    index = (
        _deduplicate_and_shard(digests, shards)
        .groupBy("shard")
        .applyInArrow(_build_shard, _INDEX_SCHEMA)
    )
    return materialise(index.withColumn("shards", F.lit(shards)))


def _build_shard(entries: pa.Table) -> pa.Table:
    digests = entries["digest"].to_pylist()
    perfect_hash = PerfectHash.build(digests)
    entries_by_slot = entries.take(np.argsort(perfect_hash.slots(digests)))
    return pa.table(
        {
            "shard": entries["shard"].slice(0, 1),
            "levels": [perfect_hash.levels],
            "digests": [entries_by_slot["digest"].to_pylist()],
            "winners": [entries_by_slot["newest"].to_pylist()],
        }
    )


def _look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each document's digest in the index, adding ``keep_id`` and ``in_history``."""
    shards = index.agg(F.max("shards")).first()[0] or 1
    lookup_results = (
        _deduplicate_and_shard(digests, shards)
        .groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInArrow(_probe_shard, "digest binary, keep_id bigint, in_history boolean")
    )
    return materialise(digests.join(lookup_results, "digest"))


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    slots = PerfectHash(pc.list_flatten(shard["levels"]).to_pylist()).slots(
        probes["digest"].to_pylist()
    )
    slots = pa.array(slots, mask=slots < 0)
    is_hit = pc.equal(
        pc.list_flatten(shard["digests"]).take(slots), probes["digest"]
    ).fill_null(False)
    keep_id = pc.if_else(
        is_hit, pc.list_flatten(shard["winners"]).take(slots), probes["newest"]
    )
    return pa.table(
        {"digest": probes["digest"], "keep_id": keep_id, "in_history": is_hit}
    )


def _prefilter_candidate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select candidate and canonical texts in a single scan. May include false positives."""
    ids = candidates.select(F.explode(F.array("doc_id", "keep_id")).alias("doc_id"))
    return materialise(bloom_prefilter(texts, ids, "doc_id"))


def _find_hash_collisions(
    candidates: DataFrame, texts: DataFrame, originals: DataFrame
) -> DataFrame:
    """Return the candidate duplicates whose bytes do not match their canonical document."""
    originals = originals.withColumnsRenamed({"doc_id": "keep_id", "text": "original"})
    join_keys = [column for column in originals.columns if column != "original"]
    text_pairs = candidates.join(texts, "doc_id").join(originals, join_keys, "left")
    return materialise(
        text_pairs.filter("NOT text <=> original").select("doc_id", "text")
    )


def _resolve_duplicates(matches: DataFrame, collisions: DataFrame) -> DataFrame:
    """Build the final duplicate groups, regrouping ``collisions`` by their full text."""
    canonical_ids = collisions.groupBy("text").agg(F.max("doc_id").alias("own_winner"))
    corrections = join_group_summary(collisions, canonical_ids, ["text"]).drop("text")
    resolved = matches.join(corrections, "doc_id", "left").withColumn(
        "keep_id", F.coalesce("own_winner", "keep_id")
    )
    group_sizes = resolved.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    return join_group_summary(resolved, group_sizes, ["keep_id"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
