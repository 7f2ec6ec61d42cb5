"""Jaccard similarity self-join on word n-grams, using MinHash LSH and exact verification.

1. Documents with identical n-gram sets are deduplicated to one *representative*.
2. Representatives are shuffled on the band hashes of their signatures. Two that share such a
   *bucket* form a candidate pair.
3. Candidate pairs are not enumerated. Each document is assigned to its largest bucket, which is
   split into bounded-size *blocks*. Two blocks are compared if any bucket has members in both.
4. Each comparison is one matrix product over the full n-gram sets. It returns each member's link
   count and a spanning forest of the links, so its output is linear in the block size.

Every document pair belongs to exactly one block pair, so no link is counted twice. Counting links
requires comparing all block pairs in a large near-duplicate cluster; clustering alone does not.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from pitwall.llm.corpus import (
    encode_utf8,
    join_texts,
    deduplicate_by_doc_id,
    map_rows,
    bloom_prefilter,
    materialise,
    exclude_ids,
)
from pitwall.operators.graph import connected_components
from pitwall.operators.joins import join_group_summary

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of n-grams per batch when computing signatures and when comparing blocks.
_SIGNATURE_BATCH_SIZE = 1024
_COMPARISON_BATCH_SIZE = 8192


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH band count and rows per band that achieve ``recall`` at ``threshold``.

    More rows per band give fewer false positives, so use as many as ``max_hashes`` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        band_match_prob = threshold**rows
        for bands in range(1, max_hashes // rows + 1):
            if (1 - band_match_prob) ** bands <= 1 - recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def hash_shingles(text: bytes, n: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct word n-grams (shingles).

    A text with fewer than ``n`` words is treated as a single shingle.
    """
    words = text.split()
    if len(words) < n:
        return np.frombuffer(xxh3_64_digest(b" ".join(words)), np.uint64)
    word_hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)
    shingles = np.zeros(len(words) - n + 1, np.uint64)
    for offset in range(n):
        shingles += word_hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


@dataclass(frozen=True)
class JoinOptions:
    """Similarity and blocking options for the join.

    n, threshold: documents are linked if their word n-gram Jaccard similarity is >= threshold.
    recall: probability of finding a pair at the threshold. It is higher for more similar pairs.
    max_hashes: maximum MinHash signature length used to reach that recall.
    block_docs, block_bytes: approximate size limits per block; the stricter one applies.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 192
    block_docs: int = 256
    block_bytes: int = 2**20


def jaccard_join(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """Link all similar documents and group them into clusters.

    Returns for each document ``doc_id``, ``class_id`` (the smallest id in its connected component),
    ``n_links`` (the number of other similar documents, including exact duplicates) and ``kept``
    (whether ``doc_id`` equals ``class_id``).

    A text with fewer than n words matches only texts with the same words, and null and blank texts
    match each other. Null and duplicate ids are handled as in ``deduplicate_by_doc_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    index = _LshIndex(docs, options)
    blocks, bucket_blocks = index.file_in_blocks(index.entries, index.texts)
    links = index.compare(blocks, _meetings(bucket_blocks, bucket_blocks))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = index.name_classes(_find_components(links)).join(
        link_counts, "node", "left"
    )
    return index.members(clusters).selectExpr(
        "doc_id", "class_id", "copies - 1 + coalesce(links, 0) AS n_links", "kept"
    )


def cluster_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return the ``jaccard_join`` result without ``n_links``, in time linear in cluster size.

    The first pass compares each block with one hub block per bucket, which connects most of each
    cluster. The second pass re-blocks buckets with uncompared pairs, giving each large cluster
    (the ``clan`` column) dedicated blocks. Blocks of a bucket's dominant cluster are compared with
    all other blocks in that bucket, but not with each other.
    """
    index = _LshIndex(docs, options)
    blocks, bucket_blocks = index.file_in_blocks(index.entries, index.texts)
    hubs = materialise(
        bucket_blocks.groupBy("bucket").agg(
            F.min("block").alias("block"), F.count("*").alias("n")
        )
    )
    components = _find_components(index.compare(blocks, _meetings(hubs, bucket_blocks)))

    large_components = (
        components.groupBy("component")
        .count()
        .filter(F.col("count") > options.block_docs)
    )
    cluster_labels = join_group_summary(
        components, large_components, ["component"], "left_semi"
    ).toDF("doc_id", "clan")
    pending_entries = index.entries.join(hubs.filter("n > 2"), "bucket", "left_semi")
    pending_entries = materialise(
        pending_entries.drop("clan").join(cluster_labels, "doc_id", "left")
    )
    block_texts = blocks.select(F.inline("members")).drop("copies")
    blocks, bucket_blocks = index.file_in_blocks(pending_entries, block_texts)
    dominant_clusters = (
        pending_entries.groupBy("bucket")
        .agg(F.mode("clan", True).alias("clan"))
        .dropna()
    )
    non_dominant_blocks = join_group_summary(
        bucket_blocks, dominant_clusters, ["bucket", "clan"], "left_anti"
    )
    links = index.compare(blocks, _meetings(non_dominant_blocks, bucket_blocks)).select(
        "node", "root"
    )
    components = _find_components(links.union(components))
    return index.members(index.name_classes(components)).select(
        "doc_id", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns."""
    return exclude_ids(docs, cluster_near_duplicates(docs, options).filter("NOT kept"))


class _LshIndex:
    """MinHash signatures and LSH buckets for a corpus.

    ``entries`` has one row per representative and bucket, excluding singleton buckets. Most
    documents share no bucket, so their ``texts`` are never shuffled.
    """

    def __init__(self, docs: DataFrame, options: JoinOptions):
        self._options = options
        bands, rows = choose_bands(
            options.threshold, options.recall, options.max_hashes
        )
        self.texts = encode_utf8(deduplicate_by_doc_id(docs))
        schema = "doc_id bigint, content binary, size bigint, buckets array<bigint>"
        self._signed = materialise(
            map_rows(self.texts, _Signer.create(options.n, bands, rows), schema)
        )
        representative_cols = (
            F.min_by(name, "doc_id").alias(name)
            for name in ("doc_id", "size", "buckets")
        )
        groups = materialise(
            self._signed.groupBy("content").agg(
                F.count("*").alias("copies"), *representative_cols
            )
        )
        self._groups = groups.selectExpr("content", "doc_id AS node", "copies")

        entries = groups.selectExpr(
            "doc_id",
            "size",
            "copies",
            "bigint(NULL) AS clan",
            "explode(buckets) AS bucket",
        )
        bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("crowd"))
        bucket_sizes = materialise(bucket_sizes.filter("crowd > 1"))
        candidates = bloom_prefilter(entries, bucket_sizes, "bucket")
        self.entries = materialise(
            join_group_summary(
                candidates, bucket_sizes.hint("merge"), ["bucket"], "inner"
            )
        )

    def file_in_blocks(
        self, entries: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign documents to blocks; return block ``members`` and the bucket-to-block mapping."""
        largest_bucket = F.max(F.struct("crowd", "bucket"))["bucket"]
        blocking_keys = entries.groupBy("doc_id", "size", "copies", "clan").agg(
            F.coalesce("clan", largest_bucket).alias("home")
        )
        blocks_needed = F.greatest(
            F.count("*") / self._options.block_docs,
            F.sum("size") / self._options.block_bytes,
        )
        block_counts = blocking_keys.groupBy("home").agg(
            F.ceil(blocks_needed).alias("parts")
        )
        block_id = F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "parts")).alias(
            "block"
        )
        assignments = materialise(
            join_group_summary(blocking_keys, block_counts, ["home"]).select(
                "doc_id", "copies", block_id
            )
        )
        members = F.collect_list(F.struct("doc_id", "copies", "text")).alias("members")
        return (
            materialise(join_texts(texts, assignments).groupBy("block").agg(members)),
            entries.join(assignments, "doc_id")
            .select("bucket", "block", "clan")
            .distinct(),
        )

    def compare(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Find similarity links within each block and across each of the ``block_pairs``."""
        block_pairs = materialise(block_pairs)
        paired_blocks = bloom_prefilter(
            blocks,
            block_pairs.selectExpr("explode(array(one, other)) AS block"),
            "block",
        )
        # Force sort-merge joins: near duplicates compress so well that file size understates
        # broadcast size. Join hubs second, when their partitions are large enough to split as skew.
        comparisons = (
            block_pairs.join(
                paired_blocks.toDF("other", "theirs").hint("merge"), "other"
            )
            .join(paired_blocks.toDF("one", "ours").hint("merge"), "one")
            .select("ours", "theirs")
            .unionByName(blocks.selectExpr("members AS ours"), allowMissingColumns=True)
        )
        verify = partial(
            _compare_blocks, n=self._options.n, threshold=self._options.threshold
        )
        return materialise(
            map_rows(comparisons, verify, "node bigint, root bigint, links bigint")
        )

    def name_classes(self, components: DataFrame) -> DataFrame:
        """Return each representative ``node`` with its ``copies`` count and ``class_id``."""
        min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
        labelled = self._groups.join(
            join_group_summary(components, min_ids, ["component"]), "node", "left"
        )
        return labelled.withColumn("class_id", F.coalesce("smallest", "node"))

    def members(self, clusters: DataFrame) -> DataFrame:
        """Join each document to its representative's columns and add the ``kept`` flag."""
        joined = self._signed.join(clusters, "content")
        return joined.withColumn("kept", F.col("doc_id") == F.col("class_id"))


@dataclass(frozen=True)
class _Signer:
    """Computes a document's shingle set digest, size in bytes, and one LSH bucket per band."""

    n: int
    permutations: np.ndarray
    band_weights: np.ndarray

    @classmethod
    def create(cls, n: int, bands: int, rows: int) -> "_Signer":
        rng = np.random.default_rng(0)
        return cls(
            n,
            rng.integers(2**32, size=(bands * rows, 1), dtype=np.uint32) | np.uint32(1),
            rng.integers(2**64, size=(bands, rows), dtype=np.uint64) | np.uint64(1),
        )

    def __call__(self, doc_id: int, text: bytes) -> Iterator[tuple]:
        shingles = hash_shingles(text, self.n)
        shingles_32 = shingles.astype(np.uint32) | np.uint32(1)
        signature = np.full(len(self.permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles_32), _SIGNATURE_BATCH_SIZE):
            permuted = (
                self.permutations * shingles_32[start : start + _SIGNATURE_BATCH_SIZE]
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
        buckets = (signature.reshape(self.band_weights.shape) * self.band_weights).sum(
            axis=1
        )
        yield doc_id, xxh3_128_digest(shingles.tobytes()), len(text), buckets.view(
            np.int64
        )


def _meetings(some: DataFrame, others: DataFrame) -> DataFrame:
    """Return distinct pairs of different blocks sharing a bucket; ``one`` comes from ``some``."""
    pairs = some.selectExpr("bucket", "block AS a").join(
        others.selectExpr("bucket", "block AS b"), "bucket"
    )
    return (
        pairs.filter("a != b")
        .groupBy(F.least("a", "b"), F.greatest("a", "b"))
        .agg(F.min("a").alias("one"), F.min_by("b", "a").alias("other"))
        .select("one", "other")
    )


def _find_components(links: DataFrame) -> DataFrame:
    return materialise(connected_components(links.selectExpr("node AS a", "root AS b")))


def _compare_blocks(
    ours: list[dict], theirs: list[dict] | None, n: int, threshold: float
) -> Iterator[tuple]:
    """Yield the id, component root id and number of similar documents for each linked member.

    If ``theirs`` is None, the block is compared with itself.
    """
    members = ours + (theirs or [])
    shingle_sets = [hash_shingles(member["text"], n) for member in members]
    left = slice(len(ours))
    right = slice(len(ours) if theirs else 0, None)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _count_intersections(shingle_sets, left, right)
    adjacency = np.zeros((len(members), len(members)), bool)
    adjacency[left, right] = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    link_counts = adjacency @ np.array([member["copies"] for member in members])
    roots = np.arange(len(members))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    for index in np.flatnonzero(link_counts):
        yield members[index]["doc_id"], members[roots[index]]["doc_id"], int(
            link_counts[index]
        )


def _count_intersections(
    shingle_sets: list[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return pairwise intersection sizes of the left and right sets. Self-pairs are not valid."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    boundaries = np.concatenate(([True], shingles[1:] != shingles[:-1], [True]))
    is_shared = ~(boundaries[:-1] & boundaries[1:])
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order[is_shared]]
    columns = np.cumsum(boundaries[:-1][is_shared]) - 1
    num_columns = int(columns[-1]) + 1 if len(columns) else 0

    intersections = np.zeros((len(shingle_sets[left]), len(shingle_sets[right])))
    for batch_index in range(math.ceil(num_columns / _COMPARISON_BATCH_SIZE)):
        start = batch_index * _COMPARISON_BATCH_SIZE
        batch = slice(
            *np.searchsorted(columns, [start, start + _COMPARISON_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(shingle_sets), min(_COMPARISON_BATCH_SIZE, num_columns - start)),
            np.float32,
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
