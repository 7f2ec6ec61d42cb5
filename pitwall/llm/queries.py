"""Queries that run each text operator with production settings on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.llm.exact_dedup import find_copies
from pitwall.llm.jaccard_join import jaccard_join
from pitwall.llm.mixing import mix_sources
from pitwall.llm.packing import tokenise_and_split, pack_pieces
from pitwall.llm.quality import BASE_RULES, REPORTED_MEASURES, judge_quality
from pitwall.llm.sharding import assign_shards
from pitwall.llm.substring_dedup import remove_repeated_words
from pitwall.llm.suffix_dedup import remove_repeated_bytes
from pitwall.llm.toxicity import fit_toxicity, score_toxicity
from pitwall.llm.url_filter import Rule, count_words, filter_urls

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document, cycling source weights 5, 2, 1, for up to 3 epochs."""
    return mix_sources(read_table(spark, folder), SOURCE_WEIGHTS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return find_copies(read_table(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's URL filter verdict, segmenting names with the pages' own vocabulary."""
    pages = read_table(spark, folder, "pages")
    page_texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    verdicts = filter_urls(
        pages.select("page_id", "url"), count_words(page_texts), URL_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "block_score")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    return remove_repeated_bytes(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and edge count at 0.8 Jaccard similarity on word 5-grams."""
    return jaccard_join(read_table(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest of 40 size-balanced shards: each document's shard, slot and checksum."""
    checksum = F.crc32(text_or_empty())
    assignments = assign_shards(read_table(spark, folder), SHARDS, text_crc32=checksum)
    law_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.selectExpr(
        "doc_id", "size", "text_crc32", law_expr, "shard", "slot", grown_shard_expr
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% marked ``held_out``.

    The labels supply the positive examples and the class prior. The model gets no negative labels.
    """
    docs = read_table(spark, folder).select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    num_toxic, num_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    prior = (num_toxic + 0.1) / (num_labelled + 1)
    model = fit_toxicity(docs.filter(~held_out), labels.filter("toxic = 1"), prior)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic measures and the first quality rule that rejects it, if any."""
    verdicts = judge_quality(read_table(spark, folder).select("doc_id", "text"))
    measures = {name: F.col(name) for name in REPORTED_MEASURES}
    base_failed = F.greatest(*(rule.fails(measures) for rule in BASE_RULES)).alias(
        "base_failed"
    )
    return verdicts.select(
        "doc_id", *REPORTED_MEASURES, base_failed, "kept", "rejected_by"
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping first occurrences, and return per-document stats."""
    return remove_repeated_words(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start) AS n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 1024-token sequences."""
    return packing_manifest(read_table(spark, folder))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of a corpus, each with a checksum in place of its token ids."""
    pieces = tokenise_and_split(docs).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_pieces(pieces)
