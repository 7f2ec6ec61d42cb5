"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.corpus import apply_steps
from pitwall.llm.exact_dedup import drop_exact_duplicates
from pitwall.llm.jaccard_join import drop_near_duplicates
from pitwall.llm.mixing import apply_mix, mix_sources
from pitwall.llm.quality import filter_by_quality
from pitwall.llm.queries import SOURCE_WEIGHTS, packing_manifest, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null ids are dropped; repeats count once."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-gram similarity >= 0.8), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, preserving document ids."""
    return apply_mix(docs, mix_sources(docs, SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 1024-token sequences. Return one row per chunk."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory.

    Each intermediate output is deleted once the next stage completes, to avoid storing a copy of
    the corpus per stage. Extra columns pass through until packing. Empty input gives empty output.
    """
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_steps(read_table(spark, sf_dir), *steps)
