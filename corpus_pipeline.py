"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), processes the previous stage's full output, and returns the columns of `docs`;
the last adds shard and slot. The first stage drops null and empty texts, and the second drops duplicate rows. Nulls in
other columns, very long texts and extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starload.llm.decontamination import drop_contaminated
from starload.llm.mixing import mix_sources
from starload.llm.quality import drop_low_quality
from starload.llm.queries import SHARD_DIMENSIONS, SHARDS, SOURCE_WEIGHTS, read_table
from starload.llm.sharding import assign_hilbert_shards, write_shards
from starload.llm.simhash import drop_near_duplicates
from starload.session import build_session
from starload.sources.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, one row per sampled copy. A source's last copy may be truncated."""
    return (
        mix_sources(docs, SOURCE_WEIGHTS)
        .documents()
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard so that readers can prune shards by language, source and length."""
    return assign_hilbert_shards(docs, SHARD_DIMENSIONS, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.input), args.output, SHARD_DIMENSIONS)


if __name__ == "__main__":
    main()
