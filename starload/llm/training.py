"""Size-limited stratified sampling for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from starload.operators.frames import create_literal_df
from starload.sources.scratch import materialize

OVERSAMPLING_FACTOR = 2


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the examples (`rows`) and text size (`text_bytes`) collected to the driver, split evenly across labels.

    Sampling is hash-based, so it does not depend on row order or partitioning.
    """

    rows: int
    text_bytes: int

    def draw(self, labelled_df: DataFrame, by: str) -> DataFrame:
        """Sample at most `rows` distinct (label, `by`) pairs, dropping pairs that contain a null.

        Each label is downsampled during the scan, so the amount of data shuffled and ranked does not grow with the input.
        """
        labelled_df = labelled_df.select("label", by).dropna()
        counts_df = labelled_df.groupBy("label").count()
        label_counts = counts_df.take(self.rows + 1)
        if len(label_counts) > self.rows:
            raise ValueError(
                f"a sample of {self.rows} rows cannot hold an example of every label"
            )
        rows_per_label = self.rows // max(1, len(label_counts))
        with_counts_df = labelled_df.join(
            broadcast(
                create_literal_df(
                    labelled_df.sparkSession, label_counts, counts_df.schema
                )
            ),
            "label",
        )
        downsampled_df = (
            with_counts_df.filter(
                pmod(xxhash64(by), col("count")) < OVERSAMPLING_FACTOR * rows_per_label
            )
            .drop("count")
            .distinct()
        )
        rank = row_number().over(Window.partitionBy("label").orderBy(xxhash64(by), by))
        return (
            downsampled_df.withColumn("rank", rank)
            .filter(col("rank") <= rows_per_label)
            .drop("rank")
        )

    def collect(self, sampled_df: DataFrame) -> pa.Table:
        """Collect the sampled (label, text) rows that fit within `text_bytes`. Texts are skipped, never truncated."""
        candidates_df = sampled_df.select(
            "label",
            make_valid_utf8("text").alias("text"),
            xxhash64("text").alias("hash"),
        )
        candidates_df = materialize(
            candidates_df.dropna().distinct().withColumn("size", octet_length("text"))
        )
        candidates = sorted(candidates_df.select("hash", "label", "size").collect())
        labels = {label for _, label, _ in candidates}
        remaining_bytes = {label: self.text_bytes // len(labels) for label in labels}
        selected_keys = []
        for text_hash, label, size in candidates:
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_keys.append((text_hash, label))
        keys_df = create_literal_df(
            sampled_df.sparkSession,
            selected_keys,
            candidates_df.select("hash", "label").schema,
        )
        sample = candidates_df.join(
            broadcast(keys_df), ["hash", "label"], "left_semi"
        ).toArrow()
        return sample.sort_by([("hash", "ascending"), ("label", "ascending")]).select(
            ["label", "text"]
        )
