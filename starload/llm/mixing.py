"""Weighted source mixing, sharded with a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order and repeated until its target is reached. The
resulting stream is split into blocks. Under a global shuffle of all blocks, the per-source block counts in one half of
the shards follow a multivariate hypergeometric distribution. Recursively bisecting the shards and sampling from that
distribution at each node therefore allocates the exact quotas as a global shuffle would. Each node has its own seed,
so a shard can compute its allocation independently by traversing the tree from the root. It then takes that many
blocks from its own range of each source's permutation and shuffles their documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    split,
    when,
    xxhash64,
)

from starload.llm.batches import word_count
from starload.llm.documents import as_struct_key, doc_key_columns, pack_rows
from starload.llm.ordering import with_prefix_sum
from starload.llm.splitting_tree import assign_blocks_to_shards
from starload.operators.frames import create_literal_df
from starload.sources.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `scale` times the corpus word count, using each source at most `max_epochs` times.

    The shard count grows with the mix so that each shard has at most `shard_blocks` blocks. One row per source is
    collected to the driver and broadcast, so exceeding `max_sources` raises an error.
    """

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 1_024
    shard_blocks: int = 2_048
    min_shards: int = 64
    max_sources: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """The result of `mix_sources`.

    `inputs` has one row per input row: key, offset (within its source's stream), size, source_size and target.
    `copies` has one row per sampled copy: key, offset, size, epoch, words, shard and position.
    `words` equals the document size, except that each source's last copy is truncated to meet the source's target.
    """

    inputs: DataFrame
    copies: DataFrame
    rows: DataFrame
    text_column: str

    def documents(self, *placement_columns: str) -> DataFrame:
        """Return the sampled copies with the input schema, partitioned by shard and in shuffled order within each.

        `placement_columns` are columns of `copies` to add. They overwrite any input columns with the same names.
        """
        joined_df = self.copies.join(self.rows.dropDuplicates(["key"]), "key")
        text = col("row")[self.text_column]
        truncated_text = array_join(
            F.slice(split(text, r"(?<=\S)(?=\s)"), 1, col("words").cast("int")), ""
        )
        row = col("row").withField(
            self.text_column,
            when(col("words") < col("size"), truncated_text).otherwise(text),
        )
        for name in placement_columns:
            row = row.withField(name, col(name))
        sorted_df = joined_df.repartition("shard").sortWithinPartitions(
            "shard", "position"
        )
        return sorted_df.select(row.alias("row")).select("row.*")

    def usage(self) -> DataFrame:
        """Return usage statistics for every input row, including duplicates.

        The columns are doc_id, source, size, source_size, target and taken (the number of words sampled).
        """
        sampled_word_counts = self.copies.groupBy("key", "offset").agg(
            F.sum("words").alias("taken")
        )
        usage_df = self.inputs.join(
            sampled_word_counts, ["key", "offset"], "left"
        ).fillna(0, "taken")
        return usage_df.select(
            "key.doc_id", "key.source", "size", "source_size", "target", "taken"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    settings: MixSettings = MixSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Sample exactly the target word count from each source. The result is deterministic for a given input and seed.

    `weights` is either a mapping by source, where missing sources get 0, or a sequence cycled over the sources in code
    point order. Null counts as a source and sorts last. Texts that are null or have no words have size 0 and are never
    sampled. Documents are never split across blocks: each belongs to the block where it starts, regardless of length.
    Duplicate rows are sampled as separate documents, empty input produces an empty mix, and other columns are
    preserved.
    """
    spark = docs.sparkSession
    key_columns = [
        *doc_key_columns(id_column, text_column),
        col(source_column).cast("string").alias("source"),
    ]
    doc_sizes = materialize(
        docs.select(as_struct_key(*key_columns), word_count(text_column).alias("size"))
    )
    source_sizes = _collect_source_sizes(doc_sizes, settings.max_sources)
    source_weights = (
        weights
        if isinstance(weights, Mapping)
        else dict(zip(source_sizes, cycle(weights)))
    )
    targets = compute_capped_targets(
        list(source_sizes.values()),
        [source_weights.get(source, 0) for source in source_sizes],
        settings,
    )
    quotas = [round(target) for target in targets]

    source_starts = accumulate(source_sizes.values(), initial=0)
    plan_rows = list(
        zip(
            source_sizes,
            range(len(source_sizes)),
            source_sizes.values(),
            source_starts,
            map(float, targets),
            quotas,
        )
    )
    schema = "source string, source_no int, source_size bigint, source_start bigint, target double, quota bigint"
    join_condition = col("key.source").eqNullSafe(col("source"))
    doc_offsets = _assign_source_offsets(
        doc_sizes.join(
            broadcast(create_literal_df(spark, plan_rows, schema)), join_condition
        ),
        settings.seed,
    )

    block_quotas = [-(-quota // settings.block_words) for quota in quotas]
    num_shards = max(
        settings.min_shards, -(-sum(block_quotas) // settings.shard_blocks)
    )
    blocks = assign_blocks_to_shards(spark, block_quotas, num_shards, settings.seed)
    # Force a sort-merge join: Spark estimates the size of `blocks` from the few shard rows it is generated from,
    # and would otherwise broadcast it.
    sharded_df = _replicate_to_quota(doc_offsets, settings).join(
        blocks.hint("merge"), ["source_no", "block"]
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("draw", "start"), "source_no", "start"
    )
    position = (row_number().over(shard_window) - 1).alias("position")
    inputs = doc_offsets.select("key", "offset", "size", "source_size", "target")
    copies = sharded_df.select(
        "key", "offset", "size", "epoch", "words", "shard", position
    )
    return Mixture(inputs, copies, pack_rows(docs, *key_columns), text_column)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[Fraction]:
    """Allocate words by weight, capping each source at `max_epochs` and redistributing the excess by weight."""
    if min(weights, default=0) < 0:
        raise ValueError("weights cannot be negative")
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(settings.scale) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        targets[source] = min(
            Fraction(settings.max_epochs * sizes[source]),
            remaining_words * nonzero_weights[source] / remaining_weight,
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def _collect_source_sizes(
    doc_sizes: DataFrame, max_sources: int
) -> dict[str | None, int]:
    totals = doc_sizes.groupBy("key.source").agg(F.sum("size")).take(max_sources + 1)
    if len(totals) > max_sources:
        raise ValueError(
            f"there are over {max_sources} sources; group them, or raise max_sources"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _assign_source_offsets(inputs: DataFrame, seed: int) -> DataFrame:
    """Add `draw`, a seeded hash that orders each source's rows, and `offset`, the word count of its preceding rows."""
    hashed_df = inputs.withColumn("draw", xxhash64(lit(seed), "key"))
    prefix_sum_df = with_prefix_sum(hashed_df, ["source_no", "draw", "key"], "size")
    return prefix_sum_df.withColumn("offset", col("before") - col("source_start"))


def _replicate_to_quota(doc_offsets: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document copy that starts within its source's quota, with its `start` offset and `block`."""
    sampled_df = doc_offsets.filter("size > 0 AND offset < quota")
    exploded_df = sampled_df.withColumn(
        "epoch", explode(expr("sequence(0L, (quota - offset - 1) DIV source_size)"))
    )
    copies = exploded_df.withColumn(
        "start", col("offset") + col("epoch") * col("source_size")
    )
    num_words = least("size", col("quota") - col("start"))
    return copies.withColumns(
        {"words": num_words, "block": expr(f"start DIV {settings.block_words}")}
    )
