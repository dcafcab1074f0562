"""Hot key detection and skew-aware joins that distribute hot keys across tasks."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from starload.sources.scratch import materialize

HOT_KEY_ROWS_CONF_KEY = "spark.starload.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

BROADCAST_BYTES_CONF_KEY = "spark.starload.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
BYTES_PER_CELL = 16

TASK_ROWS_CONF_KEY = "spark.starload.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Salt at most this many of the largest keys, or one per shuffle partition if that is more. Any unsalted key is
# therefore either below the threshold or smaller than an average partition.
MAX_HOT_KEYS = 1_000
SAMPLES_AT_THRESHOLD = 200

# Use just enough salt buckets to balance hot keys across the shuffle partitions.
SALT_BUCKETS_AT_THRESHOLD = 4
SALT_BUCKETS_PER_PARTITION = 8
MAX_SALT_BUCKETS = 16_384

TILE_ROWS = 256

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of `key` and the total number of salt buckets (`ways`) to distribute their rows across.

    `sizes` maps each hot key's hash to its row count, estimated from a sample. Estimation errors and hash collisions
    affect only partitioning, never results: every row is processed whether or not its key is considered hot.
    """

    key: tuple[str, ...]
    sizes: Mapping[int, float]
    ways: int

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling `df` in one job that reads only the key columns. Null counts as a key value."""
        conf = df.sparkSession.conf
        threshold = int(conf.get(HOT_KEY_ROWS_CONF_KEY, str(DEFAULT_HOT_KEY_ROWS)))
        fraction = min(1.0, SAMPLES_AT_THRESHOLD / threshold)
        sample_counts = (
            df.select(*key)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*key).alias("hash"))
            .count()
        )
        hot_keys = sample_counts.filter(col("count") >= threshold * fraction).orderBy(
            desc("count")
        )
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        sizes = {
            row["hash"]: row["count"] / fraction
            for row in hot_keys.take(max(MAX_HOT_KEYS, num_partitions))
        }
        bucket_limit = SALT_BUCKETS_PER_PARTITION * num_partitions
        required_buckets = math.ceil(
            SALT_BUCKETS_AT_THRESHOLD * sum(sizes.values()) / threshold
        )
        return cls(
            tuple(key), sizes, min(required_buckets, bucket_limit, MAX_SALT_BUCKETS)
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def estimated_rows(self) -> float:
        return sum(self.sizes.values())

    def renamed(self, *key: str) -> HotKeys:
        """Return a copy with the same hot keys under different column names."""
        return replace(self, key=key)

    def is_hot(self) -> Column:
        return self._is_among(self.sizes)

    @property
    def placement(self) -> tuple[str, ...]:
        """The partitioning columns for rows returned by `salted`."""
        return (*self.key, SALT_COLUMN) if self else self.key

    def salted(self, df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Add a salt column to `df` if there are hot keys.

        Rows with equal values in `hash_cols`, which must include the key, get the same salt.
        """
        if not self:
            return df
        salt = pmod(xxhash64(*hash_cols), self._salt_count()).cast("int")
        return df.withColumn(SALT_COLUMN, when(self.is_hot(), salt).otherwise(0))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "left",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join `df` to `lookup_df`, which has few rows per key; `how` is inner, left, left_semi or left_anti.

        Rows with a hot key are salted across tasks, and the matching lookup rows are replicated for each salt. Rows
        from `salted` keep their salt and are not reshuffled if already split by `placement` into `tasks` partitions.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would show the repeated lookup rows")
        if self:
            if df.select(*self.key).dtypes != lookup_df.select(*self.key).dtypes:
                raise TypeError(
                    f"both sides need the same types in {self.key}, or their hashes would differ"
                )
            salt_count = self._salt_count()
            if SALT_COLUMN not in df.columns:
                df = df.withColumn(
                    SALT_COLUMN,
                    when(self.is_hot(), deterministic_salt(df, salt_count)).otherwise(
                        0
                    ),
                )
            lookup_df = lookup_df.withColumn(
                SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
            )
        if tasks:
            df, lookup_df = (
                side.repartition(tasks, *self.placement) for side in (df, lookup_df)
            )
        return df.join(lookup_df, list(self.placement), how).drop(SALT_COLUMN)

    def _salt_count(self) -> Column:
        """Return the number of salt buckets per key: a proportional share of `ways` for hot keys, otherwise 1.

        Counts are rounded up to a power of two to keep the expression small.
        """
        rows_per_bucket = self.estimated_rows / self.ways
        tiers = defaultdict(list)
        for key_hash, size in self.sizes.items():
            tiers[2 ** max(0, math.ceil(math.log2(size / rows_per_bucket)))].append(
                key_hash
            )
        return coalesce(
            *(
                when(self._is_among(hashes), salt_count)
                for salt_count, hashes in tiers.items()
            ),
            lit(1),
        )

    def _is_among(self, hashes: Iterable[int]) -> Column:
        """Check whether the key's hash is in `hashes`. Uses SQL because `isin` makes several JVM calls per value."""
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        values_sql = ", ".join(f"{value}L" for value in hashes)
        return expr(f"xxhash64({key_sql}) IN ({values_sql})")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Detect hot keys in `df` and join with salting. If `df` is expensive, detect them on its source instead."""
    return HotKeys.of(df, key).join(df, lookup_df, how)


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join that distributes skewed many-to-many keys, where a small input can produce a large output.

    For each such key, the `left_df` rows, which must be distinct, are split into tiles, and the `right_df` rows are
    replicated to every tile.
    """
    tile_counts = left_df.groupBy(*key).agg(
        ceil(count("*") / TILE_ROWS).alias("_tiles")
    )
    hot_keys = materialize(tile_counts.filter("_tiles > 1"))
    if hot_keys.isEmpty():
        return left_df.join(right_df.hint("merge"), list(key))
    tiled_df = lookup_join(left_df, hot_keys, key).withColumn(
        "_tile", pmod(xxhash64(*left_df.columns), "_tiles")
    )
    replicated_df = lookup_join(right_df, hot_keys, key).withColumn(
        "_tile", explode_outer(expr("sequence(0, _tiles - 1)"))
    )
    # An explicit partition count prevents AQE from coalescing the partitions based on their small input size.
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_key = [*key, "_tile"]
    left, right = (
        side.drop("_tiles").fillna(0, "_tile").repartition(num_partitions, *join_key)
        for side in (tiled_df, replicated_df)
    )
    return left.join(right.hint("merge"), join_key).drop("_tile")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Use a broadcast join to avoid shuffling `df` if `lookup_df` is small enough, otherwise a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(key), how)
    return salted_join(df, lookup_df, key, how)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `lookup_df` if its measured size is small enough. For join keys that cannot be skewed."""
    return broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Check whether `lookup_df` fits within the broadcast threshold.

    Runs one job, so the input should be materialized. Nested columns must have a fixed size.
    """
    lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        lengths, lit(BYTES_PER_CELL * _count_cells(lookup_df.schema)).cast("bigint")
    )
    return (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        lookup_df.sparkSession
    )


def _count_cells(dtype: DataType) -> int:
    return (
        1 + sum(_count_cells(field.dataType) for field in dtype)
        if isinstance(dtype, StructType)
        else 1
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)))


def compute_task_count(df: DataFrame) -> int | None:
    """Count `df` and return the number of tasks needed to stay within the per-task row limit.

    The result is rounded up to a multiple of the default parallelism. Returns None if one task is enough.
    """
    spark = df.sparkSession
    required_tasks = math.ceil(
        df.count() / int(spark.conf.get(TASK_ROWS_CONF_KEY, str(DEFAULT_TASK_ROWS)))
    )
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(required_tasks / cores) * cores if required_tasks > 1 else None


def split_into_bounded_scans(df: DataFrame) -> list[DataFrame]:
    """Split `df`, which must read whole Parquet files, into scans totaling about `compute_task_count` tasks.

    Spark packs a scan's files into one task per core, up to a limit on compressed bytes. A task can then hold millions
    of rows, which a partitioned write sorts and spills. To avoid this, each wave of tasks gets a separate scan.
    """
    spark = df.sparkSession
    files = sorted(map(unquote, df.inputFiles()))
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files) <= cores
        or (num_scans := (compute_task_count(df) or cores) // cores) == 1
    ):
        return [df]
    return [
        spark.read.schema(df.schema).parquet(*paths)
        for paths in batched(files, math.ceil(len(files) / num_scans))
    ]


def deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in [0, `num_buckets`) that, unlike a random salt, is stable across task retries.

    The hash includes the partition ID so that exact duplicates are also spread across buckets.
    """
    return pmod(xxhash64(spark_partition_id(), *df.columns), num_buckets).cast("int")
