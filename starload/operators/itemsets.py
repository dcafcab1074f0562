"""Exact frequent pair and frequent itemset mining that handles large baskets and skewed items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from starload.operators.frames import union_all
from starload.operators.skew import HotKeys, lookup_join, salted_join, tiled_join
from starload.sources.scratch import materialize

TILE_ITEMS = 256


class Baskets:
    """Distinct (basket, item) memberships for itemset mining. Both columns must be non-null.

    A large basket is never collected into a single row or task. Baskets with more than `tile_items` items are either
    split into tiles of roughly that size or excluded from pair generation.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        tile_items: int = TILE_ITEMS,
    ):
        self.members = materialize(
            rows.select(
                col(basket_col).alias("basket"), col(item_col).alias("item")
            ).distinct()
        )
        self.tile_items = tile_items

    def count(self) -> int:
        return self.members.select("basket").distinct().count()

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return (a, b, baskets, baskets_a, baskets_b) for items a < b that co-occur in at least `min_baskets` baskets.

        Items below that support are pruned first. A frequent pair must still occur after any `min_baskets` - 1 baskets
        are removed, so up to that many of the largest baskets are excluded from candidate generation and only
        contribute to the support counts.
        """
        frequent_items = (
            self.members.groupBy("item")
            .count()
            .filter(col("count") >= min_baskets)
            .select("item")
        )
        members = lookup_join(
            self.members, materialize(frequent_items), ["item"], "left_semi"
        )
        tile_counts = members.groupBy("basket").agg(
            ceil(F.count("*") / self.tile_items).alias("tiles")
        )
        large_baskets = materialize(tile_counts.filter("tiles > 1"))
        largest_ids = [
            row.basket
            for row in large_baskets.orderBy(desc("tiles"), "basket").take(min_baskets)
        ]
        is_excluded = col("basket").isin(largest_ids[: min_baskets - 1])

        tiles = self._tiles(members.filter(~is_excluded), large_baskets)
        candidates = _pairs_within_tiles(tiles)
        if len(largest_ids) == min_baskets:
            candidates = union_all(
                [candidates, _pairs_across_tiles(tiles.filter("tiles > 1"))]
            )
        can_be_frequent = col("count") >= min_baskets - len(
            largest_ids[: min_baskets - 1]
        )
        pairs = candidates.groupBy("a", "b").count().filter(can_be_frequent)

        item_stats = self.members.groupBy("item").agg(
            F.count("*"), collect_list(when(is_excluded, col("basket")))
        )
        hot_items = HotKeys.of(self.members, ["item"])
        for side in ("a", "b"):
            pairs = hot_items.renamed(side).join(
                pairs,
                item_stats.toDF(side, f"baskets_{side}", f"aside_{side}"),
                "inner",
            )
        support = (col("count") + size(array_intersect("aside_a", "aside_b"))).alias(
            "baskets"
        )
        return pairs.select("a", "b", support, "baskets_a", "baskets_b").filter(
            col("baskets") >= min_baskets
        )

    def frequent_sets(self, min_baskets: int) -> DataFrame:
        """Return (items, baskets) for all itemsets of two or more items that occur in at least `min_baskets` baskets.

        Itemsets grow by one item per level (Apriori), from least to most frequent item. Each candidate is checked only
        against the baskets that contain its prefix, which avoids enumerating the subsets of any basket.
        """
        a_is_rarer = col("baskets_a") <= col("baskets_b")
        ordered_pair = (
            when(a_is_rarer, array("a", "b")).otherwise(array("b", "a")).alias("items")
        )
        pairs = materialize(
            self.frequent_pairs(min_baskets).select(ordered_pair, "baskets")
        )
        levels = [pairs]
        candidates = _generate_candidates(pairs, pairs)
        singletons = self.members.select("basket", array("item").alias("items"))
        occurrences = self._extend(singletons, _split_last_item(candidates).distinct())
        while not candidates.isEmpty():
            occurrences = self._extend(occurrences, candidates)
            support_counts = occurrences.groupBy("items").agg(
                F.count("*").alias("baskets")
            )
            levels.append(
                materialize(support_counts.filter(col("baskets") >= min_baskets))
            )
            candidates = _generate_candidates(levels[-1], pairs)
        return union_all(levels).withColumn("items", sort_array("items"))

    def _tiles(self, members: DataFrame, large_baskets: DataFrame) -> DataFrame:
        with_tile_counts = salted_join(members, large_baskets, ["basket"]).fillna(
            1, ["tiles"]
        )
        tile = pmod(xxhash64("item"), "tiles").alias("tile")
        return with_tile_counts.groupBy("basket", "tiles", tile).agg(
            sort_array(collect_list("item")).alias("items")
        )

    def _extend(self, occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
        """Extend each (basket, items) occurrence with every candidate `item` that the basket also contains."""
        extensions = salted_join(occurrences, candidates, ["items"], "inner")
        matches = extensions.join(self.members, ["basket", "item"], "left_semi")
        return materialize(
            matches.select("basket", array_append("items", col("item")).alias("items"))
        )


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("position") + 2, size("items"))
    exploded_df = tiles.select("items", posexplode("items").alias("position", "a"))
    return exploded_df.select("a", explode(later_items).alias("b"))


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    earlier_tiles = explode(sequence(lit(0), col("tile") - 1)).alias("tile")
    replicated_df = tiles.filter("tile > 0").select(
        "basket", col("items").alias("others"), earlier_tiles
    )
    joined_df = replicated_df.join(tiles, ["basket", "tile"]).select(
        "others", explode("items").alias("one")
    )
    pairs = joined_df.select("one", explode("others").alias("other"))
    return pairs.select(
        least("one", "other").alias("a"), greatest("one", "other").alias("b")
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (items, item) candidates where `item` is frequent with both the itemset's last item and its prefix."""
    prefix = F.slice("items", 1, size("items") - 1).alias("stem")
    successors = pairs.select(
        col("items")[0].alias("last"), col("items")[1].alias("item")
    )
    split_itemsets = itemsets.select(
        "items", prefix, element_at("items", -1).alias("last")
    )
    candidates = tiled_join(split_itemsets, successors, ["last"])
    prefix_extensions = _split_last_item(itemsets).withColumnRenamed("items", "stem")
    return materialize(
        candidates.join(prefix_extensions, ["stem", "item"], "left_semi").select(
            "items", "item"
        )
    )


def _split_last_item(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(
        F.slice("items", 1, size("items") - 1).alias("items"),
        element_at("items", -1).alias("item"),
    )
