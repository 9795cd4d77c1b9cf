"""Exact product co-occurrence counts without enumerating pairs in the largest baskets.

A basket of n products yields about n^2 / 2 pairs, so a few bulk baskets can dominate the cost. Each
product therefore stores a bitmask of the bulk baskets that contain it, and bulk co-occurrences are
counted by intersecting the masks. Only regular baskets are counted pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.functions.nulls import not_null
from starmart.operators.joins import join_lookup
from starmart.runtime import materialize

BULK_BASKET_THRESHOLD = 200
TILE_SIZE = 64

# Maximum number of bulk baskets in a bigint mask. Any others are treated as regular baskets.
_MASK_BITS = 63
_PAIR_METADATA_COLUMNS = ("baskets_a", "baskets_b", "mask_a", "mask_b")


class BasketIndex:
    """Index of the distinct products in each basket, keyed by ``order_id`` by default.

    ``items`` has ``basket``, ``product_id``, the basket's ``size`` and its ``bulk_bit``, which is 0
    for regular baskets. Larger bulk baskets get lower bits. ``products`` has ``product_id``, its
    number of ``baskets`` and the ``mask`` of its bulk bits.
    """

    def __init__(
        self,
        lines: DataFrame,
        basket_col: str = "order_id",
        bulk_size: int = BULK_BASKET_THRESHOLD,
    ):
        valid_lines = lines.filter(not_null(basket_col, "product_id"))
        distinct_items = valid_lines.select(
            col(basket_col).alias("basket"), "product_id"
        ).distinct()
        items = materialize(_with_group_size(distinct_items, "basket"))
        largest_baskets = (
            items.filter(col("size") > bulk_size)
            .select("basket", "size")
            .distinct()
            .orderBy(desc("size"), "basket")
            .take(_MASK_BITS)
        )
        self.bulk = [row.basket for row in largest_baskets]
        self.items = items.withColumn("bulk_bit", self._bulk_bit(bulk_size))
        self.products = materialize(
            self.items.groupBy("product_id").agg(
                count("*").alias("baskets"), bit_or("bulk_bit").alias("mask")
            )
        )

    def pairs(self, min_shared: int, with_bulk: bool = False) -> DataFrame:
        """Return product pairs that co-occur in at least ``min_shared`` baskets of any size.

        Pairs found only in bulk baskets are omitted unless ``with_bulk`` is set. The result has
        ``shared``, plus ``product``, ``baskets`` and ``mask`` with the suffixes ``_a`` and ``_b``.
        Product metadata is attached before pairing to avoid joining against the pairs.
        """
        frequent_products = self.products.filter(col("baskets") >= min_shared)
        members = join_lookup(
            self.items.filter(col("size") > 1), frequent_products, "product_id", "inner"
        )
        members = members.withColumn("member", struct("product_id", "baskets", "mask"))
        regular_members = members.filter(col("bulk_bit") == 0)
        pairs = generate_cooccurrence_pairs(regular_members, "basket", "member").select(
            "a", "b", lit(1).alias("times")
        )
        if with_bulk and self.bulk:
            pairs = pairs.union(
                _generate_bulk_pairs(members, min_shared).select("a", "b", lit(0))
            )
        flattened_cols = [
            col(side)[field].alias(f"{field.removesuffix('_id')}_{side}")
            for side in "ab"
            for field in ("product_id", "baskets", "mask")
        ]
        return (
            pairs.select(
                *flattened_cols, "times", bit_count(shared_bulk_mask()).alias("in_bulk")
            )
            .groupBy("product_a", "product_b")
            .agg(
                (F.sum("times") + F.max("in_bulk")).alias("shared"),
                *[F.max(name).alias(name) for name in _PAIR_METADATA_COLUMNS],
            )
            .filter(col("shared") >= min_shared)
        )

    def mask_meetings(self, masks: DataFrame) -> DataFrame:
        """Return all ordered row pairs ``(a, b)`` whose masks overlap, including self-pairs.

        ``masks`` must have one row per ``mask``. Products with the same mask are in the same bulk
        baskets, so mask pairs can replace product pairs. Aggregate the result directly rather
        than materializing it.
        """
        bit, mask = col("bit"), col("mask")
        mask_rows = masks.filter(mask != 0).select(mask, struct("*").alias("row"))
        bits = lit([1 << position for position in range(len(self.bulk))])
        members = mask_rows.withColumn("bit", explode(bits)).filter(
            mask.bitwiseAND(bit) != 0
        )
        # A pair is generated once per shared bit. Deduplicate by keeping only the lowest bit.
        pairs = generate_cooccurrence_pairs(
            _with_group_size(members, "bit"), "bit", "row"
        )
        unique_pairs = pairs.filter(shared_bulk_mask().bitwiseAND(bit - 1) == 0)
        reversed_pair = struct(col("b").alias("a"), col("a").alias("b"))
        symmetric_pairs = unique_pairs.select(
            inline(array(struct("a", "b"), reversed_pair))
        )
        return symmetric_pairs.union(mask_rows.select("row", "row"))

    def _bulk_bit(self, bulk_size: int) -> Column:
        bit = when(col("size") <= bulk_size, 0)
        for position, basket_id in enumerate(self.bulk):
            bit = bit.when(col("basket") == basket_id, 1 << position)
        return bit.otherwise(0).cast("bigint")


def shared_bulk_mask() -> Column:
    """Return the bitmask of bulk baskets shared by the struct columns ``a`` and ``b``."""
    return col("a.mask").bitwiseAND(col("b.mask"))


def generate_cooccurrence_pairs(
    members: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return one ``(group_col, a, b)`` row with a < b per pair of distinct members in each group.

    ``members`` needs a ``size`` column with an upper bound on each group's size. Groups are hashed
    into tiles of about ``TILE_SIZE`` members, and tile pairs are distributed across tasks, so no
    task has to hold an entire large group.
    """
    tile_count = ceil(col("size") / TILE_SIZE)
    tile, other_tile = col("tile"), col("facing")
    low_tile = least(tile, other_tile)
    high_tile = greatest(tile, other_tile)
    return (
        members.withColumn("tile", pmod(xxhash64(member_col), tile_count))
        .withColumn("facing", explode(sequence(lit(0), tile_count - 1)))
        .groupBy(group_col, low_tile.alias("low"), high_tile.alias("high"))
        .agg(
            collect_list(when(tile == low_tile, col(member_col))).alias("firsts"),
            collect_list(when(tile == high_tile, col(member_col))).alias("seconds"),
        )
        .withColumn("first", explode("firsts"))
        .withColumn("second", explode("seconds"))
        .filter((col("low") < col("high")) | (col("first") < col("second")))
        .select(group_col, least("first", "second"), greatest("first", "second"))
        .toDF(group_col, "a", "b")
    )


def _generate_bulk_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Generate each pair that shares at least ``min_shared`` bulk baskets exactly once.

    With baskets ordered largest first, a pair is emitted from the basket where its shared count
    reaches ``min_shared``. Each product's ``min_shared - 1`` largest bulk baskets can therefore be
    skipped. This is the prefix filter of Chaudhuri, Ganti and Kaushik (2006).
    """
    larger_baskets_mask = col("bulk_bit") - 1
    prefix_members = members.drop("size").filter(
        (col("bulk_bit") != 0)
        & (bit_count(larger_baskets_mask.bitwiseAND(col("mask"))) >= min_shared - 1)
    )
    pairs = generate_cooccurrence_pairs(
        _with_group_size(prefix_members, "bulk_bit"), "bulk_bit", "member"
    )
    return pairs.filter(
        bit_count(larger_baskets_mask.bitwiseAND(shared_bulk_mask())) == min_shared - 1
    )


def _with_group_size(members: DataFrame, group_col: str) -> DataFrame:
    return join_lookup(
        members, members.groupBy(group_col).agg(count("*").alias("size")), group_col
    )
