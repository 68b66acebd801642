"""Top co-occurring products for each product, based on exact basket counts.

Products get integer IDs, and baskets are shuffled as arrays of IDs. Pairs are generated and
partially aggregated within a task, so only their counts are shuffled and cost scales with the
observed pairs rather than the catalogue size. Large baskets are split into chunks, and each pair of
chunks is counted separately, which distributes the work across tasks without losing any pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    ifnull,
    least,
    lit,
    pmod,
    stack,
    to_json,
    when,
)

from tillscope.operators.baskets import get_basket_items
from tillscope.operators.filters import drop_missing
from tillscope.operators.joins import lookup_join, get_shuffle_partitions
from tillscope.operators.ranking import top_n, with_position
from tillscope.sources.workspace import checkpointed, stage_as_parquet

LINES_PER_CHUNK = 512


def find_top_cooccurrences(
    lines: DataFrame, partners: int = 5, piece_lines: int = LINES_PER_CHUNK
) -> DataFrame:
    """Return the top co-occurring partners of each `product` by `basket_count`, then by name.

    Also returns each partner's rank (`place`), `confidence` (its share of the product's baskets)
    and `lift`. The chunk size, `piece_lines`, only affects performance and never the result.
    """
    items_df = get_basket_items(lines)
    basket_sizes_df = checkpointed(
        items_df.groupBy("order_id").agg(count("*").alias("lines"))
    )
    products_df = _assign_canonical_products(items_df, partners)
    canonical_df = products_df.filter("product = stand_in").select("product")
    catalogue_df = stage_as_parquet(with_position(canonical_df, ["product"], "number"))
    chunks_df = stage_as_parquet(
        _chunk_baskets(items_df, catalogue_df, basket_sizes_df, piece_lines)
    )
    top_partners_df = stage_as_parquet(
        _select_top_partners(chunks_df, catalogue_df, partners)
    )
    confidence = col("basket_count") / col("baskets")
    return lookup_join(
        products_df, top_partners_df, "stand_in", spread_by=["product"]
    ).select(
        "product",
        "place",
        "partner",
        "basket_count",
        confidence.alias("confidence"),
        (confidence / (col("partner_baskets") / basket_sizes_df.count())).alias("lift"),
    )


def _assign_canonical_products(items_df: DataFrame, partners: int) -> DataFrame:
    """Map each product to a canonical product (`stand_in`) that has the same top partners.

    Products in exactly the same baskets, such as one-off notes on a large invoice, always tie.
    Ties are broken by name, so any after the first `partners` + 1 can never be a top partner, and
    they have the same partners as the last of those. Excluding them from the count keeps the cost
    linear in their number. All other products map to themselves.
    """
    min_order_id = F.min("order_id")
    max_order_id = F.max("order_id")
    basket_signature = when(
        (min_order_id == max_order_id) | (count("*") == 2),
        to_json(array(min_order_id, max_order_id)),
    )
    products_df = checkpointed(
        items_df.groupBy("product").agg(basket_signature.alias("baskets"))
    )
    ranked_df = top_n(
        drop_missing(products_df, ["baskets"]),
        ["product"],
        partners + 1,
        by=["baskets"],
    )
    canonical_df = ranked_df.filter(col("place") > partners).select(
        "baskets", "product"
    )
    canonical_df = stage_as_parquet(canonical_df.toDF("baskets", "twin"))
    return lookup_join(
        products_df, canonical_df, "baskets", "left", spread_by=["product"]
    ).select("product", least("product", "twin").alias("stand_in"))


def _chunk_baskets(
    items_df: DataFrame,
    catalogue_df: DataFrame,
    basket_sizes_df: DataFrame,
    piece_lines: int,
) -> DataFrame:
    """Split each basket into one or more chunks (`piece`) of distinct product IDs (`members`)."""
    chunk_counts_df = basket_sizes_df.select(
        "order_id", ceil(col("lines") / piece_lines).alias("pieces")
    )
    indexed_df = lookup_join(items_df, catalogue_df, "product", spread_by=["order_id"])
    return (
        lookup_join(
            indexed_df,
            stage_as_parquet(chunk_counts_df.filter("pieces > 1")),
            "order_id",
            "left",
            spread_by=["number"],
        )
        .groupBy(
            "order_id", pmod(F.hash("number"), ifnull("pieces", lit(1))).alias("piece")
        )
        .agg(collect_set("number").alias("members"))
    )


def _count_cooccurrences(chunks_df: DataFrame) -> DataFrame:
    """Compute `basket_count` for each co-occurring pair of product IDs (`low`, `high`)."""
    left_df, right_df = (
        chunks_df.select("order_id", col("members").alias(n)) for n in ("lows", "highs")
    )
    # Pin the partition count: AQE would size partitions by the arrays, not the exploded pairs.
    return (
        left_df.join(right_df, "order_id")
        .repartition(get_shuffle_partitions(chunks_df), "order_id", "lows", "highs")
        .select(explode("lows").alias("low"), "highs")
        .select("low", explode("highs").alias("high"))
        .filter(col("low") < col("high"))
        .groupBy("low", "high")
        .agg(count("*").alias("basket_count"))
    )


def _select_top_partners(
    chunks_df: DataFrame, catalogue_df: DataFrame, partners: int
) -> DataFrame:
    """Return each canonical product's top partners, with the names and basket counts of both."""
    symmetric_pairs = stack(lit(2), "low", "high", "high", "low").alias(
        "number", "partner_number"
    )
    pair_counts_df = _count_cooccurrences(chunks_df).select(
        symmetric_pairs, "basket_count"
    )
    top_partners_df = top_n(
        pair_counts_df,
        [desc("basket_count"), "partner_number"],
        partners,
        by=["number"],
    )
    basket_counts_df = (
        chunks_df.select(explode("members").alias("number")).groupBy("number").count()
    )
    lookup_df = stage_as_parquet(
        basket_counts_df.join(catalogue_df, "number").select(
            "number", "product", "count"
        )
    )
    return lookup_join(
        checkpointed(top_partners_df).join(
            lookup_df.toDF("number", "stand_in", "baskets"), "number"
        ),
        lookup_df.toDF("partner_number", "partner", "partner_baskets"),
        "partner_number",
        spread_by=["number"],
    )
