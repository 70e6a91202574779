"""Unit prices of items over time and between trade zones, from the listing rows of stored pages.

An offer is a row with a quantity above 0 and a price of 0 or more (see ``listings.cell_numbers``). Its item is the
second cell, without outer spaces and in lower case; rows without an item are no offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.operators.versions import newest_first_key
from feedsmith.plans.listings import cell_numbers, extract_listing_rows

HISTORY_DAYS = 30
BARGAIN_SHARE = 0.5
# Days whose usual prices are worked out together. Longer spans copy fewer prices but bring more of an item's together.
SPAN_DAYS = 10


def offers(snapshots: DataFrame) -> DataFrame:
    """Every offer: its page and row, zone and time of capture, the listing's id, the item and the unit price."""
    rows = extract_listing_rows(snapshots, keep=["snapshot_id", "zone", "captured_at"])
    item = F.lower(F.trim(F.try_element_at("cells", F.lit(2))))
    return (
        rows.select("snapshot_id", "row_no", "zone", "captured_at", F.try_element_at("cells", F.lit(1)).alias("listing_id"),
                    item.alias("item"), *cell_numbers())
        .where("quantity > 0 and price >= 0 and item != ''")
        .select("snapshot_id", "row_no", "zone", "captured_at", "listing_id", "item",
                (F.col("price") / F.col("quantity")).alias("unit_price"))
    )


def item_price_history(snapshots: DataFrame) -> DataFrame:
    """Each item's lowest unit price per zone and day, beside that of the last day before with an offer.

    A listing on several pages of a day counts once in ``offers``. ``previous_day`` and ``previous_low`` are NULL on
    an item's first day in a zone.
    """
    by_day = Window.partitionBy("zone", "item").orderBy("day")
    days = offers(snapshots).groupBy("zone", "item", F.to_date("captured_at").alias("day")).agg(
        F.countDistinct("listing_id").alias("offers"), F.min("unit_price").alias("low")
    )
    return days.select(
        "zone", "item", "day", "offers", "low",
        F.lag("day").over(by_day).alias("previous_day"), F.lag("low").over(by_day).alias("previous_low"),
    )


def cross_zone_margins(snapshots: DataFrame) -> DataFrame:
    """For each item on offer in several zones, where it is now cheapest and where it sells highest.

    A zone's price is the lowest unit price on its latest page with an offer for the item; of pages captured at the
    same time the one with the smallest id counts. Equal prices go to the zone that sorts first.
    """
    found = offers(snapshots)
    latest = F.min(F.struct(newest_first_key(found, "captured_at").alias("age"), "snapshot_id", "unit_price"))
    prices = found.groupBy("item", "zone").agg(latest["unit_price"].alias("price"))
    best = prices.groupBy("item").agg(
        F.min(F.struct("price", "zone")).alias("buy"),
        F.min(F.struct((-F.col("price")).alias("low"), "zone")).alias("sell"),
        F.count(F.lit(1)).alias("zones"),
    )
    return best.where("zones > 1").select(
        "item", F.col("buy.zone").alias("buy_zone"), F.col("buy.price").alias("buy_price"),
        F.col("sell.zone").alias("sell_zone"), (-F.col("sell.low")).alias("sell_price"),
        (-F.col("sell.low") - F.col("buy.price")).alias("margin"), "zones",
    )


def usual_prices(offers: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """For every item and day with an offer, the median unit price of the item's offers on the ``days`` before.

    Of an even number of offers the lower of the two middle prices counts. Days without earlier offers are absent.
    Offers are counted by price, and each count is handed to the spans of ``SPAN_DAYS`` days that look back on it,
    rather than to every single day. The median of each day of a span is read off the running count of a window sorted
    by price, so an item that most offers are for is never held in memory.
    """
    counts = offers.groupBy("item", "day", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    number = F.unix_date("day")
    spans = F.sequence(F.floor((number + 1) / SPAN_DAYS), F.floor((number + days) / SPAN_DAYS))
    # Dealt out and sorted here, before the window adds a column for each day.
    handed = (
        counts.select("item", F.explode(spans).alias("span"), number.alias("number"), "unit_price", "n")
        .repartition("item", "span").sortWithinPartitions("item", "span", "unit_price")
    )

    by_price = Window.partitionBy("item", "span").orderBy("unit_price")
    up_to = by_price.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = by_price.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.col("span") * SPAN_DAYS
    seen = [F.when((first + i - F.col("number")).between(1, days), F.col("n")) for i in range(SPAN_DAYS)]
    counted = handed.select(
        "item", "span", "unit_price",
        *(F.sum(n).over(up_to).alias(f"running_{i}") for i, n in enumerate(seen)),
        *(F.sum(n).over(whole).alias(f"history_{i}") for i, n in enumerate(seen)),
    )
    medians = counted.groupBy("item", "span").agg(
        *(F.min(F.when(F.expr(f"2 * running_{i} >= history_{i}"), F.col("unit_price"))).alias(f"usual_{i}") for i in range(SPAN_DAYS)),
        *(F.max(f"history_{i}").alias(f"history_{i}") for i in range(SPAN_DAYS)),
    )
    by_day = F.inline(F.array(*(
        F.struct(F.date_from_unix_date((first + i).cast("int")).alias("day"), F.col(f"history_{i}").alias("history"),
                 F.col(f"usual_{i}").alias("usual_price"))
        for i in range(SPAN_DAYS)
    )))
    return medians.select("item", by_day).where("history > 0").join(
        offers.select("item", "day").distinct(), ["item", "day"], "left_semi"
    )


def bargain_listings(
    snapshots: DataFrame, out: str, days: int = HISTORY_DAYS, share: float = BARGAIN_SHARE
) -> DataFrame:
    """Offers for less than ``share`` of what their item usually cost, in any zone, on the ``days`` before.

    The pages are parsed once; their offers are stored under ``out``. See :func:`usual_prices`.
    """
    offers(snapshots).withColumn("day", F.to_date("captured_at")).select(
        "snapshot_id", "row_no", "zone", "item", "day", "unit_price"
    ).write.mode("errorifexists").parquet(f"{out}/offers")
    found = snapshots.sparkSession.read.parquet(f"{out}/offers")
    return found.join(usual_prices(found, days), ["item", "day"]).where(
        F.col("unit_price") < share * F.col("usual_price")
    ).select("snapshot_id", "row_no", "zone", "item", "day", "unit_price", "usual_price", "history")
