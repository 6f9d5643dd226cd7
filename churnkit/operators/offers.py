"""Which item to offer a customer, from what visitors of the same items bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.operators.activity import _is
from churnkit import config as C
from churnkit.plans.checkpoints import stored

#: Stands for "any item" where no match is left; every bought item matches it with 0.
_ANY = "any"


def _level(rank: Column) -> Column:
    """1 for rank 1, 2 for ranks 2 and 3, 3 for ranks 4 to 7, and so on."""
    return F.length(F.bin(rank))


def item_offers(events: DataFrame, customers: DataFrame) -> DataFrame:
    """The columns of `customers` with an offer for each: (itemid, match, buyers).

    An offer is an item that somebody bought and for which the customer has no event. Item j matches item i by the distinct
    visitors who have an event for i and bought j, divided by those who did either. The offer has the best match
    to any item of the customer, then the most buyers, then the smallest id; the three columns are NULL if no item is
    left. `customers` has one row per `visitorid`. Rows without a visitor or an item play no part.

    A customer with n items can rule out no more than n offers, so only the n + 1 best matches of each
    item can matter to it. Matches are joined by levels of their rank, which leaves out nearly all others.
    """
    known = events.where(F.col("visitorid").isNotNull() & F.col("itemid").isNotNull())
    seen = stored(known.groupBy("visitorid", "itemid").agg(F.max(F.coalesce(_is(C.TRANSACTION), F.lit(False))).alias("bought")), "visitor_items")
    own = stored(seen.join(customers.select("visitorid"), "visitorid", "left_semi").select("visitorid", "itemid"), "customer_items")
    buyers = seen.where("bought").groupBy("itemid").agg(F.count(F.lit(1)).alias("buyers")).withColumnRenamed("itemid", "offer")
    visitors = seen.groupBy("itemid").agg(F.count(F.lit(1)).alias("visitors"))

    relevant = seen.join(own.select("itemid").distinct(), "itemid", "left_semi").select("visitorid", "itemid")
    bought = seen.where("bought").select("visitorid", F.col("itemid").alias("offer"))
    both = relevant.join(bought, "visitorid").where("itemid != offer").groupBy("itemid", "offer").agg(F.count(F.lit(1)).alias("both"))
    match = (F.col("both") / (F.col("visitors") + F.col("buyers") - F.col("both"))).alias("match")
    matched = both.join(visitors, "itemid").join(buyers, "offer").select(F.col("itemid").cast("string").alias("near"), "offer", match, "buyers")

    counts = customers.select("visitorid").join(own.groupBy("visitorid").agg(F.count(F.lit(1)).alias("n")), "visitorid", "left").fillna(0, "n")
    most = (counts.agg(F.max("n")).first()[0] or 0) + 1
    popular = buyers.orderBy(F.desc("buyers"), "offer").limit(most).select(F.lit(_ANY).alias("near"), "offer", F.lit(0.0).alias("match"), "buyers")
    best_first = Window.partitionBy("near").orderBy(F.desc("match"), F.desc("buyers"), "offer")
    ranked = matched.unionByName(popular).withColumn("rank", F.row_number().over(best_first))
    ranked = ranked.where(F.col("rank") <= most).withColumn("level", _level(F.col("rank"))).drop("rank")

    asked = own.select("visitorid", F.col("itemid").cast("string").alias("near")).unionByName(customers.select("visitorid", F.lit(_ANY).alias("near")))
    asked = asked.join(counts, "visitorid").select("visitorid", "near", F.explode(F.sequence(F.lit(1), _level(F.col("n") + 1))).alias("level"))
    open_offers = asked.join(ranked, ["near", "level"]).join(own.withColumnRenamed("itemid", "offer"), ["visitorid", "offer"], "left_anti")
    # The smallest id wins a tie; -1 - id can't overflow.
    best = open_offers.groupBy("visitorid").agg(F.max(F.struct("match", "buyers", (-1 - F.col("offer")).alias("last"))).alias("best"))
    found = best.select("visitorid", (-1 - F.col("best.last")).alias("itemid"), "best.match", "best.buyers")
    return customers.join(found, "visitorid", "left")


def reengagement_offers(events: DataFrame, scored: DataFrame, threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """An offer for each at-risk customer who is to get a re-engagement email, see `item_offers`."""
    inactive = scored.where((F.col("churn_probability") > threshold) & (F.col("recommendation") == C.CAUSE_RECENCY[1]))
    customers = stored(inactive.select("visitorid", "churn_probability", "clv_estimate"), "inactive_customers")
    return item_offers(events, customers).select("visitorid", "itemid", "match", "buyers", "churn_probability", "clv_estimate")
