"""Recommends upcoming productions by the buyers they share with what a customer has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proscenium.session import stored


def _purchases(bought: DataFrame, upcoming: DataFrame, split_at: int) -> DataFrame:
    """(production, customer_id, ahead), dealt by production: each purchase with all ``upcoming`` productions its customer bought.

    The purchases of a customer with more than ``split_at`` productions are put together in several tasks.
    """
    marked = bought.join(upcoming.select("production", F.lit(True).alias("soon")).distinct(), "production", "left")
    customers = marked.groupBy("customer_id").agg(
        F.ceil(F.count(F.lit(1)) / split_at).cast("int").alias("splits"), F.collect_list(F.when(F.col("soon"), F.col("production"))).alias("ahead"))
    one = bought.join(customers.select("customer_id", "splits"), "customer_id").select(
        "customer_id", "production", F.pmod(F.xxhash64("production"), "splits").cast("int").alias("part"))
    ahead = customers.select("customer_id", "ahead", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("part"))
    return one.join(ahead, ["customer_id", "part"]).select("production", "customer_id", "ahead").repartition("production")


def _likeness(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """(production, other, likeness) from :func:`_purchases` and the number ``n`` of buyers of each production."""
    shared = purchases.select("production", F.explode("ahead").alias("other")).where("production <> other").groupBy("production", "other").agg(F.count(F.lit(1)).alias("both"))
    return (
        shared.join(buyers, "production").join(buyers.select(F.col("production").alias("other"), F.col("n").alias("m")), "other")
        .select("production", "other", (F.col("both") / (F.col("n") + F.col("m") - F.col("both"))).alias("likeness"))
    )


def audience_likeness(bought: DataFrame, upcoming: DataFrame, split_at: int = 1000) -> DataFrame:
    """(production, other, likeness) for every production and every ``upcoming`` other one that share a buyer.

    Likeness is the number of customers who bought both over those who bought
    either. ``bought`` has one row per customer and production. The pairs of a
    customer with more than ``split_at`` productions are counted in several tasks.
    """
    return _likeness(_purchases(bought, upcoming, split_at), bought.groupBy("production").agg(F.count(F.lit(1)).alias("n")))


def _candidates(purchases: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """(customer_id, other, likeness): for each purchase the first ``k`` of its production's list that the customer has not bought."""
    new = F.slice(F.array_except(F.slice("others", F.lit(1), F.size("ahead") + k), "ahead"), 1, k)
    return purchases.join(lists, "production").select("customer_id", "others", "unlike", F.explode(new).alias("other")).select(
        "customer_id", "other", (-F.col("unlike")[(F.array_position("others", F.col("other")) - 1).cast("int")]).alias("likeness"))


def recommend_shows(tickets: DataFrame, customers: DataFrame, performances: DataFrame, as_of="2021-07-01", k: int = 3) -> DataFrame:
    """(customer_id, rank, show_id, company_id, score): the ``k`` upcoming productions that suit each customer best.

    The score of a production is its greatest likeness to one that the customer
    bought. Equal scores are ordered by show and company; productions already
    bought or with score 0 are left out.

    Of the productions most like a given one, only the first ``k`` that the
    customer has not bought can matter. Each purchase travels with what its
    customer has bought of the upcoming ones, so no others are sent on.
    """
    key = ["show_id", "company_id"]
    complete = "show_id is not null and company_id is not null"
    sold = stored(
        tickets.where(complete).select("customer_id", *key).distinct().join(customers.select("customer_id").distinct(), "customer_id", "left_semi"),
        "recommend-sold")
    # Numbers in the order of the keys stand for productions.
    buyers = stored(sold.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).orderBy(*key).withColumn("production", F.monotonically_increasing_id()), "recommend-buyers")
    bought = sold.join(buyers, key).select("customer_id", "production")
    soon = performances.where(complete).where(F.col("perf_date") >= F.lit(as_of).cast("date")).select(*key).distinct()
    purchases = _purchases(bought, buyers.join(soon, key, "left_semi").select("production"), 1000)
    by_likeness = F.sort_array(F.collect_list(F.struct((-F.col("likeness")).alias("unlike"), "other")))
    lists = _likeness(purchases, buyers.select("production", "n")).groupBy("production").agg(by_likeness.alias("list")).select(
        "production", F.col("list.other").alias("others"), F.col("list.unlike").alias("unlike"))
    scored = _candidates(purchases, lists, k).repartition("customer_id").groupBy("customer_id", "other").agg(F.max("likeness").alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "other")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(buyers.withColumnRenamed("production", "other"), "other").select("customer_id", "rank", *key, "score")
