"""How strongly sales react to the price that buyers really paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proscenium.functions.columns import factor

TIERS = {"seats_100": 1.00, "seats_080": 0.80, "seats_070": 0.70, "seats_050": 0.50}


def show_price_elasticity(priced: DataFrame) -> DataFrame:
    """Per production and tariff price: performances, seats by discount tier, and the price elasticity of sales.

    ``priced`` has one row per seat, as ``rules.dynamic_ticket_prices`` returns
    it. The elasticity is the slope of the line through (ln of the mean price
    paid, ln of the seats sold), one point per performance: below 0, cheaper
    performances sold more. It is null when fewer than two mean prices differ.
    """
    group = ["show_id", "company_id", "price"]
    nights = priced.groupBy(*group, "perf_date", "hall_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("final_price").alias("paid"),
        *[F.count_if(F.col("factor") == factor(f)).alias(name) for name, f in TIERS.items()],
    )
    # Whole cents over a count: equal means give equal doubles, whatever the counts.
    mean = (F.col("paid") * 100).cast("long") / F.col("n")
    x, y = F.when(F.col("paid") > 0, F.log(mean)), F.log("n")
    return nights.groupBy(*group).agg(
        F.count(F.lit(1)).alias("performances"), F.sum("n").alias("seats"), *[F.sum(name).alias(name) for name in TIERS],
        F.when(F.min(x) < F.max(x), F.round(F.regr_slope(y, x), 6)).alias("elasticity"),
    )
