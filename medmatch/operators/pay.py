"""Pay tables: net monthly pay for gross salaries, the inverse, and one monthly scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.pay import (DAYS_PER_MONTH, PAY_UNIT_WON, annual_insurance, gross_for_net_monthly,
                             net_monthly, pay_columns)


def net_pay_table(postings: DataFrame) -> DataFrame:
    """Net monthly won for each gross-yearly posting (pay type 6, pay present)."""
    df = postings.filter((F.col("pay_type") == 6) & F.col("pay").isNotNull())
    g = (F.col("pay") * PAY_UNIT_WON).cast("bigint")
    return df.select("board_idx", g.alias("gross_annual_won")).select(
        "board_idx", "gross_annual_won", annual_insurance("gross_annual_won").alias("insurance_won"),
        net_monthly("gross_annual_won").alias("net_monthly_won"))


def gross_pay_table(postings: DataFrame) -> DataFrame:
    """Gross yearly won reaching each net-monthly offer (pay type 5, pay > 0).

    The bisection runs once per distinct offer and is joined back, so a
    popular amount costs one evaluation however many postings carry it.
    """
    df = postings.filter((F.col("pay_type") == 5) & F.col("pay").isNotNull() & (F.col("pay") > 0))
    df = df.select("board_idx", (F.col("pay") * PAY_UNIT_WON).cast("bigint").alias("net_monthly_won"))
    amounts = df.select("net_monthly_won").distinct().withColumn(
        "gross_annual_won", gross_for_net_monthly("net_monthly_won"))
    return df.join(amounts, "net_monthly_won").select("board_idx", "net_monthly_won", "gross_annual_won")


def monthly_pay(postings: DataFrame) -> DataFrame:
    """Net monthly, gross yearly (converted to net) and daily (x20, untaxed) offers on one monthly scale."""
    cols = pay_columns("pay_type", "pay")
    t = F.col("pay_type")
    pay = (F.when(t == 5, cols["pay_month"].cast("double"))
           .when(t == 6, net_monthly(cols["pay_year"]).cast("double"))
           .when(t == 7, cols["pay_day"].cast("double") * DAYS_PER_MONTH)
           .otherwise(cols["pay_month"].cast("double")))
    return postings.select("board_idx", pay.alias("pay"))


def pay_quantiles(rows: DataFrame, keys: list[str], amount: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``amount`` per group, linear between neighbours, with the number of ``postings``.

    Amounts repeat a lot, so equal ones are counted before anything is sorted.
    """
    counts = rows.groupBy(*keys, amount).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("below", F.sum("n").over(group.orderBy(amount))).withColumn("total", F.sum("n").over(group))

    def at(position):  # the amount with this 0-based position
        return F.min(F.when(F.col("below") > position, F.col(amount)))

    def quantile(q: float):
        place = F.lit(q) * (F.col("total") - 1)
        lower, upper, part = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        return lower + (upper - lower) * part

    return ranked.groupBy(*keys).agg(F.sum("n").alias("postings"), *[quantile(q).alias(name) for name, q in quantiles.items()])
