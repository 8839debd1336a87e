"""Tables for planning: a cube of subtotals, customer scores, joint purchases and a forecast.

All work on the published fact, which holds each sale once, and sum it to few rows per
key before anything is exchanged.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import date_of_key
from tallystar.functions.money import revenue
from tallystar.operators.calendar import Calendar
from tallystar.operators.ranking import dense_rank_rows
from tallystar.operators.references import few_in_place
from tallystar.plans.publish import PUBLISH_FACT_SALES_SQL
from tallystar.plans.reports import in_period
from tallystar.session import materialize

_PUBLISHED_SQL = f"WITH published AS ({PUBLISH_FACT_SALES_SQL})"

CUBE_COLUMNS = ["month_key", "category", "region_group", "channel_name"]
#: Orders of these columns. Every subset of them is the beginning of one.
CUBE_ORDERS = [[CUBE_COLUMNS[i] for i in order] for order in (
    (0, 1, 2, 3), (1, 2, 3, 0), (2, 3, 0, 1), (3, 0, 1, 2), (0, 2, 1, 3), (1, 3, 0, 2))]


# -- subtotals ------------------------------------------------------------------------------

def sales_cube(fact: DataFrame, product: DataFrame, region: DataFrame, channel: DataFrame) -> DataFrame:
    """Customers, rows, units and revenue for every subset of month, category, region group and channel.

    ``grouped_by`` names the columns of a row's subset; the others are null. A customer is
    counted for a subset in the first of its cells with the same values there. Sorted by an
    order that begins with the subset, that is a cell whose values differ from those before it. So
    each cell of a customer is exchanged, but not once for every subset.
    """
    lines = (fact.join(few_in_place(product.select("product_key", "category")), "product_key")
             .join(few_in_place(region.select("region_key", "region_group")), "region_key")
             .join(few_in_place(channel.select("channel_key", "channel_name")), "channel_key"))
    sums = {"sale_rows": F.count(F.lit(1)), "units": F.sum("quantity"), "revenue": F.sum("sales_amount")}
    totals = lines.groupBy(*CUBE_COLUMNS).agg(*[c.alias(n) for n, c in sums.items()])
    subsets = [list(s) for n in range(len(CUBE_COLUMNS) + 1) for s in combinations(CUBE_COLUMNS, n)]
    cells = lines.select("customer_key", *CUBE_COLUMNS).distinct()
    for order in CUBE_ORDERS:
        before = Window.partitionBy("customer_key").orderBy(*order)
        starts = {_count_name(order[:n]): F.struct(F.lit(0), *order[:n]) for n in range(len(order) + 1)}
        cells = cells.withColumns({name: (~values.eqNullSafe(F.lag(values).over(before))).cast("long")
                                   for name, values in starts.items() if name not in cells.columns})
    counts = [_count_name(s) for s in subsets]
    customers = cells.groupBy(*CUBE_COLUMNS).agg(*[F.sum(c).alias(c) for c in counts])
    cube = (totals.unionByName(customers, allowMissingColumns=True).groupingSets(subsets, *CUBE_COLUMNS)
            .agg(F.grouping_id().alias("_id"), *[F.sum(n).alias(n) for n in [*sums, *counts]]))
    # The id's bits, from the lowest, tell which columns from the last one on are not grouped by.
    names = F.array_compact(F.array(*[
        F.when(F.getbit("_id", F.lit(len(CUBE_COLUMNS) - 1 - i)) == 0, F.lit(c)) for i, c in enumerate(CUBE_COLUMNS)]))
    grouped_by = F.array_join(names, ",")
    own = F.coalesce(*[F.when(grouped_by == ",".join(s), F.col(c)) for s, c in zip(subsets, counts, strict=True)])
    return cube.select(grouped_by.alias("grouped_by"), *CUBE_COLUMNS, own.alias("customers"), "sale_rows",
                       F.col("units").cast("bigint").alias("units"), revenue(F.col("revenue")).alias("revenue"))


def _count_name(subset: list[str]) -> str:
    """The column that counts customers by these columns, in whatever order they come."""
    return "_".join(["customers", *sorted(subset)])


_CUBE_COLUMNS_SQL = ", ".join(CUBE_COLUMNS)
SALES_CUBE_SQL = f"""{_PUBLISHED_SQL}
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in CUBE_COLUMNS)}) AS grouped_by,
       {_CUBE_COLUMNS_SQL}, count(DISTINCT customer_key) AS customers, count(*) AS sale_rows,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS DECIMAL(22,2)) AS revenue
FROM published JOIN dim_product USING (product_key) JOIN dim_region USING (region_key)
     JOIN dim_channel USING (channel_key)
GROUP BY CUBE ({_CUBE_COLUMNS_SQL}) HAVING count(*) > 0
"""


# -- customer scores ------------------------------------------------------------------------

MEASURES = {"last_day": "recency_score", "sale_days": "frequency_score", "spend": "spend_score"}


def fifth_of(rows: DataFrame, measure: str, key: str, n: int) -> Column:
    """1 to 5 by the share of rows with a smaller value.

    A value scores above ``k`` exactly if the row that completes the first ``k`` fifths is
    smaller. Those four rows are found by ranking all over the cluster.
    """
    places = {-(-k * n // 5) for k in range(1, 5)} if n else set()
    ranked = dense_rank_rows(rows.select(measure, key), [measure, key], "_place")
    limits = {r["_place"]: r[measure] for r in ranked.where(F.col("_place").isin(*places)).collect()} if n else {}
    above = [(F.col(measure) > F.lit(limits[-(-k * n // 5)])).cast("int") for k in range(1, 5)] if n else []
    return reduce(Column.__add__, above, F.lit(1)).cast("int")


def customer_value_scores(fact: DataFrame) -> DataFrame:
    """Each buyer's last sale day, sale days and spend, and how it ranks in each from 1 to 5."""
    days = (fact.groupBy("customer_key", "date_key").agg(F.sum("sales_amount").alias("spend"))
            .groupBy("customer_key").agg(date_of_key(F.max("date_key")).alias("last_day"),
                                         F.count(F.lit(1)).alias("sale_days"), revenue(F.sum("spend")).alias("spend")))
    buyers = materialize(days)
    n = buyers.count()
    return buyers.select("*", *[fifth_of(buyers, m, "customer_key", n).alias(s) for m, s in MEASURES.items()])


CUSTOMER_VALUE_SCORES_SQL = f"""{_PUBLISHED_SQL},
b AS (SELECT customer_key, strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d')::DATE AS last_day,
                  count(DISTINCT date_key) AS sale_days, CAST(sum(sales_amount) AS DECIMAL(22,2)) AS spend
           FROM published GROUP BY 1)
SELECT customer_key, last_day, sale_days, spend,
       {', '.join(f"CAST(1 + 5 * (rank() OVER (ORDER BY {m}) - 1) // count(*) OVER () AS INTEGER) AS {s}"
                  for m, s in MEASURES.items())}
FROM b
"""


# -- joint purchases ------------------------------------------------------------------------

def bought_together(fact: DataFrame, product: DataFrame) -> DataFrame:
    """How often two kinds of product are bought by one customer on one day, against chance.

    A basket counts each kind once, so it holds at most as many as the catalogue has,
    however many sales it has. All baskets are counted in one pass: each adds to its pairs, to
    every kind paired with itself, and to a row without kinds.
    """
    kind = F.struct("category", "subcategory")
    kinds = fact.join(few_in_place(product.select("product_key", kind.alias("kind"))), "product_key")
    baskets = (kinds.groupBy("customer_key", "date_key").agg(F.array_sort(F.collect_set("kind")).alias("kinds")))
    pair = F.flatten(F.transform("kinds", lambda first, i: F.transform(
        F.slice("kinds", i + 1, F.size("kinds")), lambda second: F.struct(first.alias("first"), second.alias("second")))))
    counted = materialize(baskets.select(F.explode(F.concat(pair, F.array(F.lit(None)))).alias("pair"))
                          .groupBy("pair").agg(F.count(F.lit(1)).alias("baskets")).select("pair.*", "baskets"))
    total = sum(r["baskets"] for r in counted.where("first IS NULL").collect())
    pairs, alone = counted.where("first <> second"), counted.where("first = second")
    first = alone.select("first", F.col("baskets").alias("first_baskets"))
    second = alone.select("second", F.col("baskets").alias("second_baskets"))
    lift = F.col("baskets").cast("double") * total / (F.col("first_baskets").cast("double") * F.col("second_baskets"))
    return (pairs.join(first, "first").join(second, "second")
            .select(*[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("first", "second")
                      for c in ("category", "subcategory")], "baskets", "first_baskets", "second_baskets",
                    lift.alias("lift")))


BOUGHT_TOGETHER_SQL = f"""{_PUBLISHED_SQL},
b AS (SELECT DISTINCT customer_key, date_key, category, subcategory
           FROM published JOIN dim_product USING (product_key)),
n AS (SELECT category, subcategory, count(*) AS baskets FROM b GROUP BY 1, 2),
p AS (SELECT x.category AS c1, x.subcategory AS s1, y.category AS c2, y.subcategory AS s2, count(*) AS baskets
      FROM b x JOIN b y ON x.customer_key = y.customer_key AND x.date_key = y.date_key
        AND (x.category < y.category OR x.category = y.category
             AND (x.subcategory IS NULL AND y.subcategory IS NOT NULL OR x.subcategory < y.subcategory))
      GROUP BY ALL)
SELECT c1 AS first_category, s1 AS first_subcategory, c2 AS second_category, s2 AS second_subcategory,
       p.baskets, f.baskets AS first_baskets, s.baskets AS second_baskets,
       p.baskets::DOUBLE * (SELECT count(DISTINCT (customer_key, date_key)) FROM b)
         / (f.baskets::DOUBLE * s.baskets) AS lift
FROM p JOIN n f ON f.category = c1 AND f.subcategory IS NOT DISTINCT FROM s1
       JOIN n s ON s.category = c2 AND s.subcategory IS NOT DISTINCT FROM s2
"""


# -- forecast --------------------------------------------------------------------------------

#: Days before the forecast that it is drawn from, and the share of them outside each end of the range.
#: The range holds somewhat more than four in five past days, as coming days vary more.
PAST_DAYS, OUTSIDE = 112, 0.075


def revenue_forecast(spark: SparkSession, fact: DataFrame, product: DataFrame, as_of: dt.date,
                     days: int = 30, past_days: int = PAST_DAYS) -> DataFrame:
    """Each category's expected revenue for the days after ``as_of``, with a likely range.

    Both come from the past days, those without sales included: the range leaves out
    the lowest and highest few, and the expected revenue is the mean of the days within it, so
    that single bulk orders don't count as everyday business. Categories are those with any
    sale up to ``as_of``. ``fact`` may hold single sales or daily totals.
    """
    past = Calendar(as_of - dt.timedelta(days=past_days - 1), as_of)
    known = fact.where(F.col("date_key") <= past.end_key)
    lines = known.join(product.select("product_key", "category"), "product_key")
    categories = lines.select("category").distinct()
    sums = (in_period(lines, past).groupBy("category", "date_key")
            .agg(F.sum("sales_amount").cast("double").alias("revenue")))
    # The days of each category in one row: a bounded number of values.
    sold = F.collect_list("revenue")
    empty = F.array_repeat(F.lit(0.0), F.lit(past_days) - F.size(sold))
    series = (categories.join(sums, "category", "left").groupBy("category")
              .agg(F.array_sort(F.concat(sold, empty)).alias("past")))
    cut = int(past_days * OUTSIDE)
    inner = F.slice("past", cut + 1, past_days - 2 * cut)
    ahead = F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=days)))
    low, high = F.element_at(inner, 1), F.element_at(inner, -1)
    mean = F.aggregate(inner, F.lit(0.0), lambda a, x: a + x) / F.size(inner)
    return series.select(F.explode(ahead).alias("full_date"), "category",
                         F.least(F.greatest(mean, low), high).alias("forecast"), low.alias("low"), high.alias("high"))
