"""Reports over the customer / orders / line-item star schema.

Dimension tables (nation, region, part) are joined after aggregating the fact
side wherever the result allows it, so the large shuffle carries partial
aggregates instead of raw line items. Window-style figures over a handful of
partitions (25 nations) are computed from a distributed sort instead of a
window, so a partition's rows never have to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.distributions import normal_cdf
from strata.operators.features import sample_with_replacement as draw_with_replacement
from strata.operators.ordering import global_positions
from strata.operators.stats import (equal_width_bin, null_safe_join, pearson,
                                    pivot_quantiles, running_total)
from strata.sources.tables import read_table


def region_nation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer counts and balances by region and nation, with subtotals and a grand total."""
    customer = read_table(spark, data_dir, "customer")
    nation = read_table(spark, data_dir, "nation")
    region = read_table(spark, data_dir, "region")
    # pre-aggregate customers per nation key before touching the dimensions
    per_nation = customer.groupBy("c_nationkey").agg(
        F.count(F.lit(1)).alias("n"), F.sum("c_acctbal").alias("s"),
        F.count("c_acctbal").alias("nb"))
    joined = (per_nation.join(nation, per_nation.c_nationkey == nation.n_nationkey)
              .join(region, nation.n_regionkey == region.r_regionkey))
    out = joined.rollup("r_name", "n_name").agg(
        F.sum("n").alias("customers"), F.sum("s").alias("total_acctbal"),
        F.try_divide(F.sum("s"), F.sum("nb")).alias("avg_acctbal"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "nation").when(F.col("_g") == 1, "region")
             .otherwise("total"))
    return out.select(level.alias("level"), "r_name", "n_name",
                      F.col("customers").cast("bigint"), "total_acctbal", "avg_acctbal")


REGION_NATION_ROLLUP_SQL = """
SELECT CASE WHEN GROUPING(r_name) = 1 THEN 'total'
            WHEN GROUPING(n_name) = 1 THEN 'region' ELSE 'nation' END AS level,
       r_name, n_name, count(*) AS customers,
       sum(c_acctbal) AS total_acctbal, avg(c_acctbal) AS avg_acctbal
FROM customer JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ROLLUP (r_name, n_name)
"""


def orders_status_priority_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts and totals for every subset of (status, priority)."""
    orders = read_table(spark, data_dir, "orders")
    out = orders.cube("o_orderstatus", "o_orderpriority").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("total_price"))
    return out.select("grouping_level", "o_orderstatus", "o_orderpriority", "orders", "total_price")


ORDERS_STATUS_PRIORITY_CUBE_SQL = """
SELECT CAST(GROUPING(o_orderstatus) * 2 + GROUPING(o_orderpriority) AS INTEGER) AS grouping_level,
       o_orderstatus, o_orderpriority, count(*) AS orders, sum(o_totalprice) AS total_price
FROM orders GROUP BY CUBE (o_orderstatus, o_orderpriority)
"""


def part_revenue_star(spark: SparkSession, data_dir: str, threshold: float = 100000.0) -> DataFrame:
    """Net revenue per part over lines that have an order, for parts below ``threshold``."""
    lineitem = read_table(spark, data_dir, "lineitem")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    # o_orderkey is unique, so the inner join with orders only filters lines
    lines = lineitem.join(orders, lineitem.l_orderkey == orders.o_orderkey, "left_semi")
    per_part = lines.groupBy("l_partkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    out = per_part.join(part, per_part.l_partkey == part.p_partkey)
    return (out.where(F.col("revenue") < threshold)
            .select("p_partkey", "p_name", "lines", "revenue"))


PART_REVENUE_STAR_SQL = """
SELECT p_partkey, p_name, count(*) AS lines,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN part ON l_partkey = p_partkey
GROUP BY p_partkey, p_name
HAVING sum(l_extendedprice * (1 - l_discount)) < 100000
"""


def orders_at_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total price equals the global maximum or minimum."""
    orders = read_table(spark, data_dir, "orders").where(F.col("o_totalprice").isNotNull())
    bounds = orders.agg(F.max("o_totalprice"), F.min("o_totalprice"))
    hi = bounds.select(F.max("max(o_totalprice)")).scalar()
    lo = bounds.select(F.max("min(o_totalprice)")).scalar()
    p = F.col("o_totalprice")
    tags = F.array_compact(F.array(F.when(p == hi, F.lit("max")), F.when(p == lo, F.lit("min"))))
    return (orders.where((p == hi) | (p == lo))
            .select(F.explode(tags).alias("extreme"), "o_orderkey", "o_custkey", "o_totalprice"))


ORDERS_AT_EXTREMES_SQL = """
SELECT 'max' AS extreme, o_orderkey, o_custkey, o_totalprice FROM orders
WHERE o_totalprice = (SELECT max(o_totalprice) FROM orders)
UNION ALL
SELECT 'min' AS extreme, o_orderkey, o_custkey, o_totalprice FROM orders
WHERE o_totalprice = (SELECT min(o_totalprice) FROM orders)
"""


def customer_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: nation mean and rank of balance, first name, row number, neighbours, quartile.

    Rows are ordered within a nation by balance descending (NULL last), then key.
    Computed from one distributed sort plus aggregates and key joins instead of
    a window partitioned by nation, which would leave each nation to one task.
    """
    customer = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_nationkey", "c_acctbal", "c_name")
    nk = F.struct(F.col("c_nationkey").isNull().alias("n"), F.col("c_nationkey").alias("v"))
    base = customer.withColumn("_nk", nk)
    pos = global_positions(base, [F.col("_nk"), F.col("c_acctbal").desc_nulls_last(),
                                  F.col("c_custkey")], name="_gpos", start=0)
    per_nation = pos.groupBy("_nk").agg(
        F.min("_gpos").alias("_first"), F.count(F.lit(1)).alias("_n"),
        F.avg("c_acctbal").alias("nation_avg"))
    # one row per nation key: bounded by the nation dimension, so broadcast
    rows = (pos.join(F.broadcast(per_nation), "_nk")
            .withColumn("row_num", (F.col("_gpos") - F.col("_first") + 1).cast("int")))
    # rank: the first row number among equal balances (NULL balances share one rank)
    bal_key = F.struct(F.col("c_acctbal").isNull().alias("n"), F.col("c_acctbal").alias("v"))
    rows = rows.withColumn("_bk", bal_key)
    ranks = rows.groupBy("_nk", "_bk").agg(F.min("row_num").alias("nation_rank"))
    firsts = rows.where(F.col("row_num") == 1).select("_nk", F.col("c_name").alias("first_name"))
    prev = rows.select("_nk", (F.col("row_num") + 1).alias("row_num"),
                       F.col("c_acctbal").alias("prev_acctbal"))
    nxt = rows.select("_nk", (F.col("row_num") - 1).alias("row_num"),
                      F.col("c_acctbal").alias("next_acctbal"))
    out = (rows.join(ranks, ["_nk", "_bk"]).join(F.broadcast(firsts), "_nk")
           .join(prev, ["_nk", "row_num"], "left").join(nxt, ["_nk", "row_num"], "left"))
    # ntile(4): the first n % 4 groups hold one extra row
    n, r = F.col("_n"), F.col("row_num")
    base_size = F.floor(n / 4)
    rem = n % 4
    big = rem * (base_size + 1)
    quartile = F.when(r <= big, F.floor((r - 1) / (base_size + 1)) + 1).otherwise(
        rem + F.floor(F.try_divide(r - big - 1, base_size)) + 1)
    return out.select("c_custkey", "c_nationkey", "c_acctbal", "nation_avg",
                      F.col("nation_rank").cast("int"), "first_name", "row_num",
                      "prev_acctbal", "next_acctbal", quartile.cast("int").alias("quartile"))


CUSTOMER_WINDOW_REPORT_SQL = """
SELECT c_custkey, c_nationkey, c_acctbal,
  avg(c_acctbal) OVER (PARTITION BY c_nationkey) AS nation_avg,
  CAST(rank() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST) AS INTEGER) AS nation_rank,
  first_value(c_name) OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS first_name,
  CAST(row_number() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS INTEGER) AS row_num,
  lag(c_acctbal) OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS prev_acctbal,
  lead(c_acctbal) OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS next_acctbal,
  CAST(ntile(4) OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS INTEGER) AS quartile
FROM customer
"""


def segment_balance_stats(spark: SparkSession, data_dir: str, min_customers: int = 10) -> DataFrame:
    """Balance counts, extremes, mean and dispersion per market segment."""
    customer = read_table(spark, data_dir, "customer")
    b = F.col("c_acctbal")
    out = customer.groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("customers"), F.count(b).alias("with_balance"),
        F.min(b).alias("min_bal"), F.max(b).alias("max_bal"), F.avg(b).alias("avg_bal"),
        F.var_pop(b).alias("var_pop"), F.stddev_pop(b).alias("sd_pop"),
        F.stddev_samp(b).alias("sd_samp"),
        F.countDistinct("c_nationkey").alias("nations"))
    out = out.withColumn("std_error", F.col("sd_samp") / F.sqrt(F.col("with_balance")))
    return (out.where(F.col("customers") >= min_customers)
            .select("c_mktsegment", "customers", "with_balance", "min_bal", "max_bal", "avg_bal",
                    "var_pop", "sd_pop", "sd_samp", "std_error", "nations"))


SEGMENT_BALANCE_STATS_SQL = """
SELECT c_mktsegment, count(*) AS customers, count(c_acctbal) AS with_balance,
  min(c_acctbal) AS min_bal, max(c_acctbal) AS max_bal, avg(c_acctbal) AS avg_bal,
  var_pop(c_acctbal) AS var_pop, stddev_pop(c_acctbal) AS sd_pop,
  stddev_samp(c_acctbal) AS sd_samp,
  stddev_samp(c_acctbal) / sqrt(count(c_acctbal)) AS std_error,
  count(DISTINCT c_nationkey) AS nations
FROM customer GROUP BY c_mktsegment HAVING count(*) >= 10
"""


def part_text_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reformat part names and brands with string functions; classify types by pattern."""
    part = read_table(spark, data_dir, "part")
    name, brand, ptype = F.col("p_name"), F.col("p_brand"), F.col("p_type")
    after_hash = F.when(F.instr(brand, "#") > 0,
                        F.expr("substring(p_brand, instr(p_brand, '#') + 1)"))
    brand_number = F.when(after_hash.rlike("^[0-9]+$"), after_hash.try_cast("int"))
    return part.select(
        "p_partkey",
        F.upper(name).alias("name_upper"),
        F.length(F.trim(name)).alias("name_length"),
        F.substring_index(name, " ", 1).alias("first_word"),
        F.instr(name, " ").alias("space_pos"),
        brand_number.alias("brand_number"),
        F.concat(brand, F.lit(" - "), name).alias("label"),
        ptype.rlike("^(?s)(ECONOMY|STANDARD|PROMO).*$").alias("type_match"))


PART_TEXT_FORMATTING_SQL = r"""
SELECT p_partkey, upper(p_name) AS name_upper, CAST(length(trim(p_name)) AS INTEGER) AS name_length,
  CASE WHEN p_name IS NULL THEN NULL WHEN strpos(p_name, ' ') = 0 THEN p_name
       ELSE substr(p_name, 1, strpos(p_name, ' ') - 1) END AS first_word,
  CAST(strpos(p_name, ' ') AS INTEGER) AS space_pos,
  CASE WHEN regexp_full_match(substr(p_brand, strpos(p_brand, '#') + 1), '[0-9]+') AND strpos(p_brand, '#') > 0
       THEN TRY_CAST(substr(p_brand, strpos(p_brand, '#') + 1) AS INTEGER) END AS brand_number,
  p_brand || ' - ' || p_name AS label,
  regexp_full_match(p_type, '(ECONOMY|STANDARD|PROMO).*', 's') AS type_match
FROM part
"""


def balance_number_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round, truncate and ceil balances exactly, on the decimal of their printed value."""
    customer = read_table(spark, data_dir, "customer")
    exact = F.col("c_acctbal").cast("string").cast("decimal(38,10)")
    truncated = F.when(exact >= 0, F.floor(exact, F.lit(1))).otherwise(F.ceil(exact, F.lit(1)))
    return customer.select(
        "c_custkey",
        F.round(exact, 1).cast("decimal(18,1)").alias("rounded_1"),
        truncated.cast("decimal(18,1)").alias("truncated_1"),
        F.ceil(exact).cast("bigint").alias("ceiling"))


BALANCE_NUMBER_FORMATTING_SQL = """
WITH c AS (SELECT c_custkey, CAST(CAST(c_acctbal AS VARCHAR) AS DECIMAL(38, 10)) AS x FROM customer)
SELECT c_custkey, CAST(round(x, 1) AS DECIMAL(18, 1)) AS rounded_1,
  CAST(CASE WHEN x >= 0 THEN floor(x * 10) / 10 ELSE ceil(x * 10) / 10 END AS DECIMAL(18, 1)) AS truncated_1,
  CAST(ceil(x) AS BIGINT) AS ceiling
FROM c
"""


def order_price_trimmed_bins(spark: SparkSession, data_dir: str, drop_low: int = 81,
                             drop_high: int = 3, bins: int = 10) -> DataFrame:
    """Drop the lowest and highest orders by rank, bin the rest by price, summarise each bin."""
    orders = read_table(spark, data_dir, "orders")
    scored = (orders.where(F.col("o_totalprice").isNotNull()
                           & F.col("o_orderpriority").rlike("^[0-9]"))
              .select("o_orderkey", "o_totalprice",
                      F.substring("o_orderpriority", 1, 1).cast("int").alias("score")))
    # the dropped rows are two top-k sets, found without sorting the whole table
    lowest = scored.orderBy(F.col("o_totalprice").asc(), F.col("o_orderkey").asc()).limit(drop_low)
    highest = scored.orderBy(F.col("o_totalprice").desc(), F.col("o_orderkey").desc()).limit(drop_high)
    dropped = lowest.select("o_orderkey").unionByName(highest.select("o_orderkey"))
    kept = scored.join(dropped, "o_orderkey", "left_anti")
    lo = kept.select(F.min("o_totalprice")).scalar()
    hi = kept.select(F.max("o_totalprice")).scalar()
    b = F.when(F.col("o_totalprice") == hi, F.lit(bins + 1)).otherwise(
        equal_width_bin(F.col("o_totalprice"), lo, hi, bins))
    return (kept.withColumn("bin", b.cast("int")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("o_totalprice").alias("mean_price"),
        F.avg("score").alias("mean_score"), pearson("o_totalprice", "score").alias("r")))


ORDER_PRICE_TRIMMED_BINS_SQL = """
WITH s AS (SELECT o_orderkey, o_totalprice, CAST(substr(o_orderpriority, 1, 1) AS INTEGER) AS score
           FROM orders WHERE o_totalprice IS NOT NULL AND regexp_matches(o_orderpriority, '^[0-9]')),
p AS (SELECT *, row_number() OVER (ORDER BY o_totalprice, o_orderkey) AS pos, count(*) OVER () AS n FROM s),
k AS (SELECT * FROM p WHERE pos > 81 AND pos <= n - 3),
b AS (SELECT *, CASE WHEN o_totalprice = (SELECT max(o_totalprice) FROM k) THEN 11 ELSE
        CAST(floor((o_totalprice - (SELECT min(o_totalprice) FROM k)) * 10
             / ((SELECT max(o_totalprice) FROM k) - (SELECT min(o_totalprice) FROM k))) + 1 AS INTEGER) END AS bin
      FROM k)
SELECT bin, count(*) AS orders, avg(o_totalprice) AS mean_price, avg(score) AS mean_score,
  CASE WHEN stddev_samp(o_totalprice) > 0 AND stddev_samp(score) > 0 THEN corr(o_totalprice, score) END AS r
FROM b GROUP BY bin
"""


def lineitem_quantity_price_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """10 x 10 joint histogram of quantity and extended price, with their correlation."""
    li = (read_table(spark, data_dir, "lineitem")
          .select("l_quantity", "l_extendedprice")
          .where(F.col("l_quantity").isNotNull() & F.col("l_extendedprice").isNotNull()))
    stats = li.agg(F.min("l_quantity").alias("qlo"), F.max("l_quantity").alias("qhi"),
                   F.min("l_extendedprice").alias("plo"), F.max("l_extendedprice").alias("phi"),
                   pearson("l_quantity", "l_extendedprice").alias("r"))
    qlo, qhi, plo, phi, r = (stats.select(F.max(c)).scalar() for c in ("qlo", "qhi", "plo", "phi", "r"))
    cells = li.groupBy(
        equal_width_bin(F.col("l_quantity"), qlo, qhi, bins).alias("qty_bin"),
        equal_width_bin(F.col("l_extendedprice"), plo, phi, bins).alias("price_bin"),
    ).agg(F.count(F.lit(1)).alias("count"))
    return cells.select("qty_bin", "price_bin", "count", r.alias("r"))


LINEITEM_QUANTITY_PRICE_GRID_SQL = """
WITH l AS (SELECT l_quantity AS q, l_extendedprice AS p FROM lineitem
           WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL),
s AS (SELECT min(q) AS qlo, max(q) AS qhi, min(p) AS plo, max(p) AS phi,
             CASE WHEN stddev_samp(q) > 0 AND stddev_samp(p) > 0 THEN corr(q, p) END AS r FROM l)
SELECT CASE WHEN qhi = qlo THEN 1 ELSE least(CAST(floor((q - qlo) * 10 / (qhi - qlo)) AS INTEGER) + 1, 10) END AS qty_bin,
  CASE WHEN phi = plo THEN 1 ELSE least(CAST(floor((p - plo) * 10 / (phi - plo)) AS INTEGER) + 1, 10) END AS price_bin,
  count(*) AS count, any_value(r) AS r
FROM l, s GROUP BY 1, 2
"""


def order_activity_labels(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Active customers: last order within ``days`` whole days of the latest order date."""
    orders = read_table(spark, data_dir, "orders")
    customer = read_table(spark, data_dir, "customer").select("c_custkey")
    latest = orders.select(F.max("o_orderdate")).scalar()
    last = orders.groupBy("o_custkey").agg(F.max("o_orderdate").alias("last_order"))
    out = customer.join(last, customer.c_custkey == last.o_custkey, "left")
    elapsed = F.timestamp_diff("MICROSECOND", F.col("last_order"), latest)
    days_since = F.floor(elapsed / F.lit(86_400_000_000)).cast("bigint")
    active = F.when(days_since < days, 1).otherwise(0)
    return out.select("c_custkey", "last_order", days_since.alias("days_since"),
                      active.cast("int").alias("active"))


ORDER_ACTIVITY_LABELS_SQL = """
WITH latest AS (SELECT max(o_orderdate) AS t FROM orders),
last AS (SELECT o_custkey, max(o_orderdate) AS last_order FROM orders GROUP BY o_custkey)
SELECT c_custkey, last_order,
  CAST(floor(date_diff('microsecond', last_order, (SELECT t FROM latest)) / 86400000000.0) AS BIGINT) AS days_since,
  CAST(CASE WHEN floor(date_diff('microsecond', last_order, (SELECT t FROM latest)) / 86400000000.0) < 30
       THEN 1 ELSE 0 END AS INTEGER) AS active
FROM customer LEFT JOIN last ON c_custkey = o_custkey
"""


def order_price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, quartiles and max of order prices per status."""
    orders = (read_table(spark, data_dir, "orders").select("o_orderstatus", "o_totalprice")
              .where(F.col("o_totalprice").isNotNull()))
    moments = orders.groupBy("o_orderstatus").agg(
        F.count(F.lit(1)).alias("count"), F.avg("o_totalprice").alias("mean"),
        F.stddev_samp("o_totalprice").alias("sd"), F.min("o_totalprice").alias("min"),
        F.max("o_totalprice").alias("max"))
    quart = pivot_quantiles(orders, "o_totalprice", ["o_orderstatus"],
                            {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = null_safe_join(moments, quart, ["o_orderstatus"])
    return out.select("o_orderstatus", "count", "mean", "sd", "min", "q1", "median", "q3", "max")


ORDER_PRICE_DESCRIBE_SQL = """
SELECT o_orderstatus, count(*) AS count, avg(o_totalprice) AS mean,
  stddev_samp(o_totalprice) AS sd, min(o_totalprice) AS min,
  quantile_cont(o_totalprice, 0.25) AS q1, quantile_cont(o_totalprice, 0.5) AS median,
  quantile_cont(o_totalprice, 0.75) AS q3, max(o_totalprice) AS max
FROM orders WHERE o_totalprice IS NOT NULL GROUP BY o_orderstatus
"""


def order_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of order prices with floor(sqrt(n)) bins and cumulative counts."""
    prices = (read_table(spark, data_dir, "orders").select("o_totalprice")
              .where(F.col("o_totalprice").isNotNull()))
    stats = prices.agg(F.count(F.lit(1)).alias("n"), F.min("o_totalprice").alias("lo"),
                       F.max("o_totalprice").alias("hi"))
    n = stats.select(F.max("n")).scalar()
    lo = stats.select(F.max("lo")).scalar()
    hi = stats.select(F.max("hi")).scalar()
    bins = F.when(hi == lo, F.lit(1)).otherwise(F.floor(F.sqrt(n))).cast("int")
    counts = prices.groupBy(equal_width_bin(F.col("o_totalprice"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = stats.select(F.explode(F.sequence(F.lit(1), bins)).alias("bin"))
    width = (hi - lo) / bins
    out = (grid.join(counts, "bin", "left").fillna(0, ["count"])
           .withColumn("lo", lo + (F.col("bin") - 1) * width)
           .withColumn("hi", F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width)))
    out = running_total(out, "count", "bin", "cumulative")
    return out.select(F.col("bin").cast("int"), "lo", "hi", F.col("count").cast("bigint"),
                      F.col("cumulative").cast("bigint"))


ORDER_PRICE_HISTOGRAM_SQL = """
WITH p AS (SELECT o_totalprice AS x FROM orders WHERE o_totalprice IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             CASE WHEN max(x) = min(x) THEN 1 ELSE CAST(floor(sqrt(count(*))) AS INTEGER) END AS bins FROM p),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                  ELSE least(CAST(floor((x - s.lo) * s.bins / (s.hi - s.lo)) AS INTEGER) + 1, s.bins) END AS bin
      FROM p, s),
g AS (SELECT unnest(range(1, (SELECT bins FROM s) + 1)) AS bin),
c AS (SELECT g.bin, count(b.bin) AS count FROM g LEFT JOIN b ON g.bin = b.bin GROUP BY g.bin)
SELECT CAST(c.bin AS INTEGER) AS bin, s.lo + (c.bin - 1) * (s.hi - s.lo) / s.bins AS lo,
  CASE WHEN c.bin = s.bins THEN s.hi ELSE s.lo + c.bin * (s.hi - s.lo) / s.bins END AS hi,
  c.count, sum(c.count) OVER (ORDER BY c.bin) AS cumulative
FROM c, s
"""


def sample_with_replacement(spark: SparkSession, data_dir: str, n: int = 1000,
                            seed: int = 42) -> DataFrame:
    """Draw exactly ``n`` customers with replacement, repeatably under ``seed``."""
    customer = read_table(spark, data_dir, "customer").select("c_custkey")
    return draw_with_replacement(customer, "c_custkey", n, seed).select("draw", "c_custkey")


def balance_normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each balance's empirical CDF height beside a fitted normal CDF."""
    customer = (read_table(spark, data_dir, "customer").select("c_custkey", "c_acctbal")
                .where(F.col("c_acctbal").isNotNull()))
    stats = customer.agg(F.count(F.lit(1)).alias("n"), F.avg("c_acctbal").alias("m"),
                         F.stddev_pop("c_acctbal").alias("s"))
    n = stats.select(F.max("n")).scalar()
    m = stats.select(F.max("m")).scalar()
    s = stats.select(F.max("s")).scalar()
    pos = global_positions(customer, [F.col("c_acctbal"), F.col("c_custkey")], name="position")
    z = F.try_divide(F.col("c_acctbal") - m, s)
    return pos.select("c_custkey", "c_acctbal", "position",
                      (F.col("position") / n).alias("ecdf"), normal_cdf(z).alias("normal_cdf"))


def brand_revenue_by_customer_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per brand: households pay the list price, all others the discounted line price."""
    lineitem, orders, customer, part = (read_table(spark, data_dir, t) for t in ("lineitem", "orders", "customer", "part"))
    private = F.coalesce(F.col("c_mktsegment") == "HOUSEHOLD", F.lit(False))
    listed = F.col("l_quantity") * F.col("p_retailprice")
    discounted = F.col("l_extendedprice") * (1 - F.col("l_discount"))

    def revenue(of_class: Column, price: Column) -> Column:
        return F.coalesce(F.sum(F.when(of_class, price)).cast("double"), F.lit(0.0))

    buyers = (orders.join(customer, orders["o_custkey"] == customer["c_custkey"])
              .select("o_orderkey", private.alias("private")))
    sold = (lineitem.join(buyers, lineitem["l_orderkey"] == buyers["o_orderkey"])
            .join(part, lineitem["l_partkey"] == part["p_partkey"]))
    brands = sold.groupBy("p_brand").agg(
        F.count(F.lit(1)).alias("lines"), revenue(F.col("private"), listed).alias("private_revenue"),
        revenue(~F.col("private"), discounted).alias("business_revenue"))
    return brands.withColumn("total_revenue", F.col("private_revenue") + F.col("business_revenue"))


BRAND_REVENUE_BY_CUSTOMER_CLASS_SQL = """
WITH s AS (
  SELECT p_brand, coalesce(c_mktsegment = 'HOUSEHOLD', false) AS private,
    l_quantity * p_retailprice AS listed, l_extendedprice * (1 - l_discount) AS discounted
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    JOIN part ON l_partkey = p_partkey),
b AS (
  SELECT p_brand, count(*) AS lines, coalesce(sum(listed) FILTER (WHERE private), 0)::DOUBLE AS private_revenue,
    coalesce(sum(discounted) FILTER (WHERE NOT private), 0)::DOUBLE AS business_revenue
  FROM s GROUP BY p_brand)
SELECT *, private_revenue + business_revenue AS total_revenue FROM b
"""
