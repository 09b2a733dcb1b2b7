"""Shop reports over purchase lines, orders, products and the category tree.

`purchases` arrives in two extracts; a line re-sent in the second extract is one line, so
most reports first keep the latest extract's version of each id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ravelin.operators.ordered import RN, Positioned, ntile_of
from ravelin.operators.relational import first_per_key, hot_keys, latest_version, salted_join, top_k
from ravelin.session import read_table


def purchase_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct purchase lines, the latest extract's version of every id: id, extracted_at and `columns`."""
    return latest_version(read_table(spark, data_dir, "purchases").select("id", "extracted_at", *columns), "id", "extracted_at")


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the latest extract (the extract time comes from a scalar subquery)."""
    products = read_table(spark, data_dir, "products")
    latest = products.select(F.max("extracted_at")).scalar()
    return products.where(F.col("extracted_at") == latest)


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows of any extract whose order does not exist (anti join), repeats kept."""
    purchases = read_table(spark, data_dir, "purchases")
    orders = read_table(spark, data_dir, "shop_orders").select(F.col("id").alias("order_id"))
    return purchases.join(orders, "order_id", "left_anti").select("id", "order_id", "product_id", "extracted_at")


def product_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share an order, each pair once, with how many orders hold both and either, and
    the lift: how much more often they meet than if orders were filled at random. Returned lines don't count."""
    baskets = purchase_lines(spark, data_dir, "order_id", "product_id", "amount").where("amount > 0").select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = baskets.select(F.count_distinct("order_id")).scalar()
    side = lambda df, name: df.withColumnsRenamed({"product_id": f"product_{name}", "orders": f"orders_{name}"})
    pairs = side(baskets, "a").join(side(baskets, "b"), "order_id").where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both"))
    both = counted.join(side(orders, "a"), "product_a").join(side(orders, "b"), "product_b")
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def order_line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner, left, right and full outer match counts of distinct orders and distinct lines,
    all from one full outer join."""
    orders = read_table(spark, data_dir, "shop_orders").select(F.col("id").alias("o_id")).distinct()
    lines = read_table(spark, data_dir, "purchases").select("id", "order_id").distinct()
    j = orders.join(lines, orders["o_id"] == lines["order_id"], "full")
    agg = j.agg(
        F.count_if(F.col("o_id").isNotNull() & F.col("id").isNotNull()).alias("inner_rows"),
        F.count_if(F.col("id").isNull()).alias("orders_without_lines"),
        F.count_if(F.col("o_id").isNull()).alias("lines_without_order"),
    )
    return agg.select(
        "inner_rows",
        (F.col("inner_rows") + F.col("orders_without_lines")).alias("left_rows"),
        (F.col("inner_rows") + F.col("lines_without_order")).alias("right_rows"),
        (F.col("inner_rows") + F.col("orders_without_lines") + F.col("lines_without_order")).alias("full_rows"),
        "orders_without_lines",
        "lines_without_order",
    )


def ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-extract products with at least one purchase line (semi join), each once."""
    lines = read_table(spark, data_dir, "purchases").select(F.col("product_id").alias("id"))
    return latest_products(spark, data_dir).join(lines, "id", "left_semi").select("id", "name", "brand_id")


def product_same_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct latest-extract products sharing an exact name (self join, id_a < id_b)."""
    p = latest_products(spark, data_dir).where(F.col("name").isNotNull()).select("id", "name")
    a, b = p.alias("a"), p.alias("b")
    j = a.join(b, (F.col("a.name") == F.col("b.name")) & (F.col("a.id") < F.col("b.id")))
    return j.select(F.col("a.name").alias("name"), F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))


def root_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of different root categories: an inequality (theta) join of the
    root set against itself."""
    roots = read_table(spark, data_dir, "categories").where(F.col("parent_id") == 0).select("id", "position_id")
    a = roots.alias("a")
    b = roots.alias("b")
    j = a.join(b, F.col("a.id") != F.col("b.id"))
    return j.select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"),
        (F.col("a.position_id") - F.col("b.position_id")).alias("position_gap"),
    )


def product_top_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product the largest line amount and the id of that line (larger id on ties)."""
    picked = first_per_key(purchase_lines(spark, data_dir, "product_id", "amount"), "product_id", ["amount", "id"], largest=True)
    return picked.select("product_id", F.col("amount").alias("max_amount"), F.col("id").alias("line_id"))


def order_value_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: gross sales, returns, return lines and their ratio from conditional sums."""
    lines = purchase_lines(spark, data_dir, "order_id", "price", "amount")
    value = F.coalesce(F.col("price"), F.lit(0.0)) * F.col("amount")
    agg = lines.groupBy("order_id").agg(
        F.sum(F.when(F.col("amount") > 0, value).otherwise(F.lit(0.0))).alias("sold"),
        F.sum(F.when(F.col("amount") < 0, -value).otherwise(F.lit(0.0))).alias("returned"),
        F.count_if(F.col("amount") <= 0).alias("return_lines"),
    )
    return agg.withColumn(
        "return_ratio", F.when(F.col("sold") != 0, F.col("returned") / F.col("sold"))
    )


def busy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than 100 distinct lines, with their total units (HAVING filter)."""
    agg = purchase_lines(spark, data_dir, "product_id", "amount").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("amount").alias("units")
    )
    return agg.where(F.col("line_count") > 100)


def product_price_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line price per product (mergeable sketch,
    exact for small groups, rank error at most 1/accuracy of the group size)."""
    rows = read_table(spark, data_dir, "purchases").where(F.col("price").isNotNull())
    return rows.groupBy("product_id").agg(
        F.count("price").alias("n"),
        F.percentile_approx("price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("price", 0.9, accuracy).alias("p90"),
    )


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchase lines that carry a price."""
    return purchase_lines(spark, data_dir, "product_id", "price", "amount").where(F.col("price").isNotNull())


def purchase_window_ranks_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank functions with plain windows (each product sorted in one task); kept as a check."""
    lines = priced_lines(spark, data_dir)
    by_price = Window.partitionBy("product_id").orderBy(F.desc("price"))
    by_row = Window.partitionBy("product_id").orderBy(F.desc("price"), F.asc("id"))
    return lines.select(
        "id", "product_id", "price",
        F.row_number().over(by_row).alias("rn"),
        F.rank().over(by_price).alias("rnk"),
        F.dense_rank().over(by_price).alias("drnk"),
        F.ntile(4).over(by_row).alias("quartile"),
        F.percent_rank().over(by_price).alias("pct_rank"),
        F.cume_dist().over(by_price).alias("cume"),
    )


def _ascending(partition="product_id"):
    return Window.partitionBy(partition).orderBy(F.asc("price"), F.asc("id"))


def purchase_window_offsets_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets with plain windows; kept as a check."""
    lines = priced_lines(spark, data_dir)
    w = _ascending()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return lines.select(
        "id", "product_id", "price",
        F.lead("price", 2).over(w).alias("lead2"),
        F.lag("price", 2, 0.0).over(w).alias("lag2"),
        F.first("price").over(w).alias("first_price"),
        F.last("price").over(whole).alias("last_price"),
    )


# ROWS frames of purchase_window_frames: output column, lower bound, upper bound (None = unbounded).
FRAMES = [
    ("m_m2_0", -2, 0),
    ("m_m1_p2", -1, 2),
    ("m_m2_m1", -2, -1),
    ("m_p1_p2", 1, 2),
    ("m_0_0", 0, 0),
    ("m_start_m1", None, -1),
    ("m_0_end", 0, None),
    ("m_start_end", None, None),
]


def purchase_window_frames_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row frames with plain windows; kept as a check."""
    lines = priced_lines(spark, data_dir)
    w = _ascending()
    cols = []
    for name, lo, hi in FRAMES:
        lo_b = Window.unboundedPreceding if lo is None else lo
        hi_b = Window.unboundedFollowing if hi is None else hi
        cols.append(F.max("amount").over(w.rowsBetween(lo_b, hi_b)).alias(name))
    return lines.select("id", "product_id", *cols)


def purchase_window_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each line within its product by price descending (row numbers break ties by id):
    row number, rank, dense rank, quartile, relative rank and cumulative distribution.

    Skew-safe: the lines are sorted once over all tasks (ordered.Positioned), so a product with very many
    lines is never ranked in one task.
    """
    lines = priced_lines(spark, data_dir).select("id", "product_id", "price")
    n, rank = F.col("_n"), F.col("_rank")
    return Positioned(lines, ["product_id"], [F.desc("price"), F.asc("id")]).ranked("price").select(
        "id", "product_id", "price",
        F.col(RN).cast("int").alias("rn"),
        rank.cast("int").alias("rnk"),
        F.col("_dense").cast("int").alias("drnk"),
        ntile_of(F.col(RN), n, 4).alias("quartile"),
        F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0)).alias("pct_rank"),
        (F.col("_upto") / n).alias("cume"),
    )


def purchase_window_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices two rows ahead and behind (default 0.0), and the first and last price of the
    product, in (price, id) order. Offsets are exchanged between rows by unique row numbers."""
    lines = priced_lines(spark, data_dir).select("id", "product_id", "price")
    pos = Positioned(lines, ["product_id"], [F.asc("price"), F.asc("id")])
    nb = pos.neighbours("price", [2, -2], carry=["id"])
    sizes = pos.group_sizes()
    ends = (pos.numbered.join(sizes, "product_id")
            .where((F.col(RN) == 1) | (F.col(RN) == F.col("_n")))
            .groupBy("product_id").agg(
                F.max(F.when(F.col(RN) == 1, F.col("price"))).alias("first_price"),
                F.max(F.when(F.col(RN) == F.col("_n"), F.col("price"))).alias("last_price")))
    j = nb.join(ends, "product_id")
    return j.select(
        "id", "product_id", F.col("price@0").alias("price"),
        F.col("price@2").alias("lead2"),
        F.coalesce(F.col("price@-2"), F.lit(0.0)).alias("lag2"),
        "first_price", "last_price",
    )


def purchase_window_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max amount over bounded and unbounded ROWS frames in (price, id) order; an empty frame
    gives NULL. Bounded frames gather the neighbours at -2..2; unbounded ones use block carries."""
    lines = priced_lines(spark, data_dir).select("id", "product_id", "price", "amount")
    pos = Positioned(lines, ["product_id"], [F.asc("price"), F.asc("id")])
    nb = pos.neighbours("amount", [-2, -1, 0, 1, 2], carry=["id"])
    run = pos.running("amount").select("product_id", RN, "_before", "_from")
    whole = lines.groupBy("product_id").agg(F.max("amount").alias("m_start_end"))
    a = {k: F.col(f"amount@{k}") for k in (-2, -1, 0, 1, 2)}
    j = nb.join(run, ["product_id", RN]).join(whole, "product_id")
    return j.select(
        "id", "product_id",
        F.greatest(a[-2], a[-1], a[0]).alias("m_m2_0"),
        F.greatest(a[-1], a[0], a[1], a[2]).alias("m_m1_p2"),
        F.greatest(a[-2], a[-1]).alias("m_m2_m1"),
        F.greatest(a[1], a[2]).alias("m_p1_p2"),
        a[0].alias("m_0_0"),
        F.col("_before").alias("m_start_m1"),
        F.col("_from").alias("m_0_end"),
        "m_start_end",
    )


def purchase_partition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with its order's line count and units and its product's units.

    Totals are aggregated per key (partial aggregation absorbs hot products) and joined back,
    instead of windows that would sort a hot product's lines in one task.
    """
    lines = purchase_lines(spark, data_dir, "order_id", "product_id", "amount")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("amount").alias("order_units")
    )
    per_product = lines.groupBy("product_id").agg(F.sum("amount").alias("product_units"))
    out = lines.join(per_order, "order_id").join(per_product, "product_id")
    return out.select(
        "id", "order_id", "product_id", "amount", "order_lines", "order_units", "product_units",
        F.when(F.col("product_units") != 0, F.col("amount") / F.col("product_units")).alias("unit_share"),
    )


def purchase_skew_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per product from lines joined to products. The lines of hot products (1% of all joined lines
    or more) are spread over many tasks, and every product is compared with the plain join; one that only
    one of the joins finds is an error."""
    lines = purchase_lines(spark, data_dir, "product_id", "price", "amount").drop("extracted_at")
    names = latest_version(read_table(spark, data_dir, "products").select("id", "extracted_at", "name"), "id", "extracted_at")
    names = names.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    counts = lines.groupBy("product_id").count().join(names, "product_id", "left_semi")
    hot = hot_keys(counts, "product_id")

    value = F.coalesce("price", F.lit(0.0)) * F.col("amount")
    sales = lambda joined: joined.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"), F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("units"),
        F.sum(value).alias("revenue"), F.sum(F.abs(value)).alias("gross"))
    a = sales(salted_join(lines, names, "product_id", "id", hot)).alias("a")
    b = sales(lines.join(names, "product_id")).alias("b")
    j = a.join(b, F.col("a.product_id") == F.col("b.product_id"), "full")
    one_sided = F.col("a.product_id").isNull() | F.col("b.product_id").isNull()
    same = ((F.col("a.lines") == F.col("b.lines")) & (F.col("a.units") == F.col("b.units"))
            & (F.abs(F.col("a.revenue") - F.col("b.revenue")) <= 1e-9 * F.col("b.gross")))
    total = counts.select(F.sum("count")).scalar()
    return j.select(
        "a.product_id", "a.product_name", "a.lines", "a.units", "a.revenue", (100 * F.col("a.lines") >= total).alias("hot"),
        F.when(one_sided, F.raise_error(F.lit("a product is in one of the two joins only")).cast("boolean")).otherwise(same).alias("matches_plain"))


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the earliest and latest product extracts: new, vanished, changed or same."""
    products = read_table(spark, data_dir, "products")
    first = products.select(F.min("extracted_at")).scalar()
    last = products.select(F.max("extracted_at")).scalar()
    a = products.where(F.col("extracted_at") == first).select(
        F.col("id").alias("a_id"), F.col("name").alias("old_name"), F.col("brand_id").alias("old_brand"))
    b = products.where(F.col("extracted_at") == last).select(
        F.col("id").alias("b_id"), F.col("name").alias("new_name"), F.col("brand_id").alias("new_brand"))
    j = a.join(b, a["a_id"] == b["b_id"], "full")
    same = F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_brand").eqNullSafe(F.col("new_brand"))
    status = (
        F.when(F.col("a_id").isNull(), "new")
        .when(F.col("b_id").isNull(), "vanished")
        .when(same, "same")
        .otherwise("changed")
    )
    return j.select(F.coalesce("a_id", "b_id").alias("id"), status.alias("status"), "old_name", "new_name")


def order_line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20240) -> DataFrame:
    """Random sample with replacement: each row repeated k ~ Poisson(fraction) times. k comes from a hash of the row
    and the seed, so it does not depend on how the files are read."""
    lines = read_table(spark, data_dir, "purchases")
    chance = F.pmod(F.xxhash64(F.lit(seed), *lines.columns), F.lit(1 << 53)) / F.lit(float(1 << 53))
    terms, limits = [math.exp(-fraction)], []
    while terms[-1] > 2.0 ** -54 or len(terms) <= fraction:
        limits.append(math.fsum(terms))  # the share of rows repeated fewer times than the next number
        terms.append(terms[-1] * fraction / len(terms))
    copies = sum(((chance >= limit).cast("int") for limit in limits), F.lit(0))
    sampled = lines.withColumn("copies", copies).where("copies > 0")
    return sampled.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("id", "order_id", "product_id", "price", "amount")


def top_revenue_lines(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Global top-k lines by price * amount, ties by id."""
    lines = priced_lines(spark, data_dir).select("id", (F.col("price") * F.col("amount")).alias("revenue"))
    return top_k(lines, [F.desc("revenue"), F.asc("id")], k).select("pos", "id", "revenue")


def product_regex_projection(spark: SparkSession, data_dir: str, pattern: str = ".*_id") -> DataFrame:
    """Columns whose names fully match `pattern`, in table order, plus a constant source."""
    products = read_table(spark, data_dir, "products")
    return products.select(products.colRegex(f"`{pattern}`"), F.lit("catalog").alias("source"))


ORPHAN_PURCHASES_SQL = """
SELECT id, order_id, product_id, extracted_at FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.order_id)
"""

ORDER_LINE_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT id FROM shop_orders), r AS (SELECT DISTINCT id, order_id FROM purchases),
i AS (SELECT count(*) AS n FROM r JOIN l ON r.order_id = l.id),
a AS (SELECT count(*) AS n FROM l WHERE id NOT IN (SELECT order_id FROM r WHERE order_id IS NOT NULL)),
b AS (SELECT count(*) AS n FROM r WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM l))
SELECT i.n AS inner_rows, i.n + a.n AS left_rows, i.n + b.n AS right_rows, i.n + a.n + b.n AS full_rows,
       a.n AS orders_without_lines, b.n AS lines_without_order FROM i, a, b
"""

PRODUCT_BASKET_PAIRS_SQL = """
WITH latest AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1),
baskets AS (SELECT DISTINCT order_id, product_id FROM latest WHERE amount > 0),
orders AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b
"""

ORDERED_PRODUCTS_SQL = """
SELECT id, name, brand_id FROM products
WHERE extracted_at = (SELECT max(extracted_at) FROM products) AND id IN (SELECT product_id FROM purchases)
"""

PRODUCT_SAME_NAME_PAIRS_SQL = """
WITH p AS (SELECT id, name FROM products WHERE extracted_at = (SELECT max(extracted_at) FROM products))
SELECT a.name, a.id AS id_a, b.id AS id_b FROM p a JOIN p b ON a.name = b.name AND a.id < b.id
"""

ROOT_CATEGORY_PAIRS_SQL = """
WITH r AS (SELECT id, position_id FROM categories WHERE parent_id = 0)
SELECT a.id AS id_a, b.id AS id_b, a.position_id - b.position_id AS position_gap FROM r a JOIN r b ON a.id <> b.id
"""

# Latest extract version of every purchase id, shared by the reports below.
_LINES = """
WITH lines AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rk FROM purchases) WHERE rk = 1)
"""

PRODUCT_TOP_LINE_SQL = _LINES + """
SELECT product_id, max(amount) AS max_amount, arg_max(id, (amount, id)) AS line_id FROM lines GROUP BY product_id
"""

ORDER_VALUE_CONDITIONAL_SQL = _LINES + """
, a AS (SELECT order_id,
  sum(CASE WHEN amount > 0 THEN coalesce(price, 0) * amount ELSE 0 END)::DOUBLE AS sold,
  sum(CASE WHEN amount < 0 THEN -coalesce(price, 0) * amount ELSE 0 END)::DOUBLE AS returned,
  count(*) FILTER (WHERE amount <= 0) AS return_lines FROM lines GROUP BY order_id)
SELECT order_id, sold, returned, return_lines, CASE WHEN sold <> 0 THEN returned / sold END AS return_ratio FROM a
"""

BUSY_PRODUCTS_SQL = _LINES + """
SELECT product_id, count(*) AS line_count, sum(amount)::BIGINT AS units FROM lines GROUP BY product_id HAVING count(*) > 100
"""

PRODUCT_PRICE_PERCENTILES_SQL = """
WITH r AS (SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY price) AS rn,
                  count(*) OVER (PARTITION BY product_id) AS n FROM purchases WHERE price IS NOT NULL)
SELECT product_id, n,
       max(CASE WHEN rn = greatest(1, ceil(0.5 * n)) THEN price END) AS p50,
       max(CASE WHEN rn = greatest(1, ceil(0.9 * n)) THEN price END) AS p90
FROM r GROUP BY product_id, n
"""

PURCHASE_WINDOW_RANKS_SQL = _LINES + """
SELECT id, product_id, price,
  CAST(row_number() OVER (PARTITION BY product_id ORDER BY price DESC, id) AS INTEGER) AS rn,
  CAST(rank() OVER (PARTITION BY product_id ORDER BY price DESC) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY product_id ORDER BY price DESC) AS INTEGER) AS drnk,
  CAST(ntile(4) OVER (PARTITION BY product_id ORDER BY price DESC, id) AS INTEGER) AS quartile,
  percent_rank() OVER (PARTITION BY product_id ORDER BY price DESC) AS pct_rank,
  cume_dist() OVER (PARTITION BY product_id ORDER BY price DESC) AS cume
FROM lines WHERE price IS NOT NULL
"""

PURCHASE_WINDOW_OFFSETS_SQL = _LINES + """
SELECT id, product_id, price,
  lead(price, 2) OVER w AS lead2, lag(price, 2, 0.0) OVER w AS lag2,
  first_value(price) OVER w AS first_price,
  last_value(price) OVER (PARTITION BY product_id ORDER BY price, id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_price
FROM lines WHERE price IS NOT NULL
WINDOW w AS (PARTITION BY product_id ORDER BY price, id)
"""

PURCHASE_WINDOW_FRAMES_SQL = _LINES + """
SELECT id, product_id,
  max(amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m_m2_0,
  max(amount) OVER (w ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING) AS m_m1_p2,
  max(amount) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS m_m2_m1,
  max(amount) OVER (w ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING) AS m_p1_p2,
  max(amount) OVER (w ROWS BETWEEN CURRENT ROW AND CURRENT ROW) AS m_0_0,
  max(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m_start_m1,
  max(amount) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS m_0_end,
  max(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS m_start_end
FROM lines WHERE price IS NOT NULL
WINDOW w AS (PARTITION BY product_id ORDER BY price, id)
"""

PURCHASE_PARTITION_TOTALS_SQL = _LINES + """
SELECT id, order_id, product_id, amount,
  count(*) OVER (PARTITION BY order_id) AS order_lines,
  sum(amount) OVER (PARTITION BY order_id)::BIGINT AS order_units,
  sum(amount) OVER (PARTITION BY product_id)::BIGINT AS product_units,
  CASE WHEN sum(amount) OVER (PARTITION BY product_id) <> 0
       THEN amount / sum(amount) OVER (PARTITION BY product_id) END AS unit_share
FROM lines
"""

PURCHASE_SKEW_JOIN_REPORT_SQL = _LINES + """
, names AS (SELECT id, arg_max(name, extracted_at) AS name FROM (SELECT id, extracted_at, coalesce(name, chr(1)) AS name FROM products) GROUP BY id),
j AS (SELECT l.product_id, nullif(n.name, chr(1)) AS product_name, l.amount, coalesce(l.price, 0) * l.amount AS value
      FROM lines l JOIN names n ON n.id = l.product_id)
SELECT product_id, max(product_name) AS product_name, count(*) AS lines, sum(amount)::BIGINT AS units, sum(value)::DOUBLE AS revenue,
       100 * count(*) >= (SELECT count(*) FROM j) AS hot, true AS matches_plain
FROM j GROUP BY product_id
"""

PRODUCT_SNAPSHOT_DIFF_SQL = """
WITH a AS (SELECT * FROM products WHERE extracted_at = (SELECT min(extracted_at) FROM products)),
b AS (SELECT * FROM products WHERE extracted_at = (SELECT max(extracted_at) FROM products))
SELECT coalesce(a.id, b.id) AS id,
  CASE WHEN a.id IS NULL THEN 'new' WHEN b.id IS NULL THEN 'vanished'
       WHEN a.name IS NOT DISTINCT FROM b.name AND a.brand_id IS NOT DISTINCT FROM b.brand_id THEN 'same'
       ELSE 'changed' END AS status,
  a.name AS old_name, b.name AS new_name
FROM a FULL JOIN b ON a.id = b.id
"""

TOP_REVENUE_LINES_SQL = _LINES + """
SELECT CAST(row_number() OVER (ORDER BY price * amount DESC, id) AS INTEGER) AS pos, id, price * amount AS revenue
FROM lines WHERE price IS NOT NULL ORDER BY price * amount DESC, id LIMIT 25
"""

PRODUCT_REGEX_PROJECTION_SQL = """
SELECT brand_id, position_id, 'catalog' AS source FROM products
"""
