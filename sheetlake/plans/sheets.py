"""Analytics over the five uploaded sheets (customers, products, orders, sales, staff).

Joins with a sheet whose key is unique (customers by id, products by id or
name, staff by first-name key) first aggregate the large side per key: Spark
combines rows inside each task before the shuffle, so a customer holding a
tenth of all orders costs one row per task, and the join then meets one row
per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ISO_SHAPE, any_date_trimmed, iso_date, iso_date_trimmed, month_start
from ..operators import charts
from ..operators.profile import profile_tables, profile_tables_approx
from ..session import fresh_folder, materialize, read_table

SHEETS = ("sheet_customers", "sheet_products", "sheet_orders", "sheet_sales", "sheet_employees")

# Bins of the product price histogram.
PRICE_BINS = 20
# Brands listed in the brand chart.
TOP_BRANDS = 10


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def _value(q="quantity", p="unit_price"):
    """quantity * price where both are present (null otherwise)."""
    return F.col(q).cast("double") * F.col(p)


def region_key(c="region"):
    """Region trimmed of spaces and lower-cased; null when null or empty."""
    k = F.lower(F.trim(F.col(c)))
    return F.when(k != "", k)


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order rows and value, from order dates typed as YYYY-MM-DD."""
    o = _t(spark, data_dir, "sheet_orders")
    d = iso_date_trimmed("order_date")
    return (o.where(d.isNotNull())
            .groupBy(month_start(d).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(_value()).alias("value")))


def _orders_per_customer(o: DataFrame, value: F.Column) -> DataFrame:
    return (o.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("revenue")))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value by customer region, with region spellings unified."""
    o = _t(spark, data_dir, "sheet_orders")
    c = _t(spark, data_dir, "sheet_customers")
    v = F.when(F.col("quantity") > 0, _value())
    per_cust = _orders_per_customer(o, v)
    joined = per_cust.join(c.select("customer_id", region_key().alias("region_key")), "customer_id")
    return (joined.groupBy("region_key")
            .agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_customers"),
                 F.sum("revenue").alias("revenue")))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and list-price value sold per product category."""
    s = _t(spark, data_dir, "sheet_sales")
    p = _t(spark, data_dir, "sheet_products")
    per_product = (s.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.sum("quantity_sold").alias("units")))
    joined = per_product.join(p.select("product_id", "category", "price"), "product_id")
    return (joined.groupBy("category")
            .agg(F.sum("units").alias("units"),
                 F.sum(F.col("units").cast("double") * F.col("price")).alias("value"),
                 F.count(F.lit(1)).alias("n_products")))


def sales_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales credited to staff departments by the salesperson's first name."""
    s = _t(spark, data_dir, "sheet_sales")
    e = _t(spark, data_dir, "sheet_employees")
    key = lambda c: F.lower(F.trim(F.col(c)))
    staff = (e.groupBy(key("first_name").alias("name_key"))
             .agg(F.count_distinct("department").alias("n_departments"),
                  F.min("department").alias("department")))
    per_name = (s.groupBy(key("salesperson").alias("name_key"))
                .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("quantity_sold").alias("units")))
    joined = per_name.join(staff, "name_key", "left")
    group = (F.when(F.col("name_key").isNull() | (F.col("name_key") == ""), F.lit("no salesperson"))
             .when(F.coalesce(F.col("n_departments"), F.lit(0)) == 0, F.lit("unmatched"))
             .when(F.col("n_departments") >= 2, F.lit("ambiguous"))
             .otherwise(F.col("department")))
    return (joined.groupBy(group.alias("department_group"))
            .agg(F.sum("n_sales").alias("n_sales"), F.sum("units").alias("units")))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose customer id names no customer, per that id."""
    o = _t(spark, data_dir, "sheet_orders")
    c = _t(spark, data_dir, "sheet_customers")
    per = (o.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_id").alias("n_orders")))
    return per.join(c.select("customer_id"), "customer_id", "left_anti")


def order_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on several rows: exact re-exports versus corrected versions."""
    o = _t(spark, data_dir, "sheet_orders")
    return (o.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*o.columns)).alias("n_versions"))
            .where(F.col("n_rows") >= 2)
            .select("order_id", "n_rows", "n_versions", (F.col("n_versions") == 1).alias("exact_only")))


def date_reason(c) -> F.Column:
    """Why an order date is or is not a well-formed YYYY-MM-DD date."""
    col = F.col(c)
    shaped = col.rlike(ISO_SHAPE)
    return (F.when(col.isNull(), F.lit("null"))
            .when(F.trim(col) == "", F.lit("blank"))
            .when(iso_date(col).isNotNull(), F.lit("ok"))
            .when(shaped, F.lit("invalid_date"))
            .otherwise(F.lit("bad_format")))


def orders_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders into typed rows and a quarantine with a reason; count reasons.

    Writes the ok rows (order_date as a date) and the quarantined rows (with
    their reason) as two tables; the counts are read from what was written.
    """
    o = _t(spark, data_dir, "sheet_orders").withColumn("reason", date_reason("order_date"))
    folder = fresh_folder(spark, "order-dates")
    (o.where(F.col("reason") == "ok").withColumn("order_date", iso_date("order_date"))
     .drop("reason").write.parquet(f"{folder}/orders"))
    o.where(F.col("reason") != "ok").write.parquet(f"{folder}/quarantine")
    ok = spark.read.parquet(f"{folder}/orders").select(F.lit("ok").alias("reason"))
    bad = spark.read.parquet(f"{folder}/quarantine").select("reason")
    return ok.unionByName(bad).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, value, first and last valid order date."""
    o = _t(spark, data_dir, "sheet_orders").distinct()
    c = _t(spark, data_dir, "sheet_customers")
    d = iso_date("order_date")
    per = (o.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count_distinct("order_id").alias("n_orders"), F.sum(_value()).alias("value"),
                F.min(d).alias("first_order"), F.max(d).alias("last_order")))
    return (c.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id", F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
                    "value", "first_order", "last_order"))


def clean_name(c) -> F.Column:
    """Name trimmed, runs of white space made one space, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"(?U)\s+", " ")))


def product_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """How order rows name products: exactly, after cleaning, ambiguously, or not."""
    o = _t(spark, data_dir, "sheet_orders")
    p = _t(spark, data_dir, "sheet_products")
    per_name = o.groupBy("product_name").agg(F.count(F.lit(1)).alias("n_rows"))
    exact = p.select("product_name").distinct().withColumn("is_exact", F.lit(True))
    cleaned = p.groupBy(clean_name("product_name").alias("clean")).agg(F.count(F.lit(1)).alias("n_clean"))
    joined = (per_name.join(exact, "product_name", "left")
              .withColumn("clean", clean_name("product_name"))
              .join(cleaned, "clean", "left"))
    match = (F.when(F.col("product_name").isNull(), F.lit("null"))
             .when(F.col("is_exact"), F.lit("exact"))
             .when(F.col("n_clean") == 1, F.lit("cleaned"))
             .when(F.col("n_clean") > 1, F.lit("ambiguous"))
             .otherwise(F.lit("none")))
    return (joined.groupBy(match.alias("match"))
            .agg(F.sum("n_rows").alias("n_rows"), F.count("product_name").alias("n_names")))


def orders_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order sheet as a typed fact table with customer and product keys.

    Rows exported twice count once. A row is loaded if nothing speaks against
    it; all others go to a quarantine table with every reason. Both tables are
    written side by side in a new folder, and the loaded one is returned.
    """
    o = _t(spark, data_dir, "sheet_orders").distinct().withColumn("clean", clean_name("product_name"))
    p = _t(spark, data_dir, "sheet_products").withColumn("clean", clean_name("product_name"))
    one = lambda by, name: p.groupBy(by).agg(F.count(F.lit(1)).alias(f"n_{name}"), F.min("product_id").alias(f"{name}_id"))
    repeated = o.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("order_id", F.lit(True).alias("repeated"))
    customers = _t(spark, data_dir, "sheet_customers").select("customer_id", F.lit(True).alias("known")).distinct()
    joined = (o.join(repeated, "order_id", "left").join(customers, "customer_id", "left")
              .join(one("product_name", "exact"), "product_name", "left").join(one("clean", "cleaned"), "clean", "left"))
    n_products = F.coalesce("n_exact", "n_cleaned", F.lit(0))
    day = any_date_trimmed("order_date")
    against = {
        "order id with several versions": F.col("repeated"),
        "unknown customer": F.col("known").isNull(),
        "unknown product": n_products == 0,
        "product name of several products": n_products > 1,
        "no quantity": F.col("quantity").isNull(),
        "no price": F.col("unit_price").isNull(),
        "unreadable date": day.isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(reason)) for reason, test in against.items()]))
    checked = joined.select(
        "order_id", "customer_id", F.coalesce("exact_id", "cleaned_id").alias("product_id"), "product_name", "quantity", "unit_price",
        _value().alias("amount"), day.alias("order_date"), F.col("order_date").alias("order_date_text"), reasons.alias("reasons"))
    folder = fresh_folder(spark, "orders-fact")
    outcome = F.when(F.size("reasons") == 0, "loaded").otherwise("quarantined")
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(folder)
    return spark.read.schema(checked.schema).parquet(folder).where(F.size("reasons") == 0).select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "amount", "order_date")


def product_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock against units sold per product, flagging products sold beyond stock."""
    s = _t(spark, data_dir, "sheet_sales")
    p = _t(spark, data_dir, "sheet_products")
    sold = (s.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.sum("quantity_sold").alias("sold")))
    j = p.select("product_id", "stock_quantity").join(sold, "product_id", "left")
    sold_c = F.coalesce("sold", F.lit(0)).cast("long")
    remaining = F.col("stock_quantity") - sold_c
    return j.select("product_id", "stock_quantity", sold_c.alias("sold"),
                    remaining.alias("remaining"), (remaining < 0).alias("short"))


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` without gathering a group's values.

    Values are first counted per (group, value); a running count over that
    small histogram finds the middle one or two values.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(group).orderBy(value)
    wt = Window.partitionBy(group)
    ranked = (hist.withColumn("upto", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("n", F.sum("c").over(wt)))
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    covers = lambda r: (F.col("upto") >= r) & (F.col("upto") - F.col("c") < r)
    return (ranked.groupBy(group)
            .agg(F.max(F.when(covers(lo_rank), F.col(value))).alias("lo"),
                 F.max(F.when(covers(hi_rank), F.col(value))).alias("hi"))
            .select(group, ((F.col("lo") + F.col("hi")) / 2.0).alias("median")))


def salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary statistics per department."""
    e = _t(spark, data_dir, "sheet_employees")
    stats = e.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"), F.count("salary").alias("n_salaries"),
        F.avg("salary").alias("avg_salary"), F.max("salary").alias("max_salary"))
    med = exact_median(e, "department", "salary")
    return (stats.join(med, stats["department"].eqNullSafe(med["department"]), "left")
            .select(stats["department"], "headcount", "n_salaries", "avg_salary",
                    F.col("median").alias("median_salary"), "max_salary"))


def customers_sharing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses, ignoring case and surrounding spaces, held by several customers."""
    c = _t(spark, data_dir, "sheet_customers")
    key = F.lower(F.trim("email"))
    pairs = c.where(key.isNotNull() & (key != "")).select(key.alias("email_key"), "customer_id").distinct()
    return (pairs.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("n_customers") >= 2))


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per cleaned region and month."""
    s = _t(spark, data_dir, "sheet_sales")
    d = iso_date_trimmed("sale_date")
    return (s.where(d.isNotNull())
            .groupBy(region_key().alias("region_key"), month_start(d).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("long").alias("units")))


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per month, plus one row (month null) of unreadable dates."""
    c = _t(spark, data_dir, "sheet_customers")
    d = any_date_trimmed("registration_date")
    readable = (c.where(d.isNotNull()).groupBy(month_start(d).alias("month"))
                .agg(F.count(F.lit(1)).alias("n_customers")))
    unreadable = c.agg(F.count_if(d.isNull()).alias("n_customers")).select(
        F.lit(None).cast("date").alias("month"), "n_customers")
    return readable.unionByName(unreadable)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product prices in equal-width bins, for a chart."""
    return charts.histogram(_t(spark, data_dir, "sheet_products"), "price", PRICE_BINS)


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent product brands, for a chart."""
    return charts.top_values(_t(spark, data_dir, "sheet_products"), "brand", TOP_BRANDS)


def profile_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the five sheets."""
    return profile_tables({name: _t(spark, data_dir, name) for name in SHEETS})


def profile_sheets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null and approximate distinct counts of every sheet column, one pass each."""
    return profile_tables_approx({name: _t(spark, data_dir, name) for name in SHEETS})


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order unit prices from one sketch pass."""
    o = _t(spark, data_dir, "sheet_orders")
    qs = [0.5, 0.9, 0.99]
    est = o.agg(F.percentile_approx("unit_price", qs, 10000).alias("v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                             F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Product names on at least ``share`` of the order rows, with their counts.

    One pass over the orders: counts are combined inside each task and merged
    once per name (exact), written to the checkpoint folder, and the total is
    summed from those per-name counts.
    """
    o = _t(spark, data_dir, "sheet_orders").where(F.col("product_name").isNotNull())
    counts = materialize(o.groupBy("product_name").agg(F.count(F.lit(1)).alias("est")), "product-counts")
    n = counts.agg(F.sum("est")).first()[0] or 0
    return counts.where(F.col("est") >= F.lit(n * share))


def approx_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering customers per month by HyperLogLog, with exact row counts."""
    o = _t(spark, data_dir, "sheet_orders")
    d = iso_date("order_date")
    return (o.where(F.col("customer_id").isNotNull() & d.isNotNull())
            .groupBy(month_start(d).alias("month"))
            .agg(F.approx_count_distinct("customer_id", 0.01).alias("n_customers_est"),
                 F.count(F.lit(1)).alias("n_rows")))
