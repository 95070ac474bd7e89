"""Reports over the loaded star model.

Every function takes a Spark session and the folder holding ``sales_feed``,
builds (or reuses) the model of all its batches and returns a DataFrame.
Hierarchies are followed through the stored keys to the rows they name,
current or not, exactly as a fact row was bound when it was last written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbuild.functions.typing import date_from_key
from starbuild.operators.history import valid_at
from starbuild.plans import sales_model as sm
from starbuild.plans.model import Model, fact_totals, named, summed, with_parents


def _year(k: str = "order_date_key"):
    return (F.col(k) / 10000).cast("int")


def _month(k: str = "order_date_key"):
    return ((F.col(k) / 100).cast("int") % 100).cast("int")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, revenue and profit per product category."""
    m = Model(spark, data_dir)
    totals = fact_totals(m.fact, "product_key").join(with_parents(m, "product"), "product_key")
    return summed(totals, ["category_name"], ["fact_rows", "revenue", "profit"])


def revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, quantity, revenue and profit per country, region and order month."""
    m = Model(spark, data_dir)
    totals = fact_totals(m.fact, "city_key", _year().alias("year"), _month().alias("month"))
    return summed(
        totals.join(with_parents(m, "city"), "city_key"),
        ["country_name", "region_name", "year", "month"],
        ["fact_rows", "quantity", "revenue", "profit"],
    )


def revenue_by_segment_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, distinct customers, revenue and profit per segment and order year."""
    m = Model(spark, data_dir)
    totals = fact_totals(m.fact, "customer_key", _year().alias("year")).join(with_parents(m, "customer"), "customer_key")
    return totals.groupBy("segment_name", "year").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )


def ship_mode_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ship mode: lines and average, shortest and longest days from order to shipment."""
    m = Model(spark, data_dir)
    sm_dim = named(m.dim("ship_mode"), "ship_mode_key", {"ship_mode": "ship_mode"})
    days = F.datediff(date_from_key("ship_date_key"), date_from_key("order_date_key"))
    f = m.fact.join(sm_dim, "ship_mode_key").withColumn("_d", days)
    return f.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.avg("_d").cast("double").alias("avg_days"),
        F.min("_d").cast("int").alias("min_days"),
        F.max("_d").cast("int").alias("max_days"),
    )


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customer ids (all versions together) with the highest revenue."""
    m = Model(spark, data_dir)
    by_version = fact_totals(m.fact, "customer_key").join(m.dim("customer"), "customer_key")
    totals = summed(by_version, ["customer_id"], ["revenue", "fact_rows"])
    top = totals.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "revenue", "fact_rows")


def top_products_by_profit_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Within each category, the k product ids with the highest profit.

    The rank filter on a window lets Spark cut each category to k rows per
    partition before the shuffle (window group limit), so a large category
    never moves whole.
    """
    m = Model(spark, data_dir)
    by_version = fact_totals(m.fact, "product_key").join(with_parents(m, "product"), "product_key")
    totals = summed(by_version, ["category_name", "product_id"], ["profit", "fact_rows"])
    w = Window.partitionBy("category_name").orderBy(F.desc("profit"), F.asc("product_id"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category_name", "rank", "product_id", "profit", "fact_rows")
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id: orders, lines, revenue, profit, first and last order date."""
    m = Model(spark, data_dir)
    orders = m.fact.groupBy("customer_key", "order_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.min("order_date_key").alias("_first"),
        F.max("order_date_key").alias("_last"),
    )
    return orders.join(m.dim("customer").select("customer_key", "customer_id"), "customer_key").groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        date_from_key(F.min("_first")).alias("first_order_date"),
        date_from_key(F.max("_last")).alias("last_order_date"),
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id: lines, quantity, revenue, profit, order date and longest shipping time."""
    f = Model(spark, data_dir).fact.withColumn(
        "_d", F.datediff(date_from_key("ship_date_key"), date_from_key("order_date_key"))
    )
    return f.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        date_from_key(F.min("order_date_key")).alias("order_date"),
        F.max("_d").cast("int").alias("max_ship_days"),
    )


def monthly_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order month, the same month a year earlier, and the growth."""
    f = Model(spark, data_dir).fact
    months = f.groupBy(_year().alias("year"), _month().alias("month")).agg(F.sum("revenue").alias("revenue"))
    prior = months.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_revenue"))
    out = months.join(prior, ["year", "month"], "left")
    growth = F.when(
        F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0),
        F.col("revenue") / F.col("prior_revenue") - 1,
    )
    return out.select("year", "month", "revenue", "prior_revenue", growth.alias("growth"))


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and order year: gross sales, discount given, revenue kept, discount share."""
    m = Model(spark, data_dir)
    totals = fact_totals(m.fact, "product_key", _year().alias("year")).join(with_parents(m, "product"), "product_key")
    agg = summed(totals, ["category_name", "year"], ["sales", "discount_amount", "revenue"])
    share = F.when(F.col("sales") != 0, F.col("discount_amount") / F.col("sales"))
    return agg.select("category_name", "year", "sales", "discount_amount", "revenue", share.alias("discount_share"))


def fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total revenue, total profit, earliest and latest order date key of the fact table."""
    from starbuild.operators.facts import fact_summary as summary

    return summary(Model(spark, data_dir).fact)


def dim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and current rows of each dimension after all batches."""
    m = Model(spark, data_dir)
    frames = [
        m.dim(d.name).agg(
            F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("is_current")).alias("current_rows")
        ).select(F.lit(d.name).alias("dimension"), "*")
        for d in sm.DIMENSIONS
    ]
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out


def _customer_versions(m: Model) -> DataFrame:
    seg = named(m.dim("segment"), "segment_key", {"segment_name": "segment_name"})
    return m.dim("customer").join(seg, "segment_key", "left")


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer change: closed version paired with the versions starting when it ended."""
    v = _customer_versions(Model(spark, data_dir))
    old = v.where(~F.col("is_current")).select(
        "customer_id",
        F.col("eff_end_date").alias("change_date"),
        F.col("customer_name").alias("old_name"),
        F.col("segment_name").alias("old_segment"),
    )
    new = v.select(
        "customer_id",
        F.col("eff_start_date").alias("change_date"),
        F.col("customer_name").alias("new_name"),
        F.col("segment_name").alias("new_segment"),
    )
    return old.join(new, ["customer_id", "change_date"]).select(
        "customer_id", "change_date", "old_name", "new_name", "old_segment", "new_segment"
    )


def segment_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and changes per old segment, new segment and year of change."""
    log = customer_change_log(spark, data_dir).where(~F.col("old_segment").eqNullSafe(F.col("new_segment")))
    return log.groupBy("old_segment", "new_segment", F.year("change_date").cast("int").alias("change_year")).agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("changes")
    )


def customer_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Customer versions valid on ``as_of`` (start <= day < end)."""
    v = _customer_versions(Model(spark, data_dir))
    return v.where(valid_at(F.col("eff_start_date"), F.col("eff_end_date"), F.lit(as_of))).select(
        "customer_id", "customer_name", "segment_name", "eff_start_date"
    )


def sales_by_segment_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the segment of the customer version valid on each line's order date.

    An equi-join on customer id with the validity test as a residual; a line
    ordered before the customer's first load finds no version (NULL segment).
    """
    m = Model(spark, data_dir)
    cust = named(m.dim("customer"), "customer_key", {"customer_id": "customer_id"})
    lines = fact_totals(m.fact, "customer_key", "order_date_key").join(cust, "customer_key").select(
        "customer_id", date_from_key("order_date_key").alias("_od"), "fact_rows", "revenue"
    )
    v = _customer_versions(m).select(
        F.col("customer_id").alias("_cid"), "segment_name", F.col("eff_start_date").alias("_s"), F.col("eff_end_date").alias("_e")
    )
    cond = (lines["customer_id"] == v["_cid"]) & valid_at(v["_s"], v["_e"], lines["_od"])
    j = lines.join(v, cond, "left")
    return j.groupBy("segment_name").agg(F.sum("fact_rows").alias("fact_rows"), F.sum("revenue").alias("revenue"))


def product_hierarchy_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products with the subcategory and category their keys point to."""
    m = Model(spark, data_dir)
    sub = named(
        m.dim("subcategory"),
        "subcategory_key",
        {"subcategory_name": "subcategory_name", "category_key": "_ck", "is_current": "parent_current"},
    )
    cat = named(m.dim("category"), "category_key", {"category_name": "category_name"}).withColumnRenamed(
        "category_key", "_ck"
    )
    p = m.dim("product").where("is_current").join(sub, "subcategory_key").join(cat, "_ck")
    return p.select("product_id", "product_name", "subcategory_name", "category_name", "parent_current")


def geography_hierarchy_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cities with the state, region and country their keys point to."""
    m = Model(spark, data_dir)
    st = named(m.dim("state"), "state_key", {"state_name": "state_name", "region_key": "_rk", "is_current": "_sc"})
    rg = named(m.dim("region"), "region_key", {"region_name": "region_name", "country_key": "_ck", "is_current": "_rc"})
    co = named(m.dim("country"), "country_key", {"country_name": "country_name"})
    c = (
        m.dim("city")
        .where("is_current")
        .join(st, "state_key")
        .join(rg.withColumnRenamed("region_key", "_rk"), "_rk")
        .join(co.withColumnRenamed("country_key", "_ck"), "_ck")
    )
    return c.select(
        "postal_code", "city_name", "state_name", "region_name", "country_name", (F.col("_sc") & F.col("_rc")).alias("chain_current")
    )


def negative_profit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids whose total profit is below zero."""
    m = Model(spark, data_dir)
    by_version = fact_totals(m.fact, "product_key").join(m.dim("product"), "product_key")
    totals = summed(by_version, ["product_id"], ["fact_rows", "revenue", "profit"])
    return totals.where(F.col("profit") < 0)


def dimension_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: natural keys (NULL as one), versions, most versions of one key, changed keys."""
    m = Model(spark, data_dir)
    frames = []
    for d in sm.DIMENSIONS:
        per_key = m.dim(d.name).groupBy(d.natural_key).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            per_key.agg(
                F.count(F.lit(1)).alias("keys"),
                F.sum("n").cast("long").alias("versions"),
                F.max("n").cast("long").alias("max_versions"),
                F.count_if(F.col("n") > 1).alias("changed_keys"),
            ).select(F.lit(d.name).alias("dimension"), "*")
        )
    return _union(frames)


def scd2_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension: keys with several or no current rows, zero-length and NULL-key versions, reused keys."""
    m = Model(spark, data_dir)
    frames = []
    for d in sm.DIMENSIONS:
        t = m.dim(d.name)
        # Three groupings of one table, tagged and unioned, then summed in one row.
        per_key = t.where(F.col(d.natural_key).isNotNull()).groupBy(d.natural_key).agg(
            F.count_if("is_current").alias("cur")
        )
        per_sk = t.groupBy(d.key).agg(F.count(F.lit(1)).alias("n"))
        zero = F.lit(0).cast("long")
        parts = [
            per_key.select(
                (F.col("cur") >= 2).cast("long").alias("multi_current_keys"),
                (F.col("cur") == 0).cast("long").alias("no_current_keys"),
                zero.alias("zero_length_versions"),
                zero.alias("null_key_rows"),
                zero.alias("duplicate_surrogate_keys"),
            ),
            t.select(
                zero.alias("multi_current_keys"),
                zero.alias("no_current_keys"),
                (F.col("eff_start_date") == F.col("eff_end_date")).cast("long").alias("zero_length_versions"),
                F.col(d.natural_key).isNull().cast("long").alias("null_key_rows"),
                zero.alias("duplicate_surrogate_keys"),
            ),
            per_sk.select(
                zero.alias("multi_current_keys"),
                zero.alias("no_current_keys"),
                zero.alias("zero_length_versions"),
                zero.alias("null_key_rows"),
                (F.col("n") > 1).cast("long").alias("duplicate_surrogate_keys"),
            ),
        ]
        cols = ["multi_current_keys", "no_current_keys", "zero_length_versions", "null_key_rows", "duplicate_surrogate_keys"]
        summed = _union(parts).agg(*[F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in cols])
        frames.append(summed.select(F.lit(d.name).alias("dimension"), *cols))
    return _union(frames)


def fact_fk_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact foreign key: fact rows whose value names no row of its dimension."""
    from starbuild.operators.calendar import calendar

    m = Model(spark, data_dir)
    f = m.fact
    cal = calendar(spark, sm.CALENDAR_START, sm.CALENDAR_END).select("date_key")
    targets = [
        ("customer_key", m.dim("customer").select("customer_key")),
        ("product_key", m.dim("product").select("product_key")),
        ("city_key", m.dim("city").select("city_key")),
        ("ship_mode_key", m.dim("ship_mode").select("ship_mode_key")),
        ("order_date_key", cal.select(F.col("date_key").alias("order_date_key"))),
        ("ship_date_key", cal.select(F.col("date_key").alias("ship_date_key"))),
    ]
    frames = [
        f.groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .join(keys, col, "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("dangling_rows"))
        .select(F.lit(col).alias("foreign_key"), "dangling_rows")
        for col, keys in targets
    ]
    return _union(frames)


def stale_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child dimension: current rows and those pointing at a parent row that is not current."""
    m = Model(spark, data_dir)
    frames = []
    for d in sm.DIMENSIONS:
        if d.parent is None:
            continue
        p = sm.DIMENSION_BY_NAME[d.parent.dimension]
        parent = m.dim(p.name).select(F.col(p.key).alias(d.parent.key_column), F.col("is_current").alias("_pc"))
        cur = m.dim(d.name).where("is_current").join(parent, d.parent.key_column, "left")
        frames.append(
            cur.agg(
                F.count(F.lit(1)).alias("current_rows"), F.count_if(~F.coalesce(F.col("_pc"), F.lit(False))).alias("stale_rows")
            ).select(F.lit(d.name).alias("dimension"), "*")
        )
    return _union(frames)


def facts_on_expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per versioned dimension of the fact: fact rows bound to a version no longer current."""
    m = Model(spark, data_dir)
    f = m.fact
    frames = []
    for name in ("customer", "product", "city"):
        d = sm.DIMENSION_BY_NAME[name]
        flags = m.dim(name).select(d.key, F.col("is_current").alias("_c"))
        frames.append(
            f.groupBy(d.key)
            .agg(F.count(F.lit(1)).alias("n"))
            .join(flags, d.key, "left")
            .agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("fact_rows"),
                F.coalesce(F.sum(F.when(~F.col("_c"), F.col("n"))), F.lit(0)).cast("long").alias("on_expired"),
            )
            .select(F.lit(name).alias("dimension"), "*")
        )
    return _union(frames)


def approx_revenue_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregation is partial before the shuffle; accuracy 10000 bounds the rank
    error at n/10000, well inside one percent of n, and every result is an
    actual revenue value.
    """
    m = Model(spark, data_dir)
    products = with_parents(m, "product").select("product_key", "category_name")
    f = m.fact.join(m.lookup("product", products), "product_key")
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], 10000)
    agg = f.groupBy("category_name").agg(F.count(F.lit(1)).alias("fact_rows"), q.alias("_q"))
    return agg.select(
        "category_name", "fact_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out
