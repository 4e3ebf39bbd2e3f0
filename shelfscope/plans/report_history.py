"""The report's figures after every crawl run, from sums that are kept up to date.

A run changes few of the catalog's rows, so the catalog is not analysed anew for
each run.  Every product and every snapshot is a row that holds from one run until
another.  Where it begins it adds to the sums of its category and company, and where
it ends it is taken off again; a running total over the runs then gives the sums
after each of them.  Money and ratings are summed as decimals, so nothing drifts.
Medians cannot be added up: they come from the number of products at each price.

A product's snapshots are summed before they meet the product, so a product joins a
row per run in which it changed, not a row per snapshot and run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.keys import fold
from shelfscope.operators.quantiles import exact_quantiles
from shelfscope.plans import analytics as A
from shelfscope.plans.replay import SEQ, committed_runs, read_changes
from shelfscope.plans.report import figures_of
from shelfscope.sources.catalog import Catalog

STORED = -1  # the "run" that left the tables before the first one
SNAPSHOT_SUMS = ["snapshots", "rated", "ratings", "squared_ratings", "reviewed", "reviews"]
MIN_CATEGORY_ROWS = 5
TOP_COMPANIES, TOP_MARKET = 20, 10


def _versions(stored: DataFrame, changes: DataFrame, keys: list[str], fields: list[str], end: int) -> DataFrame:
    """Rows as they stood from run ``since`` until before run ``until``.

    A change overwrites all stored rows of its key, so it stands for ``copies`` rows.
    """
    held = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    first = changes.groupBy(*keys).agg(F.min(SEQ).alias("until"))
    following = F.lead(SEQ).over(Window.partitionBy(*keys).orderBy(SEQ))
    before = stored.join(first, keys, "left").select(*keys, *fields, F.lit(STORED).alias("since"), "until", F.lit(1).cast("long").alias("copies"))
    after = changes.select(*keys, *fields, F.col(SEQ).alias("since"), following.alias("until")).join(held, keys, "left")
    rows = before.unionByName(after.withColumn("copies", F.coalesce("copies", F.lit(1))))
    return rows.withColumn("until", F.coalesce("until", F.lit(end)))


def _running(rows: DataFrame, keys: list[str], sums: dict[str, Column], end: int) -> DataFrame:
    """The sums per key over the rows that hold, from run ``since`` until ``until``."""
    edges = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))
    )
    values = rows.select(*keys, *[value.alias(name) for name, value in sums.items()], F.explode(edges).alias("edge"))
    steps = values.where(F.col("edge.at") < end).groupBy(*keys, F.col("edge.at").alias("since"))
    steps = steps.agg(*[F.sum(F.col("edge.sign") * F.col(name)).alias(name) for name in sums])
    order = Window.partitionBy(*keys).orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        *keys, "since", F.coalesce(F.lead("since").over(order), F.lit(end)).alias("until"), *[F.sum(name).over(so_far).alias(name) for name in sums]
    )


def _each_run(rows: DataFrame) -> DataFrame:
    """A row for every run in which the row holds."""
    first = F.greatest("since", F.lit(0))
    return rows.where(first < F.col("until")).withColumn(SEQ, F.explode(F.sequence(first, F.col("until") - 1))).drop("since", "until")


def _named(rows: DataFrame, stored: DataFrame, added: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Rows with the name behind their id, from the run on that added the name."""
    names = stored.select(id_col, name_col, F.lit(STORED).alias("named")).unionByName(added.select(id_col, name_col, F.col(SEQ).alias("named")))
    return rows.join(names, id_col).withColumn("since", F.greatest("since", "named")).where("since < until").drop("named")


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.col(total), F.col(count))


def _correlation(sums: DataFrame) -> DataFrame:
    """Pearson's coefficient of price and rating per run from their sums."""

    def spread(both: str, one: str, other: str) -> Column:
        return (F.col("rated") * F.col(both) - F.col(one) * F.col(other)).cast("double")

    r = F.try_divide(
        spread("price_rating", "rated_prices", "ratings"),
        F.sqrt(spread("squared_prices", "rated_prices", "rated_prices")) * F.sqrt(spread("squared_ratings", "ratings", "ratings")),
    )
    return sums.select(SEQ, A.rounded(r, 3).alias("overall_correlation"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_history(spark: SparkSession, initial: Catalog, state_dir: str, out_dir: str) -> DataFrame:
    """``batch_id``, ``run_date``, ``figure``, ``value`` and ``label`` for every committed run.

    ``state_dir`` holds the commit log of a run-by-run load that began with the tables
    ``initial``.  The history is written below ``out_dir``.
    """
    done = committed_runs(spark, state_dir)
    runs = spark.createDataFrame([(d["seq"], d["batch_id"], d["run_date"]) for d in done], f"{SEQ} int, batch_id bigint, run_date string")
    runs = runs.withColumn("run_date", F.to_date("run_date"))
    if not done:
        return runs.select("batch_id", "run_date", *[F.lit(None).cast(t).alias(c) for c, t in (("figure", "string"), ("value", "double"), ("label", "string"))])
    end = done[-1]["seq"] + 1
    categories, companies, products, metrics = (read_changes(spark, done, t) for t in ("categories", "companies", "products", "product_metrics"))

    stored = initial.products.withColumn("_key", fold("product_id"))
    goods = _written(_versions(stored, products, ["_key"], ["category_id", "company_id", "price"], end), f"{out_dir}/staging/products")
    stored = initial.product_metrics.withColumn("_key", fold("product_id"))
    dated = metrics.withColumn("snapshot_date", F.col("run_date"))
    snapshots = _versions(stored, dated, ["_key", "snapshot_date"], ["reviews_count", "avg_rating"], end)
    rating, reviews = F.coalesce("avg_rating", F.lit(0).cast("decimal(3,2)")), F.coalesce("reviews_count", F.lit(0)).cast("long")
    copies, rated = F.col("copies"), F.col("avg_rating").isNotNull().cast("long")
    of_snapshot = [copies, copies * rated, copies * rating, copies * rating * rating, copies * F.col("reviews_count").isNotNull().cast("long"), copies * reviews]
    # A product counts before its first snapshot too: its sums begin with nothing.
    nothing = goods.select("_key").distinct().select(
        "_key", F.lit(None).cast("int").alias("reviews_count"), F.lit(None).cast("decimal(3,2)").alias("avg_rating"), F.lit(STORED).alias("since"), F.lit(end).alias("until"), F.lit(0).cast("long").alias("copies")
    )
    seen = _written(_running(snapshots.drop("snapshot_date").unionByName(nothing), ["_key"], dict(zip(SNAPSHOT_SUMS, of_snapshot, strict=True)), end), f"{out_dir}/staging/snapshots")

    meets = seen.withColumnsRenamed({"since": "seen_since", "until": "seen_until"})
    rows = goods.join(meets, "_key").where("since < seen_until and seen_since < until")
    rows = rows.withColumn("since", F.greatest("since", "seen_since")).withColumn("until", F.least("until", "seen_until"))
    rows = _written(rows.drop("_key", "seen_since", "seen_until"), f"{out_dir}/staging/product_snapshots")

    price, joined = F.col("price"), F.greatest("snapshots", F.lit(1))
    sums = {"product_count": copies * joined} | {name: copies * F.col(name) for name in SNAPSHOT_SUMS[1:]}
    of_category = sums | {
        "prices": copies * joined * price,
        "rated_prices": copies * F.col("rated") * price,
        "squared_prices": copies * F.col("rated") * price * price,
        "price_rating": copies * F.col("ratings") * price,
    }
    by_category = _running(rows.where("price > 0 and category_id is not null"), ["category_id"], of_category, end)
    by_category = _written(_each_run(_named(by_category, initial.categories, categories, "category_id", "category_name")), f"{out_dir}/staging/categories")
    # Counted per price before they are repeated for each run: there are fewer prices than products.
    priced = _running(goods.where("price > 0 and category_id is not null"), ["category_id", "price"], {"copies": copies}, end)
    medians = exact_quantiles(_each_run(priced.where("copies > 0")), [SEQ, "category_id"], "price", {"median": 0.5}, as_double=False, weight_col="copies")
    analysed = by_category.where(F.col("product_count") >= MIN_CATEGORY_ROWS).join(medians, [SEQ, "category_id"], "left").select(
        SEQ,
        "category_name",
        A.rounded(_mean("prices", "product_count"), 2).alias("avg_price"),
        A.rounded(_mean("ratings", "rated"), 2).alias("avg_rating"),
        A.rounded(F.col("median"), 2).alias("median_price"),
    )
    points = by_category.groupBy(SEQ).agg(*[F.sum(c).alias(c) for c in ("rated", "ratings", "squared_ratings", "rated_prices", "squared_prices", "price_rating")])

    by_company = _running(rows.where("price is not null and company_id is not null"), ["company_id"], sums, end)
    by_company = _each_run(_named(by_company, initial.companies, companies, "company_id", "company_name").where("product_count > 0"))
    place = F.row_number().over(Window.partitionBy(SEQ).orderBy(F.desc("product_count"), "company_name", "company_id"))
    top = by_company.withColumn("place", place).where(F.col("place") <= TOP_COMPANIES)
    top = _written(
        top.select(
            SEQ,
            "place",
            "company_name",
            "product_count",
            A.rounded(_mean("ratings", "rated"), 2).alias("avg_rating"),
            F.when(F.col("reviewed") > 0, F.col("reviews")).alias("total_reviews"),
        ),
        f"{out_dir}/staging/companies",
    )

    def totals(versions: DataFrame, **counts: Column) -> DataFrame:
        held = versions.groupBy("since", "until").agg(*[F.sum(value).alias(name) for name, value in counts.items()])
        return _each_run(held).groupBy(SEQ).agg(*[F.sum(name).alias(name) for name in counts])

    all_products = totals(goods, products=copies, priced=copies * F.coalesce(price > 0, F.lit(False)).cast("long"))
    sizes = runs.join(all_products, SEQ, "left").join(totals(seen, rated=F.col("rated")), SEQ, "left")
    rated_snapshots = F.coalesce("rated", F.lit(0))
    coverage = sizes.select(
        SEQ,
        A.rounded(F.try_divide(100.0 * F.col("priced"), F.col("products")), 1).alias("priced_pct"),
        A.rounded(F.try_divide(100.0 * rated_snapshots, F.col("products")), 1).alias("rated_pct"),
    )
    largest = top.where(F.col("place") <= TOP_MARKET).groupBy(SEQ).agg(F.sum("product_count").alias("held"))
    share = F.try_divide(100.0 * F.coalesce("held", F.lit(0)), F.col("products"))
    market = sizes.join(largest, SEQ, "left").select(SEQ, share.alias("concentration_pct"))

    analyses = [
        coverage,
        _correlation(points),
        A.category_price_summary(initial, analysed, [SEQ]),
        A.category_rating_summary(initial, analysed, [SEQ]),
        A.company_leaders(initial, top, [SEQ]),
        market,
    ]
    figures = figures_of(*[runs.join(found, SEQ, "left") for found in analyses], by=["batch_id", "run_date"])
    return _written(figures, f"{out_dir}/report_history.parquet")
