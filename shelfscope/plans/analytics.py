"""Catalog analytics: profile, category, price/rating and company analyses.

Every function takes the stored catalog and returns a lazy DataFrame.  Joins
to the metric snapshots count every snapshot as a row, as the catalog report
does; a caller who wants one day filters ``product_metrics`` first.

Plan shape.  Per-category and per-company figures are aggregated on the
numeric foreign key first and only then joined to the dimension table for
the name, so a brand holding a large share of the catalog is absorbed by the
partial (map-side) aggregate instead of skewing a join.  Products join their
snapshots on the product key compared ignoring case and accents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.keys import same_key
from shelfscope.operators.quantiles import exact_median, exact_quantiles
from shelfscope.sources.catalog import Catalog

DOUBLE = T.DoubleType()

# Price segments of the price/rating analysis: label, ordinal and the
# right-closed upper bound of each bin (the last one is open-ended).
PRICE_SEGMENTS = [
    ("$0-20", 1, 20),
    ("$20-50", 2, 50),
    ("$50-100", 3, 100),
    ("$100-200", 4, 200),
    ("$200+", 5, None),
]

# Report thresholds.
HIGH_RATING = 4.5
STRONG_CORRELATION = 0.3
MODERATE_CORRELATION = 0.1
CONCENTRATED_CATEGORY_PCT = 30.0
CONCENTRATED_MARKET_PCT = 50.0
HIGH_ENGAGEMENT_REVIEWS = 100.0
LOW_ENGAGEMENT_REVIEWS = 10.0


def exact_mean(name: str) -> Column:
    """The mean of a column of money or ratings, exact to far beyond two places.

    ``avg`` of a decimal rounds to a few places, so rounding it again can be off.
    """
    value = F.col(name).cast("decimal(18,2)")
    return F.try_divide(F.sum(value), F.count(value))


def rounded(col: Column, places: int) -> Column:
    """Round half away from zero, then present as a double."""
    return F.round(col, places).cast(DOUBLE)


def _snapshots(catalog: Catalog) -> DataFrame:
    m = catalog.product_metrics
    return m.select(
        m.product_id.alias("m_product_id"),
        "reviews_count",
        "avg_rating",
        "is_featured",
        "snapshot_date",
    )


def with_snapshots(products: DataFrame, catalog: Catalog, how: str) -> DataFrame:
    """Join products to their metric snapshots (one row per snapshot)."""
    snaps = _snapshots(catalog)
    return products.join(snaps, same_key(products.product_id, snaps.m_product_id), how)


def product_snapshots(catalog: Catalog) -> DataFrame:
    """Every products row joined to its snapshots (a row with NULL snapshot
    columns when it has none); ``matched`` tells the two apart.

    The category, price/rating and company analyses all read this one join.
    A whole analytics run writes it once, so the products-to-snapshots
    shuffle happens once per run instead of once per analysis.
    """
    prods = catalog.products.select("product_id", "category_id", "company_id", "price")
    rows = with_snapshots(prods, catalog, "left")
    return rows.select("*", F.col("m_product_id").isNotNull().alias("matched")).drop("m_product_id")


def name_categories(agg: DataFrame, catalog: Catalog) -> DataFrame:
    cats = catalog.categories.select("category_id", "category_name")
    return agg.join(cats, "category_id", "inner")


def name_companies(agg: DataFrame, catalog: Catalog) -> DataFrame:
    comps = catalog.companies.select("company_id", "company_name")
    return agg.join(comps, "company_id", "inner")


# ---------------------------------------------------------------- profile


def catalog_profile(catalog: Catalog) -> DataFrame:
    """One-row profile: products, linked companies and categories, priced
    products, rated snapshots and the mean review count of the snapshots."""
    metrics = catalog.product_metrics.agg(
        F.count("avg_rating").alias("products_with_rating"),
        F.coalesce(F.avg("reviews_count"), F.lit(0.0)).alias("avg_reviews_per_product"),
    )
    return catalog.products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("company_id").alias("total_companies"),
        F.count_distinct("category_id").alias("total_categories"),
        F.count_if(F.col("price") > 0).alias("products_with_price"),
    ).select(
        "*",
        metrics.select("products_with_rating").scalar().alias("products_with_rating"),
        metrics.select("avg_reviews_per_product").scalar().alias("avg_reviews_per_product"),
    )


def catalog_coverage(catalog: Catalog) -> DataFrame:
    """Priced products and rated snapshots as percentages of all products."""
    p = catalog_profile(catalog)
    total = F.col("total_products")
    return p.select(
        rounded(F.try_divide(100.0 * F.col("products_with_price"), total), 1).alias("priced_pct"),
        rounded(F.try_divide(100.0 * F.col("products_with_rating"), total), 1).alias("rated_pct"),
    )


# ---------------------------------------------------------------- categories


def category_distribution(catalog: Catalog, limit: int = 10) -> DataFrame:
    """Top categories by product count, empty ones included, with each one's
    share of all products (uncategorised and dangling ones included)."""
    total = catalog.products.agg(F.count(F.lit(1))).scalar()
    counts = catalog.products.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count")
    )
    cats = catalog.categories.select("category_id", "category_name")
    joined = cats.join(counts, "category_id", "left").select(
        "category_id",
        "category_name",
        F.coalesce(F.col("product_count"), F.lit(0)).alias("product_count"),
    )
    return (
        joined.select(
            "*",
            rounded(F.try_divide(100.0 * F.col("product_count"), total), 2).alias("percentage"),
        )
        .orderBy(F.desc("product_count"), F.asc("category_name"), F.asc("category_id"))
        .limit(limit)
    )


def category_top_share(catalog: Catalog) -> DataFrame:
    """Each top-ten category's share of the products in those ten categories."""
    top = category_distribution(catalog).select("category_id", "category_name", "product_count")
    top_total = top.agg(F.sum("product_count")).scalar()
    return top.select(
        "*",
        rounded(F.try_divide(100.0 * F.col("product_count"), top_total), 1).alias("share"),
    )


def _positive_priced(catalog: Catalog, *cols: str) -> DataFrame:
    return catalog.products.where((F.col("price") > 0) & F.col("category_id").isNotNull()).select(*cols)


def category_median_price(catalog: Catalog) -> DataFrame:
    """Exact median of positive product prices per category (no metrics join)."""
    priced = _positive_priced(catalog, "category_id", "price")
    med = exact_median(priced, ["category_id"], "price", "median_price", as_double=False)
    med = med.select("category_id", rounded(F.col("median_price"), 2).alias("median_price"))
    return name_categories(med, catalog).select("category_id", "category_name", "median_price")


def category_price_rating(catalog: Catalog, min_rows: int = 5, snapshots: DataFrame | None = None) -> DataFrame:
    """Per category with at least ``min_rows`` priced rows (every snapshot a
    row): price level and population spread, rating, reviews and the median.
    ``snapshots`` is an already computed :func:`product_snapshots`."""
    if snapshots is None:
        priced = _positive_priced(catalog, "category_id", "product_id", "price")
        rows = with_snapshots(priced, catalog, "left")
    else:
        rows = snapshots.where((F.col("price") > 0) & F.col("category_id").isNotNull())
    agg = (
        rows.groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            rounded(exact_mean("price"), 2).alias("avg_price"),
            rounded(F.stddev_pop("price"), 2).alias("std_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            rounded(exact_mean("avg_rating"), 2).alias("avg_rating"),
            rounded(F.avg("reviews_count"), 0).alias("avg_reviews"),
        )
        .where(F.col("product_count") >= min_rows)
    )
    med = exact_median(
        _positive_priced(catalog, "category_id", "price"), ["category_id"], "price", "median_price", as_double=False
    ).select("category_id", rounded(F.col("median_price"), 2).alias("median_price"))
    out = name_categories(agg.join(med, "category_id", "left"), catalog)
    return out.select(
        "category_id",
        "category_name",
        "product_count",
        "avg_price",
        "std_price",
        "min_price",
        "max_price",
        "avg_rating",
        "avg_reviews",
        "median_price",
    ).orderBy(F.desc("product_count"), F.asc("category_name"), F.asc("category_id"))


def category_price_boxplot(catalog: Catalog, categories: int = 8) -> DataFrame:
    """Box-plot figures of positive prices for the largest categories of the
    price/rating analysis: quartiles, whiskers within 1.5 IQR, outliers."""
    # The chosen few are fetched first, so the prices are filtered in the scan.
    chosen = category_price_rating(catalog).select("category_id", "category_name").limit(categories).collect()
    top = catalog.products.sparkSession.createDataFrame(chosen, "category_id bigint, category_name string")
    priced = _positive_priced(catalog, "category_id", "price").where(F.col("category_id").isin([r.category_id for r in chosen]))
    quart = exact_quantiles(priced, ["category_id"], "price", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quart.select(
        "*",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high"),
    )
    price = F.col("price").cast(DOUBLE)
    whiskers = (
        priced.join(F.broadcast(fences.select("category_id", "_low", "_high")), "category_id")
        .groupBy("category_id")
        .agg(
            F.min(F.when(price >= F.col("_low"), price)).alias("lower_whisker"),
            F.max(F.when(price <= F.col("_high"), price)).alias("upper_whisker"),
            F.count_if((price < F.col("_low")) | (price > F.col("_high"))).alias("outliers"),
        )
    )
    return (
        top.join(quart, "category_id")
        .join(whiskers, "category_id")
        .select("category_id", "category_name", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
    )


def approx_category_quantiles(
    catalog: Catalog, probs: dict[str, float], relative_error: float = 0.001
) -> DataFrame:
    """Approximate positive-price quantiles per category with a bounded sketch.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does
    not grow with the category; each answer is an actual price whose rank is
    within ``relative_error * n`` of the requested one.
    """
    accuracy = int(round(1.0 / relative_error))
    priced = _positive_priced(catalog, "category_id", "price")
    keys = list(probs)
    agg = priced.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", F.array(*[F.lit(float(probs[k])) for k in keys]), accuracy).alias("_q"),
    )
    cols = [F.col("_q")[i].alias(k) for i, k in enumerate(keys)]
    return name_categories(agg.select("category_id", "n", *cols), catalog).select(
        "category_id", "category_name", "n", *keys
    )


def approx_category_median_price(catalog: Catalog, relative_error: float = 0.001) -> DataFrame:
    """Approximate median positive price per category (an actual price)."""
    return approx_category_quantiles(catalog, {"approx_median_price": 0.5}, relative_error)


def approx_category_price_quartiles(catalog: Catalog, relative_error: float = 0.001) -> DataFrame:
    """Approximate positive-price quartiles per category (actual prices)."""
    return approx_category_quantiles(catalog, {"q1": 0.25, "q2": 0.5, "q3": 0.75}, relative_error)


def category_price_summary(catalog: Catalog, cpr: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted summary over the categories of the price/rating analysis.

    ``by`` names columns of ``cpr`` that tell several analyses apart, each with its own summary.
    """
    cpr = category_price_rating(catalog) if cpr is None else cpr
    return cpr.groupBy(*by).agg(
        F.avg("avg_price").alias("mean_avg_price"),
        F.median("median_price").alias("median_median_price"),
        F.min_by("category_name", F.struct(-F.col("avg_price"), F.col("category_name"))).alias("highest_category"),
        F.max("avg_price").alias("highest_avg_price"),
        F.min_by("category_name", F.struct(F.col("avg_price"), F.col("category_name"))).alias("lowest_category"),
        F.min("avg_price").alias("lowest_avg_price"),
    )


def category_rating_summary(catalog: Catalog, cpr: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of category average ratings with best and worst."""
    cpr = (category_price_rating(catalog) if cpr is None else cpr).where(F.col("avg_rating").isNotNull())
    return (
        cpr.groupBy(*by).agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("avg_rating").alias("mean_avg_rating"),
            F.min_by("category_name", F.struct(-F.col("avg_rating"), F.col("category_name"))).alias("highest_category"),
            F.max("avg_rating").alias("highest_avg_rating"),
            F.min_by("category_name", F.struct(F.col("avg_rating"), F.col("category_name"))).alias("lowest_category"),
            F.min("avg_rating").alias("lowest_avg_rating"),
        )
        .where(F.col("_n") > 0)
        .drop("_n")
    )


# ---------------------------------------------------------------- price / rating


def price_rating_points(catalog: Catalog, snapshots: DataFrame | None = None) -> DataFrame:
    """Every priced, rated product snapshot with its category."""
    if snapshots is None:
        priced = _positive_priced(catalog, "category_id", "product_id", "price")
        rows = with_snapshots(priced, catalog, "inner").where(F.col("avg_rating").isNotNull())
    else:
        rows = snapshots.where(
            (F.col("price") > 0) & F.col("category_id").isNotNull() & F.col("matched") & F.col("avg_rating").isNotNull()
        )
    cats = catalog.categories.select("category_id", "category_name")
    return rows.join(cats, "category_id").select(
        "category_id", "category_name", "product_id", "snapshot_date", "price", "avg_rating", "reviews_count"
    )


def pearson(x: str, y: str) -> Column:
    """Pearson coefficient that is NULL, never an error, when undefined."""
    xd, yd = F.col(x).cast(DOUBLE), F.col(y).cast(DOUBLE)
    return F.try_divide(F.covar_pop(xd, yd), F.stddev_pop(xd) * F.stddev_pop(yd))


def overall_correlation(catalog: Catalog, points: DataFrame | None = None) -> DataFrame:
    """Pearson r of price and rating over all points, 3 places."""
    pts = price_rating_points(catalog) if points is None else points
    return pts.agg(
        F.count(F.lit(1)).alias("n_points"),
        rounded(pearson("price", "avg_rating"), 3).alias("overall_correlation"),
    )


def category_correlation(catalog: Catalog, min_points: int = 3, points: DataFrame | None = None) -> DataFrame:
    """Pearson r per category with at least ``min_points`` points; undefined
    coefficients are dropped."""
    pts = price_rating_points(catalog) if points is None else points
    return (
        pts.groupBy("category_id", "category_name")
        .agg(F.count(F.lit(1)).alias("n_points"), pearson("price", "avg_rating").alias("correlation"))
        .where((F.col("n_points") >= min_points) & F.col("correlation").isNotNull())
        .orderBy(F.desc("correlation"), F.asc("category_name"), F.asc("category_id"))
    )


def category_correlation_chart(catalog: Catalog, limit: int = 10) -> DataFrame:
    """The categories with the highest correlation, marked by sign."""
    return (
        category_correlation(catalog)
        .limit(limit)
        .select(
            "category_id",
            "category_name",
            "correlation",
            F.when(F.col("correlation") > 0, "positive").otherwise("negative").alias("sign"),
        )
    )


def _segment_of(price: Column) -> tuple[Column, Column]:
    label = None
    ordinal = None
    for name, ordv, upper in PRICE_SEGMENTS:
        if upper is None:
            label = label.otherwise(F.lit(name))
            ordinal = ordinal.otherwise(F.lit(ordv))
        else:
            cond = price <= F.lit(upper)
            label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
            ordinal = F.when(cond, F.lit(ordv)) if ordinal is None else ordinal.when(cond, F.lit(ordv))
    return label, ordinal


def assign_price_segments(catalog: Catalog, points: DataFrame | None = None) -> DataFrame:
    """Place each priced, rated snapshot in a right-closed price segment."""
    pts = price_rating_points(catalog) if points is None else points
    label, ordinal = _segment_of(F.col("price"))
    return pts.select("*", label.alias("segment"), ordinal.alias("segment_ord"))


def price_segment_stats(catalog: Catalog, points: DataFrame | None = None) -> DataFrame:
    """Per price segment: mean rating, points, mean price and mean reviews;
    always all five segments."""
    seg = assign_price_segments(catalog, points)
    stats = seg.groupBy("segment_ord").agg(
        F.count(F.lit(1)).alias("row_count"),
        rounded(exact_mean("avg_rating"), 2).alias("avg_rating"),
        rounded(exact_mean("price"), 2).alias("avg_price"),
        rounded(F.avg("reviews_count"), 2).alias("avg_reviews"),
    )
    spark = seg.sparkSession
    segments = spark.createDataFrame(
        [(name, ordv) for name, ordv, _ in PRICE_SEGMENTS], "segment string, segment_ord int"
    )
    return (
        F.broadcast(segments)
        .join(stats, "segment_ord", "left")
        .select(
            "segment",
            "segment_ord",
            F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
            "avg_rating",
            "avg_price",
            "avg_reviews",
        )
        .orderBy("segment_ord")
    )


def correlation_summary(catalog: Catalog, points: DataFrame | None = None) -> DataFrame:
    """Overall r, counts of positively and negatively correlated categories,
    and the highest and lowest category whatever their sign."""
    pts = price_rating_points(catalog) if points is None else points
    overall = overall_correlation(catalog, pts).select("overall_correlation").scalar()
    per_cat = category_correlation(catalog, points=pts)
    corr, name = F.col("correlation"), F.col("category_name")
    return per_cat.agg(
        F.count_if(corr > 0).alias("positive_categories"),
        F.count_if(corr < 0).alias("negative_categories"),
        F.min_by(name, F.struct(-corr, name)).alias("strongest_positive_category"),
        F.max(corr).alias("strongest_positive"),
        F.min_by(name, F.struct(corr, name)).alias("strongest_negative_category"),
        F.min(corr).alias("strongest_negative"),
    ).select(
        overall.alias("overall_correlation"),
        "positive_categories",
        "negative_categories",
        "strongest_positive_category",
        "strongest_positive",
        "strongest_negative_category",
        "strongest_negative",
    )


def price_rating_trend(catalog: Catalog, points: DataFrame | None = None) -> DataFrame:
    """Least-squares line avg_rating = intercept + slope * price."""
    pts = price_rating_points(catalog) if points is None else points
    x, y = F.col("price").cast(DOUBLE), F.col("avg_rating").cast(DOUBLE)
    return pts.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )


def price_rating_fit(catalog: Catalog, points: DataFrame | None = None) -> DataFrame:
    """Each point with the trend line's fitted rating (the chart's line)."""
    pts = price_rating_points(catalog) if points is None else points
    trend = price_rating_trend(catalog, pts)
    slope, intercept = trend.select("slope").scalar(), trend.select("intercept").scalar()
    return pts.select(
        "category_id",
        "product_id",
        "snapshot_date",
        "price",
        "avg_rating",
        (intercept + slope * F.col("price").cast(DOUBLE)).alias("fitted_rating"),
    )


def correlation_label_of(r: Column) -> tuple[Column, Column]:
    """Word label and direction of a rounded correlation (NULL stays NULL)."""
    label = (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when(r > STRONG_CORRELATION, "Strong positive correlation")
        .when(r > MODERATE_CORRELATION, "Moderate positive correlation")
        .when(r > -MODERATE_CORRELATION, "Weak/no correlation")
        .when(r > -STRONG_CORRELATION, "Moderate negative correlation")
        .otherwise("Strong negative correlation")
    )
    direction = F.when(r.isNull(), F.lit(None).cast("string")).when(r > 0, "higher").otherwise("lower")
    return label, direction


def correlation_label(catalog: Catalog) -> DataFrame:
    """Label and direction of the rounded overall price/rating correlation."""
    r = F.col("overall_correlation")
    label, direction = correlation_label_of(r)
    return overall_correlation(catalog).select("overall_correlation", label.alias("label"), direction.alias("direction"))


# ---------------------------------------------------------------- companies


def company_insights(catalog: Catalog, limit: int = 20, snapshots: DataFrame | None = None) -> DataFrame:
    """Top companies by priced product snapshots (zero prices kept)."""
    if snapshots is None:
        priced = catalog.products.where(F.col("price").isNotNull() & F.col("company_id").isNotNull()).select(
            "company_id", "product_id", "price"
        )
        rows = with_snapshots(priced, catalog, "left")
    else:
        rows = snapshots.where(F.col("price").isNotNull() & F.col("company_id").isNotNull())
    agg = rows.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        rounded(exact_mean("avg_rating"), 2).alias("avg_rating"),
        F.sum("reviews_count").cast("bigint").alias("total_reviews"),
        rounded(F.avg("reviews_count"), 0).alias("avg_reviews_per_product"),
        rounded(exact_mean("price"), 2).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if(F.col("avg_rating") >= HIGH_RATING).alias("highly_rated_products"),
        F.count_if(F.col("is_featured")).alias("featured_products"),
    )
    return (
        name_companies(agg, catalog)
        .select(
            "company_id",
            "company_name",
            "product_count",
            "avg_rating",
            "total_reviews",
            "avg_reviews_per_product",
            "avg_price",
            "min_price",
            "max_price",
            "highly_rated_products",
            "featured_products",
            rounded(100.0 * F.col("highly_rated_products") / F.col("product_count"), 1).alias(
                "highly_rated_percentage"
            ),
        )
        .orderBy(F.desc("product_count"), F.asc("company_name"), F.asc("company_id"))
        .limit(limit)
    )


def company_rating_bands(catalog: Catalog, limit: int = 10) -> DataFrame:
    """The largest companies of the company analysis, banded by rating."""
    r = F.col("avg_rating")
    band = F.when(r >= 4.0, "high").when(r >= 3.5, "medium").otherwise("low")
    return (
        company_insights(catalog)
        .limit(limit)
        .select("company_id", "company_name", "product_count", "avg_rating", "total_reviews", band.alias("band"))
    )


def company_leaders(catalog: Catalog, insights: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Most prolific, highest rated and most reviewed company of the top
    twenty; ties go to the company listed first."""
    top = company_insights(catalog) if insights is None else insights
    name, count = F.col("company_name"), F.col("product_count")

    def leader(metric: str) -> Column:
        m = F.col(metric)
        return F.min_by(name, F.when(m.isNotNull(), F.struct(-m, -count, name)))

    return top.groupBy(*by).agg(
        leader("product_count").alias("most_products_company"),
        F.max("product_count").alias("product_count"),
        leader("avg_rating").alias("highest_rated_company"),
        F.max("avg_rating").alias("avg_rating"),
        leader("total_reviews").alias("most_reviewed_company"),
        F.max("total_reviews").alias("total_reviews"),
    )


def market_concentration(
    catalog: Catalog, top: int = 10, insights: DataFrame | None = None, profile: DataFrame | None = None
) -> DataFrame:
    """Share of all products held by the largest companies."""
    if profile is None:
        total = catalog.products.agg(F.count(F.lit(1))).scalar()
    else:
        total = profile.select("total_products").scalar()
    ranked = company_insights(catalog) if insights is None else insights.orderBy(
        F.desc("product_count"), F.asc("company_name"), F.asc("company_id")
    )
    pct = F.try_divide(100.0 * F.col("top10_products"), F.col("total_products"))
    return (
        ranked.limit(top)
        .agg(F.coalesce(F.sum("product_count"), F.lit(0)).cast("bigint").alias("top10_products"))
        .select("top10_products", total.alias("total_products"))
        .select("*", pct.alias("concentration_pct"))
        .select(
            "*",
            F.when(F.col("concentration_pct").isNull(), F.lit(None).cast("string"))
            .when(F.col("concentration_pct") > CONCENTRATED_MARKET_PCT, "highly concentrated")
            .otherwise("healthy competition")
            .alias("verdict"),
        )
    )


def key_findings(
    catalog: Catalog,
    overall: DataFrame | None = None,
    distribution: DataFrame | None = None,
    market: DataFrame | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Up to four report findings: price signal, category concentration,
    market concentration and review engagement."""
    overall = overall_correlation(catalog) if overall is None else overall
    distribution = category_distribution(catalog) if distribution is None else distribution.orderBy(
        F.desc("product_count"), F.asc("category_name"), F.asc("category_id")
    )
    market = market_concentration(catalog) if market is None else market
    profile = catalog_profile(catalog) if profile is None else profile
    r = F.col("overall_correlation")
    price_signal = overall.select(
        F.lit("price_signal").alias("finding"),
        F.when(r > MODERATE_CORRELATION, "positive").when(r < -MODERATE_CORRELATION, "negative").otherwise(
            "independent"
        ).alias("verdict"),
        F.lit(None).cast("string").alias("subject"),
        r.cast(DOUBLE).alias("value"),
    )
    category = (
        distribution.limit(1)
        .where(F.col("percentage") > CONCENTRATED_CATEGORY_PCT)
        .select(
            F.lit("category_concentration").alias("finding"),
            F.lit("concentrated").alias("verdict"),
            F.col("category_name").alias("subject"),
            F.col("percentage").cast(DOUBLE).alias("value"),
        )
    )
    market = market.select(
        F.lit("market_concentration").alias("finding"),
        "verdict",
        F.lit(None).cast("string").alias("subject"),
        F.col("concentration_pct").cast(DOUBLE).alias("value"),
    )
    reviews = F.col("avg_reviews_per_product")
    engagement = (
        profile.select(
            F.lit("engagement").alias("finding"),
            F.when(reviews > HIGH_ENGAGEMENT_REVIEWS, "high").when(reviews < LOW_ENGAGEMENT_REVIEWS, "low").alias(
                "verdict"
            ),
            F.lit(None).cast("string").alias("subject"),
            reviews.cast(DOUBLE).alias("value"),
        )
        .where(F.col("verdict").isNotNull())
    )
    return price_signal.unionByName(category).unionByName(market).unionByName(engagement)


# ---------------------------------------------------------------- documented queries


def four_table_rows(catalog: Catalog) -> DataFrame:
    prods = catalog.products.select("product_id", "name", "category_id", "company_id", "price")
    comps = catalog.companies.select("company_id", "company_name")
    cats = catalog.categories.select("category_id", "category_name")
    return with_snapshots(prods.join(comps, "company_id").join(cats, "category_id"), catalog, "inner")


def products_above_rating(catalog: Catalog, min_rating: float = 4.5, limit: int = 20) -> DataFrame:
    """Top product snapshots at or above ``min_rating`` with company and category."""
    return (
        four_table_rows(catalog)
        .where(F.col("avg_rating") >= F.lit(min_rating))
        .orderBy(
            F.desc("avg_rating"),
            F.desc_nulls_last("reviews_count"),
            F.asc("product_id"),
            F.desc("snapshot_date"),
        )
        .limit(limit)
        .select("product_id", "name", "company_name", "category_name", "avg_rating", "reviews_count", "snapshot_date")
    )


def category_performance(catalog: Catalog) -> DataFrame:
    """Per category over all product snapshots, no price filter."""
    prods = catalog.products.where(F.col("category_id").isNotNull()).select("category_id", "product_id", "price")
    agg = with_snapshots(prods, catalog, "inner").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg(F.col("avg_rating").cast(DOUBLE)).alias("avg_category_rating"),
        F.sum("reviews_count").cast("bigint").alias("total_reviews"),
        F.avg(F.col("price").cast(DOUBLE)).alias("avg_price"),
    )
    return (
        name_categories(agg, catalog)
        .select("category_id", "category_name", "product_count", "avg_category_rating", "total_reviews", "avg_price")
        .orderBy(F.desc("product_count"), F.asc("category_name"), F.asc("category_id"))
    )


def _company_snapshot_stats(catalog: Catalog, min_products: int) -> DataFrame:
    prods = catalog.products.where(F.col("company_id").isNotNull()).select("company_id", "product_id", "price")
    agg = (
        with_snapshots(prods, catalog, "inner")
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.avg(F.col("price").cast(DOUBLE)).alias("avg_price"),
            F.avg(F.col("avg_rating").cast(DOUBLE)).alias("avg_rating"),
            F.sum("reviews_count").cast("bigint").alias("total_reviews"),
        )
        .where(F.col("product_count") >= min_products)
    )
    return name_companies(agg, catalog)


def company_analysis(catalog: Catalog, min_products: int = 3) -> DataFrame:
    """Every company with at least ``min_products`` product snapshots."""
    return (
        _company_snapshot_stats(catalog, min_products)
        .select("company_id", "company_name", "product_count", "avg_price", "avg_rating", "total_reviews")
        .orderBy(F.desc_nulls_last("avg_rating"), F.asc("company_name"), F.asc("company_id"))
    )


def company_performance(catalog: Catalog, min_products: int = 5) -> DataFrame:
    """Companies with at least five product snapshots, without review totals."""
    return company_analysis(catalog, min_products).drop("total_reviews")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views by name) that
# state what the jobs above return.  Keys compare as lower(strip_accents(..)).

SNAPSHOT_JOIN = "lower(strip_accents(p.product_id)) = lower(strip_accents(m.product_id))"

CATALOG_PROFILE_SQL = """
SELECT (SELECT count(*) FROM products) AS total_products,
       (SELECT count(DISTINCT company_id) FROM products) AS total_companies,
       (SELECT count(DISTINCT category_id) FROM products) AS total_categories,
       (SELECT count(*) FILTER (WHERE price > 0) FROM products) AS products_with_price,
       (SELECT count(avg_rating) FROM product_metrics) AS products_with_rating,
       (SELECT coalesce(avg(reviews_count), 0.0) FROM product_metrics) AS avg_reviews_per_product
"""

CATEGORY_DISTRIBUTION_SQL = """
WITH counts AS (
  SELECT c.category_id, c.category_name, count(p.id) AS product_count
  FROM categories c LEFT JOIN products p ON p.category_id = c.category_id
  GROUP BY c.category_id, c.category_name)
SELECT category_id, category_name, product_count,
       round(100.0 * product_count / nullif((SELECT count(*) FROM products), 0), 2) AS percentage
FROM counts ORDER BY product_count DESC, category_name, category_id LIMIT 10
"""

CATEGORY_MEDIAN_PRICE_SQL = """
SELECT c.category_id, c.category_name,
       round(CAST(median(CAST(p.price AS DOUBLE)) AS DECIMAL(18, 6)), 2)::DOUBLE AS median_price
FROM categories c JOIN products p ON p.category_id = c.category_id
WHERE p.price > 0
GROUP BY c.category_id, c.category_name
"""

CATEGORY_PRICE_RATING_SQL = f"""
WITH rows AS (
  SELECT c.category_id, c.category_name, p.price, m.avg_rating, m.reviews_count
  FROM categories c JOIN products p ON p.category_id = c.category_id
  LEFT JOIN product_metrics m ON {SNAPSHOT_JOIN}
  WHERE p.price > 0),
med AS ({CATEGORY_MEDIAN_PRICE_SQL})
SELECT r.category_id, r.category_name, count(*) AS product_count,
       round(CAST(avg(r.price) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_price,
       round(stddev_pop(r.price), 2) AS std_price,
       min(r.price) AS min_price, max(r.price) AS max_price,
       round(CAST(avg(r.avg_rating) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_rating,
       round(avg(r.reviews_count), 0) AS avg_reviews,
       any_value(med.median_price) AS median_price
FROM rows r LEFT JOIN med ON med.category_id = r.category_id
GROUP BY r.category_id, r.category_name
HAVING count(*) >= 5
ORDER BY product_count DESC, category_name
"""

PRICE_RATING_POINTS_SQL = f"""
SELECT c.category_id, c.category_name, p.product_id, m.snapshot_date, p.price, m.avg_rating, m.reviews_count
FROM categories c JOIN products p ON p.category_id = c.category_id
JOIN product_metrics m ON {SNAPSHOT_JOIN}
WHERE p.price > 0 AND m.avg_rating IS NOT NULL
"""

OVERALL_CORRELATION_SQL = f"""
SELECT count(*) AS n_points,
       round(covar_pop(price::DOUBLE, avg_rating::DOUBLE)
             / nullif(stddev_pop(price::DOUBLE) * stddev_pop(avg_rating::DOUBLE), 0), 3) AS overall_correlation
FROM ({PRICE_RATING_POINTS_SQL})
"""

CATEGORY_CORRELATION_SQL = f"""
SELECT * FROM (
  SELECT category_id, category_name, count(*) AS n_points,
         covar_pop(price::DOUBLE, avg_rating::DOUBLE)
           / nullif(stddev_pop(price::DOUBLE) * stddev_pop(avg_rating::DOUBLE), 0) AS correlation
  FROM ({PRICE_RATING_POINTS_SQL}) GROUP BY category_id, category_name)
WHERE n_points > 2 AND correlation IS NOT NULL AND NOT isnan(correlation)
ORDER BY correlation DESC, category_name
"""

PRICE_SEGMENT_STATS_SQL = f"""
WITH seg AS (
  SELECT *, CASE WHEN price <= 20 THEN 1 WHEN price <= 50 THEN 2 WHEN price <= 100 THEN 3
                 WHEN price <= 200 THEN 4 ELSE 5 END AS segment_ord
  FROM ({PRICE_RATING_POINTS_SQL})),
names(segment, segment_ord) AS (VALUES ('$0-20', 1), ('$20-50', 2), ('$50-100', 3), ('$100-200', 4), ('$200+', 5))
SELECT n.segment, n.segment_ord, count(s.price) AS row_count,
       round(CAST(avg(s.avg_rating) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_rating,
       round(CAST(avg(s.price) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_price,
       round(CAST(avg(s.reviews_count) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_reviews
FROM names n LEFT JOIN seg s ON s.segment_ord = n.segment_ord
GROUP BY n.segment, n.segment_ord ORDER BY n.segment_ord
"""

PRICE_RATING_TREND_SQL = f"""
SELECT count(*) AS n_points,
       regr_slope(avg_rating::DOUBLE, price::DOUBLE) AS slope,
       regr_intercept(avg_rating::DOUBLE, price::DOUBLE) AS intercept
FROM ({PRICE_RATING_POINTS_SQL})
"""

COMPANY_INSIGHTS_SQL = f"""
SELECT co.company_id, co.company_name, count(*) AS product_count,
       round(CAST(avg(m.avg_rating) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_rating,
       CAST(sum(m.reviews_count) AS BIGINT) AS total_reviews,
       round(avg(m.reviews_count), 0) AS avg_reviews_per_product,
       round(CAST(avg(p.price) AS DECIMAL(18, 6)), 2)::DOUBLE AS avg_price,
       min(p.price) AS min_price, max(p.price) AS max_price,
       count(*) FILTER (WHERE m.avg_rating >= 4.5) AS highly_rated_products,
       count(*) FILTER (WHERE m.is_featured) AS featured_products,
       round(100.0 * count(*) FILTER (WHERE m.avg_rating >= 4.5) / count(*), 1) AS highly_rated_percentage
FROM companies co JOIN products p ON p.company_id = co.company_id
LEFT JOIN product_metrics m ON {SNAPSHOT_JOIN}
WHERE p.price IS NOT NULL
GROUP BY co.company_id, co.company_name
ORDER BY product_count DESC, company_name LIMIT 20
"""

PRODUCTS_ABOVE_RATING_SQL = f"""
SELECT p.product_id, p.name, co.company_name, c.category_name, m.avg_rating, m.reviews_count, m.snapshot_date
FROM products p JOIN companies co ON co.company_id = p.company_id
JOIN categories c ON c.category_id = p.category_id
JOIN product_metrics m ON {SNAPSHOT_JOIN}
WHERE m.avg_rating >= 4.5
ORDER BY m.avg_rating DESC, m.reviews_count DESC NULLS LAST, p.product_id, m.snapshot_date DESC LIMIT 20
"""

CATEGORY_PERFORMANCE_SQL = f"""
SELECT c.category_id, c.category_name, count(*) AS product_count,
       avg(m.avg_rating)::DOUBLE AS avg_category_rating,
       CAST(sum(m.reviews_count) AS BIGINT) AS total_reviews,
       avg(p.price)::DOUBLE AS avg_price
FROM categories c JOIN products p ON p.category_id = c.category_id
JOIN product_metrics m ON {SNAPSHOT_JOIN}
GROUP BY c.category_id, c.category_name
ORDER BY product_count DESC, category_name
"""

COMPANY_ANALYSIS_SQL = f"""
SELECT co.company_id, co.company_name, count(*) AS product_count,
       avg(p.price)::DOUBLE AS avg_price, avg(m.avg_rating)::DOUBLE AS avg_rating,
       CAST(sum(m.reviews_count) AS BIGINT) AS total_reviews
FROM companies co JOIN products p ON p.company_id = co.company_id
JOIN product_metrics m ON {SNAPSHOT_JOIN}
GROUP BY co.company_id, co.company_name
HAVING count(*) >= 3
ORDER BY avg_rating DESC NULLS LAST, company_name
"""

CATALOG_COVERAGE_SQL = f"""
SELECT round(100.0 * products_with_price / nullif(total_products, 0), 1) AS priced_pct,
       round(100.0 * products_with_rating / nullif(total_products, 0), 1) AS rated_pct
FROM ({CATALOG_PROFILE_SQL})
"""

CATEGORY_TOP_SHARE_SQL = f"""
WITH top AS ({CATEGORY_DISTRIBUTION_SQL})
SELECT category_id, category_name, product_count,
       round(100.0 * product_count / nullif((SELECT sum(product_count) FROM top), 0), 1) AS share
FROM top
"""

CATEGORY_CORRELATION_CHART_SQL = f"""
SELECT category_id, category_name, correlation,
       CASE WHEN correlation > 0 THEN 'positive' ELSE 'negative' END AS sign
FROM ({CATEGORY_CORRELATION_SQL}) ORDER BY correlation DESC, category_name LIMIT 10
"""

ASSIGN_PRICE_SEGMENTS_SQL = f"""
SELECT *,
       CASE WHEN price <= 20 THEN '$0-20' WHEN price <= 50 THEN '$20-50' WHEN price <= 100 THEN '$50-100'
            WHEN price <= 200 THEN '$100-200' ELSE '$200+' END AS segment,
       CASE WHEN price <= 20 THEN 1 WHEN price <= 50 THEN 2 WHEN price <= 100 THEN 3
            WHEN price <= 200 THEN 4 ELSE 5 END AS segment_ord
FROM ({PRICE_RATING_POINTS_SQL})
"""

CORRELATION_LABEL_SQL = f"""
SELECT overall_correlation,
       CASE WHEN overall_correlation IS NULL THEN NULL
            WHEN overall_correlation > 0.3 THEN 'Strong positive correlation'
            WHEN overall_correlation > 0.1 THEN 'Moderate positive correlation'
            WHEN overall_correlation > -0.1 THEN 'Weak/no correlation'
            WHEN overall_correlation > -0.3 THEN 'Moderate negative correlation'
            ELSE 'Strong negative correlation' END AS label,
       CASE WHEN overall_correlation IS NULL THEN NULL WHEN overall_correlation > 0 THEN 'higher' ELSE 'lower' END
         AS direction
FROM ({OVERALL_CORRELATION_SQL})
"""

COMPANY_RATING_BANDS_SQL = f"""
SELECT company_id, company_name, product_count, avg_rating, total_reviews,
       CASE WHEN avg_rating >= 4.0 THEN 'high' WHEN avg_rating >= 3.5 THEN 'medium' ELSE 'low' END AS band
FROM ({COMPANY_INSIGHTS_SQL}) ORDER BY product_count DESC, company_name LIMIT 10
"""

MARKET_CONCENTRATION_SQL = f"""
WITH top AS (SELECT product_count FROM ({COMPANY_INSIGHTS_SQL}) ORDER BY product_count DESC, company_name LIMIT 10),
t AS (SELECT CAST(coalesce(sum(product_count), 0) AS BIGINT) AS top10_products,
             (SELECT count(*) FROM products) AS total_products FROM top)
SELECT top10_products, total_products, 100.0 * top10_products / nullif(total_products, 0) AS concentration_pct,
       CASE WHEN total_products = 0 THEN NULL
            WHEN 100.0 * top10_products / total_products > 50 THEN 'highly concentrated'
            ELSE 'healthy competition' END AS verdict
FROM t
"""

COMPANY_PERFORMANCE_SQL = f"""
SELECT company_id, company_name, product_count, avg_price, avg_rating
FROM ({COMPANY_ANALYSIS_SQL.replace("count(*) >= 3", "count(*) >= 5")})
ORDER BY avg_rating DESC NULLS LAST, company_name
"""

CATEGORY_PRICE_SUMMARY_SQL = f"""
SELECT avg(avg_price) AS mean_avg_price, median(median_price) AS median_median_price,
       arg_min(category_name, (-avg_price, category_name)) AS highest_category, max(avg_price) AS highest_avg_price,
       arg_min(category_name, (avg_price, category_name)) AS lowest_category, min(avg_price) AS lowest_avg_price
FROM ({CATEGORY_PRICE_RATING_SQL})
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
SELECT avg(avg_rating) AS mean_avg_rating,
       arg_min(category_name, (-avg_rating, category_name)) AS highest_category, max(avg_rating) AS highest_avg_rating,
       arg_min(category_name, (avg_rating, category_name)) AS lowest_category, min(avg_rating) AS lowest_avg_rating
FROM ({CATEGORY_PRICE_RATING_SQL}) WHERE avg_rating IS NOT NULL
HAVING count(*) > 0
"""

CATEGORY_PRICE_BOXPLOT_SQL = f"""
WITH top AS (SELECT category_id, category_name FROM ({CATEGORY_PRICE_RATING_SQL})
             ORDER BY product_count DESC, category_name LIMIT 8),
p AS (SELECT p.category_id, CAST(p.price AS DOUBLE) AS price FROM products p JOIN top USING (category_id) WHERE p.price > 0),
q AS (SELECT category_id, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3
      FROM p GROUP BY category_id)
SELECT t.category_id, t.category_name, q.n, q.q1, q.median, q.q3,
       min(p.price) FILTER (WHERE p.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(p.price) FILTER (WHERE p.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE p.price < q.q1 - 1.5 * (q.q3 - q.q1) OR p.price > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM top t JOIN q USING (category_id) JOIN p USING (category_id)
GROUP BY t.category_id, t.category_name, q.n, q.q1, q.median, q.q3
"""

CORRELATION_SUMMARY_SQL = f"""
SELECT (SELECT overall_correlation FROM ({OVERALL_CORRELATION_SQL})) AS overall_correlation,
       count(*) FILTER (WHERE correlation > 0) AS positive_categories,
       count(*) FILTER (WHERE correlation < 0) AS negative_categories,
       arg_min(category_name, (-correlation, category_name)) AS strongest_positive_category,
       max(correlation) AS strongest_positive,
       arg_min(category_name, (correlation, category_name)) AS strongest_negative_category,
       min(correlation) AS strongest_negative
FROM ({CATEGORY_CORRELATION_SQL})
"""

COMPANY_LEADERS_SQL = f"""
SELECT arg_min(company_name, (-product_count, company_name)) AS most_products_company,
       max(product_count) AS product_count,
       arg_min(company_name, (-avg_rating, -product_count, company_name)) FILTER (WHERE avg_rating IS NOT NULL)
         AS highest_rated_company,
       max(avg_rating) AS avg_rating,
       arg_min(company_name, (-total_reviews, -product_count, company_name)) FILTER (WHERE total_reviews IS NOT NULL)
         AS most_reviewed_company,
       max(total_reviews) AS total_reviews
FROM ({COMPANY_INSIGHTS_SQL})
"""

KEY_FINDINGS_SQL = f"""
SELECT 'price_signal' AS finding,
       CASE WHEN overall_correlation > 0.1 THEN 'positive' WHEN overall_correlation < -0.1 THEN 'negative'
            ELSE 'independent' END AS verdict,
       CAST(NULL AS VARCHAR) AS subject, overall_correlation AS value
FROM ({OVERALL_CORRELATION_SQL})
UNION ALL
SELECT 'category_concentration', 'concentrated', category_name, percentage
FROM (SELECT * FROM ({CATEGORY_DISTRIBUTION_SQL}) ORDER BY product_count DESC, category_name LIMIT 1)
WHERE percentage > 30
UNION ALL
SELECT 'market_concentration', verdict, NULL, concentration_pct FROM ({MARKET_CONCENTRATION_SQL})
UNION ALL
SELECT 'engagement', CASE WHEN v > 100 THEN 'high' ELSE 'low' END, NULL, v
FROM (SELECT avg_reviews_per_product AS v FROM ({CATALOG_PROFILE_SQL})) WHERE v > 100 OR v < 10
"""

PRICE_RATING_FIT_SQL = f"""
WITH pts AS ({PRICE_RATING_POINTS_SQL}),
line AS (SELECT regr_slope(avg_rating::DOUBLE, price::DOUBLE) AS slope,
                regr_intercept(avg_rating::DOUBLE, price::DOUBLE) AS intercept FROM pts)
SELECT category_id, product_id, snapshot_date, price, avg_rating,
       (SELECT intercept FROM line) + (SELECT slope FROM line) * price::DOUBLE AS fitted_rating
FROM pts
"""
