"""Whole analytics and validation runs, their tables and dated text reports.

A run computes each analysis once: the row-level price/rating points are
written first and every correlation and segment table is derived from that
file, the company analysis is written once and the concentration figures are
read back from it.  Reports are small (one line per figure) and are written
as text by Spark, next to the tables they summarise.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.plans import analytics as A
from shelfscope.plans import validation as V
from shelfscope.sources.catalog import Catalog

log = logging.getLogger(__name__)


def _figures(
    source: DataFrame, by: Sequence[str], values: dict[str, str] | None = None, labels: dict[str, str | Column] | None = None
) -> DataFrame:
    """A row per figure from a source of at most one row per ``by``, which is computed once.

    ``values`` and ``labels`` name the column of each figure; an empty source gives NULLs.
    """
    of_value = {name: (F.col(column).cast("double"), None) for name, column in (values or {}).items()}
    of_label = {name: (None, F.col(column) if isinstance(column, str) else column) for name, column in (labels or {}).items()}
    rows = [
        F.struct(
            F.lit(name).alias("figure"),
            (F.lit(None).cast("double") if value is None else F.first(value, ignorenulls=True)).alias("value"),
            (F.lit(None).cast("string") if label is None else F.first(label.cast("string"), ignorenulls=True)).alias("label"),
        )
        for name, (value, label) in (of_value | of_label).items()
    ]
    return source.groupBy(*by).agg(F.array(*rows).alias("rows")).select(*by, F.inline("rows"))


def catalog_report_figures(
    catalog: Catalog,
    coverage: DataFrame | None = None,
    overall: DataFrame | None = None,
    price_summary: DataFrame | None = None,
    rating_summary: DataFrame | None = None,
    leaders: DataFrame | None = None,
    market: DataFrame | None = None,
) -> DataFrame:
    """The numbers of the analytics report as (figure, value, label) rows."""
    coverage = A.catalog_coverage(catalog) if coverage is None else coverage
    overall = A.overall_correlation(catalog) if overall is None else overall
    price_summary = A.category_price_summary(catalog) if price_summary is None else price_summary
    rating_summary = A.category_rating_summary(catalog) if rating_summary is None else rating_summary
    leaders = A.company_leaders(catalog) if leaders is None else leaders
    market = A.market_concentration(catalog) if market is None else market
    return figures_of(coverage, overall, price_summary, rating_summary, leaders, market)


def figures_of(
    coverage: DataFrame,
    overall: DataFrame,
    price_summary: DataFrame,
    rating_summary: DataFrame,
    leaders: DataFrame,
    market: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """The report's (figure, value, label) rows from the analyses that hold them.

    ``by`` names columns of all six that tell several reports apart.
    """
    label, _ = A.correlation_label_of(F.col("overall_correlation"))
    parts = [
        _figures(coverage, by, {"priced_pct": "priced_pct", "rated_pct": "rated_pct"}),
        _figures(overall, by, {"overall_correlation": "overall_correlation"}, {"correlation_label": label}),
        _figures(
            price_summary,
            by,
            {"mean_category_avg_price": "mean_avg_price", "median_category_median_price": "median_median_price"},
            {"highest_avg_price_category": "highest_category", "lowest_avg_price_category": "lowest_category"},
        ),
        _figures(
            rating_summary,
            by,
            {"mean_category_rating": "mean_avg_rating"},
            {"highest_rating_category": "highest_category", "lowest_rating_category": "lowest_category"},
        ),
        _figures(leaders, by, labels={c: c for c in ("most_products_company", "highest_rated_company", "most_reviewed_company")}),
        _figures(market, by, {"top10_company_share": "concentration_pct"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_text_report(lines: DataFrame, path: str) -> str:
    """Write a one-column DataFrame of report lines as a single text file."""
    lines.coalesce(1).write.mode("errorifexists").text(path)
    return path


def figure_lines(figures: DataFrame, title: str, day: dt.date) -> DataFrame:
    spark = figures.sparkSession
    header = spark.createDataFrame([(0, title), (1, f"Generated for {day.isoformat()}")], "n int, value string")
    body = figures.select(
        F.lit(2).alias("n"),
        F.concat_ws(": ", F.col("figure"), F.coalesce(F.col("label"), F.col("value").cast("string"), F.lit("n/a"))).alias(
            "value"
        ),
    )
    return header.unionByName(body).orderBy("n").select("value")


def analyze_catalog(spark: SparkSession, catalog: Catalog, out_dir: str, day: dt.date | None = None) -> DataFrame:
    """Whole analytics run: write every named analysis, the report figures
    and a dated report; return the key findings."""
    day = day or dt.date.today()

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}.parquet"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    snapshots = save("product_snapshots", A.product_snapshots(catalog))
    profile = save("catalog_profile", A.catalog_profile(catalog))
    coverage = save("catalog_coverage", A.catalog_coverage(catalog))
    distribution = save("category_distribution", A.category_distribution(catalog))
    save("category_top_share", A.category_top_share(catalog))
    cpr = save("category_price_rating", A.category_price_rating(catalog, snapshots=snapshots))
    points = save("price_rating_points", A.price_rating_points(catalog, snapshots))
    overall = save("overall_correlation", A.overall_correlation(catalog, points))
    save("category_correlation", A.category_correlation(catalog, points=points))
    save("price_segment_stats", A.price_segment_stats(catalog, points))
    save("price_rating_trend", A.price_rating_trend(catalog, points))
    save("correlation_summary", A.correlation_summary(catalog, points))
    insights = save("company_insights", A.company_insights(catalog, snapshots=snapshots))
    price_summary = save("category_price_summary", A.category_price_summary(catalog, cpr))
    rating_summary = save("category_rating_summary", A.category_rating_summary(catalog, cpr))
    leaders = save("company_leaders", A.company_leaders(catalog, insights))
    market = save("market_concentration", A.market_concentration(catalog, insights=insights, profile=profile))
    findings = save(
        "key_findings",
        A.key_findings(catalog, overall=overall, distribution=distribution, market=market, profile=profile),
    )
    figures = save(
        "catalog_report_figures",
        catalog_report_figures(catalog, coverage, overall, price_summary, rating_summary, leaders, market),
    )
    write_text_report(
        figure_lines(figures, "Catalog analytics report", day), f"{out_dir}/catalog_report_{day.isoformat()}.txt"
    )
    return findings


def validate_catalog(
    spark: SparkSession,
    catalog: Catalog,
    readable: dict[str, bool] | None,
    out_dir: str,
    day: dt.date | None = None,
) -> DataFrame:
    """Whole validation run: write the status rows, the three statistics
    tables and a dated report; return the status rows.  Never raises on FAIL."""
    day = day or dt.date.today()
    status_path = f"{out_dir}/validation_status.parquet"
    V.validation_status(catalog, readable).write.mode("errorifexists").parquet(status_path)
    V.category_price_stats(catalog).write.mode("errorifexists").parquet(f"{out_dir}/category_price_stats.parquet")
    V.top_rated_products(catalog).write.mode("errorifexists").parquet(f"{out_dir}/top_rated_products.parquet")
    V.top_rated_companies(catalog).write.mode("errorifexists").parquet(f"{out_dir}/top_rated_companies.parquet")
    status = spark.read.parquet(status_path)
    header = spark.createDataFrame([(0, "Catalog validation report"), (1, f"Generated for {day.isoformat()}")], "n int, value string")
    body = status.select(
        F.lit(2).alias("n"),
        F.concat_ws(" ", F.col("check"), F.coalesce(F.col("value").cast("string"), F.lit("-")), F.col("status")).alias("value"),
    )
    write_text_report(header.unionByName(body).orderBy("n").select("value"), f"{out_dir}/validation_report_{day.isoformat()}.txt")
    overall = status.where(F.col("check") == "overall").select("status").first()
    log.info("validation overall status: %s", overall["status"] if overall else None)
    return status


def _figures_sql() -> str:
    def num(figure: str, column: str, source: str) -> str:
        return f"SELECT '{figure}' AS figure, CAST((SELECT {column} FROM ({source})) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS label"

    def text(figure: str, column: str, source: str) -> str:
        return f"SELECT '{figure}', CAST(NULL AS DOUBLE), CAST((SELECT {column} FROM ({source})) AS VARCHAR)"

    parts = [
        num("priced_pct", "priced_pct", A.CATALOG_COVERAGE_SQL),
        num("rated_pct", "rated_pct", A.CATALOG_COVERAGE_SQL),
        num("overall_correlation", "overall_correlation", A.OVERALL_CORRELATION_SQL),
        text("correlation_label", "label", A.CORRELATION_LABEL_SQL),
        num("mean_category_avg_price", "mean_avg_price", A.CATEGORY_PRICE_SUMMARY_SQL),
        num("median_category_median_price", "median_median_price", A.CATEGORY_PRICE_SUMMARY_SQL),
        text("highest_avg_price_category", "highest_category", A.CATEGORY_PRICE_SUMMARY_SQL),
        text("lowest_avg_price_category", "lowest_category", A.CATEGORY_PRICE_SUMMARY_SQL),
        num("mean_category_rating", "mean_avg_rating", A.CATEGORY_RATING_SUMMARY_SQL),
        text("highest_rating_category", "highest_category", A.CATEGORY_RATING_SUMMARY_SQL),
        text("lowest_rating_category", "lowest_category", A.CATEGORY_RATING_SUMMARY_SQL),
        text("most_products_company", "most_products_company", A.COMPANY_LEADERS_SQL),
        text("highest_rated_company", "highest_rated_company", A.COMPANY_LEADERS_SQL),
        text("most_reviewed_company", "most_reviewed_company", A.COMPANY_LEADERS_SQL),
        num("top10_company_share", "concentration_pct", A.MARKET_CONCENTRATION_SQL),
    ]
    return "\nUNION ALL\n".join(parts)


# DuckDB statement over the catalog tables stating the report figures.
CATALOG_REPORT_FIGURES_SQL = _figures_sql()
