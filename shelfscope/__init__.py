"""Product-catalog analytics on Spark.

The package turns stored best-seller listing pages and landed raw listings into
four catalog tables (categories, companies, products and dated product metric
snapshots), checks those tables for quality, and computes the category,
price/rating and company analytics of the catalog report.  Every job is a
DataFrame-to-DataFrame function, so Catalyst plans the whole chain.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
