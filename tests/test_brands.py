"""Companies that are one brand with words too many."""

from __future__ import annotations

from pyspark.sql import types as T

from shelfscope import schemas
from shelfscope.plans.brands import unify_companies
from shelfscope.sources.catalog import Catalog


def nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])


def test_longer_names_go_to_the_shortest_brand_with_as_many_products(spark, scratch):
    names = {1: "Acme", 2: "ACMÉ  Heavy", 3: "Acme Heavy Duty", 4: "Acmeware Pro", 5: "Bolt", 6: "Bolt Max", 7: " ", 8: "Unknown"}
    owned = {1: 3, 2: 2, 3: 1, 5: 1, 6: 2, 8: 1}
    companies = spark.createDataFrame([(i, n, None, None) for i, n in names.items()], nullable(schemas.COMPANIES))
    owners = [company for company, n in owned.items() for _ in range(n)] + [None]
    fields = schemas.PRODUCTS.fieldNames()
    rows = [tuple({"id": i, "product_id": f"p{i}", "company_id": c}.get(f) for f in fields) for i, c in enumerate(owners)]
    stored = Catalog(spark.createDataFrame([], schemas.CATEGORIES), companies, spark.createDataFrame(rows, nullable(schemas.PRODUCTS)), spark.createDataFrame([], schemas.PRODUCT_METRICS))
    done = unify_companies(spark, stored, scratch + "/unified")
    assert {tuple(r) for r in done.merged.collect()} == {(2, names[2], 2, 1, "Acme"), (3, names[3], 1, 1, "Acme")}
    assert {r.company_id for r in done.catalog.companies.collect()} == {1, 4, 5, 6, 7, 8}
    assert sorted(r.company_id or 0 for r in done.catalog.products.collect()) == [0, 1, 1, 1, 1, 1, 1, 5, 6, 6, 8]
