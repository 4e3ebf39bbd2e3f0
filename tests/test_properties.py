"""Property checks on generated text: normalisation laws and parser bounds."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfscope.functions import parse as P
from shelfscope.functions import text as X

WHITE = "\t\n\x0b\x0c\r\x1c\x85 \xa0 　 "
texts = st.lists(st.text(alphabet=st.sampled_from(list(WHITE) + list("ab-,.$€K m09é日")), max_size=30), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_normalisation_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(X.normalize_text("s").alias("n"), X.is_blank("s").alias("b")).collect()
    for v, r in zip(values, rows):
        expected = " ".join(v.replace("​", "\x00").split()).replace("\x00", "​")
        assert r.n == expected
        assert r.b == (expected == "")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_parsers_stay_in_bounds(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        P.parse_rating("s").alias("r"), P.parse_review_count("s").alias("c"), P.parse_price("s").alias("p")
    ).collect()
    for r in rows:
        assert r.r is None or 0 <= r.r <= 5
        assert r.c is not None and r.c >= 0
        assert r.p is None or r.p >= 0
