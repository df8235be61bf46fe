"""Property: each one-regex decoder equals the plain match-then-extract form, on random text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelterlens.functions import decode as D

# random text over the characters the patterns care about, plus newlines and Korean text
TEXT = st.text(alphabet=list("[]() 0123456789가개년생미상\n종료보호중"), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT | st.none(), min_size=1, max_size=40))
def test_one_regex_decoders_match_plain_form(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    c = F.col("raw")
    checks = []
    for i, pattern in enumerate([D.KIND_SPECIES_RE, D.KIND_BREED_RE, D.BEFORE_LAST_PAREN_RE, D.FIRST_PAREN_RE]):
        plain = F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))
        checks += [D.rx(c, pattern).alias(f"fast{i}"), plain.alias(f"plain{i}")]
    for row in df.select(*checks).collect():
        for i in range(4):
            assert row[f"fast{i}"] == row[f"plain{i}"]
