"""Event hashes equal SHA-256 of the compact JSON array, for generated records (made-up values)."""

import hashlib
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railboard.functions import rules

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=12))
INT = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
RECORD = st.tuples(TEXT, TEXT, TEXT, TEXT, INT, INT, TEXT, INT)
SCHEMA = "b string, t string, n string, l string, d int, c int, s string, x int"


def expected(row) -> str:
    return hashlib.sha256(json.dumps(list(row), separators=(",", ":"), ensure_ascii=False).encode("utf-8")).hexdigest()


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_event_hash_is_sha256_of_compact_json(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r["h"] for r in df.select(rules.event_hash(*[F.col(c) for c in df.columns]).alias("h")).collect()]
    assert got == [expected(r) for r in rows]
