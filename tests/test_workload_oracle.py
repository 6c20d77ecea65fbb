import random

import pytest

from tessera.functions.queries import query_signature, readable_bytes


def _human(n):
    for unit in ["B", "KB", "MB", "GB", "TB", "PB"]:
        if n < 1024:
            return f"{n:.1f}{unit}"
        n /= 1024
    return f"{n:.1f}EB"


def test_readable_bytes_matches_repeated_division(spark):
    rng = random.Random(7)
    values = [0, 1, 1023, 1024, 1280, 1536, 1075, 1177, 524288000, 2 ** 40 - 1, 2 ** 50, 2 ** 52 + 12345, 1126]
    values += [rng.randrange(0, 2 ** 53) >> rng.randrange(0, 50) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "b long")
    got = [r[0] for r in df.select(readable_bytes(df.b)).collect()]
    assert got == [_human(v) for v in values]


def test_signature_example(spark):
    df = spark.createDataFrame([("SELECT  c1 FROM t2 WHERE x=1.5 AND y='it''s'",), (None,)], "t string")
    assert [r[0] for r in df.select(query_signature(df.t)).collect()] == ["select c1 from t2 where x=?.? and y=??", ""]
