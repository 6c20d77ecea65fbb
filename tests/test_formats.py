import pytest

from tessera.functions.formats import FRAUD_LABEL, LEGIT_LABEL, with_report_formats


def test_report_strings(spark):
    # Made-up monitoring rows, one with missing values.
    rows = [(1234.5, 0.1234, 4.2, True, 1536), (0.0, 1.0, 120.0, False, 0), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "amount double, fraud_probability double, latency double, flag boolean, "
                                     "bytes long")
    out = with_report_formats(df, {"amount": "money", "fraud_probability": "percent", "latency": "latency",
                                   "flag": "verdict", "bytes": "bytes"}).collect()
    assert tuple(out[0]) == ("$1,234.50", "12.3%", "4.20ms", FRAUD_LABEL, "1.5KB")
    assert tuple(out[1]) == ("$0.00", "100.0%", "120.00ms", LEGIT_LABEL, "0.0B")
    assert tuple(out[2]) == (None, None, None, LEGIT_LABEL, None)


def test_unknown_format_is_refused(spark):
    with pytest.raises(ValueError):
        with_report_formats(spark.range(1), {"id": "roman"})
