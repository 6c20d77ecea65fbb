"""Column rules for card transactions, shared by training, batch scoring and stream scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_small

# Model features in the order the model expects them.
FEATURES = ["amount", "amount_log", "category_code", "hour", "day_of_week", "is_night", "is_weekend",
            "latitude", "longitude"]

HIGH_AMOUNT = 1000.0
EARTH_RADIUS_KM = 6371.0


def hour_written(ts: Column) -> Column:
    """Clock hour as written; a zone-less timestamp is never shifted."""
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(F.to_date(ts))


def amount_log(amount: Column) -> Column:
    return F.when(amount > -1, F.log1p(amount))


def with_features(df: DataFrame, codes: DataFrame, how: str = "left") -> DataFrame:
    """The nine model features; ``codes`` maps category to code (an inner join drops unseen categories)."""
    codes = broadcast_small(codes.select("category", F.col("code").alias("category_code")))
    hour = hour_written(F.col("timestamp"))
    dow = day_of_week(F.col("timestamp"))
    return (df.join(codes, "category", how)
            .withColumn("amount_log", amount_log(F.col("amount")))
            .withColumn("hour", hour)
            .withColumn("day_of_week", dow)
            .withColumn("is_night", (hour >= 22) | (hour <= 5))
            .withColumn("is_weekend", dow.isin(5, 6)))


def all_features_present() -> Column:
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def high_amount(amount: Column, threshold: float = HIGH_AMOUNT) -> Column:
    return F.coalesce(amount >= threshold, F.lit(False))


def unusual_hour(ts: Column) -> Column:
    return hour_written(ts).between(0, 5)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def arrival_time(transaction_id: Column) -> Column:
    """Arrival second encoded in ``TXN_<yyyyMMddHHmmss>_<n>`` ids, as a zone-less timestamp."""
    stamp = F.regexp_extract(transaction_id, r"^TXN_(\d{14})_", 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")


def micros(ts: Column) -> Column:
    """Microseconds of a timestamp read in UTC; zone-less timestamps are taken as written."""
    return F.unix_micros(ts.cast("timestamp"))
