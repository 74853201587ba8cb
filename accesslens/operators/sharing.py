"""Records fit for sharing outside the organisation: pseudonyms for visitors, no user names or queries."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.operators.visits import page

SHARED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("visitor_id", "date_time_str", "day", "method", "url")]
    + [T.StructField("status_code", T.IntegerType()), T.StructField("bytes_sent", T.LongType())]
)


def pseudonym(visitor, secret: str):
    """The HMAC-SHA-256 of a visitor's name under ``secret``, as hexadecimal digits; null stays null.

    The key stays within the function that tasks receive.  As a built-in
    expression it would stand in query plans, and so in Spark's event log.
    """
    if not secret:
        raise ValueError("the secret is empty")
    key = secret.encode()

    @F.pandas_udf("string")
    def named(visitors: pd.Series) -> pd.Series:
        ids = {v: hmac.digest(key, v.encode(), "sha256").hex() for v in visitors.dropna().unique()}
        return pd.Series([ids.get(v) for v in visitors], dtype=object)

    return named(visitor)


def shareable_records(records: DataFrame, secret: str) -> DataFrame:
    """One row per record with ``visitor_id``, time, method, the URL without its query, status and bytes.

    Visitors are taken exactly as written.  With the same secret a visitor has
    the same pseudonym in every run, so activity can still be followed.
    """
    return records.withColumns({"visitor_id": pseudonym(F.col("visitor"), secret), "url": page(F.col("url"))}).select(
        SHARED_SCHEMA.names
    )
