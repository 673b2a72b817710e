"""Networks, from single addresses up to large blocks, by the traffic that they carry."""

from __future__ import annotations

import ipaddress
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Network sizes in bits, smallest network first, for IPv4 and IPv6.
LEVELS = ((32, 128), (24, 64), (16, 48), (8, 32))


def _digits(text: str) -> str | None:
    try:
        return None if "%" in text else ipaddress.ip_address(text).packed.hex()
    except ValueError:
        return None


def _network(digits: str, bits: int) -> str:
    if bits <= 32 and len(digits) == 8:
        return f"{ipaddress.IPv4Address(int(digits, 16))}/{bits}"
    address = ipaddress.IPv6Address(int(digits, 16))
    if address.ipv4_mapped:
        return f"::ffff:{int(digits[24:28], 16):x}:{int(digits[28:], 16):x}/{bits}"
    return f"{address}/{bits}"


@F.pandas_udf(T.StringType())
def address_digits(texts: pd.Series) -> pd.Series:
    """The hexadecimal digits of IPv4 (8) and IPv6 (32) addresses, null for anything else."""
    return texts.map(_digits, na_action="ignore").astype(object)


@F.pandas_udf(T.StringType())
def network_name(digits: pd.Series, bits: pd.Series) -> pd.Series:
    return pd.Series([_network(d, b) for d, b in zip(digits, bits)], dtype=object)


def busy_networks(records: DataFrame, share: int = 1000) -> DataFrame:
    """``network, records, own_records`` of the networks with a notable part of the traffic.

    From the smallest networks to the largest, a network is listed if its records outside of
    smaller listed networks are at least a ``share``-th of all records with an address.
    Records are counted per address first, so Python reads each spelling once, and every
    level adds up the one before: a busy address is one row from there on.
    """
    spelled = records.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    counted = spelled.select(address_digits("ip").alias("digits"), "n").where(F.col("digits").isNotNull())
    level = counted.groupBy("digits").agg(F.sum("n").alias("records")).withColumn("left", F.col("records")).checkpoint()
    total = level.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    listed = []
    for v4, v6 in LEVELS:
        bits = F.when(F.col("wide"), v6).otherwise(v4)
        wide = F.col("wide") if "wide" in level.columns else F.length("digits") == 32
        cut = level.withColumn("wide", wide).withColumn("digits", F.substring("digits", F.lit(1), (bits / 4).cast("int")))
        level = cut.groupBy("digits", "wide").agg(F.sum("records").alias("records"), F.sum("left").alias("left"))
        busy = F.col("left") * share >= total
        full = F.rpad("digits", F.when(F.col("wide"), 32).otherwise(8), F.lit("0"))
        listed.append(level.where(busy).select(network_name(full, bits).alias("network"), "records", F.col("left").alias("own_records")))
        level = level.withColumn("left", F.when(busy, 0).otherwise(F.col("left")).cast("long"))
    return reduce(DataFrame.unionByName, listed)
