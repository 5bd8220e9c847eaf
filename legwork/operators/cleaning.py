"""Validation and normalisation rules for the raw leg and sales feeds.

Each feed gets a ``flag_*`` function adding normalised values and a rejection
``reason`` (null for valid rows), and a ``clean_*`` function giving the valid,
normalised, de-duplicated rows. Repeated deliveries are exact copies, so
de-duplication is a plain ``distinct`` over all columns: a shuffle by the
whole row, which spreads any hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Every character that Unicode calls white space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def trimmed(c: Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalise_country(c: Column) -> Column:
    """Country text without surrounding white space, in lower case."""
    return F.lower(trimmed(c))


def normalise_name(c: Column) -> Column:
    """Make or model text without surrounding white space, in upper case."""
    return F.upper(trimmed(c))


def flag_legs(legs: DataFrame) -> DataFrame:
    """Legs plus ``_origin``/``_destination`` (normalised) and ``reason``."""
    o, d = normalise_country(F.col("origin")), normalise_country(F.col("destination"))
    reason = (
        F.when(_blank(o), F.lit("origin_missing"))
        .when(_blank(d), F.lit("destination_missing"))
    )
    return legs.withColumns({"_origin": o, "_destination": d, "reason": reason})


def valid_legs(legs: DataFrame) -> DataFrame:
    """Valid legs with normalised countries, repeats kept; columns as in ``legs``."""
    cols = [
        F.col("_origin").alias("origin") if c == "origin"
        else F.col("_destination").alias("destination") if c == "destination"
        else F.col(c)
        for c in legs.columns
    ]
    return flag_legs(legs).where(F.col("reason").isNull()).select(*cols)


def clean_legs(legs: DataFrame) -> DataFrame:
    """Valid legs with normalised countries, each distinct row once."""
    return valid_legs(legs).distinct()


def quarantined_legs(legs: DataFrame) -> DataFrame:
    """Rejected legs, unchanged, with their reason; repeats kept."""
    return flag_legs(legs).where(F.col("reason").isNotNull()).select(*legs.columns, "reason")


def flag_sales(sales: DataFrame) -> DataFrame:
    """Sales plus ``_make``/``_model`` (normalised) and ``reason``."""
    mk, md = normalise_name(F.col("make")), normalise_name(F.col("model"))
    price = F.col("sale_price")
    reason = (
        F.when(_blank(mk), F.lit("make_missing"))
        .when(_blank(md), F.lit("model_missing"))
        .when(F.col("engine_size").isNull(), F.lit("engine_size_missing"))
        .when(price.isNull(), F.lit("price_missing"))
        .when(~(price > 0), F.lit("price_not_positive"))
    )
    return sales.withColumns({"_make": mk, "_model": md, "reason": reason})


def valid_sales(sales: DataFrame) -> DataFrame:
    """Valid sales with normalised make and model, repeats kept; columns as in ``sales``."""
    cols = [
        F.col("_make").alias("make") if c == "make"
        else F.col("_model").alias("model") if c == "model"
        else F.col(c)
        for c in sales.columns
    ]
    return flag_sales(sales).where(F.col("reason").isNull()).select(*cols)


def clean_sales(sales: DataFrame) -> DataFrame:
    """Valid sales with normalised make and model, each sale once."""
    return valid_sales(sales).distinct()


def quarantined_sales(sales: DataFrame) -> DataFrame:
    """Rejected sales, unchanged, with their reason."""
    return flag_sales(sales).where(F.col("reason").isNotNull()).select(*sales.columns, "reason")


def normalise_vehicles(vehicles: DataFrame) -> DataFrame:
    """Vehicles with make and model trimmed and upper-cased; all rows kept."""
    return vehicles.withColumns(
        {"make": normalise_name(F.col("make")), "model": normalise_name(F.col("model"))}
    )
