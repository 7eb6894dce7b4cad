"""Decimal money arithmetic: conversion to USD with an explicit overflow test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest absolute value a decimal(18,4) holds is below 10^14.
MONEY_LIMIT = 10 ** 14


def converted(amount: Column, rate: Column) -> Column:
    """amount x rate rounded half away from zero to 4 places, still wide (no overflow)."""
    return F.round(amount.cast("decimal(18,4)") * rate.cast("decimal(18,6)"), 4)


def overflows(value: Column) -> Column:
    """True when a rounded amount does not fit decimal(18,4)."""
    return F.abs(value) >= F.lit(MONEY_LIMIT).cast("decimal(20,0)")


def to_money(value: Column) -> Column:
    """Narrow to decimal(18,4); NULL instead of an error when it does not fit."""
    return F.when(~overflows(value), value.cast("decimal(18,4)"))


def usd_columns(currency: Column, amount: Column, rate: Column, rate_day: Column, day: Column) -> dict[str, Column]:
    """Amount_USD, rate used, rate date and overflow flag for one row.

    USD rows keep their amount at rate 1 dated on the transaction day; other
    rows use the as-of rate, and a missing rate leaves the amount NULL.
    """
    is_usd = currency == F.lit("USD")
    wide = F.when(is_usd, amount.cast("decimal(34,4)")).otherwise(converted(amount, rate))
    over = F.coalesce(overflows(wide), F.lit(False))
    return {
        "Amount_USD": F.when(~over, wide.cast("decimal(18,4)")),
        "Exchange_Rate_Used": F.when(is_usd, F.lit(1).cast("decimal(18,6)")).otherwise(rate.cast("decimal(18,6)")),
        "Exchange_Rate_Date": F.when(is_usd, day).otherwise(rate_day),
        "overflow": over,
    }
