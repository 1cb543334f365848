"""Persona banding: income and spending bands mapped onto five persona keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five persona keys.
PERSONAS = ["vip", "saver", "impulsive", "budget", "mainstream"]

# Persona matrix, (income band, spending band) -> persona; every other pair,
# (mid, low) included, is mainstream.
PERSONA_MATRIX = {
    ("high", "high"): "vip",
    ("high", "low"): "saver",
    ("high", "mid"): "saver",
    ("low", "high"): "impulsive",
    ("mid", "high"): "impulsive",
    ("low", "low"): "budget",
    ("low", "mid"): "budget",
}
DEFAULT_PERSONA = "mainstream"

# Fixed trait thresholds on segment means (strict comparisons).
INCOME_HIGH, INCOME_LOW = 70.0, 40.0
SPENDING_HIGH, SPENDING_LOW = 70.0, 35.0
AGE_YOUNG, AGE_OLD = 30.0, 40.0


def band_expr(value: Column, low, high) -> Column:
    """Below low is low, above high is high; a breakpoint value or NULL is mid."""
    return (
        F.when(value < low, F.lit("low"))
        .when(value > high, F.lit("high"))
        .otherwise(F.lit("mid"))
    )


def persona_expr(income_band: Column, spending_band: Column) -> Column:
    expr = None
    for (ib, sb), persona in PERSONA_MATRIX.items():
        cond = (income_band == F.lit(ib)) & (spending_band == F.lit(sb))
        expr = F.when(cond, F.lit(persona)) if expr is None else expr.when(cond, F.lit(persona))
    return expr.otherwise(F.lit(DEFAULT_PERSONA))


def classify_persona_expr(income: Column, spending: Column, income_low, income_high, spending_low, spending_high) -> Column:
    return persona_expr(band_expr(income, income_low, income_high), band_expr(spending, spending_low, spending_high))


def traits_expr(mean_income: Column, mean_spending: Column, mean_age: Column, top_genre: Column) -> Column:
    """Trait phrases from fixed thresholds on the segment means."""
    income = (
        F.when(mean_income > INCOME_HIGH, "high income")
        .when(mean_income < INCOME_LOW, "low income")
        .otherwise("moderate income")
    )
    spending = (
        F.when(mean_spending > SPENDING_HIGH, "high spending")
        .when(mean_spending < SPENDING_LOW, "low spending")
        .otherwise("moderate spending")
    )
    age = (
        F.when(mean_age < AGE_YOUNG, "younger demographic")
        .when(mean_age > AGE_OLD, "older demographic")
        .otherwise("middle-aged demographic")
    )
    genre = F.when(top_genre != F.lit("Unknown"), F.concat(F.lit("majority "), F.lower(top_genre)))
    return F.array_compact(F.array(income, spending, age, genre))
