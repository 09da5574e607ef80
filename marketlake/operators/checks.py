"""Rule checks that flag rows, one reason per broken rule.

Each rule is a boolean column; a rule whose operands are NULL evaluates to
NULL and is therefore not broken, except where the rule is about NULL itself.
Reasons are collected per row in one projection, so checking costs a single
scan whatever the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_reasons(df: DataFrame, rules: dict[str, Column], name: str = "reasons") -> DataFrame:
    """Add an array of the names of broken rules (empty when the row is clean)."""
    flags = [F.when(cond, F.lit(reason)) for reason, cond in rules.items()]
    return df.withColumn(name, F.array_compact(F.array(*flags)))


def explode_reasons(df: DataFrame, key: str, name: str = "reasons") -> DataFrame:
    return df.select(key, F.explode(name).alias("reason"))
