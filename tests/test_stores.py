"""Jobs over the same tables in other formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.plans import quotes
from marketlake.sources.tables import Store, read_table
from marketlake.streaming import incremental


def test_streams_read_other_formats(spark, sf0001, scratch_dir):
    read_table(spark, sf0001, "recommendations").write.orc(f"{scratch_dir}/recommendations.orc")
    found = incremental.incremental_monthly_recommendations(spark, Store(scratch_dir, "orc"))
    assert found.count() == read_table(spark, sf0001, "recommendations").count()


def test_single_tables_and_connectors_have_their_own_place(spark, sf0001, scratch_dir):
    read_table(spark, sf0001, "recommendations").limit(3).write.orc(f"{scratch_dir}/recommendations.orc")
    mixed = Store(sf0001, tables={"recommendations": Store(scratch_dir, "orc")})
    assert read_table(spark, mixed, "recommendations").count() == 3
    assert read_table(spark, mixed, "quotes").count() == read_table(spark, sf0001, "quotes").count()
    by_option = Store("any", "orc", {"path": f"{scratch_dir}/{{table}}.orc"}, files=False)  # as connectors are told what to read
    assert read_table(spark, by_option, "recommendations").count() == 3


def test_schemas_are_inferred_on_request(spark, scratch_dir):
    spark.range(2).select(F.lit("x").alias("_id"), F.lit(1).alias("undeclared")).write.json(f"{scratch_dir}/news.json")
    store = Store(scratch_dir, "json")
    assert read_table(spark, store, "news", declared=False).columns == ["_id", "undeclared"]
    assert "undeclared" not in read_table(spark, store, "news").columns
