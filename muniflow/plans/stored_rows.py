"""Stored rows that the imports cannot tell apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muniflow.plans.categories import category_pairs_of
from muniflow.sources.tables import read_table


def _name(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def alike(rows: DataFrame, rules: dict[str, list[Column]]) -> DataFrame:
    """``rule, first_id, other_ids`` for every group of two or more ``rows`` that agree under a rule.

    A rule is a list of values; a row with a null among them agrees with none.  All
    rules are answered in one pass: a row takes part once for each rule that it has
    all values for.
    """
    own = F.array(*(F.struct(F.lit(rule).alias("rule"), F.array(*(v.cast("string") for v in values)).alias("values")) for rule, values in rules.items()))
    held = rows.select("id", F.explode(F.filter(own, lambda r: F.forall(r["values"], lambda v: v.isNotNull()))).alias("r"))
    ids = held.groupBy("r.rule", "r.values").agg(F.sort_array(F.collect_list("id")).alias("ids")).filter(F.size("ids") > 1)
    return ids.select("rule", F.col("ids")[0].alias("first_id"), F.slice("ids", 2, 1 << 30).alias("other_ids"))


def duplicate_offices(offices: DataFrame) -> DataFrame:
    """Office areas that share a key or a name."""
    return alike(offices, {"office_key": [F.col("schluessel")], "office_name": [_name("name")]})


def duplicate_categories(store: DataFrame) -> DataFrame:
    """Main categories of one type and name, and subcategories of one name below such."""
    mains = store.filter("parent_id is null").select("id", F.lower("type").alias("main_type"), _name("name").alias("main_name"), F.lit(None).cast("string").alias("sub"))
    subs = category_pairs_of(store).select("id", F.lower("parent_type").alias("parent_type"), _name("parent_name").alias("parent_name"), _name("name").alias("sub"))
    return alike(mains.unionByName(subs, allowMissingColumns=True), {
        "main_category": [F.col("main_type"), F.col("main_name")], "subcategory": [F.col("parent_type"), F.col("parent_name"), F.col("sub")]})


def duplicate_stored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored offices and categories of which an update may reach only one."""
    return duplicate_offices(read_table(spark, base_dir, "office_areas")).unionByName(
        duplicate_categories(read_table(spark, base_dir, "category_store")))
