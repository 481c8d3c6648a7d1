"""Measure the impact of each cleaning rule to help identify overly strict rules or faulty vendor meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.metrics import pickup_month
from flagfall.functions.numbers import cents, cents_to_dollars, sum_or_zero
from flagfall.operators.cleaning import rule_violations


def cleaning_rule_impact(raw_df: DataFrame) -> DataFrame:
    """Count violations per pickup month, vendor and rule, with their share of the vendor's monthly rows.

    ``regained_rows`` and ``regained_amount`` cover rows that violate only that rule and would reach staging
    without it. Rows are pre-aggregated by combination of violations, so only the aggregates are exploded.
    """
    violations = rule_violations()
    unpivoted_rules = explode_structs(
        *[make_struct(rule=lit(name), is_broken=name) for name in violations]
    )
    is_only_violation = col("rules_broken") == 1
    return (
        raw_df.groupBy(
            pickup_month(),
            col("vendorid").alias("vendor_id"),
            *[condition.alias(name) for name, condition in violations.items()],
        )
        .agg(count("*").alias("rows"), F.sum(cents("total_amount")).alias("amount"))
        .withColumn(
            "vendor_rows",
            F.sum("rows").over(Window.partitionBy("pickup_month", "vendor_id")),
        )
        .select(
            "*",
            sum(col(name).cast("int") for name in violations).alias("rules_broken"),
            unpivoted_rules,
        )
        .filter("is_broken")
        .groupBy("pickup_month", "vendor_id", "rule")
        .agg(
            F.sum("rows").alias("broken_rows"),
            (F.sum("rows") / F.max("vendor_rows")).alias("broken_share"),
            sum_or_zero("rows", is_only_violation).alias("regained_rows"),
            cents_to_dollars(sum_or_zero("amount", is_only_violation)).alias(
                "regained_amount"
            ),
        )
    )
