"""A/B experiments: variant assignment and result analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.labels import experiment_variant, is_purchase
from clickmill.functions.numbers import to_money
from clickmill.model import EVENT_KINDS
from clickmill.operators.joins import union_all
from clickmill.plans.revenue import with_spending
from clickmill.sources.dataset import Dataset, EventTables


def assign_variants(tables: EventTables, experiment_id: str) -> DataFrame:
    """Assign a variant to every user who appears in any event table."""
    users = (
        union_all(tables.events(kind).select("user_id") for kind in EVENT_KINDS)
        .filter("user_id != ''")
        .distinct()
    )
    return users.withColumns(
        {
            "experiment_id": F.lit(experiment_id),
            "variant": experiment_variant(F.col("user_id"), experiment_id),
        }
    )


def run_assign_variants(
    spark: SparkSession, data_dir: str, experiment_id: str = "exp1"
) -> DataFrame:
    """Deterministically assign every known user to an experiment variant."""
    return assign_variants(Dataset(spark, data_dir), experiment_id)


def ab_test_results(
    registrations: DataFrame, conversions: DataFrame, experiment_id: str
) -> DataFrame:
    """Compute each variant's users, buyers and revenue per sign-up site, with a pooled two-proportion z-test.

    A positive ``z_score`` favours B. It is null if a variant is empty or if all or none of the users purchased.
    """
    users = with_spending(registrations, conversions.filter(is_purchase())).withColumn(
        "variant", experiment_variant(F.col("user_id"), experiment_id)
    )
    arms = {"a": F.col("variant") == "A", "b": F.col("variant") == "B"}
    site_stats = users.groupBy("site_id").agg(
        *(F.count_if(in_arm).alias(f"users_{arm}") for arm, in_arm in arms.items()),
        *(
            F.count_if(in_arm & F.col("converted")).alias(f"buyers_{arm}")
            for arm, in_arm in arms.items()
        ),
        *(
            to_money(F.sum(F.when(in_arm, F.col("spent")))).alias(f"revenue_{arm}")
            for arm, in_arm in arms.items()
        ),
    )
    lift = F.try_divide("buyers_b", "users_b") - F.try_divide("buyers_a", "users_a")
    pooled_rate = F.expr("(buyers_a + buyers_b) / (users_a + users_b)")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.expr("try_divide(1, users_a) + try_divide(1, users_b)")
    )
    return site_stats.withColumn("z_score", F.try_divide(lift, F.sqrt(variance)))


def run_ab_test_results(
    spark: SparkSession, data_dir: str, experiment_id: str = "exp1"
) -> DataFrame:
    """Compare an experiment's two variants by purchase rate and revenue for each site."""
    data = Dataset(spark, data_dir)
    return ab_test_results(data.registrations, data.conversions, experiment_id)
