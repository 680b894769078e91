"""Cluster notifications into symptom profiles by their reported adverse events."""

from pyspark.sql import DataFrame

from casebook.operators.kmeans import cluster_sets
from casebook.register.signals import count_event_sets


def symptom_profile_clusters(
    raw_df: DataFrame, k: int = 8, tolerance: float = 0.02
) -> DataFrame:
    """Return each distinct event set with its row count and zero-based cluster ID.

    `tolerance` is the maximum fraction of rows that are closer to another cluster than their own.
    """
    clustered_df = cluster_sets(
        count_event_sets(raw_df), "events", "casos", k, tolerance
    )
    return clustered_df.selectExpr(
        "array_join(events, ';') AS events", "casos", "cluster"
    )
