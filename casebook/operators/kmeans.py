"""Weighted k-means over sets, each treated as a binary vector with one dimension per member.

Spark's built-in k-means initializes randomly, largely ignoring weights, may leave clusters empty,
and broadcasts dense centroids to every task. This implementation is deterministic, initializes from
the highest-weight sets, uses every cluster, and stores centroids in a table with one row per member.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from casebook.operators.joins import Lookup
from casebook.sources.workspace import checkpoint


def cluster_sets(
    df: DataFrame, members_col: str, weight_col: str, k: int, tolerance: float = 0.0
) -> DataFrame:
    """Assign a 0-based `cluster` to distinct, non-empty string sets with positive integer weights.

    Lloyd's algorithm runs, with no iteration limit, until at most a `tolerance` fraction of the total
    weight is closer to another centroid than to its own. Given at least `k` sets, no cluster is empty.
    """
    sets = checkpoint(df.select(members_col, weight_col).toDF("members", "weight"))
    seeds = [row.members for row in sets.orderBy(desc("weight"), "members").take(k)]
    initial_cluster = lit(None).cast("int")
    for cluster_id, seed in enumerate(seeds):
        initial_cluster = when(col("members") == lit(seed), cluster_id).otherwise(
            initial_cluster
        )
    assignments = sets.withColumn("cluster", initial_cluster)
    while seeds:
        scored = checkpoint(_with_nearest_cluster(assignments, len(seeds)))
        cluster_stats = scored.groupBy("cluster").agg(
            expr("sum(weight) AS size"),
            expr("sum(if(nearest <=> cluster, 0, weight)) AS leaving"),
            expr("min(struct(distance, members)).members AS core"),
        )
        cluster_stats = cluster_stats.collect()
        converged = sum(row.leaving for row in cluster_stats) <= tolerance * sum(
            r.size for r in cluster_stats
        )
        if converged and len(cluster_stats) == len(seeds):
            break
        # Avoid empty clusters: one that would lose all its sets keeps the set nearest its centroid.
        pinned_sets = [
            lit(r.core)
            for r in cluster_stats
            if r.cluster is not None and r.leaving == r.size
        ]
        is_pinned = col("members").isin(pinned_sets) if pinned_sets else lit(False)
        next_cluster = when(is_pinned, col("cluster")).otherwise(col("nearest"))
        assignments = scored.select("members", "weight", next_cluster.alias("cluster"))
    return assignments.toDF(members_col, weight_col, "cluster")


def _with_nearest_cluster(assignments: DataFrame, k: int) -> DataFrame:
    """Add each set's squared `distance` to its current centroid and its `nearest` cluster."""
    sets_with_id = assignments.withColumn(
        "number", expr("unhex(sha2(to_json(members), 256))")
    )
    exploded = sets_with_id.selectExpr(
        "number", "cluster", "weight", "explode(members) AS member"
    )
    weight_exprs = [
        expr(f"sum(if(cluster = {c}, weight, 0)) AS w{c}") for c in range(k)
    ]
    member_weights = Lookup(exploded.groupBy("member").agg(*weight_exprs), "member")
    cluster_weights = assignments.agg(*weight_exprs).first()
    squared_norms = member_weights.table.selectExpr(
        *(f"sum(pow(w{c}, 2))" for c in range(k))
    ).first()

    distance_exprs = (
        f"count(*) - 2 * sum(w{c}) / {cluster_weights[c]} + {squared_norms[c] / cluster_weights[c] ** 2}D"
        for c in range(k)
    )
    distances = member_weights.onto(exploded, "inner").groupBy("number")
    distances = distances.agg(expr(f"array({', '.join(distance_exprs)}) AS distances"))
    return sets_with_id.join(distances, "number").selectExpr(
        *assignments.columns,
        "distances[cluster] AS distance",
        "if(distance < array_min(distances) + 1e-9, cluster, "
        "int(array_position(distances, array_min(distances))) - 1) AS nearest",
    )
