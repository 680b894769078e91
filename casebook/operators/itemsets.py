"""Frequent itemset mining over weighted transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
)

from casebook.operators.integrity import union_by_name
from casebook.operators.joins import Lookup
from casebook.sources.workspace import checkpoint


def find_frequent_itemsets(
    df: DataFrame, items_col: str, weight_col: str, min_support: int
) -> DataFrame:
    """Return each non-empty, sorted itemset that meets `min_support`, with its weighted support.

    Itemsets grow by one item per iteration. Each row holds a frequent `prefix` and the items that
    sort after it in some transactions. Infrequent extensions are pruned and identical rows are
    merged, so the cost depends on the distinct transactions rather than their weights.
    """
    transactions = df.select(items_col, weight_col).toDF("rest", "weight")
    projected = transactions.withColumn("prefix", F.slice("rest", 1, 0))
    results = []
    while True:
        projected = checkpoint(
            projected.withColumn("row", monotonically_increasing_id())
        )
        candidates = projected.selectExpr(
            "row", "weight", "prefix", "explode(rest) AS member"
        )
        candidates = candidates.withColumn(
            "subset", array_append("prefix", col("member"))
        )
        support = candidates.groupBy("subset").agg(F.sum("weight").alias("total"))
        frequent = Lookup(support.filter(col("total") >= min_support), "subset")
        results.append(frequent.table)
        if frequent.is_empty:
            return union_by_name(results).toDF(items_col, weight_col)
        frequent_by_row = frequent.onto(candidates, "left_semi").groupBy(
            "row", "weight", "prefix"
        )
        extended = (
            frequent_by_row.agg(sort_array(collect_list("member")).alias("rest"))
            .selectExpr(
                "*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (place, member)"
            )
            .selectExpr(
                "array_append(prefix, member) AS prefix",
                "slice(rest, place + 2, size(rest)) AS rest",
                "weight",
            )
        )
        projected = extended.groupBy("prefix", "rest").agg(
            F.sum("weight").alias("weight")
        )
