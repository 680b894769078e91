"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, shiftright

from casebook.functions.sql import quoted, quote_identifiers
from casebook.operators.counting import count_by

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample `ceil(stratum_size / one_in)` rows from each stratum and add a `stratum_size` column.

    Rows with the lowest hash of their unique `key` are selected, so input order does not matter.
    To avoid sorting a whole stratum, hashes are counted in 4096 buckets. The cumulative counts give
    each bucket's quota, and only buckets with a positive quota are ranked.
    """
    bucketed_df = df.selectExpr(
        "*",
        f"struct({quote_identifiers(strata)}) AS _stratum",
        f"xxhash64({seed}, {quoted(key)}) AS _draw",
    ).withColumn("_bucket", shiftright("_draw", 64 - _BUCKET_BITS))
    stratum_window = Window.partitionBy("_stratum")
    quotas = (
        count_by(bucketed_df, ["_stratum", "_bucket"], name="_n")
        .withColumn("stratum_size", F.sum("_n").over(stratum_window))
        .withColumn("_through", F.sum("_n").over(stratum_window.orderBy("_bucket")))
        .withColumn(
            "_quota",
            expr(f"(stratum_size + {one_in - 1}) DIV {one_in} - _through + _n"),
        )
        .filter("_quota > 0")
    )
    bucket_window = Window.partitionBy("_stratum", "_bucket").orderBy("_draw", key)
    return (
        bucketed_df.join(quotas, ["_stratum", "_bucket"])
        .withColumn("_rank", row_number().over(bucket_window))
        .filter("_rank <= _quota")
        .select(*df.columns, "stratum_size")
    )
