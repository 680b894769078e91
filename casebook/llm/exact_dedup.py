"""Find exact duplicate documents by progressive refinement, using only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from casebook.llm import corpus
from casebook.operators.joins import Lookup
from casebook.sources.workspace import checkpoint


def find_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = 256, **extra_columns: Column
) -> DataFrame:
    """Return each row's `kept` flag, with the `keep_id` and `group_size` of its duplicate group.

    Texts are grouped by length, then by a prefix hash where lengths match, and by the SHA-256 of
    the full text only where both match. Text is never shuffled, and every grouping is an
    aggregation, so even a very large duplicate group is reduced map-side.

    The row with the largest id in each group is kept. Null ids rank lowest, and exactly one of
    several identical rows is kept. Null text is treated as empty, and empty input returns no rows.
    Other columns are ignored; use `extra_columns` to add expressions over the input to the result.
    """
    content = corpus.text().cast("binary")
    signature = struct(
        length(content).alias("length"),
        xxhash64(substring(content, 1, prefix_bytes)).alias("prefix"),
    )
    duplicate_signatures = _find_duplicate_signatures(
        checkpoint(docs.select(signature.alias("outline")))
    )

    extra_exprs = [column.alias(name) for name, column in extra_columns.items()]
    df = docs.select(
        corpus.doc_id(),
        signature.alias("outline"),
        content.alias("content"),
        *extra_exprs
    )
    df = _hash_candidates(df, duplicate_signatures)
    df = checkpoint(df.withColumn("row", monotonically_increasing_id()))

    candidates_df = df.filter("digest IS NOT NULL")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max(struct("doc_id", "row")).alias("keeper"), count("*").alias("group_size")
    )
    joined_df = Lookup(groups_df, "digest").onto(candidates_df, "inner")
    unique_df = df.filter("digest IS NULL").selectExpr(
        "doc_id", "doc_id", "1L", "true", *extra_columns
    )
    return joined_df.selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        *extra_columns
    ).union(unique_df)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning all columns of the rows `find_exact_duplicates` keeps."""
    return corpus.filter_by_keep_flags(
        docs, find_exact_duplicates(docs, identity=corpus.doc_key())
    )


def _find_duplicate_signatures(signatures_df: DataFrame) -> Lookup:
    """Return a lookup of the (length, prefix hash) signatures that occur in more than one row."""
    signatures_df = signatures_df.select("outline", "outline.length")
    duplicate_lengths = Lookup(
        signatures_df.groupBy("length").count().filter("count > 1"), "length"
    )
    duplicates_df = (
        duplicate_lengths.onto(signatures_df, "left_semi")
        .groupBy("outline")
        .count()
        .filter("count > 1")
    )
    return Lookup(duplicates_df.selectExpr("outline", "true AS suspect"), "outline")


def _hash_candidates(df: DataFrame, duplicate_signatures: Lookup) -> DataFrame:
    """Replace `content` with `digest`: its SHA-256 for duplicate candidates, otherwise null."""
    digest = unhex(sha2("content", 256))
    if not duplicate_signatures.is_small:
        # The lookup is too large to broadcast, and hashing all rows is cheaper than shuffling text.
        df = df.withColumn("content", digest)
        digest = col("content")
    hashed_df = duplicate_signatures.onto(df).withColumn(
        "digest", when(col("suspect"), digest)
    )
    return hashed_df.drop("outline", "content", "suspect")
