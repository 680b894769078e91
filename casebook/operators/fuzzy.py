"""Exact edit-distance matching using equi-joins instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from casebook.functions.sql import quoted

# One less than the length of a hex digest, so an unhashed ID can never collide with one.
_MAX_UNHASHED_ID_LENGTH = 63


def text_id(column: str) -> Column:
    """Return an ID for a string: the string itself if short, otherwise its SHA-256 digest."""
    text = quoted(column)
    return expr(
        f"if(length({text}) > {_MAX_UNHASHED_ID_LENGTH}, sha2({text}, 256), {text})"
    )


def find_single_edit_edges(words: DataFrame) -> DataFrame:
    """Return (`word`, `other`) edges, by `text_id`, for a one-column DataFrame of distinct strings.

    Two strings are connected if and only if a chain of single-character insertions, deletions or
    substitutions connects them. Each string generates its deletion variants (`stem`): itself and
    every single-character deletion. It is linked to each variant that is also an input string, and
    to the smallest string that gives the same variant by a deletion at the same position. This
    produces a star graph instead of all pairs. Only IDs are shuffled, so the shuffle size is not
    quadratic in the string length.
    """
    variants = (
        words.toDF("text")
        .withColumn("word", text_id("text"))
        .selectExpr("*", "explode(sequence(0, length(text))) AS place")
        .selectExpr(
            "*",
            "if(place = 0, text, overlay(text PLACING '' FROM place FOR 1)) AS stem",
        )
        .select("word", "place", text_id("stem").alias("stem"))
    )
    # Window partitions are bounded: a variant has at most one string per position and character.
    return (
        variants.selectExpr(
            "word",
            "max(if(place = 0, word, NULL)) OVER (PARTITION BY stem) AS shortened",
            "min(word) OVER (PARTITION BY stem, place) AS substituted",
        )
        .selectExpr("word", "coalesce(shortened, substituted) AS other")
        .filter("word != other")
    )


def join_fuzzy_candidates(
    query_df: DataFrame,
    query_col: str,
    reference_df: DataFrame,
    reference_col: str,
    on: str,
    max_edits: int,
) -> DataFrame:
    """Left-join each query row to the reference rows that share blocking key `on` and a segment.

    Each query string is split into `max_edits + 1` segments. Within `max_edits` edits, at least one
    segment is unchanged and has no more edits than segments on either side of it (Pass-Join, Li et
    al., 2011), so no match within the threshold is missed. `distance` is null for segments with no
    candidates and for candidates beyond `max_edits`. The result may contain duplicates.
    """
    n_segments = max_edits + 1
    query_col = quoted(query_col)
    reference_col = quoted(reference_col)
    segment_start = f"int(_piece * _length DIV {n_segments})"
    segment_length = f"int((_piece + 1) * _length DIV {n_segments}) - {segment_start}"
    explode_segments = f"explode(sequence(0, {max_edits})) AS _piece"

    probes = query_df.selectExpr(
        "*", f"length({query_col}) AS _length", explode_segments
    )
    probes = probes.selectExpr(
        "*", f"substr({query_col}, {segment_start} + 1, {segment_length}) AS _text"
    )

    explode_offsets = f"explode(sequence(-{max_edits}, {max_edits}))"
    index = (
        reference_df.selectExpr("*", f"{explode_offsets} AS _growth")
        .selectExpr(
            "*", f"length({reference_col}) - _growth AS _length", explode_segments
        )
        .selectExpr("*", f"{explode_offsets} AS _shift")
        .filter(
            f"abs(_shift) <= _piece AND abs(_growth - _shift) <= {max_edits} - _piece"
        )
        .selectExpr(
            "*",
            f"substr({reference_col}, {segment_start} + _shift + 1, {segment_length}) AS _text",
        )
        .drop("_growth", "_shift")
    )
    return (
        probes.join(index, [on, "_length", "_piece", "_text"], "left")
        .withColumn(
            "distance", expr(f"levenshtein({query_col}, {reference_col}, {max_edits})")
        )
        .withColumn("distance", expr("if(distance < 0, NULL, distance)"))
        .drop("_length", "_piece", "_text")
    )
