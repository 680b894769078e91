"""Match free-text places of residence to official municipalities and compute per-capita rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from casebook.functions.text import clean_label
from casebook.operators.cleaning import clean_columns
from casebook.operators.counting import count_by
from casebook.operators.fuzzy import join_fuzzy_candidates
from casebook.operators.integrity import union_by_name

_PLACE_KEYS = ["no_estado", "no_municipio"]


def match_place_names(
    localidade: DataFrame, municipios: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each place to the closest official name in its state; ties use the lowest ID."""
    place_counts = _with_normalized_names(count_by(localidade, _PLACE_KEYS))
    official_places = _with_normalized_names(municipios).selectExpr(
        "state", "town AS listed_town", "municipio_id", "no_municipio AS official_name"
    )
    match_sql = "nvl2(distance, struct(distance, municipio_id, official_name), NULL)"
    return (
        join_fuzzy_candidates(
            place_counts, "town", official_places, "listed_town", "state", max_edits
        )
        .groupBy(*_PLACE_KEYS, "n_rows")
        .agg(expr(f"min({match_sql}) AS best"))
        .select(
            *_PLACE_KEYS,
            "n_rows",
            "best.municipio_id",
            "best.official_name",
            "best.distance",
        )
    )


def place_rollup_rates(localidade: DataFrame, municipios: DataFrame) -> DataFrame:
    """Compute notifications per 100,000 residents by municipality, by state and nationally.

    Only places that match the official list are counted, ignoring case, accents and punctuation.
    If municipalities in a state share a name, notifications are assigned to the lowest ID.
    """
    place_counts = (
        _with_normalized_names(count_by(localidade, _PLACE_KEYS))
        .groupBy("state", "town")
        .agg(expr("sum(n_rows) AS n_rows"))
    )
    min_id_per_name = F.min("municipio_id").over(Window.partitionBy("state", "town"))
    municipality_counts = (
        _with_normalized_names(municipios)
        .join(place_counts, ["state", "town"], "left")
        .withColumn("first_namesake", min_id_per_name)
    )
    levels = municipality_counts.selectExpr(
        """stack(3,
            'municipio', no_estado, municipio_id,
            'estado', no_estado, NULL,
            'total', NULL, NULL) AS (level, no_estado, municipio_id)""",
        "if(municipio_id = first_namesake, n_rows, 0) AS n_rows",
        "nu_populacao",
    )
    return (
        union_by_name(
            [levels, municipality_counts.sparkSession.sql("SELECT 'total' AS level")]
        )
        .groupBy("level", "no_estado", "municipio_id")
        .agg(
            expr("coalesce(sum(n_rows), 0) AS casos"),
            expr("sum(nu_populacao) AS populacao"),
        )
        .withColumn("per_100k", expr("try_divide(100000D * casos, populacao)"))
    )


def _with_normalized_names(places: DataFrame) -> DataFrame:
    """Add `state` and `town` columns with the cleaned, trimmed and lowercased names."""
    name_columns = ["state", "town"]
    with_names = places.selectExpr("*", "no_estado AS state", "no_municipio AS town")
    return clean_columns(with_names, name_columns).withColumns(
        {name: clean_label(name) for name in name_columns}
    )
