"""Catchment areas: groups of towns whose notification flows lead to the same referral centre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, nullif, struct

from casebook.functions.text import clean_label
from casebook.operators.cleaning import clean_columns
from casebook.operators.components import with_roots
from casebook.operators.counting import weighted_mode, count_by
from casebook.operators.joins import Lookup, with_group_totals
from casebook.register.schema import KEY
from casebook.sources.workspace import checkpoint

_RESIDENCE_COLUMNS = ("no_estado", "no_municipio")
_NOTIFYING_OFFICE_COLUMNS = ("no_estado_notificacao", "no_mun_notificacao")


def referral_catchments(localidade: DataFrame, municipios: DataFrame) -> DataFrame:
    """Return each town in `municipios` with its visit counts, `parent_id` and root `centre_id`.

    A visit is a distinct (key, residence, notifying office) tuple. A town's parent is the other
    town its residents visit most, provided that town's office has more visits than its own.
    """
    flows = checkpoint(
        count_by(
            _get_distinct_visits(localidade, municipios), ["home", "office"], name="n"
        )
    )
    office_totals = flows.groupBy("office").agg(F.sum("n"))
    residence_totals = (
        flows.withColumn("away", nullif("office", "home"))
        .groupBy(col("home").alias("municipio_id"))
        .agg(
            F.sum("n").alias("n_home"), weighted_mode("away", "n").alias("destination")
        )
    )
    towns = (
        municipios.join(residence_totals, "municipio_id", "left")
        .join(office_totals.toDF("municipio_id", "n_office"), "municipio_id", "left")
        .join(office_totals.toDF("destination", "n_there"), "destination", "left")
        .fillna(0, ["n_home", "n_office"])
        .withColumn("parent_id", expr("if(n_there > n_office, destination, NULL)"))
        .select("municipio_id", "n_home", "n_office", "parent_id")
    )
    hierarchy = with_roots(towns, "municipio_id", "parent_id")
    areas = with_group_totals(
        hierarchy, "root", "municipio_id", catchment_visits=F.sum("n_home")
    )
    return areas.selectExpr(
        *towns.columns, "root AS centre_id", "depth", "catchment_visits"
    )


def _get_distinct_visits(localidade: DataFrame, municipios: DataFrame) -> DataFrame:
    """Return distinct (key, `home` ID, `office` ID) rows where both towns are in `municipios`."""
    join_key = struct(
        clean_label("state").alias("state"), clean_label("town").alias("town")
    )
    towns = clean_columns(
        municipios.select("municipio_id", *_RESIDENCE_COLUMNS).toDF(
            "id", "state", "town"
        )
    )
    lookup = Lookup(
        towns.groupBy(join_key.alias("place")).agg(F.min("id").alias("id")), "place"
    )
    visits = clean_columns(
        localidade.select(
            KEY, *_RESIDENCE_COLUMNS, *_NOTIFYING_OFFICE_COLUMNS
        ).dropna(),
        [*_RESIDENCE_COLUMNS, *_NOTIFYING_OFFICE_COLUMNS],
    )
    for role, (state_col, town_col) in (
        ("home", _RESIDENCE_COLUMNS),
        ("office", _NOTIFYING_OFFICE_COLUMNS),
    ):
        keyed = visits.withColumnsRenamed(
            {state_col: "state", town_col: "town"}
        ).withColumn("place", join_key)
        visits = (
            lookup.onto(keyed, "inner")
            .withColumnRenamed("id", role)
            .drop("place", "state", "town")
        )
    return visits.distinct()
