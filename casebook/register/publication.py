"""Aggregate counts for publication, generalized to prevent patient re-identification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif, year

from casebook.functions.text import clean_label
from casebook.operators.counting import roll_up_small_groups
from casebook.operators.ordering import last_per_key
from casebook.register.cases import age_band
from casebook.register.prepare import get_typed_rows
from casebook.register.schema import KEY

_QUASI_IDENTIFIERS = ("ano", "no_estado", "ds_sexo", "age_band", "no_municipio")
_RECEIVED_DATE_COLUMN = "dt_recebimento_notificacao"


def publishable_counts(raw: DataFrame, min_cases: int = 5) -> DataFrame:
    """Count notifications by year, state, sex, age band and municipality.

    Groups smaller than `min_cases` are rolled up. Notifications are deduplicated by
    case-insensitive key, keeping the latest received. Rows without a key could all belong to one
    patient, so they count only in the group with all quasi-identifiers suppressed.
    """
    columns = (
        KEY,
        _RECEIVED_DATE_COLUMN,
        "dt_notificacao",
        "no_estado",
        "ds_sexo",
        "nu_idade",
        "no_municipio",
    )
    notifications = get_typed_rows(raw.select(*columns)).withColumns(
        {
            KEY: nullif(clean_label(KEY), lit("")),
            "ano": year("dt_notificacao"),
            "age_band": age_band(),
        }
    )
    cases = last_per_key(
        notifications.select(KEY, _RECEIVED_DATE_COLUMN, *_QUASI_IDENTIFIERS),
        KEY,
        [_RECEIVED_DATE_COLUMN],
        count_as="n_rows",
    )
    groups = cases.selectExpr(
        f"nvl2({KEY}, {len(_QUASI_IDENTIFIERS)}, 0) AS n_keys",
        *(f"nvl2({KEY}, {name}, NULL) AS {name}" for name in _QUASI_IDENTIFIERS),
        f"nvl2({KEY}, 1, n_rows) AS casos",
    )
    return roll_up_small_groups(groups, _QUASI_IDENTIFIERS, "casos", min_cases)
