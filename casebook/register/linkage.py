"""Record linkage for duplicate notifications and drug name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from casebook.functions.text import normalize_label_or_null
from casebook.operators.components import connected_components
from casebook.operators.counting import weighted_mode, value_counts
from casebook.operators.fuzzy import find_single_edit_edges, text_id
from casebook.operators.joins import with_group_totals
from casebook.operators.signatures import link_keys_by_signature
from casebook.register.schema import KEY
from casebook.sources.workspace import checkpoint


def linked_case_clusters(
    vacina: DataFrame, paciente: DataFrame, localidade: DataFrame
) -> DataFrame:
    """Cluster keys transitively linked by matching sex, age, municipality, lot and dose date.

    Return each key with its `cluster_id` (the smallest key in the cluster) and `cluster_size`.
    """
    signature_parts = [
        vacina.select(KEY, "ds_lote_imuno", "dt_aplicacao_imuno"),
        paciente.select(KEY, "ds_sexo", "nu_idade"),
        localidade.select(KEY, "no_estado", "no_municipio"),
    ]
    components = connected_components(link_keys_by_signature(signature_parts, KEY))
    clustered = with_group_totals(
        components,
        "component",
        "node",
        cluster_id=F.min("node"),
        cluster_size=count("*"),
    )
    return clustered.selectExpr(f"node AS {KEY}", "cluster_id", "cluster_size")


def drug_spelling_clusters(medicamento: DataFrame) -> DataFrame:
    """Map each drug spelling to the most frequent one transitively linked by single edits."""
    drug_names = medicamento.select(
        normalize_label_or_null("ds_medicamento").alias("spelling")
    )
    spellings = checkpoint(value_counts(drug_names, "spelling"))
    components = connected_components(
        find_single_edit_edges(spellings.select("spelling"))
    )
    labelled = spellings.withColumn("node", text_id("spelling")).join(
        components, "node", "left"
    )
    clustered = with_group_totals(
        labelled.withColumn("component", coalesce("component", "node")),
        group="component",
        member="spelling",
        canonical=weighted_mode("spelling", "n_rows"),
        cluster_rows=F.sum("n_rows"),
    )
    return clustered.drop("node", "component")
