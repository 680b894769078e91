"""Column definitions, the five entity schemas and job defaults for the register.

Column names are in Portuguese, as in the source data; see the README for a glossary.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from casebook.operators.entities import EntityModel, Relationship

# The notification number: the join key shared by all entities.
KEY = "nu_notificacao"

# A key containing one of these terms is the end of a manufacturer name from a malformed record.
REJECT_TERMS = ("BELGIUM",)

# The file within a source archive that contains the register.
ARCHIVE_MEMBER = "registro.csv"

# The inclusive range of years that a report covers.
Years = tuple[int, int]
REPORT_YEARS: Years = (2021, 2024)

# The columns of each entity, in source file order.
EVENT_COLUMNS = (
    "dt_notificacao",
    "dt_recebimento_notificacao",
    "ds_situacao_notificacao",
    "dt_desfecho",
    "ds_atendimento_medico",
    "dt_investigacao",
    "ds_evolucao_caso",
    "ds_evento_adverso",
    "ds_casualidade",
    "ds_conduta",
    "ds_diagnostico",
    "dt_encerramento",
    "ds_encerramento_grave",
    "ds_tipo_encerramento",
    "ds_class_gravidade_ea",
    "ds_reacao_ea",
    "ds_dia_duracao_ea",
)
VACCINE_COLUMNS = (
    "ds_nome_fabricante",
    "ds_estrategia_imuno",
    "dt_aplicacao_imuno",
    "ds_relacao_imuno",
    "ds_lote_imuno",
    "ds_dose_imuno",
    "ds_imuno",
    "co_imuno",
)
MEDICATION_COLUMNS = ("ds_medicamento_uso", "ds_relacao_medicamento", "ds_medicamento")
PATIENT_COLUMNS = (
    "ds_sexo",
    "nu_mes_gestante",
    "ds_mulher_amamentando",
    "ds_profissional_seguranca",
    "ds_estrangeiro",
    "st_comunidade_tradicional",
    "ds_raca_cor_mae",
    "ds_gestante",
    "nu_idade",
    "ds_raca_cor",
    "ds_profissional_saude",
    "ds_doencas_pre_existentes",
)
PLACE_COLUMNS = (
    "no_estado",
    "no_municipio",
    "no_mun_notificacao",
    "no_estado_notificacao",
    "ds_tipo_atendimento",
)

INTEGER_COLUMNS = ("ds_dia_duracao_ea", "nu_mes_gestante", "nu_idade")

# Raw columns that contain parallel lists, with one item per dose or drug.
LIST_COLUMNS = {"vacina": VACCINE_COLUMNS, "medicamento": MEDICATION_COLUMNS[1:]}

# Lot numbers are only unique within a vaccine.
LOT = ("ds_imuno", "ds_lote_imuno")

MAX_AGE = 120


def _declared_type(column: str) -> DataType:
    if column.startswith("dt_"):
        return DateType()
    return IntegerType() if column in INTEGER_COLUMNS else StringType()


def _entity(columns: tuple[str, ...]) -> StructType:
    return StructType(
        [StructField(name, _declared_type(name)) for name in (KEY, *columns)]
    )


MODEL = EntityModel(
    entities={
        "evento": _entity(EVENT_COLUMNS),
        "vacina": _entity(VACCINE_COLUMNS),
        "medicamento": _entity(MEDICATION_COLUMNS),
        "paciente": _entity(PATIENT_COLUMNS),
        "localidade": _entity(PLACE_COLUMNS),
    },
    relationships=(
        Relationship("evento", "vacina", "1:N"),
        Relationship("evento", "medicamento", "1:N"),
        Relationship("evento", "paciente", "1:1"),
        Relationship("evento", "localidade", "1:1"),
    ),
)

TYPED_SCHEMA = MODEL.flat_schema
COLUMNS = tuple(TYPED_SCHEMA.names)
DATE_COLUMNS = tuple(
    field.name for field in TYPED_SCHEMA if field.dataType == DateType()
)
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in COLUMNS])

# Single-valued categorical columns: everything except the key, dates, numbers, lists and free text.
LABEL_COLUMNS = tuple(
    field.name
    for field in TYPED_SCHEMA
    if field.dataType == StringType()
    and field.name
    not in (KEY, "ds_evento_adverso", "ds_reacao_ea", "ds_doencas_pre_existentes")
    and not any(field.name in list_columns for list_columns in LIST_COLUMNS.values())
)
