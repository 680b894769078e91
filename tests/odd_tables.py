"""Generate small input tables of edge cases. All content, including corrupted text, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casebook.register.schema import COLUMNS, INTEGER_COLUMNS, KEY, MODEL
from tests.support import write_data_dir, cast_cell, make_zip_archive

KEYS = [f"NT-{i:03d}" for i in range(60)]
EDGE_CASE_KEYS = [
    None,
    "NA",
    "-",
    "nt-001",
    " NT-001",
    "NT.001",
    "NT-００2",
    " S.A. - BELGIUM",
    "BEL-GIUM",
    "BÉLGIUM",
    "Belgium",
    "MUIGLEB",
]
NULL_LIKE_VALUES = [None, None, "", "NA", "n/a", "N.A.", "-", " ", "\t\x1f", "´", "?!"]
DATES = [
    "01/01/2021",
    "14/01/2021",
    "15/01/2021",
    "03/03/2021",
    "04-03-2021",
    "31/12/2020",
    "29/02/2024",
    "31.12.2024",
    "31/03/2025",
    "01/04/2025",
    "15/06/2022",
    "1８/06/2023",
]
BAD_DATES = [
    "29/02/2023",
    "5/03/2021",
    "2021-03-15",
    "15/03/0021",
    "01/01/0000",
    "01/01/2021\n",
]
INTEGERS = [
    "0",
    "9",
    "10",
    "34",
    "34.0",
    " +7 ",
    "89",
    "120",
    "121",
    "-1",
    "2.5",
    "3 dias",
    "1e2",
]
INTEGERS += ["2147483648", "5\n", "007"]
FLAGS = ["Sim", "SIM ", " sim", "Não", "nao", "Ignorado", "\tsim"]
VALUES_BY_COLUMN = {
    "ds_situacao_notificacao": [
        "Aberto",
        " ABERTO\t",
        "Encerrado",
        "encerrado.",
        "Em análise",
    ],
    "ds_evolucao_caso": [
        "Cura",
        " cura ",
        "Cura c/ sequelas",
        "Óbito",
        "Em acompanhamento",
        "x",
    ],
    "ds_evento_adverso": [
        "Febre",
        "1: Febre; 2: FEBRE",
        "Febre; Cefaléia",
        "1: cefaleia; 2: ; 3: Náusea",
        "1: 2: Dor; Febre; Náusea;",
        "Dor;Febre",
        "Rubor",
        "Rubor; Dor",
        "Edema; Rubor; Dor",
        "Tontura",
    ],
    "ds_casualidade": ["A.1 - Consistente", " b - x", "C", "D - ?", "Dúvida", "E - x"],
    "ds_conduta": [
        "Mantido",
        "mantido",
        "Mantido.",
        "nu.ll",
        "ano",
        "Contra-indicação",
    ],
    "ds_diagnostico": ["R50 - Febre", "r50 - febre ", "R51", "Ω"],
    "ds_encerramento_grave": [
        "Sim",
        "S.I.M",
        "assim",
        "1: Não; 2: sím",
        "Não",
        "Não",
        "s im",
    ],
    "ds_class_gravidade_ea": ["Grave", " grave", "Não grave", "NÃO GRAVE", "Ignorado"],
    "ds_reacao_ea": [
        'disse "ai" | dor',
        "febre\nfalta de ar",
        "DESMAIO",
        "convulsões ½ ß ﬁm",
    ],
    "dt_aplicacao_imuno": [*DATES[:3], "1: 01/01/2021; 2: 15/06/2022", "x; 04/03/2021"],
    "ds_lote_imuno": ["A-1", "A-1", "Ignorado", "1: A-1; 2: B-2; 3: C-3"],
    "ds_imuno": [
        "Covid-19",
        "Covid-19",
        "COVID-19 ",
        "Gripe",
        "1: Gripe; 2: BCG",
        "BCG",
    ],
    "co_imuno": ["001", "01", "002"],
    "ds_medicamento": [
        "abc",
        "ABC ",
        "abd",
        "ab",
        "abdd",
        "bac",
        "1: abc; 2: z",
        "x" * 63,
        "x" * 64,
    ],
    "ds_sexo": ["Feminino", "Feminino", "Masculino", " masculino\t", "Ignorado"],
    "no_estado": ["São Brás", "SAO BRAS ", "Pará"],
    "no_municipio": [
        "Itá",
        "ita ",
        "Itaa",
        "Iat",
        "Vila d´Água",
        "Vla d Agu",
        "Vila Nova",
        "X",
    ],
    "no_estado_notificacao": ["São Brás", "Sao Bras", "Pará"],
}
MUNICIPALITIES = [
    (7, "São Brás", "Itá", 1000),
    (3, "São Brás", "Ita", None),
    (4, "Sao Bras", "Vila d´Água", 0),
    (5, "Pará", "Itá", 50),
    (6, "Pará", "Vila Nova", 20),
    (8, "Ermo", "-", None),
]


def make_raw_row(rng: random.Random) -> dict:
    def generate_value(column: str) -> str | None:
        if column == KEY:
            return rng.choice(EDGE_CASE_KEYS if rng.random() < 0.2 else KEYS)
        if rng.random() < 0.15:
            return rng.choice(NULL_LIKE_VALUES)
        if column in VALUES_BY_COLUMN:
            return rng.choice(VALUES_BY_COLUMN[column])
        if column.startswith("dt_"):
            return rng.choice(BAD_DATES if rng.random() < 0.2 else DATES)
        return rng.choice(INTEGERS if column in INTEGER_COLUMNS else FLAGS)

    return {column: generate_value(column) for column in COLUMNS} | {
        "ds_raca_cor_mae": None
    }


def make_update_rows(rng: random.Random) -> list[dict]:
    """Build a CDC feed with timestamp ties, duplicates and late rows; a third share one hot key."""
    updates = []
    for update_id in range(300):
        changed_at = datetime(2025, 1, 1) + timedelta(days=10 * rng.randrange(8))
        delay = timedelta(days=rng.choice([0, 7]), microseconds=rng.randrange(2))
        row = make_raw_row(rng) | {
            "update_id": update_id,
            "change_type": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "DELETE"]
            ),
            "changed_at": changed_at,
            "received_at": changed_at + delay,
        }
        updates += [row | ({KEY: KEYS[1]} if update_id % 3 == 0 else {})] * rng.choice(
            [1, 1, 2]
        )
    rng.shuffle(updates)
    return updates


def make_file_content(rng: random.Random) -> bytes:
    """Build a delimited file with schema drift and short, long, empty and split records."""
    header = rng.choice(
        [
            COLUMNS,
            COLUMNS,
            COLUMNS[:-2],
            (*COLUMNS, "extra", "ds_sexo"),
            (KEY, *COLUMNS[:0:-1]),
        ]
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter="|", lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(header)
    for _ in range(rng.randrange(25)):
        row = make_raw_row(rng)
        record = [row.pop(column, "surplus") for column in header]
        split_at = rng.randrange(1, len(header) + 1)
        fragments = [record[:split_at], [" S.A. - BÉLGIUM", *record[split_at:]]]
        writer.writerows(
            rng.choice(
                [[record]] * 5 + [[record[:split_at]], [[*record, ""]], [[]], fragments]
            )
        )
    return buffer.getvalue().encode("latin-1", "ignore")


def make_delivery_rows(id_column: str, payloads: list[bytes | None]) -> list[dict]:
    return [
        {
            id_column: 100 - index,
            "source_path": f"inbox/{index}",
            "received_at": datetime(2021, 12, 29) + timedelta(days=index % 6),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def make_archive_payloads(contents: list[bytes]) -> list[bytes | None]:
    valid = [
        make_zip_archive({"notes.txt": b"", "registro.csv": content})
        for content in contents
    ]
    bad_checksum = make_zip_archive({"registro.csv": contents[0]}, method=0).replace(
        b"ds_sexo", b"ds_sexa"
    )
    nested = make_zip_archive({"old/": b"", "old/registro.csv": contents[1]})
    invalid = [
        None,
        None,
        b"",
        b"no archive",
        valid[0][:-9],
        bad_checksum,
        bad_checksum,
        nested,
        make_zip_archive({}),
    ]
    return [
        *valid,
        *valid[:4],
        valid[0],
        make_zip_archive({"registro.csv": b""}),
        *invalid,
    ]


def write(output_dir: Path, keep_rows: bool = True) -> str:
    rng = random.Random(7)
    contents = [make_file_content(rng) for _ in range(9)]
    flat_rows = [make_raw_row(rng) for _ in range(400)]
    flat_rows += [
        make_raw_row(rng) | {"ds_imuno": "BCG", "ds_evento_adverso": "Tontura"}
        for _ in range(30)
    ]
    tables = {
        "flat_register": flat_rows + flat_rows[:20],
        "register_updates": make_update_rows(rng),
        "register_files": make_delivery_rows(
            "file_id", [*contents, contents[0], None, b"", b"a|b"]
        ),
        "register_archives": make_delivery_rows(
            "archive_id", make_archive_payloads(contents)
        ),
    }
    for name, schema in MODEL.entities.items():
        raw_rows = [make_raw_row(rng) for _ in range(150)]
        raw_rows += [flat_rows[i // 3] | {KEY: KEYS[i // 2]} for i in range(30)]
        typed_rows = [
            {column: cast_cell(column, row[column]) for column in schema.names}
            for row in raw_rows
        ]
        tables[name] = typed_rows + typed_rows[:10]

    municipality_columns = ("municipio_id", "no_estado", "no_municipio", "nu_populacao")
    arrow_tables = {
        "municipios": pa.table(dict(zip(municipality_columns, zip(*MUNICIPALITIES)))),
        "documents": pa.table(
            {
                "doc_id": [1, 2, 3],
                "text": ["Ação ﬁnal: 日本語 🙂", None, "não " * 50_000],
                "lang": ["pt-BR", "?", None],
                "source": ["NA", "a_b", ""],
                "n_chars": [18, None, 200_000],
            }
        ),
    }
    for name, table in arrow_tables.items():
        pq.write_table(
            table if keep_rows else table[:0], output_dir / f"{name}.parquet"
        )
    return write_data_dir(
        output_dir, **{name: rows * keep_rows for name, rows in tables.items()}
    )
