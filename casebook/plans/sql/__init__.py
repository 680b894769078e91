"""DuckDB reference queries used to validate job results independently.

Each `<job>.sql` reads the input tables by name. It can use the CTEs in `shared` and chain the
macros below with DuckDB's dot notation, as in `ds_sexo.$present.$cleaned`.
"""

import re
from importlib.resources import files
from string import Template

from casebook.functions.text import MISSING_TOKENS

_WHITE_SPACE = r"\x09-\x0D\x1C-\x20"

# Each macro is a SQL expression over `x`. DuckDB has no NFKD normalisation, so `cleaned` handles
# only accents and the compatibility characters it lists explicitly.
_STEPS = {
    "present": f"if(x IN {MISSING_TOKENS}, NULL, x)",
    "cleaned": rf"""x.translate(chr(160) || '¨¯´¸ªº¹²³０１２３４５６７８９', '     ao1230123456789')
        .replace('¼', '14').replace('½', '12').replace('¾', '34').replace('ﬁ', 'fi')
        .strip_accents().regexp_replace('[^A-Za-z0-9_{_WHITE_SPACE}]', '', 'g')""",
    "trimmed": rf"x.regexp_replace('^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+\z', '', 'g')",
    "as_date": """if(x.regexp_full_match('[0-9]{8}') AND x[5:] != '0000',
        try_strptime(x, '%d%m%Y')::DATE, NULL)""",
    "as_integer": r"try_cast(x.regexp_extract('^ *([+-]?[0-9]+)(\.0+)? *\z', 1) AS INTEGER)",
    "items": """coalesce(x.string_split(';'), []).list_transform(
        lambda piece: nullif(piece.regexp_replace('^ *[0-9]+:', '').$cleaned.$trimmed, ''))""",
    "item_set": "x.$items.list_transform(lambda item: lower(item)).list_distinct().list_sort()",
    "says_yes": "coalesce(x.regexp_matches('[sS][iI][mM]'), false)",
    "is_corrupt": "coalesce(x.$cleaned.contains('BELGIUM'), false)",
    "label": "lower(trim(x, ' '))",
}


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_read_sql_files(files(__name__)))


def build_statement(job: str) -> str:
    """Build a job's standalone SQL query, with shared CTEs included and macros expanded."""
    shared_queries = _read_sql_files(files(__name__) / "shared")
    ctes: dict[str, str] = {}

    def add_referenced_ctes(query: str) -> None:
        for name in re.findall(r"\w+", query):
            if name in shared_queries and name not in ctes:
                add_referenced_ctes(shared_queries[name])
                ctes[name] = f"{name} AS (\n{shared_queries[name]})"

    query = files(__name__).joinpath(f"{job}.sql").read_text("utf-8")
    add_referenced_ctes(query)
    if ctes:
        query = f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})"
    macros: dict[str, str] = {}
    for name, expression in _STEPS.items():
        body = Template(expression).substitute(macros)
        macros[name] = f"list_value().list_transform(lambda x: {body}).list_extract(1)"
    return Template(query).substitute(macros)


def _read_sql_files(directory) -> dict[str, str]:
    sql_paths = (path for path in directory.iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_paths
    }
