"""What the exact queries return, stated plainly in DuckDB SQL. The tests compare the two.

Each file is one SELECT over the input tables. A first line ``-- uses: a, b`` names other files
that it reads as tables, and ``-- in a: b stands in for c`` gives one of them another input.
``@number(x)``, ``@whole(x)`` and ``@day(x)`` stand for the rules by which text is read.
"""

import re
from importlib import resources

_PARSE_NUMBER_SQL = (
    r"CASE WHEN regexp_full_match(#, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    " AND isfinite(TRY_CAST(trim(#) AS DOUBLE)) THEN TRY_CAST(trim(#) AS DOUBLE) END"
)
_PARSE_MACROS = {
    "number": _PARSE_NUMBER_SQL,
    "whole": (
        "CASE WHEN regexp_full_match(#, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(#) AS BIGINT)"
        f" ELSE TRY_CAST(trunc({_PARSE_NUMBER_SQL}) AS BIGINT) END"
    ),
    "day": (
        "CASE WHEN regexp_matches(#, '^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])') AND # >= '0001'"
        " THEN TRY_CAST(left(#, 10) AS DATE) END"
    ),
}


def build_statement(name: str) -> str:
    """The named SELECT, complete with everything that it uses."""
    selects: dict[str, str] = {}
    _collect_ctes(name, selects)
    tables = ",\n".join(f"{table} AS (\n{select})" for table, select in selects.items())
    return f"WITH {tables}\nSELECT * FROM {name}"


def _collect_ctes(name: str, selects: dict[str, str]) -> None:
    if name in selects:
        return
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if uses := re.match(r"-- uses: (.*)", text):
        for used in uses[1].split(", "):
            _collect_ctes(used, selects)
    for reader, new, old in re.findall(r"-- in (\w+): (\w+) stands in for (\w+)", text):
        selects[reader] = selects[reader].replace(old, new)
    selects[name] = re.sub(
        r"@(\w+)\((\w+)\)",
        lambda call: _PARSE_MACROS[call[1]].replace("#", call[2]),
        text,
    )
