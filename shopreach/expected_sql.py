"""DuckDB reference SQL defining each query's expected result, stored in ``sql`` directories next to the code.

The statements favour clarity over performance, and the tests compare every query with its reference. A file
may select from another by file name, and may apply the macros below to a column.
"""

from __future__ import annotations

import re
from pathlib import Path

_NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_STRIPPED_PRICE_SQL = "trim(replace(replace(#, '$', ''), ',', ''), ' ')"

# In each macro, # is the placeholder for the column.
MACROS = {
    "as_time": r"""CASE WHEN regexp_full_match(trim(#, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}' ||
            '([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?( UTC|Z|[+-][0-9]{2}:[0-9]{2})?)?')
            AND NOT starts_with(trim(#, ' '), '0000')
        THEN TRY_CAST(regexp_extract(trim(#, ' '), '^.{10}(.{9}(\.[0-9]+)?)?') AS TIMESTAMP) END""",
    "as_number": f"""CASE WHEN regexp_full_match(trim(#, ' '), {_NUMBER_PATTERN}) AND isfinite(TRY_CAST(# AS DOUBLE))
        THEN TRY_CAST(# AS DOUBLE) END""",
    "as_whole": r"""CASE WHEN regexp_full_match(trim(#, ' '), '[+-]?[0-9]+(\.0+)?')
        THEN TRY_CAST(split_part(trim(#, ' '), '.', 1) AS BIGINT) END""",
    "as_price": f"""CASE WHEN regexp_full_match({_STRIPPED_PRICE_SQL}, {_NUMBER_PATTERN})
        THEN TRY_CAST({_STRIPPED_PRICE_SQL} AS DECIMAL(19, 2)) END""",
    "as_flag": """CASE WHEN lower(trim(#, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim(#, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END""",
    "is_uuid": "regexp_full_match(#, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')",
    "user_of": "TRY_CAST(regexp_extract(CAST(# AS VARCHAR), '^151591562([0-9]{1,9})', 1) AS BIGINT)",
    "device_of": "TRY_CAST(regexp_extract(CAST(# AS VARCHAR), '^151591562[0-9]{9}([0-9]+)', 1) AS BIGINT)",
    "iso_text": "replace(strftime(#, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(MACROS)})\(([\w.]+)\)")
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _text(path: Path) -> str:
    return _MACRO_CALL.sub(
        lambda match: f"({MACROS[match[1]].replace('#', match[2])})",
        path.read_text("utf-8"),
    )


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map statement names to the SQL files found in the package and in ``extra_dirs``."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def build_expected_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement over the raw exports, with its dependencies prepended as CTEs."""
    files = find_statement_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _text(files[cte_name])
        for dependency in _TABLE_REFERENCE.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
