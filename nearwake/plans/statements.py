"""Reference queries in DuckDB SQL, used as an independent check on the Spark code.

The statements are deliberately simple: windows over entire keys, joins without a spatial grid, and
bit strings. ``sql/terms`` defines their shared CTEs, such as snapshots and fixes.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")

# Queries that produce the same result by a different method share a SQL file.
_QUERY_ALIASES = {
    "cluster_by_time_region": "minute_snapshots",
    "distinct_pairs": "feed_encounters",
    "scan_encounters": "feed_encounters",
    "snapshot_per_minute": "minute_snapshots",
    "stream_encounters": "feed_encounters",
    "stream_ingest": "extract_reports",
    "write_decoded": "decode_archive",
    "write_encounters": "feed_encounters",
}


def has_statement(query_name: str) -> bool:
    """Return whether a query has exact reference SQL; approximate queries and models do not."""
    return _sql_file_path(query_name).is_file()


def build_statement(query_name: str) -> str:
    """Build a query's SQL statement, prepending the shared CTEs that it depends on."""
    body = _sql_file_path(query_name).read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    _collect_ctes(body, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _sql_file_path(query_name: str) -> Traversable:
    return _SQL_DIR / f"{_QUERY_ALIASES.get(query_name, query_name)}.sql"


def _collect_ctes(sql: str, ctes: dict[str, str]) -> None:
    for name in _TABLE_NAME_PATTERN.findall(sql):
        cte_path = _SQL_DIR / "terms" / f"{name}.sql"
        if name not in ctes and cte_path.is_file():
            definition = cte_path.read_text(encoding="utf-8")
            _collect_ctes(definition, ctes)
            ctes[name] = definition
