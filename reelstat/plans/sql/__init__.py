"""DuckDB statements of what each named query returns, used to test the Spark jobs.

Each ``<query>.sql`` file is written against views named like the tables.
Files starting with ``_`` are shared pieces; :func:`load` expands the
placeholders ``{standard_listings}``, ``{clean_standard}``, ``{tags_clean}``,
``{standard_feed}``, ``{clean_feed}``, ``{clean_latest}``, ``{tags_feed}``, ``{analysis_outputs}``, ``{latest_listings}``, ``{round3(expr)}``, ``{mean3(column)}``,
``{round4(expr)}``, ``{missing(column)}``, ``{header_mapping(table)}``, ``{words(table, column)}`` and
``{words_by_file(table, column)}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _piece(name: str) -> str:
    return "\n".join(
        line for line in (_HERE / f"_{name}.sql").read_text(encoding="utf-8").splitlines() if not line.startswith("--")
    )


def _round(expr: str, digits: int) -> str:
    # Half-up rounding of the shortest decimal form of a double, as Spark's round() does.
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


def expand(sql: str) -> str:
    """Expand the placeholders of a statement written against the table views."""
    return _expand(sql)


def _expand(sql: str) -> str:
    pieces = {
        "standard_listings": _piece("standard_listings"),
        "standard_feed": _piece("standard_feed"),
        "clean_standard": _piece("clean").replace("{source}", "standard"),
        "clean_feed": _piece("clean").replace("{source}", "feed_standard"),
        "clean_latest": _piece("clean").replace("{source}", "latest"),
        "tags_clean": _piece("tags").replace("{source}", "clean"),
        "tags_feed": _piece("tags").replace("{source}", "feed_clean"),
    }
    pieces["analysis_outputs"] = (
        _piece("analysis_outputs")
        .replace("WITH clean AS", "clean AS", 1)
        .replace("{clean_standard}", pieces["clean_standard"])
        .replace("{tags_clean}", pieces["tags_clean"])
    )
    pieces["latest_listings"] = (_HERE / "latest_listings.sql").read_text(encoding="utf-8")
    for name in ("analysis_outputs", *pieces):
        sql = sql.replace("{" + name + "}", pieces[name])

    def call(match: re.Match) -> str:
        fn, arg = match.group(1), match.group(2)
        if fn == "round3":
            return _round(arg, 3)
        if fn == "round4":
            return _round(arg, 4)
        if fn == "mean3":
            # The exact mean (decimal sum over the count), then half-up to 3 decimals.
            return _round(f"SUM(CAST({arg} AS DECIMAL(38,10))) / COUNT({arg})", 3)
        if fn == "header_mapping":
            return _piece("header_mapping").replace("{table}", arg.strip())
        if fn == "missing":
            return _round(f"AVG(CASE WHEN {arg} IS NULL OR trim(CAST({arg} AS VARCHAR), ' ') = '' THEN 1 ELSE 0 END)", 4)
        table, column = (a.strip() for a in arg.split(","))
        keep = "file_name," if fn == "words_by_file" else ""
        return _piece("words").replace("{keep}", keep).replace("{text}", column).replace("{table}", table)

    return re.sub(r"\{(round3|round4|mean3|missing|header_mapping|words|words_by_file)\(((?:[^(){}]|\([^(){}]*\))*)\)\}", call, sql)


def available() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The expanded DuckDB statement of query ``name``."""
    return _expand((_HERE / f"{name}.sql").read_text(encoding="utf-8"))
