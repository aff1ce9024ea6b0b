"""Check SQL: what each query returns, stated in plain SQL over the same tables.

Each ``<query>.sql`` file here is DuckDB SQL over the tables registered as
views under their own names (``uuid_mapping``, ``players``, ``profiles``,
``api_responses``).  The test suite runs the Spark query and the SQL on the
same data and compares the results as multisets.

DuckDB's ``lower`` differs from the Unicode default lower-case mapping that
Spark applies in two places: a dotted capital I (``İ``) and a word-final
capital sigma.  The files therefore fold names with the expression in
``FOLD_NOTE``, which maps those two cases first.
"""

from __future__ import annotations

from importlib import resources

FOLD_NOTE = (
    "lower(regexp_replace(replace(x, 'İ', 'i̇'), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
)


def check_sql() -> dict[str, str]:
    """Map each query name to its check SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
