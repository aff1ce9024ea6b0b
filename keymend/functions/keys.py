"""Key columns, key folding and the column expressions shared by all operators.

Two equalities are in play.  *Folded* comparisons ignore letter case: grouping,
joining and uniqueness checks all compare ``fold(col)``.  *Exact* comparisons
use the column as written: the key sets handed to the authority and the
per-spelling survivor picks.  ``fold`` is a ``Column -> Column`` parameter and
defaults to Spark's ``lower``, which applies the Unicode default lower-case
mapping (``İ`` becomes ``i̇``, a word-final ``Σ`` becomes ``ς``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Fold = Callable[[Column], Column]


def lower_fold(col: Column) -> Column:
    """Default fold: the Unicode default lower-case mapping."""
    return F.lower(col)


@dataclass(frozen=True)
class Keys:
    """Names of the row identity and the two keys of a mapping table."""

    id: str = "id"
    uuid: str = "uuid"
    name: str = "name"


DEFAULT_KEYS = Keys()

# Internal column names; the double underscore keeps them clear of payload.
FU = "__fu"  # folded uuid
FN = "__fn"  # folded name


def with_folded(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """Add the folded uuid and name as ``__fu`` and ``__fn``."""
    return m.withColumn(FU, fold(F.col(keys.uuid))).withColumn(FN, fold(F.col(keys.name)))


def keyed_rows(m: DataFrame, keys: Keys = DEFAULT_KEYS, fold: Fold = lower_fold) -> DataFrame:
    """The id and both keys under their standard names, plus their folds."""
    return with_folded(key_triple(m, keys), fold=fold)


def key_triple(m: DataFrame, keys: Keys = DEFAULT_KEYS) -> DataFrame:
    """Project the id and both keys under their standard output names."""
    return m.select(
        F.col(keys.id).alias("id"), F.col(keys.uuid).alias("uuid"), F.col(keys.name).alias("name")
    )


# A uuid in the authority's form: 32 lower-case hexadecimal digits.
UUID_PLAIN_PATTERN = r"^[0-9a-f]{32}\z"
# A uuid written 8-4-4-4-12 with hyphens, hex digits in either case.
UUID_DASHED_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# 32 hex digits in either case.
UUID_HEX32_PATTERN = r"^[0-9a-fA-F]{32}\z"


def canonical_uuid(col: Column) -> Column:
    """The uuid with hyphens removed and lower-cased."""
    return F.lower(F.regexp_replace(col, "-", ""))


# Leading or trailing characters with the Unicode White_Space property.
EDGE_WHITESPACE_PATTERN = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, EDGE_WHITESPACE_PATTERN, "")


def has_edge_whitespace(col: Column) -> Column:
    """True when the value starts or ends with Unicode white space."""
    return col.rlike(r"^\p{IsWhite_Space}|\p{IsWhite_Space}$")
