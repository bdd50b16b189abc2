"""SQL predicates shared by several operators."""

from collections.abc import Iterable

from gridseer.schema import PLACEHOLDER

HAS_PLACEHOLDER_KEY = (
    f"{PLACEHOLDER} IN (mtr_no, stdr_tm, admd_cd) OR day_nm = '{PLACEHOLDER}'"
)


def all_not_null(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
