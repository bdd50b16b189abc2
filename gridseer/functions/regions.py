"""Filter predicate for a run's regions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_regions(codes: Iterable[int]) -> Column:
    """Return true for rows in the given regions and false otherwise. Supports predicate pushdown."""
    code_literals = ", ".join(f"{code:d}L" for code in sorted(codes))
    return F.expr(
        f"thing_cd IS NOT NULL AND thing_cd IN ({code_literals})"
        if code_literals
        else "false"
    )
