"""Fallback tiers and their feature lookup tables.

Observations are sampled, so history rarely has an exact match on cell, slot and weekday. A *tier* is a set
of join keys; its *candidate* for a row holds the means of the cell statistics over the history rows that
match on those keys. Each target takes all its features from the first tier whose probe column has a value.
A candidate is therefore a single struct, null when unusable, and the fallback is a ``coalesce`` of candidates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseer.functions.conditions import all_not_null
from gridseer.operators.joins import can_broadcast, prefilter_by_join_keys
from gridseer.schema import LOOKUP_KEYS, PLACEHOLDER
from gridseer.targets import TARGETS, Target, get_feature_columns


@dataclass(frozen=True)
class Tier:
    """One level of the fallback hierarchy. All keys are scoped to the region."""

    number: int
    keys: tuple[str, ...]

    def column(self, name: str) -> str:
        """Return the tier-specific column name for ``name``."""
        return f"{name}_at_{self.number}"


SLOT_WEEKDAY_TIER = Tier(1, ("mtr_no", "stdr_tm", "day_nm"))
SLOT_TIER = Tier(2, ("mtr_no", "stdr_tm"))
WEEKDAY_TIER = Tier(3, ("mtr_no", "day_nm"))
CELL_TIER = Tier(4, ("mtr_no",))
DISTRICT_TIER = Tier(5, ("admd_cd",))

TIERS_WITHIN_CELL = (SLOT_WEEKDAY_TIER, SLOT_TIER, WEEKDAY_TIER, CELL_TIER)
TIERS = (*TIERS_WITHIN_CELL, DISTRICT_TIER)


@dataclass(frozen=True)
class Rules:
    """Options for which labels contribute to the statistics and which probe values count as missing."""

    stats_scope: Literal["all", "history"] = "all"
    """With ``all``, the statistics include post-split rows, which leaks labels into the features."""
    placeholder_misses: bool = True
    """Whether a probe value of exactly -1 is treated like null and falls back to the next tier."""

    def __post_init__(self) -> None:
        if self.stats_scope not in ("all", "history"):
            raise ValueError(
                f"stats_scope must be 'all' or 'history', not {self.stats_scope!r}"
            )

    def accepts(self, probe: str) -> str:
        """Return the SQL predicate that checks whether a probe value counts as a match."""
        return (
            f"{probe} != {PLACEHOLDER}"
            if self.placeholder_misses
            else f"{probe} IS NOT NULL"
        )


STANDARD_RULES = Rules()
LEAK_FREE_RULES = Rules(stats_scope="history", placeholder_misses=False)


def tier_means(
    history: DataFrame,
    tiers: Sequence[Tier] = TIERS,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Build the tiers' lookup tables as one DataFrame. Key columns that a tier does not use are null.

    Means are computed over history rows, so cells with more rows have more weight in their district's mean.
    """
    keys = [key for key in LOOKUP_KEYS if any(key in tier.keys for tier in tiers)]
    stack_args = []
    for tier in tiers:
        stack_args.append(f"IF({all_not_null(tier.keys)}, {tier.number}, NULL)")
        stack_args += [key if key in tier.keys else "NULL" for key in keys]
    features = get_feature_columns(targets)
    return (
        history.selectExpr(
            "thing_cd",
            f"stack({len(tiers)}, {', '.join(stack_args)}) AS (tier, {', '.join(keys)})",
            *features,
        )
        .filter("tier IS NOT NULL")
        .groupBy("thing_cd", "tier", *keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.expr(f"avg({name}) AS {name}") for name in features),
        )
    )


def candidate_sql(
    target: Target, tier: Tier, condition: str, mean_columns: Mapping[str, str]
) -> str:
    """Build SQL for a struct of the tier number and the target's features, read from ``mean_columns``."""
    features = ", ".join(
        f"double({mean_columns[name]}) AS {name}" for name in target.features
    )
    return f"IF({condition}, struct({tier.number} AS {target.tier}, {features}), NULL)"


def build_tier_candidates(
    lookups: DataFrame, tier: Tier, targets: Sequence[Target], rules: Rules
) -> DataFrame:
    """Select one tier from ``tier_means``, returning its keys, ``n_rows`` and one candidate per target."""
    columns = [f"n_rows AS {tier.column('n_rows')}"]
    for target in targets:
        mean_columns = {name: name for name in target.features}
        columns.append(
            f"{candidate_sql(target, tier, rules.accepts(target.probe), mean_columns)} AS {tier.column(target.name)}"
        )
    return lookups.filter(f"tier = {tier.number}").selectExpr(
        "thing_cd", *tier.keys, *columns
    )


def coalesce_candidates(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    candidate_columns: Mapping[Target, Sequence[str]],
) -> DataFrame:
    """Select the passthrough columns and each target's tier and features from its first non-null candidate, or nulls."""
    coalesce_exprs = [
        f"coalesce({', '.join(columns)}) AS {target.name}"
        for target, columns in candidate_columns.items()
    ]
    return df.selectExpr(*passthrough_columns, *coalesce_exprs).selectExpr(
        *passthrough_columns, *(f"{target.name}.*" for target in candidate_columns)
    )


def match_lookups(
    df: DataFrame, lookups: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Add tiers and features from stored ``tier_means``. ``df`` is read several times, so it should be materialized too.

    The lookups are filtered by the join keys in ``df`` during the scan. Small inputs need no shuffle; large inputs
    shuffle only the matching lookup entries and each row's first non-null candidate.
    """
    n_rows = df.count()
    joined, candidate_columns = df, {target: [] for target in TARGETS}
    for tier in TIERS:
        join_keys = ["thing_cd", *tier.keys]
        candidates = build_tier_candidates(lookups, tier, TARGETS, rules)
        if can_broadcast(df.sparkSession, n_rows):
            candidates = F.broadcast(
                candidates.join(
                    F.broadcast(df.select(*join_keys)), join_keys, "left_semi"
                )
            )
        else:
            candidates = prefilter_by_join_keys(candidates, df, join_keys, n_rows)
        coalesce_args = [
            [*previous, tier.column(target.name)]
            for target, previous in candidate_columns.items()
        ]
        coalesce_exprs = (
            f"coalesce({', '.join(columns)}) AS {columns[-1]}"
            for columns in coalesce_args
        )
        joined = joined.join(candidates, join_keys, "left").selectExpr(
            *df.columns, *coalesce_exprs
        )
        candidate_columns = {target: [tier.column(target.name)] for target in TARGETS}
    return coalesce_candidates(joined, df.columns, candidate_columns)
