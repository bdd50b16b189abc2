"""Look up features from history, falling back from the most specific key to the district.

Query rows and history rows share one shuffle by cell. The four cell-level tiers are then computed as
aggregates over each cell's rows, so they need no lookup tables. Only the district tier is joined, and
the same pass computes the partial sums and counts for its means.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseer.functions.batches import Aggregate, Grouping
from gridseer.functions.conditions import all_not_null
from gridseer.operators.cells import CellRows, DataProfile
from gridseer.operators.joins import join_lookup
from gridseer.operators.statistics import KEYS_OF_STATISTIC, attach_cell_statistics
from gridseer.operators.tiers import (
    CELL_TIER,
    DISTRICT_TIER,
    STANDARD_RULES,
    TIERS,
    TIERS_WITHIN_CELL,
    Rules,
    Tier,
    candidate_sql,
    build_tier_candidates,
    coalesce_candidates,
    tier_means,
)
from gridseer.schema import (
    CELL_KEY,
    LOOKUP_KEYS,
    OBSERVATIONS_SCHEMA,
    PLACEHOLDER,
    ROW_KEYS,
)
from gridseer.targets import TARGETS, Target, get_feature_columns

_SAME_KEY_GROUPING = Grouping(
    (*CELL_KEY, "stdr_tm", "day_nm", "stdr_de", "admd_cd"),
    {"n_same_key": Aggregate("count", "thing_cd")},
    nulls_match=True,
)


def with_statistics(
    df: DataFrame,
    is_history: Column,
    profile: DataProfile,
    targets: Sequence[Target] = TARGETS,
    rules: Rules = STANDARD_RULES,
) -> CellRows:
    """Add the ``is_history`` flag and the cell statistics that the tiers average."""
    required_columns = {target.label for target in targets}.union(
        *(KEYS_OF_STATISTIC[name] for name in get_feature_columns(targets))
    )
    flagged = df.withColumn("is_history", is_history).drop(
        *set(OBSERVATIONS_SCHEMA.names) - {*ROW_KEYS, *required_columns}
    )
    filter_column = "is_history" if rules.stats_scope == "history" else None
    return attach_cell_statistics(
        CellRows.split(flagged, profile), get_feature_columns(targets), filter_column
    )


def history_means(
    enriched: CellRows,
    tiers: Sequence[Tier] = TIERS,
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Build the tier lookup tables from the history rows of ``with_statistics``.

    Cell-level tiers have about one entry per input row, so they are computed within the existing cell partitions.
    """
    keys = [key for key in LOOKUP_KEYS if any(key in tier.keys for tier in tiers)]
    features = get_feature_columns(targets)
    lookups = []
    if cell_tiers := [tier for tier in tiers if tier in TIERS_WITHIN_CELL]:
        key_sets = {tier.number: ("thing_cd", *tier.keys) for tier in cell_tiers}
        lookups.append(
            enriched.ordinary_means(key_sets, features, "is_history").withColumnRenamed(
                "key_set", "tier"
            )
        )
        if enriched.crowded is not None:
            lookups.append(
                tier_means(enriched.crowded.filter("is_history"), cell_tiers, targets)
            )
    if coarser_tiers := [tier for tier in tiers if tier not in cell_tiers]:
        lookups.append(
            tier_means(
                enriched.select(["thing_cd", *keys, *features], is_history=True),
                coarser_tiers,
                targets,
            )
        )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), lookups)
    return combined.select("thing_cd", "tier", *keys, "n_rows", *features)


def match_history(
    enriched: CellRows,
    passthrough_columns: Sequence[str],
    profile: DataProfile,
    targets: Sequence[Target] = TARGETS,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Look up features for the non-history rows of ``with_statistics`` from its history rows.

    The result has the passthrough columns, which must include the region and the lookup keys; each target's tier
    and features, all null if no tier matches; ``has_history``, whether any tier had history rows, usable or
    not; and ``n_same_key``, the number of rows with the same values in all key columns.
    """
    groupings = [
        _SAME_KEY_GROUPING,
        *(_cell_grouping(tier, targets) for tier in TIERS_WITHIN_CELL),
    ]
    agg_columns = [name for grouping in groupings for name in grouping.aggregates]
    cell_candidates = [
        f"coalesce({', '.join(_cell_candidate_sql(target, tier, rules) for tier in TIERS_WITHIN_CELL)}) AS {target.name}"
        for target in targets
    ]
    features = get_feature_columns(targets)
    district_keys = ["thing_cd", *DISTRICT_TIER.keys]
    select_exprs = [
        *passthrough_columns,
        "n_same_key",
        CELL_TIER.column("n_rows"),
        *cell_candidates,
    ]
    query_rows, totals = enriched.attach(groupings).select_and_total(
        [*passthrough_columns, *features, *agg_columns],
        select_exprs,
        "is_history",
        district_keys,
        features,
    )

    # Salt the rows that already matched, so they don't skew the join when the district lookup is
    # too large to broadcast.
    is_matched = all_not_null(target.name for target in targets)
    salted = query_rows.selectExpr(
        "*", f"IF({is_matched}, hash({', '.join(passthrough_columns)}) | 1, 0) AS salt"
    )
    district_lookup = build_tier_candidates(
        _district_means(totals, features), DISTRICT_TIER, targets, rules
    )
    join_keys = [*district_keys, "salt"]
    joined = join_lookup(
        salted,
        district_lookup.selectExpr("*", "0 AS salt"),
        join_keys,
        at_most=profile.n_districts,
    )

    has_history = " OR ".join(
        f"coalesce({tier.column('n_rows')}, 0) > 0"
        for tier in (CELL_TIER, DISTRICT_TIER)
    )
    return coalesce_candidates(
        joined.selectExpr("*", f"{has_history} AS has_history"),
        [*passthrough_columns, "n_same_key", "has_history"],
        {
            target: [target.name, DISTRICT_TIER.column(target.name)]
            for target in targets
        },
    )


def fill_matched_nulls(
    df: DataFrame, columns_by_target: Mapping[Target, Sequence[str]]
) -> DataFrame:
    """Fill nulls with -1 in each target's columns where it matched, and set them to null where it did not."""
    return df.withColumns(
        {
            name: F.expr(
                f"IF({target.tier} IS NULL, NULL, coalesce({name}, {PLACEHOLDER}))"
            )
            for target, names in columns_by_target.items()
            for name in names
        }
    )


def _district_means(totals: DataFrame, features: Sequence[str]) -> DataFrame:
    means = (
        F.expr(
            f"try_divide(sum(totals[{2 * index + 1}]), sum(totals[{2 * index + 2}])) AS {name}"
        )
        for index, name in enumerate(features)
    )
    by_district = totals.groupBy(
        "thing_cd", F.lit(DISTRICT_TIER.number).alias("tier"), *DISTRICT_TIER.keys
    )
    return by_district.agg(F.expr("bigint(sum(totals[0])) AS n_rows"), *means)


def _varies_within_tier(feature: str, tier: Tier) -> bool:
    """Return whether the feature needs averaging. One keyed by a subset of the tier's keys is constant per group."""
    return not set(KEYS_OF_STATISTIC[feature]) <= {"thing_cd", *tier.keys}


def _cell_grouping(tier: Tier, targets: Sequence[Target]) -> Grouping:
    aggregates = {tier.column("n_rows"): Aggregate("count", "thing_cd", "is_history")}
    for feature in get_feature_columns(targets):
        if _varies_within_tier(feature, tier):
            aggregates[tier.column(feature)] = Aggregate("mean", feature, "is_history")
    return Grouping(("thing_cd", *tier.keys), aggregates)


def _cell_candidate_sql(target: Target, tier: Tier, rules: Rules) -> str:
    means = {
        name: tier.column(name) if _varies_within_tier(name, tier) else name
        for name in target.features
    }
    return candidate_sql(
        target,
        tier,
        f"{tier.column('n_rows')} > 0 AND {rules.accepts(means[target.probe])}",
        means,
    )
