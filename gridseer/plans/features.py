"""Build training and serving features from observations."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer.functions.dates import LOOKBACK_MONTHS
from gridseer.operators import fallback, pairing
from gridseer.operators.cells import CellRows, DataProfile, profile_data
from gridseer.operators.copies import explode_copies
from gridseer.operators.joins import join_lookup
from gridseer.operators.positions import with_row_positions
from gridseer.operators.split import with_split
from gridseer.operators.tiers import (
    DISTRICT_TIER,
    LEAK_FREE_RULES,
    STANDARD_RULES,
    TIERS,
    Rules,
    Tier,
    match_lookups,
    build_tier_candidates,
    coalesce_candidates,
)
from gridseer.schema import OBSERVATION_KEY, OBSERVATIONS_SCHEMA, ROW_KEYS
from gridseer.sources.panel import load_panel
from gridseer.sources.tables import Source
from gridseer.storage.scratch import stage
from gridseer.targets import ALPHA, BETA, INPUT_COLUMNS, TARGETS, Target

LOOKUP_OUTPUT_COLUMNS = (BETA.tier, *BETA.features, ALPHA.tier, *ALPHA.features)


def build_training_table(
    spark: SparkSession,
    source: Source,
    run_date: str,
    regions: Iterable[int],
    lookback_months: int = LOOKBACK_MONTHS,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Load the regions' observations and build their sorted training table."""
    return FeaturePlan.of(
        load_panel(spark, source, run_date, regions, lookback_months), rules
    ).training_table()


@dataclass(frozen=True)
class FeaturePlan:
    """Builds feature tables from a panel split into history and post-split rows."""

    panel: DataFrame
    census: DataProfile
    rules: Rules = STANDARD_RULES

    @classmethod
    def of(cls, panel: DataFrame, rules: Rules = STANDARD_RULES) -> "FeaturePlan":
        """Create a plan by profiling the panel, which runs one narrow Spark job."""
        return cls(panel, profile_data(panel), rules)

    def under(self, rules: Rules) -> "FeaturePlan":
        """Return a plan with the same panel and split but different fallback rules."""
        return replace(self, rules=rules)

    def lookups(
        self, tiers: Sequence[Tier] = TIERS, targets: Sequence[Target] = TARGETS
    ) -> DataFrame:
        """Build the lookup tables of history means for the given tiers."""
        return fallback.history_means(self._enriched(targets), tiers, targets)

    def look_up(self, tier: Tier, target: Target) -> DataFrame:
        """Join post-split rows to one target's features from a single tier. Rows without a usable match get nulls."""
        post_split_df = (
            with_split(self.panel, self.census.split_dates)
            .filter("NOT is_history")
            .select(*ROW_KEYS, target.label)
        )
        candidates = build_tier_candidates(
            self.lookups([tier], [target]), tier, [target], self.rules
        )
        n_keys = self.census.n_districts if tier == DISTRICT_TIER else None
        joined = join_lookup(
            post_split_df, candidates, ["thing_cd", *tier.keys], at_most=n_keys
        )
        return coalesce_candidates(
            joined, post_split_df.columns, {target: [tier.column(target.name)]}
        )

    def matches(self, targets: Sequence[Target] = TARGETS) -> DataFrame:
        """Return all post-split rows with the targets' labels, tiers and features, before null filling or filtering."""
        passthrough_columns = [*ROW_KEYS, *(target.label for target in targets)]
        return fallback.match_history(
            self._enriched(targets),
            passthrough_columns,
            self.census,
            targets,
            self.rules,
        )

    def target_table(self, target: Target) -> DataFrame:
        """Return the post-split rows with a feature match for one target, filling nulls with -1."""
        return pairing.select_target_rows(
            pairing.fill_placeholders(self.matches([target]), [target]), target
        )

    def training_table(self) -> DataFrame:
        """Join both target tables by key and sort by region, date, slot and cell."""
        return pairing.join_targets(self._with_partners(TARGETS))

    def training_positions(self) -> DataFrame:
        """Return the training table's keys with each row's ``position`` within its region."""
        weighted_keys = self.label_rows([BETA]).selectExpr(
            *OBSERVATION_KEY, "copies", "monotonically_increasing_id() AS row_id"
        )
        keys = explode_copies(stage(weighted_keys)).drop("copy_no")
        return with_row_positions(
            keys, OBSERVATION_KEY[:1], [*OBSERVATION_KEY[1:], "row_id"]
        ).drop("row_id")

    def model_rows(self, targets: Sequence[Target] = TARGETS) -> DataFrame:
        """Return the training table in model input format, with duplicates represented by a ``copies`` weight."""
        return pairing.weighted_model_rows(self._with_partners(targets), targets)

    def label_rows(self, targets: Sequence[Target] = TARGETS) -> DataFrame:
        """Return the model rows without input columns, which avoids computing most features."""
        return self.model_rows([target.probe_only() for target in targets]).drop(
            *INPUT_COLUMNS
        )

    def unfilled_table(self) -> DataFrame:
        """Return the post-split rows that matched for either target, without null filling or duplicate-key fan-out."""
        return (
            self.matches()
            .dropna(how="all", subset=[BETA.tier, ALPHA.tier])
            .select(*pairing.TRAINING_COLUMNS)
        )

    def leak_free_table(self) -> DataFrame:
        """Return the unfilled table with features from history labels only, treating -1 as a valid value."""
        return self.under(LEAK_FREE_RULES).unfilled_table()

    def _enriched(self, targets: Sequence[Target]) -> CellRows:
        split_df = with_split(self.panel, self.census.split_dates).drop("split_date")
        return fallback.with_statistics(
            split_df, F.col("is_history"), self.census, targets, self.rules
        )

    def _with_partners(self, requested_targets: Sequence[Target]) -> DataFrame:
        """Add match counts for the target join. The join depends on both targets, so unrequested ones are still probed."""
        by_name = {target.name: target for target in requested_targets}
        targets = [by_name.get(target.name, target.probe_only()) for target in TARGETS]
        filled = pairing.fill_placeholders(self.matches(targets), targets)
        return pairing.count_target_matches(filled, self.census.has_placeholder_keys)


def serving_features(panel: DataFrame, cell_hours: DataFrame) -> DataFrame:
    """Add both targets' tiers and features to ``cell_hours``, using the full panel as the only history.

    The cell hours are shuffled together with the panel, so no lookup tables are built.
    """
    history = panel.selectExpr(*OBSERVATIONS_SCHEMA.names, "true AS is_history")
    combined = history.unionByName(
        cell_hours.withColumn("is_history", F.lit(False)), allowMissingColumns=True
    )
    profile = profile_data(combined, for_training=False)
    enriched = fallback.with_statistics(
        combined, F.col("is_history"), profile, rules=Rules(stats_scope="history")
    )
    matched = fallback.match_history(enriched, cell_hours.columns, profile)
    return _fill_features(matched).select(*cell_hours.columns, *LOOKUP_OUTPUT_COLUMNS)


def serving_lookups(panel: DataFrame) -> DataFrame:
    """Build the lookup tables to store for ``features_from_lookups``, using the full panel as history."""
    return fallback.history_means(
        fallback.with_statistics(
            panel, F.lit(True), profile_data(panel, for_training=False)
        )
    )


def features_from_lookups(lookups: DataFrame, cell_hours: DataFrame) -> DataFrame:
    """Compute the same result as ``serving_features`` from stored lookups, without reading the panel."""
    return _fill_features(match_lookups(cell_hours, lookups))


def _fill_features(matched: DataFrame) -> DataFrame:
    return fallback.fill_matched_nulls(
        matched, {target: target.features for target in TARGETS}
    )
