"""Incrementally update per-cell slot statistics between run dates without rescanning the lookback window.

The state for a run date has three parts. ``slots`` holds sums and counts, updated as days enter and leave
the window. A maximum cannot be updated by subtraction, so ``peaks`` holds the last day on which each cell
had each alpha count. ``arrivals.json`` records each day's ``loaded_at`` watermark at the time it was added,
so that late-arriving rows, which were never added, are not subtracted either.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseer.functions.dates import LOOKBACK_MONTHS, Period, date_key_sql
from gridseer.operators.joins import join_lookup
from gridseer.operators.statistics import BY_SLOT
from gridseer.schema import CELL_KEY, DELIVERIES_SCHEMA
from gridseer.session import run_concurrently
from gridseer.sources.panel import select_panel
from gridseer.sources.tables import Source, read_table
from gridseer.storage import files
from gridseer.targets import ALPHA, BETA, TARGETS, Target

# Labels of this magnitude or more are summed separately. Otherwise one extreme value would cause
# floating-point precision loss in the running sum that persists after the value is subtracted.
_OUTLIER_THRESHOLD = 1e6

_LABEL_COMPONENTS_SQL = {
    f"{target.name}_{kind}": f"IF(abs(double({target.label})) {comparison} {_OUTLIER_THRESHOLD}D, double({target.label}), NULL)"
    for target in TARGETS
    for kind, comparison in (("usual", "<"), ("outlying", ">="))
}


class SlidingStatistics:
    """Sliding-window state, stored per run date under ``CellStatistics`` in the output folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        regions: Iterable[int],
        lookback_months: int = LOOKBACK_MONTHS,
    ) -> None:
        self.spark = spark
        self.folder = files.safe_join_path(root, "CellStatistics")
        self.regions = sorted(regions)
        self.lookback_months = lookback_months

    def advance(self, source: Source, run_date: str) -> None:
        """Write the run date's state if missing, building on the latest earlier state if their windows overlap."""
        period = Period.before(run_date, self.lookback_months)
        stored_dates = files.list_complete_folders(self.spark, self.folder)
        if run_date in stored_dates:
            return
        observations = read_table(self.spark, source, DELIVERIES_SCHEMA).filter(
            "mtr_no IS NOT NULL"
        )
        previous_date = max(
            (day for day in stored_dates if period.start < day < run_date), default=None
        )
        new_df = select_panel(
            observations, Period(previous_date or period.start, run_date), self.regions
        )
        slots, peaks, watermarks = _slot_terms(new_df, 1), _alpha_max_terms(new_df), {}
        if previous_date:
            watermarks = self._arrivals(previous_date)
            expired_period = Period(
                Period.before(previous_date, self.lookback_months).start, period.start
            )
            expired_df = select_panel(
                observations, expired_period, self.regions
            ).filter(_is_already_aggregated(expired_period, watermarks))
            slots = slots.unionByName(_slot_terms(expired_df, -1)).unionByName(
                self._read(previous_date, "slots")
            )
            peaks = peaks.unionByName(
                self._read(previous_date, "peaks").filter(f"last_day >= {period.start}")
            )

        sum_exprs = [
            F.sum(name).alias(name) for name in slots.columns if name not in BY_SLOT
        ]
        slots = slots.groupBy(*BY_SLOT).agg(*sum_exprs).filter("n_rows > 0")
        slots = slots.withColumns(
            {
                f"{part}_sum": F.expr(f"IF({part}_n = 0, 0, {part}_sum)")
                for part in _LABEL_COMPONENTS_SQL
            }
        )
        peaks = peaks.groupBy(*CELL_KEY, ALPHA.label).agg(
            F.max("last_day").alias("last_day")
        )
        _, _, new_watermarks = run_concurrently(
            self.spark,
            lambda: files.write_parquet(slots, self._path(run_date, "slots")),
            lambda: files.write_parquet(peaks, self._path(run_date, "peaks")),
            new_df.groupBy("stdr_de").agg(F.max("loaded_at").cast("string")).collect,
        )
        watermarks = {
            day: watermark
            for day, watermark in sorted([*watermarks.items(), *new_watermarks])
            if day >= period.start
        }
        files.write_json(
            self.spark,
            self._path(run_date, "arrivals.json"),
            {**self._scope(), "days": watermarks},
        )
        files.mark_complete(self.spark, files.safe_join_path(self.folder, run_date))

    def read(self, run_date: str) -> DataFrame:
        """Return each cell's per-slot row counts and label means, and its maximum alpha, as of a stored run date."""
        if not files.is_complete(
            self.spark, files.safe_join_path(self.folder, run_date)
        ):
            raise FileNotFoundError(
                f"no statistics are stored for {run_date} in {self.folder}"
            )
        means = self._read(run_date, "slots").selectExpr(
            *BY_SLOT,
            "n_rows",
            f"{_mean_sql(BETA)} AS ext_tm_scr",
            f"{_mean_sql(ALPHA)} AS tm_alpha",
        )
        maxima = (
            self._read(run_date, "peaks")
            .groupBy(*CELL_KEY)
            .agg(F.max(ALPHA.label).alias("mtr_alpha_max"))
        )
        return join_lookup(means, maxima, CELL_KEY)

    def _scope(self) -> dict[str, object]:
        return {"regions": self.regions, "lookback_months": self.lookback_months}

    def _arrivals(self, run_date: str) -> dict[str, str]:
        metadata = files.read_json(self.spark, self._path(run_date, "arrivals.json"))
        watermarks = metadata.pop("days")
        if metadata != self._scope():
            raise ValueError(
                f"the state of {run_date} was stored for {metadata}, not {self._scope()}"
            )
        return watermarks

    def _read(self, run_date: str, part: str) -> DataFrame:
        return self.spark.read.parquet(files.escape_glob(self._path(run_date, part)))

    def _path(self, run_date: str, part: str) -> str:
        return files.safe_join_path(self.folder, f"{run_date}/{part}")


def _slot_terms(df: DataFrame, sign: int) -> DataFrame:
    terms = [f"{sign}L AS n_rows"]
    for part, value_sql in _LABEL_COMPONENTS_SQL.items():
        terms += [
            f"coalesce({sign} * {value_sql}, 0) AS {part}_sum",
            f"IF({value_sql} IS NULL, 0, {sign}L) AS {part}_n",
        ]
    return df.filter("stdr_tm IS NOT NULL").selectExpr(*BY_SLOT, *terms)


def _alpha_max_terms(df: DataFrame) -> DataFrame:
    return df.dropna(subset=[ALPHA.label]).selectExpr(
        *CELL_KEY, ALPHA.label, f"{date_key_sql('stdr_de')} AS last_day"
    )


def _is_already_aggregated(period: Period, watermarks: Mapping[str, str]) -> Column:
    entries = ", ".join(
        f"'{day}', '{watermarks[day]}'" for day in period.days() if day in watermarks
    )
    return F.expr(
        f"loaded_at <= try_element_at(CAST(map({entries}) AS map<string, timestamp_ntz>), stdr_de)"
    )


def _mean_sql(target: Target) -> str:
    name = target.name
    return f"try_divide({name}_usual_sum + {name}_outlying_sum, {name}_usual_n + {name}_outlying_n)"
