"""The two forecast targets. Every operator applies the same logic to both, parameterized by ``Target``."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple


@dataclass(frozen=True)
class Target:
    """A label, the historical features used to predict it, and its resampling strategy."""

    name: str
    label: str
    features: tuple[str, ...]
    """Feature columns in training table order."""
    probe: str
    """The feature that must have a value for a fallback tier to match."""
    inputs: tuple[str, ...]
    """The same feature columns in model input order."""
    resampling: Literal["shuffle", "kfold"]
    """Independent random splits, or k-fold cross-validation, which tests every row once."""

    @property
    def tier(self) -> str:
        """Name of the column that identifies which fallback tier supplied a row's features."""
        return f"{self.name}_tier"

    @property
    def forecast(self) -> str:
        """Name of this target's forecast column."""
        return f"{self.name}_forecast"

    @property
    def input_columns(self) -> tuple[str, ...]:
        """Names of the generic model input columns that hold ``inputs``."""
        return INPUT_COLUMNS[: len(self.inputs)]

    def probe_only(self) -> "Target":
        """Return a copy with only the probe feature, for checking which rows match without computing the rest."""
        return replace(self, features=(self.probe,), inputs=())


INPUT_COLUMNS = ("f1", "f2", "f3", "f4", "f5")

BETA = Target(
    name="beta",
    label="dcr_estn_scr",
    features=("ext_apt_scr", "ext_mtr_scr", "ext_hd_scr", "ext_tm_scr", "ext_day_scr"),
    probe="ext_apt_scr",
    inputs=("ext_apt_scr", "ext_mtr_scr", "ext_hd_scr", "ext_tm_scr", "ext_day_scr"),
    resampling="shuffle",
)

ALPHA = Target(
    name="alpha",
    label="falpha_co",
    features=("tm_alpha", "day_alpha", "mtr_alpha_mean", "mtr_alpha_max"),
    probe="tm_alpha",
    inputs=("mtr_alpha_max", "mtr_alpha_mean", "tm_alpha", "day_alpha"),
    resampling="kfold",
)

TARGETS = (BETA, ALPHA)
TARGET_BY_NAME = {target.name: target for target in TARGETS}


class Segment(NamedTuple):
    """A (region, target) pair that identifies the rows one model is trained on."""

    region: int
    target: Target

    @property
    def key(self) -> tuple[int, str]:
        """The segment's ``thing_cd`` and ``target_nm``."""
        return self.region, self.target.name

    @property
    def condition(self) -> str:
        """The SQL predicate that selects the segment's model input rows."""
        return f"thing_cd = {self.region} AND target_nm = '{self.target.name}'"


def get_feature_columns(targets: Iterable[Target]) -> list[str]:
    """Return the feature columns of the given targets in training table order."""
    return [name for target in targets for name in target.features]
