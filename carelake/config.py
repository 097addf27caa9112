"""Run settings shared by the cleaning, warehouse and reporting jobs.

Every date the jobs depend on is a parameter here, so results never depend on
the wall clock: the reporting window, the reference date used for patient ages
and the ``as_of`` instant used by the analytical views.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class PipelineConfig:
    """Frozen settings for one pipeline run.

    window_start / window_end
        The reporting period, both ends included, in UTC.  Facts whose window
        column falls outside it are left out of the windowed copies.
    reference_date
        The date patient ages are computed at during cleaning.
    as_of
        The instant the analytical views measure claim age and recent
        activity from.
    rule_set
        Keyword rule set for clinical categories: ``"v1"`` (152 keywords) or
        ``"v2"`` (76 keywords).
    procedure_round_to
        ``None`` keeps procedure durations unrounded before the negative
        filter; ``2`` rounds them to two places first.
    gate_base_cost
        Whether cleaned procedures must have a non-negative base cost.
    readmission_days
        Days after discharge within which a new admission is a readmission.
    condition_overrides
        Pairs of exact condition name and clinical category that win over the keywords.
    typed_lake
        Whether the source folder is a typed lake that ``clean_raw_tables(fmt="parquet")``
        wrote with these same settings, and not a folder of raw exports.
    """

    window_start: dt.datetime = dt.datetime(2020, 1, 1, 0, 0, 0)
    window_end: dt.datetime = dt.datetime(2022, 12, 31, 23, 59, 59)
    reference_date: dt.date = dt.date(2022, 12, 31)
    as_of: dt.datetime = dt.datetime(2023, 1, 15, 0, 0, 0)
    rule_set: str = "v1"
    procedure_round_to: int | None = None
    gate_base_cost: bool = True
    readmission_days: int = 30
    high_risk_min_categories: int = 3
    high_risk_min_recent: int = 2
    condition_overrides: tuple[tuple[str, str], ...] = field(default_factory=tuple)
    typed_lake: bool = False

    @property
    def window_label(self) -> str:
        """Suffix of windowed outputs, such as ``2020_2022``."""
        return f"{self.window_start.year}_{self.window_end.year}"


DEFAULT_CONFIG = PipelineConfig()

# The second cleaning variant: the smaller keyword set, procedure durations
# rounded to two places before negative ones drop, and no base-cost gate.
V2_CONFIG = PipelineConfig(rule_set="v2", procedure_round_to=2, gate_base_cost=False)
