"""Site-specific configuration and estimation parameters for the jobs."""

import math
from dataclasses import dataclass
from datetime import date

# The units that the end-location matrix must have a column for.
UNITS = (
    "medical",
    "surgical",
    "cardiac",
    "critical",
    "maternity",
    "emergency",
    "imaging",
    "mri",
    "theatre",
    "therapy",
    "dialysis",
    "lobby",
)


@dataclass(frozen=True)
class Settings:
    """Configuration for input selection, trip filtering and travel time estimation.

    Attributes:
        region: Hospital to filter events by. None includes every named region.
        start: First service date to include.
        end: End of the service date range (exclusive).
        min_trips: Minimum number of trips required to use a department pair's observed mean.
        same_dept_minutes: Fallback within-department estimate when below ``min_trips``.
        directed: Treat routes as directed edges when computing paths.
        fixed_dept: Destination department for transporters under rule D.
        units: Required destination columns of the rule matrix.
        token: Site name to strip from location and department names.
        placeholder: Sentinel department name marking a location as its own department.
        patients_only: For id-based trips, exclude equipment, specimens and records.
        one_way_only: For id-based trips, exclude requests flagged as round trips.
        drop_any_hold: For id-based trips, drop any that was postponed, delayed or booked ahead.
            By default, a trip is dropped only if all three apply.
        keep_handovers: Keep trips whose transporter changed mid-trip.
        clean_lookup_names: For name-based trips, normalize the lookup's location names in the
            same way as the event location names.
        legacy_units: For name-based trips, infer the time unit separately for each leg, to match
            older published tables (see ``functions.clock.legacy_length``).
        seed: Random seed for the train/test split and the random forest.
        train_fraction: Fraction of trips used for training.
        tree_complexity: Minimum reduction in squared error required for a tree split, as a
            fraction of the root's squared error.
        tree_lookahead: Grow a deeper tree and prune it, so that a weak split is retained if its
            descendant splits reduce the error enough.
    """

    region: str | None = "Main Region"
    start: date = date(2017, 7, 1)
    end: date = date(2018, 7, 1)
    min_trips: int = 5
    same_dept_minutes: float = 22.5
    directed: bool = False
    fixed_dept: int = 1000000000002
    units: tuple[str, ...] = UNITS
    token: str = "SITE"
    placeholder: str = "NO DEPARTMENT"
    patients_only: bool = False
    one_way_only: bool = False
    drop_any_hold: bool = False
    keep_handovers: bool = False
    clean_lookup_names: bool = False
    legacy_units: bool = False
    seed: int = 22
    train_fraction: float = 0.75
    tree_complexity: float = 0.01
    tree_lookahead: bool = False

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"the period must start before it ends: {self.start} to {self.end}"
            )
        if self.min_trips < 1:
            raise ValueError("min_trips must be at least 1")
        if not 0 <= self.same_dept_minutes < math.inf:
            raise ValueError("same_dept_minutes must be finite and not negative")
        if not self.token:
            raise ValueError("token must not be empty")
        if not 0 < self.train_fraction < 1:
            raise ValueError("train_fraction must lie between 0 and 1")

    def trip_rules(self) -> dict[str, str]:
        """Return the settings that filter id-based trips, as strings."""
        filter_fields = ("region", "start", "end", "patients_only", "one_way_only")
        names = (*filter_fields, "drop_any_hold", "keep_handovers")
        return {name: str(getattr(self, name)) for name in names}

    def estimate_rules(self) -> dict[str, object]:
        """Return the settings that affect id-based estimates, excluding the date range."""
        rules = {
            k: value
            for k, value in self.trip_rules().items()
            if k not in ("start", "end")
        }
        return rules | {
            "min_trips": self.min_trips,
            "same_dept_minutes": float(self.same_dept_minutes),
            "directed": self.directed,
        }


BY_ID = Settings()
"""Default settings for jobs that look up departments by location id."""

BY_NAME = Settings(end=date(2018, 3, 1), same_dept_minutes=8.0)
"""Default settings for jobs that look up departments by location name."""
