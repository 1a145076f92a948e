"""Job configuration."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta


@dataclass(frozen=True)
class Source:
    """Location and format of an input table, overriding the default ``<data_dir>/<name>.parquet``.

    ``kind`` is a file format, ``"table"`` for a catalog table, or ``"raw"`` for a folder of
    raw CSV files (broadcast logs and legacy logs only). CSV files may use a custom
    ``separator``; without a ``header``, their columns must be in schema order.
    """

    kind: str
    location: str
    separator: str = ","
    header: bool = True


@dataclass(frozen=True)
class Settings:
    """Options shared by all jobs.

    Attributes:
        run_date: Logical date of the run. Earlier days are processed once their logs have arrived.
        redo_days: Completed days to reprocess because their logs were corrected or received late data.
        output_dir: Root folder of the output tables. If unset, a job writes to a new scratch
            folder that exists for the lifetime of the Spark application.
        report_database: Catalog database of the report tables. The default name is derived from the
            output folder, which isolates trial runs from each other.
        sources: Overrides for input tables that are not read from the data folder.
        home_team: The team whose matches draw the domestic audience.
        utc_offset: UTC offset of broadcast log timestamps and local calendar days.
        history_start: Start date of the subscriber and registration time series.
        density_baseline_day: The baseline match day that density classes are checked against.
        untypical_days: Match days to exclude when estimating cohort shares and density classes.
        peer_tournament: Tournament whose matches without the home team set the floor for engagement estimates.
        control_carrier: The control group's carrier, whose customers already watch for free.
        retention: Fraction of the audience retained during a break.
        viewer_uplift: Multiplier for the daily viewers used in a match forecast.
        train_on_home_tours: Whether to add the home team's tours to the training table in addition to focal seasons.
        tree_counts, tree_depths, learning_rates: Hyperparameter grid for the boosted-tree search.
        landmark_tournament: Tournament whose home-team matches are heavily upweighted in boosted-tree training.
        tier_overrides: Team tier overrides for the boosted-tree models, keyed by ``(date, team)``.
        files_per_batch: Maximum number of input files per streaming micro-batch.
        poll_interval: How often a streaming job polls for new files, such as ``"1 minute"``.
            If unset, the job stops after processing all available files.
    """

    run_date: date = date(2024, 7, 1)
    redo_days: Collection[date] = ()
    output_dir: str | None = None
    report_database: str | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)
    home_team: str = "arvenia"
    utc_offset: timedelta = timedelta(hours=5, minutes=30)
    history_start: date = date(2023, 1, 1)
    density_baseline_day: date = date(2023, 11, 12)
    untypical_days: Collection[date] = ()
    peer_tournament: str = "meridian world cup"
    control_carrier: str = "zuvo"
    retention: float = 1.0
    viewer_uplift: float = 1.0
    train_on_home_tours: bool = False
    tree_counts: Collection[int] = range(1, 98, 4)
    tree_depths: Collection[int] = (1, 3, 5, 7)
    learning_rates: Collection[float] = (0.05, 0.1, 0.2)
    landmark_tournament: str = "meridian world cup 2019"
    tier_overrides: Mapping[tuple[date, str], str] = field(default_factory=dict)
    files_per_batch: int = 1000
    poll_interval: str | None = None

    @property
    def yesterday(self) -> date:
        return self.run_date - timedelta(days=1)


DEFAULT_SETTINGS = Settings()
