"""Input and output paths for a run, under a single base directory."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

RUN_DATE_FORMAT = "%Y%m%d"

# Path templates for the extracts that upstream systems deliver for each run date.
EXTRACT_PATHS = {
    "usage_log": "input/{date}/FCS_{date}.csv",
    "topic_catalog": "input/{date}/RL_{date}.csv",
    "item_topic": "input/{date}/DC_{date}.csv",
    "taken_log": "input/{date}/FLS_{date}.csv",
    "user_profile": "input/{date}/DM_{date}.csv",
    "segment_map": "output/segment/{date}/user_seg_result_{date}.csv",
}
# Extracts with free-text columns, whose quoted values may contain line breaks.
MULTI_LINE_EXTRACTS = ("user_profile", "topic_catalog")


def run_date_after(start_date: date) -> str:
    """Return the run date for a job started on ``start_date``, which is the following day."""
    return (start_date + timedelta(days=1)).strftime(RUN_DATE_FORMAT)


@dataclass(frozen=True)
class RunFolders:
    """Paths for one run date, given as yyyyMMdd. ``base`` may be on any Hadoop file system.

    ``multi_line`` lists the extracts whose records may span multiple lines.
    """

    base: str
    run_date: str
    multi_line: tuple[str, ...] = MULTI_LINE_EXTRACTS

    def __post_init__(self) -> None:
        if not self.base:
            raise ValueError("The base folder must not be empty")
        parsed = datetime.strptime(self.run_date, RUN_DATE_FORMAT)
        if parsed.strftime(RUN_DATE_FORMAT) != self.run_date:
            raise ValueError(
                f"The run date must be written as yyyyMMdd, got {self.run_date!r}"
            )

    def extract(self, table: str) -> str:
        """Return the path of the CSV file, or directory of CSV files, for ``table``."""
        return self._path(EXTRACT_PATHS[table])

    @property
    def lists(self) -> str:
        return self._path("output/{date}/lists")

    @property
    def run_log(self) -> str:
        return self._path("log/{date}")

    @property
    def models(self) -> str:
        return self._path("models/{date}")

    @property
    def ratings(self) -> str:
        return self._path("ratings/{date}")

    @property
    def dense_ids(self) -> str:
        return self._path("dense_ids/{date}")

    @property
    def validated(self) -> str:
        return self._path("validated/{date}")

    @property
    def quarantine(self) -> str:
        return self._path("quarantine/{date}")

    @property
    def damaged_lines(self) -> str:
        return self._path("damaged_lines/{date}")

    def intake(self, table: str) -> str:
        """Return the output path for the accepted rows and quarantined lines of ``table``."""
        return self._path(f"intake/{{date}}/{table}")

    def _path(self, template: str) -> str:
        return f"{self.base.rstrip('/')}/{template.format(date=self.run_date)}"
