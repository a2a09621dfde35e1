"""Batch job run tracking. Every write carries its run's tag, so an interrupted run can be retried idempotently."""

from collections.abc import Iterator
from dataclasses import dataclass

from tracklake.functions.paths import current_path_timestamp
from tracklake.logs import logger
from tracklake.sources.folder import Folder


@dataclass(frozen=True)
class Run:
    job: str
    stamp: str

    @property
    def tag(self) -> str:
        return f"{self.job}-{self.stamp}"


class RunLog:
    """Tracks a job's started and finished runs using empty marker directories. Runs must not overlap."""

    def __init__(self, folder: Folder, job: str):
        self._folder = folder
        self._job = job

    def due(self) -> Iterator[Run]:
        """Yield any unfinished runs, then a new run with a timestamp later than all previous ones."""
        started = self._stamps("begun")
        finished = self._stamps("finished")
        for timestamp in sorted(started - finished):
            logger.warning(
                "resuming the %s run of %s, which did not finish", self._job, timestamp
            )
            yield Run(self._job, timestamp)

        run = Run(self._job, current_path_timestamp(after=max(started, default=None)))
        self._mark("begun", run)
        yield run

    def finish(self, run: Run) -> None:
        self._mark("finished", run)

    def _stamps(self, state: str) -> set[str]:
        return set(self._folder.names(f"_runs/{self._job}/{state}/*"))

    def _mark(self, state: str, run: Run) -> None:
        self._folder.create(f"_runs/{self._job}/{state}/{run.stamp}")
