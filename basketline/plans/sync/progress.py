"""Track which runs a load has yet to apply, including late and partially delivered input."""

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime

from basketline.sources.store import Store

log = logging.getLogger(__name__)


class MissingHistoryError(RuntimeError):
    """Raised when late input requires a reload but the earlier input is no longer available."""


class Progress:
    """Compare landed and applied row counts, per run and source, for the load ``name``.

    Merges depend on run order, so new rows for the last applied run or any earlier one are
    ``late`` and require a full reload. Otherwise the load continues incrementally ``after`` the
    last applied run, and applied runs may have been archived, provided each was archived in full.
    """

    def __init__(
        self, store: Store, name: str, **landed_counts: Mapping[datetime, int]
    ):
        self._store, self._name = store, name
        self._applied = {
            (datetime.fromisoformat(run), source): count
            for run, source, count in store.progress.get(name, [])
        }
        self._landed = {
            (run, source): count
            for source, run_counts in landed_counts.items()
            for run, count in run_counts.items()
        }
        # A lower count is also a change: the rows may be late arrivals for an archived run.
        changed_runs = [
            key[0]
            for key, count in self._landed.items()
            if count != self._applied.get(key)
        ]
        self._last = max((run for run, _ in self._applied), default=None)
        self.pending = bool(changed_runs)
        self.late = self.has_passed(changed_runs)

    def has_passed(self, runs: Iterable[datetime]) -> bool:
        """Return whether any of ``runs`` is at or before the last applied run."""
        return self._last is not None and any(run <= self._last for run in runs)

    def after(self) -> datetime | None:
        """Return the run to resume after, or ``None`` for a full load into empty tables."""
        if not self.late:
            return self._last
        for (run, source), count in self._applied.items():
            if self._landed.get((run, source), 0) < count:
                raise MissingHistoryError(
                    f"{self._name} has late input; restore the {source} of the run at {run}."
                )
        log.warning("%s has late input and is loaded anew", self._name)
        return None

    def record(self) -> None:
        """Mark all landed rows as applied. Takes effect on the store's next commit."""
        applied_counts = sorted((self._applied | self._landed).items())
        self._store.progress[self._name] = [
            [run.isoformat(), source, count] for (run, source), count in applied_counts
        ]
