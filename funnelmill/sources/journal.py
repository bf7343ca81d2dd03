"""A write-ahead journal that tracks unfinished table writes so that the next job can complete or retry them."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from funnelmill.operators.batches import Batch
from funnelmill.sources.storage import Location

_MANIFEST_FILE = "batches.json"


class JournalEntry(NamedTuple):
    """A write to ``batches``. ``folder`` holds any data that was staged before the table was modified."""

    folder: Location
    batches: Sequence[Batch]


@dataclass(frozen=True)
class Journal:
    """A journal with one staging directory per in-progress or interrupted write."""

    root: Location

    @contextmanager
    def folder(self) -> Iterator[Location]:
        """Yield a staging directory for one write. It is removed on success and kept on failure."""
        staging_dir = self.root.new_scratch()
        yield staging_dir
        staging_dir.remove()

    def note(self, entry: JournalEntry) -> None:
        """Mark the batches of ``entry`` as pending. They may be inconsistent until the write completes."""
        (entry.folder / _MANIFEST_FILE).save(list(entry.batches))

    def unfinished(self) -> list[JournalEntry]:
        """Return the entries that still have pending batches."""
        entry_dirs = (self.root / name for name in self.root.names())
        entries = (
            JournalEntry(
                entry_dir, list(map(tuple, (entry_dir / _MANIFEST_FILE).load([])))
            )
            for entry_dir in entry_dirs
        )
        return [entry for entry in entries if entry.batches]

    def settle(self, batches: Collection[Batch]) -> None:
        """Mark ``batches`` as complete by removing them from every unfinished entry."""
        for entry in self.unfinished():
            if set(entry.batches) & set(batches):
                self.note(
                    JournalEntry(
                        entry.folder, sorted(set(entry.batches) - set(batches))
                    )
                )
