"""A journal that compacts its batches to keep reads cheap as they accumulate."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideloom.sources.folders import Folder
from tideloom.sources.store import PartitionedTable

# Batch ID of a table's initial load. It is never compacted, so reloading overwrites it.
INITIAL = "initial"

_COMPACTION_MARKER = "_FOLDED"
_FIRST_SLOT, _SECOND_SLOT = "folded-a", "folded-b"


class FoldingJournal(PartitionedTable):
    """A journal that compacts a partition's numbered batches into one folder once it exceeds ``max_folders``.

    A marker file in the partition records that folder and the last batch it includes. Compaction alternates between
    two slots and writes the marker last, so an interrupted compaction leaves the previous state valid.
    """

    max_folders = 16

    def _folded(self, partition: str) -> tuple[str | None, int]:
        marker = self.folder_of(partition).read_note(_COMPACTION_MARKER) or ""
        last_batch_id, _, slot = marker.partition(" ")
        return (
            (slot, int(last_batch_id))
            if slot in (_FIRST_SLOT, _SECOND_SLOT)
            else (None, -1)
        )

    def _in_force(self, partition: str) -> list[str]:
        slot, last_compacted = self._folded(partition)
        batches = self.batches(partition)
        return [
            batch
            for batch in batches
            if batch in (slot, INITIAL)
            or batch.isdigit()
            and int(batch) > last_compacted
        ]

    def folders_to_read(self, partition: str) -> list[Folder]:
        return [
            self.folder_of(partition) / f"batch={batch}"
            for batch in self._in_force(partition)
        ]

    def fold_crowded(
        self,
        partitions: Iterable[str],
        last_batch_id: int,
        compact: Callable[[DataFrame], DataFrame],
    ) -> None:
        compactable = {
            label: set(self._in_force(label)) - {INITIAL} for label in partitions
        }
        to_compact = [
            label
            for label, batches in compactable.items()
            if len(batches) > self.max_folders
        ]
        if not to_compact:
            return
        target_slots = {
            label: (
                _SECOND_SLOT if self._folded(label)[0] == _FIRST_SLOT else _FIRST_SLOT
            )
            for label in to_compact
        }
        slot_map = F.map_from_arrays(
            F.lit(to_compact), F.lit(list(target_slots.values()))
        )
        folders = [
            self.folder_of(label) / f"batch={batch}"
            for label in to_compact
            for batch in compactable[label]
        ]
        self.write(
            compact(self.read_folders(folders)),
            batch=slot_map[F.expr(self.partitioning)],
        )
        for label, slot in target_slots.items():
            self.folder_of(label).write_note(
                _COMPACTION_MARKER, f"{last_batch_id} {slot}"
            )
