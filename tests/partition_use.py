"""Track which shards of a persisted table a batch reads and rewrites."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from tideloom.sources.store import PartitionedTable

_SHARD = re.compile(r"/part=(?:[0-9-]+_)?([0-9]+)(?:/|$)")


@contextmanager
def shards_used(
    table_folder: Path, but_for: PartitionedTable | None = None
) -> Iterator[tuple[set[str], set[str]]]:
    """Yield the shards read (excluding reads of table ``but_for``) and the shards rewritten (populated on exit)."""
    read_shards = set()
    rewritten_shards = set()
    files_before = set(table_folder.rglob("*.parquet"))
    original_read_folders = PartitionedTable.read_folders

    def record_and_read(table, folders):
        if table is not but_for:
            read_shards.update(
                shard for folder in folders for shard in _SHARD.findall(folder.path)
            )
        return original_read_folders(table, folders)

    with patch.object(PartitionedTable, "read_folders", record_and_read):
        yield read_shards, rewritten_shards
    changed_files = files_before ^ set(table_folder.rglob("*.parquet"))
    rewritten_shards.update(
        shard for file in changed_files for shard in _SHARD.findall(str(file))
    )
