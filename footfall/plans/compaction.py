"""Compaction of the small files left by frequent appends."""

from __future__ import annotations

from collections import Counter

from footfall.incremental.state import get_min_consumed_commit
from footfall.sources.store import Store


def compact(store: Store) -> None:
    """Rewrite each table's appended folders by partition and merge partitions that span multiple folders.

    Row contents are unchanged. Skips rows not yet consumed by an incremental refresh, adopted files, and
    partitions that are already in a single folder.
    """
    with store.change() as transaction:
        for table in transaction.before.tables.values():
            consumed_commit = get_min_consumed_commit(transaction.before, table)
            eligible_folders = [
                f
                for f in transaction.before.folders_of(table)
                if f.last_commit <= consumed_commit and not f.adopted
            ]
            folder_counts = Counter(folder.partition for folder in eligible_folders)
            to_compact = [
                f
                for f in eligible_folders
                if folder_counts[f.partition] > 1
                or table.partition_by
                and not f.partition
            ]
            if to_compact:
                transaction.merge(table, to_compact)


def find_unreferenced_folders(store: Store) -> list[str]:
    """List superseded or uncommitted folders. They are safe to delete once all currently running jobs have finished."""
    snapshot = store.snapshot()
    referenced_paths = set(map(snapshot.path_of, snapshot.folders))
    partition_parents = {
        snapshot.path_of(folder).rpartition("/")[0]
        for folder in snapshot.folders
        if folder.partition
    }
    existing_paths = store.files.matches(f"{store.location}/*/part=*")
    existing_paths += [
        path
        for folder in partition_parents
        for path in store.files.matches(f"{folder}/slice=*")
    ]
    return sorted(set(existing_paths) - referenced_paths - partition_parents)
