"""A merge-on-read table with one row per key that supports upserts and deletes.

A merge writes only the changed rows, which are applied to a base table at read time, so a small
batch does not rewrite a large table. The change with the highest `order` value wins, and deletes
are kept as tombstones. Late, out-of-order and duplicate changes are therefore safe, and an
interrupted merge can be retried.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbline.functions.columns import column
from plumbline.operators.grouping import join_null_safe, latest_per_key
from plumbline.sources.store import Store


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table saved under `name` in a store.

    `deleted` names the boolean column that marks a change as a delete. After `max_change_sets`
    merges, the change sets are compacted into one. Once its row count reaches `base_share` of the
    base's, it is compacted into the base. This keeps merge and read costs from growing over time.
    """

    store: Store
    name: str
    key: Sequence[str]
    order: Sequence[str]
    deleted: str | None = None
    max_change_sets: int = 16
    base_share: float = 0.1

    @property
    def _base(self) -> str:
        return f"{self.name}/base"

    @property
    def _changes(self) -> str:
        return f"{self.name}/changes"

    def load_once(self, build: Callable[[], DataFrame]) -> None:
        """Write the initial base if missing. Call before any merge; changes override these rows."""
        self.store.cached(self._base, build)

    def exists(self) -> bool:
        """Return whether an initial load or a merge has been committed."""
        return self.store.has(self._changes) or self.store.has(self._base)

    def merge(self, changes: DataFrame) -> None:
        """Apply a change set atomically."""
        change_paths = (
            self.store.paths(self._changes) if self.store.has(self._changes) else []
        )
        if len(change_paths) < self.max_change_sets:
            self.store.append(self._changes, self._latest(changes))
            return
        all_changes = self.store.read(self._changes).unionByName(changes)
        compacted_df = self.store.write(self._changes, self._latest(all_changes))
        base_count = (
            self.store.read(self._base).count() if self.store.has(self._base) else 0
        )
        if compacted_df.count() >= self.base_share * base_count:
            # Both tables hold the changes between these writes; reapplying them is idempotent.
            self.store.write(self._base, self._over_base(compacted_df))
            self.store.write(self._changes, compacted_df.limit(0))

    def read(self) -> DataFrame:
        """Return the current rows. The `order` columns are null for rows that never changed."""
        if not self.store.has(self._changes):
            df = self.store.read(self._base)
        else:
            # Snapshot the changes before the base so a concurrent compaction cannot lose any.
            changes, n_change_sets = self.store.snapshot(self._changes)
            df = self._over_base(
                self._latest(changes) if n_change_sets > 1 else changes
            )
        if self.deleted not in df.columns:
            return df
        return df.where(~column(self.deleted).eqNullSafe(True)).drop(self.deleted)

    def _over_base(self, changes: DataFrame) -> DataFrame:
        """Apply changes to the base, keeping tombstones. Expects at most one change per key."""
        if not self.store.has(self._base):
            return changes
        base_df = self.store.read(self._base)
        unmatched_df = join_null_safe(base_df, changes, self.key, "left_anti")
        if set(self.order) <= set(base_df.columns):
            # The base contains compacted changes, which a stale, late change must not overwrite.
            matched_df = join_null_safe(base_df, changes, self.key, "left_semi")
            changes = self._latest(
                matched_df.unionByName(changes, allowMissingColumns=True)
            )
        return unmatched_df.unionByName(changes, allowMissingColumns=True)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.key, self.order)
