"""Crash-safe table and partition overwrites that always leave the old or new data available.

New files are written to a staging folder. Once the write completes, each folder is swapped in and
given a commit marker. An interrupted swap is recovered by the table's next write; until then,
readers load the missing folders from staging.

The library deletes only data written by the current application. Replaced folders from earlier
runs are archived under ``_replaced`` in the warehouse, for their owner to restore or expire.
"""

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources import folders

MARKER = "_COMMITTED"
SWAPS_AT_ONCE = 8
_THIS_RUN = uuid4().hex


def read_commit_metadata(spark: SparkSession, folder: str) -> dict | None:
    """Return the commit metadata for ``folder``, or None if it has not been committed."""
    text = folders.read_text(spark, f"{folder}/{MARKER}")
    return json.loads(text) if text else None


@dataclass(frozen=True)
class Staging:
    """A staged write to the table at ``root``/``table``."""

    spark: SparkSession
    root: str
    table: str
    name: str

    @classmethod
    def begin(cls, spark: SparkSession, root: str, table: str) -> "Staging":
        """Create the staging folder for a new write."""
        timestamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        staging = cls(spark, root, table, f"{timestamp}-{uuid4().hex[:12]}")
        folders.create_temp_folder(spark, staging._folder)
        return staging

    @classmethod
    def unfinished(
        cls, spark: SparkSession, root: str, table: str
    ) -> Iterator["Staging"]:
        """Yield writes that are fully staged but not yet fully committed."""
        for name in folders.list_folder(spark, f"{root}/_staging/{table}"):
            staging = cls(spark, root, table, name)
            if staging._plan():
                yield staging

    @property
    def path(self) -> str:
        """The folder for staged data files, with the same layout as the table."""
        return f"{self._folder}/rows"

    def publish(self, parts: list[str], facts: dict) -> None:
        """Commit the staged ``parts``, recording ``facts`` as commit metadata.

        Each part is a partition subpath such as ``/day=1``, or "" for the whole table.
        """
        manifest = {"parts": parts, "facts": facts | {"run": _THIS_RUN}}
        folders.cancel_delete_on_exit(self.spark, self._folder)
        folders.write_text(self.spark, f"{self._folder}/_READY", json.dumps(manifest))
        self.finish()

    def in_transit(self) -> list[str]:
        """Return the staged folders pending commit whose targets are missing from the table."""
        return [
            f"{self.path}{subpath}"
            for subpath in (self._plan() or {"parts": []})["parts"]
            if self._waits(subpath)
            and not folders.exists(self.spark, self._target(subpath))
        ]

    def finish(self) -> None:
        """Swap in any remaining staged folders, then clean up the staging folder."""
        manifest = self._plan()

        def swap_batch(parts: list[str]) -> None:
            for subpath in parts:
                self._swap(subpath, manifest["facts"])

        batches = filter(
            None, (manifest["parts"][i::SWAPS_AT_ONCE] for i in range(SWAPS_AT_ONCE))
        )
        run_concurrently(self.spark, *(partial(swap_batch, batch) for batch in batches))
        self._set_aside(self._folder, manifest["facts"], "/_staging")

    def _swap(self, subpath: str, facts: dict) -> None:
        target = self._target(subpath)
        if self._waits(subpath):
            if folders.exists(self.spark, target):
                self._set_aside(
                    target, read_commit_metadata(self.spark, target) or {}, subpath
                )
            folders.move(self.spark, f"{self.path}{subpath}", target)
        folders.write_text(self.spark, f"{target}/{MARKER}", json.dumps(facts))

    def _set_aside(self, folder: str, facts: dict, subpath: str) -> None:
        if facts.get("run") == _THIS_RUN:
            folders.delete_owned_folder(self.spark, folder)
        else:
            archive_path = f"{self.root}/_replaced/{self.table}/{self.name}{subpath}"
            folders.move(self.spark, folder, archive_path)

    def _plan(self) -> dict | None:
        return json.loads(
            folders.read_text(self.spark, f"{self._folder}/_READY") or "null"
        )

    def _waits(self, subpath: str) -> bool:
        return folders.exists(self.spark, f"{self.path}{subpath}")

    def _target(self, subpath: str) -> str:
        return f"{self.root}/{self.table}{subpath}"

    @property
    def _folder(self) -> str:
        return f"{self.root}/_staging/{self.table}/{self.name}"
