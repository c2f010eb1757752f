"""A manifest-based store of Parquet tables with atomic multi-table commits."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from needscope.runtime import run_concurrently
from needscope.sources.files import FileSystemClient

MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class UpsertSpec:
    """Rules for merging rows that share a ``key``, which must not be null.

    Values come from the latest row by ``newest_by``, except for columns with a SQL aggregate in ``combine``.
    Re-aggregating partial results of these aggregates must give the same value as aggregating all rows at once.
    """

    key: str
    newest_by: Sequence[str]
    combine: Mapping[str, str] = field(default_factory=dict)

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to one merged row per key, keeping the same columns."""
        value_columns = [
            name for name in df.columns if name != self.key and name not in self.combine
        ]
        latest_values = F.max_by(
            F.struct(*value_columns), F.struct(*self.newest_by)
        ).alias("newest")
        agg_exprs = (
            F.expr(aggregate).alias(name) for name, aggregate in self.combine.items()
        )
        return (
            df.groupBy(self.key)
            .agg(latest_values, *agg_exprs)
            .select("*", "newest.*")
            .select(*df.columns)
        )


class TableStore:
    """A directory of named tables, with a manifest that lists each table's Parquet paths.

    Writes go to new subdirectories and become visible to other readers only when ``commit`` replaces the
    manifest. A failed job therefore leaves the previous tables intact, and rerunning it creates no duplicates.
    ``progress`` is committed with the tables and lets a job track which inputs it has already processed.

    Files are never deleted, so readers of an earlier commit can finish. The ``superseded`` files
    can be cleaned up whenever no job is writing. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._files = FileSystemClient(spark)
        self._manifest = f"{self._folder}/{MANIFEST_FILE}"
        manifest = (
            json.loads(self._files.read_text(self._manifest))
            if self._files.exists(self._manifest)
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.progress: dict[str, Any] = manifest.get("progress", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def paths(self, name: str) -> list[str]:
        """Return the Parquet files and directories that make up a table."""
        entry = self._entry(name)
        return [
            f"{self._folder}/{path}"
            for path in (*entry["paths"], *entry.get("changes", ()))
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table as last committed, including any uncommitted changes made through this instance."""
        base_df = self.settled(name)
        if not self.has_changes(name):
            return base_df
        upsert_spec = UpsertSpec(**self._tables[name]["upsert"])
        changes_df = self._read(name, "changes")
        keys_df = changes_df.select(upsert_spec.key)
        # Use the same filter for both joins so they reuse one shuffle when the keys are too large to broadcast.
        base_df = base_df.filter(F.col(upsert_spec.key).isNotNull())
        merged_df = upsert_spec.resolve(
            base_df.join(keys_df, upsert_spec.key, "left_semi").unionByName(changes_df)
        )
        return (
            base_df.join(keys_df, upsert_spec.key, "left_anti")
            .unionByName(merged_df)
            .select(*changes_df.columns)
        )

    def settled(self, name: str) -> DataFrame:
        """Read only a table's base files, excluding upserts since the last compaction."""
        return self._read(name, "paths")

    def has_changes(self, name: str) -> bool:
        """Return whether a table has uncompacted upserts that must be merged on read."""
        return bool(self._tables.get(name, {}).get("changes"))

    def create(self, name: str, schema: str) -> None:
        """Create and commit an empty table if it does not already exist."""
        if name not in self:
            self._tables[name] = {"schema": schema, "paths": []}
            self.commit()

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self._tables[name] = {
            "schema": df.schema.toDDL(),
            "paths": [self._write(name, df)],
        }

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self._spark,
            [partial(self.replace, name, df) for name, df in tables.items()],
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating the table if needed."""
        path = self._write(name, df)
        self._tables.setdefault(name, {"schema": df.schema.toDDL(), "paths": []})[
            "paths"
        ].append(path)

    def merge(self, name: str, changes_df: DataFrame, upsert_spec: UpsertSpec) -> None:
        """Upsert ``changes_df`` by writing one row per changed key, without reading or rewriting existing rows.

        Changes are merged on read, so read cost grows as they accumulate until ``compact`` is run.
        """
        entry = self._tables.setdefault(
            name, {"schema": changes_df.schema.toDDL(), "paths": []}
        )
        path = self._write(name, upsert_spec.resolve(changes_df))
        entry.update(
            upsert=asdict(upsert_spec), changes=[*entry.get("changes", ()), path]
        )

    def compact(self) -> None:
        """Rewrite each table with uncompacted upserts or multiple data paths into a single path, then commit."""
        tables_to_compact = [
            name
            for name in self._tables
            if self.has_changes(name) or len(self.paths(name)) > 1
        ]
        self.replace_all({name: self.read(name) for name in tables_to_compact})
        self.commit()

    def commit(self, **progress: Any) -> None:
        """Atomically publish all changes since the last commit, together with updates to ``progress``."""
        self.progress.update(progress)
        manifest = {"progress": self.progress, "tables": self._tables}
        self._files.write_text(
            self._manifest, json.dumps(manifest, indent=2, sort_keys=True)
        )

    def superseded(self) -> list[str]:
        """Return unreferenced data files left by earlier commits or by writes that were never committed."""
        unreferenced_files = []
        for name in self._tables:
            reader = self._spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            all_files = reader.load(f"{self._folder}/{name}").inputFiles()
            unreferenced_files += set(all_files) - set(self.read(name).inputFiles())
        return sorted(unreferenced_files)

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(f"{self._folder} has no table {name}")
        return self._tables[name]

    def _read(self, name: str, paths_key: str) -> DataFrame:
        entry = self._entry(name)
        return self._spark.read.schema(entry["schema"]).parquet(
            *(f"{self._folder}/{path}" for path in entry[paths_key])
        )

    def _write(self, name: str, df: DataFrame) -> str:
        path = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{path}")
        return path
