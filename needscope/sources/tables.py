"""Access the registry tables in a directory, regardless of storage format."""

import json
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from needscope.runtime import run_concurrently, ensure_min_parallelism, new_work_dir
from needscope.schema import FACT_TABLE, STAR_TABLES, TABLE_SCHEMAS, Vocabulary
from needscope.sources.csv_tables import read_csv, write_csv
from needscope.sources.files import FileSystemClient
from needscope.sources.store import TableStore

# Maximum uncompressed size of a broadcast table, and the Spark config key that overrides it.
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
BROADCAST_SETTING = "spark.needscope.broadcastBytes"

# Approximate ratio of plain-text size to Parquet or compressed CSV size for these tables.
_COMPRESSION_RATIO = 8

VOCABULARY_FILE = "vocabulary.json"


class TableCatalog:
    """A directory of tables, each stored as ``NAME.parquet``, as ``NAME.csv`` or in a ``TableStore``.

    A store committed with ``extends`` inherits any missing tables and vocabulary from that directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._broadcast_bytes = int(
            spark.conf.get(BROADCAST_SETTING, str(BROADCAST_THRESHOLD_BYTES))
        )
        self._files = FileSystemClient(spark)
        self._found: dict[str, str | None] = {}
        self._checked: set[str] = set()

    @cached_property
    def location(self) -> str:
        """The absolute path of the directory, used by stores that reference it through ``extends``."""
        return self._files.absolute(self._folder)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The registry's labels, or the defaults if it defines none."""
        if self._files.exists(path := f"{self._folder}/{VOCABULARY_FILE}"):
            return Vocabulary(**json.loads(self._files.read_text(path)))
        return self._extended.vocabulary if self._extended else Vocabulary()

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raises if the table or any of its columns is missing."""
        return (
            self._home(name)._store.read(name)
            if self.has_changes(name)
            else self.scan(name)
        )

    def scan(self, name: str) -> DataFrame:
        """Scan a table's base files without applying uncompacted upserts (see ``has_changes``)."""
        catalog = self._home(name)
        match catalog._file(name):
            case None:
                return catalog._store.settled(name)
            case path if path.endswith(".csv"):
                return read_csv(self.spark, path, TABLE_SCHEMAS[name])
            case path:
                return self._parquet(path, name)

    def has_changes(self, name: str) -> bool:
        """Return whether a table has upserts that have not been compacted yet."""
        catalog = self._home(name)
        return not catalog._file(name) and catalog._store.has_changes(name)

    def require_star(self) -> None:
        """Validate the star schema, failing fast with the name of a missing table or column."""
        run_concurrently(self.spark, [partial(self.scan, name) for name in STAR_TABLES])

    def paths(self, name: str) -> list[str]:
        """Return the files and directories that make up a table."""
        catalog = self._home(name)
        return [path] if (path := catalog._file(name)) else catalog._store.paths(name)

    def plain_bytes(self, name: str) -> int:
        """Estimate a table's uncompressed size from its file sizes."""
        paths = self.paths(name)
        is_plain_csv = all(
            path.endswith(".csv") and self._files.first_file(path).endswith(".csv")
            for path in paths
        )
        return sum(map(self._files.size, paths)) * (
            1 if is_plain_csv else _COMPRESSION_RATIO
        )

    def is_small(self, name: str) -> bool:
        """Return whether a table is small enough to broadcast."""
        return self.plain_bytes(name) <= self._broadcast_bytes

    def lookup(self, name: str) -> DataFrame:
        """Read a table with a join hint: broadcast if its files are small enough, otherwise sort-merge.

        Spark's own size estimate is not used because it treats millions of highly compressed keys as small.
        """
        return self.read(name).hint("broadcast" if self.is_small(name) else "merge")

    def export_csv(self, folder: str) -> None:
        """Export the star schema tables to a new directory in their delivery format, ``NAME.csv``."""
        self.require_star()
        tables = {name: self.read(name) for name in STAR_TABLES}
        tables |= {
            name: ensure_min_parallelism(tables[name])
            for name in (FACT_TABLE, "dim_person")
        }
        write_tasks = [
            partial(write_csv, df, f"{folder}/{name}.csv")
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)

    def columnar_star(self) -> str:
        """Return a directory containing the whole star schema as Parquet, for jobs that scan it repeatedly.

        This is the catalog's own directory unless some tables are CSV, in which case the tables are
        converted once into the shared work directory.
        """
        self.require_star()
        if not any(
            self._files.exists(f"{self._folder}/{name}.csv") for name in STAR_TABLES
        ):
            return self._folder
        work_dir = new_work_dir(self.spark, "columnar")
        write_tasks = [
            partial(self.read(name).write.parquet, f"{work_dir}/{name}.parquet")
            for name in STAR_TABLES
        ]
        run_concurrently(self.spark, write_tasks)
        return work_dir

    @cached_property
    def _store(self) -> TableStore:
        return TableStore(self.spark, self._folder)

    @cached_property
    def _extended(self) -> Self | None:
        base_dir = self._store.progress.get("extends", self.location)
        return None if base_dir == self.location else type(self)(self.spark, base_dir)

    def _file(self, name: str) -> str | None:
        if name not in self._found:
            candidates = (
                f"{self._folder}/{name}.{suffix}" for suffix in ("parquet", "csv")
            )
            self._found[name] = next(filter(self._files.exists, candidates), None)
        return self._found[name]

    def _home(self, name: str) -> Self:
        if self._file(name) or name in self._store:
            return self
        if self._extended:
            return self._extended._home(name)
        raise FileNotFoundError(
            f"Table {name} is missing: {self._folder} has neither {name}.parquet nor {name}.csv"
        )

    def _parquet(self, path: str, name: str) -> DataFrame:
        """Read Parquet and validate the first file's columns, since Spark reads missing columns as nulls."""
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        if name not in self._checked and len(files := df._jdf.inputFiles()):
            file_columns = {
                column.lower() for column in self._files.parquet_columns(files[0])
            }
            if missing := [
                column
                for column in TABLE_SCHEMAS[name].names
                if column not in file_columns
            ]:
                raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
            self._checked.add(name)
        return df
