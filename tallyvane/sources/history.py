"""A versioned copy-on-write Parquet table, in which a change rewrites only the affected files.

Each version is a ``version=<n>`` directory containing its new data files, its change log, and a
manifest listing all of its files, most of which live in older directories. The manifest is written
last and directories without one are ignored, so a failure leaves either the old or the new version.
Files are immutable and never deleted. Concurrent writers are not supported.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from tallyvane.sources.storage import ensure_checkpoint_dir, list_committed_versions

# Metadata column on the rows passed to a change: each row's source file and original values.
STORED_COLUMN = "_stored"


@dataclass(frozen=True)
class Update:
    """A change whose ``rows`` function takes the table and returns the updated rows.

    Omitted rows are left unchanged, and new values are cast to the existing column types.
    """

    name: str
    rows: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Delete:
    """A change whose ``rows`` function takes the table and returns the rows to delete."""

    name: str
    rows: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version: its change name, schema and relative data file paths."""

    change: str | None
    schema: StructType
    files: list[str]


class TableHistory:
    """A versioned table stored in a directory. The ``key`` column must be unique and non-null."""

    def __init__(self, spark: SparkSession, table_dir: str, key: str):
        self.spark = spark
        self.table_dir = table_dir
        self.key = key

    def versions(self) -> list[int]:
        return list_committed_versions(self.spark, self.table_dir, "manifest")

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest of a version, defaulting to the latest."""
        versions = self.versions()
        version = max(versions, default=None) if version is None else version
        if version not in versions:
            raise ValueError(f"{self.table_dir} has no version {version}")
        manifest_df = self.spark.read.parquet(
            f"{self.table_dir}/version={version}/manifest"
        )
        change_name, schema_json, files = manifest_df.first()
        return Manifest(
            change_name, StructType.fromJson(json.loads(schema_json)), files
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        manifest = self.manifest(version)
        return self._read_files(manifest.files, manifest.schema)

    def change_log(self) -> DataFrame:
        """Return the row-level change log, with ``change`` set to 'before', 'after' or 'deleted'.

        Replaying the log on version 0 in ``version`` order reproduces each later version.
        """
        schema = StructType().add("version", "integer").add("change", "string")
        schema = StructType([*schema, *self.manifest().schema])
        log_dirs = [
            f"{self.table_dir}/version={version}/log" for version in self.versions()[1:]
        ]
        return self.spark.read.schema(schema).parquet(*log_dirs)

    def create(self, df: DataFrame, rows_per_file: int) -> None:
        """Write version 0. Smaller files reduce write amplification for selective changes."""
        if self.versions():
            raise ValueError(f"{self.table_dir} holds a table already")
        files = self._write_files(df, 0, math.ceil(df.count() / rows_per_file))
        self._commit(0, Manifest(None, df.schema, files))

    def apply(self, change: Update | Delete) -> None:
        """Apply a change and commit a new version, even if the change is a no-op.

        Rows that are unchanged under null-safe equality are not logged and do not trigger a
        file rewrite.
        """
        ensure_checkpoint_dir(self.spark)
        base = self.manifest()
        version = self.versions()[-1] + 1
        columns = base.schema.fieldNames()
        metadata = struct(col("_metadata.file_name"), struct(*columns).alias("before"))
        df = change.rows(
            self._read_files(base.files, base.schema).withColumn(
                STORED_COLUMN, metadata
            )
        )
        if STORED_COLUMN not in df.columns:
            raise ValueError(
                f"The change {change.name!r} must keep the column {STORED_COLUMN}"
            )

        changed_rows, image_columns = df.select(f"{STORED_COLUMN}.*"), {
            "deleted": "before"
        }
        if isinstance(change, Update):
            after = struct(
                *[col(f.name).cast(f.dataType).alias(f.name) for f in base.schema]
            )
            changed_rows = df.select(f"{STORED_COLUMN}.*", after.alias("after"))
            changed_rows = changed_rows.filter(~col("before").eqNullSafe(col("after")))
            image_columns = {"before": "before", "after": "after"}
        changed_rows = changed_rows.checkpoint()
        log_entries = (
            struct(lit(change_type).alias("change"), col(image_column).alias("row"))
            for change_type, image_column in image_columns.items()
        )
        log = changed_rows.select(inline(array(*log_entries)))
        log = log.select(lit(version).alias("version"), "change", "row.*")
        log.write.mode("overwrite").parquet(f"{self.table_dir}/version={version}/log")

        # File names are unique across directories, and this collect is bounded by Spark's listing.
        affected_names = {
            name for (name,) in changed_rows.select("file_name").distinct().collect()
        }
        affected_files = [
            file for file in base.files if file.rpartition("/")[2] in affected_names
        ]
        changed_keys = changed_rows.select(col("before")[self.key].alias(self.key))
        rewritten = self._read_files(affected_files, base.schema).join(
            changed_keys, self.key, "left_anti"
        )
        if isinstance(change, Update):
            rewritten = rewritten.unionByName(changed_rows.select("after.*"))
        files = [
            file for file in base.files if file.rpartition("/")[2] not in affected_names
        ]
        if affected_files:
            files += self._write_files(
                rewritten.select(*columns), version, len(affected_files)
            )
        self._commit(version, Manifest(change.name, base.schema, files))

    def _read_files(self, files: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.table_dir}/{f}" for f in files]
        )

    def _write_files(self, df: DataFrame, version: int, num_files: int) -> list[str]:
        """Write rows range-partitioned by key, so that changes to nearby keys affect few files."""
        data_dir = f"version={version}/data"
        sorted_df = df.repartitionByRange(
            max(num_files, 1), self.key
        ).sortWithinPartitions(self.key)
        sorted_df.write.mode("overwrite").parquet(f"{self.table_dir}/{data_dir}")
        written_paths = self._read_files([data_dir], df.schema).inputFiles()
        return sorted(f"{data_dir}/{path.rpartition('/')[2]}" for path in written_paths)

    def _commit(self, version: int, manifest: Manifest) -> None:
        row = {
            "change": pa.array([manifest.change], pa.string()),
            "schema": [manifest.schema.json()],
            "files": pa.array([manifest.files], pa.list_(pa.string())),
        }
        writer = self.spark.createDataFrame(pa.table(row)).coalesce(1).write
        writer.mode("overwrite").parquet(f"{self.table_dir}/version={version}/manifest")
