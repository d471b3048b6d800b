"""Versioned tables on shared storage.

A table is a folder with one sub-folder per version and a commit log of
one small JSON file per version. A version becomes visible only when its
log file is written, after its data write succeeded, so readers never see a
half-written version, and the previous version stays readable for a retry.
A version is one folder, a folder added to those before, or a map from bucket
number to folder; a bucketed commit rewrites only the buckets it touches and
links the rest. A version can also be an earlier one with input that is still to
be merged into it, which readers do; then a commit writes no more than its input.
The log is read and written through ``pyarrow.fs``, so local, HDFS and
object-store paths work and a commit costs no Spark job.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Iterable

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Partition column of bucketed versions; it names folders, not a stored column.
BUCKET = "bucket"


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The pyarrow filesystem and path for a Spark path or URI."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        uri = os.path.abspath(uri)
    return pafs.FileSystem.from_uri(uri)


def path_exists(uri: str) -> bool:
    fs, path = filesystem(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


class VersionedTable:
    """A table whose every change is written as a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fs, self.fs_root = filesystem(root)
        self.log_dir = f"{self.fs_root}/_commits"
        self._entries = self._load_log()

    def _load_log(self) -> list[dict]:
        info = self.fs.get_file_info(self.log_dir)
        if info.type == pafs.FileType.NotFound:
            return []
        entries = []
        for f in self.fs.get_file_info(pafs.FileSelector(self.log_dir)):
            if f.base_name.endswith(".json"):
                with self.fs.open_input_stream(f.path) as src:
                    entries.append(json.loads(src.read().decode("utf-8")))
        return sorted(entries, key=lambda e: e["version"])

    def current(self) -> tuple[int, str | None] | None:
        """(version, folder) of the latest committed version, or None; the
        folder is None for a bucketed version."""
        if not self._entries:
            return None
        e = self._entries[-1]
        return e["version"], e.get("path")

    def exists(self) -> bool:
        return bool(self._entries)

    def register(self, path: str, note: str = "registered", batch: int | None = None, stream: str | None = None) -> int:
        """Make existing Parquet data at ``path`` the next version, no copy."""
        return self._append({"path": path}, note, batch, stream)

    def _append(self, layout: dict, note: str, batch: int | None, stream: str | None = None) -> int:
        version = self._entries[-1]["version"] + 1 if self._entries else 1
        entry = {
            "version": version,
            **layout,
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "note": note,
            "batch": batch,
            "stream": stream,
        }
        self.fs.create_dir(self.log_dir, recursive=True)
        name = f"{self.log_dir}/{version:020d}.json"
        staging = f"{self.log_dir}/.{version:020d}.{uuid.uuid4().hex}.tmp"
        with self.fs.open_output_stream(staging) as out:
            out.write(json.dumps(entry).encode("utf-8"))
        self.fs.move(staging, name)
        self._entries.append(entry)
        return version

    def commit(self, df: DataFrame, note: str = "commit", batch: int | None = None, stream: str | None = None) -> str:
        """Write ``df`` as a new version; switch readers only after success.

        ``batch`` tags the version with the stream batch that produced it, so
        a batch replayed after a restart can see that it was already applied.
        ``stream`` names the stream's checkpoint, which the number belongs to.
        """
        path = os.path.join(self.root, "versions", uuid.uuid4().hex)
        df.write.parquet(path)
        self.register(path, note, batch, stream)
        return path

    def append(self, df: DataFrame, note: str = "append", batch: int | None = None, stream: str | None = None) -> None:
        """Add the rows of ``df`` in a new version; the data so far is linked, not copied."""
        path = os.path.join(self.root, "versions", uuid.uuid4().hex)
        df.write.parquet(path)
        self._append({"added": path}, note, batch, stream)

    def append_unmerged(self, df: DataFrame, note: str = "append", batch: int | None = None, stream: str | None = None) -> None:
        """Commit ``df`` as input that readers merge into the last version written as a whole."""
        path = os.path.join(self.root, "versions", uuid.uuid4().hex)
        df.write.parquet(path)
        latest = self._entry(None)
        base = latest.get("base", latest["version"])
        self._append({"base": base, "unmerged": [*latest.get("unmerged", []), path]}, note, batch, stream)

    def parts(self, version: int | None = None) -> tuple[DataFrame, DataFrame | None]:
        """A version's rows as last written as a whole, and the input to merge into them, if any."""
        entry = self._entry(version)
        if "unmerged" not in entry:
            return self.read(entry["version"]), None
        return self.read(entry["base"]), self.spark.read.parquet(*entry["unmerged"])

    def _paths(self, version: int) -> list[str]:
        """The folders of a version, with those that it was appended to."""
        found = []
        for e in reversed([e for e in self._entries if e["version"] <= version]):
            found += e.get("paths") or [e.get("added") or e["path"]]
            if "added" not in e:
                break
        return found[::-1]

    def commit_buckets(
        self,
        df: DataFrame,
        replaced: Iterable[int],
        note: str = "commit",
        batch: int | None = None,
        bucket_count: int | None = None,
        stream: str | None = None,
    ) -> None:
        """Write ``df``, which carries the bucket number in column ``BUCKET``,
        as the new content of the ``replaced`` buckets; every other bucket
        keeps the data of the previous version, which is linked, not copied.
        ``df`` must hold only rows of replaced buckets. The caller arranges
        its partitioning: rows already grouped by bucket are written as
        they come, and fresh rows should be rebalanced by ``BUCKET`` so a
        bucket gets few files. ``bucket_count`` is recorded with the version
        so that later writers bucket the same way."""
        path = os.path.join(self.root, "versions", uuid.uuid4().hex)
        df.write.partitionBy(BUCKET).parquet(path)
        layout = dict(self._entries[-1].get("buckets") or {}) if self._entries else {}
        for b in replaced:
            layout.pop(str(b), None)
        _, fs_path = filesystem(path)
        for f in self.fs.get_file_info(pafs.FileSelector(fs_path)):
            if f.type == pafs.FileType.Directory and f.base_name.startswith(f"{BUCKET}="):
                layout[f.base_name.split("=", 1)[1]] = os.path.join(path, f.base_name)
        schema = df.drop(BUCKET).schema.json()
        self._append({"buckets": layout, "schema": schema, "bucket_count": bucket_count}, note, batch, stream)

    def bucket_count(self) -> int | None:
        """The bucket count recorded with the latest version, if any."""
        return self._entries[-1].get("bucket_count") if self._entries else None

    def read_buckets(self, buckets: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
        """Rows of the given buckets (all when None) of a bucketed version."""
        entry = self._entry(version)
        schema = StructType.fromJson(json.loads(entry["schema"]))
        layout = entry["buckets"]
        keys = layout.keys() if buckets is None else [str(b) for b in buckets if str(b) in layout]
        paths = [layout[k] for k in sorted(keys, key=int)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def bucket_folders(self, version: int | None = None) -> dict[int, str]:
        """Bucket number to data folder of a bucketed version (the latest
        when None)."""
        return {int(b): p for b, p in self._entry(version)["buckets"].items()}

    def _entry(self, version: int | None) -> dict:
        if not self._entries:
            raise FileNotFoundError(f"no committed version under {self.root}")
        if version is None:
            return self._entries[-1]
        for e in self._entries:
            if e["version"] == version:
                return e
        raise KeyError(f"no version {version} under {self.root}")

    def holds_batch(self, stream: str, batch: int) -> bool:
        """Whether this batch of the stream, or a later one, is committed already."""
        return any(e.get("stream") == stream and e["batch"] >= batch for e in self._entries)

    def batch_of(self, version: int | None = None) -> int | None:
        """The batch that a version, the latest by default, was committed for."""
        return self._entry(version)["batch"]

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return [e["version"] for e in self._entries]

    def path_of(self, version: int) -> str:
        """The data folder of a version written as one folder."""
        return self._entry(version)["path"]

    def read(self, version: int | None = None) -> DataFrame:
        """The latest committed version, or the given earlier one."""
        entry = self._entry(version)
        if "unmerged" in entry:
            raise ValueError(f"version {entry['version']} has input to merge: read its parts")
        if "buckets" in entry:
            return self.read_buckets(None, entry["version"])
        return self.spark.read.parquet(*self._paths(entry["version"]))

    def restore(self, version: int, note: str | None = None) -> int:
        """Make an earlier version current again by committing its data as
        the next version. Nothing is copied, and the versions after it stay
        readable, so a restore can itself be undone."""
        entry = self._entry(version)
        layout = {k: entry[k] for k in ("path", "paths", "buckets", "schema", "bucket_count", "base", "unmerged") if k in entry}
        if "added" in entry:
            layout = {"paths": self._paths(version)}
        return self._append(layout, note or f"restore of version {version}", None)
