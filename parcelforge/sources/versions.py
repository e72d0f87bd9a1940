"""Numbered versions of a dataset, published atomically, one writer at a time.

A writer fills a fresh run folder, then commits it as version n+1: it writes the log entry under a
temporary name and renames it to `_log/<n+1>`, which must not exist.  An entry is therefore complete
from the moment it appears, and of two writers that started from version n only one can commit; the other gets `ConcurrentRunError` and must start again from the new
version.  Readers only follow log entries, so a run that stopped half way is never seen,
and older versions stay readable.  Nothing is ever deleted; an empty entry, left by a
crash of a writer that did not rename, counts as missing and is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class ConcurrentRunError(RuntimeError):
    """Another writer committed a version on the same base first."""


class VersionLog:
    """The committed versions below `root`: `_log/<n>` names the run folder of version n."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def _entry(self, version: int) -> str:
        return f"{self.root}/_log/{version:012d}"

    def versions(self) -> list[int]:
        fs, p = self._path(f"{self.root}/_log")
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p)
                      if s.getPath().getName().isdigit() and s.getLen() > 0)

    def folder(self, version: int) -> str:
        """The run folder that `version` points to."""
        fs, p = self._path(self._entry(version))
        stream = fs.open(p)
        try:
            name = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return f"{self.root}/runs/{name}"

    def holds(self, version: int, part: str) -> bool:
        """Whether the folder of `version` has `part`."""
        fs, p = self._path(f"{self.folder(version)}/{part}")
        return fs.exists(p)

    def latest(self, part: str = "") -> tuple[int, str] | None:
        """(version, folder) of the newest committed version whose folder holds `part`, or None."""
        for version in reversed(self.versions()):
            if not part or self.holds(version, part):
                return version, self.folder(version)
        return None

    def new_run(self) -> tuple[str, str]:
        """(name, folder) of a fresh, private run folder."""
        name = uuid.uuid4().hex
        return name, f"{self.root}/runs/{name}"

    def commit(self, base: int, name: str) -> int:
        """Publish run `name` as version base + 1; fail if that version already exists."""
        version = base + 1
        fs, entry = self._path(self._entry(version))
        _, draft = self._path(f"{self.root}/_log/.{version}-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(name.encode("utf-8")))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        unfinished = fs.exists(entry) and fs.getFileStatus(entry).getLen() == 0
        rule = hadoop.Options.Rename.OVERWRITE if unfinished else hadoop.Options.Rename.NONE
        rules = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rules[0] = rule
        try:
            hadoop.FileContext.getFileContext(fs.getUri(), self._conf).rename(
                fs.makeQualified(draft), fs.makeQualified(entry), rules)
        except Exception as err:
            if fs.exists(entry):
                raise ConcurrentRunError(
                    f"version {version} of {self.root} was committed by another run") from err
            raise
        return version
