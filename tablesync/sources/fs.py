"""File operations on the cluster's shared file system (HDFS, object stores or
local disk) through the Hadoop ``FileSystem`` API that Spark already uses.

Only the sync's own folders are changed: staging, trash and journal folders
that a run creates under its table root.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(self._conf)

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def delete(self, p: str) -> None:
        if self.exists(p):
            self._fs.delete(self.path(p), True)

    def rename(self, src: str, dst: str) -> None:
        parent = self.path(dst).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        if not self._fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def move(self, src: str, dst: str, made: set | None = None) -> bool:
        """Rename ``src`` to ``dst`` unless ``dst`` already exists (the move was
        done before); creates the parent once per ``made`` set."""
        if self.exists(dst):
            return False
        parent = self.path(dst).getParent()
        key = str(parent)
        if parent is not None and (made is None or key not in made):
            self._fs.mkdirs(parent)
            if made is not None:
                made.add(key)
        if not self._fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not move {src} to {dst}")
        return True

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self.path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs.getFileStatus(self.path(p)).isDirectory())

    def write_text(self, p: str, text: str) -> None:
        """Write a small state file so that readers see all of it or none of it.

        An earlier version of the same state file (this library's own record,
        e.g. a dataset's refresh state) is replaced.
        """
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        out = self._fs.create(self.path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        replace = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(replace, 1)
        options[0] = replace.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(self._fs.makeQualified(self.path(tmp)), self._fs.makeQualified(self.path(p)), options)

    def overwrite(self, p: str, text: str) -> None:
        """Write over an existing small file in place; it never ceases to exist."""
        out = self._fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        stream = self._fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def modified(self, p: str) -> float | None:
        """When a file was last written, in seconds since 1970; None if there is none."""
        try:
            return self._fs.getFileStatus(self.path(p)).getModificationTime() / 1000
        except Py4JJavaError:
            return None

    def create_new(self, p: str, text: str) -> bool:
        """Create ``p`` only if it does not exist; False when it already does."""
        parent = self.path(p).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        try:
            out = self._fs.create(self.path(p), False)
        except Exception:
            return False
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True
