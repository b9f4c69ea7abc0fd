"""Filesystem access through Hadoop's FileSystem API, so the same code works
on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_names(self, folder: str, files: bool = True, dirs: bool = False) -> list[str]:
        """Names directly inside ``folder`` (not recursive), sorted by name."""
        p, fs = self._path(folder)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            if (st.isFile() and files) or (st.isDirectory() and dirs):
                out.append(st.getPath().getName())
        return sorted(out)

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def move(self, src: str, dst: str) -> None:
        """Rename one file within its file system; fails if ``dst`` exists."""
        sp, fs = self._path(src)
        dp, _ = self._path(dst)
        fs.mkdirs(dp.getParent())
        if not fs.rename(sp, dp):
            raise OSError(f"cannot move {src} to {dst}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file by writing a sibling and renaming it in place."""
        p, fs = self._path(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, p):
            raise OSError(f"cannot write {path}: it exists")

    def read_text(self, path: str) -> str | None:
        p, fs = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)
