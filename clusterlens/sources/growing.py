"""Log files that still grow, as a stream of their new lines.

Spark's own file streams take each file once, so lines appended later are never
read. This source remembers how far each file has been read, in bytes, always up
to the end of a line. What was appended since is read in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Bytes read at once in search of a line end.
STEP = 1 << 16


@dataclass(frozen=True)
class Piece:
    """Lines of a file that begin from ``begin`` up to ``end``; earlier lines end at ``begin`` if it is ``whole``."""

    name: str
    begin: int
    end: int
    whole: bool


@dataclass
class Pieces(InputPartition):
    """What one task reads."""

    pieces: list[Piece]


def last_line_end(file, size: int) -> int:
    """The position after the last line feed among the first ``size`` bytes; 0 if there is none."""
    while size:
        begin = max(size - STEP, 0)
        file.seek(begin)
        found = file.read(size - begin).rfind(b"\n")
        if found >= 0:
            return begin + found + 1
        size = begin
    return 0


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.root = options["path"]
        self.part_bytes = int(options.get("partBytes", 64 << 20))
        self.complete = options.get("complete", "false") == "true"
        self.seen: dict[str, tuple[int, int]] = {}

    def _open(self) -> tuple[fs.FileSystem, str]:
        files, base = fs.FileSystem.from_uri(self.root)
        return files, base.rstrip("/")

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        files, base = self._open()
        found = files.get_file_info(fs.FileSelector(base, allow_not_found=True, recursive=True))
        for info in found:
            name = info.path[len(base) + 1 :]
            if info.type == fs.FileType.File and not name.endswith(".gz") and self.seen.get(name, (0, 0))[0] != info.size:
                with files.open_input_file(info.path) as file:
                    self.seen[name] = info.size, info.size if self.complete else last_line_end(file, info.size)
        return {name: end for name, (_, end) in self.seen.items() if end}

    def partitions(self, start: dict, end: dict) -> list[Pieces]:
        """Large additions are cut into several parts, small ones share a part."""
        parts, room = [Pieces([])], self.part_bytes
        for name in sorted(end):
            begin = start.get(name, 0)
            for at in range(begin, end[name], self.part_bytes):
                until = min(at + self.part_bytes, end[name])
                if until - at > room:
                    parts.append(Pieces([]))
                    room = self.part_bytes
                parts[-1].pieces.append(Piece(name, at, until, at == begin))
                room -= until - at
        return [p for p in parts if p.pieces]

    def read(self, partition: Pieces) -> Iterator[tuple]:
        files, base = self._open()
        for piece in partition.pieces:
            with files.open_input_file(f"{base}/{piece.name}") as file:
                yield from _lines(file, piece)


def _lines(file, piece: Piece) -> Iterator[tuple]:
    """(host, path, part, place in the part, line) of each line that begins in the piece."""
    host, _, path = piece.name.partition("/")
    # A line that begins exactly at the piece follows a line feed just before it.
    at = piece.begin if piece.whole else piece.begin - 1
    file.seek(at)
    rest, number, skip = b"", 0, not piece.whole
    while at < piece.end or rest:
        data = file.read(STEP)
        *lines, rest = (rest + data).split(b"\n")
        if not data and rest:
            lines, rest = [rest], b""
        for line in lines:
            if at >= piece.end:
                return
            if not skip:
                yield host, f"/{path}", piece.begin, number, line.decode("utf-8", "replace")
                number += 1
            skip, at = False, at + len(line) + 1
        if not data:
            return


class GrowingFiles(DataSource):
    """Streaming source ``growing_files`` with the options ``path``, ``partBytes`` and ``complete``."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "host string, path string, part bigint, place int, line string"

    def streamReader(self, schema) -> GrowingFilesReader:
        return GrowingFilesReader(self.options)


def follow_log_files(spark: SparkSession, root: str, part_bytes: int = 64 << 20, complete: bool = False) -> DataFrame:
    """Lines appended to the plain log files below ``root`` (``<root>/<host>/<path>``), as a stream.

    ``root`` is a path or URI that pyarrow can open on all executors. Each line
    has ``part``, the byte at which the part of the file begins that one task
    has read, and its ``place`` in it, from 0. A last line without a line end
    waits for the rest of it, unless ``complete`` says that no file grows any more.
    Files must not shrink: rotated logs need new names.
    """
    spark.dataSource.register(GrowingFiles)
    options = {"path": root, "partBytes": str(part_bytes), "complete": str(complete).lower()}
    return spark.readStream.format("growing_files").options(**options).load()
