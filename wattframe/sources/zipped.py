"""Many zipped, semicolon-separated meter logs read in parallel.

A data source lists the members of all archives and deals them to tasks: small members together,
each large one alone.  A task opens an archive where its members lie and unpacks them piece by piece,
so neither an archive nor a member is ever held whole.  Fields, timestamps and measures are parsed
by JVM-side expressions, as for every other log.

Archives are opened through Arrow's file systems: local or mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from wattframe.functions.scalars import parse_date_time, to_measure

LOG_FIELDS = ["read_date", "read_time", "global_active_power", "sub_metering_1", "sub_metering_2",
              "sub_metering_3"]
BATCH_LINES = 20_000  # cut at once, if they have 16 characters; fewer longer ones
TASK_BYTES = 32 << 20  # unpacked bytes of small members that one task reads
LISTED_AT_ONCE = 32  # archives whose directories are read at the same time


@dataclass
class Members(InputPartition):
    """Members that one task reads: archive path and member name."""

    names: list[tuple[str, str]]


class ZippedLines(DataSource):
    """Lines of the text members of a zip archive, or of all ``*.zip`` in a folder.

    Each line comes with its archive's name and its member's first line.  The option ``task_bytes``
    sets how many unpacked bytes of small members a task reads.
    """

    @classmethod
    def name(cls) -> str:
        return "zipped_lines"

    def schema(self) -> str:
        return "archive string, header string, line string"

    def reader(self, schema) -> ZippedLinesReader:
        return ZippedLinesReader(self.options["path"], int(self.options.get("task_bytes", TASK_BYTES)))


class ZippedLinesReader(DataSourceReader):
    def __init__(self, path: str, task_bytes: int):
        self.path, self.task_bytes = re.sub(r"^file:/+", "/", path), task_bytes

    def partitions(self) -> list[Members]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        archives = [found] if found.is_file else [
            f for f in files.get_file_info(fs.FileSelector(root)) if f.is_file and f.extension == "zip" and f.base_name[0] not in "._"]

        def members(archive: fs.FileInfo) -> list[tuple[str, str, int]]:
            with files.open_input_file(archive.path) as file, zipfile.ZipFile(file) as z:
                return [(archive.path, m.filename, m.file_size) for m in z.infolist() if not m.is_dir()]

        parts, size = [], self.task_bytes
        with ThreadPoolExecutor(LISTED_AT_ONCE) as pool:
            for path, name, length in (m for found in pool.map(members, sorted(archives, key=lambda f: f.path)) for m in found):
                if size + length > self.task_bytes:
                    parts.append(Members([]))
                    size = 0
                parts[-1].names.append((path, name))
                size += length
        return parts or [Members([])]

    def read(self, partition: Members) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        for path, name in partition.names:
            with files.open_input_file(path) as file, zipfile.ZipFile(file) as archive, archive.open(name) as member:
                text = io.TextIOWrapper(member, encoding="utf-8")
                header = text.readline().rstrip("\n")
                for whole in _whole_lines(text):
                    lines = pc.split_pattern(pa.array([whole]), "\n").flatten()
                    yield pa.RecordBatch.from_pydict({
                        "archive": pa.repeat(path.rsplit("/", 1)[-1], len(lines)), "header": pa.repeat(header, len(lines)),
                        "line": lines})


def _whole_lines(text: io.TextIOBase) -> Iterator[str]:
    """The rest of a text in pieces that end where a line ends."""
    rest = ""
    while piece := text.read(16 * BATCH_LINES):
        whole, end, rest = (rest + piece).rpartition("\n")
        if end:
            yield whole
    if rest:
        yield rest


def read_zipped_logs(spark: SparkSession, path: str, sep: str = ";", fields=LOG_FIELDS,
                     date_fmt: str = "d/M/yyyy") -> DataFrame:
    """(archive, meter_id, ts, measures...) from every ``*.zip`` in the folder ``path``, or from one archive.

    The meter id is the number in the archive name (``m<meter_id>.zip``);
    rows whose date or time does not parse are dropped.
    """
    spark.dataSource.register(ZippedLines)
    lines = spark.read.format("zipped_lines").load(path)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for header in pc.unique(batch.column("header")):
                part = batch.filter(pc.and_(pc.equal(batch.column("header"), header), pc.not_equal(batch.column("line"), "")))
                found, names = pc.split_pattern(part.column("line"), sep), header.as_py().split(sep)
                first, sizes = found.offsets.to_numpy()[:-1], pc.list_value_length(found).to_numpy(zero_copy_only=False)
                columns = {"archive": part.column("archive")}
                for f in fields:
                    at = names.index(f) if f in names else len(names)
                    value = found.values.take(pa.array(first + at, mask=(sizes <= at) | (f not in names)))
                    columns[f] = pc.if_else(pc.equal(value, ""), None, value)
                yield pa.RecordBatch.from_pydict(columns)

    # Spark would repeat an expression for a field wherever it is used, in the filter on the time too.
    fields_of = lines.mapInArrow(split, ", ".join(f"{c} string" for c in ("archive", *fields)))
    measures = [f for f in fields if f not in ("read_date", "read_time")]
    parsed = fields_of.select(
        "archive", F.regexp_extract("archive", r"(\d+)", 1).try_cast("bigint").alias("meter_id"),
        parse_date_time("read_date", "read_time", date_fmt).alias("ts"),
        *[to_measure(m).alias(m) for m in measures])
    return parsed.where(F.col("ts").isNotNull())
