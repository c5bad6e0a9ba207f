"""File-based job outputs, committed atomically so an interrupted run never exposes partial data."""

import json
import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from math import inf
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.measures import DAY_KEY
from gaugeflow.sources.files import SharedPath
from gaugeflow.sources.sizing import bounded_scan, parquet_options
from gaugeflow.sources.workspace import shared_folder

log = logging.getLogger(__name__)

# Compact once this many parts span an equal number of writes. Read and write amplification then
# both grow only logarithmically with the number of writes.
COMPACTION_THRESHOLD = 16

_PART_NAME_PATTERN = re.compile(r"(\d{8,})-(\d{8,})-[0-9a-f]{8}(-whole|-folded)?")
_WHOLE, _FOLDED = "-whole", "-folded"
# Matches parts written by an append or a full overwrite, and excludes compacted parts.
ORIGINAL_PARTS_GLOB = "*-*-{????????,????????-whole}"
_CSV_OPTIONS = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "parquet": parquet_options(),
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# With a null sentinel that matches no real value, an empty CSV field is null and a quoted one is "".
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"},
}


class _TablePart(NamedTuple):
    """A subdirectory holding the result of the writes with sequence numbers ``first`` to ``last``."""

    first: int
    last: int
    name: str


class StoredTable:
    """A table that stores each write in a new subdirectory (part), named by its sequence numbers.

    A part is committed once Spark writes its ``_SUCCESS`` marker. Files are never modified or
    deleted, so concurrent reads are safe. Only one writer at a time is supported.

    ``merge`` deduplicates rows by key, which turns ``append`` into an upsert whose cost depends
    only on the new rows. It is applied whenever multiple parts are read together (merge-on-read).

    ``by_year`` partitions a table of daily site records by year, sorted by site and date.
    ``write_options`` are applied on top of the file format's defaults.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType | str | None = None,
        *,
        file_format: str = "parquet",
        by_year: bool = False,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        write_options: Mapping[str, object] | None = None,
    ):
        self.path = path
        self._schema = schema
        self._format = file_format
        self._by_year = by_year
        self._merge = merge
        self._write_options = write_options or {}

    def exists(self) -> bool:
        return bool(self._parts())

    def next_number(self) -> int:
        """Return the sequence number of the next write."""
        parts = self._parts()
        return parts[-1].last + 1 if parts else 0

    def locations(self) -> list[str]:
        """Return the paths of the active parts. All other parts are superseded or uncommitted."""
        return [f"{self.path}/{part.name}" for part in self._parts()]

    def superseded(self) -> list[str]:
        """Return the paths that a retention policy can delete once all streams have read them."""
        active_parts = self._parts()
        next_seq = self.next_number()
        stale_parts = [
            part
            for part in self._listed()
            if part not in active_parts and part.last < next_seq
        ]
        return [f"{self.path}/{part.name}" for part in stale_parts]

    def edition(self) -> tuple[str, list[str]]:
        """Return the names of the last full overwrite, if any, and of replaced or aborted parts."""
        all_parts = self._listed()
        next_seq = self.next_number()
        committed_parts = [part for part in all_parts if self._is_finished(part)]
        overwrites = (part for part in committed_parts if part.name.endswith(_WHOLE))
        last_overwrite = max(overwrites, default=_TablePart(0, 0, ""))
        current_parts = {
            part for part in committed_parts if part.last >= last_overwrite.last
        }
        return last_overwrite.name, [
            part.name for part in set(all_parts) - current_parts if part.last < next_seq
        ]

    def read(
        self, years: Collection[int] | None = None, before: float = inf
    ) -> DataFrame:
        """Read the current rows. A table with a declared schema is empty until its first write.

        ``years`` prunes the partitions of a table partitioned by year. To exclude the latest write,
        as when a stream replays a batch, pass its sequence number as ``before``.
        """
        parts = [part for part in self._parts() if part.last < before]
        if not parts and self._schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._read(parts, years)

    def id_range(self) -> tuple[int, int]:
        """Return bounds covering 0 and every ``id``. Each part's min and max are cached on disk."""
        bounds = [0]
        for part in self._parts():
            stats_path = self.path / f"_ids/{part.name}.json"
            if not stats_path.exists():
                part_bounds = self._read([part]).agg(F.min("id"), F.max("id")).first()
                stats_path.write_bytes(
                    json.dumps([bound or 0 for bound in part_bounds]).encode()
                )
            bounds += json.loads(stats_path.read_bytes())
        return min(bounds), max(bounds)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and read the written rows back."""
        return self._read(
            [self._write(df, 0, self.next_number(), _WHOLE, partition_by)]
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df``, which must have at most one row per key, and read the written rows back.

        Streams pass ``batch_id`` for idempotency: replaying the last batch writes nothing.
        """
        parts = self._parts()
        last_seq = parts[-1].last if parts else -1
        if batch_id == last_seq:
            return self._read(parts[-1:])
        if batch_id is not None and batch_id < last_seq:
            raise ValueError(
                f"{self.path} is ahead of batch {batch_id}: it has another checkpoint"
            )
        self._fold(parts)
        next_seq = last_seq + 1 if batch_id is None else batch_id
        return self._read([self._write(df, next_seq, next_seq)])

    def _fold(self, parts: list[_TablePart]) -> None:
        """Compact the latest parts while enough of them span an equal number of writes."""
        while len(candidates := parts[-COMPACTION_THRESHOLD:]) == COMPACTION_THRESHOLD:
            if len({part.last - part.first for part in candidates}) > 1:
                return
            compacted_part = self._write(
                self._read(candidates),
                candidates[0].first,
                candidates[-1].last,
                _FOLDED,
            )
            parts[-COMPACTION_THRESHOLD:] = [compacted_part]

    def _write(
        self,
        df: DataFrame,
        first: int,
        last: int,
        suffix: str = "",
        partition_by: Sequence[str] = (),
    ) -> _TablePart:
        part = _TablePart(
            first, last, f"{first:08d}-{last:08d}-{uuid4().hex[:8]}{suffix}"
        )
        self._schema = self._schema or df.schema
        if self._by_year:
            partition_by = ["year"]
            # Without rebalancing, every task would write a small file to every year partition.
            rebalanced_df = df.withColumn("year", F.year("obs_date")).hint(
                "rebalance", *partition_by
            )
            df = rebalanced_df.sortWithinPartitions(*partition_by, *DAY_KEY)
        (
            df.write.format(self._format)
            .options(**_WRITE_OPTIONS[self._format])
            .options(**self._write_options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .partitionBy(*partition_by)
            .save(f"{self.path}/{part.name}")
        )
        return part

    def _read(
        self, parts: Sequence[_TablePart], years: Collection[int] | None = None
    ) -> DataFrame:
        locations = [f"{self.path}/{part.name}" for part in parts]
        if years is not None:
            year_partitions = {f"year={year}" for year in years}
            locations = [
                f"{self.path}/{part.name}/{name}"
                for part in parts
                for name in (self.path / part.name).names()
                if name in year_partitions or name.startswith("part-")
            ]
        options = {**_READ_OPTIONS[self._format], "recursiveFileLookup": self._by_year}
        df = bounded_scan(
            self.path.spark,
            lambda reader: reader.load(
                locations, self._format, self._schema, **options
            ),
        )
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def _listed(self) -> list[_TablePart]:
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self.path.names()))
        return [_TablePart(int(match[1]), int(match[2]), match[0]) for match in matches]

    def _is_finished(self, part: _TablePart) -> bool:
        return (self.path / f"{part.name}/_SUCCESS").exists()

    def _parts(self) -> list[_TablePart]:
        """Return the committed parts not superseded by a compaction or overwrite, oldest first."""
        active_parts: list[_TablePart] = []
        for part in sorted(self._listed(), key=lambda part: (-part.last, part.first)):
            is_superseded = active_parts and part.last >= active_parts[-1].first
            if not is_superseded and self._is_finished(part):
                active_parts.append(part)
        return active_parts[::-1]


class OutputFolder:
    """The output directory for a job's tables and reports. Defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        if location is None:
            self.path = shared_folder(spark) / f"gaugeflow-run-{uuid4().hex}"
            log.info("writing to %s", self.path)
        else:
            self.path = SharedPath(spark, location)

    def table(
        self, name: str, schema: StructType | str | None = None, **options
    ) -> StoredTable:
        """Return the named table. ``options`` are passed to ``StoredTable``."""
        return StoredTable(self.path / name, schema, **options)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        return self.table(name).replace(df)

    def save_once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the named table, computing and writing it first if it does not exist."""
        table = self.table(name)
        return table.read() if table.exists() else table.replace(compute())

    def save_csv(
        self, name: str, df: DataFrame, schema: str | None = None
    ) -> DataFrame:
        """Write ``df`` as CSV with a header and read it back."""
        return self.table(name, schema, file_format="csv").replace(df)

    def report(self, name: str, summary: Mapping) -> None:
        """Log ``summary`` and write it to a timestamped JSON report."""
        now = datetime.now(UTC)
        report_json = json.dumps(
            {"written_at": now.isoformat(), **summary}, default=str
        )
        (self.path / f"{name}/{now:%Y%m%dT%H%M%S%fZ}.json").write_bytes(
            f"{report_json}\n".encode()
        )
        log.info("%s: %s", name, report_json)

    def last_report(self, name: str) -> dict | None:
        """Return the latest report with this name, or None if there is none."""
        report_dir = self.path / name
        files = [file for file in report_dir.names() if file.endswith(".json")]
        return json.loads((report_dir / files[-1]).read_bytes()) if files else None
