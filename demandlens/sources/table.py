"""Output tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's overwrite modes delete old files before the new ones are in place, and cannot overwrite
a path that the same query reads. Instead, every write here goes to a new directory, and a small
commit file then lists the directories in the current snapshot::

    <table>/data/write=00000002-9f3c.../month=2024-08-01/part-....parquet
    <table>/commits/00000002.json

Until that file exists, readers see the previous snapshot. Files are never deleted; see
``Table.superseded_folders``. Concurrent writers are not supported.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from demandlens.functions.records import JSON_OPTIONS
from demandlens.sources.files import Location
from demandlens.sources.folding import (
    COMPACTION_THRESHOLD,
    MergeSpec,
    count_folders_to_compact,
)
from demandlens.sources.workspace import PARQUET_OPTIONS

# A partition is identified by a tuple of its values as strings, in ``partition_by`` order.
Partition = tuple[str, ...]
PartitionFilter = Callable[[Partition], bool]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SORTED_FILE_OPTIONS = {"parquet.block.size": 1 << 20}
# JSON repeats the field names in every record, so it compresses very well.
_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "json": JSON_OPTIONS | {"compression": "gzip"},
}


def every_partition(_: Partition) -> bool:
    """Match all partitions."""
    return True


def no_partition(_: Partition) -> bool:
    """Match no partitions."""
    return False


def among(partitions: Iterable[Partition]) -> PartitionFilter:
    """Return a filter that matches the given partitions."""
    return frozenset(partitions).__contains__


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    marks: dict = field(default_factory=dict)
    file_format: str = "parquet"
    fold: dict | None = None


class Table:
    """A partitioned table with atomic writes.

    ``partition_by`` maps partition column names to expressions with path-safe values, such as
    dates, numbers and hashes. ``marks`` is commit metadata: small JSON values, such as a job's
    progress, that are committed atomically with the data. Readers need only the path.
    With ``sort_by``, files are sorted and use small row groups, which filters can then skip.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, Column] | None = None,
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self._partition_by = dict(partition_by or {})
        self._sort_by = sort_by
        self._commit = _Commit(file_format=file_format)
        if commits := self.location.find("commits/*.json"):
            latest = json.loads((self.location / commits[-1]).read_text())
            self._commit = _Commit(**asdict(self._commit) | latest)
        self._format = self._commit.file_format
        self._fold = self._commit.fold and MergeSpec(**self._commit.fold)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self._commit.version > 0

    @property
    def marks(self) -> Mapping:
        """The commit metadata, with the latest value for each key."""
        return self._commit.marks

    @property
    def partitions(self) -> set[Partition]:
        """The non-empty partitions."""
        return {_parse_partition(folder) for folder in self._commit.folders}

    @property
    def versions(self) -> dict[Partition, str]:
        """The latest directory of each partition, which changes on every write to it."""
        return {_parse_partition(folder): folder for folder in self._commit.folders}

    def read(self, partition_filter: PartitionFilter = every_partition) -> DataFrame:
        """Read a snapshot of the selected partitions. Later writes do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        df = self._load(self._folders(partition_filter))
        return self._fold.rows(df) if self._fold else df

    def append(self, df: DataFrame, marks: Mapping | None = None) -> None:
        """Append rows without modifying existing files."""
        self._publish([*self._commit.folders, *self._write(df)], df.schema, marks)

    def replace(
        self,
        df: DataFrame,
        also: PartitionFilter = no_partition,
        marks: Mapping | None = None,
        dealt: bool = False,
    ) -> set[Partition]:
        """Overwrite and return the partitions present in ``df``. Clear others matching ``also``.

        If ``dealt``, the rows are already distributed by partition and are not shuffled again.
        """
        if self._fold:
            raise ValueError(f"the table at {self.location} belongs to a stream")
        new_folders = self._write(df, dealt)
        written_partitions = {_parse_partition(folder) for folder in new_folders}
        replaced = written_partitions.union(filter(also, self.partitions))
        retained = [
            folder
            for folder in self._commit.folders
            if _parse_partition(folder) not in replaced
        ]
        self._publish([*retained, *new_folders], df.schema, marks)
        return written_partitions

    def overwrite(self, df: DataFrame, marks: Mapping | None = None) -> None:
        """Overwrite the entire table."""
        self.replace(df, also=every_partition, marks=marks)

    def check_fold(self, merge_spec: MergeSpec) -> None:
        """Raise unless the table is new or its merge spec has the same sum columns."""
        if self.exists and not (
            self._fold and list(self._fold.sums) == list(merge_spec.sums)
        ):
            raise ValueError(
                f"the table at {self.location} was written by another kind of job"
            )

    def add(
        self, deltas: DataFrame, merge_spec: MergeSpec, marks: Mapping | None = None
    ) -> None:
        """Append merge-on-read deltas without reading existing rows, then compact if needed."""
        self.check_fold(merge_spec)
        self._fold = merge_spec
        self.append(merge_spec.combine(deltas), marks)
        self.compact()

    def compact(self) -> None:
        """Compact the small directories that appends leave in a partition. Contents are unchanged."""
        by_partition = defaultdict(list)
        to_compact = set()
        for folder in self._commit.folders:
            by_partition[_parse_partition(folder)].append(folder)
        for folders in by_partition.values():
            if len(folders) >= COMPACTION_THRESHOLD:
                sizes = [
                    (self.location / f"data/{folder}").size() for folder in folders
                ]
                to_compact.update(
                    folders[len(folders) - count_folders_to_compact(sizes) :]
                )
        if to_compact:
            df = (
                self._fold.combine(self._load(to_compact))
                if self._fold
                else self._load(to_compact)
            )
            retained = [
                folder for folder in self._commit.folders if folder not in to_compact
            ]
            self._publish([*retained, *self._write(df)], df.schema, None)

    def partition_name(self) -> Column:
        """Return an expression for a row's target partition, as slash-separated values."""
        values = (value.cast("string") for value in self._partition_by.values())
        return F.concat_ws(
            "/", *(F.coalesce(value, F.lit(NULL_PARTITION)) for value in values)
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to."""
        names = df.select(self.partition_name()).distinct().collect()
        return {tuple(name.split("/")) for (name,) in names}

    def falls_in(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate that matches rows belonging to any of the partitions."""
        return self.partition_name().isin(
            ["/".join(partition) for partition in partitions]
        )

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the current commit, for a retention policy to delete.

        This includes the directories of in-progress writes, so call it only when no job is running.
        """
        data_dir = self.location / "data"
        referenced = set(self._commit.folders)
        return [f"{data_dir}/{f}" for f in self._find("write=*") if f not in referenced]

    def _folders(self, partition_filter: PartitionFilter) -> list[str]:
        return [
            folder
            for folder in self._commit.folders
            if partition_filter(_parse_partition(folder))
        ]

    def _load(
        self, folders: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or StructType.fromJson(self._commit.schema)
        partition_fields = [
            StructField(name, StringType())
            for name in ("write", *self._layout())
            if name not in schema.names
        ]
        data_dir = self.location / "data"
        return (
            self.spark.read.format(self._format)
            .schema(StructType(schema.fields + partition_fields))
            .options(basePath=data_dir.path, **_FORMAT_OPTIONS[self._format])
            .load([f"{data_dir}/{folder}" for folder in folders])
            .select(*schema.names)
        )

    def _layout(self) -> list[str]:
        """Return the partition column names, taken from the committed directories if any exist."""
        if not self._commit.folders:
            return list(self._partition_by)
        return [
            part.partition("=")[0] for part in self._commit.folders[0].split("/")[1:]
        ]

    def _write(self, df: DataFrame, dealt: bool = False) -> list[str]:
        if list(self._partition_by) != self._layout():
            raise ValueError(
                f"the table at {self.location} is partitioned by {self._layout()}"
            )
        folder = f"write={self._commit.version + 1:08d}-{uuid.uuid4().hex}"
        if self._partition_by:
            df = df.withColumns(self._partition_by)
            df = df if dealt else self._dealt(df)
        options = _FORMAT_OPTIONS[self._format]
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
            options = options | _SORTED_FILE_OPTIONS
        writer = df.write.format(self._format).options(**options)
        self._save(
            writer.partitionBy(list(self._partition_by)),
            self.location / f"data/{folder}",
        )
        return self._find(folder)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Rebalance to coalesce small partitions into few files and split large ones."""
        return rows.hint("rebalance", *self._partition_by)

    def _save(self, writer: DataFrameWriter, output_dir: Location) -> None:
        writer.save(output_dir.path)

    def _find(self, write_glob: str) -> list[str]:
        pattern = "/".join([write_glob, *(f"{name}=*" for name in self._layout())])
        return (self.location / "data").find(pattern)

    def _publish(
        self, folders: list[str], schema: StructType, marks: Mapping | None
    ) -> None:
        if set(folders) & set(self._commit.folders):
            schema = self._widened(schema)
        version = self._commit.version + 1
        marks = {**self.marks, **(marks or {})}
        merge_spec = self._fold and asdict(self._fold)
        commit = _Commit(
            version, schema.jsonValue(), folders, marks, self._format, merge_spec
        )
        (self.location / f"commits/{version:08d}.json").publish_text(
            json.dumps(asdict(commit))
        )
        self._commit = commit

    def _widened(self, schema: StructType) -> StructType:
        """Return a merged schema that can read both existing and new files."""
        stored_schema = StructType.fromJson(self._commit.schema)
        if stored_schema.simpleString() == schema.simpleString():
            return stored_schema
        old_df, new_df = (
            self.spark.createDataFrame([], s) for s in (stored_schema, schema)
        )
        return old_df.unionByName(new_df, allowMissingColumns=True).schema


def _parse_partition(folder: str) -> Partition:
    return tuple(part.partition("=")[2] for part in folder.split("/")[1:])
