"""Tables persisted by the jobs, and their partitioning schemes."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandlens.functions.months import truncate_to_month
from demandlens.operators.joins import Lookup, lookup_join
from demandlens.operators.series import SERIES_KEY
from demandlens.operators.sizes import fits_broadcast, estimate_row_bytes
from demandlens.schemas import BRAND_SUMMARIES, EXTRACT_COLUMNS, REPORT_TABLES
from demandlens.sources.clustering import BucketSpec, estimate_bucket_count
from demandlens.sources.files import Location
from demandlens.sources.table import (
    Partition,
    PartitionFilter,
    Table,
    among,
    every_partition,
)

# Portfolios with consecutive IDs share a bucket. Bucket numbers wrap around at MAX_BUCKETS.
BUCKET_SIZE = 64
MAX_BUCKETS = 4096

# Lists are small, so those published together share one table, including its files and commits.
LIST_GROUPS = {"exception_tables": REPORT_TABLES, "brand_summaries": BRAND_SUMMARIES}

# Commit metadata key under which a shared table records the columns of each list.
LIST_COLUMNS = "list_columns"

# Commit metadata key for the bucket count of an extract store that is bucketed by series.
SERIES_BUCKETS = "series_buckets"


def open_monthly_table(
    spark: SparkSession, path: str, dated_by: str = "month"
) -> Table:
    """Open a table partitioned by the month of a date or timestamp column."""
    return Table(spark, path, {"month": truncate_to_month(dated_by)})


def open_portfolio_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    sort_by: Sequence[str] = (),
) -> Table:
    """Open a table partitioned by portfolio bucket, for fast single-portfolio reads and writes."""
    return Table(spark, path, {"bucket": _portfolio_bucket()}, file_format, sort_by)


def select_buckets_for_ids(portfolio_ids: Iterable[int]) -> PartitionFilter:
    """Return a partition filter for the buckets of the given portfolio IDs."""
    return among(
        (str(portfolio_id // BUCKET_SIZE % MAX_BUCKETS),)
        for portfolio_id in portfolio_ids
    )


def select_buckets_for_portfolios(portfolios: DataFrame) -> PartitionFilter:
    """Return a partition filter for the buckets of a DataFrame's ``portfolio_id`` values."""
    return Served.of(portfolios).buckets


def deal_by_bucket(rows: DataFrame, tasks: int) -> DataFrame:
    """Repartition to co-locate consecutive portfolio IDs. Each portfolio must be bounded in size."""
    return rows.repartition(tasks, F.expr(f"portfolio_id div {BUCKET_SIZE}"))


def overwrite_portfolios(
    table: Table,
    rows: DataFrame,
    portfolios: Lookup,
    partition_filter: PartitionFilter = every_partition,
    dealt: bool = False,
    **marks,
) -> set[Partition]:
    """Overwrite the given portfolios, deleting their existing rows even if there are no new ones.

    Only partitions matching ``partition_filter`` are read and rewritten, and the new rows must
    belong to them. Columns are matched by name; missing ones are filled with nulls. Returns the
    partitions written. If ``dealt``, the new rows are already partitioned and skip the shuffle.
    """
    if table.exists:
        retained_df = lookup_join(
            table.read(partition_filter), portfolios, ["portfolio_id"], "left_anti"
        )
        if dealt:
            retained_df = retained_df.withColumn("_bucket", _portfolio_bucket()).hint(
                "rebalance", "_bucket"
            )
        rows = rows.unionByName(retained_df.drop("_bucket"), allowMissingColumns=True)
    return table.replace(rows, also=partition_filter, marks=marks, dealt=dealt)


@dataclass(frozen=True)
class Served:
    """The portfolios in scope for a job. Restricts reads and writes to their buckets."""

    ids: Lookup
    buckets: PartitionFilter

    @classmethod
    def of(cls, portfolios: DataFrame) -> "Served":
        """Estimate the broadcast size of the portfolio IDs and collect their buckets in one pass."""
        ids = portfolios.select("portfolio_id")
        size_bytes, buckets = ids.agg(
            F.sum(estimate_row_bytes(ids)), F.collect_set(_portfolio_bucket())
        ).first()
        can_broadcast = fits_broadcast(ids.sparkSession, size_bytes or 0)
        return cls(
            Lookup(ids, can_broadcast), among((str(bucket),) for bucket in buckets)
        )

    def read(self, table: Table) -> DataFrame:
        """Read these portfolios' rows from a table opened with ``open_portfolio_table``."""
        return lookup_join(
            table.read(self.buckets), self.ids, ["portfolio_id"], "left_semi"
        )

    def replace(
        self, table: Table, rows: DataFrame, dealt: bool = False, **marks
    ) -> set[Partition]:
        """Overwrite these portfolios' rows in a table opened with ``open_portfolio_table``."""
        return overwrite_portfolios(table, rows, self.ids, self.buckets, dealt, **marks)


class ExtractStore(Table):
    """Demand extracts, partitioned so each dataset and month can be read or replaced separately.

    Directories are named after a hash of the dataset name, and the name is stored in the rows, so
    its case, spaces and accents are preserved on any file system. If ``buckets`` is given, a new
    store is bucketed by series; see ``cluster``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._dataset_key = F.md5("dataset")
        super().__init__(
            spark, path, {"dataset_key": self._dataset_key, "month": F.col("month")}
        )
        self._buckets_to_write = (
            self.marks.get(SERIES_BUCKETS) if self.exists else buckets
        )

    def dataset(self, name: str) -> PartitionFilter:
        """Return a partition filter for one dataset."""
        key = hashlib.md5(name.encode(), usedforsecurity=False).hexdigest()
        return lambda partition: partition[0] == key

    def datasets_named_in(self, df: DataFrame) -> PartitionFilter:
        """Return a partition filter for the stored datasets in the ``dataset`` column of ``df``."""
        stored_keys = list({key for key, _ in self.partitions})
        keys_df = df.select(self._dataset_key.alias("key")).filter(
            F.col("key").isin(stored_keys)
        )
        matched_keys = {row.key for row in keys_df.distinct().collect()}
        return lambda partition: partition[0] in matched_keys

    def write_datasets(self, extracts: DataFrame) -> None:
        """Fully overwrite the datasets present in ``extracts``, leaving the others unchanged."""
        superseded = (
            self.datasets_named_in(extracts) if self.exists else every_partition
        )
        self.replace(extracts.select(*EXTRACT_COLUMNS), also=superseded)

    def read_datasets(self, df: DataFrame) -> DataFrame:
        """Read the datasets referenced by ``df``, pruning all other partitions."""
        return self.read(self.datasets_named_in(df))

    def cluster(
        self, buckets: int | None = None, extracts: DataFrame | None = None
    ) -> None:
        """Rewrite the store bucketed by series, and bucket later writes too. 0 disables bucketing.

        Reviews can then aggregate by series without a shuffle, at the cost of one file per bucket
        in every dataset and month. If a few series skew the buckets, the store is read as
        unbucketed. If ``buckets`` is omitted, the count is estimated from the data. If given,
        ``extracts`` replaces the entire contents, so a new store is written only once.
        """
        rows = self.read() if extracts is None else extracts.select(*EXTRACT_COLUMNS)
        if buckets is None:
            buckets = estimate_bucket_count(rows, self.partition_name())
        try:
            self._buckets_to_write = buckets
            self.overwrite(rows, {SERIES_BUCKETS: buckets})
        finally:
            self._buckets_to_write = self.marks.get(SERIES_BUCKETS)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        # The monthly rows of a series are similar, so they compress well when shuffled together.
        shuffle_keys = {"_year": F.year("month")}
        if self._buckets_to_write:
            # Otherwise each task of a large month would write a small file for every bucket.
            shuffle_keys["_bucket"] = BucketSpec(
                SERIES_KEY, self._buckets_to_write
            ).bucket()
        return (
            rows.withColumns(shuffle_keys)
            .hint("rebalance", "dataset_key", *shuffle_keys)
            .drop(*shuffle_keys)
        )

    def _save(self, writer: DataFrameWriter, output_dir: Location) -> None:
        if self._buckets_to_write:
            BucketSpec(SERIES_KEY, self._buckets_to_write).save(writer, output_dir)
        else:
            super()._save(writer, output_dir)

    def _publish(
        self, folders: list[str], schema: StructType, marks: Mapping | None
    ) -> None:
        bucket_metadata = (
            {SERIES_BUCKETS: self._buckets_to_write} if self._buckets_to_write else {}
        )
        super()._publish(folders, schema, {**(marks or {}), **bucket_metadata})

    def _load(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        data_dir = self.location / "data"
        bucket_spec = BucketSpec(SERIES_KEY, self.marks.get(SERIES_BUCKETS))
        if bucket_spec.buckets and folders and bucket_spec.is_even(data_dir, folders):
            return bucket_spec.load(data_dir, folders, super()._load([]).schema)
        return super()._load(folders)


class DocumentStore:
    """Report documents stored as JSON Lines, partitioned by portfolio bucket."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read all documents with their ``portfolio_id``."""
        return self._table().read()

    def document(self, portfolio_id: int) -> DataFrame:
        """Read one portfolio's document, scanning only its bucket."""
        bucket_filter = select_buckets_for_ids([portfolio_id])
        return (
            self._table()
            .read(bucket_filter)
            .filter(F.col("portfolio_id") == portfolio_id)
        )

    def publish(self, documents: DataFrame, scope: Served, dealt: bool = False) -> None:
        """Overwrite the documents of the portfolios in scope."""
        scope.replace(self._table(), documents, dealt)

    def _table(self) -> Table:
        return open_portfolio_table(self.spark, self.path, "json")


@dataclass(frozen=True)
class PublishedList:
    """A view of one list in a shared table."""

    table: Table
    name: str

    @property
    def exists(self) -> bool:
        """Whether the list has been published, even if it had no rows."""
        return self.table.exists

    def read(self, partition_filter: PartitionFilter = every_partition) -> DataFrame:
        """Read the list's rows from the selected buckets."""
        return self.within(self.table.read(partition_filter))

    def within(self, shared_df: DataFrame) -> DataFrame:
        """Select this list's rows and columns from a DataFrame of the shared table."""
        columns = self.table.marks[LIST_COLUMNS][self.name]
        return shared_df.filter(F.col("list_name") == self.name).select(*columns)


class ReviewStore:
    """All published outputs for one run month: lists, other tables and documents."""

    def __init__(self, spark: SparkSession, base_dir: str, run_date: date):
        self.location = Location(spark, base_dir) / f"{run_date:%Y-%m}"

    def table(self, name: str) -> Table | PublishedList:
        """Open an output, such as 'negative_fva_items' or 'outbox', or one of the ``LIST_GROUPS``."""
        for group, list_names in LIST_GROUPS.items():
            if name in list_names:
                return PublishedList(self.table(group), name)
        sort_cols = ("portfolio_id", "item") if name == "item_trend" else ()
        return open_portfolio_table(
            self.location.spark, (self.location / name).path, sort_by=sort_cols
        )

    def documents(self) -> DocumentStore:
        """Open the report document store."""
        return DocumentStore(
            self.location.spark, (self.location / "report_documents").path
        )


def _portfolio_bucket() -> Column:
    return F.expr(
        f"pmod(coalesce(portfolio_id, 0), {BUCKET_SIZE * MAX_BUCKETS}) div {BUCKET_SIZE}"
    )
