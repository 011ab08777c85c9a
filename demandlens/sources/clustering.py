"""Bucketed, sorted tables that Spark can group by the bucket key without a shuffle.

Spark only reads and writes bucketed data through its catalog. The tables registered here are
external, so dropping one does not delete its files.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandlens.functions.text import is_one_of
from demandlens.operators.sizes import fits_task
from demandlens.sources.files import Location
from demandlens.sources.table import NULL_PARTITION
from demandlens.sources.workspace import (
    PARQUET_OPTIONS,
    register_scratch_cleanup,
    new_scratch_path,
)

# Maximum ratio of largest to average bucket size, since a single task reads each bucket.
MAX_SKEW_RATIO = 3

# Target average rows per file in a large table, and the minimum rows that justify a separate task.
ROWS_PER_FILE = 1_000_000
ROWS_PER_TASK = 50_000


def estimate_bucket_count(df: DataFrame, partition_col: Column) -> int:
    """Estimate a bucket count that keeps files small and, given enough rows, uses all cores."""
    counts_df = df.groupBy(partition_col).count()
    total, avg = (
        int(count or 0)
        for count in counts_df.agg(F.sum("count"), F.avg("count")).first()
    )
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, total // ROWS_PER_TASK
    )
    return max(2, parallelism, avg // ROWS_PER_FILE)


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes each partition's rows into ``buckets`` by ``key``, sorted by ``key``."""

    key: Sequence[str]
    buckets: int

    def bucket(self) -> Column:
        """Return the bucket ID that Spark assigns to each row."""
        return F.pmod(F.hash(*self.key), self.buckets)

    def save(self, writer: DataFrameWriter, output_dir: Location) -> None:
        """Write bucketed, sorted files to a new directory."""
        table = f"demandlens_write_{uuid.uuid4().hex}"
        writer = writer.bucketBy(self.buckets, *self.key).sortBy(*self.key)
        writer.saveAsTable(table, path=output_dir.qualified())
        output_dir.spark.sql(f"DROP TABLE {table}")

    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame that is already repartitioned to one task per bucket.

        Like ``workspace.materialize``, but preserves the bucketing for downstream reads.
        """
        spark = df.sparkSession
        table = f"demandlens_kept_{uuid.uuid4().hex}"
        path = Location(spark, new_scratch_path(spark, label)).qualified()
        writer = df.write.format("parquet").bucketBy(self.buckets, *self.key)
        writer.saveAsTable(table, path=path, **PARQUET_OPTIONS)
        register_scratch_cleanup(lambda: spark.sql(f"DROP TABLE {table}"))
        return spark.table(table)

    def is_even(self, root: Location, subdirs: Sequence[str]) -> bool:
        """Return whether the largest bucket by file size fits one task or meets the skew limit."""
        files_df = root.spark.read.format("binaryFile").load(
            [f"{root}/{name}" for name in subdirs]
        )
        bucket_id = F.regexp_extract("path", r"_(\d+)\.[^/]*$", 1)
        sizes_df = files_df.groupBy(bucket_id).agg(F.sum("length").alias("bytes"))
        largest, total = sizes_df.agg(F.max("bytes"), F.sum("bytes")).first()
        return (
            fits_task(root.spark, largest)
            or largest <= MAX_SKEW_RATIO * total / self.buckets
        )

    def load(
        self, root: Location, subdirs: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read partition directories such as ``a=1/b=2`` through the root's external table."""
        specs = [dict(part.split("=") for part in name.split("/")) for name in subdirs]
        partition_cols = list(specs[0])
        key = ", ".join(self.key)
        extra_ddl = "".join(
            f", {name} string" for name in partition_cols if name not in schema.names
        )
        ddl = (
            f"({schema.toNullable().toDDL()}{extra_ddl}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_cols)})"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
        )
        spark, path = root.spark, root.qualified()
        table = (
            "demandlens_" + hashlib.sha256(f"{path} {ddl}".encode()).hexdigest()[:32]
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} {ddl} LOCATION {{path}}", path=path
        )

        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, specs))}"
        )
        value_exprs = (
            f"coalesce(string({name}), '{NULL_PARTITION}')" for name in partition_cols
        )
        partition_expr = f"concat_ws('/', {', '.join(value_exprs)})"
        partition_filter = is_one_of(
            partition_expr, ("/".join(spec.values()) for spec in specs)
        )
        return spark.table(table).filter(partition_filter).select(*schema.names)


def _partition_clause(place: dict[str, str]) -> str:
    values = (
        "NULL" if value == NULL_PARTITION else f"'{value}'" for value in place.values()
    )
    return f"PARTITION ({', '.join(map(' = '.join, zip(place, values)))})"
