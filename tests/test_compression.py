"""Tests for compression of intermediate and published tables."""

import pyarrow.parquet as pq

from demandlens.sources.table import Table
from demandlens.sources.workspace import materialize
from tests.builders import values


def test_parquet_files_are_compressed_with_zstd(spark, tmp_path):
    df = spark.range(5, numPartitions=1)
    table = Table(spark, str(tmp_path))
    table.overwrite(df)
    for stored_df in (table.read(), materialize(df, "numbers")):
        (file,) = stored_df.inputFiles()
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
        assert values(stored_df, "id") == [0, 1, 2, 3, 4]
