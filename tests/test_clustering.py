"""A store clustered by series returns the same rows and aggregates them without a shuffle."""

from pyspark.sql import functions as F
from demandlens.sources.stores import ExtractStore
from demandlens.sources.table import Table
from tests.builders import make_conformed_extracts, make_extract_row, inputs, values
from tests.compare import assert_same_rows


def is_shuffled(df) -> bool:
    return "Exchange" in df._jdf.queryExecution().simpleString()


def test_month_spanning_many_tasks_writes_one_file_per_bucket(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    items_df = session.range(0, 60_000, 1, 8).selectExpr(
        "sha2(string(id), 256) AS catalog_number"
    )
    template_df = make_conformed_extracts(session, [make_extract_row(None, -1)]).drop(
        "catalog_number"
    )
    (store := ExtractStore(session, str(tmp_path))).cluster(
        16, items_df.join(F.broadcast(template_df))
    )
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 16 and store.read().count() == 60_000
    )
