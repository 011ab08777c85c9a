"""Tests for compression of report documents in the document store."""

from demandlens.sources.stores import DocumentStore, Served


def test_documents_are_compressed_and_round_trip_unchanged(spark, tmp_path):
    trend_expr = (
        "transform(sequence(1, 5000), n -> named_struct('item', 'A', 'actual', n))"
    )
    documents_df = spark.range(1).selectExpr(
        "id AS portfolio_id", f"{trend_expr} AS document"
    )
    store = DocumentStore(spark, str(tmp_path))
    store.publish(documents_df, Served.of(documents_df))
    assert store.document(0).collect() == documents_df.collect()
    (json_text,) = documents_df.toJSON().collect()
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
        < len(json_text) / 5
    )
