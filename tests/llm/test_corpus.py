"""Test that texts are read in small batches."""

from stallmark.llm.corpus import prepare_texts


def test_scan_reads_all_texts_in_small_batches(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "documents")
    session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 100) AS text"
    ).write.parquet(path)
    sizes = prepare_texts(session.read.parquet(path)).selectExpr("length(text) AS size")
    assert [row.size for row in sizes.collect()] == [3200] * 2000
    scan = sizes._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 3200 * 2000 / scan.executeColumnar().count() < 1 << 20
    assert session.conf.get("parquet.hadoop.vectored.io.enabled") == "false"


def test_preserves_explicit_session_buffer_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "1000")
    session.conf.set("spark.hadoop.parquet.hadoop.vectored.io.enabled", "true")
    prepare_texts(session.range(1).selectExpr("id AS doc_id", "'word' AS text"))
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "1000"
    assert session.conf.get("parquet.hadoop.vectored.io.enabled", None) is None
