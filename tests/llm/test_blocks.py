"""Blocks of documents stay small enough for a task, whether texts are many or long."""

from leadflow.llm.key_counts import BYTES_PER_BLOCK, DOCS_PER_BLOCK, blocks_for


def test_blocks_follow_rows_and_bytes(spark):
    rows = spark.range(3 * DOCS_PER_BLOCK)
    assert blocks_for(rows.selectExpr("id", "'a' text"), 1) == 4
    assert blocks_for(rows.selectExpr("id", "cast(null as string) text"), 9) == 9
    long_texts = spark.range(40).selectExpr("id", f"repeat('ab ', {BYTES_PER_BLOCK // 12}) text")
    assert blocks_for(long_texts, 1) == 10
    assert blocks_for(rows.limit(0).selectExpr("id", "'a' text"), 1) == 1
