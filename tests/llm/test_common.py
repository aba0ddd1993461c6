"""Tests for joining per-document results back to the source rows."""

from pyspark.sql.functions import col, count, count_if

from kerbside.llm.common import join_on_document_key, document_key


def test_join_is_one_to_one_for_many_documents_with_null_ids(spark):
    docs = spark.range(400_000).selectExpr(
        "bigint(null) AS doc_id", "md5(string(id)) AS text", "id"
    )
    joined = join_on_document_key(
        docs, docs.select(*document_key(), col("id").alias("found"))
    )
    assert tuple(
        joined.agg(count("*"), count_if(col("id") == col("found"))).first()
    ) == (400_000, 400_000)
