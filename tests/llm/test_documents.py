from __future__ import annotations

import pytest
from pyspark.sql.functions import array, explode, lit, xxhash64

from ratinglake.llm.documents import sample_labelled_docs
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("max_rows", [1, 300, 50_000])
def test_labelled_sample_matches_global_sort_by_id_hash(spark, max_rows):
    docs_df = spark.range(20_000).toDF("doc_id")
    labels_df = docs_df.withColumn("label", explode(array(lit(0), lit(1), lit(None))))
    expected_df = (
        docs_df.orderBy(xxhash64("doc_id")).limit(max_rows).withColumn("label", lit(1))
    )
    assert_same_rows(sample_labelled_docs(docs_df, labels_df, max_rows), expected_df)
