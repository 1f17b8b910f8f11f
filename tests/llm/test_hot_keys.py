from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtide.llm.hot_keys import KEY_ROWS_SETTING, HotKeys


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, setting, how):
    setting(KEY_ROWS_SETTING, 25)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(3_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 499, 7)) AS key"
    )
    lookup_df = spark.range(0, 499, 2).selectExpr("id AS key", "-id AS value")
    hot_keys = HotKeys.among(
        skewed_df.groupBy("key").agg(F.count("*").alias("size")), "key"
    )
    assert hot_keys.salts.collect() == [(0, 61)]

    joined = (
        hot_keys.join(skewed_df, lookup_df, "id", how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row.task for row in joined if row.key == 0).values()) < 500
