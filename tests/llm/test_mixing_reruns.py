"""The mix depends on the documents alone; these are made up for the test."""

from tidewater.llm import mixing


def test_the_mix_is_the_same_with_more_partitions(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'s' || id % 3 as source", "1 + id * 7919 % 500 as size_")
    setting, found = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(setting)
    try:
        for n in (8, 64):
            spark.conf.set(setting, n)
            found.append(sorted(map(tuple, mixing.planned(docs.repartition(n)).select("doc_id", "copies_").collect())))
    finally:
        spark.conf.set(setting, before)
    assert found[0] == found[1] and len({copies for _, copies in found[0]}) > 1
