"""The salted skew join returns exactly what a plain left join returns."""

from riskloom.functions.joins import heavy_keys, salted_left_join


def test_salted_join_matches_plain_join(spark):
    facts = [(i, 7 if i % 3 else (None if i % 5 == 0 else i % 11)) for i in range(600)]
    facts += [(1000 + i, 99) for i in range(5)]  # a key the dimension lacks
    fact = spark.createDataFrame(facts, "transaction_id long, client_id long")
    dim = spark.createDataFrame([(k, f"c{k}") for k in range(11)], "client_id long, name string")
    counts = fact.filter("client_id is not null").groupBy("client_id").count().withColumnRenamed("count", "n")
    hot = heavy_keys(counts, "client_id", "n", share=0.2)
    assert hot == [7]
    salted = salted_left_join(fact, dim, "client_id", hot, ["transaction_id"], buckets=16)
    plain = fact.join(dim, "client_id", "left")
    cols = ["transaction_id", "client_id", "name"]
    assert sorted(salted.select(*cols).collect()) == sorted(plain.select(*cols).collect())
    assert salted.count() == fact.count()
