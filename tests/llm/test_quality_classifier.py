from riskloom.llm import quality_classifier
from tests.llm.rows import ODD, documents, prose


def test_held_out_documents_are_told_apart(spark):
    good = [(i, prose(i, 60)) for i in range(0, 300, 2)]
    # Made-up junk: every word ends in a run of symbols.
    bad = [(i, prose(i, 60).replace(" ", "### ")) for i in range(1, 300, 2)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, 1 - i % 2, "extra") for i in range(200)] + [(999, 1, "")], "doc_id long, quality int, text string")
    model = quality_classifier.fit(docs, labels)
    scores = {r.doc_id: r.quality_score for r in quality_classifier.with_score(docs, model).collect()}
    held_out = range(200, 300)
    right = sum((scores[i] >= quality_classifier.THRESHOLD) == (i % 2 == 0) for i in held_out)
    assert right >= 98


def test_odd_rows_get_a_score(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(5, 1), (7, 0), (8, None), (None, 1), (1, 0), (5, 1)], "doc_id long, quality int")
    for known in (labels, labels.filter("quality = 1"), labels.filter("false")):
        scored = quality_classifier.with_score(docs, quality_classifier.fit(docs, known)).collect()
        assert len(scored) == len(ODD) and all(0 <= r.quality_score <= 1 for r in scored)
    assert quality_classifier.with_score(documents(spark, []), quality_classifier.fit(docs, labels)).count() == 0
