from pyspark.sql import functions as F

from riskloom.llm import warc


def pages(spark, n):
    rows = [(i, f"http://example.org/{i}", "page " * (i % 3000), "x") for i in range(n)] + [(None, None, None, "x"), (1, "u", "h", "x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, record string")


def test_audit_finds_exactly_the_damaged_records(spark):
    original = warc.archive(pages(spark, 400), file_pages=100)
    assert warc.audit(original, original).count() == 0
    replica = original.filter("page_id is null or page_id not in (7, 300)").withColumn(
        "record", F.when(F.col("page_id") == 42, F.concat("record", F.lit("!"))).otherwise(F.col("record"))
    )
    damage = {(r.page_id, r.damage) for r in warc.audit(original, replica).collect()}
    assert damage == {(7, "missing"), (300, "missing"), (42, "changed")}
    assert {r.damage for r in warc.audit(replica.filter("page_id != 42"), original).collect()} == {"extra"}


def test_records_that_only_moved_are_not_damage(spark):
    original = warc.archive(pages(spark, 400), file_pages=100)
    longer = F.when(F.col("page_id") == 42, F.concat("record", F.lit("longer"))).otherwise(F.col("record"))
    replica = warc.laid_out(original.filter("page_id is null or page_id not in (7, 300)").withColumn("record", longer))
    found = warc.audit(original, replica).collect()
    assert sorted((r.page_id, r.damage) for r in found) == [(7, "missing"), (42, "changed"), (300, "missing")]
    places = {r.page_id: r.offset for r in original.collect()}
    assert all(r.offset == places[r.page_id] for r in found)


def test_one_lost_copy_of_a_repeated_page_is_missing_once(spark):
    same = pages(spark, 30).unionByName(pages(spark, 30)).unionByName(pages(spark, 30))
    original = warc.archive(same, file_pages=20)
    lost = original.filter("page_id = 5").orderBy("offset").first().offset
    replica = warc.laid_out(original.filter(f"page_id is null or page_id != 5 or offset != {lost}"))
    assert [(r.page_id, r.damage) for r in warc.audit(original, replica).collect()] == [(5, "missing")]


def test_records_lie_end_to_end(spark):
    rows = warc.archive(pages(spark, 50), file_pages=10).orderBy("file", "offset").collect()
    for before, after in zip(rows, rows[1:]):
        expected = before.offset + len(before.record.encode()) if before.file == after.file else 0
        assert after.offset == expected


def test_empty_archives_agree(spark):
    empty = warc.archive(pages(spark, 0).filter("false"))
    assert warc.audit(empty, empty).count() == 0
