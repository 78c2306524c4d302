import pyarrow as pa
from pyspark.sql import functions as F

from riskloom.llm import line_dedup
from riskloom.llm.textarrays import slices
from tests.llm.rows import ODD, documents, prose


def test_shared_passage_stays_in_one_document(spark):
    passage = prose(1000, 90)
    texts = [(i, f"{prose(i, 80)} {passage} {prose(i + 500, 80)}") for i in range(20)] + [(50, prose(50, 300))]
    result = {r.doc_id: r for r in line_dedup.without_repeated_chunks(documents(spark, texts)).collect()}
    assert result[0].text == dict(texts)[0] and result[50].text == dict(texts)[50]
    for i in range(1, 20):
        # The ends of the passage share a line with the text around it, so only its inner part goes.
        assert passage not in result[i].text
        assert result[i].removed_bytes > 0.4 * len(passage.encode())
        assert prose(i, 80)[:200] in result[i].text and prose(i + 500, 80)[-200:] in result[i].text


def test_passages_of_fifty_words_are_found(spark):
    texts = []
    for i in range(200):
        passage = prose(5000 + i, 52)
        texts += [(2 * i, f"{prose(i, 60)} {passage} {prose(i + 500, 70)}"), (2 * i + 1, f"{prose(i + 1000, 75)} {passage} {prose(i + 1500, 60)}")]
    result = {r.doc_id: r for r in line_dedup.without_repeated_chunks(documents(spark, texts)).collect()}
    assert not any(result[2 * i].removed_chunks for i in range(200))
    assert sum(result[2 * i + 1].removed_chunks > 0 for i in range(200)) >= 190


def test_chunks_do_not_depend_on_the_texts_around():
    def bodies(texts):
        (_, _, found), = slices(pa.array(texts))
        spans, _ = line_dedup.chunks(found)
        return [(int(t), found.data[a:b].tobytes()) for t, a, b in zip(spans.text, spans.starts, spans.ends)]

    texts = [prose(1, 90) + ".", " " + prose(2, 90), "", "a b", "\n" + prose(3, 200), " x"]
    assert bodies(texts) == [(i, body) for i, text in enumerate(texts) if text for _, body in bodies([text])]


def test_near_copies_can_count_as_one_document(spark):
    text, passage = prose(7, 200), prose(8, 90)
    rows = documents(spark, [(1, f"{prose(9, 60)} {passage}"), (2, f"{text} {passage}"), (3, f"{text} {passage}")])
    cut = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(rows).collect()}
    assert text[20:-80] in cut[2] and len(cut[3]) < 0.2 * len(text)
    groups = rows.selectExpr("doc_id", "xxhash64(text) AS text_hash", "least(doc_id, 2) AS component_id")
    grouped = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(rows, groups=groups).collect()}
    assert grouped[2] == grouped[3] == cut[2]
    assert passage in grouped[1] and passage not in grouped[2]


def test_columns_named_like_inner_ones(spark):
    names = ["cuts", "owner", "text_hash", "places", "holder", "keeper", "start"]
    rows = documents(spark, [(i, prose(3, 90)) for i in range(3)]).withColumns({n: F.lit(n) for n in names})
    result = line_dedup.without_repeated_chunks(rows).collect()
    assert all(r[n] == n for r in result for n in names)


def test_odd_rows(spark):
    result = line_dedup.without_repeated_chunks(documents(spark, ODD))
    assert result.columns[:-2] == documents(spark, ODD).columns
    assert sorted((r.doc_id or 0, r.text or "") for r in result.collect()) == sorted((d or 0, t or "") for d, t in ODD)
    assert line_dedup.without_repeated_chunks(documents(spark, [])).count() == 0
