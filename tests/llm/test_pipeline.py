"""The corpus pipeline from raw documents to token ids, on made-up documents."""

import base64

import corpus_pipeline
from riskloom.llm import jobs
from tests.llm.rows import ODD, documents, prose


def run(spark, folder, monkeypatch, docs):
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = [(r.doc_id, 1) for r in docs.collect() if r.doc_id is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(folder / "labels.parquet"))
    # A rank file with the single bytes only: token ids are the bytes of the text.
    ranks = b"\n".join(base64.b64encode(bytes([i])) + f" {i}".encode() for i in range(256))
    monkeypatch.setattr(jobs, "read_ranks", lambda: ranks)
    return {r.doc_id: bytes(r.ids).decode() for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_shared_passages_go_and_one_near_copy_stays(spark, tmp_path, monkeypatch):
    passage = prose(1000, 75)
    texts = [(i, f"{prose(i, 12)} {passage} {prose(i + 500, 13)}") for i in range(30)]
    words = prose(77, 300).split(" ")
    texts += [(100 + i, " ".join([*words[: 9 * i], f"own{i}", *words[9 * i + 1 :]])) for i in range(8)]
    kept = run(spark, tmp_path, monkeypatch, documents(spark, texts))
    assert sorted(kept) == [*range(30), 100]
    assert kept[0] == dict(texts)[0] and kept[100] == dict(texts)[100]
    # The ends of a passage share a line with the text around it, so its inner part goes.
    middle = passage[len(passage) // 3 : len(passage) // 2]
    assert [i for i in range(30) if middle in kept[i]] == [0]
    assert all(prose(i, 12)[:20] in kept[i] for i in range(30))


def test_odd_documents(spark, tmp_path, monkeypatch):
    kept = run(spark, tmp_path, monkeypatch, documents(spark, ODD))
    assert set(kept) <= {r[0] for r in ODD}
