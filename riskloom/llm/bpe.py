"""Byte-level BPE encoding and decoding with the rank file of a public tokenizer.

A long text is encoded in parallel. It is split into chunks that overlap, and each chunk is cut into
pre-tokens on its own. The matches of a chunk may be out of step at first, but once a match begins
where one of the chunk before begins, both go on alike: there the two are stitched. The pieces between
stitches hold whole pre-tokens, so they are encoded independently and their ids are put in a row.
A text whose neighbouring chunks never fall into step (say, one word longer than the overlap) is
encoded in one piece. Texts within one chunk need no stitches and are encoded where they are read.

Decoding puts the bytes of the ids in a row, so it gives back the text's own UTF-8 bytes.

Odd input: a null text counts as empty and has no ids; rows with equal ``doc_id`` and text are encoded
alike, each with a row of its own; other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.textarrays import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024
PART_BYTES = 1 << 20


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoder for the content of a rank file: a token in base64 and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def match_starts(text: str, pattern: str, size: int, overlap: int) -> list[int]:
    """Where pre-tokens begin in the parts of a chunk that it shares with its neighbours."""
    starts = (m.start() for m in regex.finditer(pattern, text))
    return [p for p in starts if p < overlap or p >= size]


def stitches(starts: list[set[int]], texts: list[str], size: int) -> list[int] | None:
    """Where to stitch neighbouring chunks, or None if two of them never fall into step.

    ``starts[k]`` holds match starts of chunk ``k``, counted from its own beginning; chunk ``k``
    begins at character ``k * size`` of the whole text. A stitch follows a character that is not white
    space, because how white space is cut depends on what comes after it. The last match of a chunk
    may have been cut short, so a stitch lies before it.
    """
    places = []
    for k in range(1, len(starts)):
        known, last = starts[k - 1], max(starts[k - 1], default=0)
        common = (p for p in sorted(starts[k]) if p + size in known and p + size <= last)
        place = next((p for p in common if not texts[k - 1][p + size - 1].isspace()), None)
        if place is None:
            return None
        places.append(k * size + place)
    return places


def split_points(text: str, pattern: str = SPLIT_PATTERN, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """Character offsets at which a text can be cut without changing its ids."""
    texts = [text[at : at + size + overlap] for at in range(0, max(len(text), 1), size)]
    return stitches([set(match_starts(t, pattern, size, overlap)) for t in texts], texts, size) or []


def with_ids(
    documents: DataFrame,
    ranks: bytes,
    summary: Callable[[tiktoken.Encoding, np.ndarray], tuple],
    fields: str,
    pattern: str = SPLIT_PATTERN,
    size: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """``doc_id`` and what ``summary`` makes of each text's ids, as columns ``fields`` (a DDL string).

    Ids stay with the task that made them, unless a text was split; ``summary`` decides what leaves it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {fields}"
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"))
    names = ["doc_id", *(f.split()[0] for f in fields.split(","))]

    def table(ids: pa.Array, rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
        columns = [pa.array(c, kinds.field(i + 1).type) for i, c in enumerate(zip(*rows))]
        return pa.RecordBatch.from_arrays([ids, *columns], names=names)

    kinds = pa.schema(_arrow_fields(documents.sparkSession, schema))

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value, pattern)
        for batch in batches:
            # Ids leave in small batches, for they take more memory than their texts.
            for first, end, _ in slices(batch.column("text"), PART_BYTES):
                part = batch.slice(first, end - first)
                ids = (np.array(encoder.encode_ordinary(t.as_py()), np.int32) for t in part.column("text"))
                yield table(part.column("doc_id"), [summary(encoder, i) for i in ids], kinds)

    short = texts.filter(F.length("text") <= size).mapInArrow(encode_rows, schema)

    # Rows of one text share a key; a row number would differ if a lost task ran again.
    long = texts.filter(F.length("text") > size)
    keyed = long.groupBy("doc_id", "text").count().withColumn("key", F.xxhash64("doc_id", "text"))
    chunk_no = F.explode(F.sequence(F.lit(0), F.expr(f"cast((length(text) - 1) div {size} as int)"))).alias("k")
    cut = (
        keyed.select("doc_id", "key", "count", "text", chunk_no)
        .select("doc_id", "key", "count", "k", F.substring("text", F.col("k") * size + 1, F.lit(size + overlap)).alias("text"))
        .repartition("key", "k")
    )

    def find_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [match_starts(t.as_py(), pattern, size, overlap) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(starts, pa.list_(pa.int32()))], names=[*batch.schema.names, "starts"]
            )

    found = T.StructField("starts", T.ArrayType(T.IntegerType()))
    matched = cut.mapInArrow(find_starts, T.StructType([*cut.schema, found]))

    def encode_groups(key: tuple, rows: pa.Table) -> pa.Table:
        encoder = encoding(shared.value, pattern)
        rows = rows.sort_by("k")
        pieces = rows.column("text").to_pylist()
        places = stitches([set(s) for s in rows.column("starts").to_pylist()], pieces, size)
        whole = "".join(piece[:size] for piece in pieces)
        bounds = [0, *(places or ()), len(whole)]
        ids = [np.array(encoder.encode_ordinary(whole[a:b]), np.int32) for a, b in zip(bounds, bounds[1:])]
        result = summary(encoder, np.concatenate(ids))
        n = rows.column("count")[0].as_py()
        doc_id = pa.array([rows.column("doc_id")[0].as_py()] * n, kinds.field(0).type)
        return pa.Table.from_batches([table(doc_id, [result] * n, kinds)])

    return short.unionByName(matched.groupBy("key").applyInArrow(encode_groups, schema))


def _arrow_fields(spark, schema: str) -> list[pa.Field]:
    """Arrow types of a DDL schema, by way of an empty table."""
    return list(spark.createDataFrame([], schema).toArrow().schema)


def id_text(ids: np.ndarray) -> bytes:
    """Decimal ids joined by commas."""
    return ",".join(map(str, ids.tolist())).encode()


def digests(encoder: tiktoken.Encoding, ids: np.ndarray) -> tuple[int, str, str]:
    """How many ids, the SHA-256 of their decimal form, and that of the bytes they decode to."""
    decoded = encoder.decode_bytes(ids.tolist())
    return len(ids), hashlib.sha256(id_text(ids)).hexdigest(), hashlib.sha256(decoded).hexdigest()


def encoded_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every text."""
    return with_ids(documents, ranks, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
