"""Token counts of texts, kept in a cache by the digest of their content.

A text's count depends on its bytes and on the tokenizer alone, so the cache is a table of
counts by content digest under a folder for each tokenizer's digest. A run joins its texts to
it, encodes every different text that has no count yet once, and appends those counts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.byte_bpe import PATTERN
from marketlake.llm.shared import shared_root
from marketlake.llm.text import by_size


def _letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it is printable
    in Latin-1, else the next letter from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def byte_level_encoding(path: str) -> tiktoken.Encoding | None:
    """The encoding of a ``tokenizers`` file, if it is a byte-level BPE without normalisation.

    tiktoken then gives the same tokens several times as fast."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec.get("normalizer"):
        return None
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    letters = _letters()
    ranks = {bytes(letters[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("json", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts tokens as the library of the file does, without added special tokens.

    ``.model`` is for sentencepiece, ``.json`` for tokenizers."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    encoding = byte_level_encoding(path)
    if encoding:
        return lambda texts: [len(encoding.encode(t, allowed_special="all")) for t in texts]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(t.ids) for t in tokenizer.encode_batch(texts, add_special_tokens=False)]


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def with_token_counts(documents: DataFrame, tokenizer: str, cached: str, *, text: str = "text") -> DataFrame:
    """``row`` (a struct of the other columns), ``n_bytes`` and ``n_tokens`` of each document.

    ``tokenizer`` is a file that every machine has under this path; ``cached`` is the folder of
    the cache, which all executors share. Null counts as empty. Content is compared as it is:
    any normalisation beyond that could change its tokens."""
    spark = documents.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    table, schema = f"{cached}/{version}", "digest binary, n_tokens long"
    spark.createDataFrame([], schema).write.mode("append").parquet(table)  # so that it exists

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            counts = counter(tokenizer)(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"digest": batch.column("digest"), "n_tokens": pa.array(counts, pa.int64())})

    content = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select(_digest(content).alias("digest"), content.alias("text"))
    stored = spark.read.schema(schema).parquet(table)
    misses = texts.join(stored, "digest", "left_anti") if stored.take(1) else texts
    misses.dropDuplicates(["digest"]).mapInArrow(encode, schema).write.mode("append").parquet(table)
    counts = spark.read.schema(schema).parquet(table).dropDuplicates(["digest"])  # two runs may add the same text
    rows = documents.select(
        F.struct(*(c for c in documents.columns if c != text)).alias("row"), _digest(content).alias("digest"), F.octet_length(content).cast("long").alias("n_bytes")
    )
    return rows.join(counts, "digest").select("row", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer`` is byte_bpe_50k.json in ``$TOKENIZER_DIR`` by default. Each source has a
    cache of its own in the shared folder."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cached = f"{shared_root(spark)}/token-counts-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    found = with_token_counts(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), tokenizer, cached)
    return found.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
