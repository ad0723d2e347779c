"""Encoding and decoding whole documents with a byte-pair vocabulary."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.bpe import TextEncoder
from meteoflux.llm.tables import documents, slices, texts


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of each document.

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is what the
    ids read back as. Both are empty for an empty text.
    """

    def encode(batches):
        encoder = TextEncoder(tokenizer_path)
        for batch, values in slices(batches):
            ids = encoder.encode(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every stored document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(documents(spark, tables_dir), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
