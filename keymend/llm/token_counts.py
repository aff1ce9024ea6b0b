"""Token counts of whole texts, without building the tokens."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.batches import byte_lengths, read, slices
from keymend.llm.transducer import SPACE, CountingTransducer

CONTEXT_TOKENS = 4096
SLICE_BYTES = 8 << 20

#: Compiled transducers of this Python worker, which Spark uses again for later tasks.
_compiled: dict[int, CountingTransducer] = {}


def piece_priorities(model_file: str) -> dict[str, float]:
    """Pieces and merge priorities of a piece model that leaves texts as they are."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.encode(" ﬁ  ", out_type=str) == model.encode("fi", out_type=str):
        raise ValueError(f"{model_file} rewrites texts before it splits them")
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)}


def count_texts(transducer: CountingTransducer, texts: pa.Array) -> np.ndarray:
    """Tokens of each text; 0 for null and empty ones.

    No merge reaches from a word into the next one's space, so each distinct word is read once.
    Texts with runs of spaces are read whole.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, f"^ |  |{SPACE}").to_numpy(zero_copy_only=False)
    filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
    if any(SPACE in piece.lstrip(SPACE) for piece in transducer.priority):
        whole = filled
    tokens = np.zeros(len(texts), np.int64)
    if len(rows := np.flatnonzero(whole)):
        tokens[rows] = transducer.count([SPACE + t.replace(" ", SPACE) for t in texts.take(pa.array(rows)).to_pylist()])
    if len(rows := np.flatnonzero(filled & ~whole)):
        words = pc.split_pattern(texts.take(pa.array(rows)), " ")
        coded = words.flatten().dictionary_encode()
        counts = transducer.count([SPACE + w for w in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        tokens[rows] = np.add.reduceat(counts, words.offsets.to_numpy()[:-1] - words.offsets[0].as_py())
    return tokens


def count_tokens(documents: DataFrame, priorities: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for each row.

    Null and empty texts have 0 bytes and 0 tokens.  Repeated rows and null ids stay as they are;
    other columns are ignored.
    """

    model = zlib.crc32(repr(sorted(priorities.items())).encode())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _compiled:
            _compiled.clear()
            _compiled[model] = CountingTransducer(priorities)
        for rows in slices(batches, "text", SLICE_BYTES):
            counts = pa.array(count_texts(_compiled[model], rows["text"]))
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(byte_lengths(rows["text"])), counts], ["id", "n_bytes", "n_tokens"])

    kind = documents.schema[id_column].dataType.simpleString()
    counted = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        count, f"id {kind}, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, tables_dir, "documents"), piece_priorities(model)).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )
