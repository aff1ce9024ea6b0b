"""Byte-pair encoding and decoding of whole texts by walking a trie of their distinct words.

The last token of each prefix of a word decides its encoding: the token before it is the last
token of the shorter prefix, and so on.  Two words that begin alike share those last tokens.
So the distinct words are visited in the order of a depth-first walk of their trie, which is
their sorted order, and each shared prefix is worked out once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.batches import read, slices

#: How byte-level vocabularies split text into words before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEPT_WORDS = 400_000  # encodings that a worker keeps for later texts
START = 0xFFFFFFFF  # stands before the first token of a word


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteVocabulary:
    """Token ids and merge order from a tokenizer file of the byte-level kind."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("this is not a byte-level vocabulary")
        byte_of = byte_characters()
        word = lambda text: bytes(byte_of[c] for c in text)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {word(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(word(a), word(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))


class TrieEncoder:
    """Encodes words that arrive in any order; shares work among words that begin alike."""

    def __init__(self, vocabulary: ByteVocabulary):
        import regex

        self.vocabulary = vocabulary
        self.split = regex.compile(WORDS).findall
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})").split if special else None
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, text: bytes) -> list[bytes]:
        """Plain merging, for the short texts that tell which tokens may be neighbours."""
        parts = [text[i : i + 1] for i in range(len(text))]
        rank = self.vocabulary.rank
        while len(parts) > 1:
            best, at = min((rank.get((a, b), len(rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == len(rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can come after ``last`` (START at the start of a word)."""
        parts = [self.vocabulary.tokens[t] for t in (last, token) if t != START]
        found = self.pairs[last << 32 | token] = self.merge(b"".join(parts)) == parts
        return found

    def learn(self, words: set[str]) -> None:
        """Encode new words, in the order of a depth-first walk of their trie."""
        id_of, pairs, longest = self.vocabulary.ids.get, self.pairs, self.vocabulary.longest
        before, last, start_of = b"", [START], [0]  # of the first i bytes: the last token and its start
        for word, text in sorted((w.encode(), w) for w in words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], start_of[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = id_of(word[start:end])
                    if token is not None:
                        fits = pairs.get(last[start] << 32 | token)
                        if fits or fits is None and self.follows(last[start], token):
                            last.append(token)
                            start_of.append(start)
                            break
            before, end, out = word, len(word), []
            while end:
                out.append(last[end])
                end = start_of[end]
            self.known[text] = tuple(out[::-1])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in a row, and the number of each text's."""
        special = self.vocabulary.special
        split = [self.words(t) for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        if len(self.pairs) > 2 * KEPT_WORDS:
            self.pairs = {}
        self.known.update((t, (i,)) for t, i in special.items())
        self.learn(set().union(*split) - self.known.keys())
        known = self.known.__getitem__
        coded = [np.fromiter(chain.from_iterable(map(known, words)), np.int32) for words in split]
        return np.concatenate([np.zeros(0, np.int32), *coded]), np.array([len(c) for c in coded], np.int64)

    def words(self, text: str) -> list[str]:
        """The words of a text; a special token's string is one word."""
        if self.special is None or not any(s in text for s in self.vocabulary.special):
            return self.split(text)
        return [w for part in self.special(text) for w in ([part] if part in self.vocabulary.special else self.split(part))]


class Decoder:
    """Turns token ids back into text by gathering the tokens' bytes."""

    def __init__(self, vocabulary: ByteVocabulary):
        tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The text of each run of ``sizes`` ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.start[ids] - ends + lengths, lengths)
        data = self.bytes[shift + np.arange(len(shift))].tobytes()
        stops = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(stops, stops[1:])]


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> tuple[TrieEncoder, Decoder]:
    """One per Python worker, which Spark uses again for later tasks."""
    vocabulary = ByteVocabulary(definition)
    return TrieEncoder(vocabulary), Decoder(vocabulary)


def encode_and_decode(documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids, decoded): the token ids of each text, and the text that these ids give.

    Null and empty texts have no ids and decode to an empty text.  Repeated rows and null row ids
    stay as they are; other columns are ignored.  ``definition`` is the content of a tokenizer file.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _worker_encoder(definition)
        for rows in slices(batches, "text"):
            ids, sizes = encoder.encode([t or "" for t in rows["text"].to_pylist()])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(decoder.decode(ids, sizes), pa.string())],
                ["id", "ids", "decoded"],
            )

    kind = documents.schema[id_column].dataType.simpleString()
    return (
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(convert, f"id {kind}, ids array<int>, decoded string")
        .withColumnRenamed("id", id_column)
    )


def vocabulary_definition(name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    coded = encode_and_decode(read(spark, tables_dir, "documents"), vocabulary_definition())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
