"""Token ids of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.tables import ROW, packed_row

MAX_TOKENS = 2048
CACHED_WORDS = 1_000_000
PROBE = "Mixed Case, naïve café — it's (1999)\nfin!!! ÉTÉ straße"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Remembers the ids of each word, as little-endian 32-bit bytes.

    Texts repeat most of their words, so encoding becomes a lookup. A tokenizer
    whose tokens reach over white space is recognised by a probe text; it then
    encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.by_letters = self.by_words = True
        self.by_letters = self.text(PROBE) == self.whole(PROBE)
        self.clear()
        self.by_words = self.text(PROBE) == self.whole(PROBE)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        body, mark = (word, "") if word.isalpha() else (word[:-1], word[-1:])
        if len(word.lower()) != len(word):
            # "İ" becomes a letter and a mark, and the mark parts words.
            ids = self.whole(word)
        elif self.by_letters and mark and mark in ".,;:!?" and body.isalpha():
            ids = self[body] + self[mark]
        elif self.by_letters and word.isalpha() and word.isascii():
            # A run of letters is one piece: only the merges remain to be done.
            ids = np.array([t.id for t in self.model.tokenize(word.lower())], "<u4").tobytes()
        elif (
            self.by_letters and word.isalpha() and max(word) < "ɐ" and unicodedata.is_normalized("NFC", word)
        ):
            ids = np.array([t.id for t in self.model.tokenize(byte_letters(word.lower()))], "<u4").tobytes()
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if not self.by_words:
            return self.whole(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs: it keeps the words it knows."""
    return WordEncoder(tokenizer_json)


def _byte_table() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 as itself,
    the others as the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_TABLE = _byte_table()


def byte_letters(word: str) -> str:
    return word.encode().decode("latin-1").translate(BYTE_TABLE)


def token_pieces(
    docs: DataFrame, tokenizer_path: str | None = None, max_tokens: int = MAX_TOKENS, end_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """The token ids of every text, followed by ``end_id``.

    Returns row (the columns of ``docs`` but text), piece (from 0), start (ids of
    the document before this piece), length and ids (little-endian unsigned numbers of
    ``id_bytes`` bytes, 4 or 2). Only documents of more than ``max_tokens`` ids are cut, and only
    their last piece may be shorter. A null text counts as empty: one piece that
    holds the end id.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json.value)
        for batch in batches:
            source, piece, start, ids = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                encoded = encoder.text(text.as_py() or "") + end
                for k in range(0, len(encoded), 4 * max_tokens):
                    source.append(i)
                    piece.append(k // (4 * max_tokens))
                    start.append(k // 4)
                    ids.append(encoded[k : k + 4 * max_tokens])
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            if id_bytes == 2:
                ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids]
            yield pa.record_batch(
                [batch.column(ROW).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), lengths, pa.array(ids, pa.binary())],
                names=[ROW, "piece", "start", "length", "ids"],
            )

    packed = docs.select(packed_row(docs.drop("text")), F.col("text").cast("string").alias("text"))
    schema = packed.select(
        ROW, F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
        F.lit(0).cast("long").alias("length"), F.lit(b"").alias("ids"),
    ).schema
    return packed.mapInArrow(pieces, schema)
