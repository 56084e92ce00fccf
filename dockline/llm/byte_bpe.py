"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The rank file lists a byte-level vocabulary: each token's bytes and its merge
rank. From it alone a sentencepiece BPE model is serialised: every byte stands
for one printable character, a piece's score is its negative rank, and
normalisation leaves the text as it is. Sentencepiece then merges the best
ranked neighbours first, as the vocabulary intends.

A text is cut into pre-tokens by the vocabulary's split pattern, and no merge
crosses a cut: in the mapped text a space, which no piece contains, stands
between pre-tokens. Decoding maps the pieces' characters back to bytes.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.sources.tables import read_table

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pre-tokens encoded in one call, so that a long text needs bounded memory.
PRE_TOKENS_AT_ONCE = 100_000
_CUT = "\ud800"  # cannot occur in a text
_CUT_BYTES = _CUT.encode("utf-8", "surrogatepass")


def _characters() -> np.ndarray:
    """A character for each byte: Latin-1 where printable, else the code points from 256 on.

    0xFF never occurs in UTF-8. While encoding it marks a cut, shown as a space.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    out = np.zeros(256, np.uint16)
    out[shown] = shown
    hidden = np.flatnonzero(out == 0)
    out[hidden] = 256 + np.arange(len(hidden))
    return out


BYTE_CHARACTERS = _characters()


def _field(number: int, payload: bytes | int | float) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length-delimited value."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        out.append(n)
        return bytes(out)

    if isinstance(payload, int):
        return varint(number << 3) + varint(payload)
    if isinstance(payload, float):
        return varint(number << 3 | 5) + np.float32(payload).tobytes()
    return varint(number << 3 | 2) + varint(len(payload)) + payload


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the next id is unknown text."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))

    def shown(token: bytes) -> str:
        return "".join(map(chr, BYTE_CHARACTERS[np.frombuffer(token, np.uint8)]))

    by_rank = sorted((rank, token) for token, rank in ranks.items())
    if [rank for rank, _ in by_rank] != list(range(len(by_rank))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = b"".join(piece(shown(token), float(-rank), 1) for rank, token in by_rank)
    unknown = len(by_rank)
    absent = (1 << 64) - 1  # -1: no such token
    trainer = b"".join([_field(3, 2), _field(4, unknown + 1), _field(40, unknown), *(_field(n, absent) for n in (41, 42, 43))])
    normalizer = b"".join([_field(1, b"identity"), *(_field(n, 0) for n in (3, 4, 5))])
    return pieces + piece("<unk>", 0.0, 2) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self.unknown = len(ranks)
        byte_of = {chr(c): b for b, c in enumerate(BYTE_CHARACTERS)}
        self.pieces = [bytes(byte_of[c] for c in self.model.id_to_piece(i)) for i in range(self.unknown)]
        self.split = regex.compile(SPLIT_PATTERN)
        self.shown = BYTE_CHARACTERS.copy()
        self.shown[255] = 32

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, each pre-token encoded by itself."""
        words = self.split.findall(text)
        out = [np.zeros(0, np.uint32)]
        for lo in range(0, len(words), PRE_TOKENS_AT_ONCE):
            raw = _CUT.join(words[lo:lo + PRE_TOKENS_AT_ONCE]).encode("utf-8", "surrogatepass").replace(_CUT_BYTES, b"\xff")
            mapped = self.shown[np.frombuffer(raw, np.uint8)].tobytes().decode("utf-16-le")
            ids = np.array(self.model.encode(mapped), np.uint32)
            out.append(ids[ids != self.unknown])
        return np.concatenate(out)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def default_rank_file() -> str:
    """The vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def _loaded(rank_lines: bytes) -> ByteBpe:
    """One model per worker and vocabulary."""
    return ByteBpe(rank_lines)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    ``rank_file`` is a file of base64 tokens and ranks. Returns ``doc_id,
    n_tokens, ids`` (little-endian unsigned 32-bit integers, packed) and
    ``decoded`` (bytes). A null or empty text has no tokens. Special-token
    strings are ordinary text. Repeated rows give repeated results; other
    columns are ignored.
    """
    with open(rank_file, "rb") as file:  # a vocabulary of about a megabyte, sent with the task
        lines = file.read()

    def run(batches):
        bpe = _loaded(lines)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    pa.array([bpe.decode(x) for x in ids], pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for the ``documents`` table.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    out = encode_documents(read_table(spark, folder, "documents"), default_rank_file())
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
