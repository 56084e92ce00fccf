"""BPE encoding by a queue of merges, decoding by joining vocabulary strings.

The tokenizer file (JSON) gives a byte-level vocabulary, its merges in order of
rank, and tokens added to it, such as an end-of-text mark. Added tokens are cut
out of a text first. The rest is split into pre-tokens by the vocabulary's
pattern, and each pre-token is encoded by itself.

A pre-token starts as a doubly linked list of one symbol a byte. All neighbours
that can merge wait in a priority queue, best rank first and then from left to
right. A merge joins two symbols and queues the new neighbours; an entry whose
symbols have changed since is stale and is skipped. So a pre-token of n bytes
takes n log n steps, however long it is.
"""

from __future__ import annotations

import json
import os
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.byte_bpe import BYTE_CHARACTERS, SPLIT_PATTERN
from dockline.sources.tables import read_table

# Pre-tokens whose ids a worker remembers, and the longest one it does.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 40
_POSITION = 1 << 40


class MergeQueueBpe(dict):
    """Encoder and decoder of one tokenizer file; as a dict, the ids of pre-tokens met before."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split["use_regex"] or split["add_prefix_space"]:
            raise ValueError("not a byte-level BPE tokenizer with the usual split pattern")
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = model["vocab"]
        self.width = 1 + max([*vocabulary.values(), *added.values()])
        self.byte_ids = [vocabulary[chr(c)] for c in BYTE_CHARACTERS]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {vocabulary[a] * self.width + vocabulary[b]: i for i, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        byte_of = {chr(c): b for b, c in enumerate(BYTE_CHARACTERS)}
        self.strings = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()} \
            | {i: text.encode() for text, i in added.items()}
        self.added = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.split = regex.compile(SPLIT_PATTERN)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one pre-token."""
        rank, width = self.rank, self.width
        ids = [self.byte_ids[b] for b in word]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [r * _POSITION + i for i in range(n - 1) if (r := rank.get(ids[i] * width + ids[i + 1])) is not None]
        heapify(queue)
        while queue:
            r, i = divmod(heappop(queue), _POSITION)
            j = after[i]
            if ids[i] < 0 or j == n or rank.get(ids[i] * width + ids[j]) != r:
                continue  # stale
            ids[i], ids[j] = self.merged[r], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get(ids[i] * width + ids[k])) is not None:
                    heappush(queue, r * _POSITION + i)
            h = before[i]
            if h >= 0 and (r := rank.get(ids[h] * width + ids[i])) is not None:
                heappush(queue, r * _POSITION + h)
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merge(word.encode()), "<u4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's token ids, packed as little-endian unsigned 32-bit integers."""
        if self.cut is None:
            return b"".join(map(self.__getitem__, self.split.findall(text)))
        return b"".join(
            self.added[part] if i % 2 else b"".join(map(self.__getitem__, self.split.findall(part)))
            for i, part in enumerate(self.cut.split(text)))

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def default_tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def _loaded(tokenizer_json: str) -> MergeQueueBpe:
    """One encoder per worker and tokenizer."""
    return MergeQueueBpe(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit integers,
    packed) and ``decoded``. A null or empty text has no tokens. The string of
    an added token in a text becomes that token. Repeated rows give repeated
    results; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # about two megabytes, sent with the task
        spec = file.read()

    def run(batches):
        bpe = _loaded(spec)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for the ``documents`` table.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    out = encode_documents(read_table(spark, folder, "documents"), default_tokenizer_file())
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
