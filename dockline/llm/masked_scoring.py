"""Scoring documents by masked pseudo-likelihood.

A small network predicts every token from the two tokens on either side of it.
The sum of the log-probabilities of a document's own tokens is its score: text
like the rest of the corpus scores high, noise scores low.

The network knows the most frequent words of all documents by themselves; other
words share buckets. The probability of such a word is that of its bucket, given
the context, times the word's own share of the bucket, so every word of the corpus
counts by how common it is. These shares stay in a Spark table, joined to the words
of each document. The output is a softmax over groups and then within the group.
The network is written in numpy. In each round every task trains on its share of
the documents from the same start, and Spark averages the weights, each task
counting as many times as it has tokens. Every document is used once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm.text_blocks import staged, text_blocks, word_codes, word_ranges
from dockline.sources.tables import read_table

GROUP = 32
VOCABULARY = GROUP * GROUP
BUCKETS = 256  # of the vocabulary, for words that are not frequent
# Taken off every count in a bucket: a word seen once is less common than its one occurrence says.
DISCOUNT = 0.5
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
ROUNDS = 2
BATCH = 4096
LEARNING_RATE = 0.5

_SHAPES = {"context": (len(OFFSETS), VOCABULARY + 1, HIDDEN), "bias": (HIDDEN,),
           "group": (HIDDEN, GROUP), "group_bias": (GROUP,),
           "member": (GROUP, HIDDEN, GROUP), "member_bias": (GROUP, GROUP)}


def initial_weights(share: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights, with biases that predict each token by its share of the corpus."""
    rng = np.random.default_rng(5)
    w = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in _SHAPES.items()}
    groups = share.reshape(GROUP, GROUP)
    w["bias"][:] = 0
    w["group_bias"][:] = np.log(groups.sum(axis=1))
    w["member_bias"][:] = np.log(groups / groups.sum(axis=1, keepdims=True))
    return w


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in _SHAPES])


def _shaped(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES.values()])[:-1]
    return {k: part.reshape(shape).astype(np.float32) for (k, shape), part in zip(_SHAPES.items(), np.split(flat, ends), strict=True)}


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (by its code) occurs in all documents."""
    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text"), 8 << 20):
                starts, ends, _ = word_ranges(data, offsets)
                word, n = np.unique(word_codes(data, starts, ends).view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the most frequent words, sorted, and the share of each token id in all documents."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = sorted((np.uint64(row.word % 2**64), row.n)
                 for row in counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - BUCKETS).collect())
    share = np.full(VOCABULARY, (total - sum(n for _, n in top) + 1) / BUCKETS)
    share[:VOCABULARY - BUCKETS] = 0.5  # ids that no word has
    share[:len(top)] = [n for _, n in top]
    return np.array([code for code, _ in top], np.uint64), share / share.sum()


def bucket_shares(counts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For every word outside the vocabulary, the logarithm of its share of its bucket: ``word, log_share``."""
    others = counts.where(~F.col("word").isin(vocabulary.view(np.int64).tolist())) \
        .select("word", F.pmod("word", F.lit(BUCKETS)).alias("bucket"), (F.col("n") - DISCOUNT).alias("n"))
    totals = others.groupBy("bucket").agg(F.sum("n").alias("total"))
    return others.join(F.broadcast(totals), "bucket").select("word", F.log(F.col("n") / F.col("total")).alias("log_share"))


def token_blocks(column: pa.Array, vocabulary: np.ndarray):
    """Blocks of texts: first row, last row + 1, token ids, context ids by offset, first token of each row, word codes."""
    for lo, hi, data, offsets in text_blocks(column):
        starts, ends, first = word_ranges(data, offsets)
        codes = word_codes(data, starts, ends)
        ids = (VOCABULARY - BUCKETS + codes % np.uint64(BUCKETS)).astype(np.int16)
        if len(vocabulary):
            place = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
            ids = np.where(vocabulary[place] == codes, place.astype(np.int16), ids)
        row = np.repeat(np.arange(hi - lo), np.diff(first))
        at = np.arange(len(ids))
        context = np.full((len(OFFSETS), len(ids)), VOCABULARY, np.int16)  # beyond either end of the text
        for k, offset in enumerate(OFFSETS):
            inside = (at + offset >= first[row]) & (at + offset < first[row + 1])
            context[k, inside] = ids[at[inside] + offset]
        yield lo, hi, ids, context, first, codes


def _chosen(scores: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the target under a softmax of each row; ``scores`` turn into probabilities."""
    picked = scores[np.arange(len(target)), target]
    np.exp(scores, out=scores)  # weights stay small, so this cannot overflow
    total = scores.sum(axis=1)
    scores /= total[:, None]
    return picked - np.log(total), scores


def _hidden(w: dict[str, np.ndarray], context: np.ndarray) -> np.ndarray:
    h = w["context"][0].take(context[0], axis=0)
    for k in range(1, len(OFFSETS)):
        h += w["context"][k].take(context[k], axis=0)
    h += w["bias"]
    return np.tanh(h, out=h)


def _by_group(ids: np.ndarray):
    """The places of the tokens of each output group that occurs."""
    order = np.argsort(ids // GROUP, kind="stable")
    at = np.searchsorted(ids[order] // GROUP, np.arange(GROUP + 1))
    return [(g, order[a:b]) for g, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a]


def log_probabilities(w: dict[str, np.ndarray], ids: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Log-probability of each token given its context."""
    out = np.zeros(len(ids))
    for lo in range(0, len(ids), BATCH):
        own = ids[lo:lo + BATCH]
        h = _hidden(w, context[:, lo:lo + BATCH])
        part, _ = _chosen(h @ w["group"] + w["group_bias"], own // GROUP)
        for g, at in _by_group(own):
            part[at] += _chosen(h[at] @ w["member"][g] + w["member_bias"][g], own[at] % GROUP)[0]
        out[lo:lo + len(own)] = part
    return out


def train_step(w: dict[str, np.ndarray], ids: np.ndarray, context: np.ndarray, rate: float) -> None:
    """One step of gradient descent on a batch of tokens, in place."""
    h = _hidden(w, context)
    n, rate = len(ids), np.float32(rate)
    _, error = _chosen(h @ w["group"] + w["group_bias"], ids // GROUP)
    error[np.arange(n), ids // GROUP] -= 1
    back = error @ w["group"].T
    w["group"] -= rate / n * (h.T @ error)
    w["group_bias"] -= rate / n * error.sum(axis=0)
    for g, at in _by_group(ids):
        _, error = _chosen(h[at] @ w["member"][g] + w["member_bias"][g], ids[at] % GROUP)
        error[np.arange(len(at)), ids[at] % GROUP] -= 1
        back[at] += error @ w["member"][g].T
        w["member"][g] -= rate / n * (h[at].T @ error)
        w["member_bias"][g] -= rate / n * error.sum(axis=0)
    back *= 1 - h * h
    w["bias"] -= rate / n * back.sum(axis=0)
    for k in range(len(OFFSETS)):
        order = np.argsort(context[k], kind="stable")
        token = context[k][order]
        first = np.flatnonzero(np.diff(token, prepend=-1))
        # A token's row moves by its mean error, damped while it is rare in the batch.
        count = np.diff(first, append=n)[:, None]
        w["context"][k][token[first]] -= rate * np.add.reduceat(back[order], first) / np.sqrt(n * count).astype(np.float32)


def train(docs: DataFrame, vocabulary: np.ndarray, share: np.ndarray) -> dict[str, np.ndarray]:
    """Weights trained on all documents: one part of them per round, averaged over tasks."""
    weights = initial_weights(share)
    texts = docs.select("text", F.pmod(F.xxhash64("text"), F.lit(ROUNDS)).alias("round"))
    for r in range(ROUNDS):
        start = _flat(weights)

        def fit(batches, start=start):
            w, seen = _shaped(start), 0
            for batch in batches:
                for _, _, ids, context, _, _ in token_blocks(batch.column("text"), vocabulary):
                    for lo in range(0, len(ids), BATCH):
                        train_step(w, ids[lo:lo + BATCH], context[:, lo:lo + BATCH], LEARNING_RATE)
                    seen += len(ids)
            if seen:
                flat = _flat(w).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen),
                                                  pa.array(np.full(len(flat), seen, np.int64))], ["i", "weighted", "tokens"])

        mean = texts.where(F.col("round") == r).select("text").mapInArrow(fit, "i long, weighted double, tokens long") \
            .groupBy("i").agg((F.sum("weighted") / F.sum("tokens")).alias("w")).toPandas()
        if len(mean):  # one row per weight of the network
            weights = _shaped(mean.sort_values("i")["w"].to_numpy())
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Pseudo-likelihood of every whole text: ``doc_id, n_tokens, log_likelihood, mean_log_likelihood``.

    Natural logarithms. A null or empty text has no tokens, the sum 0 and a null
    mean. Repeated rows get equal scores; other columns are ignored.
    """
    counts = staged(count_words(docs), "word-counts")
    vocabulary, share = learn_vocabulary(counts)
    weights = train(docs, vocabulary, share)

    def score(batches):
        for batch in batches:
            for lo, hi, ids, context, first, codes in token_blocks(batch.column("text"), vocabulary):
                sums = np.concatenate([[0], np.cumsum(log_probabilities(weights, ids, context))])
                shared = ids >= VOCABULARY - BUCKETS
                at = np.concatenate([[0], np.cumsum(shared)])[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(lo, hi - lo), batch.column("doc_id").slice(lo, hi - lo).cast(pa.int64()),
                     pa.array(np.diff(first), pa.int64()), pa.array(sums[first[1:]] - sums[first[:-1]]),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(codes[shared].view(np.int64)))],
                    ["row", "doc_id", "n_tokens", "by_bucket", "words"])

    # Written once, so that the row numbers hold on both sides of the join.
    scored = staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, by_bucket double, words array<long>"), "bucket-scores")
    within = scored.select("row", F.explode("words").alias("word")) \
        .join(bucket_shares(counts, vocabulary).hint("shuffle_hash"), "word") \
        .groupBy("row").agg(F.sum("log_share").alias("in_bucket"))
    total = F.col("by_bucket") + F.coalesce("in_bucket", F.lit(0.0))
    return scored.drop("words").join(within, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood"),
        F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_likelihood"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of the ``documents`` table."""
    return score_documents(read_table(spark, folder, "documents"))
