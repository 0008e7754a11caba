"""Scoring texts with an n-gram model by deleted interpolation.

The chance of a word is a mixture of its relative frequency after the word
before it and its smoothed overall frequency.  How much the pair counts depends
on how often the context was seen: each context-frequency bucket has its own
weight, learned by expectation-maximisation on training texts whose own count
is deleted first.

Counts are global and texts are many, so texts are dealt to groups and words
and pairs to parts.  Tasks send each part the distinct keys of a group with
their training counts, packed into byte arrays; the part adds up all groups and
sends back totals in key order, from which the group's texts are scored.  A
word as frequent as any is one key per group, and no table of counts is ever
sent to all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir
from .wordhash import mix, slices, word_hashes

SMOOTHING = 0.1
GROUP_TEXTS = 2048
PART_TEXTS = 1024
SLICE_WORDS = 1_000_000
# Keys are a part number and 40 more bits, the last of which tells words from pairs.
KEY_BYTES = 5
END = np.uint64(0x5851F42D4C957F2D)
BUCKETS = 48
RATIO_BINS = 8
EM_ROUNDS = 100
# The mixture weights are learned on a tenth of the training texts, but on this many at least.
WEIGHING_TEXTS = 1000


def keys_of(texts: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and of the pairs that end in them, and where each text begins.

    Every text is closed by an end token, which is also the first context.
    """
    hashes, begins = word_hashes(texts)
    lengths = np.diff(begins)
    starts = begins + np.arange(len(begins))
    token = np.full(len(hashes) + len(lengths), END)
    token[np.arange(len(hashes)) + np.repeat(np.arange(len(lengths)), lengths)] = hashes
    before = np.concatenate([[END], token[:-1]]).astype(np.uint64)
    pair = mix(before * np.uint64(3) + token)
    return _key(token, parts, 0), _key(pair, parts, 1), starts


def _key(h: np.ndarray, parts: int, kind: int) -> np.ndarray:
    """Part in the upper 24 bits, then 39 bits of the hash and the kind."""
    part = (h >> np.uint64(40)) % np.uint64(parts)
    return (part << np.uint64(40)) | ((h & np.uint64((1 << 39) - 1)) << np.uint64(1)) | np.uint64(kind)


def _pack(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // KEY_BYTES, 8), np.uint8)
    out[:, :KEY_BYTES] = np.frombuffer(data, np.uint8).reshape(KEY_BYTES, -1).T
    return out.reshape(-1).view("<u8")


def _pack_totals(totals: np.ndarray) -> bytes:
    """Most totals are small: byte by byte, their upper bytes are long runs of zeros."""
    return zlib.compress(np.ascontiguousarray(totals.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack_totals(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).reshape(-1).view("<i8")


def _requests(parts: int):
    """From ``group, train, text`` rows to one row of packed keys for each part and slice of the rows."""

    def send(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        key, group, count = (np.concatenate(x) for x in zip(*held))
        held.clear()
        major = ((key >> np.uint64(40)) << np.uint64(32)) | group.astype(np.uint64)
        order = np.lexsort((key, major))
        key, major, count = key[order], major[order], count[order]
        new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (major[1:] != major[:-1])]))
        count, key, major = np.add.reduceat(count, new), key[new], major[new]
        part = key >> np.uint64(40)
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            groups, sizes = np.unique(major[a:b] & np.uint64(0xFFFFFFFF), return_counts=True)
            rows.append((int(part[a]), _pack_totals(groups), _pack_totals(sizes), _pack(key[a:b]), _pack_totals(count[a:b])))
        return pd.DataFrame(rows, columns=["part", "groups", "sizes", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words and pairs have no key in common; one after the other they take half the memory.
        words, pairs, n = [], [], 0
        for batch in batches:
            for rows in slices(batch, "text"):
                word, pair, starts = keys_of(rows.column("text"), parts)
                lengths = np.diff(starts)
                group = np.repeat(rows.column("group").to_numpy(), lengths)
                count = np.repeat(rows.column("train").to_numpy(zero_copy_only=False).astype(np.int32), lengths)
                words.append((word, group, count))
                pairs.append((pair, group, count))
                n += len(word)
                if n > SLICE_WORDS:
                    for held in (words, pairs):
                        yield pa.RecordBatch.from_pandas(send(held), preserve_index=False)
                    n = 0
        for held in (words, pairs):
            if held:
                yield pa.RecordBatch.from_pandas(send(held), preserve_index=False)
        pa.default_memory_pool().release_unused()

    return run


def _add_up(requests: pd.DataFrame) -> pd.DataFrame:
    """Totals of one part's keys for every group that asked, in key order.

    The row of group -1 has the part's number of training tokens and of
    distinct ones.
    """
    read = lambda column: np.concatenate([_unpack_totals(x) for x in requests[column]])
    keys = np.concatenate([_unpack(x) for x in requests["keys"]])
    group = np.repeat(read("groups"), read("sizes"))
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, read("counts"), len(distinct)).astype(np.int64)
    words = totals[(distinct & np.uint64(1)) == 0]
    part = requests["part"].iloc[0]
    rows = [(-1, part, _pack_totals(np.array([words.sum(), (words > 0).sum()])))]
    asked = np.unique(group.astype(np.int64) * len(distinct) + place)
    group, place = np.divmod(asked, len(distinct))
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    rows += [(int(group[a]), part, _pack_totals(totals[place[a:b]])) for a, b in zip(cuts, cuts[1:])]
    return pd.DataFrame(rows, columns=["group", "part", "totals"])


def _looked_up(texts: pa.Array, answers: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of each token, of its context and of both together, and where each text begins."""
    answers = answers.sort_by("part")
    totals = np.concatenate([_unpack_totals(x.as_py()) for x in answers.column("totals")])
    word, pair, starts = keys_of(texts, parts)
    distinct, place = np.unique(np.concatenate([word, pair]), return_inverse=True)
    if len(distinct) != len(totals):
        raise ValueError("the texts of a group changed between two reads")
    n_word, n_pair = totals[place[: len(word)]], totals[place[len(word) :]]
    ends = n_word[starts[1:] - 1]
    context = np.concatenate([[0], n_word[:-1]])
    context[starts[:-1]] = ends  # each text follows an end token
    return n_word, context, n_pair, starts


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts seen 2**(b-1) to 2**b - 1 times are in bucket b, unseen ones in bucket 0."""
    return np.frexp(context.astype(float))[1]


def fit_weights(ratios: pd.DataFrame) -> np.ndarray:
    """Weight of the pair estimate in each bucket, by expectation-maximisation.

    ``ratios`` has, for held-out tokens, the ``bucket``, the binned logarithm
    ``bin`` of pair estimate over word estimate (null if the pair is unseen)
    and the number ``n`` of tokens.  Buckets that no token is in take their
    weight from the buckets around them.
    """
    weights = np.zeros(BUCKETS)
    for bucket, rows in ratios.groupby("bucket"):
        ratio = np.where(rows["bin"].isna(), 0.0, np.exp2(rows["bin"].fillna(0).to_numpy(float) / RATIO_BINS))
        n, weight = rows["n"].to_numpy(float), 0.5
        for _ in range(EM_ROUNDS):
            share = weight * ratio / (weight * ratio + 1 - weight)
            weight = min(1 - 1e-6, (n * share).sum() / n.sum())
        weights[int(bucket)] = weight if bucket else 0.0
    learned = np.unique(ratios.loc[ratios["bucket"] > 0, "bucket"]).astype(int)
    if len(learned):
        weights[1:] = np.interp(np.arange(1, BUCKETS), learned, weights[learned])
    return weights


def score(docs: DataFrame, train: Column, text: str = "text", key: str = "doc_id", parts: int | None = None) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens, n_known, train_tokens, base_score, score``.

    ``train`` says which texts are learned from.  ``base_score`` is the smoothed
    word frequency alone, ``score`` the mixture; both are log10 chances of the
    whole text.  Null texts are empty and have one token, the end.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n_docs = docs.count()
    groups = max(1, -(-n_docs // GROUP_TEXTS))
    parts = parts or max(8, -(-n_docs // PART_TEXTS))
    names = [c for c in docs.columns if c != text]
    # The text is hashed as well, so that rows without a key spread over all groups.
    drawn = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(n))
    train = F.coalesce(train, F.lit(False))
    # The texts that weights are learned on have groups of their own.
    weighing = train & (drawn(2, max(1, n_docs)) < max(WEIGHING_TEXTS, n_docs // 10))
    group = drawn(1, groups) * 2 + weighing.cast("int")
    rows = docs.select(*[F.col(f"`{c}`") for c in names], group.cast("int").alias("__group"), train.alias("__train"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    requests = rows.select(F.col("__group").alias("group"), F.col("__train").alias("train"), F.col("__text").alias("text")).mapInArrow(_requests(parts), "part long, groups binary, sizes binary, keys binary, counts binary")
    answers = requests.groupBy("part").applyInPandas(_add_up, "group long, part long, totals binary").checkpoint()
    summed = [_unpack_totals(r.totals) for r in answers.filter("group = -1").select("totals").toLocalIterator()]
    n_train, n_distinct = (int(x) for x in np.sum(summed, axis=0)) if summed else (0, 0)
    smooth = n_train + SMOOTHING * (n_distinct + 1)
    answers = answers.filter("group >= 0").withColumn("group", F.col("group").cast("int"))

    def ratios(texts: pa.Table, found: pa.Table) -> pa.Table:
        word, context, pair, _ = _looked_up(texts.column("__text").combine_chunks(), found, parts)
        word, context, pair = word - 1, context - 1, pair - 1  # the token itself is held out
        bucket = _bucket(context)
        with np.errstate(divide="ignore", invalid="ignore"):
            log = np.log2(pair / context * smooth / (word + SMOOTHING))
        seen = pair > 0
        frame = pd.DataFrame({"bucket": bucket, "bin": np.where(seen, np.round(np.where(seen, log, 0) * RATIO_BINS), np.nan)})
        frame = frame.groupby(["bucket", "bin"], dropna=False).size().reset_index(name="n")
        return pa.Table.from_pandas(frame.astype({"bucket": "int64", "bin": "float64"}), preserve_index=False)

    held_out = rows.filter("__group % 2 = 1").select("__group", "__text").groupBy("__group").cogroup(answers.filter("group % 2 = 1").groupBy("group"))
    binned = held_out.applyInArrow(ratios, "bucket long, bin double, n long").groupBy("bucket", "bin").agg(F.sum("n").alias("n"))
    weights = fit_weights(binned.toPandas().replace({np.nan: None}).astype({"bin": "float64"}))  # a bounded grid

    def scores(texts: pa.Table, found: pa.Table) -> pa.Table:
        word, context, pair, starts = _looked_up(texts.column("__text").combine_chunks(), found, parts)
        base = (word + SMOOTHING) / smooth if smooth else np.ones(len(word))
        weight = weights[_bucket(context)]
        mixed = weight * pair / np.maximum(context, 1) + (1 - weight) * base
        added = lambda x: np.add.reduceat(x, starts[:-1])
        out = {"n_tokens": np.diff(starts), "n_known": added((word > 0).astype(np.int64)), "train_tokens": np.full(len(texts), n_train)}
        out |= {"base_score": added(np.log10(base)), "score": added(np.log10(mixed))}
        return pa.table({**{c: texts.column(c) for c in names}, **{c: pa.array(v) for c, v in out.items()}})

    zero = [F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known", "train_tokens")] + [F.lit(0.0).alias(c) for c in ("base_score", "score")]
    schema = docs.select(*[F.col(f"`{c}`") for c in names], *zero).schema
    return rows.drop("__train").groupBy("__group").cogroup(answers.groupBy("group")).applyInArrow(scores, schema)
