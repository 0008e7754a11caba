"""Joining documents whose word shingles overlap: exact Jaccard similarity.

Documents with equal sets are one class and only its first member is compared.
All shingles have one global order, shingles that many documents share last.
Two similar sets must meet in the first fifth of that order, so only documents
that meet there are compared at all.  For the comparison the order is cut into
fragments: the overlap of a pair is counted in each fragment separately and
summed per pair, which keeps the rows of very long documents small.

Groups of near copies are not expanded into all pairs.  Documents that meet are
first compared with one hub.  What that leaves in different components is then
compared pair by pair, so no link between components is missed; here the sizes of
two sets and how early they meet rule out most copies with many changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.storage import ensure_checkpoint_dir
from .wordhash import mix, slices, word_hashes

WORDS = 5
SIMILARITY = 80  # per cent
FRAGMENTS = 4
# Much finer fragments are only measured: their sizes bound what two sets can share.
# A set has as many as keep 4 to 8 shingles in each, and 16 at least.
MEASURED_BITS = 4
# Shingles found this often count as frequent and come last in the order.  The list
# is sent to tasks and so is bounded; the order changes the work, never the result.
FREQUENT_LEAST = 12
FREQUENT_MOST = 500_000
# A task looks for repeated shingles among this many at a time (16 MB).
TASK_SHINGLES = 2_000_000
# Texts are cut into shingles about this many bytes at a time.
SLICE_BYTES = 1 << 19
# Size classes for each power of e: sets of one class differ by 5 per cent at most.
SIZE_CLASSES = 20
# Up to this many identifiers (a few MB) are sent to the texts, beyond it texts move to them.
BROADCAST_IDS = 500_000
FACTORS = np.random.default_rng(11).integers(1, 2**63, WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and the text of each.

    A text with fewer words than a shingle has all of them as its only one.
    """
    words, begins = word_hashes(texts)
    lengths = np.diff(begins)
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(begins[1:], lengths) - np.arange(len(words))
    hashes = FACTORS[WORDS] * np.minimum(left, WORDS).astype(np.uint64)
    for k in range(min(WORDS, len(words))):
        hashes[: len(words) - k] += np.where(left[: len(words) - k] > k, words[k:] * FACTORS[k], np.uint64(0))
    whole = (left >= WORDS) | (np.repeat(lengths, lengths) == left)
    hashes, text = mix(hashes[whole]), text[whole]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many documents share, the rarest first.

    Each task reports what it met more than once, which a shingle shared by
    many documents is in many tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.empty(TASK_SHINGLES, np.uint64), 0

        def repeated() -> pa.RecordBatch:
            own = held[:n]
            own.sort()
            again, counts = np.unique(own[1:][own[1:] == own[:-1]], return_counts=True)
            return pa.record_batch({"h": again.view(np.int64), "n": counts + 1})

        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                new = shingle_sets(rows.column("text"))[0]
                while len(new):
                    taken = new[: len(held) - n]
                    held[n : n + len(taken)] = taken
                    n, new = n + len(taken), new[len(taken) :]
                    if n == len(held):
                        yield repeated()
                        n = 0
        yield repeated()
        # Workers outlive their tasks and should not hold memory that the next stage needs.
        pa.default_memory_pool().release_unused()

    often = docs.select("text").mapInArrow(run, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT_LEAST)
    rows = often.orderBy(F.col("n").desc(), "h").limit(FREQUENT_MOST).toPandas()
    return rows["h"].to_numpy(np.int64)[::-1].copy().view(np.uint64)


def described_sets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``id, n, d1, d2, rare, sizes, first``: of each set its size, digest, number of shingles
    that are not frequent, fragment sizes and first places in the order.

    Sets of the required similarity share one of these places.
    """
    order = np.argsort(frequent)
    known = frequent[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                hashes, text = shingle_sets(rows.column("text"))
                n = np.bincount(text, minlength=len(rows))
                place = hashes >> np.uint64(1)
                rare = n
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    often = known[at] == hashes
                    place = np.where(often, order[at].astype(np.uint64) | np.uint64(1 << 63), place)
                    rare = n - np.bincount(text[often], minlength=len(rows))
                by_place = np.lexsort((place, text))
                ends = np.cumsum(n)
                first = np.arange(len(text)) - np.repeat(ends - n, n) < np.repeat(n - -(-SIMILARITY * n // 100) + 1, n)
                digest = [np.zeros(len(rows), np.uint64) for _ in range(2)]
                for d, salt in zip(digest, (1, 2)):
                    np.add.at(d, text, mix(hashes + np.uint64(salt)))
                bits = np.maximum(np.frexp(n)[1] - 3, MEASURED_BITS)
                begins = np.concatenate([[0], np.cumsum(1 << bits)])
                fine = begins[text] + (hashes >> (64 - bits[text]).astype(np.uint64)).astype(np.int64)
                sizes = np.minimum(np.bincount(fine, minlength=begins[-1]), 255).astype(np.uint8)
                buffers = [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(sizes)]
                sizes = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=len(rows)))])
                kept = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(place[by_place][first].view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n), *[pa.array(d.view(np.int64)) for d in digest], pa.array(rare), sizes, kept], ["id", "n", "d1", "d2", "rare", "sizes", "first"])
        pa.default_memory_pool().release_unused()

    return docs.select("id", "text").mapInArrow(run, "id long, n long, d1 long, d2 long, rare long, sizes binary, first array<long>")


def _enough(overlap: Column | np.ndarray, n_a: Column, n_b: Column) -> Column:
    """Whether overlap / union reaches the similarity, in whole numbers."""
    return (100 + SIMILARITY) * overlap >= SIMILARITY * (n_a + n_b)


# Both sets of a pair: identifiers, digests that tell apart texts under one identifier, and sizes.
SIDES = ["a", "b", "d_a", "d_b", "n_a", "n_b"]
SIDES_SCHEMA = ", ".join(f"{c} long" for c in SIDES)


def _can_be_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose fragment sizes differ by more than similar sets can."""

    def apart(a: np.ndarray, b: np.ndarray) -> int:
        if len(a) < len(b):
            a, b = b, a
        a = a.reshape(len(b), -1).sum(axis=1, dtype=np.int64)
        return int(np.abs(a - b).sum())

    for batch in batches:
        n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        sizes = ([np.frombuffer(x, np.uint8) for x in batch.column(c).to_pylist()] for c in ("sizes_a", "sizes_b"))
        # Shingles in one set only number n - 2 * overlap.
        only = np.array([apart(a, b) for a, b in zip(*sizes)], np.int64)
        kept = pa.array(_enough((n - only) / 2, n, 0))
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(kept) for c in SIDES], SIDES)


def _fragments(docs: DataFrame) -> DataFrame:
    """``id, digest, fragment, hashes``: each set cut at fixed points of the order."""
    width = -(-(1 << 64) // FRAGMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                hashes, text = shingle_sets(rows.column("text"))
                cuts = np.searchsorted(text, np.arange(len(rows) + 1))
                out = []
                for i, key in enumerate(rows.column("id").to_pylist()):
                    own = hashes[cuts[i] : cuts[i + 1]]
                    ends = [0, *np.searchsorted(own, np.array([width * f for f in range(1, FRAGMENTS)], np.uint64)), len(own)]
                    digest = int(mix(own + np.uint64(1)).sum(dtype=np.uint64).view(np.int64))
                    out += [{"id": key, "digest": digest, "fragment": f, "hashes": own[a:b].tobytes()} for f, (a, b) in enumerate(zip(ends, ends[1:]))]
                yield pa.RecordBatch.from_pylist(out, pa.schema([("id", pa.int64()), ("digest", pa.int64()), ("fragment", pa.int32()), ("hashes", pa.binary())]))
        pa.default_memory_pool().release_unused()

    return docs.select("id", "text").mapInArrow(run, "id long, digest long, fragment int, hashes binary")


def _partial_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ([np.frombuffer(v.as_py(), np.uint64) for v in batch.column(c)] for c in ("x", "y"))
        n = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in (*SIDES, "fragment")], pa.array(n, pa.int64())], [*SIDES, "fragment", "n"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` that are similar enough, by summing the overlaps of all fragments.

    A row that is repeated in ``docs`` repeats its fragments; each counts once.
    """
    side = lambda c: sets.select(F.col("id").alias(c), F.col("d1").alias(f"d_{c}"), F.col("n").alias(f"n_{c}"), F.col("sizes").alias(f"sizes_{c}"))
    sized = pairs.join(side("a"), "a").join(side("b"), "b").filter(_enough(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b")))
    open_pairs = sized.select(*SIDES, "sizes_a", "sizes_b").mapInArrow(_can_be_similar, SIDES_SCHEMA).checkpoint()
    ids = open_pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    parts = _fragments(docs.join(broadcast_if_small(ids, BROADCAST_IDS), "id", "left_semi")).checkpoint()
    met = open_pairs.join(parts.select(F.col("id").alias("a"), F.col("digest").alias("d_a"), "fragment", F.col("hashes").alias("x")), ["a", "d_a"]).join(
        parts.select(F.col("id").alias("b"), F.col("digest").alias("d_b"), "fragment", F.col("hashes").alias("y")), ["b", "d_b", "fragment"]
    )
    counted = met.select(*SIDES, "fragment", "x", "y").mapInArrow(_partial_overlaps, f"{SIDES_SCHEMA}, fragment int, n long")
    once = [F.coalesce(F.max(F.when(F.col("fragment") == f, F.col("n"))), F.lit(0)) for f in range(FRAGMENTS)]
    summed = counted.groupBy(*SIDES).agg(sum(once[1:], once[0]).alias("n"))
    return summed.filter(_enough(F.col("n"), F.col("n_a"), F.col("n_b"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest identifier reachable) for every end of a link.

    Each round takes the smallest component among the neighbours and then that
    component's own, so long chains shorten by more than half per round.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    state = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(state.select(F.col("id").alias("b"), F.col("component").alias("c")), "b").groupBy(F.col("a").alias("id")).agg(F.min("c").alias("c"))
        lower = state.join(near, "id").select("id", "component", F.least("component", "c").alias("next"))
        beyond = state.select(F.col("id").alias("next"), F.col("component").alias("c"))
        moved = lower.join(beyond, "next").select("id", "component", F.least("next", "c").alias("next")).checkpoint()
        state = moved.select("id", F.col("next").alias("component"))
        if moved.filter("component <> next").isEmpty():
            return state


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n) * SIZE_CLASSES).cast("int")


def pairs_between(places: DataFrame) -> DataFrame:
    """``a, b`` of different components ``c`` that may be similar, from rows ``id, n, i, h, c``.

    ``i`` is how many of a set's ``n`` shingles come before place ``h``.  If two
    sets first meet there, they share what is left of either at most.  So the
    smaller set of a pair need only be found by its earliest places, and the
    larger one by more of them the smaller its partner is.  Components meet
    first and their members then, so a large component is not compared with itself.
    """
    left = F.col("n") - F.col("i")
    smaller = places.filter(_enough(left, F.col("n"), F.col("n"))).withColumn("size", _size_class(F.col("n")))
    sizes = F.sequence(_size_class(F.col("n") * SIMILARITY / 100) - 1, _size_class(F.col("n")))
    # One less than the smallest size of a class, against rounding.
    least = F.exp(F.col("size") / SIZE_CLASSES) - 1
    larger = places.withColumn("size", F.explode(sizes)).filter(_enough(left, F.col("n"), least))
    side = lambda rows, c: rows.select("h", "size", F.col("c").alias(f"c_{c}"), F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("i").alias(f"i_{c}"))
    smaller, larger = side(smaller, "a").checkpoint(), side(larger, "b").checkpoint()
    cell = ["h", "size"]
    apart = smaller.select(*cell, "c_a").distinct().join(larger.select(*cell, "c_b").distinct(), cell).filter("c_a <> c_b")
    met = apart.join(smaller, [*cell, "c_a"]).join(larger, [*cell, "c_b"])
    n_a, n_b = F.col("n_a"), F.col("n_b")
    possible = (n_a <= n_b) & _enough(F.least(n_a - F.col("i_a"), n_b - F.col("i_b")), n_a, n_b)
    return met.filter(possible).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def join_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, n_shingles, component_id`` for every document.

    Documents link when their shingle sets are similar enough; a component is
    named by its smallest key.  Texts without words have no shingles and link
    with nothing.  Keys are whole numbers; a row without one has no component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    described = described_sets(docs, frequent_shingles(docs))
    every = described.select("id", "n", "d1", "d2").checkpoint()
    sets = described.filter("n > 0 and id is not null").groupBy("n", "d1", "d2").agg(F.min("id").alias("id"), F.min_by(F.struct("rare", "sizes", "first"), "id").alias("x"))
    sets = sets.select("id", "d1", "n", "x.rare", "x.sizes", "x.first").checkpoint()

    # The text with the fewest shingles of its own is the likeliest original of its copies.
    place = Window.partitionBy("h")
    hub = F.min(F.struct("rare", "id")).over(place)["id"]
    met = sets.select("id", F.col("n").cast("int").alias("n"), "rare", F.posexplode("first").alias("i", "h"))
    met = met.select("id", "n", "i", "h", hub.alias("hub"), F.count("id").over(place).alias("k"))
    met = met.filter("k > 1").drop("k").checkpoint()
    links = similar_pairs(met.filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), sets, docs).checkpoint()

    # Places where all documents are in one component by now have no link left to find.
    grouped = met.join(components(links), "id", "left").select("id", "n", "i", "h", "hub", F.coalesce("component", "id").alias("c"))
    mixed = grouped.groupBy("h").agg(F.min("c").alias("low"), F.max("c").alias("high")).filter("low <> high").select("h")
    rest = grouped.filter("id <> hub").drop("hub").join(mixed, "h")
    more = similar_pairs(pairs_between(rest), sets, docs).checkpoint()
    found = components(links.unionByName(more)) if not more.isEmpty() else components(links)

    classes = every.filter("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("first_id"))
    classes = classes.join(found, F.col("first_id") == F.col("id"), "left").select("n", "d1", "d2", F.coalesce("component", "first_id").alias("component"))
    joined = every.join(classes, ["n", "d1", "d2"], "left")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without near copies: of each component the smallest key stays.

    Rows without a key stay.  Rows repeated under one key are reduced to one.
    """
    groups = join_groups(docs, text, key).checkpoint()
    extra = groups.filter(F.col("component_id") != F.col(key)).select(key).distinct().checkpoint()
    kept = docs.join(broadcast_if_small(extra, BROADCAST_IDS), key, "left_anti").select(*[f"`{c}`" for c in docs.columns])
    repeated = groups.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.filter(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(kept.filter(F.col(key).isNull()))
