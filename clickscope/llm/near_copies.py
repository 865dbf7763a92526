"""Documents with nearly the same text.

Each document is a set of five-word shingles weighted by TF-IDF. Improved
consistent weighted sampling turns it into a short signature, in which two
documents agree at each place with a probability equal to their weighted
Jaccard similarity. Bands of the signature form buckets. In every bucket all
members are compared with a few of them, which connects nearly all of a large
group. Then members of different groups are compared with each other: in small
buckets pair by pair, leaving out pairs whose signatures differ too much for
similar texts, and in large ones block by block, as products of matrices that
yield only the links that connect something. Each link is verified on the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.components import connected_components
from clickscope.llm.text_blocks import keep_rows, materialize, mix, read_documents, shingle_counts, text_blocks

SIMILARITY = 0.8
# A band is a choice of 7 of the 40 places of a signature. Texts of similarity 0.8
# agree at 32 places on average and share one of the 30 buckets with a chance of 97%;
# at 28 places or more they agree with a chance of 96%.
SIGNATURE, BANDS, BAND_ROWS = 40, 30, 7
LEAST_AGREEING = 28
# Times that the members of each bucket are compared with two others, drawn anew.
HUB_TURNS = 1
# Buckets of more members are compared in blocks, each of about so many members or characters.
LARGE_BUCKET = 16
BLOCK_MEMBERS, BLOCK_CHARS = 512, 4 << 20
MATRIX_COLUMNS = 4096
# Document frequencies are counted in slices of all shingles, and asked for by parts of the
# documents: one slice and one part for about so many bytes of text.
PART_BYTES = 4 << 20
# Documents that share one of these buckets (choices of 5 of 16 MinHash values) count as one document.
CROWD_HASHES, CROWD_BANDS, CROWD_ROWS = 16, 8, 5


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and the place of each value among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def totals(asked: DataFrame) -> DataFrame:
    """The sum of each key's amounts over all parts, for every part that has the key.

    ``asked`` has the rows of ``_ask``. Each slice of the keys is added up by
    itself. Returns ``part``, ``slice`` and ``totals``, in the order of the keys.
    """
    def add(rows: pa.Table) -> pa.Table:
        keys, amounts = (b"".join(rows.column(c).to_pylist()) for c in ("keys", "amounts"))
        _, at = numbered(np.frombuffer(keys, np.uint32))
        sums = np.bincount(at, np.frombuffer(amounts, np.float32))[at].astype(np.float32)
        ends = np.cumsum(pc.binary_length(rows.column("keys")).to_numpy() // 4)
        return pa.table({"part": rows.column("part"), "slice": rows.column("slice"), "totals": _cut(sums, np.append(0, ends))})

    return asked.groupBy("slice").applyInArrow(add, "part int, slice int, totals binary")


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of consecutive pieces of an array of four-byte values."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(values.tobytes())])


def _ask(part: int, keys: np.ndarray, amounts: np.ndarray, bits: int) -> pa.Table:
    """A part's amounts for ascending keys, in ``2 ** bits`` slices by the first
    bits. Keys are told apart by the 32 bits that follow."""
    cuts = np.append(np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(keys))
    low = (keys >> np.uint64(32 - bits)).astype(np.uint32)
    rows = pa.table({"part": pa.array(np.full(1 << bits, part, np.int32)), "slice": pa.array(np.arange(1 << bits, dtype=np.int32)),
                     "keys": _cut(low, cuts), "amounts": _cut(amounts.astype(np.float32), cuts)})
    return rows.filter(pa.array(np.diff(cuts) > 0))


def _answers(rows: pa.Table) -> np.ndarray:
    """A part's totals in the order of its keys."""
    return np.frombuffer(b"".join(rows.sort_by("slice").column("totals").to_pylist()), np.float32)


def _shingled(rows: pa.Table) -> list[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows with the ``shingle_counts`` of their texts."""
    return [(block, *shingle_counts(texts)) for batch in rows.combine_chunks().to_batches() for block, texts in text_blocks(batch, "text")]


def _keys(hashes: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Different hashes in ascending order, after the key 0 that stands for all
    documents, and the places of the given ones among them."""
    keys, place = numbered(np.concatenate([np.zeros(1, np.uint64), *hashes]))
    return keys, np.split(place, np.cumsum([1, *map(len, hashes)]))[1:-1]


def inverse_frequencies(found: np.ndarray) -> np.ndarray:
    """``1 + ln(1 / share of documents)`` for the totals of ``_keys``. A shingle
    is in one document at least."""
    return (1 + np.log(np.maximum(found[0], 1) / np.maximum(found, 1))).astype(np.float32)


class ShingleWeights:
    """Inverse document frequencies of all shingles.

    Each group of near copies counts as about one document: otherwise what a
    large group shares would weigh little, and its members would seem less
    similar the more there are. ``docs`` are the documents in parts of bounded
    size, and ``asked`` has the shingles of each part (see ``totals``).
    """

    def __init__(self, docs: DataFrame, asked: DataFrame, bits: int):
        self.docs, self.asked, self.bits = docs, asked, bits

    def of(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weights of a few shingles that occur so often in a text."""
        keys, (place,) = _keys([shingles])
        own = self.docs.sparkSession.createDataFrame(_ask(-1, keys, np.zeros(len(keys)), self.bits), self.asked.schema)
        found = _answers(totals(self.asked.union(own)).where("part = -1").toArrow())
        return inverse_frequencies(found)[place] * counts.astype(np.float32)


def crowd_buckets(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """``CROWD_BANDS`` buckets of each text with shingles, which near copies mostly share."""
    starts = begin[:-1][np.diff(begin) > 0]
    if not len(starts):
        return np.zeros((CROWD_BANDS, 0), np.uint64)
    lowest = [np.minimum.reduceat(mix(shingles + np.uint64((2 * k + 1) * 0xD6E8FEB86659FD93 % 2 ** 64)), starts)
              for k in range(CROWD_HASHES)]
    places = np.random.default_rng(1).permuted(np.tile(np.arange(CROWD_HASHES), (CROWD_BANDS, 1)), axis=1)[:, :CROWD_ROWS]
    buckets = np.zeros((CROWD_BANDS, len(starts)), np.uint64)
    for band in range(CROWD_BANDS):
        for k in places[band]:
            buckets[band] = mix(buckets[band] + lowest[k] + np.uint64(band + 1))
    return buckets


def document_parts(own: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How much each text with the buckets ``own`` counts as a document: its part of its largest bucket."""
    return 1 / np.maximum(sizes[np.searchsorted(keys, own)].max(axis=0), 1)


def shingle_weights(docs: DataFrame) -> ShingleWeights:
    """Count the documents (``id`` and ``text``) that have each shingle."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    bits = max(parts.bit_length(), 1)
    # There are far fewer buckets than shingles.
    bucket_bits = max(bits - 5, 1)
    docs = docs.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))
    row = "part int, slice int, keys binary, amounts binary"

    def ask_buckets(key: tuple, rows: pa.Table) -> pa.Table:
        own = [crowd_buckets(shingles, begin).ravel() for _, shingles, _, begin in _shingled(rows)]
        keys, n = np.unique(np.concatenate(own), return_counts=True)
        return _ask(key[0].as_py(), keys, n, bucket_bits)

    def ask_shingles(key: tuple, rows: pa.Table, sizes: pa.Table) -> pa.Table:
        blocks = [(shingles, begin, crowd_buckets(shingles, begin)) for _, shingles, _, begin in _shingled(rows)]
        buckets, sizes = np.unique(np.concatenate([own.ravel() for _, _, own in blocks])), _answers(sizes)
        keys, places = _keys([shingles for shingles, _, _ in blocks])
        amounts = np.zeros(len(keys))
        for place, (_, begin, own) in zip(places, blocks):
            if len(place):
                part = document_parts(own, buckets, sizes)
                count = np.diff(begin)
                amounts += np.bincount(place, np.repeat(part, count[count > 0]), len(keys))
                amounts[0] += part.sum()
        return _ask(key[0].as_py(), keys, amounts, bits)

    sizes = totals(docs.groupBy("part").applyInArrow(ask_buckets, row))
    return ShingleWeights(docs, docs.groupBy("part").cogroup(sizes.groupBy("part")).applyInArrow(ask_shingles, row), bits)


def _uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """21 bits of each hash as a number above 0 and below 1."""
    part = ((bits >> np.uint64(shift)) & np.uint64(0x1FFFFF)).astype(np.float32)
    return (part + np.float32(0.5)) * np.float32(2.0 ** -21)


def signatures(shingles: np.ndarray, weights: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """Consistent weighted samples of each text: ``size`` values a text.

    For shingle k with weight w, r and c are Gamma(2, 1) and b uniform, all
    drawn from the hash of k. With t = floor(ln w / r + b), the sample is the
    smallest c / exp(r (t - b + 1)); its value stands for the pair (k, t).
    Texts without shingles get zeros.
    """
    out = np.zeros((size, len(begin) - 1), np.uint32)
    filled = np.diff(begin) > 0
    starts = begin[:-1][filled]
    if not len(starts):
        return out
    log_w = np.log(weights)
    step = 1 << 15
    values = np.empty(len(shingles), np.float32)
    for k in range(size):
        for a in range(0, len(shingles), step):
            h = mix(shingles[a:a + step] + np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
            g = h * np.uint64(0xD6E8FEB86659FD93)
            r = -np.log(_uniform(h, 0) * _uniform(h, 21))
            log_c = np.log(-np.log(_uniform(h, 42) * _uniform(g, 43)))
            b = _uniform(g, 22)
            values[a:a + step] = log_c - r * (np.floor(log_w[a:a + step] / r + b) - b + np.float32(1))
        out[k, filled] = np.minimum.reduceat(values, starts).view(np.uint32)
    return out


def _features(weights: ShingleWeights) -> DataFrame:
    """Each document's fingerprint (equal for equal weighted sets, null without
    words), its bucket in every band, its signature with 8 bits a place, its
    text and the inverse document frequencies of the text's shingles."""
    places = np.random.default_rng(0).permuted(np.tile(np.arange(SIGNATURE), (BANDS, 1)), axis=1)[:, :BAND_ROWS]
    names = ["id", "print", "buckets", "signature", "text", "idf"]

    def lists(rows: np.ndarray) -> pa.Array:
        flat = np.ascontiguousarray(rows)
        return pa.ListArray.from_arrays(np.arange(0, flat.size + 1, flat.shape[1], dtype=np.int32), flat.ravel().view(np.int64))

    def describe(rows: pa.Table, found: pa.Table) -> pa.Table:
        blocks, out = _shingled(rows), []
        _, numbers = _keys([shingles for _, shingles, _, _ in blocks])
        known = inverse_frequencies(_answers(found))
        for number, (part, shingles, counts, begin) in zip(numbers, blocks):
            idf = known[number]
            signature = signatures(shingles, idf * counts.astype(np.float32), begin, SIGNATURE)
            buckets = np.zeros((BANDS, len(part)), np.uint64)
            for band in range(BANDS):
                for row in signature[places[band]]:
                    buckets[band] = mix(buckets[band] + row + np.uint64(band + 1))
            sums = np.zeros((2, len(part)), np.uint64)
            filled = np.diff(begin) > 0
            if filled.any():
                for i, h in enumerate((shingles, mix(shingles))):
                    sums[i, filled] = np.add.reduceat(mix(h + counts.astype(np.uint64)), begin[:-1][filled])
            prints = [s.tobytes() if f else None for s, f in zip(np.ascontiguousarray(sums.T), filled)]
            short = np.ascontiguousarray(mix(signature.astype(np.uint64)).astype(np.uint8).T).view(np.uint64)
            out.append(pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints, pa.binary()), lists(buckets.T), lists(short),
                                                   part.column("text"), _cut(idf, begin)], names=names))
        return pa.Table.from_batches(out)

    kind = dict(weights.docs.dtypes)["id"]
    return (weights.docs.groupBy("part").cogroup(totals(weights.asked).groupBy("part"))
            .applyInArrow(describe, f"id {kind}, print binary, buckets array<long>, signature array<long>, text string, idf binary"))


def _alike(x: str, y: str) -> Column:
    """Whether the signatures of two members agree at enough places: of each
    eight bits that differ anywhere, one bit is left and counted."""
    differing = F.lit(0)
    for i in range(SIGNATURE // 8):
        bits = F.col(f"{x}.signature")[i].bitwiseXOR(F.col(f"{y}.signature")[i])
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        differing = differing + F.bit_count(bits.bitwiseAND(0x0101010101010101))
    return differing <= SIGNATURE - LEAST_AGREEING


def overlaps(shingles: np.ndarray, counts: np.ndarray, weights: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The weight that every two different texts share, as a matrix.

    The k-th occurrence of a shingle is a column of its own, so the weight of
    the smaller count is a product of zeros and ones. Columns of one text only
    are left out, and the others are multiplied in bounded groups.
    """
    n = len(begin) - 1
    shared = np.zeros((n, n), np.float32)
    text = np.repeat(np.arange(n), np.diff(begin))
    idf = weights / counts
    for k in range(int(counts.max(initial=0))):
        more = counts > k
        text, shingles, counts, idf = text[more], shingles[more], counts[more], idf[more]
        _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
        several = times > 1
        if not several.any():
            break  # later occurrences are in fewer texts still
        place = np.where(several, np.cumsum(several) - 1, -1)[column]
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(0, int(several.sum()) + MATRIX_COLUMNS, MATRIX_COLUMNS))
        for group, (a, b) in enumerate(zip(cuts, cuts[1:])):
            some = order[a:b]
            matrix = np.zeros((n, MATRIX_COLUMNS), np.float32)
            matrix[text[some], place[some] - group * MATRIX_COLUMNS] = np.sqrt(idf[some])
            shared += matrix @ matrix.T
    return shared


def spanning_links(close: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links in a matrix, as few as connect the same groups."""
    root = group.copy()
    ends: tuple[list[int], list[int]] = ([], [])
    for i in range(len(close)):
        near = np.flatnonzero(close[i] & (root != root[i]))
        roots, at = np.unique(root[near], return_index=True)
        if len(roots):
            ends[0].extend([i] * len(roots))
            ends[1].extend(near[at].tolist())
            root[np.isin(root, roots)] = root[i]
    return np.array(ends[0], np.int64), np.array(ends[1], np.int64)


def _links_in_large_buckets(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all similar members of each bucket.

    ``members`` has ``id``, ``group`` and ``bucket``. A bucket is dealt to
    blocks of bounded size, and a task compares two blocks at a time. Members
    of one group are connected already.
    """
    spread = members.join(texts.select("id", F.length("text").alias("chars")), "id")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("chars") / BLOCK_CHARS)).cast("int")
    sizes = spread.groupBy("bucket").agg(F.greatest(parts, F.lit(1)).alias("parts"))
    own, other = F.pmod(F.hash("id"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (members.join(sizes, "bucket").select("id", "group", "bucket", own.alias("own"), other.alias("other"))
             .select("id", "group", "bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
             .join(texts, "id"))

    def compare(cell: pa.Table) -> pa.Table:
        shingles, counts, begin = shingle_counts([t or "" for t in cell.column("text").to_pylist()])
        w = _weights(cell.column("idf"), counts)
        size = np.diff(np.concatenate([[0], np.cumsum(w, dtype=np.float64)])[begin])
        shared = overlaps(shingles, counts, w, begin)
        close = shared >= threshold * (1 - 1e-6) * np.maximum(size[:, None] + size - shared, 1e-30)
        group = cell.column("group").combine_chunks().dictionary_encode().indices.to_numpy()
        a, b = spanning_links(close, group)
        ids = cell.column("id").combine_chunks()
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    kind = dict(members.dtypes)["id"]
    return dealt.groupBy("bucket", "x", "y").applyInArrow(compare, f"a {kind}, b {kind}").distinct()


def _connect(members: DataFrame, texts: DataFrame, threshold: float,
             similar: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Classes of the members (``id``, ``buckets``, ``signature``) that similar
    pairs in a bucket connect, or nothing if there is no such pair."""
    classes, grouped = None, members.withColumn("group", F.col("id"))
    for turn in range(HUB_TURNS):
        spread = grouped.withColumn("bucket", F.explode("buckets")).drop("buckets")
        one = F.struct(F.xxhash64("id", "bucket", F.lit(turn)).alias("draw"), "id", "group", "signature")
        hubs = (spread.groupBy("bucket").agg(F.min(one).alias("low"), F.max(one).alias("high"))
                .select("bucket", F.explode(F.array("low", "high")).alias("h")).select("bucket", "h.id", "h.group", "h.signature"))
        pairs = (spread.alias("m").join(hubs.alias("h"), "bucket").where((F.col("m.group") != F.col("h.group")) & _alike("m", "h"))
                 .select(F.least("m.id", "h.id").alias("a"), F.greatest("m.id", "h.id").alias("b")).distinct())
        links = materialize(similar(pairs).where("close").select("a", "b"), "links")
        if links.isEmpty():
            break
        classes = connected_components(links if classes is None else links.union(classes))
        # What is in one class need not be compared any more.
        grouped = materialize(members.join(classes, F.col("id") == F.col("node"), "left")
                              .withColumn("group", F.coalesce("root", "id")).drop("node", "root"), "near_copies_groups")
    grouped = grouped.withColumn("bucket", F.explode("buckets"))
    open_buckets = materialize(grouped.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"),
                                                             F.max("group").alias("high"))
                               .where("low < high").select("bucket", (F.col("n") > LARGE_BUCKET).alias("large")), "open_buckets")
    in_blocks = _links_in_large_buckets(grouped.select("id", "group", "bucket").join(open_buckets.where("large"), "bucket", "left_semi"),
                                        texts, threshold)
    grouped = grouped.join(open_buckets.where("NOT large"), "bucket", "left_semi")
    first_shared = F.array_min(F.array_intersect("x.buckets", "y.buckets"))
    rest = (grouped.alias("x").join(grouped.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.id") < F.col("y.id"))
                                    & (F.col("x.group") != F.col("y.group")) & _alike("x", "y")
                                    & (F.col("x.bucket") == first_shared))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    more = materialize(similar(rest).where("close").select("a", "b").union(in_blocks), "links")
    if more.isEmpty():
        return classes
    return connected_components(more if classes is None else more.union(classes))


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two (ascending shingles, weights) sets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    return shared / max(float(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64)) - shared, 1e-30)


def _weights(idf: pa.Array | pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    """The weights of the shingles of all texts in a row."""
    return np.frombuffer(b"".join(idf.to_pylist()), np.float32) * counts.astype(np.float32)


def _compared(pairs: DataFrame, threshold: float) -> DataFrame:
    """Whether the texts of each pair (a, b) are similar enough."""
    def verify(batches):
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                sides = []
                for side, idf in ((texts, "idf"), (part.column("other").to_pylist(), "other_idf")):
                    shingles, counts, begin = shingle_counts(side)
                    w = _weights(part.column(idf), counts)
                    sides.append([(shingles[i:j], w[i:j]) for i, j in zip(begin, begin[1:])])
                close = [weighted_jaccard(x, y) >= threshold for x, y in zip(*sides)]
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(close)],
                                                 names=["a", "b", "close"])

    kind = dict(pairs.dtypes)["a"]
    return pairs.mapInArrow(verify, f"a {kind}, b {kind}, close boolean")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = SIMILARITY) -> DataFrame:
    """The class of near copies that each document belongs to.

    Documents are linked if the weighted Jaccard similarity of their shingles
    is at least ``threshold``, and a class is what links connect. Case,
    punctuation and white space do not count. Returns the id and ``class_id``,
    the smallest id of the class, for every row. Null texts and texts without
    words are each a class of their own, and a null id has the class null. Rows
    that repeat an id are one document; it belongs to the class of any of its
    texts.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = materialize(_features(shingle_weights(plain.where("id IS NOT NULL AND text IS NOT NULL"))), "near_copies")
    # Documents with equal sets are similar without a comparison; the first one stands for all.
    same = features.where("print IS NOT NULL").groupBy("print").agg(F.min("id").alias("first"))
    members = (features.join(same, [features["print"] == same["print"], features["id"] == same["first"]], "left_semi")
               .select("id", "signature", F.explode("buckets").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = materialize(members.join(shared, "bucket").groupBy("id", "signature")
                          .agg(F.collect_set("bucket").alias("buckets")), "near_copies_buckets")
    texts = materialize(features.select("id", "text", "idf").join(members.select("id").distinct(), "id").dropDuplicates(["id"]),
                        "near_copies_texts")

    def similar(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.select(F.col("id").alias("a"), "text", "idf"), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("other"), F.col("idf").alias("other_idf")), "b"))
        return _compared(both, threshold)

    classes = _connect(members, texts, threshold, similar)
    first = (features.where("print IS NOT NULL").select("id", "print").join(same, "print")
             .select("id", "first"))
    if classes is not None:
        first = (first.join(classes, F.col("first") == F.col("node"), "left")
                 .select("id", F.coalesce("root", "first").alias("first")))
    first = first.groupBy(F.col("id").alias("_id")).agg(F.min("first").alias("first"))
    return (plain.select("id").join(first, F.col("id") == F.col("_id"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("first", "id").alias("class_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near copies, with all columns.

    Rows are told apart by a hash of id and text, and the smallest one stays:
    an id with several texts counts for each of them, null ids are ids like
    others, and of rows that repeat both the id and the text any one stays.
    Texts without words all stay.
    """
    key = F.xxhash64(id_col, text_col)
    found = materialize(near_copies(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text"), "near_copies_classes")
    repeated = found.groupBy("key").count().where("count > 1").select("key")
    return keep_rows(docs, key, found.where("class_id != key").select("key"), repeated)


def near_copies_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near copies."""
    return near_copies(read_documents(spark, base_dir))
