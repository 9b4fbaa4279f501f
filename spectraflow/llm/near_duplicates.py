"""Near-duplicate groups by b-bit MinHash with exact confirmation.

A document is the set of its word shingles.  Documents with equal sets form
one class, and only one of each class goes on.  Minima of many hash functions
give band keys, which bring likely pairs into common buckets, and a signature
of a few bits per minimum, packed into machine words.  Within a bucket the
similarity of two documents is estimated by counting equal signature fields and
correcting for fields that agree by chance.  Pairs near or above the threshold
are confirmed on the full sets.

Buckets never expand into all their pairs.  First a spanning tree of each
bucket's most similar pairs is confirmed, which joins most copies.  Buckets
whose documents are still in different groups then receive the full sets, and
every pair across groups that the estimate admits is confirmed in place, so no
link within a bucket is lost and only links leave it.  Only documents that have
such a pair are sent there with their full sets.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merged
from .storage import Workspace
from .worker_cache import cached, release

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(CAPITALS, CAPITALS.lower())
HASHES = 128
ROWS = 5  # minima in a band key
BANDS = HASHES // ROWS
FIELD_BITS = 4
SET_BYTES = 5  # of each shingle hash that confirmation compares
CHUNK = 4_096  # documents that meet in one task
CHUNK_SHINGLES = 1 << 21  # and the shingles that they have together
# The spanning trees join most copies through the buckets of these bands alone, so
# a large group isn't spanned anew in the buckets of all other bands.
FIRST_BANDS = 2
BITMAP = 1 << 15  # bits in one of Spark's bitmaps
MOST_BITMAPS = 1 << 14  # 64 MB in all

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype="u8") * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ONES = np.uint64(0x1111111111111111)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 400_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; shorter texts are one shingle, empty ones none."""
    words = WORDS.findall((text or "").translate(LOWER))
    known = cached(("word hashes",), WordHashes)
    hashes = np.fromiter(map(known.__getitem__, words), "u8", len(words))
    if not len(words):
        return hashes
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, "u8")
    for k in range(size):
        out = _mixed(out * _MIX + hashes[k:len(words) - size + 1 + k])
    return np.unique(out)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    out = np.full(HASHES, np.iinfo("u8").max, "u8")
    for at in range(0, len(shingles), 1_024):
        np.minimum(out, (shingles[None, at:at + 1_024] * _MULTIPLIERS[:, None]).min(1), out=out)
    return out


def signature(lowest: np.ndarray) -> bytes:
    """``FIELD_BITS`` bits of each minimum, packed."""
    bits = (_mixed(lowest) & np.uint64(15)).astype("u1")
    return (bits[::2] | bits[1::2] << 4).tobytes()


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key per band of ``ROWS`` minima."""
    rows = lowest[:BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype="u8")
    for k in range(ROWS):
        key = _mixed(key * _MIX + rows[:, k])
    return key.view("i8")


def similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated similarity of one packed signature to others, corrected for chance agreement."""
    differ = many ^ one
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & _ONES).sum(1, dtype="i8") / HASHES
    chance = 0.5 ** FIELD_BITS
    return (equal - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """Estimate from which on a pair is confirmed: six standard errors below the threshold.

    Fields also agree by chance, which widens the spread of the corrected estimate.
    """
    chance = 0.5 ** FIELD_BITS
    equal = chance + (1 - chance) * percent / 100
    return percent / 100 - 6 * (equal * (1 - equal) / HASHES) ** 0.5 / (1 - chance)


def likely_pairs(signatures: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Edges of a bucket's maximum spanning forest by estimated similarity (Prim's algorithm), as positions."""
    n = len(signatures)
    best, link = np.full(n, -1.0), np.zeros(n, "i8")
    free, found, current = np.ones(n, bool), [], 0
    for _ in range(n - 1):
        free[current] = False
        near = similarity(signatures[current], signatures)
        closer = near > best
        best[closer], link[closer] = near[closer], current
        current = int(np.argmax(np.where(free, best, -2.0)))
        if best[current] >= least:
            found.append((int(link[current]), current))
        else:
            best[current] = -1.0
    return found


def with_partners(groups: np.ndarray, signatures: np.ndarray, least: float) -> np.ndarray:
    """Positions of documents that the estimate links with a document of another group."""
    names, group = np.unique(groups, return_inverse=True)
    found = np.zeros(len(group), bool)
    for i in np.flatnonzero(group != np.bincount(group).argmax()).tolist():
        near = (similarity(signatures[i], signatures) >= least) & (group != group[i])
        if near.any():
            found |= near
            found[i] = True
    return np.flatnonzero(found)


def remaining_links(groups: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], least: float,
                    percent: int) -> list[tuple[int, int]]:
    """Links across the groups of one bucket, confirmed on the full sets; those that join nothing new are left out.

    Every such link has an end outside of the largest group, so only these
    members are compared with all others.
    """
    names, group = np.unique(groups, return_inverse=True)
    outside = np.flatnonzero(group != np.bincount(group).argmax())
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    present, found = np.zeros(element.max() + 1, "i8"), []
    for i in outside.tolist():
        near = (similarity(signatures[i], signatures) >= least) & (group != group[i])
        if not near.any():
            continue
        own = element[starts[i]:starts[i] + sizes[i]]
        present[own] = 1
        for j in np.flatnonzero(near).tolist() if near.sum() < 8 else [None]:
            if j is None:
                both = np.add.reduceat(present[element], starts)
                linked = near & (100 * both >= percent * (sizes + sizes[i] - both))
            else:
                both = present[element[starts[j]:starts[j] + sizes[j]]].sum()
                linked = np.arange(len(sets)) == (j if 100 * both >= percent * (sizes[j] + sizes[i] - both) else -1)
            for k in np.flatnonzero(linked).tolist():
                if group[k] != group[i]:
                    found.append((i, k))
                    group[group == group[k]] = group[i]
        present[own] = 0
    return found


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """``node``, ``doc_id``, ``n_shingles``, ``digest`` of the set, ``signature`` and ``bands`` of every document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures, bands = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), size)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                lowest = minima(shingles)
                signatures.append(signature(lowest))
                bands.append(band_keys(lowest) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["node", "doc_id", "n_shingles", "digest", "signature", "bands"])

    return _nodes(docs).mapInArrow(sketch, "node bigint, doc_id bigint, n_shingles bigint, digest binary, "
                                           "signature binary, bands array<bigint>")


def _nodes(docs: DataFrame) -> DataFrame:
    """Documents under a key made of id and text, so that a repeated id is no problem."""
    return docs.select(F.xxhash64("doc_id", "text").alias("node"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")


def _buckets(classes: DataFrame) -> DataFrame:
    """``key``, ``band``, ``node``, ``signature`` and ``n_shingles`` of all buckets with two or more documents, each set of documents once."""
    keyed = classes.select(F.posexplode("bands").alias("band", "key"), "node")
    sizes = keyed.groupBy("band", "key").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("who"))
    distinct = sizes.filter("n > 1").groupBy("n", "who").agg(F.min(F.struct("band", "key"))["key"].alias("key"))
    return merged(merged(keyed, distinct, "key").drop("who"), classes.select("node", "signature", "n_shingles"), "node")


def _split(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Buckets with several groups, in chunks of about ``CHUNK`` documents and ``CHUNK_SHINGLES`` shingles or fewer.

    Larger buckets are cut into blocks, and each chunk holds two of them, so
    that every pair of documents meets.  Blocks of a bucket's largest group come
    last and don't meet each other, since their documents are linked already.
    """
    rows = merged(buckets, groups, "node")
    sizes = rows.groupBy("key", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("long")).groupBy("key").agg(
        F.sum("n").alias("size"), F.sum("long").alias("shingles"), F.max(F.struct("n", "group", "long")).alias("main"),
        F.count("*").alias("n_groups"))
    blocks = lambda n, long: F.greatest(F.ceil(n / (CHUNK // 2)), F.ceil(long / (CHUNK_SHINGLES // 2))).cast("bigint")
    main_n, main_long = F.col("main.n"), F.col("main.long")
    sizes = sizes.filter("n_groups > 1").select(
        "key", ((F.col("size") <= CHUNK) & (F.col("shingles") <= CHUNK_SHINGLES)).alias("small"),
        F.col("main.group").alias("main"), blocks(F.col("size") - main_n, F.col("shingles") - main_long).alias("others"),
        blocks(main_n, main_long).alias("mains"))
    last, place = F.col("others") + F.col("mains") - 1, F.xxhash64("node")
    in_main = F.col("group") == F.col("main")
    block = F.when(in_main, F.col("others") + F.pmod(place, F.col("mains"))).otherwise(F.pmod(place, F.col("others")))
    met = F.filter(F.sequence(F.lit(0).cast("bigint"), F.when(in_main, F.col("others") - 1).otherwise(last)),
                   lambda x: x != F.col("block"))
    chunks = F.transform(met, lambda x: F.least(x, F.col("block")) * (last + 1) + F.greatest(x, F.col("block")))
    return merged(rows, sizes, "key").withColumn("block", block).select("key", F.explode(
        F.when(F.col("small"), F.array(F.lit(0).cast("bigint"))).otherwise(chunks)).alias("chunk"),
        "node", "group", "signature")


def _by_bucket(rows: DataFrame, work, schema: str) -> DataFrame:
    """What ``work(bucket)`` returns for the rows of each ``key`` and ``chunk``: a table, or None for nothing."""
    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()  # buckets need no word hashes
        rest: pa.Table | None = None
        for batch in itertools.chain(batches, [None]):
            parts = [x for x in (rest, None if batch is None else pa.Table.from_batches([batch])) if x is not None]
            table = pa.concat_tables(parts) if parts else None
            if table is None or not table.num_rows:
                continue
            key, chunk = table.column("key").to_numpy(), table.column("chunk").to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (chunk[1:] != chunk[:-1])])
            ends = np.r_[starts[1:], len(key)]
            if batch is not None:  # the last bucket may go on in the next batch
                rest, starts, ends = table.slice(int(starts[-1])), starts[:-1], ends[:-1]
            found = [work(table.slice(a, b - a)) for a, b in zip(starts.tolist(), ends.tolist()) if b - a > 1]
            if found := [x for x in found if x is not None]:
                yield from pa.concat_tables(found).combine_chunks().to_batches()

    return rows.repartition("key", "chunk").sortWithinPartitions("key", "chunk", "node").mapInArrow(results, schema)


def _in_buckets(rows: DataFrame, choose) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of nodes that ``choose(bucket)`` picks, given as positions in the bucket's rows."""
    def pairs(bucket: pa.Table) -> pa.Table | None:
        if not (found := choose(bucket)):
            return None
        one, two = bucket.column("node").to_numpy()[np.array(found, "i8").T]
        return pa.table({"a": np.minimum(one, two), "b": np.maximum(one, two)})

    return _by_bucket(rows, pairs, "a bigint, b bigint").distinct()


def _likely_linked(rows: DataFrame, least: float) -> DataFrame:
    """Those ``rows`` of each bucket that the estimate links with a document of another group."""
    def choose(bucket: pa.Table) -> pa.Table | None:
        kept = with_partners(bucket.column("group").to_numpy(), _signatures(bucket), least)
        return bucket.take(kept) if len(kept) else None

    return _by_bucket(rows, choose, "key bigint, chunk bigint, node bigint, group bigint, signature binary")


def _signatures(bucket: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(bucket.column("signature").to_pylist()), "u8").reshape(bucket.num_rows, -1)


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // SET_BYTES, 8), "u1")
    out[:, :SET_BYTES] = np.frombuffer(packed, "u1").reshape(-1, SET_BYTES)
    return out.view("<u8").ravel()


def _possibly_among(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``node`` isn't among ``nodes``; it never loses one that is.

    Each node sets one bit of 16 for every node, in at most ``MOST_BITMAPS`` bitmaps, which are small enough to
    broadcast.  With more nodes than fit, more documents pass.
    """
    count = min(MOST_BITMAPS, 1 + nodes.count() * 16 // BITMAP)
    place = F.pmod("node", F.lit(count * BITMAP))
    block, bit = F.shiftright(place, 15), place.bitwiseAND(BITMAP - 1)
    bitmaps = nodes.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.join(F.broadcast(bitmaps), block == F.col("_block")).filter(
        F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1).drop("_block", "_bits")


def _shingle_table(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``node`` and its packed shingle set for the given distinct nodes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for text in batch.column("text"):
                short = np.unique(shingle_set(text.as_py(), size) >> np.uint64(64 - 8 * SET_BYTES))
                sets.append(short.astype("<u8").view("u1").reshape(-1, 8)[:, :SET_BYTES].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    # An inner join with these distinct nodes, since Spark moves a semi join ahead of the bitmaps.
    texts = merged(_possibly_among(_nodes(docs), nodes), nodes, "node").dropDuplicates(["node"])
    return texts.select("node", "text").mapInArrow(pack, "node bigint, shingles binary")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``linked``: whether 100 * intersection >= percent * union of the full sets."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("one"), batch.column("two")):
                one, two = _unpack(x.as_py()), _unpack(y.as_py())
                both = len(one) + len(two) - len(np.union1d(one, two))
                linked.append(100 * both >= percent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                                             names=["a", "b", "linked"])

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("two"))
    return merged(merged(pairs, one, "a"), two, "b").mapInArrow(confirm, "a bigint, b bigint, linked boolean")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``node``, ``doc_id``, ``n_shingles``, ``group`` and ``component_id``.

    Documents are linked when their shingle sets share at least ``percent`` in
    a hundred of their union; ``component_id`` is the smallest ``doc_id`` that
    links reach and ``group`` a number that they share.  Texts without words, null ones included, are linked with
    nothing.  ``node`` is a key of id and text; repeated rows share it.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    sketches = work.store(_sketch(docs, shingle_words), "sketches")
    some = sketches.filter("n_shingles > 0")
    classes = work.store(some.groupBy("digest").agg(F.min(F.struct("doc_id", "node", "signature", "bands", "n_shingles")).alias("c"))
                         .select("digest", "c.*"), "classes")
    buckets = work.store(_buckets(classes), "buckets")
    members = buckets.select("node").distinct()
    sets = work.store(_shingle_table(docs, members, shingle_words), "sets")
    least = least_estimate(percent)
    groups = members.withColumn("group", F.col("node"))

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        ends = merged(links, groups.select(F.col("node").alias("a"), F.col("group").alias("one")), "a")
        ends = merged(ends, groups.select(F.col("node").alias("b"), F.col("group").alias("two")), "b").select(
            F.col("one").alias("a"), F.col("two").alias("b"))
        found = connected_components(work.store(ends, "links"), work).select(F.col("node").alias("group"), "component")
        return work.store(merged(groups, found, "group", "left").select(
            "node", F.coalesce("component", "group").alias("group")), "groups")

    first = buckets.filter(F.col("band") < FIRST_BANDS).withColumn(
        "chunk", F.floor(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) * F.col("n") / (CHUNK << 20)).cast("int"))
    tree = _in_buckets(first, lambda bucket: likely_pairs(_signatures(bucket), least))
    groups = joined(groups, _confirm(tree, sets, percent).filter("linked"))
    likely = work.store(_likely_linked(_split(buckets, groups), least), "likely")
    work.drop(buckets)
    rest = _in_buckets(merged(likely, sets, "node"), lambda bucket: remaining_links(
        bucket.column("group").to_numpy(), _signatures(bucket), [*map(_unpack, bucket.column("shingles").to_pylist())],
        least, percent))
    groups = joined(groups, rest)
    named = merged(classes, groups, "node", "left").select(
        "digest", "doc_id", F.coalesce("group", "node").alias("group"))
    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = merged(named.select("digest", "group"), smallest, "group").select("digest", "group", "component_id")
    empty = F.col("n_shingles") == 0
    found = sketches.select("node", "doc_id", "n_shingles", F.when(~empty, F.col("digest")).alias("digest"))
    return (merged(found, components, "digest", "left")
            .select("node", "doc_id", "n_shingles", F.coalesce("group", "node").alias("group"),
                    F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Of rows that repeat both id and text one stays.
    """
    groups = Workspace(docs.sparkSession, "near-duplicates").store(
        group_near_duplicates(docs, shingle_words, percent).select("node", "doc_id", "group"), "members")
    stays = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node"))["node"].alias("stays"))
    goes = merged(groups, stays, "group").filter("node != stays").select(F.col("node").alias("_node")).distinct()
    return (merged(docs.withColumn("_node", F.xxhash64("doc_id", "text")), goes, "_node", "left_anti")
            .dropDuplicates(["_node"]).select(*docs.columns))
