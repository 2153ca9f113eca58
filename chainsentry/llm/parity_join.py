"""Similarity join of documents on their word shingles, by parity sketches.

A document's set of shingles is folded into a sketch: every shingle flips one
bit, so the Hamming distance of two sketches never exceeds the size of the sets'
symmetric difference.  For a Jaccard similarity of at least s that difference
is at most (1 - s) / (1 + s) times the two sizes together.  Cut into more
segments than that, the sketches of a linked pair agree in at least one whole
segment; equal segments give the candidates, and an exact comparison of the sets
decides.  Sizes are grouped in bands so that both sides are cut alike.

The sketch is never laid out: a segment is represented by the XOR of the 64-bit
hashes of its shingles, which is equal exactly when its bits are (hash
collisions aside).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.llm.components import components
from chainsentry.llm.packing import pack, unpack
from chainsentry.llm.store import Workspace
from chainsentry.llm.words import mix, scan, shingles

#: Ratio of the largest to the smallest set size in a band.
BAND_RATIO = 1.4
#: One more segment is cut for this many differences a pair may have.  A linked pair
#: agrees in all those spare ones and one more, so a set with fewer shared
#: segments has no partner.
SPARE = 5
#: Bits of the filter that selects the documents whose sets are compared (1 MB).
FILTER_BITS = 1 << 23

#: A key's sets are compared in blocks of this many, and a task gets some
#: BUCKET_ROWS keys at a time.
BLOCK_ROWS = 2000
BUCKET_ROWS = 2000
#: The same for the sets of a component, whose links are counted.
LINK_ROWS = 500

#: Texts or pairs of sets that a task holds at once.
SETS_AT_ONCE = 1_000

#: Documents per task that looks for shared keys.
DOCS_PER_OWNER = 4_000
#: Documents whose keys are sent together.
DOCS_AT_ONCE = 4_000

#: ``bits`` is a document's sketch; ``coarse`` is the one sent for each shared key,
#: of half the size if that is more than this many 64-bit words.
COARSE_WORDS = 32

SKETCH_SCHEMA = "doc_id long, n_shingles long, sig long, bits binary, coarse binary, needs array<long>, owner long, keys binary, sets binary, names binary"
_SKETCH_NAMES = ["doc_id", "n_shingles", "sig", "bits", "coarse", "needs", "owner", "keys", "sets", "names"]
_SKETCH_TYPES = [pa.int64()] * 3 + [pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64()] + [pa.binary()] * 3
SET_SCHEMA = "sig long, members binary"


def band_of(n: int) -> int:
    return int(np.floor(np.log(n) / np.log(BAND_RATIO) + 1e-9))


def cuts(band: int, threshold: Fraction) -> tuple[int, int]:
    """(segments, spare segments) for pairs whose larger set lies in ``band``."""
    largest = int(np.ceil(BAND_RATIO ** (band + 1)))
    budget = int(2 * largest * (1 - threshold) / (1 + threshold))
    spare = budget // SPARE
    return budget + 1 + spare, spare


#: The lowest bits of a key tell its band, modulo this number, or that it is a shingle.
SIDES = 7


def partner_keys(members: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, list[int]]:
    """Keys under which a set looks for partners, and how many a set with a partner shares at least.

    The set meets partners of its own band and larger ones in each band that they may
    belong to.  The second result has a number for each band modulo SIDES, and one for
    shingles.  Empty segments give no key, as unrelated sets would share them.  Where a set has so
    many that it may agree with a partner in nothing else, it also looks under its
    smallest shingles: as both miss few of the other's, the smallest that they share is
    among these.  Sets too small to have a partner but an equal one get no key.
    """
    n, out, thin, needs = len(members), [], False, [1] * (SIDES + 1)
    band = band_of(n)
    while band == band_of(n) or n >= threshold * Fraction(BAND_RATIO ** band).limit_denominator(10**6) - 1:
        segments, spare = cuts(band, threshold)
        if segments > 1:
            place = (mix(members) % np.uint64(segments)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            sizes = np.bincount(place, minlength=segments)
            full = np.flatnonzero(sizes)
            folded = np.bitwise_xor.reduceat(members[order], (np.cumsum(sizes) - sizes)[full])
            keys = mix(folded ^ mix(full.astype(np.uint64) + np.uint64(band << 40)))
            out.append(keys & ~np.uint64(SIDES) | np.uint64(band % SIDES))
            needs[band % SIDES] = max(1, spare + 1 - (segments - len(full)))
            thin |= segments - len(full) > spare
        band += 1
    if thin:
        out.append(mix(members[:n - ceil(threshold * n) + 1]) | np.uint64(SIDES))
    return np.concatenate(out) if out else np.zeros(0, np.uint64), needs


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """One bit for each hash value, flipped by every member; 2 to 4 bits a member."""
    size = max(64, 1 << int(2 * len(members)).bit_length())
    place = (mix(members ^ np.uint64(0xA5A5)) % np.uint64(size)).astype(np.int64)
    odd = np.bincount(place, minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row number, sorted distinct shingle hashes) of every text."""
    for words in scan(column):
        hashes, owner = shingles(words, width)
        edges = np.searchsorted(owner, np.arange(len(words.counts) + 1))
        for i in range(len(words.counts)):
            yield words.first + i, np.unique(hashes[edges[i]:edges[i + 1]])


def signature(members: np.ndarray) -> int:
    """Names a set by its contents: documents with equal sets share it."""
    return int(mix(np.add.reduce(mix(members)) ^ np.uint64(len(members))).view(np.int64)[0])


def _sketches(width: int, threshold: Fraction, owners: int):
    """A row per document, and the segment keys of some DOCS_AT_ONCE of them for every owner of keys."""
    shift = np.uint64(64 - owners.bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, needed, waiting = {}, {}, 0
        for batch in batches:
            sizes, sigs, bits, coarse, needs = [], [], [], [], []
            for _, members in shingle_sets(batch.column(1), width):
                sizes.append(len(members))
                sigs.append(signature(members) if len(members) else None)
                sketch = parity_sketch(members)
                bits.append(sketch.tobytes() if len(members) else None)
                half = len(sketch) // 2 if len(sketch) > COARSE_WORDS else len(sketch)
                coarse.append(_fold(sketch, half).tobytes() if len(members) else None)
                if len(members) and sigs[-1] not in keys:  # copies say nothing new
                    keys[sigs[-1]], needed[sigs[-1]] = partner_keys(members, threshold)
                needs.append(needed.get(sigs[-1]))
            nothing = [None] * len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(
                (sizes, sigs, bits, coarse, needs, nothing, nothing, nothing, nothing), _SKETCH_TYPES[1:]))], names=_SKETCH_NAMES)
            waiting += len(batch)
            if waiting >= DOCS_AT_ONCE:
                yield _key_rows(keys, shift, owners)
                keys, needed, waiting = {}, {}, 0
        yield _key_rows(keys, shift, owners)
    return run


def _key_rows(keys: dict[int, np.ndarray], shift: np.uint64, owners: int) -> pa.RecordBatch:
    rows = list(_for_owners(keys, shift, owners))
    columns = zip(*rows) if rows else [[]] * 4
    nothing = [None] * len(rows)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((*[nothing] * 6, *columns), _SKETCH_TYPES)],
                                      names=_SKETCH_NAMES)


def _for_owners(keys: dict[int, np.ndarray], shift: np.uint64, owners: int) -> Iterator[tuple]:
    """(owner, ascending keys, number of each key's set, signatures of the sets), packed."""
    flat = np.concatenate([*keys.values(), np.zeros(0, np.uint64)])
    order = np.argsort(flat)
    sets, flat = np.repeat(np.arange(len(keys)), [len(k) for k in keys.values()])[order], flat[order]
    names = np.fromiter(keys, np.int64, len(keys))
    edges = np.searchsorted(flat >> shift, np.arange(owners + 1)) if owners > 1 else [0, len(flat)]
    for owner, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        if end > start:
            used, number = np.unique(sets[start:end], return_inverse=True)
            yield (owner, pack(np.diff(flat[start:end], prepend=np.uint64(0))), pack(number.astype(np.uint32)),
                   pack(names[used]))


def _shared_keys(table: pa.Table) -> pa.Table:
    """The keys of one owner that several different sets have, with those sets."""
    keys, sets = [], []
    for row in range(len(table)):
        keys.append(np.cumsum(unpack(table.column("keys")[row], np.uint64), dtype=np.uint64))
        sets.append(unpack(table.column("names")[row], np.int64)[unpack(table.column("sets")[row], np.uint32)])
    key, sig = np.concatenate(keys), np.concatenate(sets)
    order = np.argsort(key, kind="stable")
    key, sig = key[order], sig[order]
    again = np.append(False, key[1:] == key[:-1])
    shared = pa.table({"key": key[again | np.append(again[1:], False)].view(np.int64),
                       "sig": sig[again | np.append(again[1:], False)]})
    shared = shared.group_by(["key", "sig"]).aggregate([])
    several = shared.group_by("key").aggregate([("sig", "count")])
    return shared.join(several.filter(pa.compute.greater(several["sig_count"], 1)).select(["key"]), "key", join_type="left semi")


def _chosen_sets(width: int, bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7)) & 1 == 1))
            found = [(signature(m), m.tobytes()) for _, m in shingle_sets(batch.column(0), width) if len(m)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())],
                names=["sig", "members"])
    return run


def _similar(threshold: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                if min(len(a), len(b)) < threshold * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = np.concatenate([a, b])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(common >= threshold * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _bitmap(places: DataFrame) -> np.ndarray:
    """The set bits of column ``place`` as bytes; at most FILTER_BITS / 8 of them."""
    parts = (places.groupBy(F.expr("bitmap_bucket_number(place + 1)").alias("bucket"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place + 1))").alias("part")).collect())
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in parts:
        part = np.frombuffer(bytes(row.part), dtype=np.uint8)
        start = (row.bucket - 1) * len(part)
        bits[start:start + len(part)] = part
    return bits


class _Links:
    """Exact verification of candidate pairs of set signatures."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, width: int, threshold: Fraction, work: Workspace):
        self.docs, self.nodes, self.width, self.threshold, self.work = docs, nodes, width, threshold, work
        self.sets: DataFrame | None = None

    def verify(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar enough."""
        place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("place")
        needed = pairs.select(F.col("a").alias("sig")).union(pairs.select("b")).distinct()
        chosen = needed.join(self.nodes, "sig").select(F.col("first_id").alias("doc_id"))
        sets = (self.docs.select("text", place)
                .mapInArrow(_chosen_sets(self.width, _bitmap(chosen.select(place))), SET_SCHEMA))
        sets = self.work.save(sets.join(needed, "sig", "left_semi").dropDuplicates(["sig"]), "sets", SETS_AT_ONCE)
        self.sets = sets if self.sets is None else self.sets.union(sets.join(self.sets.select("sig"), "sig", "left_anti"))
        left = sets.select(F.col("sig").alias("a"), F.col("members").alias("left"))
        right = sets.select(F.col("sig").alias("b"), F.col("members").alias("right"))
        return self.work.save(
            pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(_similar(self.threshold), "a long, b long"), "links", SETS_AT_ONCE)


def _enough_shared(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leave out sets that share too few keys to have a partner, then keys left with one set."""
    side = F.col("key").bitwiseAND(SIDES)
    counts = rows.groupBy("sig", side.alias("side")).agg(F.count("*").alias("n"))
    rich = (counts.join(nodes.select("sig", "needs"), "sig")
            .filter(F.col("n") >= F.get("needs", F.col("side"))).select("sig", "side"))
    kept = rows.withColumn("side", side).join(rich, ["sig", "side"], "left_semi").select("key", "sig")
    several = kept.groupBy("key").agg(F.min("sig").alias("low"), F.max("sig").alias("high")).filter("low < high")
    return kept.join(several, "key", "left_semi")


def _hubs(rows: DataFrame) -> DataFrame:
    """Pairs of every set with the hub of each of its keys.

    The hub is the set that shares the most segments with others, as an
    original does with its altered copies.
    """
    rank = rows.groupBy("sig").agg(F.count("*").alias("rank"))
    hub = (rows.join(rank, "sig").groupBy("key").agg(F.max(F.struct("rank", "sig")).alias("hub"))
           .select("key", F.col("hub.sig").alias("b")))
    return _ordered(rows.join(hub, "key").filter("sig <> b").select(F.col("sig").alias("a"), "b"))


def _near(pairs: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs whose sketches are near enough for their sets to be."""
    share = (1 - threshold) / (1 + threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            budget = (batch.column(2).to_numpy() + batch.column(3).to_numpy()) * share.numerator
            keep = np.zeros(len(batch), dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column(4), batch.column(5))):
                a, b = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                width = min(len(a), len(b))
                apart = int(np.bitwise_count(_fold(a, width) ^ _fold(b, width)).sum())
                keep[i] = apart * share.denominator <= budget[i]
            yield batch.select([0, 1]).filter(pa.array(keep))
    side = lambda key: nodes.select(F.col("sig").alias(key), F.col("n_shingles").alias(f"n_{key}"), F.col("bits").alias(f"bits_{key}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
            .mapInArrow(run, "a long, b long"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _unsettled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """(key, sig, component) of the keys whose sets lie in several components."""
    named = (rows.join(labels.withColumnRenamed("node", "sig"), "sig", "left")
             .select("key", "sig", F.coalesce("component", "sig").alias("component")))
    mixed = (named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.count("*").alias("size")).filter("low < high"))
    return named.join(mixed.select("key", "size"), "key")


def _blocks(rows: DataFrame, sets: DataFrame, block_rows: int, bucket_rows: int) -> DataFrame:
    """Deal large keys out: each pair of a key's blocks becomes a group of its own."""
    parts = F.ceil(F.col("size") / block_rows).cast("int")
    own = F.pmod(F.xxhash64("sig"), parts.cast("long")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), own.alias("own")))
    dealt = rows.join(sets, "sig").withColumn("at", F.explode(pairs))
    tasks = max(1, int(rows.agg(F.sum(parts)).first()[0] or 0) // bucket_rows)
    return (dealt.withColumn("group", F.xxhash64("key", "at.low", "at.high"))
            .withColumn("side", (F.col("at.own") == F.col("at.low")).cast("int"))
            .withColumn("split", F.col("at.low") != F.col("at.high"))
            .withColumn("bucket", F.pmod("group", F.lit(tasks))).drop("at", "key", "size"))


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    """Shrink a parity sketch to ``size`` words; distances can only get smaller."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def _close_pairs(threshold: Fraction):
    """Pairs of sets from different components whose sketches are near enough."""
    share = (1 - threshold) / (1 + threshold)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("group")
        group, sig, component, size, side = (table.column(c).to_numpy() for c in
                                             ("group", "sig", "component", "n_shingles", "side"))
        split, sketches = table.column("split").to_numpy(), table.column("bits")
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        left, right = [], []
        for start, end in zip(starts, np.append(starts[1:], len(group))):
            bits = [np.frombuffer(sketches[i].as_py(), dtype=np.uint64) for i in range(start, end)]
            width = min(map(len, bits))
            matrix = np.stack([_fold(b, width) for b in bits])
            for i in range(start, end - 1):
                others = np.arange(i + 1, end)
                others = others[(component[others] != component[i])
                                & (~split[i] | (side[others] != side[i]))]
                apart = np.bitwise_count(matrix[others - start] ^ matrix[i - start]).sum(axis=1, dtype=np.int64)
                near = others[apart * share.denominator <= (size[others] + size[i]) * share.numerator]
                left.append(np.full(len(near), sig[i]))
                right.append(sig[near])
        empty = [np.zeros(0, np.int64)]
        pairs = pa.table({"a": np.concatenate(left or empty), "b": np.concatenate(right or empty)})
        return pairs.group_by(["a", "b"]).aggregate([])  # a pair may share several keys
    return run


def _linked_copies(threshold: Fraction):
    """How many documents the other sets of its group link each set to."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("group")
        group, sig, copies, side, split = (table.column(c).to_numpy() for c in ("group", "sig", "copies", "side", "split"))
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        linked = np.zeros(len(group), dtype=np.int64)
        for start, end in zip(starts, np.append(starts[1:], len(group))):
            sets = [np.frombuffer(table.column("members")[int(i)].as_buffer(), dtype=np.uint64) for i in range(start, end)]
            sizes = np.array([len(s) for s in sets])
            edges = np.cumsum([0, *sizes])
            distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
            held = np.zeros(len(distinct), dtype=np.int64)
            for i in range(end - start):
                mine = number[edges[i]:edges[i + 1]]
                held[mine] = 1
                common = np.add.reduceat(held[number], edges[:-1])
                held[mine] = 0
                near = common * threshold.denominator >= (sizes + sizes[i] - common) * threshold.numerator
                near[i] = False
                if split[start]:
                    near &= side[start:end] != side[start + i]
                linked[start + i] = copies[start:end][near].sum()
        return pa.table({"sig": sig, "linked": linked})
    return run


def _count_links(labels: DataFrame, nodes: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """(sig, linked): documents with another set that is similar; all pairs of a component are compared."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    rows = labels.join(sizes, "component").select(F.col("node").alias("sig"), F.col("component").alias("key"), "size")
    return (_blocks(rows, sets.join(nodes.select("sig", "copies"), "sig"), LINK_ROWS, LINK_ROWS).groupBy("bucket")
            .applyInArrow(_linked_copies(threshold), "sig long, linked long")
            .groupBy("sig").agg(F.sum("linked").alias("linked")))


def similar_documents(spark: SparkSession, docs: DataFrame, width: int = 5,
                      threshold: str = "0.8", count_links: bool = True) -> DataFrame:
    """Every document with the component of near copies it belongs to.

    ``docs`` has ``doc_id`` and ``text``.  Two documents are linked when the
    Jaccard similarity of their sets of ``width``-word shingles is at least
    ``threshold`` (a decimal number of at least 0.2 as text, compared exactly).  Returns doc_id,
    n_shingles (size of the set), component_id, the smallest doc_id that links
    lead to, and with ``count_links`` n_links, the number of other rows that the
    document is linked to, copies included.  Texts that are null or hold no word have an empty set and
    stay alone; rows with equal sets, repeated rows included, are one node of
    the graph, however many there are.  A null doc_id is never a component's
    name unless all of its documents have none.

    Sets that share a segment are first compared with one hub among them rather
    than with each other.  Where that leaves several components, the sketches of
    sets from different ones are compared in blocks, and the near ones verified,
    so no link between components is lost.  Links are counted by comparing all
    sets of a component with each other.
    """
    limit, work = Fraction(threshold), Workspace(spark, "similar-documents")
    if not Fraction(1, 5) <= limit <= 1:
        raise ValueError("the threshold must lie between 0.2 and 1")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    owners = 1 << (docs.count() // DOCS_PER_OWNER).bit_length()
    cut = work.save(docs.mapInArrow(_sketches(width, limit, owners), SKETCH_SCHEMA), "sketches", SETS_AT_ONCE)
    sketches = cut.filter("owner is null").select("doc_id", "n_shingles", "sig", "bits", "coarse", "needs")
    nodes = work.save(sketches.filter("sig is not null").groupBy("sig").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"),
        F.first("coarse").alias("coarse"), F.first("needs").alias("needs")), "nodes")
    shared = work.save(cut.filter("owner is not null").select("owner", "keys", "sets", "names").groupBy("owner")
                       .applyInArrow(_shared_keys, "key long, sig long"), "shared-segments")
    for _ in range(2):
        shared = work.save(_enough_shared(shared, nodes), "shared-segments")

    verifier = _Links(docs, nodes, width, limit, work)
    links = verifier.verify(work.save(_near(_hubs(shared), nodes, limit), "hub-pairs"))
    labels = components(links, work)
    mixed = work.save(_unsettled(shared, labels), "mixed")
    close = (_blocks(mixed, nodes.select("sig", "n_shingles", F.col("coarse").alias("bits")), BLOCK_ROWS, BUCKET_ROWS).groupBy("bucket")
             .applyInArrow(_close_pairs(limit), "a long, b long"))
    late = verifier.verify(work.save(_near(_ordered(close), nodes, limit), "late-pairs"))
    labels = components(links.union(late), work)

    group = nodes.join(labels.withColumnRenamed("node", "sig"), "sig")
    smallest = group.groupBy("component").agg(F.min("first_id").alias("smallest"))
    named = (nodes.join(group.join(smallest, "component").select("sig", "smallest"), "sig", "left")
             .select("sig", F.coalesce("smallest", "first_id").alias("component_id"), "copies"))
    columns = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        linked = work.save(_count_links(labels, nodes, verifier.sets, limit), "link-counts")
        named = named.join(linked, "sig", "left").withColumn("n_links", F.col("copies") - 1 + F.coalesce("linked", F.lit(0)))
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return sketches.select("doc_id", "n_shingles", "sig").join(named, "sig", "left").select(*columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, width: int = 5,
                           threshold: str = "0.8") -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they were.

    The document with the smallest doc_id of a group stays (one without a doc_id
    only if none has any), with all its rows if it is repeated.  Rows that share a
    doc_id but not their text are documents of their own.
    """
    key = F.xxhash64("doc_id", "text")
    keys = docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"))
    found = similar_documents(spark, docs.select(key.alias("doc_id"), "text"), width, threshold, count_links=False)
    groups = found.select(F.col("doc_id").alias("key"), F.col("component_id").alias("component")).distinct()
    several = groups.groupBy("component").agg(F.count("*").alias("size")).filter("size > 1").select("component")
    members = Workspace(spark, "near-copies").save(
        groups.join(several, "component").join(keys.distinct(), "key"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    stays = members.groupBy("component").agg(first).select("first.key")
    dropped = members.join(stays, "key", "left_anti").select("key", "doc_id")
    return docs.join(dropped, (F.xxhash64(docs["doc_id"], docs["text"]) == dropped["key"])
                     & docs["doc_id"].cast("long").eqNullSafe(dropped["doc_id"]), "left_anti")
