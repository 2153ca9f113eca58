"""Score texts with a hierarchical Pitman-Yor language model learnt from the corpus.

Every word has a restaurant whose customers are the words seen right after it; the
end of a text stands before its first word too.  Restaurants share a parent: a table
opened for a word in any of them sends one customer to the root restaurant, and a
table opened there is a new word.  The number of tables is drawn by Gibbs sampling,
several times, and the probabilities under the draws are averaged.

The corpus is cut into blocks of some megabytes of text.  A block sends each distinct
pair of neighbours once, with its count, to the task that owns the first word's
restaurant.  In each sweep the owners draw their tables anew; then the tables of
each word are added up over all restaurants, which gives the root that the next sweep
uses.  Last, the owners answer every block with what it needs to score its texts.
The few restaurants with a large share of all customers are spread over the owners,
and their totals added up; so no task sees all words or all of a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.llm.packing import pack, unpack
from chainsentry.llm.store import Workspace
from chainsentry.llm.words import Words, mix, scan

#: Bits of a word's name as a customer; two of ten million words share one with a chance of 1 to 100,000 for each.
NAME_BITS = 40
_NAME = np.uint64((1 << NAME_BITS) - 1)
#: Restaurants with at least this share of all customers are spread over the owners, and maybe those with half of it.
FREQUENT = 1 / 256
#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: Documents per owner of restaurants.
DOCS_PER_OWNER = 16_000
#: Discounts and strengths of the root and of the other restaurants.
ROOT = (0.6, 1.0)
LEAF = (0.8, 20.0)
#: Seatings that are averaged, and sweeps before the first.
DRAWS, BURN_IN = 2, 2
#: Tables for up to this many customers are drawn exactly; more are seated in growing groups.
EXACT = 24

_END = mix(np.array([7], dtype=np.uint64))


def _in_order(numbers: np.ndarray) -> bytes:
    """Pack ascending numbers as their differences."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def _from_order(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers of their distinct words, with the words that are frequent in each."""
    for batch in batches:
        train = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        ids, rows = batch.column(0), batch.column(3).to_numpy()
        for words in scan(batch.column(1), BLOCK_BYTES):
            part = slice(words.first, words.first + len(words.counts))
            names, tokens = np.unique(np.append(np.insert(words.hashes, words.bounds[1:], _END), _END), return_inverse=True)
            tokens = tokens[:-1]
            times = np.bincount(tokens, minlength=len(names))
            common = np.flatnonzero(times >= len(tokens) * FREQUENT / 4)
            yield pa.RecordBatch.from_pylist([{
                "block": int(rows[words.first]), "docs": ids[part].to_pylist(), "train": train[part].tolist(),
                "lengths": (words.counts + 1).tolist(), "names": _in_order(names), "tokens": pack(tokens.astype(np.uint32)),
                "common": names[common].view(np.int64).tolist(), "times": times[common].tolist()}], _BLOCKS)


_BLOCKS = pa.schema([("block", pa.int64()), ("docs", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                     ("lengths", pa.list_(pa.int64())), ("names", pa.binary()), ("tokens", pa.binary()),
                     ("common", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
_BLOCK_COLUMNS = ("block long, docs array<long>, train array<boolean>, lengths array<long>, names binary, tokens binary, "
                  "common array<long>, times array<long>")


class _Pairs:
    """The distinct pairs of neighbours in a block, in the order of their owners."""

    def __init__(self, names: pa.Scalar, tokens: pa.Scalar, frequent: np.ndarray, owners: int):
        names, tokens = _from_order(names), unpack(tokens, np.uint32).astype(np.int64)
        # A text's last token is the end, which so stands before the next text's first word.
        before = np.append(np.searchsorted(names, _END), tokens[:-1])
        distinct, number = np.unique(before * len(names) + tokens, return_inverse=True)
        contexts, words = names[distinct // len(names)], names[distinct % len(names)]
        shift = np.uint64(64 - owners.bit_length() + 1)
        owner = (np.where(np.isin(contexts, frequent), mix(words), contexts) >> shift).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.contexts, self.words, self.of_token = contexts[order], words[order] & _NAME, place[number]
        self.edges = np.searchsorted(owner[order], np.arange(owners + 1))


def _ask(frequent: np.ndarray, owners: int):
    """Send the pairs of each block, with their counts in training, to their owners."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names, tokens, train, lengths in zip(*batch.columns):
                pairs = _Pairs(names, tokens, frequent, owners)
                learnt = np.repeat(train.values.to_numpy(zero_copy_only=False).astype(bool), lengths.values.to_numpy())
                counts = np.bincount(pairs.of_token[learnt], minlength=len(pairs.words)).astype(np.uint32)
                yield pa.RecordBatch.from_pylist([
                    {"owner": o, "block": block.as_py(), "contexts": _in_order(pairs.contexts[a:b]),
                     "words": pack(pairs.words[a:b]), "counts": pack(counts[a:b])}
                    for o, (a, b) in enumerate(zip(pairs.edges[:-1], pairs.edges[1:])) if b > a], _ASKED)
    return run


_ASKED = pa.schema([("owner", pa.int64()), ("block", pa.int64()), ("contexts", pa.binary()), ("words", pa.binary()),
                    ("counts", pa.binary())])


def _open(frequent: np.ndarray):
    """Add up the counts of an owner's restaurants, and note which pairs each block asked for."""
    def run(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("block")
        column = lambda name, read: [read(x) for x in asked.column(name)]
        parts = column("words", lambda x: unpack(x, np.uint64))
        contexts, context = np.unique(np.concatenate(column("contexts", _from_order)), return_inverse=True)
        keys, number = np.unique(context.astype(np.uint64) << np.uint64(NAME_BITS) | np.concatenate(parts), return_inverse=True)
        customers = np.bincount(number, np.concatenate(column("counts", lambda x: unpack(x, np.uint32))), len(keys))
        context = (keys >> np.uint64(NAME_BITS)).astype(np.int64)
        names, word = np.unique(keys & _NAME, return_inverse=True)
        shared = np.where(np.isin(contexts, frequent), 1 + np.searchsorted(frequent, contexts), 0)
        here = np.bincount(context, customers, len(contexts))
        totals = [customers.sum(), np.count_nonzero(here[shared == 0]), *np.bincount(shared, here, len(frequent) + 1)[1:]]
        return pa.Table.from_pylist([{
            "owner": asked.column("owner")[0].as_py(), "shared": pack(shared.astype(np.uint32)),
            "sizes": pack(np.bincount(context, minlength=len(contexts)).astype(np.uint32)), "names": _in_order(names),
            "words": pack(word.astype(np.uint32)), "customers": pack(customers.astype(np.uint64)),
            "blocks": asked.column("block").to_pylist(), "edges": np.cumsum([0, *map(len, parts)]).tolist(),
            "asked": pack(number.astype(np.uint32)), "totals": [int(x) for x in totals]}], _SEATS)
    return run


_SEATS = pa.schema([("owner", pa.int64()), ("shared", pa.binary()), ("sizes", pa.binary()), ("names", pa.binary()),
                    ("words", pa.binary()), ("customers", pa.binary()), ("blocks", pa.list_(pa.int64())),
                    ("edges", pa.list_(pa.int64())), ("asked", pa.binary()), ("totals", pa.list_(pa.int64()))])
_SEAT_COLUMNS = ("owner long, shared binary, sizes binary, names binary, words binary, customers binary, "
                 "blocks array<long>, edges array<long>, asked binary, totals array<long>")


class _Restaurants:
    """An owner's restaurants: for each pair its context, its word and its customers."""

    def __init__(self, seats: pa.Table):
        column = lambda name, kind: unpack(seats.column(name)[0], kind).astype(np.int64)
        self.owner, self.shared = seats.column("owner")[0].as_py(), column("shared", np.uint32)
        self.context = np.repeat(np.arange(len(self.shared)), column("sizes", np.uint32))
        self.word, self.customers = column("words", np.uint32), column("customers", np.uint64)

    def per_context(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Sums of ``counts`` per restaurant; ``totals`` has those of the spread ones."""
        here = np.bincount(self.context, counts, len(self.shared))
        return np.where(self.shared > 0, np.append(0, totals)[self.shared], here)

    def seating(self, told: pa.Table, draw: int) -> tuple[np.ndarray, np.ndarray]:
        """The tables of each pair after a sweep, and those of its word in all restaurants."""
        told = told.filter(pc.equal(told.column("draw"), draw)).sort_by("part")
        data = {p: [] for p in (True, False)}
        for part, packed in zip(told.column("part").to_pylist(), told.column("data")):
            data[part < 0].append(unpack(packed, np.uint64).astype(np.int64))
        return data[True][0], np.concatenate(data[False])[self.word]


def _share(parts: int):
    """Send the tables that an owner's restaurants have for each word to the task that adds them up."""
    def run(seats: pa.Table, tables: pa.Table) -> pa.Table:
        names, word = _from_order(seats.column("names")[0]), unpack(seats.column("words")[0], np.uint32)
        total = np.bincount(word, unpack(tables.column("data")[0], np.uint64), len(names)).astype(np.uint64)
        part = names >> np.uint64(NAME_BITS - parts.bit_length() + 1)
        edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        return pa.Table.from_pylist([
            {"part": p, "owner": seats.column("owner")[0].as_py(), "names": _in_order(names[a:b]), "data": pack(total[a:b])}
            for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a],
            pa.schema([("part", pa.int64()), ("owner", pa.int64()), ("names", pa.binary()), ("data", pa.binary())]))
    return run


def _add_up(shares: pa.Table) -> pa.Table:
    """Add up the tables of each word, and answer every owner."""
    names = [_from_order(x) for x in shares.column("names")]
    distinct, number = np.unique(np.concatenate(names), return_inverse=True)
    total = np.bincount(number, np.concatenate([unpack(x, np.uint64) for x in shares.column("data")]), len(distinct))
    edges = np.cumsum([0, *map(len, names)])
    answers = [pack(total[number[a:b]].astype(np.uint64)) for a, b in zip(edges[:-1], edges[1:])]
    return pa.table({"owner": shares.column("owner"), "part": shares.column("part"), "data": pa.array(answers, pa.binary())})


def _log_seatings(discount: float) -> np.ndarray:
    """Logs of the generalised Stirling numbers: ways to seat n customers at t tables."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[0, 0] = 0
    for n in range(EXACT):
        for t in range(1, n + 2):
            stay = ways[n, t] + np.log(n - t * discount) if t <= n and n > t * discount else -np.inf
            ways[n + 1, t] = np.logaddexp(ways[n, t - 1], stay)
    return ways


def _draw_tables(customers: np.ndarray, opening: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Draw the tables of a word in a restaurant, given the odds of opening one for it.

    Up to EXACT customers the number of tables comes from its exact conditional
    distribution.  Larger parties are seated one after the other, in groups
    of a twentieth of those already there, as the odds hardly move within one.
    """
    discount, tables = LEAF[0], np.minimum(customers, 1)
    ways = _log_seatings(discount)
    for n in range(2, EXACT + 1):
        here = np.flatnonzero(customers == n)
        if len(here):
            chance = ways[n, 1:n + 1] + np.arange(1, n + 1) * np.log(opening[here])[:, None]
            tables[here] = 1 + np.argmax(chance + random.gumbel(size=chance.shape), axis=1)
    large = np.flatnonzero(customers > EXACT)
    seated, open_tables = np.ones(len(large)), np.ones(len(large))
    while (left := customers[large] - seated).any():
        group = np.minimum(np.maximum(seated // 20, 1), left)
        odds = opening[large] / (opening[large] + seated - discount * open_tables)
        open_tables += random.binomial(group.astype(np.int64), odds)
        seated += group
    tables[large] = open_tables
    return tables


def _tables_row(seats: _Restaurants, tables: np.ndarray, frequent: int) -> pa.Table:
    spread = np.bincount(seats.shared[seats.context], tables, frequent + 1)[1:]
    return pa.table({"owner": [seats.owner], "data": pa.array([pack(tables.astype(np.uint64))], pa.binary()),
                     "totals": [[int(tables.sum()), *spread.astype(np.int64).tolist()]]})


def _first_tables(frequent: int):
    """One table for every word in each restaurant."""
    def run(seats: pa.Table) -> pa.Table:
        seats = _Restaurants(seats)
        return _tables_row(seats, np.minimum(seats.customers, 1), frequent)
    return run


def _sweep(sweep: int, totals: np.ndarray):
    """Draw the tables of an owner's restaurants anew, given the last ones of all."""
    def run(seats: pa.Table, told: pa.Table) -> pa.Table:
        seats = _Restaurants(seats)
        tables, at_root = seats.seating(told, 0)
        root = np.maximum(at_root - tables - ROOT[0], 0.05) / (ROOT[1] + totals[0])
        opening = (LEAF[1] + LEAF[0] * seats.per_context(tables, totals[1:])[seats.context]) * root
        random = np.random.default_rng((seats.owner, sweep))  # a retried task repeats its draws
        return _tables_row(seats, _draw_tables(seats.customers, opening, random), len(totals) - 1)
    return run


def _answer(vocabulary: int, customers: np.ndarray, draws: list[np.ndarray]):
    """Tell every block how often its contexts occur, and the log probabilities of its pairs."""
    def run(seats: pa.Table, told: pa.Table) -> pa.Table:
        own = _Restaurants(seats)
        here, chance = own.per_context(own.customers, customers)[own.context], np.zeros(len(own.word))
        for draw, totals in enumerate(draws):
            tables, at_root = own.seating(told, draw)
            root = np.where(at_root > 0, at_root - ROOT[0], ROOT[1] + ROOT[0] * vocabulary) / (ROOT[1] + totals[0])
            opening = LEAF[1] + LEAF[0] * own.per_context(tables, totals[1:])[own.context]
            chance += (np.maximum(own.customers - LEAF[0] * tables, 0) + opening * root) / (LEAF[1] + here)
        here, score = here.astype(np.uint64), np.log10(chance / len(draws)).astype(np.float32)
        asked, edges = unpack(seats.column("asked")[0], np.uint32), seats.column("edges")[0].as_py()
        return pa.Table.from_pylist([
            {"block": block, "owner": own.owner, "seen": pack(here[asked[a:b]]), "scores": pack(score[asked[a:b]])}
            for block, a, b in zip(seats.column("blocks")[0].as_py(), edges[:-1], edges[1:])],
            pa.schema([("block", pa.int64()), ("owner", pa.int64()), ("seen", pa.binary()), ("scores", pa.binary())]))
    return run


def _score(n: int, vocabulary: int, frequent: np.ndarray, owners: int):
    """Score the texts of a block from its owners' answers."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("owner")
        pairs = _Pairs(blocks.column("names")[0], blocks.column("tokens")[0], frequent, owners)
        seen = np.concatenate([unpack(x, np.uint64) for x in answers.column("seen")]).astype(np.float64)
        score = np.concatenate([unpack(x, np.float32) for x in answers.column("scores")])
        lengths = blocks.column("lengths")[0].values.to_numpy()
        text = np.repeat(np.arange(len(lengths)), lengths)
        add = lambda x: np.bincount(text, x[pairs.of_token], len(lengths))
        # The contexts in a text are its words and, before the first one, the end: just its tokens.
        base = np.log10((seen + 0.5) / (n + 0.5 * (vocabulary + 1)))
        return pa.table({
            "doc_id": blocks.column("docs")[0].values,
            "held_out": pa.array(~blocks.column("train")[0].values.to_numpy(zero_copy_only=False).astype(bool)),
            "n_tokens": lengths, "n_known": add(seen > 0).astype(np.int64),
            "train_tokens": np.full(len(lengths), n), "base_score": add(base), "score": add(score)})
    return run


def _sums(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of each place of the column ``totals``."""
    sums = np.zeros(size, np.int64)
    for place, total in rows.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total
    return sums


def _frequent(blocks: DataFrame) -> np.ndarray:
    """Words that make up much of the corpus, in ascending order."""
    tokens = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    common = (blocks.select(F.explode(F.arrays_zip("common", "times")).alias("c")).groupBy("c.common")
              .agg(F.sum("c.times").alias("times")).filter(F.col("times") >= tokens * FREQUENT / 2).collect())
    return np.sort(np.array([r[0] for r in common], np.int64).view(np.uint64))


def score_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Learn from four fifths of ``docs`` (doc_id, text) and score all of them.

    Documents whose crc32(doc_id as text) leaves 1 when divided by 5 are held out
    of training.  Tokens are lower-cased words and one end per text.  Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability with half a count added to each word) and score
    (log10 probability under the model; words never seen share the chance of a new
    word).  A null or empty text is just its end; a null doc_id is trained on.
    """
    work = Workspace(spark, "language-model")
    owners = 1 << max(2, (docs.count() // DOCS_PER_OWNER).bit_length())
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~held).alias("train"),
                        F.monotonically_increasing_id().alias("row"))
    blocks = work.save(texts.mapInArrow(_cut_blocks, _BLOCK_COLUMNS), "blocks")
    frequent = _frequent(blocks)
    asked = blocks.select("block", "names", "tokens", "train", "lengths").mapInArrow(
        _ask(frequent, owners), "owner long, block long, contexts binary, words binary, counts binary")
    seats = work.save_bucketed(asked.groupBy("owner").applyInArrow(_open(frequent), _SEAT_COLUMNS), "owner", owners, "seats")
    n, vocabulary, *customers = _sums(seats, 2 + len(frequent)).tolist()
    vocabulary += np.count_nonzero(customers)

    restaurants = seats.select("owner", "shared", "sizes", "words", "customers").groupBy("owner")
    kept = "owner long, data binary, totals array<long>"

    def told(tables: DataFrame, draw: int = 0) -> DataFrame:
        """What a sweep needs of the one before: each owner's tables, and the root's customers for its words."""
        shares = (seats.select("owner", "names", "words").groupBy("owner").cogroup(tables.select("owner", "data").groupBy("owner"))
                  .applyInArrow(_share(owners), "part long, owner long, names binary, data binary"))
        root = shares.groupBy("part").applyInArrow(_add_up, "owner long, part long, data binary")
        return root.union(tables.select("owner", F.lit(-1).cast("long"), "data")).withColumn("draw", F.lit(draw))

    tables, draws = work.save(restaurants.applyInArrow(_first_tables(len(frequent)), kept), "tables"), []
    for sweep in range(BURN_IN + DRAWS):
        totals = _sums(tables, 1 + len(frequent))
        tables = work.save(restaurants.cogroup(told(tables).groupBy("owner")).applyInArrow(_sweep(sweep, totals), kept), "tables")
        if sweep >= BURN_IN:
            draws.append(tables)
    last = told(draws[0])
    for draw, tables in enumerate(draws[1:], 1):
        last = last.union(told(tables, draw))
    answers = (seats.drop("names", "totals").groupBy("owner").cogroup(last.groupBy("owner")).applyInArrow(
        _answer(vocabulary, np.array(customers), [_sums(t, 1 + len(frequent)) for t in draws]),
        "block long, owner long, seen binary, scores binary"))
    return (blocks.drop("common", "times").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(n, vocabulary, frequent, owners),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
