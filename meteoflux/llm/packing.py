"""Best-fit packing of tokenised documents into sequences of a fixed length.

A grouping genetic algorithm looks for a packing with as few sequences as
possible. An individual is a whole packing. Crossover takes the well-filled
sequences of one parent, drops those of the other parent that hold any of the
same pieces, and lets up to three of the displaced pieces replace up to three of
a sequence where that fills it better. The pieces left over are placed by best
fit, longest first.

Pieces are dealt out at random to groups of bounded size. Several islands
evolve each group in tasks of their own. Between epochs each island's best
packing migrates to the next island, and after the last one the group keeps
the best packing of all. Sequences that stay ill-filled, a few per group, are
taken apart and packed again together with those of other groups.

Each document is followed by an end-of-document id. Only documents longer than
a sequence are cut, so that full sequences come first and one shorter piece
may remain.
"""

from __future__ import annotations

import itertools
import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.bpe import text_encoder
from meteoflux.llm.tables import documents, saved, slices, texts

CAPACITY = 2048
END_OF_DOCUMENT = 0
GROUP_PIECES = 4000
GROUPS_PER_TASK, MOST_TASKS = 4, 50_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 6
OFFSPRING = 24
#: Sequences filled less than this are packed again across groups.
WELL_FILLED = 0.98

#: Exchanges in each birth: times that the emptiest sequences are opened, and sequences that then may exchange pieces.
ROUNDS, PARTNERS = 8, 40
#: Pieces looked at together in an exchange.
_TOGETHER = 14


def _choices(n: int) -> np.ndarray:
    """Each choice of none to three of ``n`` pieces as a row of zeros and ones, none first."""
    return np.array([np.isin(range(n), c) for k in range(4) for c in itertools.combinations(range(n), k)], float)


_CHOICES = [_choices(n) for n in range(_TOGETHER + 1)]

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Each document's token ids in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit integers, or null without
    ``with_ids``. An empty text gives one piece with the end-of-document id.
    """

    def cut(batches):
        encoder = text_encoder(tokenizer_path)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch, values in slices(batches):
            doc, piece, start, length, crc, held = [], [], [], [], [], []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(values)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    doc.append(doc_id)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    held.append(part if with_ids else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc)), pa.array(held, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return texts(docs, id_col, text_col).mapInArrow(cut, PIECES)


class Packing:
    """A packing of pieces ``0..n-1``: the pieces of each sequence."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] | None = None):
        self.lengths, self.capacity, self.bins = lengths, capacity, bins or []

    def place(self, pieces: list[int]) -> Packing:
        """Put pieces, longest first, where they leave the least room; open sequences as needed."""
        bins, lengths = self.bins, self.lengths
        free = sorted((room, i) for i, b in enumerate(bins) if (room := self.capacity - sum(map(lengths.__getitem__, b))))
        for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
            at = bisect_left(free, (lengths[piece], -1))
            if at < len(free):
                room, i = free.pop(at)
                bins[i].append(piece)
            else:
                room, i = self.capacity, len(bins)
                bins.append([piece])
            if room > lengths[piece]:
                insort(free, (room - lengths[piece], i))
        return self

    def fitness(self, fill: np.ndarray | None = None) -> tuple[int, float]:
        """Fewer sequences first, then fuller ones (the squares favour room left in one place)."""
        fill = self.fill() if fill is None else fill
        return -len(self.bins), float(np.square(fill / self.capacity).sum())

    def fill(self) -> np.ndarray:
        return np.array([sum(map(self.lengths.__getitem__, b)) for b in self.bins], float)

    def assignment(self) -> np.ndarray:
        out = np.empty(len(self.lengths), np.int32)
        out[np.fromiter((p for b in self.bins for p in b), np.int64, len(out))] = np.repeat(
            np.arange(len(self.bins)), [len(b) for b in self.bins]
        )
        return out

    @classmethod
    def of(cls, lengths: list[int], capacity: int, assignment: np.ndarray) -> Packing:
        bins: list[list[int]] = [[] for _ in range(int(assignment.max(initial=-1)) + 1)]
        for piece, i in enumerate(assignment.tolist()):
            bins[i].append(piece)
        return cls(lengths, capacity, bins)

    def exchange(self, sequence: list[int], out: list[int], random: np.random.Generator) -> None:
        """Let pieces of ``out`` replace some of ``sequence`` (or join it) where that fills it best.

        An exchange that fills it as well as before is made too, since other pieces are then left to place.
        """
        lengths = self.lengths
        if len(out) > _TOGETHER:
            random.shuffle(out)
        own, new = sequence[:_TOGETHER], out[:_TOGETHER]
        room = self.capacity - sum(map(lengths.__getitem__, sequence))
        gives, takes = _CHOICES[len(own)], _CHOICES[len(new)][1:]
        given, taken = gives @ [lengths[p] for p in own], takes @ [lengths[p] for p in new]
        order = np.argsort(taken)
        at = np.searchsorted(taken, given + room, "right", order) - 1
        gain = np.where(at >= 0, taken[order[at]] - given, -1)
        if (most := gain.max()) < 0:
            return
        ties = np.flatnonzero(gain == most)
        best = ties[int(random.random() * len(ties))]
        leaving = [p for p, x in zip(own, gives[best]) if x]
        coming = [p for p, x in zip(new, takes[order[at[best]]]) if x]
        sequence[:] = [p for p in sequence if p not in leaving] + coming
        out[:] = [p for p in out if p not in coming] + leaving

    def improved(self, random: np.random.Generator, least: int) -> Packing:
        """This packing after rounds of exchanges between a few opened sequences and others, until ``least`` sequences do.

        The emptiest sequences are opened with some at random, as the former
        tend to hold long pieces that fit nowhere. A round that doesn't help is undone.
        """
        lengths, best, fill, fitness = self.lengths, self, self.fill(), self.fitness()
        for _ in range(ROUNDS):
            if len(best.bins) <= least:
                break
            order = np.argsort(fill + self.capacity * random.random(len(fill)) * (random.random(len(fill)) < 0.5))
            opened = order[: int(random.integers(2, 7))].tolist()
            out = [p for i in opened for p in best.bins[i]]
            new = Packing(lengths, self.capacity, [list(b) for i, b in enumerate(best.bins) if i not in opened])
            # Sequences with room come first; full ones only change what is left to place.
            for i in np.argsort(random.random(len(new.bins)) - (np.delete(fill, opened) < self.capacity))[:PARTNERS]:
                if out:
                    new.exchange(new.bins[i], out, random)
            for _ in opened[1:]:
                if out:
                    new.bins.append([])
                    new.exchange(new.bins[-1], out, random)
            filled = new.place(out).fill()
            if (found := new.fitness(filled)) >= fitness:
                best, fill, fitness = new, filled, found
        return best

    def crossed(self, other: Packing, random: np.random.Generator, least: int) -> Packing:
        """This packing with some of the other's well-filled sequences injected whole."""
        lengths, well = self.lengths, WELL_FILLED * self.capacity
        full = [b for b in other.bins if sum(map(lengths.__getitem__, b)) >= well] or other.bins
        injected = [list(full[i]) for i in random.choice(len(full), int(random.integers(1, 2 + len(full) // 8)), replace=False)]
        taken = {p for b in injected for p in b}
        kept = [list(b) for b in self.bins if taken.isdisjoint(b)]
        out = [p for b in self.bins if not taken.isdisjoint(b) for p in b if p not in taken]
        child = Packing(lengths, self.capacity, injected + kept)
        for i in random.permutation(len(child.bins))[:PARTNERS]:
            if out:
                child.exchange(child.bins[i], out, random)
        return child.place(out).improved(random, least)


def evolve(lengths: list[int], capacity: int, elites: list[np.ndarray], seed: int) -> Packing:
    """One epoch of an island: the best packing found, starting from ``elites`` and shuffled best fits.

    Ends at once when a packing needs no more sequences than the total length does.
    """
    random = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    population = [Packing.of(lengths, capacity, e) for e in elites] or [Packing(lengths, capacity).place(list(range(len(lengths))))]
    while len(population) < POPULATION and min(len(p.bins) for p in population) > least:
        first = random.permutation(len(lengths))[: len(lengths) // 3].tolist()
        chosen = set(first)
        population.append(Packing(lengths, capacity).place(first).place([p for p in range(len(lengths)) if p not in chosen]))
    ranked = sorted(((p.fitness(), i, p) for i, p in enumerate(population)), reverse=True)
    for birth in range(len(population), len(population) + OFFSPRING):
        if -ranked[0][0][0] <= least or len(ranked) < 2:
            break
        a, b = sorted(random.choice(len(ranked), 2, replace=False))  # the fitter of the two receives
        child = ranked[a][2].crossed(ranked[b][2], random, least)
        ranked = sorted([*ranked, (child.fitness(), birth, child)], reverse=True)[:POPULATION]
    return ranked[0][2]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (stored rows with a unique long ``key`` and a ``length``) plus ``sequence_id`` and ``offset``.

    Offsets leave no gap within a sequence. Pieces of full length have a
    sequence of their own.
    """
    spark = pieces.sparkSession
    lengths = pieces.where(F.col("length") < capacity).select("key", F.col("length").cast("int").alias("length"))
    first = _packed(lengths, capacity, "pack-groups")
    # A sequence's id is the key of its first piece; each is in one packing only.
    fill = first.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
    ill = saved(
        first.join(fill.where(F.col("fill") < WELL_FILLED * capacity), "sequence_id").select("key", "length"), "pack-rest"
    )
    second = _packed(ill, capacity, "pack-again")
    alone = pieces.where(F.col("length") >= capacity).select("key", F.col("key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed = first.join(ill.select("key"), "key", "left_anti").unionByName(second).select("key", "sequence_id", "offset")
    # Stored places have a known size, so that Spark sends them to the pieces, which may hold their ids, while they are few.
    return pieces.join(saved(placed.unionByName(alone), "pack-places"), "key")


def _packed(lengths: DataFrame, capacity: int, job: str) -> DataFrame:
    """``key, length, sequence_id, offset`` for every piece, packed in groups of bounded size."""
    groups = max(1, -(-lengths.count() // GROUP_PIECES))
    dealt = lengths.withColumn("group", F.pmod(F.xxhash64("key", F.lit(7)), F.lit(groups)))
    # A group is small but takes long, so tasks are dealt by the number of groups, not by bytes.
    tasks = min(MOST_TASKS, -(-groups * ISLANDS // GROUPS_PER_TASK))
    islands = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS))))).repartition(tasks, "group", "island")
    elite = "group long, island int, sequences int, packing binary"

    def epoch(members: pd.DataFrame, packings: list[bytes], number: int) -> pd.DataFrame:
        if not len(members):
            return pd.DataFrame({"group": [], "island": [], "sequences": [], "packing": []})
        members = members.sort_values("key")
        group, island = int(members["group"].iloc[0]), int(members["island"].iloc[0])
        elites = [np.frombuffer(p, np.int32) for p in packings]
        found = evolve(members["length"].tolist(), capacity, elites, seed=(group * ISLANDS + island) * EPOCHS + number)
        return pd.DataFrame({"group": [group], "island": [island], "sequences": [len(found.bins)], "packing": [found.assignment().tobytes()]})

    def later(number: int):
        return lambda members, migrants: epoch(members, migrants.sort_values("sequences")["packing"].tolist(), number)

    elites = saved(islands.groupBy("group", "island").applyInPandas(lambda members: epoch(members, [], 0), elite), job)
    for number in range(1, EPOCHS):
        # Each island goes on from its own best packing and that of the island before it.
        there = F.array_distinct(F.array("island", ((F.col("island") + 1) % ISLANDS).cast("int")))
        migrants = elites.withColumn("island", F.explode(there)).groupBy("group", "island")
        elites = saved(islands.groupBy("group", "island").cogroup(migrants).applyInPandas(later(number), elite), job)

    best = elites.groupBy("group").agg(F.min_by("packing", F.struct("sequences", "island")).alias("packing"))

    def lay_out(members: pd.DataFrame, best: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("key").reset_index(drop=True)
        bins = np.frombuffer(best["packing"].iloc[0], np.int32)
        order = np.argsort(bins, kind="stable")
        rows = members.iloc[order]
        ends = np.cumsum(rows["length"].to_numpy(np.int64))
        first = np.searchsorted(bins[order], bins[order])
        start = ends - rows["length"].to_numpy(np.int64)
        return pd.DataFrame({"key": rows["key"], "length": rows["length"], "sequence_id": rows["key"].to_numpy()[first], "offset": start - start[first]})

    placed = dealt.groupBy("group").cogroup(best.groupBy("group")).applyInPandas(lay_out, "key long, length int, sequence_id long, offset long")
    return saved(placed, job)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there."""
    pieces = cut_documents(docs, tokenizer_path, capacity, id_col, text_col, with_ids)
    pieces = saved(pieces.withColumn("key", F.monotonically_increasing_id()), "pack-pieces")
    return pack(pieces, capacity).drop("key")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 2048 tokens, one row per piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, tables_dir), path, with_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
