"""Packing token sequences by a configuration linear program over their lengths.

Only the number of pieces of each length matters for a plan, so the program
has one row per length up to the capacity, however many pieces there are. A
configuration is a set of lengths that fits one sequence. Multiplicative
weights put a price on each length, a knapsack recursion finds the
configuration worth most at these prices, and the prices of lengths that it
covers fall. The average over all rounds is a fractional solution, which is
rounded down to whole sequences. The program is then solved again for what
rounding has left, and best fit places the last few pieces.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.words import mixed, slices
from shelfcast.session import cut_lineage, ship_package

CAPACITY = 1024  # tokens
END_OF_TEXT = 2  # id put behind every document
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 1000  # of pricing
ETA = 0.5  # how fast prices fall
LEAST_PRICE = 0.01  # of the highest; what is cheaper has been covered more than enough and waits
SOLVED = 2  # times that the program is solved, the last time for what rounding has left


def read_tokenizer(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the ordinary tokens (as bytes) and of the added ones (as text) of a byte-level BPE tokenizer file (JSON)."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    added = {token["content"]: token["id"] for token in found["added_tokens"]}
    # Such files write printable bytes as themselves and the others as characters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(byte[c] for c in token): i for token, i in found["model"]["vocab"].items() if token not in added}, added


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT, compress: bool = False) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit; with ``compress`` each value is a Zstandard frame). A document longer than ``capacity`` has whole pieces after
    the first. A null text counts as empty and has the end id alone. Where a text
    spells out one of the tokenizer's added tokens, it gets that token's id.
    """
    sc = docs.sparkSession.sparkContext
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        tokens = sc.broadcast((*read_tokenizer(tokenizer), file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pressed = pa.Codec("zstd").compress if compress else memoryview
        ranks, added, definition = tokens.value
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # the pattern can't step back over very long white space; this way takes longer
                return tokenizers.Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids

        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.array([*encode(text or ""), end_id], "<u4")
                    first = (len(ids) - 1) % capacity + 1
                    edges = [0, *range(first, len(ids) + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, bytes(pressed(ids[a:b].tobytes()))) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text")
    return pieces.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _best_configuration(price: np.ndarray) -> Counter:
    """The lengths, repeats allowed, that fit one sequence and are worth most; ``price[l]`` is -inf where none is left."""
    capacity = len(price) - 1
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    falling = price[::-1]  # long pieces first, so that they win ties
    for room in range(1, capacity + 1):
        worth = falling[capacity - room : capacity] + best[:room]
        at = int(worth.argmax())
        if worth[at] > best[room - 1]:
            best[room], taken[room] = worth[at], room - at
        else:
            best[room] = best[room - 1]
    found, room = Counter(), capacity
    while room > 0:
        if taken[room]:
            found[int(taken[room])] += 1
        room -= int(taken[room]) or 1
    return found


def _best_fit(left: np.ndarray) -> list[tuple[Counter, int]]:
    """Place the longest piece first, then always the longest that still fits; equal sequences are planned at once."""
    left, plan = left.copy(), []
    while left.any():
        room, found = len(left) - 1, Counter()
        below = len(left)
        while (fitting := np.flatnonzero(left[: min(room + 1, below)])).size:
            longest = int(fitting[-1])
            n = min(room // longest, int(left[longest]))
            found[longest] = n
            room, below = room - n * longest, longest
        times = min(int(left[k]) // n for k, n in found.items())
        for k, n in found.items():
            left[k] -= n * times
        plan.append((found, times))
    return plan


def _fractional(pieces: np.ndarray) -> dict[tuple[tuple[int, int], ...], float]:
    """How many sequences use each configuration, as the average over the rounds of multiplicative weights."""
    length = np.arange(len(pieces))
    price, used, covered = np.where(pieces > 0, length / (len(pieces) - 1), 0.0), Counter(), np.zeros(len(pieces))
    for _ in range(ROUNDS):
        price /= price.max()
        found = _best_configuration(np.where(price >= LEAST_PRICE, price, -np.inf))
        found = {k: min(n, int(pieces[k])) for k, n in found.items()}
        own, n = np.array(list(found)), np.array(list(found.values()))
        times = (pieces[own] / n).min()
        used[tuple(found.items())] += times
        covered[own] += n * times
        price[own] *= np.exp(-ETA * n * times / pieces[own])
    # What is covered more often than needed does not count.
    scale = (pieces * length).sum() / (covered * length).sum()
    return {found: times * scale for found, times in used.items()}


def plan_sequences(pieces: np.ndarray) -> list[tuple[Counter, int]]:
    """Configurations and how many sequences use each, for ``pieces[l]`` pieces of length l."""
    capacity = len(pieces) - 1
    left = pieces.astype(np.int64).copy()
    full = [(Counter({capacity: 1}), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    plan = full
    for _ in range(SOLVED):
        if not left.any():
            break
        for found, times in sorted(_fractional(left).items(), key=lambda x: -x[1]):
            times = min(int(times), *(int(left[k]) // n for k, n in found))
            if times:
                plan.append((Counter(dict(found)), times))
                for k, n in found:
                    left[k] -= n * times
    return plan + _best_fit(left)


def _slots(plan: list[tuple[Counter, int]]) -> pd.DataFrame:
    """Where the pieces of each length go, counted from 0 within their length."""
    rows, used, sequence = [], Counter(), 0
    for found, times in plan:
        offset = 0
        for length, n in found.items():
            rows.append((length, used[length], times, sequence, offset))
            used[length] += n * times
            offset += length * n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "from", "times", "sequence", "offset"]).sort_values(["length", "from"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``; all rows and columns stay.

    Ids of sequences are unique but not consecutive; reading the sequences in
    the order of their ids gives a random order. The histogram of lengths, at
    most ``capacity`` rows, and the plan made from it are all that the driver sees.
    """
    ship_package(pieces.sparkSession)
    whole = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("piece")
    rows = cut_lineage(pieces.select(whole, F.monotonically_increasing_id().alias("id")))
    # What is planned with is small; the pieces themselves move once, to their places.
    lengths = rows.select("id", F.shiftright("id", 33).alias("part"), F.col("piece.length").alias("length"))
    counts = lengths.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), "n")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    slots = _slots(plan_sequences(histogram))
    key = slots["length"].to_numpy(np.int64) << 40 | slots["from"].to_numpy(np.int64)
    table = pieces.sparkSession.sparkContext.broadcast((key, *(slots[c].to_numpy(np.int64) for c in slots)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        key, _, start, times, sequence, offset = table.value
        at = np.searchsorted(key, length.to_numpy(np.int64) << 40 | nth.to_numpy(np.int64), "right") - 1
        copy, row = np.divmod(nth.to_numpy(np.int64) - start[at], times[at])
        # Like sequences are planned together; scattered ids keep their order from undoing the order of the mix.
        ids = mixed((sequence[at] + row).astype(np.uint64)).view(np.int64)
        return pd.DataFrame({"sequence_id": ids, "offset": offset[at] + copy * length.to_numpy(np.int64)})

    own = Window.partitionBy("part", "length").orderBy("id")
    numbered = lengths.withColumn("nth", F.row_number().over(own) - 1).join(counts.drop("n"), ["part", "length"])
    placed = numbered.select("id", place("length", F.col("nth") + F.col("before")).alias("place"))
    return rows.join(placed, "id").select("piece.*", "place.sequence_id", "place.offset")
