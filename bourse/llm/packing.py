"""Packing tokenized documents into fixed-length training sequences.

Pieces are dealt over partitions and packed best-fit decreasing. A lower bound
from dual feasible functions certifies a partition whose number of sequences
can't be beaten. Documents in sequences with a gap (in a certified partition
only its emptiest one) are exchanged between partitions and packed again.
"""

import array
import base64
import os
import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from bourse.llm.storage import carried, corpus_table, stored, unpacked

SPECIAL = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2
BLANKS = re.compile(r"\s+")
#: The faster tokenizer's pattern overflows its stack on a blank run of some 500,000 characters.
LONGEST_BLANK = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def load_encoding(folder: str):
    """The 50k byte-level vocabulary; its one special token is also recognized inside a text."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return ranks, tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def has_long_blank(text: str) -> bool:
    return len(text) > LONGEST_BLANK and any(len(run) > LONGEST_BLANK for run in BLANKS.findall(text))


def token_pieces(docs: DataFrame, capacity: int = 1024, tokenizers: str | None = None) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and cut what exceeds `capacity` tokens.

    Each document ends with an end token; a null text is an empty one. Returns
    doc_id, piece, start, length and the token `ids` as little-endian 32-bit
    integers. All pieces but the first of a cut document are full.
    `tokenizers` names the folder of vocabulary files, by default TOKENIZER_DIR.
    The vocabulary (under 2 MB) is sent to the executors, in a second form for
    texts with a very long blank run, which another library encodes to the same ids.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks, _ = load_encoding(folder)
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_blanks(text: str) -> list[int]:
        from tokenizers import Tokenizer

        return Tokenizer.from_str(description.value).encode(text, add_special_tokens=False).ids

    def encode(batches):
        import tiktoken

        encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={SPECIAL: len(shared.value)})
        for batch in batches:
            doc, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                if has_long_blank(text):
                    tokens = encode_blanks(text)
                else:
                    tokens = encoding.encode(text, allowed_special="all") if SPECIAL in text else encoding.encode_ordinary(text)
                tokens.append(END)
                packed = array.array("I", tokens).tobytes()
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                for number, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    doc.append(row)
                    piece.append(number)
                    start.append(low)
                    length.append(high - low)
                    ids.append(packed[4 * low:4 * high])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, PIECES)


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that `sizes` need, from two families of dual feasible functions."""
    count = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    # Items over capacity - low fill a bin alone, those under low are left out.
    mass, number = np.cumsum(count * size), np.cumsum(count)
    low = np.arange(1, capacity // 2 + 1)
    kept = mass[capacity - low] - mass[low - 1] + capacity * (number[capacity] - number[capacity - low])
    best = max(best, -(-int(kept.max()) // capacity))
    for k in range(1, 11):
        scaled = size * (k + 1)
        worth = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ worth) // (capacity * k)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin and offset, and each bin's free space.

    `open_rooms` has a bit for every amount of free space that some bin has, so
    the tightest fitting bin is found without a search over bins.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    free: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
        else:
            room, target = capacity, len(free)
            free.append(capacity)
        bins[item], offsets[item] = target, capacity - room
        free[target] = room = room - size
        if room:
            by_room[room].append(target)
            open_rooms |= 1 << room
    return bins, offsets, np.array(free, np.int64)


def partition_packer(capacity: int, turn: int, final: bool):
    """Packs one partition and marks the rows to exchange with other partitions."""

    def pack(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(sizes, capacity)
        again = np.zeros(len(free), bool)
        if not final and len(free) > fewest_bins(sizes, capacity):
            again = free > 0
        elif not final:
            again[np.argmax(free)] = free.max() > 0
        names = (turn << 56) + (table["part"][0].as_py() << 28) + bins
        added = {"sequence_id": pa.array(names, pa.int64()), "offset": pa.array(offsets, pa.int64()), "again": pa.array(again[bins])}
        table = table.drop(["part"])
        for name, values in added.items():
            table = table.append_column(name, values)
        return table

    return pack


def pack_sequences(pieces: DataFrame, capacity: int = 1024, partition_rows: int = 4000, rounds: int = 5) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, whose `length` is 1 to `capacity`.

    Sequences are filled without gaps from offset 0; their ids are unique but not
    consecutive. Columns of `pieces` with these two names are replaced, all others
    pass through, so leave out large ones and join them back. After `rounds`
    exchanges what was packed last stays as it is.
    """
    left, packed_rounds = stored(carried(pieces, length="length"), "pieces"), []
    schema = StructType([*left.schema, StructField("sequence_id", LongType()), StructField("offset", LongType()), StructField("again", BooleanType())])
    for turn in range(rounds + 1):
        parts = max(1, -(-left.count() // partition_rows))
        final = turn == rounds or parts == 1
        deal = F.pmod(F.xxhash64(F.lit(turn), "row"), F.lit(parts)).alias("part")
        packed = stored(left.select("length", "row", deal).groupBy("part").applyInArrow(partition_packer(capacity, turn, final), schema), "pieces")
        packed_rounds.append(packed.where("not again").drop("again"))
        left = packed.where("again").select("length", "row")
        if final or left.isEmpty():
            break
    return unpacked(reduce(DataFrame.union, packed_rounds), "sequence_id", "offset")


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in as few sequences as can be found, with a checksum of its ids.

    Rows that share an id, or are repeated, are packed as documents of their own.
    """
    pieces = token_pieces(docs, capacity, tokenizers).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(pieces, capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(corpus_table(spark, root, "documents"))
