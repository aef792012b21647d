"""Pack tokenized documents, in their order, into training sequences of fixed length."""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.words import BLANK

SEQUENCE = 1024
#: Id that ends every document.
END_ID = 0
#: Cost of a cut, in padding tokens that it is worth: after a sentence, and inside one.
SENTENCE_CUT = 2
INNER_CUT = 12
#: Distance of the cuts offered inside long sentences.
INNER_STEP = 32
STEP_CHARS = 1 << 21
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster encoder's pattern matcher runs out of stack on very long runs of blanks.
LONGEST_RUN = 100_000
SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=1)
def text_encoder(ranks: bytes, whole: str) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """Token ids of a text, and for each id whether it can end a sentence.

    ``whole`` is the tokenizer's JSON file and defines the ids; ``ranks`` is the same vocabulary for
    an encoder about four times as fast, which takes all but unusual texts.
    """
    import tiktoken
    from tokenizers import Tokenizer

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    slow = Tokenizer.from_str(whole)

    def unusual(text: str) -> bool:
        """Whether a text has the special token's name, or a very long run with or without blanks."""
        if SPECIAL in text:
            return True
        if len(text) < LONGEST_RUN:
            return False
        blank = BLANK[np.frombuffer(text.encode(), np.uint8)]
        change = np.flatnonzero(blank[1:] != blank[:-1])
        return bool(np.diff(change, prepend=0, append=len(blank)).max() > LONGEST_RUN)

    def encode(text: str) -> list[int]:
        if unusual(text):
            return slow.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    ends = np.zeros(slow.get_vocab_size(), bool)
    ends[[i for token, i in table.items() if token.rstrip(b" \"')").endswith((b".", b"!", b"?", b"\n"))]] = True
    return encode, ends


def cut_windows(places: np.ndarray, costs: np.ndarray, length: int = SEQUENCE) -> list[int]:
    """The cheapest cuts from 0 to the last place, at most ``length`` apart.

    A window costs its padding and the cost of the cut that ends it. The best start of a window is
    the earlier cut with the least total cost plus position, among those within reach; since both
    ends of the reach only move forward, a queue of falling candidates always has it in front.
    """
    total, position, came = [0.0], [0], [-1]
    queue = deque([0])
    for k, (place, cost) in enumerate(zip(places.tolist(), costs.tolist()), 1):
        while place - position[queue[0]] > length:
            queue.popleft()
        start = queue[0]
        value = total[start] + length - place + position[start] + cost
        total.append(value)
        position.append(place)
        came.append(start)
        value += place
        while queue and total[queue[-1]] + position[queue[-1]] >= value:
            queue.pop()
        queue.append(k)
    cuts, at = [], len(position) - 1
    while at > 0:
        cuts.append(position[at])
        at = came[at]
    return cuts[::-1]


def offered_cuts(ends: np.ndarray, after_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where tokens may be cut, with costs: free after a document, dearer inside a sentence."""
    cost = np.full(len(after_sentence) + 1, np.inf)
    cost[INNER_STEP::INNER_STEP] = INNER_CUT
    cost[1:][after_sentence] = SENTENCE_CUT
    cost[ends] = 0
    cost[0] = np.inf
    places = np.flatnonzero(cost < np.inf)
    return places, cost[places]


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document that lies in one sequence.

    Columns: ``id_col``, ``start`` and ``length`` (ids of the document before and in the piece),
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` of the piece in its sequence. A document is its token ids and ``END_ID``; a null text is
    empty and has only that. Documents keep their order within an input partition, and each partition
    fills sequences of its own, so nothing is shuffled. Cuts weigh padding against broken sentences.
    The last tokens of a partition form sequences of powers of two, which need no padding. Other
    columns are ignored; repeated rows are packed again.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        whole = f.read()
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sentence_end = text_encoder(ranks, whole)
        sequence = TaskContext.get().partitionId() << 36
        # Tokens not packed yet, and for each of their documents: row id, ids before them, size and end.
        held = np.zeros(0, np.uint32)
        names: list = []
        before, sizes, ends = (np.zeros(0, np.int64) for _ in range(3))

        def emit(cuts: list[int]) -> pa.RecordBatch:
            """Pieces up to the last cut; what follows stays."""
            nonlocal held, names, before, sizes, ends, sequence
            last = cuts[-1]
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            edges = np.union1d(np.concatenate([[0], cuts]), np.minimum(ends, last)).astype(np.int64)
            a, b = edges[:-1], edges[1:]
            doc = np.searchsorted(ends, a, side="right")
            window = np.searchsorted(cuts, a, side="right")
            window_start = np.concatenate([[0], cuts])[window]
            raw = memoryview(held.tobytes())
            checks = [zlib.crc32(raw[4 * x : 4 * y]) for x, y in zip(a.tolist(), b.tolist())]
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([names[k] for k in doc], id_type),
                    *(pa.array(c, pa.int64()) for c in (before[doc] + a - begins[doc], b - a, checks, sizes[doc], sequence + window, a - window_start)),
                ],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(cuts)
            first = int(np.searchsorted(ends, last, side="right"))
            before = before[first:].copy()
            if len(before):
                before[0] += last - begins[first]
            held, names, sizes, ends = held[last:], names[first:], sizes[first:], ends[first:] - last
            return out

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            row = 0
            while row < len(ids):
                parts, chars, first = [held], 0, row
                while row < len(ids) and chars < STEP_CHARS:
                    text = texts[row].as_py() or ""
                    parts.append(np.array([*encode(text), END_ID], np.uint32))
                    chars += len(text)
                    row += 1
                new = np.array([len(p) for p in parts[1:]], np.int64)
                ends = np.concatenate([ends, len(held) + np.cumsum(new)])
                before = np.concatenate([before, np.zeros(len(new), np.int64)])
                sizes = np.concatenate([sizes, new])
                names += ids[first:row]
                held = np.concatenate(parts)
                cuts = cut_windows(*offered_cuts(ends, sentence_end[held]))[:-2]
                if cuts:
                    yield emit(cuts)
        if len(held):
            cuts = cut_windows(*offered_cuts(ends, sentence_end[held]))[:-1]
            at = cuts[-1] if cuts else 0
            for bit in range(10, -1, -1):
                if (len(held) - at) >> bit:
                    at += 1 << bit
                    cuts.append(at)
            yield emit(cuts)

    columns = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(pack, f"id {kind}, {columns}").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences; the tokenizer's folder is named by ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
