"""Packing tokenized documents into training sequences, by harmonic classes.

Pieces of documents are put in classes by their length: class k takes the
lengths that fit k times into a sequence, so each of its sequences holds k
pieces and nobody has to search for room. A piece's number within its class
decides its sequence; tasks number their own pieces, and a running sum over the
tasks' counts makes the numbers global.

A document is cut so that its pieces nearly fill the share of a sequence that
their class gives them, which leaves little padding. What doesn't fill a last
sequence of a class is a few thousand pieces at most, whatever the input, and
is packed by first fit.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fonda.llm.alignment import byte_of_letter
from fonda.llm.words import broadcast_if_small, text_slices
from fonda.session import checkpoint_dir

#: The part of its share of a sequence that a piece may leave empty.
SLACK = 1 / 64
#: What the tokenizer parts from letters: endings after an apostrophe, digits, and runs of marks.
_PARTS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+")
_ASCII_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-z0-9]+")
#: Control characters that only Python takes for white space, and the start of special tokens.
_UNSURE_ASCII = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
#: A letter whose lower case depends on its place, and scripts that are seldom met.
_UNSURE = re.compile("[\u03a3\u0530-\u200f\u2028-\u20ab\u20ad-\U0010ffff]")


class WordEncoder:
    """Token ids of texts, as the tokenizer gives them for the whole text.

    The tokenizer puts texts in lower case, splits them into words, numbers and
    marks, and merges the bytes of each. A faster library does the same once all
    parts end with a space, which then stands for the end of a word. Texts with
    characters that the two may class differently go to the tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        # Spark runs a task per core already; further threads only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte, special = byte_of_letter(), {t["content"] for t in spec["added_tokens"]}
        parts = {t: t.removesuffix("</w>") or t for t in spec["model"]["vocab"] if t not in special}
        ranks = {
            bytes(byte[c] for c in part) + b" " * (part != token): spec["model"]["vocab"][token] for token, part in parts.items()
        }
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """Per text its ids as unsigned 32-bit numbers, little-endian as all machines that run Spark."""
        for text in texts:
            text = text or ""
            # The rest of a plain text is quickly seen to be sure.
            if any(mark in text for mark in _UNSURE_ASCII) or not text.isascii() and _UNSURE.search(text):
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            else:
                text = unicodedata.normalize("NFC", text).lower()
                apart = (_ASCII_PARTS if text.isascii() else _PARTS).sub(r" \g<0> ", text).split()
                found = self.encoding.encode_ordinary(" ".join(apart) + " ") if apart else []
            yield array("I", found).tobytes()


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker."""
    return WordEncoder(path)


@functools.cache
def cuts(length: int, capacity: int) -> tuple[tuple[int, int], ...]:
    """(length, class) of the pieces of a document's last part, shorter than a sequence."""
    pieces = []
    while length:
        k = capacity // length
        share = capacity // k
        if share - length > share * SLACK:
            k += 1
            share = capacity // k
        pieces.append((min(length, share), k))
        length -= pieces[-1][0]
    return tuple(pieces)


def _pieces(documents: DataFrame, id: str, text: str, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "fits", "task", "number"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, counts = TaskContext.get().partitionId(), {}
        for piece in text_slices(batches, 1):
            rows, documents = [], []
            for i, ids in enumerate(encoder(tokenizer).ids(piece.column(1).to_pylist())):
                ids += end
                total, start = len(ids) // 4, 0
                for length, k in ((capacity, 1),) * (total // capacity) + cuts(total % capacity, capacity):
                    number = counts[k] = counts.get(k, -1) + 1
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((start, length, crc, total, k, task, number))
                    documents.append(i)
                    start += length
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(documents, pa.int64())), *map(pa.array, columns)], names=names)

    kind = documents.schema[id].dataType.simpleString()
    return documents.select(id, text).mapInArrow(cut, ", ".join(f"{n} {kind if n == 'id' else 'long'}" for n in names))


def _first_fit(capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "task", "fits", "number"], ascending=[False, True, True, True])
        room, chosen = np.full(len(rows), capacity), []
        for length in rows["length"]:
            chosen.append(int(np.argmax(room >= length)))
            room[chosen[-1]] -= length
        return rows.assign(sequence_id=chosen, place=np.arange(len(rows)))

    return pack


def pack_documents(
    documents: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row per piece of a document: (id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset).

    ``tokenizer`` is the path of a word-level BPE file on every machine. Each
    document is its token ids and then ``end_id``; a null text is empty. Every id
    lies in one piece, and pieces follow each other in a sequence without gaps.
    ``start`` is the piece's place in its document and ``offset`` that in its
    sequence. Repeated rows are packed as often as they occur. Other columns are
    ignored.
    """
    checkpoint_dir(documents.sparkSession)
    pieces = _pieces(documents, id, text, tokenizer, capacity, end_id).checkpoint()
    counts = pieces.groupBy("fits", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("fits").orderBy("task")
    starts = counts.select(
        "fits",
        "task",
        (F.sum("n").over(earlier) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("fits")).alias("all"),
    ).checkpoint()
    placed = pieces.join(broadcast_if_small(starts), ["fits", "task"]).withColumn("place", F.col("before") + F.col("number"))
    full = F.col("place") < F.col("all") - F.col("all") % F.col("fits")
    # Class numbers are the high part of a sequence's id; 0 is for the mixed sequences at the end.
    regular = placed.where(full).withColumn("sequence_id", F.shiftleft("fits", 40) + F.expr("place div fits"))
    columns = [*pieces.columns, "sequence_id", "place"]
    schema = ", ".join(f"{n} {k}" for n, k in regular.select(*columns).dtypes)
    rest = placed.where(~full).select(*pieces.columns).groupBy(F.lit("rest")).applyInPandas(_first_fit(capacity), schema)
    inside = Window.partitionBy("sequence_id").orderBy("place")
    return regular.select(*columns).union(rest).select(
        F.col("id").alias(id),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        (F.sum("length").over(inside) - F.col("length")).alias("offset"),
    )
