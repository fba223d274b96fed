"""Byte-pair encoding in batches: numpy merges the symbols of many words at once.

A batch's distinct words lie one after another in a flat array of symbols. Each
round looks up all neighbouring pairs by binary search over the sorted pair keys,
finds every word's pair of lowest rank and merges it wherever it stands in that
word; words without a mergeable pair are done. Texts are put together from their
words' results at the end, so a word costs its merges once in a batch.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Bytes of text that are encoded together; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20
#: Up to this character all Unicode versions agree on what is a letter. Words with later
#: ones are split by the tokenizers library, whose version decides.
LAST_SETTLED = "\u052f"
NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable letter by which a vocabulary of this kind writes each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """A byte-level BPE vocabulary with word ends, as the ``tokenizers`` library stores it.

    Texts are composed (NFC) and lower-cased, split by the file's pattern and joined
    again with blanks between tokens.
    """

    def __init__(self, content: str):
        file = json.loads(content)
        model, steps = file["model"], [n["type"] for n in file["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or not model["end_of_word_suffix"]:
            raise ValueError("this vocabulary normalises in a way that is not supported")
        self.pattern = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.library = Tokenizer.from_str(content)
        self.byte_of = {letter: b for b, letter in enumerate(letters)}
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.final = np.array([ids[c + end] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)

    def pieces(self, word: bytes) -> list[bytes | int]:
        """What merges may join within a word: parts by the pattern, and ids of special tokens."""
        text = word.decode()
        parts = self.special_split.split(text) if "<" in text else [text]
        found: list[bytes | int] = []
        for part in parts:
            if part in self.specials:
                found.append(self.specials[part])
            elif not part or max(part) <= LAST_SETTLED:
                # One letter at a time, a final sigma too.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += [p.encode() for p in self.pattern.findall(lower)]
            else:
                split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                found += [bytes(map(self.byte_of.__getitem__, p)) for p, _ in split]
        return found

    def rank_pairs(self, symbols: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each position ``at``, by binary search over the pair keys."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at].astype(np.int64) << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (piece[at] == piece[after]) & (after > at)
        return np.where(known, self.ranks[found], NO_PAIR)

    def merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each piece as far as the ranks allow."""
        done = [(piece[:0], symbols[:0], piece[:0])]
        place = np.arange(len(symbols), dtype=np.int32)  # keeps the order once pieces finish at different rounds
        rank = self.rank_pairs(symbols, piece, place) if len(symbols) else place
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            open_ = lowest != NO_PAIR
            done.append((place[~open_], symbols[~open_], piece[~open_]))
            best = np.flatnonzero((rank == lowest) & open_)
            # In a row of equal symbols the pairs overlap; every other one is merged.
            runs = np.flatnonzero(np.r_[True, np.diff(best) != 1]) if len(best) else best
            nth = np.arange(len(best)) - np.repeat(runs, np.diff(np.r_[runs, len(best)]))
            best = best[nth % 2 == 0]
            symbols[best] = self.merged[rank[best]]
            open_[best + 1] = False
            moved = (np.cumsum(open_) - 1)[best]
            symbols, piece, place, rank = symbols[open_], piece[open_], place[open_], rank[open_]
            # Only the pairs with a merged symbol are new.
            new = np.r_[moved, moved[moved > 0] - 1]
            rank[new] = self.rank_pairs(symbols, piece, new)
        place, symbols, piece = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return symbols[order], piece[order]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each UTF-8 text."""
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__  # a new word gets the next number
        words = [np.fromiter(map(index.__getitem__, t.split()), np.int64) for t in texts]
        pieces, owner = [], []
        for i, word in enumerate(index):
            if word.isalpha():  # ASCII letters only
                pieces.append(word.lower())
                owner.append(i)
            else:
                found = self.pieces(word)
                pieces += found
                owner += [i] * len(found)
        special = [i for i, p in enumerate(pieces) if p.__class__ is int]
        ids = [pieces[i] for i in special]
        for i in special:
            pieces[i] = b"\0"
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        symbols, ends = self.inner[flat], np.cumsum(sizes) - 1
        symbols[ends] = self.final[flat[ends]]
        symbols[ends[special]] = ids
        symbols, piece = self.merge(symbols, np.repeat(np.arange(len(pieces), dtype=np.int32), sizes))

        counts = np.bincount(np.array(owner, np.int64)[piece], minlength=len(index))
        first = np.cumsum(counts) - counts
        symbols = symbols.astype("<u4")
        out = []
        for w in words:
            n = counts[w]
            shift = np.repeat(first[w] - (np.cumsum(n) - n), n)
            out.append(symbols[shift + np.arange(len(shift))])
        return out


def token_texts(content: str) -> list[str]:
    """The text of every token id. Decoding needs no more of a vocabulary."""
    file = json.loads(content)
    if file["decoder"]:
        raise ValueError("this vocabulary decodes in a way that is not supported")
    ids = file["model"]["vocab"] | {t["content"]: t["id"] for t in file["added_tokens"]}
    texts = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        texts[i] = token
    return texts


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Vocabulary(file.read())


@lru_cache(maxsize=2)
def _token_texts(name: str) -> list[str]:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return token_texts(file.read())


def ship_vocabulary(docs: DataFrame, path: str) -> str:
    """Give every executor the vocabulary file; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``carry`` (default: all columns) and ``tokens``: the ids as little-endian unsigned 32-bit integers.

    Whole texts are encoded; null counts as empty and gets an empty value. An existing
    ``tokens`` column is replaced. ``vocabulary`` is the path of the file.
    """
    name = ship_vocabulary(docs, vocabulary)
    carry = [c for c in (carry or docs.columns) if c != "tokens"]
    rows = docs.select(*carry, F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("__text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("tokens", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, "__text"):
            texts = batch.column(batch.num_columns - 1).to_pylist()
            tokens = [ids.tobytes() for ids in _vocabulary(name).encode(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens, pa.binary())],
                                             [*batch.schema.names[:-1], "tokens"])

    return rows.mapInArrow(run, schema)


def decode(rows: DataFrame, vocabulary: str, carry: list[str] | None = None) -> DataFrame:
    """``carry`` (default: all columns) and ``decoded``: the text of ``tokens``; null stays null."""
    name = ship_vocabulary(rows, vocabulary)
    carry = [c for c in (carry or rows.columns) if c != "decoded"]
    rows = rows.select(*carry, F.col("tokens").alias("__tokens"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches, "__tokens"):
            token = _token_texts(name).__getitem__
            texts = [None if t is None else " ".join(map(token, np.frombuffer(t, "<u4").tolist()))
                     for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             [*batch.schema.names[:-1], "decoded"])

    return rows.mapInArrow(run, schema)


def _portions(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``BATCH_BYTES``, so that long texts don't add up."""
    for batch in batches:
        sizes = np.fromiter((len(x.as_buffer() or b"") if x.is_valid else 0 for x in batch.column(column)), np.int64,
                            batch.num_rows)
        part = np.cumsum(sizes) // BATCH_BYTES
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else part
        for start, end in zip(cuts, np.r_[cuts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
