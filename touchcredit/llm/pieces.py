"""SentencePiece encoding and decoding by weighted finite-state transduction.

Three machines are compiled from a model file: the normaliser, which writes a blank
as ``\u2581`` and puts one before the text; the pieces, each an arc that reads its
characters and weighs its negated score; and byte fallback, which reads a character
that no piece covers and writes its UTF-8 bytes. Composed with a text they give a
lattice, and its shortest path in the tropical semiring (sum of weights along a
path, minimum over paths) is the encoding.

In a model trained by merging pairs, scores alone rank merges, not whole paths. Such
a model gets one more machine: two pieces may follow each other only if merging
their joined characters leaves them apart. That leaves one path to the end of a text
and at most one to any place before, so it is found depth first, longest pieces first,
and no place is visited twice. Such models have whole numbers for scores.

No piece holds a blank after another character, and few models join letters with other
characters, so a text is cut where no piece reaches across. Each distinct word of a batch is searched once, and all ids, and the characters they stand for,
are then gathered from these paths by array operations.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Container, Iterator, Sequence
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from touchcredit.llm.words import slices

BLANK = "\u2581"
# Ways to cut a text, the finest first: letters from signs and digits, or just before blanks.
_LETTERS = "A-Za-z\u00c0-\u1fff\u2c00-\U0010ffff"
_WORDS = (re.compile(f" *[{_LETTERS}]+| *[^ {_LETTERS}]+| +"), re.compile(" *[^ ]+| +"))
# Weight of a character that no piece covers.
_BYTES = 1e6
# Words and pairs of pieces remembered from batch to batch. Words are short, so a worker holds
# some 50 MB of either at most.
_REMEMBERED = 200_000
_SHORT = 40
# Characters of texts encoded at once; a longer text is encoded alone.
_SLICE_CHARS = 1_000_000


class Ragged:
    """Lists of values, one after another."""

    def __init__(self, lists: Sequence[bytes], kind: type) -> None:
        self.values = np.frombuffer(b"".join(lists), kind)
        self.lengths = np.fromiter(map(len, lists), np.int64, len(lists)) // np.dtype(kind).itemsize
        self.starts = np.cumsum(self.lengths) - self.lengths

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the chosen lists in a row, and the length of each."""
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[which] - ends + lengths, lengths)
        return self.values[at], lengths


def _bounds(lengths: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Where consecutive groups of so many lists begin and end among the values of the lists."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ends[np.concatenate([[0], np.cumsum(groups)])]


class Transducer:
    """The compiled machines of one model file."""

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = {model.id_to_piece(i).replace(BLANK, " "): i for i in range(size) if i not in special}
        self.weights = {p: -model.get_score(i) for p, i in self.pieces.items()}
        self.merged = all(float(w).is_integer() for w in self.weights.values())
        self.longest = max(map(len, self.pieces))
        # Tells how far the characters from some place on can be read as the start of a piece.
        self.starts = Automaton()
        for piece in self.pieces:
            self.starts.add_word(piece, True)
        self.words = next(cut for cut in _WORDS if all(len(cut.findall(piece)) == 1 for piece in self.pieces))
        written = [b""] * size
        for piece, i in self.pieces.items():
            written[i] = piece.encode()
        for value, i in enumerate(self.bytes):
            written[i] = bytes([value])
        self.written = Ragged(written, np.uint8)
        self.last_merge = cache(self._last_merge)
        self.apart = lru_cache(_REMEMBERED)(self._apart)
        self.search = self._only_path if self.merged else self._shortest_path
        self.path = lru_cache(_REMEMBERED)(self._path)

    def _last_merge(self, piece: str) -> tuple[float, str, str]:
        """Weight of the merge that completes a piece, and the two parts that it joins. A single
        character comes before any merge."""
        parts, weigh, last = [*piece], self.weights.get, (-np.inf, piece, piece)
        while len(parts) > 1:
            joined = [weigh(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            at = joined.index(min(joined))
            last = (joined[at], parts[at], parts[at + 1])
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return last

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both never joins any across their border.

        Merges are undone from the last on. Whatever then meets at the border stood there until
        the merge just undone, so it must not join with less weight. Of two equal merges
        that overlap, the left one comes first."""
        until = np.inf
        while self.weights.get(left + right, np.inf) >= until:
            (a, _, tail), (b, head, _) = self.last_merge(left), self.last_merge(right)
            if a == b == -np.inf:
                return True
            if a > b:
                until, left = a, tail
            else:
                until, right = b + 0.5, head
        return False

    def _shortest_path(self, word: str) -> list[str]:
        """Pieces on the path of least weight through a word's lattice."""
        ends: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best = (np.inf, end - 1)
            for start in range(max(0, end - self.longest), end):
                weight = self.weights.get(word[start:end], _BYTES if start == end - 1 else np.inf)
                best = min(best, (ends[start][0] + weight, start))
            ends.append(best)
        at, path = len(word), []
        while at:
            start = ends[at][1]
            path.append(word[start:at])
            at = start
        return path[::-1]

    def _only_path(self, word: str) -> list[str]:
        """Pieces on the one path through a word's lattice that merging allows."""
        pieces, apart, reach = self.pieces, self.apart, self.starts.longest_prefix
        path: list[str] = []
        blocked: Container[int] = ()
        at, size, end = 0, len(word), reach(word) or 1
        while at < size:
            while end > at:
                piece = word[at:end]
                if (piece in pieces or end == at + 1) and end not in blocked and (not at or apart(path[-1], piece)):
                    break
                end -= 1
            if end > at:
                path.append(piece)
                at, end = end, end + (reach(word[end : end + self.longest]) or 1)
            else:
                blocked = {*blocked, at}
                at, end = at - len(path.pop()), at - 1
        return path

    def _path(self, word: str) -> bytes:
        """Ids on a word's path, as 32-bit integers."""
        path = self.search(word)
        ids = [self.pieces.get(piece) for piece in path]
        if None in ids:
            ids = list(chain.from_iterable([i] if i is not None else [self.bytes[b] for b in p.encode()] for p, i in zip(path, ids, strict=True)))
        return array("i", ids).tobytes()

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin, with the end of the last. An empty text has none."""
        words = [self.words.findall(" " + text) if text else [] for text in texts]
        flat = np.empty(sum(map(len, words)), object)
        flat[:] = list(chain.from_iterable(words))
        which, distinct = pd.factorize(flat)
        paths = Ragged([self.path(w) if len(w) <= _SHORT else self._path(w) for w in distinct], np.int32)
        ids, lengths = paths.take(which)
        return ids, _bounds(lengths, np.fromiter(map(len, words), np.int64, len(words)))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts that ``encode`` read, from their ids alone."""
        letters, lengths = self.written.take(ids)
        ends = _bounds(lengths, np.diff(bounds))
        # Every text that isn't empty was given a blank to start with.
        firsts = ends[:-1][np.diff(ends) > 0]
        ends = ends - np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])
        letters = np.delete(letters, firsts)
        return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters)).cast(pa.string())


@lru_cache(1)
def transducer(model_file: str) -> Transducer:
    """The compiled model, once for each Python worker."""
    return Transducer(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids and decoded text of every document.

    ``decoded`` is read back from ``ids`` and equals the text: the blank sign of the
    pieces, where a text itself has it, goes through byte fallback. A null text
    counts as empty and has no ids. Every executor needs the model at ``model_file``.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts, _SLICE_CHARS):
                ids, bounds = machine.encode(texts[part])
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
                doc_ids = batch.column(0).slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([doc_ids, lists, machine.decode(ids, bounds)], names=["doc_id", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, ids array<int>, decoded string")


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and the text they decode to."""
    encoded = encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "decoded")
