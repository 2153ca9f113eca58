"""SentencePiece encoding that keeps track of where each piece came from.

The text is normalised by longest-prefix look-ups in the model's compiled
character map, noting the source bytes of every character that comes out.
Pieces never reach across the start of a word, so each distinct word of some texts
is encoded once; the source spans of the pieces follow from the notes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from chainsentry.llm.words import Alphabet, run_digests

#: The character that stands for a space inside pieces.
SPACE = "▁"
#: Texts that are encoded together have about this many bytes; each takes some 80 bytes of memory.
BYTES_AT_ONCE = 1 << 18

#: Every byte counts.
BYTES = Alphabet.of(b"", fold=False)
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class CharacterMap:
    """The compiled normalisation rules: a double-array trie over UTF-8 prefixes.

    The blob holds the trie's size in bytes, its 32-bit units, and the
    replacements as NUL-terminated strings that the trie's values point into.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4:4 + size], dtype="<u4").tolist()
        self.texts = blob[4 + size:]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches at ``start``."""
        if not self.units:
            return None
        found, at = None, self._children(self.units[0])
        for i in range(start, len(data)):
            at ^= data[i]
            if at >= len(self.units) or self.units[at] & 0x800000FF != data[i]:
                break
            unit = self.units[at]
            at ^= self._children(unit)
            if unit >> 8 & 1:
                value = self.units[at] & 0x7FFFFFFF
                found = i + 1 - start, self.texts[value:self.texts.index(b"\0", value)]
        return found

    @staticmethod
    def _children(unit: int) -> int:
        """Offset from a unit to its children."""
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class PieceEncoder:
    """Encodes and decodes texts as the model does, without begin or end marks."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = model_format.ModelProto.FromString(model)
        self.rules = spec.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.pieces = [p.piece for p in spec.pieces]
        self.bytes = {i: int(p.piece[3:5], 16) for i, p in enumerate(spec.pieces)
                      if p.type == model_format.ModelProto.SentencePiece.BYTE}
        #: Bytes of text that each piece stands for where every character stands for itself.
        self.sizes = np.array([1 if i in self.bytes else len(p.replace(SPACE, " ").encode())
                               for i, p in enumerate(self.pieces)], dtype=np.int32)
        self.decimals = np.array([f",{i}" for i in range(len(self.pieces))], dtype=bytes)
        bare = model_format.ModelProto.FromString(model)
        bare.normalizer_spec.Clear()
        bare.normalizer_spec.name = "identity"
        bare.normalizer_spec.add_dummy_prefix = False
        bare.normalizer_spec.remove_extra_whitespaces = False
        bare.normalizer_spec.escape_whitespaces = True
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=bare.SerializeToString())
        inner = any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        if inner or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("pieces of this model reach across words")

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text and the source byte at which each of its characters begins.

        The second part has one more entry for the end; it is None when every
        character stands for itself.
        """
        if not self.map.units and not self.rules.remove_extra_whitespaces:
            return (SPACE * bool(text and self.rules.add_dummy_prefix) + text.replace(" ", SPACE)), None
        data, out, starts, at = text.encode(), [], [], 0
        while at < len(data):
            size, new = self.map.longest(data, at) or (0, b"")
            if not size:
                size = 1 + sum(data[at] >= x for x in (0xC0, 0xE0, 0xF0))
                new = data[at:at + size]
            for char in new.decode():
                space = char == " "
                if not (space and self.rules.remove_extra_whitespaces and (not out or out[-1] == SPACE)):
                    out.append(SPACE if space else char)
                    starts.append(at)
            at += size
        while self.rules.remove_extra_whitespaces and out and out[-1] == SPACE:
            at = starts.pop()
            out.pop()
        if self.rules.add_dummy_prefix and (out or text and not self.rules.remove_extra_whitespaces):
            out.insert(0, SPACE)
            starts.insert(0, starts[0] if starts else at)
        return "".join(out), np.array([*starts, at])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text.  Each distinct word is encoded once."""
        whole = [self.normalise(text)[0].replace(SPACE, " ").encode() for text in texts]
        data = b"".join(whole)
        if not data:
            return [np.zeros(0, np.int32)] * len(texts)
        codes, edges = np.frombuffer(data, dtype=np.uint8), np.cumsum([0, *map(len, whole)])
        space = codes == 32
        opens = space & ~np.append(False, space[:-1])  # a word has the spaces before it
        opens[edges[:-1][edges[:-1] < len(codes)]] = True
        starts = np.flatnonzero(opens)
        _, sample, number = np.unique(run_digests(BYTES.codes[codes], starts), return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(codes))
        found = self.plain.encode([data[a:b].decode() for a, b in zip(starts[sample].tolist(), ends[sample].tolist())],
                                  out_type=int, num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        length = sizes[number]
        done = np.append(0, np.cumsum(length))
        ids = ids[np.repeat((np.cumsum(sizes) - sizes)[number] - done[:-1], length) + np.arange(done[-1])]
        return np.split(ids, done[np.searchsorted(starts, edges[1:-1])])

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text that each row of ids stands for."""
        return self.library.decode([i.tolist() for i in ids], num_threads=1) if ids else []

    def in_decimal(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by commas."""
        return self.decimals[ids].tobytes().translate(None, b"\0")[1:]

    def _ends(self, word: str, ids: list[int]) -> list[tuple[int, int, int]]:
        """(id, whole characters, bytes) of a word up to the end of each of its pieces."""
        out, done, data = [], 0, word.encode()
        for i in ids:
            done += 1 if i in self.bytes else len(self.pieces[i].encode())
            out.append((i, len(data[:done].decode(errors="ignore")), done))
        return out

    def edges(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where the pieces of ``text`` meet: piece i stands for its bytes from edge i to edge i + 1.

        A piece made of nothing in the text, such as the added first space, has
        an empty span.  Pieces that are single bytes of a character split its span
        only where the text was not changed.
        """
        if not self.map.units and not self.rules.remove_extra_whitespaces and SPACE not in text:
            edges = np.zeros(len(ids) + 1, dtype=np.int32)
            np.cumsum(self.sizes[ids], out=edges[1:])
            edges[1:] -= bool(self.rules.add_dummy_prefix)
            if edges[-1] == len(text.encode()):
                return edges
        normal, starts = self.normalise(text)
        prefix = bool(normal and self.rules.add_dummy_prefix)
        if starts is None:
            sizes = [0 if i == 0 and prefix else 1 if c == SPACE and text[i - prefix] == " " else len(c.encode())
                     for i, c in enumerate(normal)]
            starts = np.cumsum([0, *sizes])
        words = _WORD.findall(normal)
        out, first = [int(starts[0])], 0
        for word, own in zip(words, self.plain.encode(words, out_type=int, num_threads=1)):
            for i, chars, done in self._ends(word, own):
                end = int(starts[first + chars])
                if i in self.bytes and word[:chars].encode() != word.encode()[:done]:
                    end = min(end + done - len(word[:chars].encode()), int(starts[first + chars + 1]))
                out.append(end)
            first += len(word)
        return np.array(out, dtype=np.int32)


@lru_cache(maxsize=1)
def _encoder(name: str) -> PieceEncoder:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceEncoder(f.read())


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about BYTES_AT_ONCE; a longer text is one by itself."""
    start, size = 0, 0
    for row, length in enumerate(pc.binary_length(batch.column(1)).fill_null(0).to_pylist()):
        if row > start and size + length > BYTES_AT_ONCE:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    yield batch.slice(start)


def encode_documents(docs: DataFrame, model_path: str, pieces: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (digest of the ids in decimal, joined by
    commas) and decoded_sha256.  With ``pieces`` there are also the ids themselves
    and edges, one more than ids: piece i stands for the bytes of the original
    text from edge i to edge i + 1.  Null and empty texts have no tokens.  Repeated
    rows are encoded each on its own.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if pieces:
        schema += ", ids array<int>, edges array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for part in chain.from_iterable(map(_parts, batches)):
            texts = [t or "" for t in part.column(1).to_pylist()]
            ids = encoder.encode(texts)
            columns = {"doc_id": part.column(0), "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                       "ids_sha256": pa.array([digest(encoder.in_decimal(i)) for i in ids], pa.string()),
                       "decoded_sha256": pa.array([digest(t.encode()) for t in encoder.decode(ids)], pa.string())}
            if pieces:
                columns |= {"ids": _lists(ids), "edges": _lists([encoder.edges(t, i) for t, i in zip(texts, ids)])}
            yield pa.RecordBatch.from_pydict(columns)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)])))
