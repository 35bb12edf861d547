"""Encode texts into SentencePiece ids with the span of source bytes behind each piece, and decode them."""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ordenia.llm.common import read_rows

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
#: Rank of a pair that forms no piece.
NONE = 1 << 30
#: Characters encoded together, whatever the rows hold; a longer text is split into segments in parts of this size.
CHUNK = 1_000_000
#: Bytes of segments, about, whose pieces a worker remembers before it starts afresh.
REMEMBERED = 40_000_000
#: Segments with more characters are merged one by one.
LONG = 200


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            n = number() if tag & 7 == 2 else {1: 8, 5: 4}[tag & 7]
            at += n
            yield tag >> 3, message[at - n : at]


class CharacterMap:
    """The compiled map of a model: a double-array trie from byte strings to their normal forms."""

    def __init__(self, blob: bytes) -> None:
        size = int.from_bytes(blob[:4], "little")
        self._units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self._forms = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, str] | None:
        """Length and normal form of the longest key that ``text`` holds at ``at``."""
        units, found = self._units, None
        node = self._offset(units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(units) or units[node] & 0x800000FF != text[i]:
                break
            unit = units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self._forms[found[1] : self._forms.index(b"\0", found[1])].decode()

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)


class PieceModel:
    """Vocabulary, merge order and normalisation of a SentencePiece BPE model."""

    def __init__(self, model: bytes) -> None:
        self.pieces: list[tuple[str, float, int]] = []
        charsmap, self.dummy_prefix, self.trim, self.escape = b"", True, True, True
        for field, value in _fields(model):
            if field == 1:
                own = dict(_fields(value))
                self.pieces.append((own[1].decode(), struct.unpack("<f", own.get(2, b"\0" * 4))[0], own.get(3, NORMAL)))
            elif field == 3:
                own = dict(_fields(value))
                charsmap = own.get(2, b"")
                self.dummy_prefix, self.trim, self.escape = (bool(own.get(i, 1)) for i in (3, 4, 5))
        self.map = CharacterMap(charsmap) if charsmap else None
        scores = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        self.ids = {p: i for i, (p, _, _) in enumerate(self.pieces) if p in scores}
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = {p: rank[s] for p, s in scores.items()}
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        self.bytes = {int(p[1:-1], 16): i for i, (p, _, kind) in enumerate(self.pieces) if kind == BYTE}
        self.end = next((i for i, p in enumerate(self.pieces) if p[0] == "</s>"), None)
        self._letters = np.full(0x110000, -1, "i4")
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self._letters[ord(piece)] = i
        pairs = sorted(
            (self.ids[p[:i]] * len(self.pieces) + self.ids[p[i:]], self.ids[p], self.rank[p])
            for p in self.ids for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids
        )
        self._pairs, self._joined, self._ranks = np.array([*pairs, (1 << 62, 0, 0)], "i8").T.copy()
        # no piece holds a space after another character, nor a line feed beside one: merges stop there
        apart = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        lines = "" if any("\n" in p and len(p) > 1 for p in self.ids) else "\n"
        self._segment = re.compile(f"{SPACE}+[^{SPACE}{lines}]*|[^{SPACE}{lines}]+|\n" if apart else r"(?s).+")
        self._cut = re.compile(f"(?<!{SPACE}){SPACE}" if apart else r"\Z")

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normal form of ``text``, and the source byte at which each of its characters starts (and the end)."""
        if self.map is None and not self.trim:
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            starts = np.zeros(len(points) + 1, "i4")
            np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), out=starts[1:])
            out = text
        else:
            out, starts = self._mapped(text.encode())
        if out and self.dummy_prefix:
            out, starts = " " + out, np.concatenate([starts[:1], starts])
        return (out.replace(" ", SPACE) if self.escape else out), starts

    def _mapped(self, source: bytes) -> tuple[str, np.ndarray]:
        out, starts, at = [], [], 0
        while at < len(source):
            length = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
            length, form = (self.map and self.map.longest(source, at)) or (length, source[at : at + length].decode())
            for c in form:
                if not (self.trim and c == " " and (not out or out[-1] == " ")):
                    out.append(c)
                    starts.append(at)
            at += length
        end = len(source)
        if self.trim and out and out[-1] == " ":
            out.pop()
            end = starts.pop()
        return "".join(out), np.array([*starts, end], "i4")

    def segments(self, text: str) -> Iterator[list[str]]:
        """Parts of a normal text that pieces never span, in lists that bound the memory of a long one."""
        start = 0
        while start < len(text):
            cut = self._cut.search(text, start + CHUNK) if len(text) - start > CHUNK else None
            end = cut.start() if cut else len(text)
            yield self._segment.findall(text, start, end)
            start = end

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair of neighbours forms; the rank is ``NONE`` where it forms none."""
        key = np.where((left < 0) | (right < 0), -1, left * len(self.pieces) + right)
        at = np.searchsorted(self._pairs, key)
        return np.where(self._pairs[at] == key, self._ranks[at], NONE), self._joined[at]

    def encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all segments, the characters behind each id, and where each segment's ids begin (and the end).

        In each round, every segment joins its best pair of neighbours, the
        leftmost of equals, until no pair of any segment is a piece.
        """
        number = np.array([i for i, s in enumerate(segments) if len(s) <= LONG], "i8")
        text = "".join(s for s in segments if len(s) <= LONG)
        points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype("i8")
        lengths = np.array([len(s) for s in segments if len(s) <= LONG], "i8")
        ids, chars = self._letters[points].astype("i8"), np.ones(len(points), "i8")
        rank, joined = self._rank_pairs(ids, np.append(ids[1:], -1))
        rank[np.cumsum(lengths) - 1] = NONE
        done = []
        while len(number):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), starts)
            open_ = best >> 32 < NONE
            if not open_.all():
                out = np.repeat(~open_, lengths)
                done.append((number[~open_], lengths[~open_], ids[out], chars[out], points[out]))
                moved = np.cumsum(~out) - 1
                number, lengths, best = number[open_], lengths[open_], best[open_]
                ids, chars, points, rank, joined = (x[~out] for x in (ids, chars, points, rank, joined))
                at = moved[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            if not len(number):
                break
            ids[at], chars[at], rank[at] = joined[at], chars[at] + chars[at + 1], rank[at + 1]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, chars, points, rank, joined = (x[stay] for x in (ids, chars, points, rank, joined))
            lengths = lengths - 1
            at -= np.arange(len(at))  # each segment before it has lost one place
            ends = np.cumsum(lengths)
            after, before = at[at + 1 < ends], at[at > ends - lengths] - 1
            for i in (after, before):
                rank[i], joined[i] = self._rank_pairs(ids[i], ids[i + 1])
        for i, segment in enumerate(segments):
            if len(segment) > LONG:
                parts = self._merge_long(list(segment))
                own = [self.ids.get(p, -1) for p in parts]
                done.append((np.array([i]), np.array([len(parts)]), *(np.array(x, "i8") for x in (own, [len(p) for p in parts], [ord(p[0]) for p in parts]))))
        if not done:
            return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(1, "i8")
        number, lengths, ids, chars, points = (np.concatenate(x) for x in zip(*done))
        at, starts = _gather(np.concatenate([[0], np.cumsum(lengths)]), np.argsort(number))
        return self._fall_back(ids[at], chars[at], points[at], starts)

    def _fall_back(self, ids: np.ndarray, chars: np.ndarray, points: np.ndarray, starts: np.ndarray):
        """Put byte pieces, or the unknown piece, for characters without one; the last byte stands for the character."""
        strange = np.flatnonzero(ids < 0)
        own = [[self.bytes[b] for b in chr(p).encode()] if self.bytes else [self.unknown] for p in points[strange].tolist()]
        times = np.ones(len(ids), "i8")
        times[strange] = [len(x) for x in own]
        ends = np.cumsum(times)
        out, behind = np.repeat(ids, times), np.zeros(int(times.sum()), "i8")
        behind[ends - 1] = chars
        out[np.repeat(ids < 0, times)] = [i for x in own for i in x]
        return out, behind, np.concatenate([[0], ends])[starts]

    def _merge_long(self, parts: list[str]) -> list[str]:
        """Pieces of one long segment, such as a text without spaces, by a heap of its pairs."""
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap: list[tuple[int, int, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (joined := parts[i] + parts[after[i]]) in self.rank:
                heapq.heappush(heap, (self.rank[joined], i, after[i], joined))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, j, joined = heapq.heappop(heap)
            if not parts[i] or after[i] != j or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def surfaces(self) -> list[bytes]:
        """Bytes that each id decodes to; none for control pieces."""
        kinds = {NORMAL: lambda p: p.replace(SPACE, " ").encode(), UNKNOWN: lambda p: " ⁇ ".encode(), BYTE: lambda p: bytes([int(p[1:-1], 16)])}
        kinds[USER_DEFINED] = kinds[NORMAL]
        return [kinds[kind](p) if kind in kinds else b"" for p, _, kind in self.pieces]


class _Known(dict):
    """Numbers segments in the order in which they are first met, and holds their pieces in flat arrays."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model, self.offsets, self.held = model, np.zeros(1, "i8"), 0
        self.ids = self.chars = np.zeros(0, "i4")

    def __missing__(self, segment: str) -> int:
        self[segment] = n = len(self)
        self.held += len(segment) + 150  # its number, key and pieces
        return n

    def encode_new(self) -> None:
        ids, chars, offsets = self.model.encode_segments(list(islice(self, len(self.offsets) - 1, None)))
        self.offsets = np.concatenate([self.offsets, offsets[1:] + self.offsets[-1]])
        self.ids = np.concatenate([self.ids, ids.astype("i4")])
        self.chars = np.concatenate([self.chars, chars.astype("i4")])


@lru_cache(maxsize=1)
def _known(model: bytes) -> _Known:
    """What this worker process has encoded so far."""
    return _Known(PieceModel(model))


def _gather(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the elements of the given rows of a ragged array, and where each row begins among them."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return np.arange(starts[-1]) + np.repeat(offsets[:-1][rows] - starts[:-1], lengths), starts


def _chunks(sizes: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``CHUNK`` in all."""
    first = total = end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= CHUNK:
            yield first, end
            first, total = end, 0
    if first < end:
        yield first, end


def _encoder(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(model)
        own = known.model
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, end in _chunks(len(t or "") for t in texts):
                if known.held > REMEMBERED:
                    known.clear()
                    known.__init__(own)
                rows, starts = [], []
                for text in texts[first:end]:
                    normal, places = own.normalise(text or "")
                    rows.append([np.fromiter(map(known.__getitem__, part), "i4", len(part)) for part in own.segments(normal)])
                    starts.append(places)
                known.encode_new()
                at, begins = _gather(known.offsets, np.concatenate([np.zeros(0, "i4"), *chain.from_iterable(rows)]))
                ids, chars = known.ids[at], known.chars[at].astype("i8")
                edges = begins[np.concatenate([[0], np.cumsum([sum(map(len, r)) for r in rows])]).astype("i8")]
                # a text's characters follow those of the text before it, whose end place lies between
                shift = np.concatenate([[0], np.cumsum([len(s) for s in starts])])[:-1]
                done = np.cumsum(chars)
                base = np.concatenate([[0], done])[edges[:-1]]
                last = done + np.repeat(shift - base, np.diff(edges))
                places = np.concatenate(starts)
                lists = [pa.ListArray.from_arrays(edges.astype("i4"), pa.array(v)) for v in (ids, places[last - chars], places[last])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *lists], ["doc_id", "ids", "starts", "ends"])

    return encode


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, starts and ends for each row of ``docs`` (doc_id, text).

    ``model`` is the content of a SentencePiece BPE model file. Ids equal those
    of the sentencepiece library, without control ids. Piece i covers the UTF-8
    bytes ``starts[i]`` to ``ends[i]`` (exclusive) of the text as it was before
    normalisation. Null and empty texts have no pieces, and repeated rows each
    return a row.
    """
    spans = "ids array<int>, starts array<int>, ends array<int>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encoder(model), f"doc_id {kind}, {spans}")


class _Spelling:
    """What each id is written as, to be joined for many lists of ids at once."""

    def __init__(self, parts: list[bytes]) -> None:
        self._flat = np.frombuffer(b"".join(parts), "u1")
        self._offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def join(self, lists: pa.ListArray) -> list[bytes]:
        at, begins = _gather(self._offsets, lists.flatten().to_numpy())
        content = self._flat[at].tobytes()
        edges = begins[np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])]
        return [content[a:b] for a, b in zip(edges, edges[1:])]


def _texts(content: list[bytes], model: PieceModel) -> list[str]:
    texts = [c.decode("utf-8", "replace") for c in content]
    return [t.removeprefix(" ") for t in texts] if model.dummy_prefix else texts


def _decoder(model: bytes, columns: list[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _known(model).model
        surfaces = _Spelling(own.surfaces())
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            for first, end in _chunks(lists.value_lengths().fill_null(0).to_pylist()):
                texts = _texts(surfaces.join(lists.slice(first, end - first)), own)
                kept = [batch.column(c).slice(first, end - first) for c in range(batch.num_columns) if batch.schema.names[c] != "ids"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], [*columns, "text"])

    return decode


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Replace ``ids`` with ``text``, what they stand for; a null or empty list gives an empty text.

    Control ids stand for nothing. Byte pieces that form no character become U+FFFD.
    """
    columns = [c for c in encoded.columns if c != "ids"]
    schema = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in columns)
    return encoded.mapInArrow(_decoder(model, columns), f"{schema}, text string")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _digester(model: bytes):
    encode = _encoder(model)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _known(model).model
        surfaces, numbers = _Spelling(own.surfaces()), _Spelling([b"%d " % i for i in range(len(own.pieces))])
        for batch in encode(batches):
            doc_id, ids, _, ends = batch.columns
            columns = [
                pc.add(ids.value_lengths().cast("int64"), 1),
                [sha256(i + b"%d" % own.end).hexdigest() for i in numbers.join(ids)],
                [sha256(t.encode()).hexdigest() for t in _texts(surfaces.join(ids), own)],
                pa.array([e[-1].as_py() if len(e) else 0 for e in ends], pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays([doc_id, *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes"])

    return digest


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number and digest of each text's ids with an end id, the digest of what they decode to, and the bytes they cover.

    A task encodes and decodes in one step, so that only digests leave it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_digester(model), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes int")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every whole document encoded with the 32,000-piece vocabulary and decoded again."""
    return piece_digests(read_rows(spark, sf_dir, "documents"), read_model())
