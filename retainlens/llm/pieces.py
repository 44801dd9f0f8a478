"""SentencePiece encoding that keeps track of where every piece comes from.

A text is normalised through the model's compiled character map, always by the longest
entry that starts at a place, and every character of the result remembers the byte of the
original text that it was made from. Pieces are then merged pair by pair, best score
first, and projected back to the bytes of the original text.

Merges never reach over the beginning of a word, so each word is merged once and remembered.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from os.path import basename

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from retainlens.llm.memory import Recent
from retainlens.llm.tables import runs, text_rows

#: How models write a space.
SPACE = "▁"
#: Half the merged words that a worker remembers at most, to save time, and their greatest length.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 40
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

codecs.register_error("replace-each-byte", lambda error: ("�", error.start + 1))


class CharacterMap:
    """Replacements of a compiled map: a double-array trie of UTF-8 keys, then the new texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size :]
        self.starts: dict[str, bool] = {}

    def _walk(self, key: bytes) -> Iterator[tuple[int, int | None]]:
        """For each byte of the key that the trie follows, the bytes read and the new text there, if any."""
        at = self._children(0, 0)
        for read, byte in enumerate(key, 1):
            at ^= byte
            unit = self.units[at]
            if unit & 0x800000FF != byte:
                return
            at = self._children(at, unit)
            yield read, self.units[at] & 0x7FFFFFFF if unit & 0x100 else None

    def _children(self, at: int, unit: int) -> int:
        unit = unit or self.units[0]
        return at ^ (unit >> 10 << ((unit & 0x200) >> 6))

    def longest(self, text: str) -> tuple[int, str] | None:
        """The length of the longest entry that the text starts with, and what replaces it."""
        key, best = text.encode("utf-8", "replace"), None
        for read, place in self._walk(key):
            best = best if place is None else (read, place)
        if best is None:
            return None
        read, place = best
        return len(key[:read].decode()), self.texts[place : self.texts.index(b"\0", place)].decode()

    def may_start(self, pair: str) -> bool:
        """Whether some entry is the first of two characters, or goes on with the second."""
        if (found := self.starts.get(pair)) is None:
            first = len(pair[0].encode("utf-8", "replace"))
            found = any(read > first or read == first and place is not None for read, place in self._walk(pair.encode("utf-8", "replace")))
            self.starts[pair] = found
        return found

    def apply(self, text: str) -> Iterator[tuple[str, int, int]]:
        """The text in parts: what stands there now, the old place, and whether it was replaced."""
        at = copied = 0
        longest_key = 64
        while at < len(text):
            if self.may_start(text[at : at + 2]) and (found := self.longest(text[at : at + longest_key])):
                if copied < at:
                    yield text[copied:at], copied, 0
                yield found[1], at, 1
                at = copied = at + found[0]
            else:
                at += 1
        if copied < at:
            yield text[copied:], copied, 0


class Normalizer:
    """A model's way to normalise texts."""

    def __init__(self, settings):
        self.map = CharacterMap(settings.precompiled_charsmap) if settings.precompiled_charsmap else None
        self.prefix, self.tidy = settings.add_dummy_prefix, settings.remove_extra_whitespaces
        if not settings.escape_whitespaces:
            raise ValueError("models that leave spaces as they are can't be used")

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the character of the original that each of its characters, and its end, comes from."""
        if self.map is None:
            new, source = text, np.arange(len(text) + 1)
        else:
            parts = list(self.map.apply(text))
            new = "".join(part for part, _, _ in parts)
            places = [np.full(len(part), at) if replaced else np.arange(at, at + len(part)) for part, at, replaced in parts]
            source = np.concatenate([*places, [len(text)]]).astype(np.int64)
        if self.tidy and new:
            new, source = self._without_extra_spaces(new, source)
        if new and self.prefix:
            new, source = " " + new, np.concatenate([source[:1], source])
        return new.replace(" ", SPACE), source

    @staticmethod
    def _without_extra_spaces(new: str, source: np.ndarray) -> tuple[str, np.ndarray]:
        """Spaces at both ends and repeated ones go, and at the end also characters that look like written spaces."""
        codes = np.frombuffer(new.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        is_space = codes == 32
        kept = ~(is_space & np.concatenate([[True], is_space[:-1]]))
        ends = np.flatnonzero(~is_space & (codes != ord(SPACE)))
        last = ends[-1] + 1 if len(ends) else 0
        end = source[last]
        kept[last:] = False
        return "".join(new[a:b] for a, b in _stretches(kept)), np.append(source[:-1][kept], end)


def _stretches(kept: np.ndarray) -> np.ndarray:
    """Start and end of each stretch of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8))).reshape(-1, 2)


class PieceModel(Recent):
    """Pieces of a model file and the encodings of words met so far.

    Words map to their ids and to the characters that each piece covers, both as bytes of
    32-bit numbers.
    """

    def __init__(self, path: str):
        super().__init__(REMEMBERED_WORDS)
        model = model_format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = {piece.type for piece in model.pieces}
        if model.trainer_spec.model_type != 2 or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE} or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only BPE models without user-defined pieces can be used")
        self.normalizer = Normalizer(model.normalizer_spec)
        self.begin, self.end, self.unknown = model.trainer_spec.bos_id, model.trainer_spec.eos_id, model.trainer_spec.unk_id
        self.ranks = {p.piece: (-p.score, k) for k, p in enumerate(model.pieces) if p.type == NORMAL}
        self.of_byte = {int(p.piece[1:-1], 16): k for k, p in enumerate(model.pieces) if p.type == BYTE}
        surfaces = {UNKNOWN: lambda _: model.trainer_spec.unk_surface.encode(), CONTROL: lambda _: b"", BYTE: lambda x: bytes([int(x[1:-1], 16)])}
        self.surfaces = [surfaces.get(p.type, lambda x: x.replace(SPACE, " ").encode())(p.piece) for p in model.pieces]
        self.controls = {k for k, p in enumerate(model.pieces) if p.type == CONTROL}
        drops_space = self.normalizer.prefix or self.normalizer.tidy
        self.spaced = {k for piece, (_, k) in self.ranks.items() if drops_space and piece.startswith(SPACE)}
        across = any(SPACE in piece.lstrip(SPACE) for piece in self.ranks)
        self.words = re.compile("(?s).+" if across else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def __missing__(self, word: str) -> tuple[bytes, bytes]:
        if len(word) <= REMEMBERED_LENGTH:
            return super().__missing__(word)
        return self.work_out(word)

    def work_out(self, word: str) -> tuple[bytes, bytes]:
        ids: list[int] = []
        sizes: list[int] = []
        for piece in self._merged(word):
            if piece in self.ranks:
                ids.append(self.ranks[piece][1])
                sizes.append(len(piece))
            elif self.of_byte:
                raw = piece.encode("utf-8", "replace")
                ids += map(self.of_byte.__getitem__, raw)
                sizes += [0] * (len(raw) - 1) + [1]
            else:
                ids.append(self.unknown)
                sizes.append(1)
        return array("I", ids).tobytes(), array("I", sizes).tobytes()

    def _merged(self, word: str) -> list[str]:
        """The word's characters after all merges, the best piece first and the leftmost of equal ones."""
        if word in self.ranks and len(word) == 1:
            return [word]
        ranks, parts = self.ranks, list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(*ranks[pair], left, pair) for left, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in ranks]
        heapify(waiting)
        while waiting:
            _, _, left, pair = heappop(waiting)
            right = after[left]
            if right == len(parts) or not parts[left] or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            after[left] = following = after[right]
            if following < len(parts):
                before[following] = left
                if (new := pair + parts[following]) in ranks:
                    heappush(waiting, (*ranks[new], left, new))
            if (earlier := before[left]) >= 0 and (new := parts[earlier] + pair) in ranks:
                heappush(waiting, (*ranks[new], earlier, new))
        return list(filter(None, parts))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text between the begin and end ids, and the first byte and the end of each one's origin."""
        self.forget()
        new, source = self.normalizer.normalize(text)
        found = [self[word] for word in self.words(new)]
        ids, sizes = (np.frombuffer(b"".join(parts), dtype="<u4") for parts in (zip(*found, strict=True) if found else ((), ())))
        ends = np.cumsum(sizes, dtype=np.int64)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        at_byte = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
        starts, ends = at_byte[source[ends - sizes]], at_byte[source[ends]]
        last = at_byte[-1:]
        return np.concatenate([[self.begin], ids, [self.end]]), np.concatenate([[0], starts, last]), np.concatenate([[0], ends, last])

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts before it; broken characters become U+FFFD."""
        parts = list(map(self.surfaces.__getitem__, ids))
        first = next((k for k, part in enumerate(parts) if part), None)
        if first is not None and ids[first] in self.spaced:
            parts[first] = parts[first].lstrip(b" ") if self.normalizer.tidy else parts[first][1:]
        cuts = [k for k, one in enumerate(ids) if one in self.controls]
        texts = (b"".join(parts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(parts)], strict=True))
        return "".join(text.decode("utf-8", "replace-each-byte") for text in texts)


@cache
def _model(file_name: str) -> PieceModel:
    return PieceModel(SparkFiles.get(file_name))


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode every text, say where each piece comes from, and decode the ids again.

    Returns for each row `doc_id`, `ids` with the begin and end ids, `starts` and `ends` (the
    bytes of the UTF-8 text from which each id was made; nothing for the begin and end ids
    and for all but the last byte of a spelled-out character) and `decoded`.

    A null text counts as empty and has just the begin and end ids; repeated rows are encoded
    again; other columns are ignored. `model_file` is a path on the machine that runs the driver.
    """
    return _encoded(documents, model_file, "doc_id long, ids array<int>, starts array<long>, ends array<long>, decoded string", _texts)


def digest_encodings(documents: DataFrame, model_file: str) -> DataFrame:
    """As `encode_documents`, with digests in place of lists and texts.

    Returns `doc_id`, `n_tokens`, `ids_sha256` (of the ids as little-endian 32-bit numbers),
    `decoded_sha256` and `spans_sha256` (of all starts, then all ends, as such 64-bit numbers).
    """
    return _encoded(documents, model_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string", _digests)


def _encoded(documents: DataFrame, model_file: str, schema: str, columns) -> DataFrame:
    documents.sparkSession.sparkContext.addFile(model_file)
    name, names = basename(model_file), [field.split()[0] for field in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(name)
        for batch in runs(batches):
            found = [columns(model, text.as_py().decode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*found, strict=True))], names)

    return text_rows(documents).mapInArrow(encode, schema)


def _texts(model: PieceModel, text: str) -> tuple:
    ids, starts, ends = model.encode(text)
    return ids.astype(np.int32), starts, ends, model.decode(ids.tolist())


def _digests(model: PieceModel, text: str) -> tuple:
    ids, starts, ends = model.encode(text)
    parts = ids.astype("<u4"), model.decode(ids.tolist()).encode(), np.concatenate([starts, ends]).astype("<i8")
    return len(ids), *(hashlib.sha256(part).hexdigest() for part in parts)
