"""Encode texts into the pieces of a SentencePiece model, and back.

A text is first normalised: at each position the longest entry of the model's
compiled character map is replaced. Every normalised byte keeps the position
of the original byte that it came from, so each piece can be projected back to
the bytes of the text that it stands for. White space becomes U+2581, which no
piece holds behind another character. Merges therefore never cross the start
of a run of white space, and a worker keeps the ids of stretches between such
starts: most of a corpus is the same words again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.words import bounded_batches, worker_cache

SPACE = "▁"
_SPACE_BYTES = SPACE.encode()
_STRETCH = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_LONGEST_KEPT = 40      # characters of a stretch whose ids are kept
_MOST_KEPT = 400_000    # stretches kept by a worker; about 90 MB
_CONTROL, _USER_DEFINED, _BYTE = 3, 4, 6  # kinds of pieces in a model file


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes, whose values
    are positions of zero-ended replacements.

    A cell of the array holds its label in the low 8 bits (and bit 31), whether
    a value follows in bit 8, and the offset of its children from bit 10 on, to
    be shifted by 8 more if bit 9 is set.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._cells = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self._texts = compiled[4 + size:]
        starts = bytes(b for b in range(256) if self._cells and self._child(self._children(0), b) is not None)
        #: Finds bytes that begin an entry.
        self.begins = re.compile(b"[" + re.escape(starts) + b"]") if starts else re.compile(b"(?!)")

    def _children(self, at: int) -> int:
        cell = self._cells[at]
        return at ^ ((cell >> 10) << ((cell >> 6) & 8))

    def _child(self, children: int, byte: int) -> int | None:
        at = children ^ byte
        return at if at < len(self._cells) and self._cells[at] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest entry that begins at `at`."""
        found, children = None, self._children(0)
        while at < len(text) and (node := self._child(children, text[at])) is not None:
            at, children = at + 1, self._children(node)
            if self._cells[node] >> 8 & 1:
                value = self._cells[children] & 0x7FFFFFFF
                found = at, value
        if found:
            end, value = found
            return end, self._texts[value:self._texts.index(b"\0", value)]
        return None


class PieceModel:
    """Normalises, encodes and decodes by a SentencePiece model file with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        spec = ModelProto.FromString(model)
        pieces = [(p.piece, p.type) for p in spec.pieces]
        rules = spec.normalizer_spec
        if (not spec.trainer_spec.byte_fallback or spec.trainer_spec.treat_whitespace_as_suffix
                or not rules.escape_whitespaces or any(kind == _USER_DEFINED for _, kind in pieces)
                or any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)):
            raise ValueError("the model needs byte fallback, white space only at the start of pieces and no symbols of its user")
        self._map = CharacterMap(rules.precompiled_charsmap)
        self._prefix, self._squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self._whole = SentencePieceProcessor(model_proto=model)
        # Merges alone: texts come normalised.
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self._merge = SentencePieceProcessor(model_proto=spec.SerializeToString()).encode
        self._sizes = np.array([{_BYTE: 1, _CONTROL: 0}.get(kind, len(piece.encode())) for piece, kind in pieces])
        self.begin, self.end = self._whole.bos_id(), self._whole.eos_id()
        self._kept: dict[str, bytes] = {}

    def _replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """`text` by the character map, and where each of its bytes came from."""
        parts, origins, done, at = [], [], 0, 0
        while hit := self._map.begins.search(text, at):
            at = hit.start()
            found = self._map.longest(text, at)
            if found is None:  # entries begin at characters
                at += 1
                while at < len(text) and text[at] & 0xC0 == 0x80:
                    at += 1
                continue
            end, new = found
            parts += text[done:at], new
            origins += np.arange(done, at), np.full(len(new), at)
            done = at = end
        parts.append(text[done:])
        origins.append(np.arange(done, len(text)))
        return b"".join(parts), np.concatenate(origins)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes the position of the
        original byte it came from; one more entry holds the text's length."""
        data = text.encode()
        new, origin = self._replace(data)
        kept = np.frombuffer(new, np.uint8)
        space = kept == 32
        if self._squeeze:  # one space between words, none around the text
            keep = ~space
            keep[1:] |= ~space[:-1]
            filled = np.flatnonzero(~space)
            keep[filled[-1] + 1 if len(filled) else 0:] = False
            kept, space, origin = kept[keep], space[keep], origin[keep]
        if not len(kept) and (self._squeeze or not data):
            return "", np.array([len(data)])
        normal = kept.tobytes().decode().replace(" ", SPACE)
        origin = np.repeat(origin, np.where(space, len(_SPACE_BYTES), 1))
        if self._prefix:
            normal = SPACE + normal
            origin = np.concatenate([np.full(len(_SPACE_BYTES), origin[0] if len(origin) else len(data)), origin])
        return normal, np.append(origin, len(data))

    def _ids(self, stretch: str) -> bytes:
        ids = self._kept.get(stretch)
        if ids is None:
            ids = np.array(self._merge(stretch), "<u4").tobytes()
            if len(stretch) <= _LONGEST_KEPT:
                if len(self._kept) >= _MOST_KEPT:
                    self._kept.clear()
                self._kept[stretch] = ids
        return ids

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with those of begin and end around them, and the bounds of their bytes:
        id i stands for the bytes from bounds[i] to bounds[i + 1] of the text."""
        normal, origin = self.normalise(text)
        ids = np.frombuffer(b"".join(map(self._ids, _STRETCH.findall(normal))), "<u4")
        ids = np.concatenate([[self.begin], ids, [self.end]]).astype("<u4")
        ends = np.cumsum(self._sizes[ids])
        return ids, np.concatenate([[0], origin[ends]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self._whole.decode(ids.tolist())


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The pieces of every whole text and the text that they decode to.

    Returns a row per row of `docs`: doc_id, ids, bounds and decoded. `ids` and
    `bounds` are little-endian unsigned 32-bit integers end to end. The ids
    begin and end with those of begin and end; id i stands for the bytes from
    bounds[i] to bounds[i + 1] of the text in UTF-8. `model` is the content of
    a SentencePiece model file with byte fallback. Null texts read as empty;
    repeated rows and null ids stay; other columns are left out.
    """
    def encode(batches):
        known = worker_cache(("pieces", hash(model)), lambda: PieceModel(model))
        for batch in bounded_batches(batches):
            rows = []
            for text in batch["text"]:
                ids, bounds = known.encode(text.as_py() or "")
                rows.append((ids.tobytes(), bounds.tobytes(), known.decode(ids)))
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = [pa.binary(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, kinds)],
                                             ["doc_id", "ids", "bounds", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, ids binary, bounds binary, decoded string")


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Check values of encode_documents: doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    return encode_documents(docs, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
