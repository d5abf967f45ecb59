"""SentencePiece ids of whole texts, with each piece's span of bytes in the original text.

The model's compiled character map is a trie: the longest entry that starts at a
place is replaced by its normal form. Normalising here, rather than inside the
library, keeps for every normalised byte the original byte it came from. The
library then encodes the normalised text as it is, and the sizes of its pieces
lead back to spans of the original.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek import config
from mixweek.llm import tokens as tokens_module
from mixweek.llm.tokens import tokenizer_folder, worker_store

SPACE = "▁"
#: Model file fields (public message format): the normaliser's settings, and its parts.
NORMALIZER, CHARACTER_MAP, DUMMY_PREFIX, TRIM_SPACES, ESCAPE_SPACES = 3, 2, 3, 4, 5
#: Appended to a model file, this switches the library's own normalising off.
AS_GIVEN = bytes([NORMALIZER << 3 | 2, 8, CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0,
                  TRIM_SPACES << 3, 0, ESCAPE_SPACES << 3, 0])


def message_fields(data: bytes) -> dict[int, list]:
    """Values by field number of a serialised message: whole numbers and byte strings."""
    found: dict[int, list] = {}
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            value = number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            value, at = data[at:at + size], at + size
        found.setdefault(tag >> 3, []).append(value)
    return found


class CharacterMap:
    """Longest-prefix lookup in a compiled character map."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.forms = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """The normal form of the longest entry that starts at ``at``, and the bytes it covers."""
        units, found = self.units, None
        if not units:
            return None
        jump = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node = jump(units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= jump(unit)
            if unit >> 8 & 1:
                found = units[node] & 0x7FFFFFFF, end + 1 - at
        if not found:
            return None
        return self.forms[found[0]:self.forms.index(0, found[0])], found[1]


class SpanEncoder:
    """Encode whole texts with a SentencePiece model, keeping each piece's source bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        settings: dict[int, list] = {}
        for part in message_fields(model).get(NORMALIZER, []):
            settings |= message_fields(part)
        flag = lambda field: bool(settings.get(field, [1])[-1])
        compiled = settings.get(CHARACTER_MAP, [b""])[-1]
        self.map = CharacterMap(compiled) if compiled else None
        self.prefix, self.trim, self.escape = flag(DUMMY_PREFIX), flag(TRIM_SPACES), flag(ESCAPE_SPACES)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model + AS_GIVEN)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = list(range(len(self.processor)))
        #: UTF-8 bytes that each id covers in normalised text; the unknown id covers any number.
        self.sizes = np.array([1 if self.processor.is_byte(i) else len(name.encode())
                               for i, name in zip(ids, self.processor.id_to_piece(ids))])

    @classmethod
    def shared(cls, model: bytes) -> SpanEncoder:
        """This worker process's encoder for a model."""
        store, key = worker_store(), ("pieces", hash(model))
        if key not in store:
            store[key] = cls(model)
        return store[key]

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the original byte at which each of its bytes begins (and the end)."""
        raw, space = text.encode(), (SPACE if self.escape else " ").encode()
        if not raw:
            return "", np.zeros(1, np.int64)
        if self.map is None and not self.trim:
            repeat = np.ones(len(raw), np.int64)
            repeat[np.frombuffer(raw, np.uint8) == 32] = len(space)
            source, plain = np.repeat(np.arange(len(raw)), repeat), raw.replace(b" ", space)
            if self.prefix:
                source, plain = np.concatenate((np.zeros(len(space), np.int64), source)), space + plain
            return plain.decode(), np.append(source, len(raw))
        return self._normalize_by_map(raw, space)

    def _normalize_by_map(self, raw: bytes, space: bytes) -> tuple[str, np.ndarray]:
        parts, sources, at, after_space = [], [], 0, self.trim
        while at < len(raw):
            form, size = (self.map.longest(raw, at) if self.map else None) or (None, 0)
            if not size:
                size = 1 if raw[at] < 0xC0 else 2 if raw[at] < 0xE0 else 3 if raw[at] < 0xF0 else 4
                form = raw[at:at + size]
            if after_space:
                form = form.lstrip(b" ")
            if form:
                if not parts and self.prefix:
                    parts.append(space)
                    sources += [at] * len(space)
                after_space = self.trim and form.endswith(b" ")
                parts.append(form.replace(b" ", space))
                sources += [at] * len(parts[-1])
            at += size
        plain = b"".join(parts)
        while self.trim and plain.endswith(space):
            plain, at = plain[:-len(space)], sources[len(plain) - len(space)]
        return plain.decode(), np.array([*sources[:len(plain)], at], np.int64)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first byte and the end of each piece's source in the text's UTF-8 form."""
        plain, source = self.normalize(text or "")
        ids = np.array(self.processor.encode(plain), np.int32)
        sizes = self.sizes[ids]
        if sizes.sum() != source.size - 1:
            pieces = self.processor.encode(plain, out_type="immutable_proto").pieces
            sizes = np.array([len(piece.surface.encode()) for piece in pieces], np.int64)
        ends = np.cumsum(sizes, dtype=np.int64)
        return ids, source[ends - sizes], source[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids.tolist())


def encode_with_spans(docs: DataFrame, model_path: str) -> DataFrame:
    """Every document's ids, its pieces' byte spans and the text that the ids decode to.

    Columns: doc_id, ids, span_starts, span_ends (arrays of equal length; a span's
    end is exclusive), decoded. A null or empty text has no ids and decodes
    to the empty text. No begin or end ids are added. Rows with equal doc_ids
    are each encoded; other columns are ignored.
    """
    config.pickle_by_value(tokens_module, sys.modules[__name__])
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpanEncoder.shared(model.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                found = [encoder.encode(t.as_py()) for t in part["text"]]
                ends = np.concatenate(([0], np.cumsum([len(f[0]) for f in found]))).astype(np.int32)
                arrays = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([f[k] for f in found]).astype(np.int32)))
                          for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *arrays, pa.array([encoder.decode(f[0]) for f in found], pa.string())],
                    ["doc_id", "ids", "span_starts", "span_ends", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, span_starts array<int>, span_ends array<int>, decoded string")


def piece_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and the checksum of its decoded text."""
    encoded = encode_with_spans(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                f"{tokenizer_folder()}/piece_bpe_32k.model")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
