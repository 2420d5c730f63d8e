"""Token sequences as length-delimited binary records, with an index for reading them in any order.

A record is: the data's length (8 bytes), the masked checksum of those 8 bytes (4), the data, its masked checksum (4);
numbers are little-endian. The data are token ids of two bytes each if the vocabulary fits, else four. The
checksum is CRC-32, rotated right by 15 bits plus a constant, so that a checksum stored in data that are themselves
checksummed does no harm. Files hold nothing but records. The index has a row for each record: where it lies, and how
many tokens all records before it hold.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsmith.llm.storage import CommittedFile, open_store, stored
from demandsmith.session import ship_package

MASK = 0xA282EAD8
#: Bytes of text that are encoded at a time, and different words whose ids a worker remembers.
SLICE_BYTES = 4 << 20
REMEMBERED_WORDS = 1_000_000
#: Words that are encoded together: the tokenizer needs some hundred bytes for each of their tokens.
JOINED_WORDS = 20_000
#: A character that stands between words that are encoded together, and words for which that won't do: those with white space or the character.
BETWEEN_WORDS = "\x01"
ODD_WORD = r"[\x{0}-\x{20}\x{7f}-\x{a0}\x{1680}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}-\x{206f}\x{3000}\x{feff}]"
INDEX = "id long, part int, file string, offset long, length long, width int, n_tokens long, start_in_part long"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))))


def unframed(record: bytes) -> bytes:
    """The data of a record; raises ``ValueError`` if a length or checksum doesn't fit."""
    size, of_size = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if size != len(data) or of_size != masked_checksum(record[:8]) or struct.unpack("<I", record[-4:])[0] != masked_checksum(data):
        raise ValueError("damaged record")
    return data


class Encoder:
    """Token ids of whole texts.

    ``by_word``: for tokenizers that drop white space and never join tokens over it. Each different word is then
    encoded once and remembered, which gives the same ids in less time.
    """

    def __init__(self, path: str, by_word: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.by_word = Tokenizer.from_file(path), by_word
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join([ODD_WORD, "^$", *(f"(?i:{t})" for t in special)])
        self.mark = self._ids([BETWEEN_WORDS])[0]
        self._forget()

    def _forget(self) -> None:
        """Remembered words, all their ids in one array, and where each word's ids start and how many there are."""
        self.words, self.ids = pa.array([], pa.string()), np.zeros(0, self.kind)
        self.starts, self.lengths = np.zeros((2, 0), np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: pa.Array) -> None:
        """Encodes plain words as one text, in which a mark tells them apart, and all others by themselves."""
        odd = pc.match_substring_regex(words, self.odd)
        plain, alone = words.filter(pc.invert(odd)), words.filter(odd)
        # Each word is followed by a mark.
        joined = (plain[k:k + JOINED_WORDS].to_pylist() for k in range(0, len(plain), JOINED_WORDS))
        ids = np.concatenate([np.zeros(0, self.kind), *(self._ids([f" {BETWEEN_WORDS} ".join([*part, ""])])[0] for part in joined)])
        marks = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else np.zeros(0, np.int64)
        if len(marks) != len(plain):
            plain, alone, ids, marks = words[:0], words, ids[:0], marks[:0]
        lengths = np.diff(marks, prepend=-1) - 1
        each = self._ids(alone.to_pylist())
        lengths = np.r_[lengths, np.array([len(x) for x in each], np.int64)]
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
        self.lengths = np.r_[self.lengths, lengths]
        self.ids = np.concatenate([self.ids, np.delete(ids, marks), *each])
        self.words = pa.concat_arrays([self.words, plain, alone])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where different words are among the remembered ones."""
        found = pc.index_in(words, value_set=self.words)
        if found.null_count == 0:
            return found.to_numpy()
        new = words.filter(found.is_null())
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self._forget()
            found, new = pa.nulls(len(words), pa.int32()), words
        known = len(self.words)
        self._remember(new)
        return pc.replace_with_mask(found, found.is_null(), pc.add(pc.index_in(new, value_set=self.words[known:]), known).cast(pa.int32())).to_numpy()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            yield from self._ids(texts.to_pylist())
            return
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = pc.list_flatten(split).dictionary_encode()
        use = self._places(words.dictionary.cast(pa.string()))[words.indices.to_numpy()]
        lengths = self.lengths[use]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[use] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.r_[0, ends][np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]]
        yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


@lru_cache(maxsize=1)
def _encoder(path: str, by_word: bool) -> Encoder:
    return Encoder(path, by_word)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes of text together, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield at, to
        at = to


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None, id_col: str = "doc_id",
                  text_col: str = "text", by_word: bool = False, order_cols: Sequence[str] = ()) -> DataFrame:
    """Encodes every whole text and writes the ids to record files in ``folder``, in ascending order of ``order_cols``, then of ids.

    ``end_id`` is appended to each document. A null text is an empty one. Null ids come first; documents of one id
    are ordered by a hash of their text. Returns the index, stored beside the records: INDEX without start_in_part, and
    ``start``, the tokens of all documents before. Offsets and lengths are those of whole records.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start, out = _encoder(tokenizer_path, by_word), TaskContext.get().partitionId(), 0, None
        end = np.array([] if end_id is None else [end_id], encoder.kind)
        for batch in batches:
            out = out or CommittedFile(folder, f"part-{part:06d}", ".records")
            rows = []
            for a, b in slices(batch.column(1)):
                for ids in encoder.encode(batch.column(1)[a:b]):
                    record = framed(np.concatenate((ids, end)).tobytes())
                    n = len(ids) + len(end)
                    rows.append((part, out.name, out.write(record), len(record), encoder.kind.itemsize, n, start))
                    start += n
            kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            yield pa.record_batch([batch.column(0), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))] if rows else [pa.array([], k) for k in (pa.int64(), *kinds)],
                                  ["id", "part", "file", "offset", "length", "width", "n_tokens", "start_in_part"])
        if out:
            out.close()

    places = {f"place{k}": F.col(c) for k, c in enumerate(order_cols)}
    keyed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("tie"), *(c.alias(p) for p, c in places.items()))
    order = [*places, "id", "tie"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    index = stored(ordered.mapInArrow(write, INDEX), "record-index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return index.join(before, "part").select(*(c for c in index.columns if c != "start_in_part"), (F.col("before") + F.col("start_in_part")).alias("start"))


def read_records(index: DataFrame, folder: str, seed: int | None = None) -> DataFrame:
    """The records that ``index`` lists, each checked: the index's columns and ``ids``, little-endian numbers of four bytes.

    Without ``seed`` each file is read from front to back. With it, records are dealt over the
    tasks, and read, in a random order that the seed decides. A damaged record ends the job.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        opened = lru_cache(maxsize=16)(lambda name: store.open_input_file(os.path.join(base, name)))
        for batch in batches:
            rows = batch.to_pydict()
            sizes = np.cumsum(rows["n_tokens"])
            at = 0
            while at < len(sizes):
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
                found = [unframed(opened(f).read_at(n, k)) for f, k, n in zip(*(rows[c][at:to] for c in ("file", "offset", "length")))]
                ids = [np.frombuffer(x, f"<u{w}").astype("<u4").tobytes() for x, w in zip(found, rows["width"][at:to])]
                yield pa.record_batch([*batch.slice(at, to - at).columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])
                at = to

    if seed is None:
        dealt = index.repartition("file").sortWithinPartitions("file", "offset")
    else:
        place = F.xxhash64("file", "offset", F.lit(seed))
        dealt = index.repartitionByRange(place).sortWithinPartitions(place)
    return dealt.mapInArrow(read, ", ".join(f"`{n}` {t}" for n, t in index.dtypes) + ", ids binary")
