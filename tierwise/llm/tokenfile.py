"""Token-id files whose documents can be read one by one.

A file is a row of independent zstandard frames, one for each document, each with a checksum of its own,
followed by two skippable frames that ordinary zstandard readers pass over:

* the document ids, 8 bytes each (little-endian; the smallest number stands for null),
* the seek table: for each document the compressed size, the size of its content and
  the low half of its XXH64, 4 bytes each; then the number of frames, a flag byte and
  the table's magic number, so a reader finds the table from the end of the file.

A document's frame holds its token ids, little-endian, 2 bytes each where the vocabulary allows it and
4 otherwise (the flag byte's lowest two bits say which).
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

IDS_MAGIC = 0x184D2A50
SEEK_MAGIC = 0x184D2A5E
SEEK_FOOTER = 0x8F92EAB1
HAS_CHECKSUM = 0x80
NO_ID = -(1 << 63)
KNOWN_WORDS = 500_000

_beyond_latin = re.compile("[̀-\U0010ffff\x1c-\x1f]")
MARKS = ".,;:!?*$%&#|()-"


class _ByteLetters(dict):
    """For ``str.translate``: the letters by which a byte-level vocabulary writes a character."""

    def __missing__(self, code: int) -> str:
        (letters, _), = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = letters
        return letters


class CachedEncoder:
    """Encodes texts word by word, each distinct word once.

    Fits byte-level tokenizers that lower-case, drop white space and take a run of letters as one word:
    such runs go straight to the vocabulary's merges, other words through the whole tokenizer.
    Texts with characters that could combine or fold across that rule are encoded whole, and so are those that
    hold a token found before lower-casing, such as an end mark, in whatever case.
    The cache is emptied when it holds ``KNOWN_WORDS`` words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.merge = self.tokenizer.model.tokenize
        self.letters = _ByteLetters()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        self.added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE)
        self._forget()

    def _forget(self) -> None:
        # Ids as 4-byte numbers, so that a text's ids are its words' bytes joined.
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        pieces, merge, letters, new, waiting = self.pieces, self.merge, self.letters, [], []
        for w in words:
            stem = w.rstrip(MARKS)
            if not stem or not stem[-1].isalnum():
                stem = w
            if stem not in pieces:
                if stem.isalpha():
                    found = merge(stem if stem.isascii() else stem.translate(letters))
                    pieces[stem] = array("I", [t.id for t in found]).tobytes()
                else:
                    pieces[stem] = b""
                    new.append(stem)
            tail = w[len(stem):]
            if tail not in pieces:
                pieces[tail] = b""
                new.append(tail)
            waiting.append((w, stem, tail))
        if new:
            first = np.cumsum([0] + [len(w) + 1 for w in new])
            found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
            starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            ids = array("I", found.ids).tobytes()
            cut = (4 * np.searchsorted(starts, first)).tolist()
            pieces.update((w, ids[a:b]) for w, a, b in zip(new, cut, cut[1:]))
        for w, stem, tail in waiting:
            self.words[w] = pieces[stem] + pieces[tail]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        if _beyond_latin.search(text) or self.added.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        words = text.lower().split()
        self._learn([w for w in set(words) if w not in self.words])
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32)


class Writer:
    """Writes one file, document by document."""

    def __init__(self, uri: str, vocabulary: int):
        fs, path = pafs.FileSystem.from_uri(uri)
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = fs.open_output_stream(path, compression=None)
        self.width = 2 if vocabulary <= 1 << 16 else 4
        self.compress = zstandard.ZstdCompressor(level=1, write_checksum=True, write_content_size=True).compress
        self.doc_ids: list[int] = []
        self.table: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        content = ids.astype(f"<u{self.width}").tobytes()
        frame = self.compress(content)
        self.out.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.table += [len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF]

    def close(self) -> None:
        n = len(self.doc_ids)
        self.out.write(struct.pack("<II", IDS_MAGIC, 8 * n) + np.array(self.doc_ids, "<i8").tobytes())
        self.out.write(struct.pack("<II", SEEK_MAGIC, 12 * n + 9) + np.array(self.table, "<u4").tobytes())
        self.out.write(struct.pack("<IBI", n, HAS_CHECKSUM | self.width // 2, SEEK_FOOTER))
        self.out.close()


class Reader:
    """Opens a file by its seek table; reads and checks only the documents asked for."""

    def __init__(self, uri: str):
        fs, path = pafs.FileSystem.from_uri(uri)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        n, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_FOOTER:
            raise ValueError(f"{uri} has no seek table")
        self.width = 2 * (flags & 3)
        table_at = size - 9 - 12 * n
        self.table = np.frombuffer(self.file.read_at(12 * n, table_at), "<u4").reshape(n, 3).astype(np.int64)
        self.doc_ids = np.frombuffer(self.file.read_at(8 * n, table_at - 8 - 8 * n), "<i8")
        self.offset = np.r_[0, np.cumsum(self.table[:, 0])]
        self.decompress = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return len(self.table)

    def doc_id(self, i: int) -> int | None:
        return None if self.doc_ids[i] == NO_ID else int(self.doc_ids[i])

    def read(self, i: int) -> np.ndarray:
        """Token ids of the i-th document of the file."""
        content = self.decompress(self.file.read_at(int(self.table[i, 0]), int(self.offset[i])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.table[i, 2]:
            raise ValueError(f"document {i} is damaged")
        return np.frombuffer(content, f"<u{self.width}").astype("<u4")

    def close(self) -> None:
        self.file.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids, in ascending ``doc_id`` order over the files' numbers.

    ``folder`` is a new folder that every executor can write to.  Returns the lazy index
    (part, file, doc_id, n_tokens); a file counts once its rows are in the index, so store
    the index before reading: attempts that failed leave files that it does not name.
    Null ids come first; null texts count as empty and hold only ``end_id``.  Rows with
    equal ids keep a fixed order by text; other columns are ignored.
    """
    ordered = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text")
               .select("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedEncoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        file = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
        writer = None
        for batch in batches:
            writer = writer or Writer(file, max(encoder.vocabulary, end_id + 1))
            counts = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.r_[encoder.encode(text.as_py()), end_id]
                writer.add(doc_id.as_py(), ids)
                counts.append(len(ids))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(batch), pa.int32()), "file": [file] * len(batch),
                "doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64())})
        if writer:
            writer.close()

    return ordered.mapInArrow(run, "part int, file string, doc_id long, n_tokens long")


def read_token_files(spark: SparkSession, files: Sequence[tuple[str, int]]) -> DataFrame:
    """Digest of every document in ``files`` (path and the number of ids in the files before it).

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of the
    ids as little-endian 4-byte numbers).
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                reader = Reader(file)
                for at in range(0, len(reader), 10_000):
                    rows = []
                    for i in range(at, min(at + 10_000, len(reader))):
                        ids = reader.read(i)
                        rows.append((reader.doc_id(i), start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])
                reader.close()

    listed = spark.createDataFrame(list(files), "file string, start long")
    return listed.repartition(len(files), "file").mapInArrow(run, schema)


def file_starts(index: DataFrame) -> list[tuple[str, int]]:
    """The files of a stored index in order, each with the number of ids before it (one driver row a file)."""
    totals = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    out, start = [], 0
    for row in totals:
        out.append((row.file, start))
        start += row.n
    return out
