"""Binary token files: one concatenated id array per file, with Elias-Fano document boundaries.

A file holds, in this order: the ids of its documents (2 bytes each, or 4 if the vocabulary has more
than 65,536 ids), the ends of the documents in that array as an Elias-Fano sequence, the document ids
(8 bytes each), and a footer. Files are numbered in ascending order of document id. A task writes
its file under a name of its own attempt, and only the file of the attempt that succeeded is listed,
so a lost or repeated task leaves no wrong data behind.
"""

from __future__ import annotations

import functools
import gc
import os
import string
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.llm import elias_fano
from velomart.llm.stages import stored
from velomart.session import make_folder, run_folder
from velomart.sources.tables import read_table

MAGIC = b"VMTOKEN1"
NO_ID = -(1 << 63)  # stands for a null document id
_FOOTER = "<QQQQ8s"  # ids, bytes per id, bytes of boundaries, documents, magic
END_ID = 0
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct words whose ids a worker remembers before it forgets those not met since the last time.
REMEMBERED_WORDS = 600_000
# The same for punctuation, numbers and words without a space before them.
REMEMBERED_MARKS = 50_000


class ByteLevelEncoder(dict):
    """Ids of whole texts by a byte-level BPE tokenizer file, as packed bytes.

    Such a tokenizer first cuts a text into words, each with the space before it, and encodes every word
    on its own, so the ids of a word are looked up once and remembered. Keys are the parts of a text
    between single spaces; the value is the part's encoding with a space before it.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.short = functools.lru_cache(REMEMBERED_MARKS)(self.word)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.split = regex.compile(_SPLIT).findall
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and all others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.blank = chr(self.letters[0x20])

    def word(self, word: str) -> bytes:
        return self.spelled(word.encode().decode("latin-1").translate(self.letters))

    def spelled(self, spelled: str) -> bytes:
        return array(self.dtype.char, [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def words(self, text: str) -> bytes:
        return b"".join([self[w[1:]] if w[0] == " " and w[1:].isalpha() else self.short(w) for w in self.split(text)])

    def __missing__(self, part: str) -> bytes:
        found = self.older.get(part)
        if found is None:
            if part.isalpha():
                found = self.spelled(self.blank + part) if part.isascii() else self.word(" " + part)
            elif (head := part.rstrip(string.punctuation)).isalpha():
                found = self[head] + self.short(part[len(head) :])
            else:
                found = self.words(" " + part)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(part) < 64:
            self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):  # the tokenizer finds these before it cuts words
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        if "  " in text:  # a run of spaces is one word, so parts between single spaces don't do
            return self.words(text)
        first, *rest = text.split(" ")
        return self.words(first) + b"".join(map(self.__getitem__, rest))


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The folder as executors reach it: a plain path, file:, hdfs: or an object store's address."""
    if folder.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write(folder: str, tokenizer_path: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        fs, base = _file_system(folder)
        encoder = ByteLevelEncoder(tokenizer_path)
        gc.disable()  # nothing here is cyclic, and collections would walk through all remembered words again and again
        end = np.array([END_ID], encoder.dtype).tobytes()
        sizes, docs = [], []
        with fs.open_output_stream(f"{base}/{name}") as out:
            batch = first
            while batch is not None:
                docs.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
                for text in batch.column(1):
                    ids = encoder.encode(text.as_py() or "") + end
                    sizes.append(len(ids) // encoder.dtype.itemsize)
                    out.write(ids)
                batch = next(batches, None)
            gc.enable()
            ends = np.cumsum(sizes)
            boundaries = elias_fano.encode(ends)
            out.write(boundaries)
            out.write(np.concatenate(docs).astype("<i8").tobytes())
            out.write(struct.pack(_FOOTER, int(ends[-1]), encoder.dtype.itemsize, len(boundaries), len(ends), MAGIC))
        yield pa.RecordBatch.from_pydict({"number": [task.partitionId()], "name": [name], "documents": [len(ends)], "ids": [int(ends[-1])]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending order of id, each followed by ``END_ID``.

    Returns the list of files: ``number``, ``name``, ``documents``, ``ids`` and ``start``, the ids in all
    files before. A null text counts as empty; a null id comes first; special tokens written in a text
    get their own ids, as the tokenizers library does it; rows that repeat an id are all written; an
    empty table writes no file.
    """
    make_folder(docs.sparkSession, folder)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = stored(ordered.mapInArrow(_write(folder, tokenizer_path), "number long, name string, documents long, ids long"), "token_files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


class TokenFile:
    """A token file: ``len(file)`` documents, ``file.doc_ids``, and the ids of the i-th by ``file[i]``."""

    def __init__(self, folder: str, name: str):
        fs, base = _file_system(folder)
        with fs.open_input_file(f"{base}/{name}") as f:
            data = f.read_buffer()
        count, width, boundaries, documents, magic = struct.unpack_from(_FOOTER, data, data.size - struct.calcsize(_FOOTER))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        self.ids = np.frombuffer(data, f"<u{width}", count)
        self.ends = elias_fano.EliasFano(memoryview(data)[count * width : count * width + boundaries])
        self.doc_ids = np.frombuffer(data, "<i8", documents, count * width + boundaries)

    def __len__(self) -> int:
        return len(self.ends)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0 : self.ends.select(i)]


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["name"])
                ends = file.ends.all()
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(file.ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                ids = pa.array(file.doc_ids, mask=file.doc_ids == NO_ID)
                columns = [ids, pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read


def read_token_index(files: DataFrame, folder: str) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its ids as 32-bit integers."""
    spread = files.select("number", "name", "start").repartition("number")
    return spread.mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared work folder and describe them as read back."""
    folder = run_folder(spark, "document_tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_index(write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer), folder)
