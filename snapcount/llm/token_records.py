"""Token ids in binary record files, with an index for reads in any order.

A file starts with MAGIC and the width of its ids in bytes: two where the
tokenizer has no more than 65,536 ids, four otherwise.  Then follow the records.
One holds a document's token ids as little-endian integers of that width, framed
so that a reader can check it and skip it:

    length in bytes (64 bits) | masked checksum of the length | ids | masked checksum of the ids

The index, a Parquet table, has one row per record: document, file, position,
length and the number of tokens before it.  A file counts only through the
index, so files of failed or repeated tasks are never read.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from functools import partial
from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from snapcount.llm.store import landed
from snapcount.session import new_run_dir

#: Start of a record file.
MAGIC = b"tokens\0"
#: Words whose ids a task remembers before it starts afresh, and new words that are encoded together.
REMEMBERED, TOGETHER = 1_000_000, 50_000

_INDEX = "part int, record long, id long, file string, position long, before long, n_tokens long"


class Encoder:
    """Token ids of texts, as the tokenizer file gives them, as little-endian integers of ``width`` bytes.

    A byte-level tokenizer encodes what lies between single blanks on its own, so
    ids are kept per word and only new words are encoded, many together.  Texts with
    wider gaps or a special token's spelling, and other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        plan, vocabulary = json.loads(self.tokenizer.to_str()), self.tokenizer.get_vocab()
        cut = plan["pre_tokenizer"] or {}
        self.by_word = (cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space") and cut.get("use_regex", True)
                        and not (plan["normalizer"] or plan["truncation"] or plan["post_processor"])
                        and vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet()))
        self.special = [t["content"] for t in plan["added_tokens"]]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 2 ** 16 else 4
        #: Bytes that each token stands for: a byte-level token has one character per byte.
        self.n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with the blank before it, in one go."""
        found = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, np.int64)
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        ends = self.width * (np.searchsorted(np.cumsum(self.n_bytes[found]), word_ends) + 1)
        ids, start = found.astype(f"<u{self.width}").tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = ids[start:end]
            start = end

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null is an empty text."""
        texts = pc.fill_null(texts, "")
        if not self.by_word or not len(texts):
            yield from (self._whole(text) for text in texts.to_pylist())
            return
        split = pc.split_pattern(texts.cast(pa.large_string()), " ")
        bounds = split.offsets.to_numpy()
        coded = split.values.dictionary_encode()
        words, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        # A word that is empty or ends in white space may share a gap with the next one.
        open_ended = np.fromiter((not w or w[-1].isspace() for w in words), bool, len(words))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w, is_open in zip(words, open_ended.tolist()) if not is_open and w not in self.known]
        for i in range(0, len(new), TOGETHER):
            self._learn(new[i:i + TOGETHER])
        found = pa.array([b"" if is_open else self.known[w] for w, is_open in zip(words, open_ended.tolist())], pa.large_binary())
        found = found.take(coded.indices)
        ends, data = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1), memoryview(found.buffers()[2] or b"")
        gaps = np.concatenate(([0], np.cumsum(open_ended[places]))).tolist()
        for text, first, end in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
            text, start, last = text.as_py(), words[places[first]], words[places[end - 1]]
            if (end - first == 1 or not last or start[-1:].isspace() or gaps[end - 1] > gaps[first + 1]
                    or any(s in text for s in self.special)):
                yield self._whole(text)
            else:
                yield b"".join((self._whole(start) if start else b"", data[ends[first + 1]:ends[end]],
                                self._whole(" " + last) if last[-1].isspace() else b""))


_ENCODERS: dict[str, Encoder] = {}


def encoder_of(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for the tasks that a Python process runs after each other."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data holding checksums stays telling."""
    value = crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframed(stream) -> bytes:
    """The payload of the record at the stream's position; raises ValueError if it is damaged."""
    head = stream.read(12)
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError("damaged record length")
    payload = stream.read(struct.unpack("<Q", head[:8])[0])
    if stream.read(4) != struct.pack("<I", masked(payload)):
        raise ValueError("damaged record")
    return payload


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/")
                                  and not folder.startswith("file://") else folder)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one file of records and return its index rows."""
    encoder, out, number, before = encoder_of(tokenizer), None, 0, 0
    head, end = MAGIC + bytes([encoder.width]), end_id.to_bytes(encoder.width, "little")
    position = len(head)
    store, path = _opened(folder)
    name = f"{uuid.uuid4().hex}.tokens"
    for batch in batches:
        rows = []
        if not out:
            out = store.open_output_stream(f"{path}/{name}")
            out.write(head)
        for part, key, ids in zip(batch.column(0), batch.column(1), encoder.ids(batch.column(2))):
            ids += end
            record = framed(ids)
            out.write(record)
            rows.append((part.as_py(), number, key.as_py(), name, position, before, len(ids) // encoder.width))
            number, position, before = number + 1, position + len(record), before + rows[-1][-1]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["part", "record", "id", "file", "position", "before", "n_tokens"])
    if out:
        out.close()


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode the documents and write them to ``folder`` in ascending order of id; return the index.

    ``tokenizer`` is the path of a tokenizer file that all executors can read.
    A null text is an empty one; each document ends with ``end_id``.  Rows
    without an id come first, and rows that share an id stay next to each other.
    """
    spark = docs.sparkSession
    store, path = _opened(folder)
    store.create_dir(f"{path}/records", recursive=True)
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id").select(F.spark_partition_id().alias("part"), "id", "text"))
    rows.mapInArrow(partial(_write, folder=f"{folder}/records", tokenizer=tokenizer, end_id=end_id), _INDEX) \
        .write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index: id, file, record (its number in the file), position, n_tokens and start (tokens of all records before)."""
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    # One row per file, so the running total over files is small whatever the number of documents.
    totals, total = [], 0
    for file, n in index.groupBy("part", "file").agg(F.sum("n_tokens")).orderBy("part").select("file", "sum(n_tokens)").collect():
        totals.append((file, total))
        total += n
    starts = F.broadcast(spark.createDataFrame(totals, "file string, files_before long"))
    return index.join(starts, "file").select("id", "file", "record", "position", "n_tokens",
                                             (F.col("files_before") + F.col("before")).alias("start"))


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Add each index row's token ids, read from its file and widened to 32 bits."""
    store, path = _opened(folder)
    name, stream, width = None, None, 4
    for batch in batches:
        found = []
        for file, position in zip(batch.column("file").to_pylist(), batch.column("position").to_pylist()):
            if file != name:
                name, stream = file, store.open_input_file(f"{path}/{file}")
                magic, width = stream.read(len(MAGIC)), stream.read(1)[0]
                if magic != MAGIC:
                    raise ValueError(f"{file} holds no token records")
            stream.seek(position)
            found.append(np.frombuffer(unframed(stream), f"<u{width}").astype("<u4").tobytes())
        yield batch.append_column("payload", pa.array(found, pa.binary()))


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The index rows with their records' token ids as ``payload`` (little-endian 32-bit integers).

    Any part of the index can be read, in any order; records are checked as they are read.
    """
    fields = ", ".join(f"{n} {t}" for n, t in index.dtypes)
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(tasks, "file").sortWithinPartitions("file", "position")
            .mapInArrow(partial(_read, folder=f"{folder}/records"), f"{fields}, payload binary"))


def token_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into record files and read them back: position, length and checksum of each one's ids."""
    return token_records(landed(spark, tables_dir, "documents"))


def token_records(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the documents as token records under the work folder and describe what the files hold.

    ``tokenizer`` defaults to the byte-level one of the folder named by TOKENIZER_DIR.
    """
    folder = new_run_dir(docs.sparkSession, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_records(docs, folder, tokenizer, end_id)
    return (read_token_records(index, folder)
            .select(F.col("id").alias("doc_id"), "start", (F.length("payload") / 4).cast("long").alias("n_tokens"),
                    F.crc32("payload").alias("ids_crc32")))
