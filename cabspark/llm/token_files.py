"""Token ids in files that give any token without decoding a block (directly addressable codes).

An id is cut into 8-bit chunks. Level 0 holds the lowest chunk of every id, level
1 the next chunk of those ids that have one, and so on; a continuation bitmap per
level marks the ids that go on. Token ``i`` of a level sits in the next one at the
number of marks before ``i``: the rank directory has that count for every 512 bits,
so a lookup adds the marks of one short stretch and reads one byte per level.

A file starts with ``MAGIC`` and the length of a JSON header, which gives dtype,
length and offset of each array: ``doc_id``, ``doc_null``, ``doc_start`` (token
offsets, one more than documents), and per level ``chunks``, ``marks`` and ``ranks``.
Files hold documents in ascending ``doc_id``; each document ends with the end id.

Rows: a null text is empty and has the end id alone. Null ids sort first and are
kept as null; rows with equal ids are ordered by text. An empty table writes no file.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabspark.llm.batches import slices
from cabspark.llm.tables import new_folder, saved

MAGIC = b"DACTOK01"
CHUNK_BITS = 8
RANK_BITS = 512
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile(f"([{LETTERS}]+)([.,;:!?*#$%&]*)")
CACHED_WORDS = 600_000
BYTES_AT_ONCE = 8_000_000

WRITTEN = "file string, first_task int, first_part int, n_docs long, n_tokens long"
TOKENS = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"


def encode_levels(ids: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Chunks, continuation bitmap and rank directory of every level."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> CHUNK_BITS
        goes_on = more > 0
        per_block = np.add.reduceat(goes_on, np.arange(0, len(rest), RANK_BITS), dtype=np.int64) if len(rest) else []
        levels.append(
            {
                "chunks": (rest & 0xFF).astype(np.uint8),
                "marks": np.packbits(goes_on, bitorder="little"),
                "ranks": np.concatenate([[0], np.cumsum(per_block)]).astype(np.int64),
            }
        )
        rest = more[goes_on]
        if not len(rest):
            return levels


class TokenFile:
    """Reads one file; arrays are views of its bytes."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        (size,) = struct.unpack_from("<I", data, 8)
        head = json.loads(bytes(data[12 : 12 + size]))
        arrays = {n: np.frombuffer(data, t, k, 12 + size + at) for n, t, k, at in head["arrays"]}
        self.doc_id, self.doc_null, self.doc_start = (arrays[n] for n in ("doc_id", "doc_null", "doc_start"))
        self.levels = [{k: arrays[f"{k}{n}"] for k in ("chunks", "marks", "ranks")} for n in range(head["levels"])]

    def __len__(self) -> int:
        return len(self.levels[0]["chunks"])

    def token(self, i: int) -> int:
        """Token ``i``, by one byte and one rank per level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for n, level in enumerate(self.levels):
            value |= int(level["chunks"][i]) << (n * CHUNK_BITS)
            if not level["marks"][i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            before = level["marks"][block * RANK_BITS // 8 : (i >> 3) + 1].copy()
            before[-1] &= (1 << (i & 7)) - 1
            i = int(level["ranks"][block]) + int(np.bitwise_count(before).sum())
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Tokens ``start`` to ``end`` (exclusive)."""
        out = np.zeros(end - start, np.uint32)
        where = np.arange(end - start)
        for n, level in enumerate(self.levels):
            out[where] |= level["chunks"][start:end].astype(np.uint32) << np.uint32(n * CHUNK_BITS)
            first = start // RANK_BITS * RANK_BITS
            marks = np.unpackbits(level["marks"][first // 8 : -(-end // 8)], bitorder="little")
            goes_on = marks[start - first : end - first].astype(bool)
            where = where[goes_on]
            if not len(where):
                break
            start = int(level["ranks"][first // RANK_BITS]) + int(marks[: start - first].sum())
            end = start + len(where)
        return out


def pack(doc_ids: list[int | None], doc_tokens: list[np.ndarray]) -> bytes:
    """The bytes of one file."""
    levels = encode_levels(np.concatenate(doc_tokens))
    arrays = {
        "doc_id": np.array([d or 0 for d in doc_ids], np.int64),
        "doc_start": np.concatenate([[0], np.cumsum([len(t) for t in doc_tokens])]).astype(np.int64),
        "doc_null": np.array([d is None for d in doc_ids], np.uint8),
    } | {f"{k}{n}": a for n, level in enumerate(levels) for k, a in level.items()}
    index, at, body = [], 0, []
    for name, a in arrays.items():
        index.append([name, a.dtype.str, len(a), at])
        body.append(a.tobytes())
        at += a.nbytes
    head = json.dumps({"levels": len(levels), "arrays": index}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(head)), head, *body])


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words met before.

    The tokenizer drops white space and never joins across it, so a text's ids are
    those of its words in turn. A new word of plain letters, with marks after it or
    not, goes to the tokenizer's model as it is; any other goes through all its steps.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda t: []
        self.form = {c: "".join(piece for piece, _ in split(c)) for c in LETTERS}
        self.by_word = [p for p, _ in split(f"{LETTERS}, {LETTERS}")] == ["".join(self.form.values()), ",", "".join(self.form.values())]

    def ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def stem(self, letters: str) -> bytes:
        if (known := self.stems.get(letters)) is not None:
            return known
        plain = letters if letters.isascii() else "".join(map(self.form.__getitem__, letters))
        self.stems[letters] = ids = array("I", [p.id for p in self.tokenizer.model.tokenize(plain)]).tobytes()
        return ids

    def word(self, word: str) -> bytes:
        lower = word.lower()
        if lower.isascii() and lower.isalpha():
            return self.stem(lower)
        if not (m := PLAIN.fullmatch(lower)):
            return self.ids(word)
        if m[2] and m[2] not in self.stems:
            self.stems[m[2]] = self.ids(m[2])
        return self.stem(m[1]) + (self.stems[m[2]] if m[2] else b"")

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words not met before."""
        if len(self.words) + len(words) > CACHED_WORDS:
            self.words, self.stems = {"": b""}, {}
        self.words.update((w, self.word(w)) for w in words if w not in self.words)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of each text (one more than texts)."""
        if not self.by_word:
            ids = [np.frombuffer(self.ids(t), np.uint32) for t in texts.to_pylist()]
            return np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)])
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        self.learn(different)
        ids = [self.words[w] for w in different]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
        of_words = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.uint32)).take(words.indices)
        return of_words.flatten().to_numpy(), of_words.offsets.to_numpy()[split.offsets.to_numpy()]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find its words."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_whole(path: str, data: bytes, attempt: int) -> None:
    """Put a file in place under a name that only this attempt writes to, then rename."""
    where, name = fs.FileSystem.from_uri(path)
    where.create_dir(os.path.dirname(name), recursive=True)
    with where.open_output_stream(f"{name}.{attempt}.tmp") as out:
        out.write(data)
    where.move(f"{name}.{attempt}.tmp", name)


def as_uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, file_tokens: int = 4_000_000) -> DataFrame:
    """Tokenise whole texts and write them in ascending ``doc_id``; returns one row per file.

    A task closes a file at ``file_tokens`` tokens, so it never holds more than that
    and one document. File names carry the attempt, and the returned rows name the
    files of the attempt that counted.
    """
    folder = as_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get(), encoder(tokenizer).encode
        end, ids, tokens, size, part = np.array([end_id], np.uint32), [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"{folder}/{task.partitionId():06d}-{part:04d}-{task.taskAttemptId()}.dac"
            write_whole(name, pack(ids, tokens), task.taskAttemptId())
            row = {
                "file": name,
                "first_task": task.partitionId(),
                "first_part": part,
                "n_docs": len(ids),
                "n_tokens": size,
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for some in slices(batch, "text", BYTES_AT_ONCE):
                every, bounds = encode(some["text"])
                for doc_id, (a, b) in zip(some["doc_id"].to_pylist(), pairwise(bounds)):
                    ids.append(doc_id)
                    tokens.append(np.concatenate([every[a:b], end]))
                    size += int(b - a) + 1
                    if size >= file_tokens:
                        yield close()
                        ids, tokens, size, part = [], [], 0, part + 1
        if ids:
            yield close()

    schema = pa.schema(
        [("file", pa.string()), ("first_task", pa.int32()), ("first_part", pa.int32())]
        + [("n_docs", pa.int64()), ("n_tokens", pa.int64())]
    )
    text = F.coalesce("text", F.lit("")).alias("text")
    ordered = docs.select(F.col("doc_id").cast("long"), text).repartitionByRange("doc_id")
    return saved(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, WRITTEN), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """One row per document of the given files: its place, length and checksum.

    ``offset`` is the number of ids in all files before a file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, offset in zip(batch["file"].to_pylist(), batch["offset"].to_pylist()):
                where, path = fs.FileSystem.from_uri(name)
                with where.open_input_file(path) as f:
                    file = TokenFile(f.read())
                starts, n = file.doc_start, len(file.doc_id)
                ids = file.tokens(0, len(file)).astype("<u4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(file.doc_id, pa.int64(), mask=file.doc_null.astype(bool)),
                        "start": offset + starts[:-1],
                        "n_tokens": np.diff(starts),
                        "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in pairwise(starts)], np.int64),
                        "file": [name] * n,
                    }
                )

    # The list is small but the files aren't: a fixed number of tasks keeps it from being read by one.
    tasks = min(files.count(), int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return files.select("file", "offset").repartition(max(1, tasks)).mapInArrow(read, TOKENS)


def token_index(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the documents' token files, read them back, and place every document in the whole id stream."""
    files = write_tokens(docs, folder, tokenizer)
    before = Window.orderBy("first_task", "first_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    return read_tokens(offsets)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents with the ``word_bpe_49k`` vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_index(docs, new_folder(spark, "tokens"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
