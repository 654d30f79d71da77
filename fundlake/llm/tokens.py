"""Token-id files: documents as compressed token ids that can be read one by one.

A store is a folder with

* ``data/*.bin``: one Zstandard frame per document, back to back. A frame holds
  the document's ids as little-endian unsigned 16-bit integers (32-bit where
  the vocabulary needs it), compressed with a dictionary that all share.
* ``index``: Parquet, one row per document: file, byte offset and length, token
  count, place in the token stream, and the dictionary's hash.
* ``dictionary``: Parquet, one row with the dictionary, its hash and the id width.

Single documents are short, so compressed alone they gain little; the shared
dictionary, trained on id arrays, gives each frame the common sequences.

A task writes its file under a name of its own and reports it in the index.
If an executor is lost, the repeated task writes another file, and only the
files that the index names count.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.common import prepare_workers, slices, table
from fundlake.session import new_work_dir

#: Documents whose ids train the dictionary, and the dictionary's largest size.
DICTIONARY_DOCUMENTS = 2000
DICTIONARY_BYTES = 64 * 1024
#: Ids of one document that enter the training.
DICTIONARY_IDS = 4096
#: Words whose ids a worker remembers from one task to the next.
REMEMBERED_WORDS = 300_000
#: Text bytes whose words are looked up together.
ENCODED_BYTES = 4 << 20

INDEX = "doc_id long, file string, offset long, length long, n_tokens long, start_in_file long, part int, dictionary_hash string"
_WHITE = r"[\s\x0B\x{85}\pZ]"
#: Marks a piece that follows the one before it without a space.
_INNER = "\x01"
#: Where a sign ends a word. Apostrophes may start an ending instead, as in "it's".
_END_OF_WORD = r"([A-Za-zÀ-ÖØ-öø-ſ])([!-&(-/:-@\[-`{-~])"
_PLAIN = re.compile(" ?[A-Za-z]+").fullmatch


class WordEncoder:
    """Encodes many texts at once, tokenizing each distinct word only once.

    Byte-level BPE never merges across a space that starts a word, a line break
    or the sign after a word, so where every white space stands alone, a text's
    ids are those of these pieces in turn. Signs apart, far fewer words are new.
    Texts with other white space or special tokens go to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.model = self.tokenizer.model
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsplit = "|".join([f"{_WHITE}{_WHITE}", f"^{_WHITE}", f"{_WHITE}$", _INNER, *special])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _of_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece: as it is after ``_INNER``, else with a space before it."""
        found = list(map(self.known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        texts = [pieces[i][1:] if pieces[i][:1] == _INNER else " " + pieces[i] for i in new]
        # Plain letters are one piece of the byte-level split, so they need only its merges.
        plain = list(map(bool, map(_PLAIN, texts)))
        others = iter(self._ids([text for text, is_plain in zip(texts, plain) if not is_plain]))
        tokenize = self.model.tokenize
        for i, text, is_plain in zip(new, texts, plain):
            found[i] = array("I", [t.id for t in tokenize(text.replace(" ", "Ġ"))]).tobytes() if is_plain else next(others)
        room = max(0, REMEMBERED_WORDS - len(self.known))
        self.known.update((pieces[i], found[i]) for i in new[:room])
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.unsplit)
        lines = pc.replace_substring(pc.if_else(whole, "", texts), "\n", f" {_INNER}\n {_INNER}")
        pieces = pc.split_pattern(pc.replace_substring_regex(lines, _END_OF_WORD, rf"\1 {_INNER}\2"), " ")
        first = np.asarray(pieces.offsets)[:-1] - pieces.offsets[0].as_py()
        words = pieces.flatten().dictionary_encode()
        # A text's first piece has no space before it, so it gets an entry of its own.
        openings = pc.if_else(whole, texts, pieces.flatten().take(pa.array(first)))
        entries = self._of_pieces(words.dictionary.to_numpy(zero_copy_only=False).tolist()) + self._ids(openings.to_pylist())
        entry = np.array(words.indices)
        entry[first] = len(words.dictionary) + np.arange(len(first))
        length = np.array(list(map(len, entries))) // 4
        start = np.cumsum(length) - length
        ends = np.cumsum(length[entry])
        begins = ends - length[entry]
        ids = np.frombuffer(b"".join(entries), np.uint32)[np.arange(ends[-1]) + np.repeat(start[entry] - begins, length[entry])]
        return np.split(ids, begins[first[1:]])


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder that a Python worker keeps for all its tasks."""
    return WordEncoder(path)


def train_dictionary(documents: DataFrame, tokenizer_path: str, dtype: str) -> bytes:
    """A Zstandard dictionary from the ids of the documents with the smallest hashes.

    Empty if there is too little text to train one; frames are then plain.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(DICTIONARY_DOCUMENTS)
    texts = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_path)
        for batch in (part for b in batches for part in slices(b, size=ENCODED_BYTES)):
            yield pa.record_batch({"ids": pa.array([ids[:DICTIONARY_IDS].astype(dtype).tobytes() for ids in encoder.encode(batch["text"])], pa.binary())})

    samples = [bytes(r.ids) for r in texts.mapInArrow(encode, "ids binary").limit(DICTIONARY_DOCUMENTS).collect() if r.ids]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write ``doc_id`` and ``text`` as a token store, in ascending ``doc_id`` order.

    A null or empty text becomes the end id alone; rows without a ``doc_id``
    come first; repeated ids are kept as separate documents.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    prepare_workers(spark)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dtype = "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"
    dictionary = train_dictionary(documents, tokenizer_path, dtype)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), dtype)], "dictionary_hash string, dictionary binary, dtype string").coalesce(1).write.parquet(f"{path}/dictionary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encoder = worker_encoder(tokenizer_path)
        compressor = _compressor(dictionary)
        end = np.array([end_id], dtype).tobytes()
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(f"{folder}/data", recursive=True)
        name, offset, start = f"{part:06d}-{uuid.uuid4().hex}.bin", 0, 0
        with store.open_output_stream(f"{folder}/data/{name}") as out:
            for batch in (piece for b in batches for piece in slices(b, size=ENCODED_BYTES)):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                    frame = compressor.compress(ids.astype(dtype).tobytes() + end)
                    out.write(frame)
                    rows.append((doc_id, name, offset, len(frame), len(ids) + 1, start, part, digest))
                    offset, start = offset + len(frame), start + len(ids) + 1
                yield _rows(rows, ("doc_id", "file", "offset", "length", "n_tokens", "start_in_file", "part", "dictionary_hash"), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string()))

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document with ``start``, the number of ids before it."""
    index = spark.read.parquet(f"{path}/index")
    # One row per file, so this window stays small whatever the corpus.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return index.join(F.broadcast(starts), "part").withColumn("start", F.col("file_start") + F.col("start_in_file")).drop("file_start", "start_in_file")


def read_store(spark: SparkSession, path: str, index: DataFrame | None = None) -> DataFrame:
    """Read documents back: the index columns and ``ids``, their token ids as
    little-endian unsigned 32-bit integers.

    ``index`` may hold any of the index's rows; only those frames are read.
    """
    prepare_workers(spark)
    index = read_index(spark, path) if index is None else index
    head = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, dtype, digest = bytes(head.dictionary), head.dtype, head.dictionary_hash

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = _decompressor(dictionary)
        store, folder = fs.FileSystem.from_uri(path)
        name, file = None, None
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                out = []
                for r in rows.select(["file", "offset", "length", "dictionary_hash"]).to_pylist():
                    if r["dictionary_hash"] != digest:
                        raise ValueError(f"{r['file']} was written with another dictionary")
                    if r["file"] != name:
                        name, file = r["file"], store.open_input_file(f"{folder}/data/{r['file']}")
                    ids = decompressor.decompress(file.read_at(r["length"], r["offset"]))
                    out.append(np.frombuffer(ids, dtype).astype("<u4").tobytes())
                yield pa.record_batch([*rows.columns, pa.array(out, pa.binary())], [*rows.schema.names, "ids"])

    return index.mapInArrow(read, f"{_ddl(index)}, ids binary")


def _rows(rows: list[tuple], names: tuple, types: tuple) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], list(names))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def checksums(store: DataFrame) -> DataFrame:
    """Per document of a store read back: place, length and CRC-32 of its ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            crc = pa.array([zlib.crc32(ids.as_buffer()) for ids in b["ids"]], pa.int64())
            yield pa.record_batch([b["doc_id"], b["start"], b["n_tokens"], crc], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return store.select("doc_id", "start", "n_tokens", "ids").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' texts as a token store and check what it holds."""
    path = new_work_dir(spark, "tokens")
    write_store(table(spark, root, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return checksums(read_store(spark, path))
