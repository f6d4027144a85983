"""Token ids in binary files, each id in the fewest bits that the vocabulary needs.

A file holds blocks of ``BLOCK`` ids. All ids have the same width and each
block begins at a byte, so block ``k`` lies at ``k * block_bytes`` and any
stretch of ids is read and unpacked with numpy without touching the rest. An
Arrow table of the documents and where their ids start follows, then its
length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanevault.llm import storage
from lanevault.llm.words import Remembered

BLOCK = 1 << 16
#: Pieces of text whose ids a worker remembers; bounds memory, not results.
REMEMBERED = 600_000
#: Texts encoded at once.
TEXTS = 1000
#: A space that no visible character follows.
OTHER_SPACE = r" ([\x09-\x0D\x1C-\x1F\x{85}\pZ]|\z)"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits one after another, least significant bit first."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return raw[:, : bits // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8)
    ids = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        ids[:, : bits // 8] = raw.reshape(count, -1)
    else:
        digits = np.unpackbits(raw, count=count * bits, bitorder="little").reshape(count, bits)
        ids[:, : -(-bits // 8)] = np.packbits(digits, axis=1, bitorder="little")
    return ids.view("<u4").reshape(count)


class TokenFile:
    """Reads ids of one file by position, and its index of documents."""

    def __init__(self, path: str):
        self._file = storage.read(path, random_access=True)
        size = self._file.size()
        index_bytes = int.from_bytes(self._file.read_at(8, size - 8), "little")
        self.index = pa.ipc.open_stream(self._file.read_at(index_bytes, size - 8 - index_bytes)).read_all()
        about = self.index.schema.metadata
        self.bits, self.n_ids = int(about[b"bits"]), int(about[b"n_ids"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop``, reading only the blocks that hold them."""
        block_bytes = BLOCK * self.bits // 8
        first, last = start // BLOCK, -(-stop // BLOCK)
        count = min(last * BLOCK, self.n_ids) - first * BLOCK
        packed = self._file.read_at(-(-count * self.bits // 8), first * block_bytes)
        return unpack(packed, self.bits, count)[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """Every document's id, start and token ids, holding some blocks at a time."""
        names, starts = self.index["doc_id"], self.index["start"].to_numpy()
        ends = np.append(starts[1:], self.n_ids)
        held, ids = 0, np.empty(0, np.uint32)
        for name, start, end in zip(names, starts.tolist(), ends.tolist()):
            if end > held + len(ids):
                held, ids = start, self.ids(start, min(self.n_ids, max(end, start + 16 * BLOCK)))
            yield name.as_py(), start, ids[start - held : end - held]


def _split(texts: pa.Array) -> pa.ListArray:
    """The pieces of each text between spaces before a visible character."""
    pieces = pc.split_pattern(texts, " ")
    others = np.flatnonzero(pc.match_substring_regex(texts, OTHER_SPACE))
    if not len(others):
        return pieces
    order = np.arange(len(texts))
    order[others] = len(texts) + np.arange(len(others))
    apart = pa.array(map(re.compile(r" (?=\S)").split, texts.take(pa.array(others)).to_pylist()), pieces.type)
    return pa.concat_arrays([pieces, apart]).take(pa.array(order))


def _without_stops(piece: str) -> str:
    """A piece up to the stops and commas after its last letter, which are a word of their own to the tokenizer."""
    word = piece.rstrip(",.")
    return word if word[-1:].isalnum() and word[-1].isascii() else piece


class PieceEncoder:
    """The library's ids of whole texts, asking it once for pieces that return.

    The tokenizer's own splitting always begins a new word at a space before
    a visible character, and at stops after a letter, so the ids of such pieces
    put together are those of the text. Texts that hold a special token's name are left to the library whole.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._special = [token.content for token in self._library.get_added_tokens_decoder().values()]
        self._known = Remembered[bytes](REMEMBERED)

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Each piece's ids as little-endian unsigned 32-bit numbers."""
        # what follows no space is marked by a line break; all others follow a space and begin with a visible character
        words = list(map(_without_stops, pieces))
        stops = [f"\n{piece[len(word) :]}" for piece, word in zip(pieces, words)]
        new = self._known.lacking({*words, *stops})
        asked = [part[1:] if part[:1] == "\n" else f" {part}" for part in new]
        for part, found in zip(new, self._library.encode_batch_fast(asked, add_special_tokens=False)):
            self._known.answers[part] = np.array(found.ids, "<u4").tobytes()
        known = self._known.answers
        return [known[word] + known[stop] for word, stop in zip(words, stops)]

    def encode(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """Each text's ids as little-endian unsigned 32-bit numbers, ``end`` after them. A null text is empty."""
        texts = pc.fill_null(texts, "")
        pieces = _split(pc.binary_join_element_wise("\n", texts, ""))
        words = pieces.flatten().dictionary_encode()
        answers = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, answers)]) // 4
        ids_of = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(answers), "<u4")))
        # the ids up to each word, and from them those up to each text's last word
        upto = np.cumsum(np.append(0, np.diff(ends)[words.indices.to_numpy()]))
        stops = upto[np.cumsum(pc.list_value_length(pieces).to_numpy())]
        ids = np.insert(ids_of.take(words.indices).flatten().to_numpy(), stops, end)
        encoded = np.split(ids, stops[:-1] + np.arange(1, len(stops)))
        for name in self._special:
            for row in np.flatnonzero(pc.match_substring(texts, name)).tolist():
                encoded[row] = np.array([*self._library.encode(texts[row].as_py(), add_special_tokens=False).ids, end], "<u4")
        return encoded


@cache
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def write_token_files(docs: DataFrame, definition: str, end_token: int) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files in ascending order of doc_id.

    Returns one row per file: ``path, n_ids, start``, the last being the number
    of ids in the files before it. A null or empty text holds only its end token;
    rows without doc_id come first. An empty table gives no file.
    """
    spark = docs.sparkSession
    folder = storage.new_folder(spark, "tokens")
    bits = max(Tokenizer.from_str(definition).get_vocab_size() - 1, end_token, 1).bit_length()
    kind = pa.string() if docs.schema["doc_id"].dataType.simpleString() == "string" else pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, lengths, waiting = [], [], []
        path, out = "", None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                path, out = storage.create(folder, ".tokens")
            for k in range(0, batch.num_rows, TEXTS):
                part = batch.slice(k, TEXTS)
                encoded = _encoder(definition).encode(part.column(1), end_token)
                names.append(part.column(0).cast(kind))
                lengths += map(len, encoded)
                ids = np.concatenate([*waiting, *encoded])
                full = len(ids) - len(ids) % BLOCK
                out.write(pack(ids[:full], bits))
                waiting = [ids[full:]]
        if out is None:
            return
        out.write(pack(np.concatenate(waiting), bits))
        n_ids = sum(lengths)
        starts = np.cumsum([0, *lengths[:-1]])
        schema = pa.schema([("doc_id", kind), ("start", pa.int64())], metadata={"bits": str(bits), "n_ids": str(n_ids)})
        index = pa.BufferOutputStream()
        with pa.ipc.new_stream(index, schema) as stream:
            stream.write_table(pa.table([pa.chunked_array(names), pa.array(starts, pa.int64())], schema=schema))
        packed = index.getvalue()
        out.write(packed)
        out.write(len(packed).to_bytes(8, "little"))
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path], "n_ids": [n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(run, "part long, path string, n_ids long").checkpoint()
    sizes = sorted(files.collect())  # one row for each file
    starts = np.cumsum([0, *(row.n_ids for row in sizes)]).tolist()
    known = spark.createDataFrame([(row.path, start) for row, start in zip(sizes, starts)], "path string, start long")
    return files.join(F.broadcast(known), "path").select("path", "n_ids", "start")


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files, in tasks of one file each.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            found = [(name, row["start"] + at, len(ids), zlib.crc32(ids.tobytes())) for name, at, ids in TokenFile(row["path"]).documents()]
            columns = dict(zip(("doc_id", "start", "n_tokens", "ids_crc32"), map(list, zip(*found))))
            yield pa.RecordBatch.from_pydict(columns)

    return files.select("path", "start").mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
