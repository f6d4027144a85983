"""Byte-pair encoding of whole corpora that encodes shared word beginnings once.

New words form a trie, held as the sorted words and the depths at which they
branch off. It is walked depth first, and each node keeps only the last token of
the encoding of the letters so far: the encoding of a word is read backwards
from these last tokens. Which token ends a prefix is
decided by the merge rules alone. A token fits after another if merging would
leave the border between them untouched, and exactly one token that ends the
prefix fits after the encoding of what stands before it.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from lanevault.llm.words import Remembered

#: Words inserted into one trie, and parts of text remembered by a task; both bound memory, not results.
TRIE_WORDS = 20_000
REMEMBERED = 600_000
#: Texts encoded at once.
TEXTS = 2000


class _Fits(dict):
    """Answers to ``ask(left, right)``, each worked out once until the memory is full."""

    def __init__(self, ask: Callable[[str, str], bool]):
        self._ask = ask

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) > REMEMBERED:
            self.clear()
        self[pair] = answer = self._ask(*pair)
        return answer


class TrieEncoder:
    """Encodes like the BPE tokenizer of a ``tokenizers`` JSON definition whose words are split at white space."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        parsed = json.loads(definition)
        library = Tokenizer.from_str(definition)
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        model = parsed["model"]
        self._suffix = model["end_of_word_suffix"] or ""
        # ids are kept as the bytes of little-endian 32-bit numbers, which are put together much faster than numbers
        self._ids = {token: number.to_bytes(4, "little") for token, number in model["vocab"].items()}
        self._beginnings = {token[:size] for token in self._ids for size in range(1, len(token) + 1)}
        self._made: dict[str, int] = {}
        self._parts: dict[str, tuple[str, str]] = {}
        self._merges: dict[tuple[str, str], int] = {}
        for rank, (left, right) in enumerate(map(tuple, model["merges"])):
            self._merges[left, right] = rank
            if self._made.setdefault(left + right, rank) == rank:
                self._parts[left + right] = (left, right)
        self._special = {token["content"]: token["id"].to_bytes(4, "little") for token in parsed["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._known = Remembered[bytes](remembered)
        self._fits = _Fits(self._border_stays)
        names = {int.from_bytes(number, "little"): token for token, number in chain(self._ids.items(), self._special.items())}
        self.tokens = [names.get(n, "") for n in range(max(names) + 1)]

    def _border_stays(self, left: str, right: str) -> bool:
        """Whether merging the letters of both tokens gives these two tokens again.

        The merges that made the tokens are undone from the last to the first.
        A merge across the border that ranks before the one just undone would
        have come first.
        """
        before = len(self._merges)
        while True:
            if self._merges.get((left, right), before) < before:
                return False
            made_left, made_right = self._made.get(left, -1), self._made.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, self._parts[left][1]
            else:  # of two equal merges the left one comes first
                before, right = made_right + 1, self._parts[right][0]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each distinct word.

        Words in ascending order are the leaves of their trie as a depth-first walk
        meets them, so the path to a word is kept and cut back to where the next one
        branches off. ``ends`` holds the last token of every prefix on the path and
        ``firsts`` the first place at which a token could begin that goes on there.
        """
        ids, fits, beginnings, mark = self._ids, self._fits, self._beginnings, self._suffix
        found: dict[str, bytes] = {}
        ends, firsts, before = [""], [0], ""
        for word in sorted(words):
            size = len(word)
            branch = 0
            for old, new in zip(before, word):
                if old != new:
                    break
                branch += 1
            del ends[branch + 1 :], firsts[branch + 1 :]
            first = firsts[-1]
            for stop in range(len(ends), size):
                while first < stop and word[first:stop] not in beginnings:
                    first += 1
                firsts.append(first)
                for start in range(first, stop):
                    token = word[start:stop]
                    if token in ids and (not start or fits[ends[start], token]):
                        ends.append(token)
                        break
                else:
                    ends.append("")  # a letter that the vocabulary lacks
            before = word

            # the very last token also carries the word's end mark; the others are read backwards from it
            numbers, at = [], size
            for start in range(first, size):
                token = word[start:] + mark
                if token in ids and (not start or fits[ends[start], token]):
                    numbers.append(ids[token])
                    at = start
                    break
            else:
                at -= 1
            while at > 0:
                token = ends[at]
                if token:
                    numbers.append(ids[token])
                at -= len(token) or 1
            found[word] = b"".join(reversed(numbers))
        return found

    def _words(self, part: str) -> Iterator[str | bytes]:
        """The words of one part of a text, and the ids of special tokens in it."""
        for stretch in self._special_pattern.split(part) if self._special_pattern else [part]:
            if stretch in self._special:
                yield self._special[stretch]
            elif stretch:
                yield from (word for word, _ in self._split(self._normalize(stretch)))

    def _words_of_all(self, parts: list[str]) -> dict[str, list[str | bytes]]:
        """The words of each part. Parts without white space or special tokens are split in one call, joined by spaces."""
        plain, words = [], {}
        for part in parts:
            if part.isprintable() and part and not (self._special_pattern and self._special_pattern.search(part)):
                plain.append(part)
            else:
                words[part] = list(self._words(part))
        joined = self._normalize(" ".join(plain))
        found = iter([*self._split(joined), ("", (len(joined) + 1, 0))])
        word, (start, _) = next(found)
        end = -1
        for part, normal in zip(plain, joined.split(" ")):
            end += len(normal) + 1
            own = words[part] = []
            while start < end:
                own.append(word)
                word, (start, _) = next(found)
        return words

    def _learn(self, parts: list[str]) -> None:
        known, ordered = self._known.answers, sorted(parts)
        for k in range(0, len(ordered), TRIE_WORDS):
            split = self._words_of_all(ordered[k : k + TRIE_WORDS])
            encoded = self.encode_words({word for words in split.values() for word in words if isinstance(word, str)})
            for part, words in split.items():
                if len(words) == 1 and isinstance(words[0], str):
                    known[part] = encoded[words[0]]
                else:
                    known[part] = b"".join([w if isinstance(w, bytes) else encoded[w] for w in words])

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        unknown = self._known.lacking(set(chain.from_iterable(split)))
        collecting = gc.isenabled()
        gc.disable()  # the many new tuples hold no cycles, and looking for some takes long
        try:
            self._learn(unknown)
        finally:
            if collecting:
                gc.enable()
        lookup = self._known.answers.__getitem__
        return [np.frombuffer(b"".join(map(lookup, parts)), "<i4") for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by single spaces, word ends marked as in the vocabulary."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def decoded(ids: str, definition: str) -> Column:
    """The text that the token ids in the column ``ids`` stand for; null for null."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TrieEncoder(definition)
        for arrays in batches:
            yield arrays.map(encoder.decode, na_action="ignore")

    return F.pandas_udf(run, "string")(ids)


def digests(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs(doc_id, text)``.

    The digests are those of the decimal ids joined by a space and of the text they
    decode to, so that two corpora can be compared without moving their ids. A
    null text is empty. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder(definition)
        digits = list(map(str, range(len(encoder.tokens))))
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS):
                part = batch.slice(k, TEXTS)
                encoded = encoder.encode_texts([text or "" for text in part.column(1).to_pylist()])
                joined = (" ".join(map(digits.__getitem__, ids.tolist())) for ids in encoded)
                columns = {
                    "doc_id": part.column(0),
                    "n_tokens": pa.array(map(len, encoded), pa.int64()),
                    "ids_sha256": pa.array(hashlib.sha256(text.encode()).hexdigest() for text in joined),
                    "decoded_sha256": pa.array(hashlib.sha256(encoder.decode(ids).encode()).hexdigest() for ids in encoded),
                }
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(docs: DataFrame, definition: str, texts: int = 500, remembered: int = 200_000) -> DataFrame:
    """``docs`` with ``token_ids array<int>``; a column of that name is replaced, all rows and columns else stay.

    A null or empty text gives an empty array. A worker encodes ``texts`` texts at once and
    keeps the ids of up to ``remembered`` parts; larger numbers are faster and take more memory.
    """
    kept = docs.drop("token_ids")
    column = next(n for n, name in enumerate(kept.columns) if name.lower() == "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder(definition, remembered)  # one for each task, so that no idle worker holds its memory
        for batch in batches:
            for k in range(0, batch.num_rows, texts):
                part = batch.slice(k, texts)
                encoded = encoder.encode_texts([text or "" for text in part.column(column).to_pylist()])
                offsets = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded), pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "token_ids"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))
