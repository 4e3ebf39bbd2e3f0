"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into words by the byte-level split pattern and every distinct
word is merged once per Python worker.  A short word keeps two small contiguous lists:
where its parts start and the merge rank of each pair of neighbours.
The lowest rank is found by scanning, its boundary is deleted, and only the
two neighbouring ranks are looked up again.  For the few very long words a heap
finds the next merge instead, in the same order, so that a text without spaces
takes no quadratic time.

Defined results: a null or empty text has no tokens and decodes to the empty
text.  Special tokens that are spelled out in a text are encoded as themselves.
Ids that cut a character decode to U+FFFD.  Rows that repeat are encoded alike.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import WORKER_ROWS, map_arrow

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Up to this character the same pattern is also built for the faster ``re`` module.
LAST_LATIN = 0x24F
SHORT_WORD = 200
CACHED_WORDS = 1_000_000
# Token ids take this many bits where they are packed with others into one number.
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the rest take the letters from
    U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Merge ranks, ids and bytes of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        file = json.loads(tokenizer_json)
        self.letters = byte_letters()
        self.ids: dict[str, int] = file["model"]["vocab"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        # For each left part: by the id of the right one, the rank of the merge with the id of the result.
        merges: list[dict[int, int]] = [{} for _ in range(max(self.ids.values()) + 1)]
        for (left, right), rank in self.ranks.items():
            merges[self.ids[left]][self.ids[right]] = rank << ID_BITS | self.ids[left + right]
        self.merge_with = [found.get for found in merges]
        self.byte_ids = [self.ids[letter] for letter in self.letters]
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        byte_of = {letter: b for b, letter in enumerate(self.letters)}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in self.ids.items():
            if token not in self.special:
                self.bytes[i] = bytes(byte_of[letter] for letter in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()

    def word_ids(self, word: str) -> list[int]:
        spelled = word.encode("utf-8", "replace")
        if len(spelled) <= SHORT_WORD:
            return self._merge_short(spelled)
        return [self.ids[p] for p in self._merge_long("".join([self.letters[b] for b in spelled]))]

    def _merge_short(self, word: bytes) -> list[int]:
        merge_with = self.merge_with
        starts = list(range(len(word)))
        token = [self.byte_ids[b] for b in word]  # of the part that starts there
        ranks = [merge_with[left](right, NO_MERGE) for left, right in zip(token, token[1:])]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            at = ranks.index(lowest)
            del starts[at + 1], ranks[at]
            merged = token[starts[at]] = lowest & ID_MASK
            if at:
                ranks[at - 1] = merge_with[token[starts[at - 1]]](merged, NO_MERGE)
            if at < len(ranks):
                ranks[at] = merge_with[merged](token[starts[at + 1]], NO_MERGE)
        return [token[s] for s in starts]

    def _merge_long(self, word: str) -> list[str]:
        size = len(word)
        ends = list(range(1, size + 1))  # of the part that starts here; 0 once it is merged away
        before = list(range(-1, size))
        waiting = [(rank, i, 1, 1) for i, pair in enumerate(zip(word, word[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(waiting)

        def push(left: int) -> None:
            middle = ends[left]
            if middle < size and (rank := self.ranks.get((word[left:middle], word[middle : ends[middle]]))) is not None:
                heapq.heappush(waiting, (rank, left, middle - left, ends[middle] - middle))

        while waiting:
            _, left, own, other = heapq.heappop(waiting)
            middle = left + own
            if ends[left] != middle or ends[middle] != middle + other:
                continue  # one of the two parts has changed since
            ends[left], ends[middle] = middle + other, 0
            before[ends[left]] = left
            push(left)
            if left:
                push(before[left])
        parts, at = [], 0
        while at < size:
            parts.append(word[at : ends[at]])
            at = ends[at]
        return parts


def splitter() -> Callable[[str], list[str]]:
    """A function that cuts a text into the words that are merged on their own."""

    def kind(letter: str) -> str:
        return "".join(re.escape(c) for c in map(chr, range(LAST_LATIN + 1)) if unicodedata.category(c)[0] == letter)

    latin = re.compile(SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^\\s{kind('L')}{kind('N')}]").replace(r"\p{L}", f"[{kind('L')}]").replace(r"\p{N}", f"[{kind('N')}]")).findall
    beyond = re.compile(f"[^\x00-{chr(LAST_LATIN)}]").search
    every = regex.compile(SPLIT_PATTERN).findall
    return lambda text: every(text) if beyond(text) else latin(text)


class MergedWords(dict):
    """The ids of each word as bytes; a word is merged when it is first looked up."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.vocabulary.word_ids(word)).tobytes()
        if len(word) <= SHORT_WORD:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """A function from text to its ids, as bytes of 32-bit numbers."""
    words = splitter()
    ids_of = MergedWords(vocabulary).__getitem__
    special = {token: array("i", [i]).tobytes() for token, i in vocabulary.special.items()}
    if not special:
        return lambda text: b"".join(map(ids_of, words(text)))
    cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split

    def encode(text: str) -> bytes:
        if not any(token in text for token in special):
            return b"".join(map(ids_of, words(text)))
        return b"".join([special[piece] if piece in special else b"".join(map(ids_of, words(piece))) for piece in cut(text)])

    return encode


def _shared(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """The tokenizer file for the tasks, in a dictionary.

    A Python worker keeps that dictionary from task to task, so what a task
    adds to it (the words merged so far) serves the next ones too.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast({"file": file.read()})


def _tools(shared: Broadcast) -> tuple[Callable[[str], bytes], Callable[[int], bytes]]:
    """The worker's encoder and its function from id to bytes."""
    if "tools" not in shared.value:
        vocabulary = Vocabulary(shared.value["file"])
        shared.value["tools"] = encoder(vocabulary), vocabulary.bytes.__getitem__
    return shared.value["tools"]


def _decoded(ids: list[int], spelled: Callable[[int], bytes]) -> str:
    return b"".join(map(spelled, ids)).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of the whole text.

    With ``decode`` the ids are decoded again in the same pass, to ``decoded``.
    ``tokenizer_file`` is read once, where this is called, and sent to the tasks.
    """
    shared = _shared(docs, tokenizer_file)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, spelled = _tools(shared)
        for whole in batches:
            for start in range(0, whole.num_rows, WORKER_ROWS):
                batch = whole.slice(start, WORKER_ROWS)
                found = [encode(text or "") for text in batch.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = np.frombuffer(b"".join(found), dtype=np.int32)
                columns = {id_col: batch.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))}
                if decode:
                    columns["decoded"] = pa.array([_decoded(ids[a:b].tolist(), spelled) for a, b in zip(ends, ends[1:])], pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return map_arrow(docs.select(id_col, text_col), run, f"`{id_col}` {id_type}, ids array<int>" + (", decoded string" if decode else ""))


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """The encoded rows with ``decoded``, the text that their ids stand for."""
    shared = _shared(encoded, tokenizer_file)
    id_type = encoded.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, spelled = _tools(shared)
        for whole in batches:
            for start in range(0, whole.num_rows, WORKER_ROWS):
                batch = whole.slice(start, WORKER_ROWS)
                texts = [_decoded(ids or (), spelled) for ids in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[id_col, "ids", "decoded"])

    return map_arrow(encoded.select(id_col, "ids"), run, f"`{id_col}` {id_type}, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per row."""
    return encode_texts(docs, tokenizer_file, id_col, text_col, decode=True).select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
