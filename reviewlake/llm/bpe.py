"""Byte-level BPE encoding and decoding of whole texts.

Encoding speculates and verifies. A greedy longest match proposes the tokens of
each distinct word. A tokenisation is what the merge rules give exactly when
every token stands on its own and no merge would have fired across any border
between neighbours, so numpy tests all borders of a block's new words at once,
and only words that fail are merged step by step. Texts are encoded where they
are read, without a shuffle; each task remembers words it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import text as T
from reviewlake.sources.tables import read_table

# How this family of vocabularies cuts text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Words a task remembers before it starts afresh; this bounds memory only.
REMEMBERED_WORDS = 200_000
# Bytes of text, or of token ids, that are taken apart at once; this bounds memory only.
BYTES_AT_ONCE = 500_000

# Words of more bytes are merged one by one with a heap, as steps over all words would be too many.
LONG_WORD = 64

_NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the vocabulary file: printable bytes are themselves, others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merge rules of a byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library.

    Inside, tokens are numbered by age: the 256 bytes first, then one token for
    each merge rule in order, so a token's number tells when it is formed.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters = _byte_letters()
        raw = {token: bytes(letters[c] for c in token) for token in parsed["model"]["vocab"]}
        number = {bytes([b]): b for b in range(256)}
        pairs = []
        for rule in parsed["model"]["merges"]:
            left, right = (raw[x] for x in (rule if isinstance(rule, list) else rule.split(" ")))
            pairs.append((number[left], number[right]))
            number.setdefault(left + right, 256 + len(pairs) - 1)
        self.rules = {pair: 256 + i for i, pair in reversed(list(enumerate(pairs)))}
        size = 256 + len(pairs)
        self.parts = np.zeros((size, 2), np.int64)
        self.parts[256:] = np.array(pairs, np.int64).reshape(-1, 2)
        keys = np.array([a * size + b for a, b in self.rules], np.int64)
        order = np.argsort(keys)
        self._keys, self._made = keys[order], np.array(list(self.rules.values()), np.int64)[order]
        self.ids = np.zeros(size, np.uint32)
        for token, content in raw.items():
            self.ids[number[content]] = parsed["model"]["vocab"][token]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.content = {parsed["model"]["vocab"][t]: b for t, b in raw.items()}
        self.content |= {i: t.encode() for t, i in self.special.items()}
        # A token that the rules never produce from its own bytes can't be proposed.
        self.proposed = {b: n for b, n in number.items() if self.merge(b) == [n]}
        self.tree = T.PrefixTree(self.proposed)

    def merge(self, word: bytes) -> list[int]:
        """Apply the merge rules to a word: the oldest rule first, leftmost where it fits twice."""
        tokens: list[int | None] = list(word)
        following, previous = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        waiting = [(made, i) for i in range(len(word) - 1) if (made := self.rules.get((word[i], word[i + 1])))]
        heapq.heapify(waiting)
        while waiting:
            made, at = heapq.heappop(waiting)
            after = following[at]
            if tokens[at] is None or after >= len(word) or self.rules.get((tokens[at], tokens[after])) != made:
                continue
            tokens[at], tokens[after] = made, None
            following[at] = after = following[after]
            if after < len(word):
                previous[after] = at
                if new := self.rules.get((made, tokens[after])):
                    heapq.heappush(waiting, (new, at))
            if (before := previous[at]) >= 0 and (new := self.rules.get((tokens[before], made))):
                heapq.heappush(waiting, (new, before))
        return [t for t in tokens if t is not None]

    def merge_all(self, data: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to many words at once, one merge per word and step.

        Takes bytes and their word numbers, gives tokens and theirs.
        """
        tokens = data.astype(np.int64)
        made = self._joined(tokens, owner, np.arange(len(tokens)))
        while len(tokens):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            oldest = np.repeat(np.minimum.reduceat(made, starts), np.diff(np.r_[starts, len(owner)]))
            at = np.flatnonzero((made == oldest) & (made < _NEVER))
            if not len(at):
                break
            at = at[np.r_[True, owner[at[1:]] != owner[at[:-1]]]]
            tokens[at] = made[at]
            stays = np.ones(len(tokens), bool)
            stays[at + 1] = False
            tokens, owner, made = tokens[stays], owner[stays], made[stays]
            at -= np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                made[changed] = self._joined(tokens, owner, changed)
        return tokens, owner

    def _joined(self, tokens: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The token that each one at ``at`` would form with its right neighbour in the word."""
        after = np.minimum(at + 1, len(tokens) - 1)
        found = self._made_of(tokens[at], tokens[after])
        return np.where((after > at) & (owner[at] == owner[after]), found, _NEVER)

    def _made_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return T.looked_up(self._keys, self._made, left * len(self.parts) + right, _NEVER)

    def propose_all(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match of many words at once, walking a prefix tree byte by byte.

        Takes the words' ranges in ``data``, gives tokens and their word numbers.
        """
        words, at = np.arange(len(starts)), starts
        tokens, owners = [starts[:0]], [starts[:0]]
        while len(words):
            best, stop = np.full(len(words), -1), at.copy()
            for reading, end, token in self.tree.prefixes(data, at, ends[words]):
                best[reading], stop[reading] = token, end
            tokens.append(best)
            owners.append(words)
            going = stop < ends[words]
            words, at = words[going], stop[going]
        tokens, owners = np.concatenate(tokens), np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        return tokens[order], owners[order]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tell for pairs of neighbouring tokens whether no merge fires across their border.

        Looks back in time: undo whichever border token is younger, and see at
        each moment whether a rule joins the two that touched before either was
        used up by its own token.
        """
        good = np.ones(len(left), bool)
        at = np.arange(len(left))
        left, right = left.astype(np.int64), right.astype(np.int64)
        left_used, right_used = np.full(len(left), _NEVER), np.full(len(left), _NEVER)
        while len(at):
            made = self._made_of(left, right)
            fires = (made < left_used) & (made <= right_used) & (made < _NEVER)
            good[at[fires]] = False
            going = ~fires & ((left >= 256) | (right >= 256))
            at, left, right, left_used, right_used = (x[going] for x in (at, left, right, left_used, right_used))
            undo = left > right
            left_used, right_used = np.where(undo, left, left_used), np.where(undo, right_used, right)
            left, right = np.where(undo, self.parts[left, 1], left), np.where(undo, right, self.parts[right, 0])
        return good

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes)
        short = np.flatnonzero(sizes <= LONG_WORD)
        tokens, owner = self.propose_all(data, ends[short] - sizes[short], ends[short])
        border = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = np.zeros(len(short), bool)
        wrong[owner[border[~self.compatible(tokens[border], tokens[border + 1])]]] = True
        out = [b""] * len(words)
        self._put(out, short, tokens[~wrong[owner]], owner[~wrong[owner]])
        inside = np.zeros(len(words), bool)
        inside[short[wrong]] = True
        self._put(out, np.arange(len(words)), *self.merge_all(
            data[np.repeat(inside, sizes)], np.repeat(np.flatnonzero(inside), sizes[inside])))
        for i in np.flatnonzero(sizes > LONG_WORD).tolist():
            out[i] = self.ids[self.merge(words[i])].astype("<u4").tobytes()
        return out

    def _put(self, out: list[bytes], names: np.ndarray, tokens: np.ndarray, owner: np.ndarray) -> None:
        encoded = self.ids[tokens].astype("<u4").tobytes()
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else owner
        ends = np.r_[starts[1:], len(owner)]
        for i, a, b in zip(names[owner[starts]].tolist(), (starts * 4).tolist(), (ends * 4).tolist(), strict=False):
            out[i] = encoded[a:b]


class Encoder:
    """Encodes texts and remembers the tokens of words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.markers = {t: np.array([i], "<u4").tobytes() for t, i in vocabulary.special.items()}
        marks = "|".join(regex.escape(t) for t in sorted(self.markers, key=len, reverse=True))
        self.split = regex.compile(f"({marks})").split if marks else lambda text: [text]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = []
        for text in texts:
            parts = self.split(text) if any(t in text for t in self.markers) else [text]
            cut.append([w for part in parts for w in ([part] if part in self.markers else WORDS.findall(part))])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.known.update(self.markers)
        new = list({w for words in cut for w in words}.difference(self.known))
        self.known.update(zip(new, self.vocabulary.encode_words([w.encode() for w in new]), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: rows of ``key`` and ``ids``, the token ids as little-endian 32-bit integers.

    Markers such as an end-of-text token are recognised in the text. A null or
    empty text has no ids. There is one row per input row whatever the keys are;
    other columns of ``docs`` are not returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]):
        encoder = Encoder(shared.value)
        for rows, data, offsets in T.blocks(batches, text, BYTES_AT_ONCE):
            ends, content = offsets.tolist(), data.tobytes()
            texts = [content[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]
            ids = pa.array(encoder.encode(texts), pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(key), ids], [key, "ids"])

    return T.map_batches(docs.select(key, text), run, T.keyed_schema(docs, key, "ids binary"))


def decode(encoded: DataFrame, vocabulary: Vocabulary, key: str = "doc_id") -> DataFrame:
    """Turn the ``ids`` of :func:`encode` back into text: rows of ``key``, ``ids`` and ``text``.

    Markers are written out. Bytes that are no UTF-8, as when a sequence was cut
    inside a character, become replacement characters.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]):
        content = shared.value.content
        for rows, data, offsets in T.blocks(batches, "ids", BYTES_AT_ONCE):
            tokens, ends = np.frombuffer(data.tobytes(), "<u4").tolist(), (offsets // 4).tolist()
            texts = [
                b"".join(map(content.__getitem__, tokens[a:b])).decode("utf-8", "replace")
                for a, b in zip(ends, ends[1:], strict=False)
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column(key), rows.column("ids"), pa.array(texts, pa.string())], [key, "ids", "text"]
            )

    return T.map_batches(encoded.select(key, "ids"), run, T.keyed_schema(encoded, key, "ids binary, text string"))


def default_vocabulary() -> Vocabulary:
    """The 50,257-token vocabulary in the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; per document the token count and digests of ids and decoded text."""
    vocabulary = default_vocabulary()
    back = decode(encode(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return back.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
