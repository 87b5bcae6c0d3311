"""Byte-pair encoding of whole texts with a vocabulary file whose words carry an end mark.

Texts are split into words, every distinct word of a batch is merged once, and the
ids are then laid out along the texts.  A word's adjacent pairs are the leaves of a
segment tree that holds (rank, position); its root is the leftmost pair of lowest
rank.  Merging that pair changes three leaves and their ancestors.  The trees of
many words are kept as rows of one array and merge side by side.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NONE = np.int64(2**62)
#: Words of up to this many bytes merge side by side; longer ones alone.
SIDE_BY_SIDE = 64
WORDS_AT_ONCE = 1 << 14
SLICE_BYTES = 4 << 20
PLACES_AT_ONCE = 1 << 19
#: Marks that often end a piece and form a word of their own.
ENDINGS = frozenset(".,;:!?")
#: How the vocabulary's splitter finds words; white space separates them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """Merges and ids of a tokenizer file (``model.type`` BPE, lower-cased words with an end mark)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.token = [""] * (1 + max([*ids.values(), *(t["id"] for t in file["added_tokens"])]))
        for text, i in ids.items():
            self.token[i] = text
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        for text, i in self.special.items():
            self.token[i] = text
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        characters = _byte_characters()
        self.inner = np.array([ids[c] for c in characters], np.int64)
        self.last = np.array([ids[c + end] for c in characters], np.int64)
        # a pair that is listed twice keeps its later rank
        ranked = {ids[a] << 20 | ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.merged = np.zeros(len(pairs) + 1, np.int64)
        for rank, new in ranked.values():
            self.merged[rank] = new
        self.pairs = np.array(sorted(ranked), np.int64)
        self.ranks = np.array([ranked[p][0] for p in self.pairs.tolist()], np.int64)
        self.ranked = ranked

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or NONE."""
        pair = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    def merge_many(self, symbols: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words in the rows of ``symbols`` (a power of two wide): (ids that remain, row by row; how many each)."""
        rows, width = symbols.shape
        bits = int(width).bit_length() - 1
        place = np.arange(width)
        after = np.tile(place + 1, (rows, 1))
        before = np.tile(place - 1, (rows, 1))
        tree = np.full((rows, 2 * width), NONE)
        ranks = self.rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, width: 2 * width - 1] = np.where((place[1:] < size[:, None]) & (ranks < NONE), ranks << bits | place[:-1], NONE)
        level = width
        while level > 1:
            tree[:, level // 2: level] = np.minimum(tree[:, level: 2 * level: 2], tree[:, level + 1: 2 * level: 2])
            level //= 2
        alive = place < size[:, None]
        tree_, symbols_, after_, before_, alive_ = (x.reshape(-1) for x in (tree, symbols, after, before, alive))
        row = np.arange(rows)
        while True:
            root = tree_[row * 2 * width + 1]
            row, root = row[root < NONE], root[root < NONE]
            if not len(row):
                break
            base, nodes = row * width, row * 2 * width
            at = root & (width - 1)
            gone = after_[base + at]
            following = after_[base + gone]
            symbols_[base + at] = new = self.merged[root >> bits]
            after_[base + at] = following
            alive_[base + gone] = False
            has_next, has_previous = following < size[row], before_[base + at] >= 0
            to = np.where(has_next, following, gone)
            before_[base + to] = at
            previous = np.where(has_previous, before_[base + at], at)
            right = self.rank(new, symbols_[base + to])
            left = self.rank(symbols_[base + previous], new)
            tree_[nodes + width + gone] = NONE
            tree_[nodes + width + previous] = np.where(has_previous & (left < NONE), left << bits | previous, NONE)
            tree_[nodes + width + at] = np.where(has_next & (right < NONE), right << bits | at, NONE)
            own = (gone + width, previous + width, at + width)
            for _ in range(bits):
                own = tuple(x >> 1 for x in own)
                for x in own:
                    child = nodes + 2 * x
                    tree_[nodes + x] = np.minimum(tree_[child], tree_[child + 1])
        return symbols[alive], alive.sum(axis=1)

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one word of any length, with the tree in a list."""
        size, none = len(symbols), (1 << 60, 0)
        width = 1 << max(0, size - 1).bit_length()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))

        def leaf(i: int) -> tuple[int, int]:
            if i < 0 or after[i] >= size:
                return none
            found = self.ranked.get(symbols[i] << 20 | symbols[after[i]])
            return (found[0], i) if found else none

        tree = [none] * width + [leaf(i) for i in range(size)] + [none] * (width - size)
        for k in range(width - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        while width > 1 and tree[1] is not none and tree[1] != none:
            rank, i = tree[1]
            gone = after[i]
            symbols[i], symbols[gone], after[i] = int(self.merged[rank]), -1, after[gone]
            if after[i] < size:
                before[after[i]] = i
            for j, value in ((gone, none), (before[i], leaf(before[i])), (i, leaf(i))):
                if j >= 0:
                    k = j + width
                    tree[k] = value
                    while k > 1:
                        k >>= 1
                        tree[k] = min(tree[2 * k], tree[2 * k + 1])
        return [x for x in symbols if x >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and where each word's begin (one more at the end)."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        begin = np.concatenate([[0], np.cumsum(sizes)])
        symbols = self.inner[data]
        symbols[begin[1:] - 1] = self.last[data[begin[1:] - 1]]
        parts, order, counts = [], [], np.zeros(len(words), np.int64)
        low = 0
        for width in (2 ** k for k in range(1, SIDE_BY_SIDE.bit_length())):
            group = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            for at in range(0, len(group), WORDS_AT_ONCE):
                own = group[at: at + WORDS_AT_ONCE]
                cells = np.minimum(begin[own][:, None] + np.arange(width), len(symbols) - 1)
                ids, n = self.merge_many(symbols[cells], sizes[own])
                parts.append(ids)
                order.append(own)
                counts[own] = n
        for i in np.flatnonzero(sizes > SIDE_BY_SIDE).tolist():
            ids = self.merge_one(symbols[begin[i]: begin[i + 1]].tolist())
            parts.append(np.array(ids, np.int64))
            order.append(np.array([i]))
            counts[i] = len(ids)
        starts = np.concatenate([[0], np.cumsum(counts)])
        out = np.zeros(starts[-1], np.int64)
        if parts:
            own = np.concatenate(order)
            out[spans(starts[own], counts[own])] = np.concatenate(parts)
        return out, starts


def spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    ends = np.cumsum(size)
    return np.repeat(begin - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in the file at ``path``, read once per process."""
    return Vocabulary(path)


def _lower(text: str) -> str:
    """Composed form in lower case, each character by itself (a final sigma is no special case)."""
    text = unicodedata.normalize("NFC", text)
    return text.lower() if "Σ" not in text else "".join(c.lower() for c in text)


class Encoded:
    """Ids of some texts: distinct pieces between blanks, and the pieces of each text."""

    def __init__(self, own: Vocabulary, texts: pa.Array):
        texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), "\n", " ")
        lists = pc.split_pattern(texts, " ")
        pieces = lists.flatten().dictionary_encode()
        #: Piece of each place, and the first place of each text (one more at the end).
        self.places = pieces.indices.to_numpy(zero_copy_only=False)
        self.first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        index: dict[str, int] = {}
        found, sizes = [], []
        for piece in pieces.dictionary.to_numpy(zero_copy_only=False).tolist():
            low = piece.lower() if piece.isascii() else _lower(piece)
            if low.isalpha():
                found.append(index.setdefault(low, len(index)))
                sizes.append(1)
            elif low[-1:] in ENDINGS and low[:-1].isalpha():
                found.append(index.setdefault(low[:-1], len(index)))
                found.append(index.setdefault(low[-1], len(index)))
                sizes.append(2)
            else:
                before = len(found)
                found += self._words(own, piece, index)
                sizes.append(len(found) - before)
        names = [*index]
        plain = [i for i, w in enumerate(names) if w[0] != " "]
        ids, starts = own.encode_words([names[i] for i in plain])
        begin, count = np.zeros(len(names), np.int64), np.ones(len(names), np.int64)
        begin[plain], count[plain] = starts[:-1], np.diff(starts)
        special = [i for i, w in enumerate(names) if w[0] == " "]
        begin[special] = len(ids) + np.arange(len(special))
        ids = np.concatenate([ids, np.array([int(names[i][1:]) for i in special], np.int64)])
        found, sizes = np.array(found, np.int64), np.array(sizes, np.int64)
        #: Ids of all distinct pieces, how many each has, and where they begin.
        self.ids = ids[spans(begin[found], count[found])].astype(np.uint32)
        ends = np.concatenate([[0], np.cumsum(count[found])])
        at = np.concatenate([[0], np.cumsum(sizes)])
        self.size = ends[at[1:]] - ends[at[:-1]]
        self.begin = ends[at[:-1]]

    @staticmethod
    def _words(own: Vocabulary, piece: str, index: dict[str, int]) -> Iterable[int]:
        """Numbers of the words in a piece; a special token stays whole, named by a blank and its id."""
        parts = own.specials.split(piece) if own.specials and "<" in piece else [piece]
        for part in parts:
            if part in own.special:
                yield index.setdefault(f" {own.special[part]}", len(index))
                continue
            for word in WORDS.findall(_lower(part)):
                yield index.setdefault(word, len(index))

    def counts(self) -> np.ndarray:
        """How many ids each text has."""
        ends = np.concatenate([[0], np.cumsum(self.size[self.places])])
        return ends[self.first[1:]] - ends[self.first[:-1]]

    def ids_of_texts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, ids, where each text's ids begin) of runs of texts of bounded length."""
        text, texts = 0, len(self.first) - 1
        while text < texts:
            to = max(text + 1, int(np.searchsorted(self.first, self.first[text] + PLACES_AT_ONCE, "right")) - 1)
            places = self.places[self.first[text]: self.first[to]]
            ends = np.concatenate([[0], np.cumsum(self.size[places])])
            yield text, self.ids[spans(self.begin[places], self.size[places])], ends[self.first[text: to + 1] - self.first[text]]
            text = to

    def joined(self, names: list[str]) -> Iterator[str]:
        """Each text's ids written with ``names`` and joined by single spaces."""
        flat, at = [names[i] for i in self.ids.tolist()], self.begin.tolist()
        pieces = np.array([" ".join(flat[b: b + n]) for b, n in zip(at, self.size.tolist())], object)
        filled = self.size > 0
        for a, b in zip(self.first[:-1].tolist(), self.first[1:].tolist()):
            own = self.places[a:b]
            yield " ".join(pieces[own[filled[own]]].tolist())


def encoded_slices(texts: pa.Array, path: str) -> Iterator[tuple[int, Encoded]]:
    """(first row, ids) of runs of texts of some megabytes."""
    own = vocabulary(path)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + SLICE_BYTES, "right")))
        yield row, Encoded(own, texts.slice(row, to - row))
        pa.default_memory_pool().release_unused()
        row = to


def encoding_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; return its token count and SHA-256 digests of both results.

    ``ids_sha256`` is over the decimal ids and ``decoded_sha256`` over the decoded text,
    each joined by single spaces.  A null text counts as empty: no ids.  Special tokens
    written out in a text are taken as such.  Other columns are ignored.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        own = vocabulary(path)
        numbers = [str(i) for i in range(len(own.token))]
        for batch in batches:
            for row, found in encoded_slices(batch.column(1), path):
                n = len(found.first) - 1
                yield pa.record_batch([
                    batch.column(0).slice(row, n), pa.array(found.counts(), pa.int64()),
                    pa.array([sha256(x.encode()).hexdigest() for x in found.joined(numbers)], pa.string()),
                    pa.array([sha256(x.encode()).hexdigest() for x in found.joined(own.token)], pa.string())],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(digest, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col))


def token_ids(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids array<int>): the token ids of every text; null and empty texts have none."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in encoded_slices(batch.column(1), path):
                for text, ids, at in found.ids_of_texts():
                    yield pa.record_batch([batch.column(0).slice(row + text, len(at) - 1), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.view(np.int32)))], ["id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, "id long, ids array<int>").withColumnRenamed("id", id_col)
