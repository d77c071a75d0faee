"""Byte-pair encoding by speculation and checking.

Text is cut into chunks whose tokens do not depend on their neighbours, and each
distinct chunk is encoded once per worker.  A new word first gets its greedy
longest-match tokens; a vectorised test then asks of every adjacent pair whether
the merge rules would have crossed the boundary between them.  Words whose pairs all
hold keep the proposal, the few others are merged exactly.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import tiktoken
from tokenizers import Tokenizer

NEVER = np.int64(1) << 40
SHORT = 40
SPACE_BEFORE_TEXT = re.compile(r" (?=\S)")
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
EDGE_SPACE = re.compile(r"\A(?: \s|[^\S ]| ?\Z)|\s\Z")
ANY_SPACE = re.compile(r"\s")
# How byte-level tokenizers cut text into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class MergeRules:
    """Vocabulary and merge rules of a tokenizer file, as arrays indexed by token id."""

    def __init__(self, model: dict):
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        size = max(self.vocab.values()) + 1
        self.size = np.int64(size)
        self.left = np.full(size, -1, np.int64)
        self.right = np.full(size, -1, np.int64)
        self.rank = np.full(size, -1, np.int64)
        pairs = np.empty(len(model["merges"]), np.int64)
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            made, a, b = self.vocab[a + b], self.vocab[a], self.vocab[b]
            pairs[rank] = a * size + b
            self.merge_rank.setdefault((a, b), rank)
            if self.rank[made] < 0:
                self.left[made], self.right[made], self.rank[made] = a, b, rank
        self.pair_order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_order]
        self.merged = np.array([self.vocab[a + b] for a, b in
                                (m if isinstance(m, list) else m.split(" ") for m in model["merges"])])
        self.usable = self._usable()
        self.words = {text: i for text, i in self.vocab.items() if self.usable[i]}
        self.longest = max(map(len, self.words))

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_order[at], NEVER)

    def crossed(self, a: np.ndarray, b: np.ndarray, skip_whole: bool = False) -> np.ndarray:
        """For each pair of neighbouring tokens, whether a merge would join parts of both.

        The walk goes back in time: it undoes the later of the two last merges next
        to the boundary, and asks at every step whether the two parts that then
        touched would have merged before either was used up by its own token.
        ``skip_whole`` leaves out the merge of the two whole tokens.
        """
        found = np.zeros(len(a), bool)
        row, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        x_used, y_used = np.full(len(a), NEVER), np.full(len(a), NEVER)
        first = skip_whole
        while len(row):
            rank = self._pair_rank(x, y)
            hit = (rank < x_used) & (rank <= y_used) & (rank < NEVER)
            if first:
                hit[:], first = False, False
            found[row[hit]] = True
            born_x, born_y = self.rank[x], self.rank[y]
            go = ~hit & ((born_x >= 0) | (born_y >= 0))
            row, x, y, x_used, y_used = row[go], x[go], y[go], x_used[go], y_used[go]
            undo_x = born_x[go] > born_y[go]
            x_used = np.where(undo_x, self.rank[x], x_used)
            y_used = np.where(undo_x, y_used, self.rank[y])
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return found

    def _usable(self) -> np.ndarray:
        """Tokens that the merge rules really produce from their own text."""
        made = np.flatnonzero(self.rank >= 0)
        bad = np.zeros(len(self.rank), bool)
        bad[made] = self.crossed(self.left[made], self.right[made], skip_whole=True)
        for token in made[np.argsort(self.rank[made])]:
            bad[token] |= bad[self.left[token]] | bad[self.right[token]]
        return ~bad

    def propose(self, word: str) -> list[int]:
        """Greedy longest-match tokens of a word in the vocabulary's alphabet."""
        words, out, at, n = self.words, [], 0, len(word)
        inner = n - 1 if self.end else n
        while at < n:
            token = words.get(word[at:] + self.end) if n - at <= self.longest else None
            if token is None:
                stop = min(inner, at + self.longest)
                while (token := words.get(word[at:stop])) is None:
                    stop -= 1
                at = stop
            else:
                at = n
            out.append(token)
        return out

    def symbols(self, word: str) -> list[int]:
        return [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]

    def merge_long(self, word: str) -> list[int]:
        """Exact tokens of one long word, with a heap of the pairs that can merge."""
        parts = self.symbols(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i, p) for i, p in enumerate(zip(parts, parts[1:]))
                if (r := self.merge_rank.get(p)) is not None]
        heapify(heap)
        while heap:
            rank, i, pair = heappop(heap)
            j = after[i]
            if j >= len(parts) or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts):
                    pair = (parts[k], parts[after[k]])
                    if (r := self.merge_rank.get(pair)) is not None:
                        heappush(heap, (r, k, pair))
        return [p for p in parts if p >= 0]

    def merge(self, words: list[str]) -> list[list[int]]:
        """Exact tokens of many short words: every pass merges the leftmost pair of
        lowest rank in each word that still has one."""
        out: list[list[int]] = [[] for _ in words]
        parts = [self.symbols(w) for w in words]
        word = np.repeat(np.arange(len(words)), list(map(len, parts)))
        token = np.fromiter((t for p in parts for t in p), np.int64, len(word))
        while len(word):
            rank = np.full(len(word), NEVER)
            inside = np.flatnonzero(word[1:] == word[:-1])
            rank[inside] = self._pair_rank(token[inside], token[inside + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            done = np.repeat(lowest == NEVER, sizes)
            for at, size, w in zip(*(x[lowest == NEVER].tolist() for x in (starts, sizes, word[starts]))):
                out[w] = token[at:at + size].tolist()
            at = np.flatnonzero(~done & (rank == np.repeat(lowest, sizes)))
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
            token[at] = self.merged[rank[at]]
            keep = ~done
            keep[at + 1] = False
            word, token = word[keep], token[keep]
        return out

    def encode(self, words: list[str]) -> list[list[int]]:
        proposals = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposals), np.int64, len(words))
        flat = np.fromiter((t for p in proposals for t in p), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        failing = inside[self.crossed(pairs // self.size, pairs % self.size)[back]]
        failing = np.unique(word[failing]).tolist()
        short = [i for i in failing if len(words[i]) <= SHORT]
        for i, tokens in zip(short, self.merge([words[i] for i in short])):
            proposals[i] = tokens
        for i in set(failing).difference(short):
            proposals[i] = self.merge_long(words[i])
        return proposals


class ChunkTable(dict):
    """What is known of each chunk, filled for many new chunks at once.

    At most ``limit`` chunks are remembered; the table then starts afresh, so its
    memory stays bounded whatever the vocabulary of the corpus.
    """

    limit = 1_500_000

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        self.rules = MergeRules(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.spaced = self.tokenizer.normalizer is None  # a space belongs to the word after it

    def chunks(self, text: str) -> list[str]:
        """Keys of the text's chunks: a chunk without the space before it.  The first
        chunk of a text, which has none, gets a key that starts with a space."""
        if not self.spaced:
            return text.replace("\n", " ").split(" ")
        parts = SPACE_BEFORE_TEXT.split(text) if SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        parts[0] = " " + parts[0]
        return parts

    def texts(self, keys: list[str]) -> list[str]:
        return [k[1:] if k[:1] == " " else " " + k for k in keys] if self.spaced else keys

    def words(self, keys: list[str]) -> list[list[str]]:
        """The words of each chunk, as the tokenizer's own rules cut them."""
        texts = self.texts(keys)
        out: list[list[str]] = [[] for _ in keys]
        if self.spaced:
            plain = [i for i, t in enumerate(texts) if not EDGE_SPACE.search(t)]
            ends = np.cumsum([len(texts[i]) + 1 for i in plain]) - 1
            cuts = self._cut("\n".join([texts[i] for i in plain]))
        else:
            plain = [i for i, t in enumerate(texts) if not ANY_SPACE.search(t)]
            joined = self._normal(" ".join([texts[i] for i in plain]))
            ends = np.array([i for i, c in enumerate(joined) if c == " "] + [len(joined)])
            cuts = self._cut(joined)
        starts = np.fromiter((start for _, (start, _) in cuts), np.int64, len(cuts))
        at = np.searchsorted(ends, starts) if len(cuts) else starts
        for i, start_is_mark, (word, _) in zip(at.tolist(), (ends[at] == starts).tolist(), cuts):
            if not start_is_mark:
                out[plain[i]].append(word)
        for i in set(range(len(texts))).difference(plain):
            out[i] = [word for word, _ in self._cut(self._normal(texts[i]))]
        return out

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _cut(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def learn(self, keys: list[str]) -> None:
        """Store the value of each new chunk."""
        raise NotImplementedError

    def ensure(self, keys) -> None:
        keys = set(keys)
        new = [k for k in keys if k not in self]
        if new:
            if len(self) + len(new) > self.limit:
                self.clear()
                new = list(keys)
            for i in range(0, len(new), 20_000):
                self.learn(new[i:i + 20_000])

    def prepare(self, texts: list[str]) -> None:
        """Learns the new chunks of many texts together.  Texts with special strings are
        cut at those first, so their chunks are learned when they are read."""
        self.ensure(key for text in texts if not self.special_pattern.search(text) for key in self.chunks(text))


class TokenTable(ChunkTable):
    """Chunk to its token ids, as little-endian unsigned 32-bit integers."""

    def learn(self, keys: list[str]) -> None:
        words = self.words(keys)
        distinct = list({w for ws in words for w in ws})
        ids = {w: np.array(t, "<u4").tobytes() for w, t in zip(distinct, self.rules.encode(distinct))}
        for key, ws in zip(keys, words):
            self[key] = ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each whole text, special strings included."""
        out = []
        for text in texts:
            if self.special_pattern.search(text):
                parts = self.special_pattern.split(text)
                out.append(b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special
                                    else self._plain(p) for p in parts if p))
            else:
                out.append(self._plain(text))
        return out

    def _plain(self, text: str) -> bytes:
        keys = self.chunks(text)
        try:
            return b"".join([self[k] for k in keys])
        except KeyError:
            self.ensure(keys)
            return b"".join([self[k] for k in keys])


class LibraryTable(TokenTable):
    """The same ids for a byte-level file whose ids follow the order of its merges, from
    the tiktoken library: new chunks are encoded in one call, with a special token
    between them, which no merge crosses."""

    def __init__(self, path: str):
        super().__init__(path)
        if not self.spaced or (np.diff(self.rules.merged) <= 0).any():
            raise ValueError(f"{path} is not a byte-level vocabulary in the order of its merges")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte.__getitem__, text)): i for text, i in self.rules.vocab.items()
                 if text not in self.special}
        self.library = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks,
                                         special_tokens=self.special)

    def learn(self, keys: list[str]) -> None:
        mark, number = next(iter(self.special.items()))
        ids = self.library.encode_to_numpy(mark.join(self.texts(keys)), allowed_special={mark})
        cuts = (4 * np.flatnonzero(np.r_[ids, np.uint32(number)] == number)).tolist()
        data = ids.astype("<u4").tobytes()
        for key, start, end in zip(keys, [0, *(c + 4 for c in cuts)], cuts):
            self[key] = data[start:end]


@lru_cache(maxsize=2)
def token_table(path: str) -> TokenTable:
    """The worker's own table for a tokenizer file, kept between tasks."""
    return TokenTable(path)


@lru_cache(maxsize=2)
def library_table(path: str) -> LibraryTable:
    """The worker's own table of ids from the library, kept between tasks."""
    return LibraryTable(path)
