"""Byte-pair merges compiled into a deterministic automaton.

A merge list defines which token sequences are correct encodings. Each merge
(u, v) -> uv acts as a gadget on the automaton of the merges before it: where u
could be followed by v, an arc for uv appears and the v arc after u goes away.
``may_follow`` answers whether an arc survived all gadgets; by induction over the
merges a sequence is the encoding of its word exactly when every neighbouring pair
has such an arc.

Reading a word symbol by symbol needs only the open positions a longer token may
still start from. Interned as states, they give a plain transition table. Rows of
the table are made when first read and shared by all later words, so encoding is
one table lookup per byte. The table and the word memo are dropped when they reach
their stated size, which changes speed only.
"""

from __future__ import annotations

import json
import math

ROOT = 0
SYMBOLS = 512  # 256 bytes, and 256 bytes that end a word
NO_TOKEN = 0  # stands before the first token; others are stored as id + 1


def _place(node: int, last: int, behind: int) -> int:
    """An open position in one number: trie node, token before it, count behind it."""
    return (node << 20 | last) << 10 | behind + 512


def byte_characters() -> dict[str, int]:
    """The printable stand-in character of each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters
    from U+0100 on, in order.
    """
    plain = [b for b in range(256)
             if 0x21 <= b <= 0x7E or (0xA1 <= b <= 0xFF and b != 0xAD)]
    others = [b for b in range(256) if b not in set(plain)]
    return ({chr(b): b for b in plain}
            | {chr(256 + i): b for i, b in enumerate(others)})


class MergeAutomaton:
    """Deterministic encoder for one vocabulary and merge list.

    ``word_end`` is the suffix that marks tokens ending a word, if the vocabulary
    has one. With ``count_arcs`` every transition also carries how many tokens it
    adds to (or takes from) the encoding of the text read so far.
    """

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str | None = None,
                 count_arcs: bool = False, max_arcs: int = 500_000,
                 max_words: int = 500_000):
        self.count_arcs = count_arcs
        self.max_arcs, self.max_words = max_arcs, max_words
        self.labels: dict[int, bytes] = {}
        self.lengths: dict[int, int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[int, int] = {}
        self._pair_rank: dict[tuple[int, int], int] = {}
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        self._inner: set[int] = set()
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token = vocab[left + right]
            self._pair_rank[vocab[left], vocab[right]] = rank
            self._parts.setdefault(token, (vocab[left], vocab[right]))
            self._rank.setdefault(token, rank)
        self._fill_trie(vocab, word_end)
        self._follows: dict[int, bool] = {}
        self._words: dict = {}
        self._older_words: dict = {}
        self._reset()

    def _fill_trie(self, vocab: dict[str, int], word_end: str | None) -> None:
        to_byte = byte_characters()
        nodes = 1
        usable: dict[int, bool] = {}
        for text, token in sorted(vocab.items(), key=lambda x: self._rank.get(x[1], -1)):
            ends = bool(word_end) and text.endswith(word_end) and text != word_end
            body = text[:-len(word_end)] if ends else text
            if not body or any(c not in to_byte for c in body):
                continue
            label = bytes(to_byte[c] for c in body)
            self.labels[token] = label + b" " * ends
            self.lengths[token] = len(label)
            parts = self._parts.get(token)
            if parts is None:
                usable[token] = len(label) == 1
            else:
                usable[token] = (usable.get(parts[0], False) and usable.get(parts[1], False)
                                 and self.may_follow(*parts, before=self._rank[token]))
            if not usable[token]:
                continue
            node = ROOT
            for i, byte in enumerate(label):
                symbol = byte + 256 * (ends and i == len(label) - 1)
                self._inner.add(node)
                node_key = node * SYMBOLS + symbol
                if node_key not in self._children:
                    self._children[node_key] = nodes
                    nodes += 1
                node = self._children[node_key]
            self._token_at[node] = token

    def may_follow(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge ranked under ``before`` joins across the two tokens.

        Both tokens are taken apart again, latest merge first. A merge across the
        boundary happens if its two sides were there at its turn; in a tie the
        leftmost place goes first.
        """
        rank = self._rank
        left_until, right_until = before, before - 1
        while True:
            across = self._pair_rank.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            made_left, made_right = rank.get(left, -1), rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left, left_until = self._parts[left][1], made_left
            else:
                right, right_until = self._parts[right][0], made_right

    def _reset(self) -> None:
        """An empty table that only knows the start state."""
        start = (_place(ROOT, NO_TOKEN, 0),)
        self._state_of = {start: 0}
        self._open = [start]
        self._last = [-1]
        self._arcs: dict[int, int] = {}
        self._added: dict[int, int] = {}

    def _make_arc(self, state: int, symbol: int) -> int:
        """Add the transition that reads ``symbol`` in ``state``."""
        token, added, still_open = -1, 0, []
        for place in self._open[state]:
            node, last, behind = place >> 30, (place >> 10 & 0xFFFFF) - 1, (place & 1023) - 512
            child = self._children.get(node * SYMBOLS + symbol)
            if child is None:
                continue
            found = self._token_at.get(child, -1)
            if found >= 0 and token < 0:
                if last < 0:
                    fits = True
                else:
                    fits = self._follows.get(last << 20 | found)
                    if fits is None:
                        if len(self._follows) >= self.max_arcs:
                            self._follows.clear()
                        fits = self._follows[last << 20 | found] = self.may_follow(last, found)
                if fits:
                    token, added = found, behind + 1
            if child in self._inner:
                still_open.append((child, last + 1, behind))
        if token < 0:
            raise ValueError(f"the vocabulary has no token for byte {symbol % 256}")
        shift = added if self.count_arcs else 0
        key = (*(_place(n, t, b - shift) for n, t, b in still_open), _place(ROOT, token + 1, 0))
        target = self._state_of.setdefault(key, len(self._open))
        if target == len(self._open):
            self._open.append(key)
            self._last.append(token)
        arc = state * SYMBOLS + symbol
        self._arcs[arc] = target
        if self.count_arcs:
            self._added[arc] = added
        return target

    def _symbols(self, word: bytes, ends_word: bool) -> list[int]:
        symbols = list(word)
        if ends_word:
            symbols[-1] += 256
        return symbols

    def encode_word(self, word: bytes, ends_word: bool = False) -> tuple[int, ...]:
        """Token ids of one pre-split word."""
        if len(self._arcs) >= self.max_arcs:
            self._reset()
        arcs, last, state, tokens = self._arcs, self._last, 0, []
        for symbol in self._symbols(word, ends_word) if ends_word else word:
            target = arcs.get(state * SYMBOLS + symbol)
            state = self._make_arc(state, symbol) if target is None else target
            tokens.append(last[state])
        ids, at, lengths = [], len(tokens), self.lengths
        while at:
            token = tokens[at - 1]
            ids.append(token)
            at -= lengths[token]
        return tuple(ids[::-1])

    def count_word(self, word: bytes, ends_word: bool = False) -> int:
        """Number of tokens of one pre-split word: the sum over its transitions."""
        if len(self._arcs) >= self.max_arcs:
            self._reset()
        arcs, added, state, total = self._arcs, self._added, 0, 0
        for symbol in self._symbols(word, ends_word):
            arc = state * SYMBOLS + symbol
            target = arcs.get(arc)
            state = self._make_arc(state, symbol) if target is None else target
            total += added[arc]
        return total

    def recall(self, word: str):
        """A word's result from the older half of the memo, or None."""
        return self._older_words.get(word)

    def remember(self, word: str, value) -> None:
        """Keep a word's result. A full half replaces the older one, so that words in
        use stay."""
        if len(self._words) >= self.max_words // 2:
            self._older_words = self._words
            self._words = {}
        self._words[word] = value


def load_definition(definition: str) -> dict:
    """The parts of a tokenizer file (JSON text) that encoding needs."""
    data = json.loads(definition)
    model = data["model"]
    return {"vocab": model["vocab"], "merges": model["merges"],
            "word_end": model.get("end_of_word_suffix") or None,
            "added": {t["content"]: t["id"] for t in data.get("added_tokens", [])}}
