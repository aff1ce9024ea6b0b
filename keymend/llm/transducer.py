"""A piece tokenizer compiled to a finite-state transducer that only counts tokens.

Byte-pair merging joins neighbouring pieces in a fixed order of priority.  Two facts make
it a finite-state job:

* the encoding of a text, cut after any of its tokens, is the encoding of that prefix, and a
  sequence of tokens is an encoding exactly if each adjacent pair is (``encode(a + b) == [a, b]``);
* no merge spans two characters that stand side by side in no piece.

So after each character, the future depends only on the piece prefixes that are still open,
with the token before each.  That is a state.  Reading a character leads to one next state and
changes the number of tokens by a fixed amount, which annotates the transition.

States are compiled on first use and kept in a table, so that thousands of chunks of text
advance together, one character per numpy step.
"""

from __future__ import annotations

import heapq

import numpy as np

SPACE = "▁"  # what pieces have for a space
START = 0
CHUNK = 256
MIX = 0x9E3779B97F4A7  # odd; keeps the product of a state and a character within 64 bits
#: Symbols for all characters without a piece, by their number of UTF-8 bytes.  No character equals one.
NO_PIECE = {n: f"no piece, bytes: {n}" for n in range(1, 5)}
BYTES = {symbol: n for n, symbol in NO_PIECE.items()}


class CountingTransducer:
    """Counts the tokens of texts whose pieces and priorities are given.

    ``priority`` maps each piece to its merge priority (higher merges first).  A character
    that is no piece falls back to one token per UTF-8 byte.
    """

    def __init__(self, priority: dict[str, float], max_states: int = 1 << 18):
        self.priority = priority
        self.max_states = max_states
        self.beside = {p[i : i + 2] for p in priority for i in range(len(p) - 1)}
        self.prefixes = {p[:i] for p in priority for i in range(1, len(p))}
        self.whole: dict[str, bool] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start with empty tables; the next texts compile what they need again."""
        self.symbols: list[str] = [""]
        self.columns: dict[str, int] = {}
        self.code_class = np.zeros(0x110000, np.uint16)  # 0: not seen yet
        self.joins = np.zeros((1, 1), bool)
        self.states: list[tuple] = [(("", "", 0),)]
        self.ids: dict[tuple, int] = {self.states[0]: START}
        self.parts: dict[tuple, tuple] = {}
        self.size = 0
        self.resize(1 << 16)

    def resize(self, slots: int) -> None:
        """Move the transitions to a hash table of ``slots`` entries, a power of two."""
        old = (self.keys, self.after, self.change) if self.size else None
        self.keys = np.full(slots, -1, np.int64)
        self.after = np.zeros(slots, np.int32)
        self.change = np.zeros(slots, np.int32)
        if old:
            for i in np.flatnonzero(old[0] >= 0):
                self.put(int(old[0][i]), old[1][i], old[2][i])

    def put(self, key: int, after: int, change: int) -> None:
        """Store one transition at the first free slot."""
        mask = len(self.keys) - 1
        slot = (key * MIX >> 20) & mask
        while self.keys[slot] >= 0:
            slot = (slot + 1) & mask
        self.keys[slot], self.after[slot], self.change[slot] = key, after, change

    def encode(self, text: str) -> list[str]:
        """Plain merging: best priority first, then leftmost."""
        parts = list(text)
        right = list(range(1, len(parts) + 1))
        left = list(range(-1, len(parts) - 1))
        heap = []

        def offer(i: int) -> None:
            j = right[i]
            if i >= 0 and j < len(parts) and (p := self.priority.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (-p, i, len(parts[i] + parts[j])))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, n = heapq.heappop(heap)
            j = right[i]
            if not parts[i] or j >= len(parts) or len(parts[i]) + len(parts[j]) != n:
                continue
            parts[i] += parts[j]
            parts[j] = ""
            right[i] = right[j]
            if right[j] < len(parts):
                left[right[j]] = i
            if left[i] >= 0:
                offer(left[i])
            offer(i)
        return [p for p in parts if p]

    def follows(self, last: str, token: str) -> bool:
        """Whether ``token`` can be the next token after ``last`` ('' at a boundary)."""
        if token not in self.whole:
            self.whole[token] = self.encode(token) == [token]
        if not self.whole[token]:
            return False
        if not last or last[-1] + token[0] not in self.beside:
            return True
        key = (last, token)
        if key not in self.pairs:
            self.pairs[key] = self.encode(last + token) == [last, token]
        return self.pairs[key]

    def step(self, state: tuple, char: str) -> tuple[tuple, int]:
        """The state after ``char`` and the change in the number of tokens."""
        if char in BYTES:
            return self.states[START], BYTES[char]
        last = state[-1][1]
        if last and last[-1] + char not in self.beside:
            state = self.states[START]
        still_open, found = [], None
        for prefix, before, count in state:
            piece = prefix + char
            if found is None and piece in self.priority and self.follows(before, piece):
                found = (piece, count + 1)
            if piece in self.prefixes:
                still_open.append((piece, before, count))
        token, change = found
        share = self.parts.setdefault
        rest = [(p, b, c - change) for p, b, c in still_open] + [("", token, 0)]
        return tuple(share(x, x) for x in rest), change

    def classes(self, codes: np.ndarray) -> np.ndarray:
        """A small number for each code point.  Characters without a piece share one per length."""
        out = self.code_class[codes]
        if not out.all():
            for code in np.unique(codes[out == 0]).tolist():
                char = chr(code)
                if char not in self.priority:
                    char = NO_PIECE[len(char.encode("utf-8", "surrogatepass"))]
                if char not in self.columns:
                    self.columns[char] = len(self.symbols)
                    self.symbols.append(char)
                self.code_class[code] = self.columns[char]
            self.joins = np.array([[a + b in self.beside for b in self.symbols] for a in self.symbols])
            out = self.code_class[codes]
        return out

    def compile(self, keys: np.ndarray) -> None:
        """Add the transitions for these pairs of state and character."""
        for key in np.unique(keys).tolist():
            state, column = key >> 16, key & 0xFFFF
            after, change = self.step(self.states[state], self.symbols[column])
            if after not in self.ids:
                self.ids[after] = len(self.states)
                self.states.append(after)
            self.size += 1
            if 2 * self.size > len(self.keys):
                self.resize(2 * len(self.keys))
            self.put(key, self.ids[after], change)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slots of transitions; compiles those that are missing."""
        mask = len(self.keys) - 1
        slot = (keys * MIX >> 20) & mask
        open_ = np.flatnonzero(self.keys[slot] != keys)
        while len(open_):
            if (self.keys[slot[open_]] < 0).any():
                self.compile(keys[open_[self.keys[slot[open_]] < 0]])
                return self.find(keys)
            slot[open_] = (slot[open_] + 1) & mask
            open_ = open_[self.keys[slot[open_]] != keys[open_]]
        return slot

    def run(self, columns: np.ndarray, begin: np.ndarray, end: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read ``columns[begin:end]`` of each chunk from its state; the last states and the tokens."""
        order = np.argsort(begin - end, kind="stable")
        at, length = begin[order], (end - begin)[order]
        now, tokens = state[order].astype(np.int64), np.zeros(len(order), np.int64)
        active = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
        for i, n in enumerate(active):
            slot = self.find(now[:n] << 16 | columns[at[:n] + i])
            now[:n] = self.after[slot]
            tokens[:n] += self.change[slot]
        last, total = np.empty_like(now), np.empty_like(tokens)
        last[order], total[order] = now, tokens
        return last, total

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, in which ``SPACE`` stands for spaces.

        Texts are cut into chunks.  What a chunk does is a map from the state before it to the
        state after it and a count.  From the first place where no merge can reach across, the
        map is constant, so that part runs for all chunks at once.  The maps are then composed
        in order: the part before that place runs from the state that the chunks before give.
        """
        if len(self.states) > self.max_states:
            self.forget()
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        columns = self.classes(codes).astype(np.int64)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        chunks = -(-lengths // CHUNK)
        owner = np.repeat(np.arange(len(texts)), chunks)
        first = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        text_end = np.cumsum(lengths)
        begin = (text_end - lengths)[owner] + first * CHUNK
        end = np.minimum(begin + CHUNK, text_end[owner])

        cut = np.ones(len(columns) + 1, bool)
        cut[1:-1] = ~self.joins[columns[:-1], columns[1:]]
        cut[text_end - lengths] = True
        places = np.flatnonzero(cut)
        constant = np.minimum(places[np.searchsorted(places, begin)], end)  # where the map becomes constant

        state, tokens = self.run(columns, constant, end, np.zeros(len(owner), np.int64))
        known = constant < end
        todo = np.flatnonzero(constant > begin)
        while len(todo):
            ready = known[todo - 1]
            now, todo = todo[ready], todo[~ready]
            after, more = self.run(columns, begin[now], constant[now], state[now - 1])
            tokens[now] += more
            state[now] = np.where(known[now], state[now], after)
            known[now] = True
        return np.bincount(owner, tokens, len(texts)).astype(np.int64)
