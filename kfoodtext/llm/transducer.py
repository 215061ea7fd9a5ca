"""A finite-state machine that counts the tokens of a byte-pair vocabulary.

Such a tokenizer splits a text into characters and merges neighbours, the best
ranked merge first. The tokens of a beginning of the text only change at its end
as the text goes on: a token may follow another if no merge crosses the border
between them when the two are merged on their own. The machine's state is what
decides the tokens to come: every place from which a token may still grow, which
tokens could follow there, and how many tokens lie between. Places with the same
prospects are one state, so a few thousand states cover ordinary text.

Each transition carries the change in the number of tokens. States are compiled
when a text first needs them, into one table of bytes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

SPACE = "▁"  # how the vocabulary writes a space
_NEVER = 1 << 30
_BIAS = 128  # counts are stored as bytes; a character changes the count by less than this
_NONE = -1  # the last token is no piece of the vocabulary, or there is none


def merge_steps(piece: str, ranks: dict[str, int]) -> list[tuple[int, int, int]] | None:
    """The merges that build ``piece``, as ``(rank, start, end)``; None if they end in more than one token."""
    cuts, steps = list(range(len(piece) + 1)), []
    while len(cuts) > 2:
        rank, at = min((ranks.get(piece[a:b], _NEVER), i) for i, (a, b) in enumerate(zip(cuts, cuts[2:])))
        if rank == _NEVER:
            return None
        steps.append((rank, cuts[at], cuts[at + 2]))
        del cuts[at + 1]
    return steps


class Followers:
    """Which tokens may follow which.

    Tokens are numbered in code point order, so those with a common beginning are neighbours.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        built = {piece: merge_steps(piece, ranks) for piece in ranks}
        self.pieces = sorted(piece for piece, steps in built.items() if steps is not None)
        self.number = {piece: i for i, piece in enumerate(self.pieces)}
        self.spans: dict[str, tuple[int, int]] = {}
        for i, piece in enumerate(self.pieces):
            for end in range(len(piece) + 1):
                first, _ = self.spans.get(piece[:end], (i, i))
                self.spans[piece[:end]] = (first, i + 1)
        # Parts at a token's end and at its start: when they appear, and when a merge inside the token takes them.
        self.ends: list[list[tuple[str, int, int]]] = []
        starts: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
        for i, piece in enumerate(self.pieces):
            time, first, last = 0, [(piece[0], 0)], [(piece[-1], 0)]
            for rank, start, end in built[piece]:
                time = max(time, rank)
                if start == 0:
                    first.append((piece[:end], time))
                if end == len(piece):
                    last.append((piece[start:], time))
            self.ends.append([(part, made, taken) for (part, made), (_, taken) in zip(last, [*last[1:], ("", _NEVER)])])
            for (part, made), (_, taken) in zip(first, [*first[1:], ("", _NEVER)]):
                starts[part].append((i, made, taken))
        self.starts = {part: np.array(rows) for part, rows in starts.items()}
        self.right_parts: dict[str, list[tuple[int, str]]] = defaultdict(list)
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                if piece[cut:] in self.starts:
                    self.right_parts[piece[:cut]].append((rank, piece[cut:]))
        self.crossings: dict[str, np.ndarray] = {}
        self.rows: dict[int, np.ndarray] = {_NONE: np.ones(len(self.pieces), dtype=bool)}

    def _crossings(self, part: str) -> np.ndarray:
        """Merges of ``part`` with the start of a next token: ``token, earliest time, when the start is taken``."""
        if part not in self.crossings:
            found = [np.zeros((0, 3), dtype=np.int64)]
            for rank, right in self.right_parts.get(part, ()):
                rows = self.starts[right].copy()
                np.maximum(rows[:, 1], rank, out=rows[:, 1])
                found.append(rows)
            self.crossings[part] = np.concatenate(found)
        return self.crossings[part]

    def after(self, token: int) -> np.ndarray:
        """For each token, whether it may follow ``token``."""
        row = self.rows.get(token)
        if row is None:
            if len(self.rows) > 1000:
                self.rows = {_NONE: self.rows[_NONE]}
            row = np.ones(len(self.pieces), dtype=bool)
            for part, made, taken in self.ends[token]:
                nexts, times, lost = self._crossings(part).T
                times = np.maximum(times, made)
                row[nexts[(times < taken) & (times <= lost)]] = False
            piece = self.pieces[token]
            if not piece.strip(SPACE):  # runs of spaces share one rank: merge them for real
                for i in range(*self.spans[SPACE]):
                    if not self.pieces[i].strip(SPACE):
                        row[i] = self._stay_apart(piece, self.pieces[i])
            self.rows[token] = row
        return row

    def _stay_apart(self, left: str, right: str) -> bool:
        text, cuts = left + right, list(range(len(left + right) + 1))
        while len(cuts) > 2:
            rank, at = min((self.ranks.get(text[a:b], _NEVER), i) for i, (a, b) in enumerate(zip(cuts, cuts[2:])))
            if rank == _NEVER:
                break
            del cuts[at + 1]
        return cuts == [0, len(left), len(text)]


class TokenCounter:
    """The machine itself: a table of states by bytes, filled when a transition is first taken."""

    def __init__(self, ranks: dict[str, int]):
        self.followers = Followers(ranks)
        self.forget()

    def forget(self, keep: int | None = None) -> int:
        """Drop every state but ``keep``, which frees their memory; returns its new number, or the one texts start from."""
        before, head = self.states[keep] if keep is not None else (0, b"")
        places = self.places[before] if keep is not None else None
        self.prospects: dict[tuple[str, int], bytes | None] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple[int, bytes]] = []  # the state before an unfinished character, and its bytes so far
        self.places: list[tuple] = []
        self.table = np.full((1024, 256), -1, dtype=np.int32)
        self.start, _ = self._read(self._state((("", _NONE, 0),)), " ")  # a text counts from a space on, which adds one token
        self.after_space, _ = self._read(self._read(self.start, "a")[0], " ")
        if places is None:
            return self.start
        kept = self._state(places)
        return self._number((kept, head), (kept, head), ()) if head else kept

    def _number(self, key: tuple, state: tuple[int, bytes] | None, places: tuple) -> int:
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(state or (number, b""))
            self.places.append(places)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        return number

    def _prospect(self, grown: str, last: int) -> bytes | None:
        """Tells apart which longer tokens can still grow from ``grown`` after the token ``last``; None if none can."""
        key = (grown, last)
        if key not in self.prospects:
            first, end = self.followers.spans[grown]
            if self.followers.pieces[first] == grown:
                first += 1
            row = self.followers.after(last)[first:end]
            self.prospects[key] = hashlib.blake2b(row.tobytes(), digest_size=16).digest() if row.any() else None
        return self.prospects[key]

    def _state(self, places: tuple) -> int:
        """The number of a state, given its places as ``(text since then, token before, tokens since then)``."""
        seen = [(grown, self._prospect(grown, last), count) for grown, last, count in places]
        alive = [i for i, (_, prospect, _) in enumerate(seen) if prospect is not None]
        return self._number(tuple(seen[i] for i in alive), None, tuple(places[i] for i in alive))

    def _read(self, state: int, character: str) -> tuple[int, int]:
        """The state after one more character, and by how much the number of tokens changes."""
        character = SPACE if character == " " else character
        spans, number = self.followers.spans, self.followers.number
        grown = [(text + character, last, count) for text, last, count in self.places[state] if text + character in spans]
        token, tokens = _NONE, len(character.encode())  # a character without a piece is written in bytes
        for text, last, count in grown:
            if text in number and self.followers.after(last)[number[text]]:
                token, tokens = number[text], 1 - count
                break
        return self._state((*((text, last, count + tokens) for text, last, count in grown), ("", token, 0))), tokens

    def _compile(self, state: int, byte: int) -> None:
        before, head = self.states[state]
        data = head + bytes([byte])
        if len(data) < 1 + (data[0] >= 0xC0) + (data[0] >= 0xE0) + (data[0] >= 0xF0):
            after, tokens = self._number((before, data), (before, data), ()), 0
        else:
            after, tokens = self._read(before, data.decode("utf-8", "replace")[0])
        self.table[state, byte] = after << 8 | tokens + _BIAS

    def run(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reads many stretches of ``data`` side by side, each from its own state: the states after them, and their tokens."""
        order = np.argsort(-lengths, kind="stable")
        state, at = states[order].astype(np.int32), starts[order]
        tokens = np.zeros(len(order), dtype=np.int64)
        still = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for step, n in enumerate(still):
            cell = (state[:n].astype(np.int64) << 8) | data[at[:n] + step]
            found = self.table.ravel()[cell]
            if found.min() < 0:
                for missing in np.unique(cell[found < 0]).tolist():
                    self._compile(missing >> 8, missing & 255)
                found = self.table.ravel()[cell]
            state[:n] = found >> 8
            tokens[:n] += (found & 255) - _BIAS
        ends, counts = np.empty_like(state), np.empty_like(tokens)
        ends[order], counts[order] = state, tokens
        return ends, counts

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chunk_bytes: int = 512,
              block_bytes: int = 1 << 20, most_states: int = 1 << 16) -> np.ndarray:
        """The number of tokens of each text, given as stretches of ``data`` that follow each other.

        Texts are cut into chunks that are read side by side. A chunk is a map
        from the state before it to the state after it and its tokens. It is
        worked out for every state that the chunk before can end in, and the
        maps are composed by a parallel prefix scan. Blocks of chunks bound the
        memory; a text may run over many blocks.
        """
        parts = np.maximum(1, -(-lengths // chunk_bytes))
        text = np.repeat(np.arange(len(lengths)), parts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        cuts = starts[text] + place * chunk_bytes
        spaces = np.concatenate([[-chunk_bytes], np.flatnonzero(data == 32)])
        after_space = spaces[np.searchsorted(spaces, cuts) - 1] + 1
        cuts = np.where((place > 0) & (after_space > cuts - chunk_bytes // 2), after_space, cuts)
        ends = np.where(place + 1 == parts[text], (starts + lengths)[text], np.append(cuts[1:], 0))
        sizes, first = ends - cuts, place == 0
        tokens = (lengths > 0).astype(np.int64)
        block, state = (np.cumsum(sizes) // block_bytes), self.start
        for chunks in np.split(np.arange(len(text)), np.flatnonzero(np.diff(block)) + 1):
            if len(self.states) > most_states:
                state = self.forget(keep=state)
            if len(chunks):
                state, counts = self._scan(data, cuts[chunks], sizes[chunks], first[chunks], state)
                np.add.at(tokens, text[chunks], counts)
        return tokens

    def _scan(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray,
              state: int) -> tuple[int, np.ndarray]:
        """The state after the last chunk, and each chunk's tokens; ``state`` goes before the first one."""
        n = len(starts)
        known = first.copy()
        known[0] = True
        entry = np.where(first, self.start, self.after_space)
        if not first[0]:
            entry[0] = state
        entries, exits, counts = [], [], []
        while (entry >= 0).any():
            asked = np.flatnonzero(entry >= 0)
            after, tokens = np.full(n, -1), np.zeros(n, dtype=np.int64)
            after[asked], tokens[asked] = self.run(data, starts[asked], lengths[asked], entry[asked])
            entries.append(entry)
            exits.append(after)
            counts.append(tokens)
            entry = np.where(known, -1, np.append(-1, after[:-1]))
            for seen in entries:
                entry[seen == entry] = -1
        # Column s of a chunk's map: which of its own columns follows when the chunk before it took column s.
        came, went = np.stack(entries, 1), np.stack(exits, 1)
        follow = np.zeros_like(came)
        for column in range(1, came.shape[1]):
            follow[1:][went[:-1] == came[1:, column, None]] = column
        follow[known] = 0
        step = 1
        while step < n:
            follow[step:] = np.take_along_axis(follow[step:], follow[:-step], axis=1)
            step *= 2
        taken = follow[:, :1]
        return int(np.take_along_axis(went, taken, 1)[-1, 0]), np.take_along_axis(np.stack(counts, 1), taken, 1)[:, 0]
