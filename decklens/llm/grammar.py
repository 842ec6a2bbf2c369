"""Probabilistic automata learned from example strings by merging compatible states (the Alergia method)."""

from __future__ import annotations

from math import log, log2, sqrt

#: Two frequencies differ if chance explains their distance with less than this probability.
ALPHA = 0.05


class Automaton:
    """States with ``moves[state][symbol] = [next state, count]``, how often each was entered and a string ended there."""

    def __init__(self, strings: list[str]):
        self.moves, self.entered, self.ended = [{}], [0], [0]
        for string in strings:
            state = 0
            self.entered[0] += 1
            for symbol in string:
                if symbol not in self.moves[state]:
                    self.moves[state][symbol] = [len(self.moves), 0]
                    self.moves.append({}), self.entered.append(0), self.ended.append(0)
                move = self.moves[state][symbol]
                move[1] += 1
                state = move[0]
                self.entered[state] += 1
            self.ended[state] += 1
        self._merge_compatible()

    def _merge_compatible(self) -> None:
        """Each state next to the settled ones merges with the first settled one it may equal, or settles."""
        settled = [0]
        while True:
            settled_set = set(settled)
            edge = next(((s, a) for s in settled for a, (t, _) in sorted(self.moves[s].items()) if t not in settled_set), None)
            if edge is None:
                return
            state = self.moves[edge[0]][edge[1]][0]
            for other in settled:
                if self._compatible(other, state):
                    self.moves[edge[0]][edge[1]][0] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.entered[a], self.entered[b]
            bound = sqrt(log(2 / ALPHA) / 2) * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for symbol in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(symbol, (None, 0)), self.moves[b].get(symbol, (None, 0))
                if abs(x[1] / n - y[1] / m) > bound:
                    return False
                if x[1] and y[1]:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a state that is still a tree to another one."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.entered[a] += self.entered[b]
            self.ended[a] += self.ended[b]
            for symbol, (target, count) in self.moves[b].items():
                if symbol in self.moves[a]:
                    self.moves[a][symbol][1] += count
                    pairs.append((self.moves[a][symbol][0], target))
                else:
                    self.moves[a][symbol] = [target, count]

    def bits(self, string: str) -> float:
        """Mean code length of a symbol; one that a state has not seen keeps the state and costs as if half seen."""
        state, total = 0, 0.0
        for symbol in string:
            target, count = self.moves[state].get(symbol, (state, 0.5))
            total -= log2(count / (self.entered[state] + 1))
            state = target
        return total / max(len(string), 1)
