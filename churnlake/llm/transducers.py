"""Small finite-state transducers over named symbols, and their composition."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, symbol read) to (next state, symbol written).

    It starts in state 0.  Where no arc fits, it stays in its state and writes what it read.
    """

    arcs: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def rewrite(self, symbols: Iterable[str]) -> list[str]:
        state, written = 0, []
        for symbol in symbols:
            state, symbol = self.step(state, symbol)
            written.append(symbol)
        return written


def compose(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """One transducer that writes what ``second`` makes of the output of ``first``, for input of ``symbols``."""
    symbols = tuple(symbols)
    numbers = {(0, 0): 0}
    reached = [(0, 0)]
    arcs = {}
    for pair in reached:
        for symbol in symbols:
            p, between = first.step(pair[0], symbol)
            q, written = second.step(pair[1], between)
            if (p, q) not in numbers:
                numbers[p, q] = len(numbers)
                reached.append((p, q))
            arcs[numbers[pair], symbol] = numbers[p, q], written
    return Transducer(arcs)
