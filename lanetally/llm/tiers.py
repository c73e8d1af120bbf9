"""Bin packing of one block of documents into context windows of several sizes, using only document lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched
from operator import attrgetter
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` tokens of a ``document``, beginning at offset ``start``."""

    length: int
    document: int
    start: int


@dataclass
class Window:
    size: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    @property
    def gap(self) -> int:
        return self.size - self.used

    @property
    def cost(self) -> int:
        """The compute cost of attention when each piece attends only to itself."""
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length


@dataclass(frozen=True)
class Tiers:
    """The context ``sizes`` to train on and the number of ``devices`` per training step.

    In each step, a device processes one longest window or the same number of tokens in windows of one shorter size.
    A longest window may have up to ``slack`` padding tokens to avoid splitting a document; shorter windows are full.
    """

    sizes: tuple[int, ...] = (256, 512, 1024)
    devices: int = 8
    slack: int = 8

    def __post_init__(self):
        if min(self.devices, *self.sizes) < 1 or any(
            self.longest % size for size in self.sizes
        ):
            raise ValueError(
                "devices and sizes must be positive, and every size must divide the longest"
            )

    @property
    def longest(self) -> int:
        return max(self.sizes)

    def windows_per_step(self, size: int) -> int:
        return self.devices * self.longest // size


_LENGTH_KEY = attrgetter("length")


def pack_windows(lengths: Sequence[int], tiers: Tiers) -> list[Window]:
    """Pack documents with the given ``lengths`` so that every token is in exactly one window.

    A document that exceeds the longest window is first split into full windows. Every other piece goes to the shortest
    tier it fits. Tiers are packed by best fit, longest first, and their gaps are filled from the shorter tiers.
    Short windows that are not full or do not form a complete step are repacked into longest windows.
    """
    longest = tiers.longest
    sizes = sorted(set(tiers.sizes), reverse=True)
    pending = sorted(
        Piece(min(longest, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, longest)
    )
    long_windows = []
    short_windows = []
    to_repack = []
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        split_idx = bisect_right(pending, next_size, key=_LENGTH_KEY)
        windows, pending = (
            _pack_best_fit(pending[split_idx:], size),
            pending[:split_idx],
        )
        for window in sorted(windows, key=attrgetter("gap")):
            _fill_window(window, pending)
        if size == longest:
            long_windows = windows
            continue
        windows.sort(key=attrgetter("gap"))
        n_full = sum(not window.gap for window in windows)
        n_kept = n_full - n_full % tiers.windows_per_step(size)
        short_windows += windows[:n_kept]
        to_repack += (piece for window in windows[n_kept:] for piece in window.pieces)
    return (
        _compact_windows(
            long_windows + _pack_best_fit(sorted(to_repack), longest), tiers.slack
        )
        + short_windows
    )


def group_windows_by_step(
    windows: Sequence[Window], tiers: Tiers
) -> Iterator[list[tuple[int, Window]]]:
    """Yield the ``(device, window)`` pairs of each training step.

    A step takes as long as its slowest device, so each step uses windows of one size and similar cost. They are
    assigned in snake order to balance the load across devices.
    """
    device_order = [*range(tiers.devices), *reversed(range(tiers.devices))]
    for size in sorted(set(tiers.sizes)):
        by_cost = sorted(
            (window for window in windows if window.size == size),
            key=attrgetter("cost"),
            reverse=True,
        )
        for step in batched(by_cost, tiers.windows_per_step(size)):
            yield [
                (device_order[i % len(device_order)], window)
                for i, window in enumerate(step)
            ]


def _pack_best_fit(sorted_pieces: Sequence[Piece], size: int) -> list[Window]:
    """Pack pieces into windows by best-fit decreasing. The input must be sorted by ascending length."""
    windows, gaps = [], []
    for piece in reversed(sorted_pieces):
        gap_idx = bisect_left(gaps, (piece.length, 0))
        if gap_idx == len(gaps):
            gaps.append((size, len(windows)))
            windows.append(Window(size))
        _, window_idx = gaps.pop(gap_idx)
        windows[window_idx].add(piece)
        if gap := windows[window_idx].gap:
            gaps.insert(bisect_left(gaps, (gap, window_idx)), (gap, window_idx))
    return windows


def _fill_window(window: Window, sorted_pieces: list[Piece]) -> None:
    """Greedily move the longest piece that fits from ``sorted_pieces`` (ascending) into the window until none fits."""
    while n_candidates := bisect_right(sorted_pieces, window.gap, key=_LENGTH_KEY):
        window.add(sorted_pieces.pop(n_candidates - 1))


def _compact_windows(windows: list[Window], slack: int) -> list[Window]:
    """Fill gaps larger than ``slack`` from the emptiest windows, splitting pieces. At most one such gap remains."""
    filled = [window for window in windows if window.gap <= slack]
    underfilled = sorted(
        (window for window in windows if window.gap > slack), key=attrgetter("gap")
    )
    pending = []
    target_idx = 0
    while target_idx < len(underfilled):
        window = underfilled[target_idx]
        while window.gap > slack and (pending or underfilled[-1] is not window):
            pending = pending or underfilled.pop().pieces
            piece = pending.pop()
            if piece.length > window.gap:
                pending.append(
                    Piece(
                        piece.length - window.gap,
                        piece.document,
                        piece.start + window.gap,
                    )
                )
            window.add(piece._replace(length=min(piece.length, window.gap)))
        target_idx += 1
    return (
        filled
        + underfilled
        + (_pack_best_fit(sorted(pending), windows[0].size) if pending else [])
    )
