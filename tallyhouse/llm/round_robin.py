"""Closed-form deficit round-robin (Shreedhar and Varghese, 1996), which any task can evaluate from any round.

In each round, a queue's deficit grows by its quantum and the queue sends as many whole grains (fixed-size blocks of
tokens) as the deficit covers; the remainder carries over to the next round. A queue's sent tokens and deficit can
therefore be computed from the round index, regardless of how earlier rounds were split into windows and partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Cap on the rounds a queue needs, however small its share, so that round indices are exact in float64.
MAX_ROUNDS = 1 << 48


class TokenRuns(NamedTuple):
    """Contiguous token ranges in a queue or output stream, each with its owner index in ``owners``."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A schedule with each owner's queue index and the ``sizes`` and ``quanta`` (in grains) of all competing queues."""

    queues: np.ndarray
    sizes: np.ndarray
    quanta: np.ndarray
    grain: int

    @classmethod
    def sending(
        cls,
        queues: np.ndarray,
        sizes: np.ndarray,
        tokens_per_round: np.ndarray,
        grain: int,
    ) -> DeficitRoundRobin:
        quanta = np.maximum(tokens_per_round, (sizes + grain) / MAX_ROUNDS) / grain
        shape = len(queues), sizes.shape[-1]
        return cls(
            queues, np.broadcast_to(sizes, shape), np.broadcast_to(quanta, shape), grain
        )

    def merge(self, runs: TokenRuns) -> TokenRuns:
        """Map queue runs to positions in the merged stream, splitting them where other queues interleave."""
        run_indices, rounds = self._turns(runs)
        owners = runs.owners[run_indices]
        own_queues = self.queues[owners]
        starts = np.maximum(
            self._sent(rounds, owners, own_queues), runs.starts[run_indices]
        )
        lengths = (
            np.minimum(
                self._sent(rounds + 1, owners, own_queues),
                (runs.starts + runs.lengths)[run_indices],
            )
            - starts
        )
        # Each turn is preceded by all tokens from previous rounds, plus this round's tokens from earlier queues.
        for queue in np.flatnonzero(self.sizes.any(axis=0)):
            starts += np.where(
                queue == own_queues,
                0,
                self._sent(rounds + (queue < own_queues), owners, queue),
            )
        owners, starts, lengths = (
            column[lengths > 0] for column in (owners, starts, lengths)
        )
        first_indices = np.flatnonzero(
            mark_run_starts(owners, starts - lengths_to_offsets(lengths)[:-1])
        )
        return TokenRuns(
            owners[first_indices],
            starts[first_indices],
            np.add.reduceat(lengths, first_indices),
        )

    def _turns(self, runs: TokenRuns) -> tuple[np.ndarray, np.ndarray]:
        """Pair each run index with every round that sends part of it, enumerating rounds or grains, whichever is fewer."""
        quanta = self.quanta[runs.owners, self.queues[runs.owners]]
        grain_bounds = (
            runs.starts // self.grain,
            (runs.starts + runs.lengths - 1) // self.grain,
        )
        first_round, last_round = (
            _get_round_index(bound, quanta) for bound in grain_bounds
        )
        counts = (
            np.minimum(last_round - first_round, grain_bounds[1] - grain_bounds[0]) + 1
        )
        run_indices = lengths_to_parent_indices(counts)
        grain_rounds = _get_round_index(
            concat_ranges(grain_bounds[0], counts), quanta[run_indices]
        )
        rounds = np.where(
            (counts > last_round - first_round)[run_indices],
            concat_ranges(first_round, counts),
            grain_rounds,
        )
        is_distinct = mark_run_starts(run_indices, rounds)
        return run_indices[is_distinct], rounds[is_distinct]

    def _sent(
        self, rounds: np.ndarray, owners: np.ndarray, queues: np.ndarray | int
    ) -> np.ndarray:
        """Return the tokens a queue has sent after ``rounds`` rounds: its accumulated quanta minus its deficit."""
        token_budget = np.floor(rounds * self.quanta[owners, queues]) * self.grain
        return np.minimum(token_budget, self.sizes[owners, queues]).astype(np.int64)


def _get_round_index(grain_indices: np.ndarray, quanta: np.ndarray) -> np.ndarray:
    """Return the zero-based round that sends each grain, multiplying back to correct rounding in the division."""
    rounds = np.ceil((grain_indices + 1) / quanta).astype(np.int64)
    return (
        rounds
        - (rounds * quanta >= grain_indices + 1)
        - ((rounds - 1) * quanta >= grain_indices + 1)
    )
