"""Plan how many sequences to fill with which lengths.

The plan depends on the number of pieces of each length alone, so its cost is
set by the sequence length and not by the number of documents.  It follows the
configuration linear program: a configuration is a set of lengths that fit one
sequence, and the fewest sequences that cover all pieces are wanted.
Multiplicative weights give every length a price; a knapsack table finds the
configurations of the highest price; lengths that these supply too seldom grow
dearer.  The fractional counts are rounded down, and what is left is packed
into the fullest sequences with room.
"""

from __future__ import annotations

import numpy as np

# The program is solved anew for what each pass leaves; a pass fills this share of its sequences.
PASSES = 8
FILLED = 0.7
ROUNDS = 80
# Prices move by this much at first and less in every later round.
STEP = 1.0
# A configuration enters the program when its price is this near to the best one.
NEAR_BEST = 0.995
# One round lowers a price by no more than this coverage does.
MOST_COVERED = 3.0

Config = tuple[int, ...]


def _knapsack(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room, the best total price of lengths that fit it and the first of these lengths (0: none)."""
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = prices[1:room + 1] + best[room - 1::-1]
        top = int(values.argmax())
        if values[top] > best[room - 1]:
            best[room], first[room] = values[top], top + 1
        else:
            best[room], first[room] = best[room - 1], 0
    return best, first


def _filled(length: int, first: np.ndarray, capacity: int) -> Config:
    """The best configuration that holds ``length``."""
    lengths, room = [length], capacity - length
    while room:
        if first[room]:
            lengths.append(int(first[room]))
            room -= int(first[room])
        else:
            room -= 1
    return tuple(sorted(lengths, reverse=True))


def fractional_counts(counts: np.ndarray, prices: np.ndarray) -> dict[Config, float]:
    """Configurations and how many sequences each should fill, by multiplicative weights.

    ``prices`` holds a first price for each length and is brought up to date.
    """
    capacity = len(counts) - 1
    used = np.flatnonzero(counts)
    demand = counts.astype(float)
    prices[counts == 0] = 0
    found: dict[Config, float] = {}
    for turn in range(ROUNDS):
        best, first = _knapsack(prices, capacity)
        values = prices[used] + best[capacity - used]
        seeds = used[values >= NEAR_BEST * values.max()]
        supply = np.zeros(capacity + 1)
        chosen = []
        for seed in seeds:
            config = _filled(int(seed), first, capacity)
            # As many sequences as the seed's own pieces need.
            amount = demand[seed] / config.count(int(seed))
            chosen.append((config, amount))
            np.add.at(supply, list(config), amount)
        # Enough sequences in all for the tokens in demand; lengths then differ in how far they are covered.
        scale = float(used @ demand[used]) / float(np.arange(capacity + 1) @ supply)
        for config, amount in chosen:
            if turn >= ROUNDS // 2:  # earlier prices are still far from settled
                found[config] = found.get(config, 0.0) + amount * scale / (ROUNDS - ROUNDS // 2)
        covered = np.minimum(supply[used] * scale / demand[used], MOST_COVERED)
        prices[used] *= np.exp(STEP / np.sqrt(turn + 1) * (1 - covered))
        prices /= prices.max()
    return found


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[Config, int]]:
    """Pack what is left, longest first, each piece into the fullest sequence with room."""
    open_by_room: list[list[tuple[Config, int]]] = [[] for _ in range(capacity + 1)]
    rooms = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(counts)[::-1]:
        length, left = int(length), int(counts[length])
        while left:
            fits = np.flatnonzero(rooms[length:])
            if fits.size:
                room = length + int(fits[0])
                config, number = open_by_room[room].pop()
                rooms[room] = bool(open_by_room[room])
                taken = min(number, left)
                if number > taken:
                    open_by_room[room].append((config, number - taken))
                    rooms[room] = True
            else:
                room, config, taken = capacity, (), max(1, left // (capacity // length))
            open_by_room[room - length].append((config + (length,), taken))
            rooms[room - length] = True
            left -= taken
    return [entry for entries in open_by_room for entry in entries]


def plan_sequences(counts: np.ndarray) -> list[tuple[Config, int]]:
    """Configurations and numbers of sequences that hold ``counts[n]`` pieces of every length n exactly.

    ``counts`` runs from length 0, which has no pieces, to the sequence length.
    """
    capacity = len(counts) - 1
    left = np.array(counts, np.int64)
    prices = np.arange(capacity + 1) / capacity
    plan: list[tuple[Config, int]] = []
    tries = []
    while left.any() and len(tries) < PASSES:
        wanted = fractional_counts(left, prices)
        # Sequences emptier than the program's mean are left to the last step.
        spare = capacity - float(np.arange(capacity + 1) @ left) / sum(wanted.values())
        for config, amount in sorted(wanted.items(), key=lambda item: (-item[1], item[0])):
            if capacity - sum(config) > spare + 1:
                continue
            lengths, times = np.unique(config, return_counts=True)
            number = min(int(FILLED * amount), int((left[lengths] // times).min()))
            if number:
                plan.append((config, number))
                left[lengths] -= times * number
        tries.append(plan + _best_fit(left, capacity))
    return min(tries, key=lambda made: sum(number for _, number in made), default=plan)
