"""The fifteen-player squad with the most expected hauls that a budget can buy.

Budget, club cap and names are given prices of their own (Lagrange multipliers).
What is left is to take the best players of each position, which also bounds what
any squad can reach. Squads filled in the order of these adjusted values come close
to the bound; a search that skips whatever the bound rules out closes the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

NEEDED = {"GK": 2, "DEF": 5, "MID": 5, "FWD": 3}
CLUB_CAP = 3
ROUNDING = 1e-6


def _limits(players: pd.DataFrame, budget: float) -> tuple[np.ndarray, np.ndarray]:
    """What each player uses of every limit, and the limits: the budget (in
    fifteenths), places per club, and one place for each name that several rows hold."""
    clubs = pd.get_dummies(players["team"]).to_numpy(float).T
    shared = players["name"].where(players["name"].duplicated(keep=False))
    names = pd.get_dummies(shared).to_numpy(float).T
    share = max(budget, 1.0) / 15
    uses = np.vstack([players["price"].to_numpy(float)[None] / share, clubs, names])
    return uses, np.concatenate([[(budget + ROUNDING) / share], np.full(len(clubs), CLUB_CAP), np.ones(len(names))])


class _Search:
    """Takes or skips players one by one, best adjusted value first within a position."""

    def __init__(self, players: pd.DataFrame, budget: float, close_to: float):
        self.position, self.team = players["position"].tolist(), players["team"].tolist()
        self.name, self.price = players["name"].tolist(), players["price"].tolist()
        self.prob, self.budget, self.close_to = players["prob"].tolist(), budget + ROUNDING, close_to
        self.best, self.squad = -1.0, None
        cheapest = [np.sort(players.loc[players["position"] == p, "price"])[:n] for p, n in NEEDED.items()]
        self.cheapest = {p: np.concatenate([[0.0], np.cumsum(c)]) for p, c in zip(NEEDED, cheapest)}
        self.later = {p: sum(c.sum() for c in cheapest[i + 1:]) for i, p in enumerate(NEEDED)}

    def fill(self, value: np.ndarray, constant: float = 0.0, whole: bool = False) -> None:
        """Take players in the order of ``value`` wherever the limits allow it, and keep
        the squad if it is the best so far. If ``whole``, also try to skip players,
        until no squad can be better by more than allowed."""
        order = {p: sorted((i for i, q in enumerate(self.position) if q == p), key=lambda i: -value[i]) for p in NEEDED}
        sums = {p: np.concatenate([[0.0], np.cumsum(value[order[p]])]) for p in NEEDED}
        positions = list(NEEDED)
        rest = [sum(sums[q][NEEDED[q]] for q in positions[k + 1:]) for k in range(len(positions))]
        # place in NEEDED, next player there, players taken, money left, adjusted value so far
        open_paths = [(0, 0, (), self.budget, constant)]
        while open_paths:
            k, at, taken, money, total = open_paths.pop()
            missing = sum(list(NEEDED.values())[:k + 1]) - len(taken)
            if missing == 0:
                if k + 1 < len(positions):
                    open_paths.append((k + 1, 0, taken, money, total))
                    continue
                reached = sum(self.prob[i] for i in taken)
                if reached > self.best:
                    self.best, self.squad = reached, taken
                continue
            p = positions[k]
            if at + missing > len(order[p]):
                continue
            if whole and total + sums[p][at + missing] - sums[p][at] + rest[k] <= self.best / self.close_to:
                continue
            i = order[p][at]
            left = money - self.price[i]
            fits = (left >= self.cheapest[p][missing - 1] + self.later[p]
                    and sum(self.team[j] == self.team[i] for j in taken) < CLUB_CAP
                    and all(self.name[j] != self.name[i] for j in taken))
            if whole or not fits:
                open_paths.append((k, at + 1, taken, money, total))
            if fits:
                open_paths.append((k, at + 1, (*taken, i), left, total + value[i]))


def best_squad(players: pd.DataFrame, budget: float = 100.0, close_to: float = 0.99, rounds: int = 400) -> list[int]:
    """Row numbers of a squad whose summed ``prob`` is at least ``close_to`` of the
    greatest possible, or none if no squad can be filled.

    ``players`` have position, team, name, price and prob (not negative)."""
    players = players.reset_index(drop=True)
    groups = [(np.flatnonzero(players["position"] == p), n) for p, n in NEEDED.items()]
    if any(len(rows) < n for rows, n in groups):
        return []
    (uses, limits), prob = _limits(players, budget), players["prob"].to_numpy(float)
    search = _Search(players, budget, close_to)
    if search.cheapest["GK"][-1] + search.later["GK"] > search.budget:
        return []
    charge, step = np.zeros(len(limits)), 1.0
    bound, best_charge, stale = np.inf, charge, 0
    for _ in range(rounds):
        value = prob - charge @ uses
        taken = np.concatenate([rows[np.argsort(-value[rows], kind="stable")[:n]] for rows, n in groups])
        reach = value[taken].sum() + charge @ limits
        stale = 0 if reach < bound - 1e-9 else stale + 1
        if reach < bound:
            bound, best_charge = reach, charge
        search.fill(value)
        if search.best >= close_to * bound or bound < 0:
            break
        if stale >= 15:
            step, stale = step / 2, 0
        spare = limits - uses[:, taken].sum(axis=1)
        charge = np.maximum(0, charge - step * (reach - max(search.best, 0) + 1e-6) / (spare @ spare + 1e-12) * spare)
    if bound >= 0 and search.best < close_to * bound:
        search.fill(prob - best_charge @ uses, best_charge @ limits, whole=True)
    return list(search.squad or [])
