"""Attack and defence strengths of clubs from results alone.

A side is expected to score its attack times the opponent's defence, times the
league's home factor at home. The strengths are those for which every club's goals
scored and conceded, and the league's home goals, come out as they were.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def balance(home: np.ndarray, away: np.ndarray, home_goals: np.ndarray, away_goals: np.ndarray, n_clubs: int,
            rounds: int = 20_000, close: float = 1e-10) -> tuple[np.ndarray, np.ndarray, float]:
    """Attack and defence by club number and the home factor, scaled in turn until
    none of them moves by more than ``close`` of itself."""
    total = lambda clubs, goals: np.bincount(clubs, goals, n_clubs)
    ratio = lambda goals, weight: np.divide(goals, weight, out=np.zeros(n_clubs), where=weight > 0)
    scored = total(home, home_goals) + total(away, away_goals)
    conceded = total(away, home_goals) + total(home, away_goals)
    attack, defence, factor = np.ones(n_clubs), np.ones(n_clubs), 1.0
    for _ in range(rounds):
        before = np.concatenate([attack, defence, [factor]])
        attack = ratio(scored, total(home, factor * defence[away]) + total(away, defence[home]))
        defence = ratio(conceded, total(away, factor * attack[home]) + total(home, attack[away]))
        at_home = (attack[home] * defence[away]).sum()
        factor = home_goals.sum() / at_home if at_home > 0 else 0.0
        after = np.concatenate([attack, defence, [factor]])
        if (np.abs(after - before) <= close * after).all():
            break
    return attack, defence, factor


def club_strengths(results: DataFrame) -> DataFrame:
    """``league``, ``club``, ``attack``, ``defence`` and the league's ``home_factor``.

    ``results`` have league, team_h, team_a, team_h_score and team_a_score, all known.
    A league's season, a few hundred results, is one group."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        clubs, numbers = np.unique(rows[["team_h", "team_a"]].to_numpy().T, return_inverse=True)
        home, away = numbers.reshape(2, -1)
        goals = rows[["team_h_score", "team_a_score"]].to_numpy(float).T
        attack, defence, factor = balance(home, away, *goals, len(clubs))
        return pd.DataFrame({"league": rows["league"].iloc[0], "club": clubs, "attack": attack, "defence": defence,
                             "home_factor": factor})
    return results.groupBy("league").applyInPandas(
        fit, "league string, club int, attack double, defence double, home_factor double")
