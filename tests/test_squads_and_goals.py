"""Squads under a budget and goal forecasts from results."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from matchform.operators.goals import balance
from matchform.operators.squad import NEEDED, best_squad
from matchform.plans import picks


def allowed(squad: pd.DataFrame, budget: float) -> bool:
    return (squad.price.sum() <= budget + 1e-6 and squad.team.value_counts().max() <= 3 and squad.name.is_unique
            and squad.position.value_counts().to_dict() == NEEDED)


def test_small_squads_against_all_choices():
    rng = np.random.default_rng(3)
    for case in range(12):
        pool = pd.DataFrame([(p,) for p, n in NEEDED.items() for _ in range(n + 1 + (p == "FWD"))], columns=["position"])
        pool["team"] = rng.choice(list("abcdefg"), len(pool))
        pool["name"] = [f"player {i if i % 9 else 0}" for i in range(len(pool))]
        pool["price"], pool["prob"] = rng.integers(40, 110, len(pool)) / 10, rng.random(len(pool)).round(3)
        budget = 90.0 + case * 2
        rows = [combinations(pool.index[pool.position == p], n) for p, n in NEEDED.items()]
        squads = [list(sum(choice, ())) for choice in product(*rows)]
        totals = [pool.prob[squad].sum() for squad in squads if allowed(pool.loc[squad], budget)]
        found = best_squad(pool, budget)
        assert bool(found) == bool(totals)
        if found:
            assert allowed(pool.loc[found], budget) and pool.prob[found].sum() >= 0.99 * max(totals)


def test_squad_of_every_logged_gameweek(spark, sf001):
    squads = picks.budget_squad(spark, sf001).toPandas()
    assert len(squads)
    for _, squad in squads.groupby(picks.GAMEWEEK):
        assert allowed(squad, 100) and list(squad.sort_values("slot").position) == [p for p, n in NEEDED.items() for _ in range(n)]
        assert squad.total_prob.iloc[0] == pytest.approx(squad.prob.sum())
    rich = picks.budget_squad(spark, sf001, 1000.0).toPandas().drop_duplicates(picks.GAMEWEEK)
    both = squads.drop_duplicates(picks.GAMEWEEK).merge(rich, on=picks.GAMEWEEK)
    assert (both.total_prob_y >= 0.99 * both.total_prob_x).all()
    assert picks.budget_squad(spark, sf001, 20.0).isEmpty()


def test_strengths_reproduce_goals():
    rng = np.random.default_rng(5)
    home, away = np.array([(h, a) for h in range(6) for a in range(6) if h != a]).T
    scored, conceded = rng.poisson(1.6, 30), rng.poisson(1.1, 30)
    scored[home == 4], conceded[away == 4] = 0, 0  # a club without goals
    attack, defence, factor = balance(home, away, scored, conceded, 6)
    at_home, on_tour = factor * attack[home] * defence[away], attack[away] * defence[home]
    assert at_home.sum() == pytest.approx(scored.sum())
    for club in range(6):
        assert at_home[home == club].sum() + on_tour[away == club].sum() == pytest.approx(
            scored[home == club].sum() + conceded[away == club].sum())
        assert at_home[away == club].sum() + on_tour[home == club].sum() == pytest.approx(
            scored[away == club].sum() + conceded[home == club].sum())
