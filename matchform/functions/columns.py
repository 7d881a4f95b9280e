"""Column builders for the fantasy-football domain.

Every function returns a ``Column`` so that it runs inside whole-stage codegen
on the executors; nothing here evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fantasy points for a goal, by position.
GOAL_POINTS = {"GK": 6, "DEF": 6, "MID": 5, "FWD": 4}
# Fantasy points for an assist, any position.
ASSIST_POINTS = 3
# Fantasy points for a clean sheet, by position.
CLEAN_SHEET_POINTS = {"GK": 4, "DEF": 4, "MID": 1, "FWD": 0}
# Defensive-contribution count that earns the bonus: defenders 10, midfielders 12.
DEFCON_THRESHOLDS = {"DEF": 10, "MID": 12}
# Game-state element types 1-4; type 5 is a manager.
ELEMENT_POSITIONS = {1: "GK", 2: "DEF", 3: "MID", 4: "FWD"}
POSITIONS = ["GK", "DEF", "MID", "FWD"]
# The four per-match expected statistics.
EXPECTED_STATS = ["expected_goals", "expected_assists", "expected_goal_involvements",
                  "expected_goals_conceded"]
# Total-goals line quoted by the over/under market.
TOTALS_LINE = 2.5
# Search range for the Poisson rate implied by an over-2.5 probability.
RATE_LOW, RATE_HIGH, BISECTION_STEPS = 0.1, 8.0, 50


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: Mapping) -> Column:
    """A constant ``MapType`` column built from a Python dict."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup(mapping: Mapping, key: str | Column) -> Column:
    """Map ``key`` through a constant dict; unknown or null keys give null."""
    key = col(key)
    return F.when(key.isNotNull(), F.try_element_at(literal_map(mapping), key))


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def clean_position(c: str | Column = "position") -> Column:
    """'GKP' (an older spelling) becomes 'GK'; other values, null included, pass."""
    c = col(c)
    return F.when(c == "GKP", F.lit("GK")).otherwise(c)


def not_assistant_manager(c: str | Column = "position") -> Column:
    """Predicate dropping assistant-manager rows while keeping null positions."""
    return ~col(c).eqNullSafe("AM")


def defcon_flag(position: str | Column = "position",
                contribution: str | Column = "defensive_contribution") -> Column:
    """1 when a defender or midfielder reached the defensive-contribution bonus,
    0 otherwise (every goalkeeper and forward), null when the stat is missing."""
    position, contribution = col(position), col(contribution)
    threshold = lookup(DEFCON_THRESHOLDS, position)
    return (F.when(contribution.isNull(), F.lit(None).cast("int"))
            .when(threshold.isNotNull() & (contribution >= threshold), 1)
            .otherwise(0))


def xgi_points(position: str | Column = "position", xg: str | Column = "expected_goals",
               xa: str | Column = "expected_assists") -> Column:
    """Expected fantasy points from expected goals and assists; null for an
    unknown position."""
    return (col(xg) * lookup(GOAL_POINTS, position).cast("double")
            + col(xa) * F.lit(float(ASSIST_POINTS)))


def clean_sheet_points(position: str | Column, prob: str | Column) -> Column:
    return col(prob) * lookup(CLEAN_SHEET_POINTS, position).cast("double")


def position_of_element_type(c: str | Column = "element_type") -> Column:
    return lookup(ELEMENT_POSITIONS, c)


def season_from_division(c: str | Column = "division") -> Column:
    """'L00001-2324' -> '2023-24': the four digits after the last '-'."""
    code = F.substring_index(col(c), "-", -1)
    return F.when(code.rlike("^[0-9]{4}$"),
                  F.concat(F.lit("20"), F.substring(code, 1, 2), F.lit("-"), F.substring(code, 3, 2)))


def day_first_date(c: str | Column = "match_day") -> Column:
    """Parse 'dd/mm/yy' (year 20yy) or 'dd/mm/yyyy'; anything else gives null."""
    c = col(c)
    year = F.substring_index(c, "/", -1)
    return (F.when(F.length(year) == 2, F.try_to_date(c, "d/M/yy"))
            .when(F.length(year) == 4, F.try_to_date(c, "d/M/yyyy")))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 text such as '2025-08-13T14:00:00Z' as an instant; bad text gives null."""
    return col(c).try_cast("timestamp")


def number_from_text(c: str | Column) -> Column:
    """A decimal number held as text; absent, empty or unparsable gives null."""
    return nan_to_null(F.trim(col(c)).try_cast("double"))


def positive_inverse(price: str | Column) -> Column:
    """1 / price for a usable price; null when missing or not above zero."""
    price = col(price)
    return F.when(price > 0, F.lit(1.0) / price)


def devig_three_way(home: str | Column, draw: str | Column, away: str | Column) -> list[Column]:
    """Margin-free home, draw and away probabilities from decimal prices."""
    ih, idr, ia = positive_inverse(home), positive_inverse(draw), positive_inverse(away)
    book = ih + idr + ia
    return [ih / book, idr / book, ia / book]


def devig_two_way(over: str | Column, under: str | Column) -> Column:
    """Margin-free probability of the first of two outcomes."""
    io, iu = positive_inverse(over), positive_inverse(under)
    return io / (io + iu)


def poisson_over_25(rate: Column) -> Column:
    """P(total goals > 2.5) for a Poisson total with the given rate."""
    return F.lit(1.0) - F.exp(-rate) * (F.lit(1.0) + rate + rate * rate / F.lit(2.0))


def implied_goal_rate(prob_over: str | Column) -> Column:
    """The Poisson rate in [0.1, 8] whose over-2.5 probability equals ``prob_over``.

    The tail probability rises with the rate, so a fixed number of bisection
    steps over the bracket converges; each step halves the remaining width.
    Null when the probability is null or outside the tail's values at the
    bracket ends.
    """
    p = col(prob_over)
    width = RATE_HIGH - RATE_LOW
    steps = F.sequence(F.lit(1), F.lit(BISECTION_STEPS))

    def step(lo: Column, i: Column) -> Column:
        mid = lo + F.lit(width) / F.pow(F.lit(2.0), i)
        return F.when(poisson_over_25(mid) < p, mid).otherwise(lo)

    root = F.aggregate(steps, F.lit(RATE_LOW), step)
    low_tail = poisson_over_25(F.lit(RATE_LOW))
    high_tail = poisson_over_25(F.lit(RATE_HIGH))
    return F.when(p.isNotNull() & (p >= low_tail) & (p <= high_tail), root)


def side_market_features(p_win: Column, p_draw: Column, p_lose: Column, rate: Column) -> dict[str, Column]:
    """The six market features of one side of a match."""
    expected_for = rate * (p_win + p_draw / F.lit(2.0))
    expected_against = rate * (p_lose + p_draw / F.lit(2.0))
    return {
        "team_win_prob": p_win,
        "team_draw_prob": p_draw,
        "opponent_win_prob": p_lose,
        "market_expected_goals_for": expected_for,
        "market_expected_goals_against": expected_against,
        "market_cs_prob": F.exp(-expected_against),
    }


MARKET_FEATURES = ["team_win_prob", "team_draw_prob", "opponent_win_prob",
                   "market_expected_goals_for", "market_expected_goals_against", "market_cs_prob"]


def ascii_lower(c: str | Column) -> Column:
    """Lower-case A-Z only, as SQLite's LIKE folds case; other letters are kept."""
    return F.translate(col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sqlite_contains(c: str | Column, term: str) -> Column:
    """``c LIKE '%term%'`` with SQLite rules: '%' and '_' in the term are
    wildcards, backslash is an ordinary character, and only ASCII letters
    compare without case."""
    folded = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in term)
    pattern = "%" + folded.replace("\\", "\\\\") + "%"
    return ascii_lower(c).like(pattern)


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed a single time, however often ``body``
    uses it, also inside functions over arrays."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))
