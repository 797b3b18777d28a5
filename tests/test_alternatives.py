"""Tests for the safer-alternative search against a brute-force reference, on synthetic data."""

import random
from datetime import timedelta

import pytest

from strikelens.operators.alternatives import find_safer_alternatives
from tests.comparing import to_sorted_tuples
from tests.made_up import TODAY

VALID_CONTRACT_DEFAULTS = dict(
    bid=1.0, ask=2.0, iv=0.3, oi=50.0, opt_vol=20.0, s=100.0, hist_vol=0.3, val_dt=TODAY
)
SCHEMA = """
    ticker string, name string, type string, exp date, k double, mid double, score int, risk string,
    bid double, ask double, iv double, oi double, opt_vol double, s double, hist_vol double,
    val_dt date"""


def make_contract(
    name: str, days_to_expiry: int | None, k: float | None, score: int, **overrides
) -> dict:
    exp = None if days_to_expiry is None else TODAY + timedelta(days_to_expiry)
    risk = "review" if score < 3 else "caution" if score < 5 else "avoid"
    contract = dict(
        ticker="HOT",
        name=name,
        type="call",
        exp=exp,
        k=k,
        mid=1.5,
        score=score,
        risk=risk,
    )
    return contract | VALID_CONTRACT_DEFAULTS | overrides


def brute_force_alternatives(contracts: list[dict]) -> list[tuple]:
    complete_contracts = (
        c for c in contracts if all(map(c.get, ("iv", "type", "k", "exp")))
    )
    candidates = [
        c for c in complete_contracts if c["risk"] == "review" and c["exp"] > TODAY
    ]
    rows = []
    for flagged in (c for c in contracts if c["risk"] != "review"):
        ranked = sorted(
            (
                c["exp"],
                abs(c["k"] - flagged["k"]),
                c["score"],
                c["name"],
                c["k"],
                c["mid"],
            )
            for c in candidates
            if flagged["k"] is not None
            and flagged["exp"]
            and c["exp"] >= flagged["exp"]
            if (c["ticker"], c["type"]) == (flagged["ticker"], flagged["type"])
        )
        alternatives = [
            (
                name,
                exp,
                k,
                score,
                None if None in (mid, flagged["mid"]) else mid - flagged["mid"],
            )
            for exp, _, score, name, k, mid in ranked
        ]
        contract_fields = (
            flagged["ticker"],
            flagged["name"],
            flagged["score"],
            flagged["risk"],
        )
        rows.append(
            contract_fields + (alternatives[0] if alternatives else (None,) * 5)
        )
    return sorted(rows)


@pytest.mark.parametrize("large", [False, True])
def test_matches_brute_force_search(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    choice = random.Random(0).choice
    contracts = [
        make_contract(
            f"C{n}",
            choice([30] * 12 + [-1, 0, 7, 60, 90, None]),
            choice([None, 0.0, 1e20, *(tenths / 10 for tenths in range(950, 1050))]),
            choice(range(8)),
            ticker=choice(["HOT"] * 8 + ["hot", "COLD"]),
            type=choice(["call"] * 6 + ["put", None]),
            mid=choice([None, 0.5, 1.25, 4.0]),
            iv=choice([0.3, 0.3, None]),
        )
        for n in range(900)
    ]
    result_df = find_safer_alternatives(spark.createDataFrame(contracts, SCHEMA))
    assert to_sorted_tuples(result_df) == brute_force_alternatives(contracts)


def test_ranks_by_expiry_then_strike_distance_then_score_then_name(spark):
    contracts = [
        make_contract("too soon", 7, 100.0, 0),
        make_contract("no quote", 30, 100.0, 0, bid=None),
        make_contract("too late", 60, 100.0, 0),
        make_contract("below", 30, 95.0, 2),
        make_contract("above b", 30, 105.0, 1),
        make_contract("above a", 30, 105.0, 1),
        make_contract("far below", 30, 50.0, 0),
        make_contract("1 between", 20, 100.0, 3),
        make_contract("2 on a rung", 30, 95.0, 5),
        make_contract("3 far off", 30, 1e20, 5),
        make_contract("4 after all others", 90, 100.0, 5),
    ]
    result_df = find_safer_alternatives(spark.createDataFrame(contracts, SCHEMA))
    alt_names = [
        alt_name for _, alt_name in to_sorted_tuples(result_df, "name", "alt_name")
    ]
    assert alt_names == ["above a", "below", "far below", None]
