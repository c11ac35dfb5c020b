"""Containment lookups against a comparison of all pairs, on made-up names."""

from __future__ import annotations

import random

import pytest

from reqsync.operators.containment import containing_pairs
from reqsync.operators.resolve import resolve_employee

ODD = [None, "", " ", "a", "ab", "%", "_", "O'Neil", "Éa", "aaaa"]


def _names(rng: random.Random, n: int, longest: int) -> list:
    return ODD + ["".join(rng.choices("abÉ _", k=rng.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize("seed", range(3))
def test_pairs_equal_a_comparison_of_all(spark, seed):
    rng = random.Random(seed)
    texts, parts = _names(rng, 60, 12), _names(rng, 60, 6)
    got = containing_pairs(spark.createDataFrame([(t,) for t in texts], "text string"),
                           spark.createDataFrame([(p,) for p in parts], "part string")).collect()
    want = {(t, p) for t in texts for p in parts if t and p and p in t}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_employees_equal_a_comparison_of_all(spark):
    rng = random.Random(9)
    people = [(i, *rng.choices(["Ann", "anna", "Bo", None], k=1), n) for i, n in enumerate(_names(rng, 60, 6))]
    names = [f"{rng.choice(['ann', 'Bo', 'x'])} {rng.choice(['A', 'ab', 'b', 'É', 'zz', '%'])} M" for _ in range(40)]
    names += [None, "", "Ann"]
    got = {r.recruiter: (r.employee_id, r.n_last_hits) for r in resolve_employee(
        spark.createDataFrame([(n,) for n in names], "recruiter string"),
        spark.createDataFrame(people, "employee_id long, first_name string, last_name string")).collect()}

    def expected(name):
        first, last = (*name.lower().split(), None, None)[:2]
        hits = [p for p in people if last and p[2] and last in p[2].lower()]
        both = [p[0] for p in hits if p[1] and first in p[1].lower()]
        return (hits[0][0] if len(hits) == 1 else min(both, default=None)), len(hits)

    assert got == {n: expected(n) for n in set(names) if n is not None}
