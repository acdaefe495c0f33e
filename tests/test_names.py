"""Misspelled service names against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from spendscope.operators.names import misspelled_services
from tests.logs import T0, narrow


def _skeleton(name):
    return "".join(c for c in name if c.isalpha() or c.isdecimal()).lower()


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return [x.isalpha() and y.isalpha() for x, y in zip(a, b, strict=True) if x != y] == [True]
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short and long[i].isalpha() for i in range(len(long)))


def plain_misspelled(counts):
    """Intended name by suspect name, comparing each name with every busier one."""
    ranked = sorted((n for n in counts if n is not None and _skeleton(n)), key=lambda n: (-counts[n], n))
    found = {}
    for at, name in enumerate(ranked):
        own = _skeleton(name)
        same = [b for b in ranked[:at] if _skeleton(b) == own]
        near = same or [b for b in ranked[:at] if _one_letter_apart(own, _skeleton(b))]
        if near:
            found[name] = near[0]
    return found


def test_suspects_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    bases = ["billing-api", "billing-apis", "worker1", "worker2", "wörker1", "mail", "nail", "mal", "m", "", "--", "a1", "1", "12"]
    names = [None]
    for _ in range(250):  # made-up misspellings: letters changed, dropped or doubled, other case and hyphens
        name = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 1, 1, 2])):
            at = rnd.randrange(len(name) + 1)
            name[at : at + rnd.choice([0, 1])] = rnd.choice(["", "x", "A", " ", "‐", "7", "é"])
        names.append("".join(name))
    counts = Counter(rnd.choice(names) for _ in range(900))
    rows = [(T0, name, "INFO", 200, 1.0, None if name == "m" else 0.25) for name, n in counts.items() for _ in range(n)]
    found = {r["service_name"]: tuple(r)[1:] for r in misspelled_services(narrow(spark, rows)).collect()}
    expected = plain_misspelled(counts)
    assert {name: r[0] for name, r in found.items()} == expected and len(expected) > 50
    assert all(r[1:] == (counts[name], None if name == "m" else 0.25 * counts[name]) for name, r in found.items())


def test_digits_tell_services_apart(spark):
    rows = [(T0, name, "INFO", 200, 1.0, 0.1) for name in ["worker1", "worker1", "worker2", "workr1", "Worker 2"]]
    assert {r["service_name"]: r["intended_name"] for r in misspelled_services(narrow(spark, rows)).collect()} == {"workr1": "worker1", "worker2": "Worker 2"}
