"""Licence names and altered notices; packing plans against best fit alone."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tessera.llm import license_scan, packing


@pytest.fixture(scope="module")
def known():
    return [license_scan.Notice(*n, 0.8) for n in license_scan.NOTICES]


def names(text: str, known) -> list[str]:
    return [n["license"] for n in license_scan.find_notices(text.encode(), known)]


def test_each_notice_has_its_own_name(known):
    for license, _, text in license_scan.NOTICES:
        assert names(f"Some words before. {text} And some behind.", known) == [license], text


def test_parted_notice_is_found_whatever_stands_between(known):
    mit = max((t for n, _, t in license_scan.NOTICES if n == "MIT"), key=len).split()
    for n in (100, 3000):
        filler = [f"filler{i % 97}" for i in range(n)]  # made up
        text = " ".join([*filler, *mit[:60], *filler, *mit[60:]])
        found, = license_scan.find_notices(text.encode(), known)
        assert found["license"] == "MIT" and found["coverage"] == 1.0
        assert text[found["start"]:found["end"]] == " ".join([*mit[:60], *filler, *mit[60:]]).rstrip(".")


def test_scattered_words_are_no_notice(known):
    mit = max((t for n, _, t in license_scan.NOTICES if n == "MIT"), key=len).split()
    rnd = random.Random(5)
    assert "MIT" not in names(" ".join(rnd.choice(mit) for _ in range(1500)), known)


@pytest.mark.parametrize("pieces", [
    {n: 1 + n * 7919 % 97 for n in range(1, 300)},  # all lengths
    dict(Counter(min(299, int(random.Random(i).lognormvariate(3.5, 1)) + 1) for i in range(20_000))),
    {n: 5 for n in range(120, 301)}, {300: 4}, {7: 1}, {}])
def test_plan_is_never_worse_than_best_fit(pieces):
    plan, plain = packing.best_plan(pieces, 300), packing.Plan(pieces, 300, {})
    assert -(-sum(n * c for n, c in pieces.items()) // 300) <= plan.sequences <= plain.sequences
    # Every piece has one place, and the places of a sequence follow one another from its start.
    used, numbers = {}, Counter()
    for length, count in pieces.items():
        slots = sorted(s for s in plan.slots if s[0] == length)
        for (_, first, sequence, offset), last in zip(slots, [*(s[1] for s in slots[1:]), count]):
            numbers[length] += last - first
            for i in range(last - first):
                used.setdefault(sequence + i, []).append((offset, length))
    assert numbers == Counter(pieces) and len(used) == plan.sequences
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 300
