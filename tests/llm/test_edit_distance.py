import random

import pytest

from primaledger.llm import edit_distance
from tests.llm.corpus import prose


def reference_edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("columns_at_once", [1, 3, 256])
def test_bounded_levenshtein_matches_reference_up_to_limit(
    monkeypatch, columns_at_once
):
    monkeypatch.setattr(edit_distance, "_COLUMNS_AT_ONCE", columns_at_once)
    rng = random.Random(1)
    pairs = [
        ["".join(rng.choices("ab\x00🌎", k=rng.randrange(40))) for _ in "lr"]
        for _ in range(300)
    ]
    for left, right in [
        *pairs,
        ("", ""),
        ("aba", "ababa"),
        (prose(1) + prose(2), prose(2) + prose(3)),
    ]:
        distance = reference_edit_distance(left, right)
        for limit in (0, max(distance - 1, 0), distance, distance + 1, 10_000):
            assert edit_distance.bounded_levenshtein(left, right, limit) == (
                distance if distance <= limit else None
            )
