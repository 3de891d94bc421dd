import random

import numpy as np
import pytest

from tillsight.llm.suffix_array import maximal_repeats


def _plain(texts, least):
    """Every maximal repeat with all its occurrences, by trying all substrings."""
    found = {}
    places = {}
    for number, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + least, len(text) + 1):
                places.setdefault(text[start:end], []).append((number, start))
    for string, at in places.items():
        if len(at) > 1:
            left = {texts[n][s - 1] if s else (n, s) for n, s in at}
            right = {texts[n][s + len(string)] if s + len(string) < len(texts[n]) else (n, s) for n, s in at}
            if len(left) > 1 and len(right) > 1:
                found[string] = sorted(at)
    return found


@pytest.mark.parametrize("alphabet, size", [(b"ab", 30), (b"abc", 60), (b"a", 25), (b"ab\x00\xff", 40)])
def test_finds_all_maximal_repeats(alphabet, size):
    rng = random.Random(size)
    for _ in range(25):
        texts = [bytes(rng.choices(alphabet, k=rng.randint(0, size))) for _ in range(rng.randint(1, 4))]
        least = rng.randint(1, 6)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        starts, groups = maximal_repeats([np.frombuffer(t, np.uint8) for t in texts], least)
        got = {}
        for length, begin, end in groups:
            at = []
            for position in starts[begin:end]:
                number = int(np.searchsorted(begins, position, "right")) - 1
                at.append((number, int(position - begins[number])))
            string = texts[at[0][0]][at[0][1] : at[0][1] + length]
            assert string not in got
            got[string] = sorted(at)
        assert got == _plain(texts, least)
