"""Search for benchmark windows against a plain search, on words made up for the test."""

import pickle
import random

import pytest

from tidewater.llm import contamination


def found(items, text):
    windows = contamination.Windows(items)
    line = b" %b " % b" ".join(contamination.plain_words(text))
    hits = {(at, w) for search in contamination.searches(windows) for at, w in search.find(line, windows.text)}
    return {(at, windows.text[windows.starts[w] : windows.ends[w]]) for at, w in hits}, windows.named({w for _, w in hits})


def plainly(items, text, size=10):
    line = b" %b " % b" ".join(contamination.plain_words(text))
    spans, ids = set(), set()
    for item_id, item in items:
        words = contamination.plain_words(item)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            window = b" %b " % b" ".join(words[i : i + size])
            places = [at for at in range(len(line)) if line.startswith(window, at)]
            spans |= {(at, window) for at in places}
            ids |= {item_id} if places else set()
    return spans, ids


@pytest.mark.parametrize("n_words", [2, 9, 60])
def test_windows_are_found_as_by_a_plain_search(n_words):
    rng = random.Random(n_words)
    vocabulary = ["".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(n_words)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(str(i), prose(rng.choice([0, 1, 2, 9, 10, 11, 25]))) for i in range(25)]
    items += [("copy", items[-1][1]), (None, prose(12)), ("null", None)]
    for _ in range(40):
        text = f"{prose(rng.randint(0, 30))} {rng.choice(items)[1] or ''} {prose(3)}"
        assert found(items, text) == plainly(items, text)
    assert found([], "some text") == found([("a", "!")], "some text") == (set(), set())


def test_tables_take_a_few_times_the_size_of_the_items():
    rng = random.Random(1)
    items = [(str(i), " ".join("%x" % rng.getrandbits(24) for _ in range(60))) for i in range(5_000)]
    windows = contamination.Windows(items)
    assert len(pickle.dumps((windows, contamination.searches(windows)))) < 16 * len(windows.text)
