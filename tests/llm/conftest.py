import random

import pytest


@pytest.fixture
def made_up_texts():
    """Invented word salad with copies, edits, shared passages and odd texts, for the tests only."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    passage = line(40)
    texts = [line(rng.randint(1, 300)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[7] + " tail", line(20) + "\n" + passage + "  \t" + line(30), passage + " " + line(5)]
    edited = texts[9].split(" ")
    edited[len(edited) // 2] = "EDITED"
    texts += [" ".join(edited), None, "", " \n ", "one", "one", ("buy now " * 90).strip(), "x" * 5000, line(5000)]
    return texts
