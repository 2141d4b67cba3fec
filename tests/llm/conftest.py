import random

import pytest


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def vocabulary():
    return [a + b for a in ("ka", "lo", "mi", "ter", "un", "ö") for b in ("ra", "den", "s", "vo", "lith")]
