"""Made-up prose for tests."""

import random

WORDS = "the of and river stone lamp green walks under seven bright hollow paper engine quiet harbour winter glass Émile naïve".split()


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.6) for _ in range(count))
