"""Made-up texts for the tests: invented words, with copies, near copies and odd rows."""

import random

SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()
LONG = " ".join(["word%d" % (i % 997) for i in range(30_000)])


def word(rnd: random.Random) -> str:
    return "".join(rnd.choice(SYLLABLES) for _ in range(rnd.randint(1, 4)))


def prose(rnd: random.Random, words: int) -> str:
    """Sentences of invented words, a few to a line."""
    out = []
    while words > 0:
        n = min(words, rnd.randint(4, 14))
        words -= n
        out.append(" ".join(word(rnd) for _ in range(n)).capitalize() + "." + rnd.choice([" ", " ", "\n"]))
    return "".join(out).strip()


def edited(rnd: random.Random, text: str, share: float) -> str:
    """A near copy with some words replaced."""
    return " ".join(word(rnd) if rnd.random() < share else w for w in text.split(" "))


def odd_texts() -> list:
    return [None, "", "   \n\t ", "One", "é", "one two three", LONG, LONG, "  ", "a\x00b c", "😀 😀 😀 😀 😀 😀"]
