"""Small corpora made up for the tests, and plain versions of what the operators compute."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row int, n_words string"


def words(text):
    return WORD.findall(text or "")


def corpus(seed=5, size=60):
    """Random prose with copies, near copies, shared passages, one long text and odd rows; two columns clash with the operators' own names."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéñ字", k=pick.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    shared = prose(40)
    texts = [prose(pick.randint(1, 120)) for _ in range(size)]
    texts += [texts[0], texts[0], texts[1] + " end", f"{prose(30)}\n{shared} {prose(20)}", f"{prose(9)} {shared}\n{shared}", prose(4000)]
    long = texts[-1].split()
    long[2000] = "changed"
    texts += [" ".join(long), None, "", " \n\t ", "one", "ONE", "a b c", "x " * 300, "\n\n" + texts[2]]
    pick.shuffle(texts)
    return [(i, t, 7, "own") for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
