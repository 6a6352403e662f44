"""Small made-up documents with odd rows, and plain Python versions of the word rules."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, row long, n_words string"


def words(text):
    return WORD.findall(text or "")


def odd_documents(seed=1):
    """Rows with nulls, repeats, near copies, shared passages, long texts and clashing column names."""
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdeéß漢") for _ in range(rnd.randint(1, 7))) for _ in range(400)]

    def text(n):
        return "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", "\n", "\t\r\n", "  "]) for _ in range(n))

    passage = text(60)
    texts = [text(rnd.choice([1, 3, 5, 34, 35, 36, 80, 200])) for _ in range(30)]
    texts += [text(30) + passage + text(20) for _ in range(8)] + [passage]
    base = text(150).split(" ")
    for k in range(12):
        copy = list(base)
        for _ in range(k):
            copy[rnd.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[3], texts[3], None, None, "", " \n", "a " * 300, text(9000)]
    rows = [(i * 7 % 101, t, rnd.choice(["x", "y", "é", None]), rnd.choice(["en", None]), i, "kept?") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, text(50), None, None, 0, None), (None, None, None, None, None, None)]
