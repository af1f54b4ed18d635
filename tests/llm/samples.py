"""Small invented texts for the corpus operators' tests."""

import random

SYLLABLES = "ba ko mi tur len sa vo ri dan pel ghi ost".split()


def prose(seed: int, n_words: int) -> str:
    """Reproducible invented prose: sentences of made-up words, three to a line."""
    rng = random.Random(seed)
    words, out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)], []
    for i in range(0, n_words, 9):
        out.append(" ".join(words[i:i + 9]).capitalize() + ".")
    return "\n".join(" ".join(out[i:i + 3]) for i in range(0, len(out), 3))


#: Rows that a corpus may hold by accident: missing ids and texts, repeated rows, no words.
ODD_ROWS = [(None, "no id here at all"), (7001, None), (7002, ""), (7003, " \n\t "), (7004, "--- !!"),
            (7005, "one"), (7005, "one"), (7006, "Ünï çødé 猫 text\u3000with wide blank")]
SCHEMA = "doc_id bigint, text string"
