"""Small corpora that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, source string, _text string"


def corpus(seed=0, n=60, words=40):
    """Documents with copies, near copies, shared lines and unusual rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéüß0") for _ in range(rng.randint(1, 5))) for _ in range(80)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(60))
    texts = []
    for _ in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.3:
            old = rng.choice(texts).split(" ")
            old[rng.randrange(len(old))] = "Changed"
            texts.append(" ".join(old))
        else:
            lines = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, words))) for _ in range(rng.randint(1, 5))]
            if kind > 0.8:
                lines.insert(0, f"  {passage.upper() if kind > 0.9 else passage}\t")
            texts.append("\n".join(lines))
    rows = [(i * 3, t, "s", "x") for i, t in enumerate(texts)]
    rows += [(900, None, None, None), (901, "", "s", "x"), (902, " \n\t\n", "s", "x"), (903, "one", "s", "x"),
             (904, "\n".join([passage] * 40), "s", "x"), (905, "É é A a\n" * 3, "s", "x"), (906, "a\x00b 😀 c", "s", "x"),
             (None, passage, "s", "x"), (None, None, "s", "x"), rows[0], rows[0], (0, "another text under a known id", "s", "x")]
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
