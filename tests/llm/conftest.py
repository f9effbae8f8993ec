from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

# Workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    builder = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
    return builder.config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints"))).getOrCreate()


@pytest.fixture(scope="session")
def documents(spark):
    """Rows made up for the tests: near and exact copies, shared passages, odd and empty texts."""
    import random

    draw = random.Random(5)
    words = ["".join(draw.choice(["ba", "co", "di", "fu", "ge"]) for _ in range(3)) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", "", ".", "\n"]) for _ in range(n))

    base = [prose(draw.randint(20, 200)) for _ in range(12)]
    passage = prose(90)
    texts = [None, "", " \n ", "one", "Été à la plage! 🙂", "la " * 400, "x" * 900, *base]
    for text in base[:8]:
        tokens = text.split(" ")
        for _ in range(4):
            changed = list(tokens)
            for _ in range(draw.randint(0, 4)):
                changed[draw.randrange(len(changed))] = draw.choice(words)
            texts.append(" ".join(changed))
    texts += [f"{prose(30)} {passage} {prose(30)}" for _ in range(6)] + [base[0], base[0]]
    rows = [(i, t, "en", f"s{i}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans long")
