"""A small corpus of made-up texts with the odd cases every operator must handle."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, shard string"


@pytest.fixture(scope="session")
def odd_texts():
    line = " ".join(f"word{i % 37}{'abcdef'[i % 6]}" for i in range(70))
    changed = line.replace("word5f", "other")
    return [None, "", "  \t\n ", "one", line, line, changed, "Intro text first. " + line + "\nand an end", line.upper(),
            "é ü 漢字 Привет " * 30, "x" * 5000, " ".join(["same"] * 400), "a  b \n\n c\x0bd " + line,
            " ".join(str(i * i) for i in range(3000))]


@pytest.fixture(scope="session")
def corpus(spark, odd_texts):
    """Documents with nulls in every column, repeated texts, and columns whose names operators use themselves."""
    rows = [(i, t, None if i % 3 else "en", "src", None if t is None else len(t), None, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
