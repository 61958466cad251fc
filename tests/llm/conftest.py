import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Spark's Python workers find the library through this variable
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def texts(spark):
    """Odd documents, made up for the tests: nulls, empty, repeated and long texts, clashing columns."""
    long_text = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
    rows = [
        (1, "one two three four five six seven eight nine ten"),
        (2, "One Two three four five six seven eight nine ten"),
        (2, "One Two three four five six seven eight nine ten"),
        (3, None), (4, ""), (5, " \t\n "), (6, "alone"), (7, "alone"), (8, long_text), (9, long_text + " tail"),
        (None, "one two three four five six seven eight nine ten"), (10, "été à l'ombre <|endoftext|> 中文 | ok"),
    ]
    return spark.createDataFrame([(i, t, "x", 0, True) for i, t in rows], "doc_id long, text string, id string, size int, kept boolean")
