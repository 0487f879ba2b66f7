import pytest

from riskline.llm.common import number_rows

WORDS = "alpha beta gamma delta omega sigma river stone cloud tower maple cedar birch amber coral pearl".split()


def sentence(seed, length):
    """A text that depends on the seed alone."""
    out = []
    for _ in range(length):
        seed = (seed * 1103515245 + 12345) % 2**31
        out.append(WORDS[seed // 65536 % len(WORDS)] + str(seed // 1024 % 7))
    return " ".join(out)


@pytest.fixture(scope="session")
def rows():
    """Ids and texts with nulls, empty and very long texts, ties and repeated rows."""
    long = sentence(99, 9000)
    return [(1, sentence(1, 40)), (2, sentence(2, 60)), (3, None), (4, ""), (4, ""), (5, " \n "), (6, long), (7, sentence(1, 40)),
            (None, sentence(3, 30)), (8, "Éa ß! it's 日本 <|endoftext|> <|ENDOFTEXT|>"), (9, "x"), (2, sentence(2, 60)),
            (10, sentence(2, 60) + " tail"), (11, "... 123 ---")]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    names = ["score", "fp", "digest", "ids", "hash", "n", "y", "block", "lang_pred", "kept"]
    made = spark.createDataFrame([(i, t, None if i == 3 else "aa", *["own"] * len(names)) for i, t in rows],
                                 "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    return number_rows(made.coalesce(2)).drop("__row")


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.limit(0)
