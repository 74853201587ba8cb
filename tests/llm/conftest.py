import pytest

#: Made-up texts: ordinary ones, repeats, blanks, odd characters and one long run without a space.
TEXTS = [
    "The quick brown fox jumps over the lazy dog, isn't it?",
    "The quick  brown fox\njumps over the lazy dog, isn't it?",
    "",
    None,
    " \t\n ",
    "x",
    "two words",
    "日本語の文章 と 'quotes'  \u00a0 non-breaking\x1c\x85 odd  spaces ",
    "a" * 3000 + "!?" * 200,
    "<|endoftext|> is ordinary text 12345 ½ x²",
    "All Rights Reserved. Licensed under CC BY-NC 4.0.",
    " leading and trailing ",
    "word " * 5000,
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The texts with a repeated row, a null identifier and columns named like those that operators make."""
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(5, "x"), (None, "x")]
    return spark.createDataFrame(
        [(i, t, "k", 1, ["z"], True) for i, t in rows],
        "doc_id bigint, text string, key string, n int, ids array<string>, kept boolean",
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
