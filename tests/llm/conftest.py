import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, wordless and very long texts, repeated rows, ids and texts, null columns."""
    prose = "The quick brown fox jumps over the lazy dog while seven wizards brew strong coffee near the old harbour wall today. "
    rows = [
        (1, prose + "One ends here.", "en", "a"),
        (1, prose + "One ends here.", "en", "a"),
        (2, prose + "One ends here.", None, "b"),
        (2, "Another text under the same id, short.", "en", None),
        (3, None, "en", "a"),
        (4, "", None, None),
        (5, " \n\t\x0b ", "de", "a"),
        (None, "A text without an id.", "en", "a"),
        (6, " ".join(f"word{i}" for i in range(60_000)), "en", "a"),
        (7, "x" * 200_000, "en", "a"),
        (8, "İstanbul ΣΑΣ naïve 日本語 a\x1cb ¡ \U0001f600!", "fr", "a"),
    ]
    rows = [(*r, 0, "extra", i) for i, r in enumerate(rows)]
    kinds = "doc_id bigint, text string, lang string, source string, row bigint, code string, doc bigint"
    return spark.createDataFrame(rows, kinds)


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
