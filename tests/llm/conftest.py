import pytest

from reelrank.llm.bpe import load_vocabulary
from tests.llm.support import edge_case_documents, generate_text, write_tables


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def odd_texts(tmp_path_factory):
    """Write synthetic text tables with nulls and duplicate rows, and return their directory."""
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (1, 1, "assistant", "b")]
    turns += [
        (1, None, None, "[INST]"),
        (None, 0, "tool", "<\\s>"),
        (None, 0, "tool", "<\\s>"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_texts"),
        documents=edge_case_documents(),
        labels=[
            (20, 1, 0),
            (20, 1, None),
            (3, None, None),
            (None, 0, 1),
            (0, 0, 0),
            (99, 0, 1),
        ],
        benchmark=[
            (0, generate_text(3, 20)),
            (0, generate_text(3, 20)),
            (None, "one"),
            (2, None),
        ],
        pages=[
            (0, None, None),
            (None, "", "<p>a"),
            (1, "http://a/", ""),
            (1, "http://a/", ""),
        ],
        conversations=turns,
    )
