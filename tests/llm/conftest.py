import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write edge-case, duplicate and very long documents, and benchmark items of varying length."""
    benchmark_text = generate_text(900, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60) for seed in range(20)),
        f"{generate_text(20, 40_000)} {benchmark_text.upper()}, under the MIT license",
        f"{generate_text(21, 7)} " * 4,
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[(3 * i - 9, text) for i, text in enumerate(texts)],
        benchmark=[
            (10, benchmark_text),
            (9, benchmark_text),
            (2, "One"),
            (3, "a a a"),
            (4, None),
            (5, "?!"),
        ],
    )


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else sample_dir("sf0.001")
