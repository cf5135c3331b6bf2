import re

import hypothesis
import numpy as np
import pyarrow as pa
from hypothesis import strategies as st

from quorate.llm.frames import chunks
from quorate.llm.words import NOT_SPACE, TokenizedTexts


@hypothesis.settings(deadline=None)
@hypothesis.given(
    st.lists(st.text("aaaaAb\x00é😀 \n", max_size=60), min_size=1, max_size=6)
)
def test_tokens_hashes_and_offsets_match_regex_tokenization(texts):
    tokens = TokenizedTexts(pa.array(["skipped", *texts])[1:], NOT_SPACE)
    expected = [
        (row, match)
        for row, text in enumerate(texts)
        for match in re.finditer(f"{NOT_SPACE}+", text)
    ]
    starts, ends = tokens.code_points(tokens.rows(), tokens.starts, tokens.ends)
    actual = zip(tokens.rows(), tokens.strings().to_pylist(), starts, ends)
    assert list(actual) == [(row, match[0], *match.span()) for row, match in expected]
    token_strings = [match[0] for _, match in expected]
    assert (
        len(set(token_strings))
        == len(set(tokens.hashes()))
        == len(set(zip(token_strings, tokens.hashes())))
    )


def test_chunks_cover_each_row_once_and_stay_near_target_size():
    texts = pa.array(["x" * 300] * 50 + ["y" * 5000, None] + [""] * 100)
    indices_by_chunk = [np.arange(len(texts))[rows] for rows in chunks(texts, 1000)]
    assert np.concatenate(indices_by_chunk).tolist() == list(range(len(texts)))
    assert max(map(len, indices_by_chunk)) <= 16
