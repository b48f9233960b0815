import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reqgauge.llm.texts import Texts
from tests.llm import brute_force

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAé \n\t\x1c\u00a0", max_size=12), max_size=8
)


@given(TEXTS_STRATEGY, st.integers(1, 20))
@settings(deadline=None)
def test_chunks_and_words_respect_text_boundaries(texts, max_bytes):
    actual = []
    for row_slice, chunk in Texts.of(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).chunks(max_bytes):
        assert len(chunk) == row_slice.stop - row_slice.start and (
            len(chunk.raw) <= max_bytes or len(chunk) == 1
        )
        words = chunk.lowered().words()
        decoded_words = [
            word.decode() for word in words.distinct.take(words.codes).to_pylist()
        ]
        actual += [
            decoded_words[start:end]
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == [
        brute_force.words(brute_force.lower_ascii(text)) for text in texts
    ]
