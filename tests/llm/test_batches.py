import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from labelgrove.llm import batches
from labelgrove.llm.batches import TextSegments
from tests.llm import brute_force as direct


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\t\x0b\x1c\u00a0"), max_size=6))
def test_word_and_line_segments_match_brute_force(texts):
    def to_pairs(segments):
        return list(zip(segments.owners, segments.each(segments.distinct)))

    array = pa.array(texts, pa.string())
    assert to_pairs(TextSegments.words(array)) == [
        (i, word) for i, text in enumerate(texts) for word in direct.words(text)
    ]
    expected_lines = [
        (i, line)
        for i, text in enumerate(texts)
        for line in text.split("\n")
        if direct.words(line)
    ]
    assert to_pairs(TextSegments.lines(array)) == expected_lines


def test_slices_cover_all_texts_without_splitting_any(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = pa.array(["abc", "defg", "", "x" * 50, "", "0123456", "ab"])
    chunks = [
        texts[text_slice].to_pylist() for text_slice in batches.iter_slices(texts)
    ]
    assert chunks == [["abc", "defg", ""], ["x" * 50], ["", "0123456"], ["ab"]]


def test_sanitize_utf8_replaces_invalid_bytes(spark):
    # The 0xFF byte is deliberately invalid UTF-8 (synthetic test data).
    df = spark.sql("SELECT string(x'61FF62') AS text")
    assert df.select(batches.sanitize_utf8("text")).first()[0] == "a\ufffdb"
