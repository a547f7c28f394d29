"""Counts equal what the library gives for whole texts."""

import os

import pytest
from faresight.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from faresight.sources.tables import read_source
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
COUNTER = TokenCounter(LIBRARY.to_str(), whole_tokens(LIBRARY))
PARTS = st.sampled_from([" ", "  ", "\n", "\t\n ", "it's", "I'LL", "don't", "<|endoftext|>", "naïve", "日本", "12", "½", "…", "՘", "", " ", "\x1c", "x" * 50])


@settings(max_examples=3000, deadline=None)
@given(st.lists(PARTS | st.text(max_size=6), max_size=12).map("".join))
def test_any_text_counts_as_the_library_counts_it(text):
    assert COUNTER.count(text) == len(LIBRARY.encode(text).ids)


def test_documents_count_as_the_library_counts_them(spark, data_root):
    documents = read_source(spark, f"{data_root}/odd", "documents")
    for row in count_tokens(documents, PATH).collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(LIBRARY.encode(text).ids))
        assert row.over_limit == (row.n_tokens > 1024)


def test_odd_columns_and_other_tokenizers(spark):
    rows = spark.createDataFrame([(None, None, 7), (1, "", 7), (1, "a b", 7)], "doc_id long, text string, N_Tokens int")
    assert sorted(r.n_tokens for r in count_tokens(rows, PATH).collect()) == [0, 0, 2]
    assert count_tokens(rows.limit(0), PATH).count() == 0
    with pytest.raises(ValueError):
        count_tokens(rows, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
