import os


import pytest
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm.tokens import Encoder, default_file, split_pieces

PIECES = st.sampled_from(["a", "The", " ", "  ", "\n", "\t ", " \n", "12", "'s", "é", "!?", " ", " ", "日本", "<|endoftext|>", "🙂", "don't", "x1.", "\u00a0", "\ue000",
                         ",", "'", "\r\n", "\x1c", "\x85", "\u1680", "\u2009", "\u3000", "×", "ж", "ß", "’", "_"])


@pytest.fixture(scope="module")
def whole():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    t = Tokenizer.from_file(default_file())
    t.encode_special_tokens = True
    return t


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(PIECES, max_size=14).map("".join), min_size=1, max_size=4))
def test_equals_whole_text_encoding(whole, texts):
    ids, bounds = Encoder.of(default_file())(pa.array(texts), 7)
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids + [7]


def test_words_are_pieces_of_their_own_whatever_follows_them():
    texts = pa.array(["left out", "a word, a word. été!\n a\nword don't", None, "", "a", "3.5"]).fill_null("")[1:]
    pieces, edges = split_pieces(texts)
    assert [pieces[a:b].to_pylist() for a, b in zip(edges, edges[1:])] == [
        ["a", " word", ",", " a", " word", ".", " été", "!", "\n a", "\nword", " don", "'t"], [], [], ["a"], ["3", ".5"]]
