"""Word-level token ids against the tokenizers library, on unusual texts."""

import os
import random

import pytest
import tokenizers

from clickscope.llm.encoding import VOCABULARY, Encoder, Vocabulary, compile_lexicon

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def both():
    library = tokenizers.Tokenizer.from_file(PATH)
    library.no_truncation()
    library.no_padding()
    with open(PATH, encoding="utf-8") as file:
        return Encoder(Vocabulary(file.read()), compile_lexicon([], [])), library


def assert_same(both, text):
    encoder, library = both
    [ids] = encoder.encode([text])
    expected = library.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == expected
    assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("separator", "\x1c\x1d\x1e\x1f\x85\xa0\x0b 　")
def test_separators_next_to_white_space(both, separator):
    for text in (f" a{separator}b", f"a{separator}b ", f"{separator} a {separator}", separator, f"\n{separator}{separator}\n"):
        assert_same(both, text)


@pytest.mark.parametrize("size", [399, 400, 401, 5000])
def test_long_words(both, size):
    rng = random.Random(size)
    for letters in ("abcdefghing", "a", "aé漢", "!?"):
        assert_same(both, "".join(rng.choices(letters, k=size)))
