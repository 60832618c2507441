"""Unseen words are encoded by the tokenizer's model alone wherever that gives the same ids."""

from __future__ import annotations

import os
from collections.abc import Sequence

import pytest
from tokenizers import Tokenizer

from gridspark.llm.token_files import WordEncoder


class Watched:
    """A tokenizer that notes which texts it normalises and splits."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.seen = tokenizer, tokenizer.model, []

    def encode(self, text: str, **options):
        self.seen.append(text)
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts: Sequence[str], **options):
        self.seen.extend(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_of_letters_and_signs_skip_normalising(path):
    text = "Élan qwertzuë, naïvetés$$$ plain... übergröße!? naïvetés$$$"
    encoder = WordEncoder(path)
    encoder.tokenizer = watched = Watched(encoder.tokenizer)
    ids = encoder.encode(text).tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert not [x for x in watched.seen if any(c.isalpha() for c in x)]


@pytest.mark.parametrize("text", [
    "it's IT'S its' 'tis a'b ''", "x1,2. 10,000 3rd", "İstanbul ŉ ǅ", "été, ́a",
    "ΣίσυφοΣ", "a b c\x85d", "中文, ok", "“quoted.” end.", "_under_ -dash-", ""])
def test_odd_words_have_the_tokenizers_ids(path, text):
    assert WordEncoder(path).encode(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
