"""Ids from cut-up texts equal those of the tokenizer library on whole texts."""

import os

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rateflow.llm.token_ids import library_encoder

# Letters of several scripts, contractions, marks, digits, white space and a special token's string.
PARTS = ["a", "The", "é", "ß", "×", "д", "中", "é", "'", "'s", "'ll", ",", "...", "$$", "7", "½", " ", "  ", "\n", "\t", " ", "😀", "_", "`", "<|endoftext|>"]

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
LIBRARY.encode_special_tokens = True


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=4))
def test_ids_are_those_of_whole_texts(texts):
    ids, bounds = library_encoder(PATH).ids(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]


def test_forgotten_words_are_encoded_anew():
    encoder = library_encoder.__wrapped__(PATH)
    encoder._max_known = 6
    for texts in (["one two three four, five six"], ["two seven! six eight"], ["six two, one nine eight"]):
        ids, _ = encoder.ids(pa.array(texts))
        assert ids.tolist() == LIBRARY.encode(texts[0], add_special_tokens=False).ids
    assert len(encoder._known) < 12
