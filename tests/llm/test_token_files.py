"""Words meet the tokenizers library once for each distinct run of letters or symbols."""

import os

from tokenizers import Tokenizer

from ledgerworks.llm.token_files import WordEncoder

# Made up for this test: capitals, punctuation, contractions, other scripts and a special token as text.
TEXTS = ["Word word, WORD. (word)", "Don't stop, word! l'été ÉTÉ", "ΣΑΣ İstanbul 日本 12.5", "a<|endoftext|>b", "", " "]


def test_known_words_with_punctuation_and_capitals_are_not_new():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    encoder = WordEncoder(library.to_str())
    encoder.encode(TEXTS[:1])
    assert set(encoder.words.index) == {"word", ",", ".", "(", ")"}
    ids, at = encoder.encode(TEXTS)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [library.encode(t, add_special_tokens=False).ids for t in TEXTS]
