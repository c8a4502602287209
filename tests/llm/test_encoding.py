from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from seatledger.llm import encoding, recipes
from seatledger.llm.encoding import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *"ab Z1.,!'\n\t\r<é\u0301\u00a0\u0085\u2003\u3000Σ漢😀\x1c",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    | st.text()
    | st.none()
)


def assert_matches_unchunked_encoding(vocabulary, tokenizer, texts):
    token_ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        [*encoded.ids, vocabulary.end_id] for encoded in expected
    ]


@pytest.mark.parametrize("named", [recipes.byte_vocabulary, recipes.word_vocabulary])
def test_per_word_encoding_matches_unchunked_encoding(named):
    tokenizer = Tokenizer.from_file(named().path)
    assert_matches_unchunked_encoding(named(), tokenizer, EDGE_CASE_TEXTS)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=8))
    def check(texts):
        assert_matches_unchunked_encoding(named(), tokenizer, texts)

    check()


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_KNOWN_BYTES", 500)
    vocabulary = recipes.byte_vocabulary()
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for seed in range(20):
        assert_matches_unchunked_encoding(
            vocabulary,
            tokenizer,
            [generate_text(seed, 80), generate_text(seed + 1, 80)],
        )


def test_context_sensitive_tokenizer_receives_unchunked_texts(tmp_path):
    tokenizer = Tokenizer.from_file(recipes.byte_vocabulary().path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    assert_matches_unchunked_encoding(
        Vocabulary(path, 0), tokenizer, EDGE_CASE_TEXTS[:-1]
    )


def test_invalid_utf8_bytes_become_replacement_characters():
    # Synthetic text, deliberately corrupted for this test.
    corrupt = pa.array([b"ab\xff cd"]).view(pa.string())
    sanitized = pa.array(["ab� cd"])
    encode = recipes.byte_vocabulary().encode
    assert encode(corrupt)[0].tolist() == encode(sanitized)[0].tolist()
