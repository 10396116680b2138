"""Tests that word-by-word encoding produces the same token IDs as full-text encoding."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import generate_text
from tillwatch.llm import recipe, tokenizing
from tillwatch.llm.tokenizing import tokenize_batches, vocabulary_path

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "'s",
    "^",
    "Σ",
    "é",
    "́",
    "\xa0",
    "　",
    "\x85",
    *"1.,",
    "<|endoftext|>",
]


def assert_encoding_matches_tokenizer(tokenizer_path, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = [
        ids[start:stop].tolist()
        for _, ids, offsets in tokenize_batches([batch], tokenizer_path, 7)
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


@pytest.mark.parametrize(
    "vocabulary", [recipe.PACKING_VOCABULARY, recipe.EXPORT_VOCABULARY]
)
def test_encodes_edge_case_texts_with_small_chunks_and_cache(monkeypatch, vocabulary):
    monkeypatch.setattr(tokenizing, "_TEXT_BYTES_AT_ONCE", 3000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 50_000)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    assert_encoding_matches_tokenizer(
        vocabulary_path(vocabulary),
        [*texts, generate_text(rng, 5000), "x" * 5000, "", ""],
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(recipe.PACKING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert_encoding_matches_tokenizer(
        str(tmp_path / "prefixed.json"), ["one\ntwo three", "", "\nfour"]
    )
