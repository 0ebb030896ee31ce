"""BPE tests that use the tokenizers library as the reference implementation."""

import hashlib
import os
import random
import struct

import pytest
import tokenizers

from beatbook.llm.bpe import (
    TOKENIZER_DIR_ENV_VAR,
    DEFAULT_VOCABULARY_FILE,
    Tokenizer,
    pack_token_ids,
    with_tokens,
)
from beatbook.llm.queries import token_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support.city import write_parquet
from tests.support.compare import collect_rows

# Fragments that exercise the pre-tokenization rules.
TEXT_FRAGMENTS = [
    *"'''   \n\t\xa0\x1c\x85sStmd1½é.!",
    "re",
    "ve",
    "ll",
    "l",
    "<|endoftext|>",
    "<|",
    "😀",
    "字",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY_FILE)
    )


def assert_matches_reference_tokenizer(docs, tokenizer, reference_tokenizer):
    actual = collect_rows(
        with_tokens(docs, tokenizer).withColumn(
            "decoded", tokenizer.decode("token_ids")
        )
    )
    for row in actual:
        expected = reference_tokenizer.encode(
            row["text"] or "", add_special_tokens=False
        ).ids
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (
            expected,
            len(expected),
            row["text"] or "",
        )
    return actual


def test_matches_reference_on_edge_cases_and_long_inputs(spark, tokenizer, library):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50_000),
        "a" * 50_001,
        " " * 3_000,
        "".join(rng.choices("ethans", k=60_000)),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    actual = assert_matches_reference_tokenizer(
        with_colliding_columns(documents(spark, rows)), tokenizer, library
    )
    assert len(actual) == len(rows)
    assert_colliding_columns_preserved(actual)


def test_matches_reference_on_contractions_whitespace_and_special_tokens(
    spark, tokenizer, library
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer(
        documents(spark, enumerate(texts)), tokenizer, library
    )


def test_matches_reference_across_unicode_scripts(spark, tokenizer, library):
    code_points = [cp for cp in range(0x33500) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert_matches_reference_tokenizer(
        documents(spark, enumerate(texts)), tokenizer, library
    )


def test_decoding_matches_reference_and_packing_is_little_endian(
    spark, tokenizer, library
):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(256), 50_256, 50_257, 99_999], k=rng.randrange(9))
        for _ in range(3_000)
    ]
    df = documents(spark, zip([*id_lists, None, [64, None, -1, 65]]), "ids array<int>")
    for ids, text, packed in df.select(
        "ids", tokenizer.decode("ids"), pack_token_ids("ids")
    ).collect():
        valid_ids = [token_id for token_id in ids or () if token_id not in (None, -1)]
        assert text == library.decode(valid_ids, skip_special_tokens=False)
        assert valid_ids != (ids or []) or packed == struct.pack(
            f"<{len(valid_ids)}I", *valid_ids
        )


def test_query_computes_digests_from_single_round_trip(
    spark, library, tmp_path, capsys
):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's<|endoftext|> over",
        generate_text(random.Random(4), 5_000),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_parquet(rows, "doc_id bigint, text string", tmp_path / "documents.parquet")
    result = token_round_trip(spark, str(tmp_path))
    result.explain()
    assert capsys.readouterr().out.count("round_trip(") == 1
    for (_, *actual), text in zip(sorted(result.collect()), texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        assert actual == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="only byte-level BPE"):
        Tokenizer.load(
            spark, os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
        )


def test_empty_input_returns_no_rows(spark, tokenizer, library):
    assert (
        assert_matches_reference_tokenizer(documents(spark, []), tokenizer, library)
        == []
    )
