import hashlib
import json
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridwright.llm import bpe, queries
from gridwright.llm.bpe_vocabulary import Vocabulary
from gridwright.plans.shaping import create_local_table
from tests.helpers import plan_of, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_documents, table_rows

TEXT_FRAGMENTS = [
    *"aaabeinst '.,!0 \n\t\r\x0b\x1c\x85\xa0   　ßİΣςǅéẸ́́한가漢😀²Ⅷ﻿",
    *[
        "the",
        "ing",
        "'s",
        "'LL",
        "  ",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request, tokenizer_dir):
    return tokenizer_dir / request.param


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path.read_text(encoding="utf-8"))


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference(vocabulary, tokenizer, texts):
    encoded = pa.concat_arrays(
        [ids for _, ids in bpe.Encoder(vocabulary).encode(pa.array(texts, pa.string()))]
    )
    expected = reference_token_ids(tokenizer, texts)
    assert [
        text
        for text, a, b in zip(texts, encoded.to_pylist(), expected, strict=True)
        if a != b
    ][:3] == []
    decoded = bpe.Decoder(vocabulary).decode(encoded).to_pylist()
    assert decoded == tokenizer.decode_batch(expected, skip_special_tokens=False)


def test_random_texts_match_reference(vocabulary, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(6000)
    ]
    assert_matches_reference(vocabulary, library, [*EDGE_CASE_TEXTS, *texts])


def test_unicode_characters_match_reference(vocabulary, library):
    code_points = [
        *range(0x800),
        *range(0x800, 0xD800, 23),
        *range(0xE000, 0x20000, 41),
    ]
    assert_matches_reference(
        vocabulary,
        library,
        [f"ab{c}c {c}{c}  1{c} {c}!" for c in map(chr, code_points)],
    )


def test_equal_rank_merges_apply_left_to_right(vocabulary, library):
    assert_matches_reference(
        vocabulary,
        library,
        [unit * n for unit in [*"aoz!.-=* ", "ha", "😂"] for n in range(1, 70)],
    )


def test_concatenated_vocabulary_tokens_match_reference(vocabulary, library):
    rng = random.Random(1)
    tokens = [
        token
        for token in sorted(library.get_vocab())
        if token.isascii() and token.isalpha()
    ]
    assert_matches_reference(
        vocabulary, library, ["".join(rng.choices(tokens, k=3)) for _ in range(10_000)]
    )


def test_batch_of_only_null_and_empty_texts(vocabulary, library):
    assert_matches_reference(vocabulary, library, [None, ""])


def test_edge_case_rows_round_trip_on_spark(spark, path, library):
    docs = make_edge_case_documents(spark).coalesce(1)
    encoded_df = bpe.encode_documents(docs, path, decoded=True)
    assert "Exchange" not in plan_of(encoded_df)
    rows = encoded_df.withColumn("again", bpe.decode("token_ids", path)).collect()
    for row, doc in zip(rows, docs.collect(), strict=True):
        [ids] = reference_token_ids(library, [doc.text])
        text = library.decode(ids, skip_special_tokens=False)
        assert tuple(row) == (doc.doc_id, len(ids), ids, text, text)
        assert path.name.startswith("word") or text == (doc.text or "")


def test_unknown_ids_are_skipped(spark, path, library):
    ids_df = create_local_table(
        spark, [(None,), ([],), ([-5, 600, None, 10**6, 601],)], "ids array<int>"
    ).coalesce(1)
    assert collect_sorted_tuples(ids_df.select(bpe.decode("ids", path))) == [
        ("",),
        ("",),
        (library.decode([600, 601]),),
    ]


def test_rejects_unsupported_normalizer(path):
    with pytest.raises(ValueError, match="word rules"):
        Vocabulary(
            json.dumps(
                json.loads(path.read_text(encoding="utf-8"))
                | {"normalizer": {"type": "NFKC"}}
            )
        )


def test_token_digests_query_matches_reference(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_path()))
    docs = table_rows(corpus_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc, ids in zip(
            docs, reference_token_ids(tokenizer, [doc["text"] for doc in docs])
        )
    ]
    assert collect_sorted_tuples(queries.token_digests(spark, corpus_dir)) == sorted(
        expected
    )
