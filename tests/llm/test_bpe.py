import json
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import read_table_rows
from tillworks.llm import bpe
from tillworks.llm.batches import MemoCache
from tillworks.llm.queries import default_vocabulary, token_digests

FAST_PATH_CHARS = [
    chr(code) for code in range(0x2100) if not bpe.SLOW_PATH_CHAR.match(chr(code))
]
EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    "  ",
    "ΟΔΟΣ",
    "İ",
    "é",
]


def vocabulary(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def agree(request):
    """Return a function asserting that encoding and decoding match the ``tokenizers`` library."""
    codec = bpe.Codec(Path(vocabulary(request.param)).read_text(encoding="utf-8"))
    reference = Tokenizer.from_file(vocabulary(request.param))

    def assert_matches_reference(*texts):
        ids = [reference.encode(text, add_special_tokens=False).ids for text in texts]
        assert list(map(codec.encode, texts)) == list(map(packed, ids))
        ids += [[*row_ids[1:], 10**6] for row_ids in ids]
        decoded = codec.decode(pa.array(map(packed, ids))).to_pylist()
        assert decoded == [
            reference.decode(row_ids, skip_special_tokens=False) for row_ids in ids
        ]

    return assert_matches_reference


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.one_of(
            st.text(max_size=5),
            st.text(FAST_PATH_CHARS),
            st.sampled_from(EDGE_CASE_TEXTS),
        )
    )
)
def test_arbitrary_text_matches_reference_tokenizer(agree, parts):
    agree("".join(parts))


def test_fast_path_characters_match_reference_tokenizer(agree):
    for character in FAST_PATH_CHARS:
        agree(f"a{character}b {character}{character}1 .{character}'s {character}")


def test_batch_decoding_preserves_row_boundaries(agree):
    agree(
        "",
        "so so  So",
        " ",
        "so\v\f's \u0301a\x1cso\x85so",
        "",
        *EDGE_CASE_TEXTS,
        " ".join(EDGE_CASE_TEXTS),
        "",
    )


def test_decode_rejects_truncated_token_ids():
    codec = bpe.Codec(Path(default_vocabulary()).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="four bytes"):
        codec.decode(pa.array([b"\1\0", b"\0\0"]))


def test_very_long_words_match_reference_tokenizer(agree):
    agree("a" * 50_001)
    agree(random_text(random.Random(1), 10_000).replace(" ", ""))


def test_sample_documents_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(default_vocabulary())
    expected = []
    for row in read_table_rows(sample_dir("sf0.001"), "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            packed(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    digests = token_digests(spark, sample_dir("sf0.001"))
    assert get_physical_plan(digests).count("each_text(") == 1
    assert_same_rows(digests, expected)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " 😀\r\n\0"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 500_000),
    ]
    docs = documents(
        spark, [(*row, 1, 2) for row in rows], ", token_ids INT, decoded INT"
    )
    path = vocabulary("byte_bpe_50k")
    decoded = bpe.decode(bpe.encode(docs, path), path).drop("token_ids")
    assert_same_rows(decoded, [(doc_id, text, text or "") for doc_id, text in rows])


def test_encode_rejects_unsupported_normalizer(spark, tmp_path):
    spec = json.loads(Path(default_vocabulary()).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_memo_cache_respects_capacity():
    cache = MemoCache(str, capacity=10)
    assert [cache[number] for number in range(100)] == list(map(str, range(100)))
    assert len(cache) <= 10 and 0 in cache
