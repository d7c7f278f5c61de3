from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pushtide.llm import byte_bpe, queries
from pushtide.llm.corpus import get_tokenizer_path
from tests.helpers import get_data_folder, make_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs,
    read_rows_by_id,
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(get_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def codec(ranks) -> byte_bpe.ByteBpeCodec:
    return byte_bpe.ByteBpeCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_hash_is_minimal_and_perfect(ranks):
    for keys in (pa.array(list(ranks)), pa.array([b"one"])):
        assert sorted(byte_bpe.PerfectHash(keys)(keys)) == list(range(len(keys)))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("aaest'l1.é日🙂   \n\t\x1c\x85  　", max_size=30), max_size=4))
def test_token_ids_match_tiktoken(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.binary()))["token_ids"]
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_handles_edge_cases_and_column_name_collisions(spark, ranks, expected_ids):
    rows = [(None, text, 1, 2) for text in EDGE_CASE_TEXTS * 2]
    docs = make_dataframe(spark, f"{DOCS_SCHEMA}, n_tokens int, _spare int", rows)
    result = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.token_ids, row.decoded) == (
            expected_ids(row.text),
            (row.text or "").encode(),
        )
        assert (row.n_tokens, row._spare) == (len(row.token_ids) // 4, 2)
    assert byte_bpe.round_trip(make_docs(spark, []), ranks).collect() == []


def test_invalid_vocabulary_or_token_id_raises(spark, codec):
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.encode(make_docs(spark, []), {b"a": 0})
    with pytest.raises(IndexError):
        codec.decode(pa.array([b"\xff" * 4]))


def test_query_returns_digests_of_token_ids_and_text(spark, expected_ids):
    folder = get_data_folder("sf0.001")
    result = index_by_id(queries.compute_token_digests(spark, folder))
    for doc_id, doc in read_rows_by_id(folder, "documents").items():
        ids, text = expected_ids(doc["text"]), doc["text"].encode()
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text)]
        assert list(result[doc_id].values()) == [doc_id, len(ids) // 4, *digests]
