"""Encoders against the tokenizers and tiktoken libraries, and the code format by round trips."""

import base64
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from accesslens.llm import bpe, token_store
from accesslens.llm.pieces import PieceEncoder


@pytest.fixture(scope="module")
def exact():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_ranks().splitlines())}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_agrees_with_tiktoken(spark, odd_docs, texts, exact):
    for row in bpe.check_round_trip(odd_docs, bpe.read_ranks()).collect():
        text = (texts[row["doc_id"]] if row["doc_id"] is not None else "x") or ""
        ids = exact.encode_ordinary(text)
        assert row["n_tokens"] == len(ids), text[:40]
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encode_documents(odd_docs, bpe.read_ranks()).where("doc_id = 5").first()["ids"] == exact.encode_ordinary("x")


def test_bpe_on_random_parts(exact):
    random.seed(3)
    coder = bpe.BytePairCoder(bpe.read_ranks())
    for alphabet in ("ab", "etaoin srhl", "aé日 \n'.1s", "-=_*"):
        made = ["".join(random.choices(alphabet, k=random.choice([1, 3, 9, 40, 300]))) for _ in range(150)]
        ids, ends = coder.encode_texts(made)
        for text, own in zip(made, np.split(ids, ends[:-1])):
            assert own.tolist() == exact.encode_ordinary(text), text
            assert coder.decode(own) == text.encode()


def test_bpe_holds_a_small_share_of_the_parts_in_matrices():
    random.seed(4)
    coder = bpe.BytePairCoder(bpe.read_ranks())
    parts = [bytes(random.choices(b"etaoinsrhl", k=128)) for _ in range(12_000)]
    tracemalloc.start()
    coder.encode_parts(parts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 6 * 8 * sum(map(len, parts)), most


def test_bpe_tasks_leave_no_pieces_in_their_process(spark):
    ranks = bpe.read_ranks()
    docs = spark.range(0, 800, 1, 8).selectExpr("id AS doc_id", "concat('made up ', id) AS text")
    assert bpe.encode_documents(docs, ranks).where("size(ids) > 0").count() == 800

    def kept(batches):
        yield from (pa.RecordBatch.from_pydict({"n": [len(bpe._coder(ranks).encode_texts.numbers)]}) for _ in batches)

    assert {r["n"] for r in docs.mapInArrow(kept, "n bigint").collect()} == {0}


def test_stored_tokens(spark, odd_docs, texts, scratch):
    library = Tokenizer.from_str(token_store.read_tokenizer())
    token_store.write_tokens(odd_docs.where("doc_id IS NOT NULL").distinct(), f"{scratch}/t", token_store.read_tokenizer())
    start = 0
    for row in token_store.read_tokens(spark, f"{scratch}/t").orderBy("doc_id").collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_plain_encoder_agrees_with_the_library():
    random.seed(6)
    library, encode = Tokenizer.from_str(token_store.read_tokenizer()), token_store.plain_encoder(token_store.read_tokenizer())
    for alphabet in ("ab c", "stremvldx' ", "aé ßñ.,'s\n", "a1 .\t\n\x0b\x1c\x00\x7f_", "жя ҂ a×÷ªº²½ ", "e\u0301é\u0100 \x85\xa0日.a"):
        made = ["".join(random.choices(alphabet, k=random.choice([0, 1, 3, 9, 40, 300]))) for _ in range(200)]
        ids, ends = encode(made)
        for text, own in zip(made, np.split(ids, ends[:-1])):
            assert own.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_new_pieces_do_not_copy_all_known_ones():
    encode = PieceEncoder(lambda pieces: (np.array([len(p) for p in pieces], np.uint32), np.ones(len(pieces), np.int64)))
    encode([" ".join(map(str, range(10_000)))])
    encode(["one more"])
    known = encode.flat, encode.counts, encode.starts
    ids, ends = encode(["then another 7"])
    assert (ids.tolist(), ends.tolist()) == ([4, 8, 2], [3])
    assert all(a is b for a, b in zip(known, (encode.flat, encode.counts, encode.starts)))


def test_codes_give_any_id():
    rng = np.random.default_rng(5)
    for n in (0, 1, 7, 511, 512, 513, 5000):
        ids = rng.integers(0, 1 << rng.integers(1, 32, n)).astype(np.uint32) if n else np.zeros(0, np.uint32)
        codes = token_store.Codes(token_store.pack(ids))
        assert codes.all().tolist() == ids.tolist()
        assert all(codes[int(i)] == ids[i] for i in rng.integers(0, n, min(n, 200)))
        with pytest.raises(IndexError):
            codes[n]


def test_empty_tables(spark, no_docs, scratch):
    assert bpe.check_round_trip(no_docs, bpe.read_ranks()).count() == 0
    token_store.write_tokens(no_docs, f"{scratch}/none", token_store.read_tokenizer())
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0
