"""Byte-pair encoding against the tiktoken library, and decoding back to the same bytes."""

import os
import random

import numpy as np
import tiktoken

from kestrel.llm.bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_texts():
    rng = random.Random(6)
    signs = ["the ", "tion", "é", "ß", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "你好", "😀", "don't", "12", "²", "_", "--", "́", "Aa"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(300)]
    return [*texts, None, "", "a" * 5000, "ab" * 3000, "<|endoftext|>", " ", "x \n\n y", texts[0]]


def test_same_ids_as_tiktoken_and_exact_round_trip(spark):
    texts = made_up_texts()
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, token_ids string").repartition(3)
    rows = decode_ids(encode_texts(df, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == own.encode_ordinary(r.text or ""), repr(r.text)
        assert bytes(r.decoded) == (r.text or "").encode()
