from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm.token_files import pack, read_token_files, unpack, write_token_files
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_any_range_of_packed_ids_comes_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 200_001, np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-200_001 * bits // 8)
    for start, stop in ((0, 200_001), (0, 0), (13, 14), (500, 200_001), (65_530, 131_080)):
        assert unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def digest(ids: np.ndarray) -> int:
    return zlib.crc32(ids.tobytes())


@pytest.mark.parametrize("name, plain", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_hold_what_the_tokenizer_gives(spark, documents, tmp_dir, name, plain):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*ODD_TEXTS, "it's İstanbul ΣΑΣ é <|endoftext|> a b c\x85d\x1ce", "d'l'été 12ab"]
    texts += ["été,### THE the. ne.re,&&& l'été's <|ENDOFTEXT|> A<|endoftext|>B x²! 中文. e\u0301. \u0301a", "don't. 'tis' o'. I'm**"]
    write_token_files(documents(texts), f"{tmp_dir}/t", file, 2, plain_words=plain, block_ids=100)
    found = read_token_files(spark, f"{tmp_dir}/t", digest).orderBy("doc_id").collect()
    tokenizer, start, expected = Tokenizer.from_file(file), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), digest(ids)))
        start += len(ids)
    assert [tuple(row) for row in found] == expected


def test_repeated_documents_and_an_empty_table(spark, documents, tmp_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(["one two", "three", None])
    write_token_files(docs.union(docs), f"{tmp_dir}/twice", file, 2, plain_words=True)
    rows = read_token_files(spark, f"{tmp_dir}/twice", digest).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [0, 0, 1, 1, 2, 2]
    assert [row.start for row in rows] == list(np.cumsum([0, *(row.n_tokens for row in rows)])[:-1])
    write_token_files(documents([]), f"{tmp_dir}/none", file, 2, plain_words=True)
    assert read_token_files(spark, f"{tmp_dir}/none", digest).count() == 0
