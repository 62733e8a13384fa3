"""Token files give back the ids that the tokenizer's library gives."""

import os
import random

import numpy as np
import pytest

from ledgerlens.llm import range_coder as C
from ledgerlens.llm import token_files as T


@pytest.fixture(scope="module")
def tokenizer():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.mark.parametrize("ids", [[], [0], [65535], [65535] * 9000, list(range(9000)), [7, 8, 9] * 5000,
                                 np.random.default_rng(1).integers(0, 65536, 20_000), np.random.default_rng(1).geometric(0.01, 30_000)])
def test_blocks_give_back_their_ids(ids):
    ids = np.array(ids, np.uint32)
    blocks = C.encode(ids)
    parts = C.decode(blocks)
    assert np.concatenate([ids[:0], *parts]).tolist() == ids.tolist()
    if len(blocks) > 1:  # each block can be read alone
        assert C.decode(blocks[1:2])[0].tolist() == parts[1].tolist()


def test_repeating_ids_take_little_room_and_damage_is_noticed():
    blocks = C.encode(np.tile(np.random.default_rng(2).integers(0, 50_000, 50), 400))
    assert sum(map(len, blocks)) < 20_000 * 2 / 8
    broken = bytearray(blocks[0])
    broken[len(broken) // 2] ^= 1
    with pytest.raises(ValueError):
        C.decode([bytes(broken)])
    with pytest.raises(ValueError):
        T.unpack_file(T.pack_file(np.arange(9))[:-1])


def test_words_in_the_store_have_the_ids_of_whole_texts(tokenizer):
    r, words = random.Random(3), T.SpacedWords(tokenizer)
    signs = ["a", "Bc", " ", "\n", ".", ",", " ", "é", "12", "'s", "\t", "<|endoftext|>", "\x1d", "ß", "ʼ", "̈", "日本", "\xa0", "\r\n", "İ"]
    for _ in range(3000):
        text = "".join(r.choices(signs, k=r.randint(0, 30)))
        assert words.ids(text) == words.ask(text), ascii(text)


def test_files_hold_every_document_in_order(spark, odd_docs, no_docs, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "FILE_IDS", 5000)  # several files for each task
    words = T.SpacedWords(tokenizer)
    T.write_token_files(odd_docs, tokenizer, str(tmp_path / "files"))
    got = sorted(map(tuple, T.read_token_files(spark, str(tmp_path / "files")).collect()), key=lambda r: r[1])
    ids = [(r["doc_id"], words.ask(r["text"] or "") + T.END_ID.to_bytes(4, "little")) for r in odd_docs.orderBy("doc_id").collect()]
    start = np.concatenate([[0], np.cumsum([len(x) // 4 for _, x in ids])]).tolist()
    assert got == [(k, s, len(x) // 4, bytearray(x)) for (k, x), s in zip(ids, start)]
    T.write_token_files(no_docs, tokenizer, str(tmp_path / "none"))
    assert T.read_token_files(spark, str(tmp_path / "none")).count() == 0
