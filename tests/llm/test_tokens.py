import random

import numpy as np
from tokenizers import Tokenizer

from carestar.llm import bpe, token_counts
from carestar.llm.jobs import tokenizer

# Made-up texts with repeated letters, rare scripts, special strings and odd spaces.
TEXTS = [None, "", " ", "a" * 3000, "aaaaaaa", "it's  I'LL \n\n x ", "<|endoftext|>a<|endoftext|><|startoftext|>", "ΣΑΣ é É", "日本 １２\x1c\x85​　", "½²٣",
         "\U0001f600 don''s", *("".join(random.Random(i).choices("abcde .'\n", k=60)) for i in range(300)), *("".join(random.Random(i).choices("ab", k=40)) for i in range(300))]


def test_encoding_and_decoding_equal_the_library(documents, tokenizer_files):
    definition = tokenizer("byte_bpe_50k.json", tokenizer_files)
    library = Tokenizer.from_str(definition)
    rows = bpe.decode(bpe.encode(documents(enumerate(TEXTS)), definition, into="score"), definition, ids="score").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.score, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (r.text or "")


def test_counts_equal_the_library(documents, tokenizer_files):
    definition = tokenizer("word_bpe_49k.json", tokenizer_files)
    library = Tokenizer.from_str(definition)
    for r in token_counts.count_tokens(documents(enumerate(TEXTS)), definition).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text
    assert token_counts.count_tokens(documents([]), definition).count() == 0


def test_ids_are_checked_where_they_are_made(documents, tokenizer_files):
    definition = open(f"{tokenizer_files}/byte_bpe_50k.json", encoding="utf-8").read()
    docs = documents([(1, "Some words, é漢🙂<|endoftext|> and more"), (2, None), (3, ""), (4, "a" * 3000)])
    want = {r.doc_id: bytes(r.token_ids) for r in bpe.encode(docs, definition).collect()}
    got = bpe.encode_checked(docs, definition).collect()
    assert {r.doc_id: bytes(r.token_ids) for r in got} == want and all(r.intact for r in got)
