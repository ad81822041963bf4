"""Token ids equal those of the tiktoken library, edits included, and decode to the same bytes."""

import random

import numpy as np
import pytest
import tiktoken

from sheetlake.llm import byte_bpe
from tests.llm.samples import ODD, documents, prose

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return byte_bpe.Vocabulary(ranks)


def test_documents_encode_as_tiktoken_and_decode(spark, ranks, vocabulary):
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = ODD + [(i, prose(i, 200) + "\r\n  12345's  <|endoftext|>") for i in range(20)]
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.tokens, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0


def test_edits_give_the_encoding_of_the_new_bytes(vocabulary):
    rnd = random.Random(4)
    for _ in range(300):
        data = "".join(rnd.choices("abething \n0é", k=rnd.randint(0, 300))).encode()
        start = rnd.randint(0, len(data))
        end = rnd.randint(start, len(data))
        new = rnd.choice([b"", b"the", b"   ing"])
        edited = byte_bpe.PrefixEncoding(vocabulary, data)
        edited.replace(start, end, new)
        whole = byte_bpe.PrefixEncoding(vocabulary, data[:start] + new + data[end:])
        assert edited.data == whole.data
        assert edited.tokens() == whole.tokens()
        assert [edited.last(i) for i in range(1, len(whole.data) + 1)] == [whole.last(i) for i in range(1, len(whole.data) + 1)]
