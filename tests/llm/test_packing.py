import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlake.llm.common import read_documents
from spendlake.llm.packing import WordEncoder, pack_documents, piece_digests


def streams(pieces, length):
    """Ids by sequence, checked to be gapless."""
    found = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.tokens, "<u4")
        assert len(ids) == p.length > 0
        so_far = found.setdefault(p.sequence_id, [])
        assert p.offset == len(so_far)
        so_far.extend(ids.tolist())
    assert sorted(found) == list(range(len(found)))
    assert all(len(s) == length for n, s in found.items() if n < len(found) - 1)
    return found


@pytest.mark.parametrize("length", [64, 2048])
def test_pieces_hold_every_document_whole(spark, small_tables, tokenizer_file, length):
    docs = read_documents(spark, small_tables)
    pieces = pack_documents(docs, tokenizer_file, length).collect()
    streams(pieces, length)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    by_doc = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = by_doc.setdefault(p.doc_id, [])
        assert p.start == len(ids)
        ids.extend(np.frombuffer(p.tokens, "<u4").tolist())
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert by_doc == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}


def test_odd_rows(odd_documents, no_documents, tokenizer_file):
    pieces = pack_documents(odd_documents, tokenizer_file, 512).collect()
    streams(pieces, 512)
    assert sum(p.start == 0 for p in pieces) == odd_documents.count()
    assert {p.doc_tokens for p in pieces if p.doc_id in (1, 2, 3)} == {1}
    assert pack_documents(no_documents, tokenizer_file).count() == 0


def test_digest_is_the_checksum_of_the_ids(odd_documents, tokenizer_file):
    pieces = pack_documents(odd_documents, tokenizer_file, 4096)
    expected = sorted(zlib.crc32(p.tokens) for p in pieces.collect())
    assert sorted(r.ids_crc32 for r in piece_digests(pieces).collect()) == expected


def test_word_by_word_equals_whole_text(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = WordEncoder(open(tokenizer_file, encoding="utf-8").read())
    for text in [
        "It's the dog's; they'll 'sleep' don't!!",
        "<|endoftext|> a<|startoftext|>b <| x",
        "İstanbul! ΣΟΦΟΣ, été ½a2b³ x_y 3.14-15 Ünder×÷",
        "tab\tnbsp nel\u0085sep end\x1cinner\x1f x",
        "日本語 العربية हिन्दी \U0001f600‍",
        "",
    ]:
        for _ in range(2):  # learnt, then remembered
            ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text
