import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus import ODD_TEXTS, documents, prose
from nutriframe.llm.packing import packed_sequences
from nutriframe.llm.token_counts import token_counts

TEXTS = [*ODD_TEXTS, "two  spaces ", " lead", "tail ", "line\nbreak \ttab", "İ. Kaya, İ, İx! 5.", *(prose(n, 700) for n in range(40, 60))]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_encoder(spark):
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    for row in token_counts(documents(spark, TEXTS, extra=True), path("piece_bpe_32k.model")).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(encoder.encode(text)))
    assert token_counts(documents(spark, []), path("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("cache", [{}, {"cache_size": 50, "keep_cache": False}])
def test_packing_round_trip(spark, cache):
    encoder = Tokenizer.from_file(path("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    docs = documents(spark, TEXTS, extra=True).repartition(2, "doc_id")
    for row in packed_sequences(docs, path("word_bpe_49k.json"), size=1024, **cache).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] > 0
        pieces[row["doc_id"]].append((row["start"], ids, row["doc_tokens"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in enumerate(TEXTS):
        want = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        assert [i for _, ids, _ in sorted(pieces[doc_id]) for i in ids] == want
        assert {total for _, _, total in pieces[doc_id]} == {len(want)}
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 1024 and filled & (filled - 1) == 0
    assert packed_sequences(documents(spark, []), path("word_bpe_49k.json")).count() == 0
