"""Token counts, token files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import elias_fano
from curbside.llm.packing import BLOCK_DOCUMENTS, Index, Packer, pack_documents
from curbside.llm.token_counts import count_tokens
from curbside.llm.token_files import read_documents, read_token_files, write_token_files
from curbside.llm.tokens import cut, encoder, ids_of_texts, load_vocabulary


def whole_ids(path, text):
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path).encode(text)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def any_vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_counts_equal_the_library(odd_docs, any_vocabulary):
    texts = [(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id != 5]
    want = sorted((i, len((t or "").encode()), len(whole_ids(any_vocabulary, t or ""))) for i, t in texts)
    got = count_tokens(odd_docs, any_vocabulary, max_tokens=3).where("doc_id != 5").collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 3) for r in got)


def test_cutting_changes_no_ids(odd_docs, any_vocabulary):
    kept = any_vocabulary.endswith(".json")
    loaded = encoder(load_vocabulary(any_vocabulary))
    text = odd_docs.where("doc_id = 5").first().text[:30_000] + " Straße? Ça va, «oui»!  two  spaces\n\nend"
    text += "今日は良い天気です。明日も晴れますか？" * 200
    pieces = list(cut(text, 500, kept))
    assert len(pieces) > 20
    assert [i for p in pieces for i in whole_ids(any_vocabulary, p)] == whole_ids(any_vocabulary, text)
    assert next(ids_of_texts(loaded, [text], 7)).tolist() == [*whole_ids(any_vocabulary, text), 7]


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("aBzßÉñΣİ'’.,!<|>_- \n\t\x1ć½7日🙂"), max_size=40))
def test_word_memory_equals_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    loaded = encoder(load_vocabulary(path))
    assert loaded.by_word
    assert loaded.encode_batch([text])[0].tolist() == loaded.tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(0, 3000), max_size=1500))
def test_elias_fano_round_trip(steps):
    values = np.cumsum(steps, dtype=np.int64)
    code = elias_fano.EliasFano(elias_fano.encode(values))
    assert code.all().tolist() == values.tolist()
    assert [code.select(i) for i in range(0, len(values), 97)] == values[::97].tolist()


def test_token_files_round_trip(spark, odd_docs, no_docs, vocabulary, scratch_dir):
    write_token_files(odd_docs, f"{scratch_dir}/ids", vocabulary, end_id=2, segment_tokens=50)
    got = sorted(read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in odd_docs.collect())
    texts, start = {r.doc_id: r.text or "" for r in odd_docs.collect()}, 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (start, len(ids))
        if r.doc_id != 5:
            assert ids == [*whole_ids(vocabulary, texts[r.doc_id]), 2]
        start += len(ids)
    some = read_documents(spark, f"{scratch_dir}/ids", [13, 1, 8, 99]).collect()
    assert sorted(some) == sorted(r for r in got if r.doc_id in (13, 1, 8)) and len(some) == 4
    assert read_documents(spark, f"{scratch_dir}/ids", []).count() == 0
    write_token_files(no_docs, f"{scratch_dir}/none", vocabulary, end_id=2)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_packing_places_every_id_once(odd_docs, no_docs, vocabulary):
    pieces = pack_documents(odd_docs, vocabulary, end_id=1, window=512, block_tokens=20_000).collect()
    rows = odd_docs.collect()
    ids = ids_of_texts(encoder(load_vocabulary(vocabulary)), [r.text for r in rows], 1)
    want = sorted((r.doc_id, i.tobytes()) for r, i in zip(rows, ids))
    starts, sequences, whole = defaultdict(list), defaultdict(list), []
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(p.ids) == 4 * p.length
        starts[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, own in starts.items():
        copies = sum(p.start == 0 for p in own)  # doc 13 is there twice
        assert sum(p.length for p in own) == copies * own[0].doc_tokens
        whole += [(doc_id, b"".join(p.ids for p in own[::copies]))] * copies
    assert sorted(whole) == want
    lengths = []
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        lengths.append(sum(p.length for p in own))
    padding = sum(512 - n for n in lengths if n & (n - 1))
    assert max(lengths) == 512 and padding < 0.02 * sum(lengths)
    assert pack_documents(no_docs, vocabulary, end_id=1).count() == 0


def test_neighbours_share_a_window(spark, vocabulary):
    """Two made-up topics, interleaved: windows hold one topic each."""
    topics = ["harbour vessel cargo anchor", "violin sonata quartet melody"]
    rows = [(i, " ".join([f"{topics[i % 2]} and the"] * 4)) for i in range(64)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), vocabulary, 1, window=128).collect()
    mixed = defaultdict(set)
    for p in pieces:
        mixed[p.sequence_id].add(p.doc_id % 2)
    assert sum(len(t) == 2 for t in mixed.values()) <= 2


def test_documents_without_terms_are_packed_in_order():
    """Documents of the end id alone have no neighbours; they still fill whole windows."""
    end = np.array([1], "<u4")
    packer = Packer(128, 0)
    pieces = [*packer.pack([(i, end) for i in range(BLOCK_DOCUMENTS)]), *packer.close()]
    assert [p[0] for p in pieces] == list(range(BLOCK_DOCUMENTS))
    assert packer.sequence == BLOCK_DOCUMENTS // 128


@pytest.mark.parametrize("terms", [30, 3000])  # most terms in many documents, then most in few
def test_index_scores_equal_brute_force(terms):
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, terms, rng.integers(1, 200)).astype("<u4") for _ in range(25)]
    index, mean = Index(docs), np.mean([len(d) for d in docs])
    df = {t: sum(t in d for d in docs) for t in range(terms)}
    for i, seed in enumerate(docs):
        for j, doc in enumerate(docs):
            want = 0.0
            for t in set(seed.tolist()):
                tf = int((doc == t).sum())
                want += np.log1p((25 - df[t] + 0.5) / (df[t] + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))
            if i != j:
                assert index.scores(i)[j] == pytest.approx(want, rel=1e-4, abs=1e-5)
