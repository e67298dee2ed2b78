"""Encoding in pieces against its library, and alignment against plain loops."""

import collections
import math
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from geoheat.llm import alignment, bpe, pieces, shards

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", "▁", "é", "😀", "中文", "\x00", "\x1c", "\x85", "\xa0", "</s>",
         "<|endoftext|>", "<0x41>", "12", " t", "한", "﻿", "ﬁ", "aa", "-", "=", "é", "'s", "\r"]


def odd_texts(n):
    """Made-up texts of odd parts, with empty, blank and very long ones."""
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(n)]
    return [None, "", " ", "\n", " " * 3000, "ab" * 3000, "".join(map(chr, range(256)))] + texts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{pieces.MODEL_FILE}")


def test_pieces_match_the_library(spark, library):
    texts = odd_texts(1500)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn(
        "piece_ids", alignment.F.lit("clash"))
    rows = pieces.encode_documents(docs, f"{FOLDER}/{pieces.MODEL_FILE}").collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.piece_ids, "<u4").tolist() == ids, r.text
        assert r.decoded_text == library.decode(ids)
    assert pieces.encode_documents(docs.where("false"), f"{FOLDER}/{pieces.MODEL_FILE}").collect() == []


def test_word_tokens_of_every_latin_character_match_the_library():
    with open(f"{FOLDER}/{bpe.TOKENIZER_FILE}", encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    texts = [form.format(chr(c)) for c in range(256) for form in ("ab{}cd", "{}", "1 {}x", "{}中")]
    for text, ids in zip(texts, bpe.Codec(definition).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_shares_of_very_large_tables_follow_the_exact_law():
    # Of ten rows drawn from 10^10, two are in one of eight equal shards with a chance of 0.236.
    rng = np.random.default_rng(1)
    drawn = [shards._draw(rng, 1_250_000_000, 8_750_000_000, 10) for _ in range(20_000)]
    for k in range(5):
        want = math.comb(10, k) * 0.125 ** k * 0.875 ** (10 - k)
        assert abs(drawn.count(k) / 20_000 - want) < 0.015
    many = [shards._draw(rng, 5 * 10**9, 5 * 10**9, 10**8) for _ in range(300)]
    assert abs(np.mean(many) - 5 * 10**7) < 1500 and 4500 < np.std(many) < 5500


def plain_alignment(texts, library):
    """Counts, groups and linked pairs of each text, token by token."""
    byte_level = Tokenizer.from_file(f"{FOLDER}/{alignment.BYTE_FILE}")
    byte_level.encode_special_tokens = True
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    letters = {chr(b if b in shown else next(others)): b for b in range(256)}
    found = []
    for text in texts:
        sides = []
        ids = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        sides.append([(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in ids])
        sides.append([(i, bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                       else library.id_to_piece(i).replace("▁", " ").encode())
                      for i in library.encode(text or "")])
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            found.append((0, 0, 0, "", []))
            continue
        spans = []
        for side in sides:
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            spans.append(own)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans)
                  for start, end in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        found.append((len(spans[0]), len(spans[1]), len(groups), ";".join(groups), links))
    return found


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 1_000_000])
def test_alignment_matches_plain_loops(spark, library, broadcast_pairs):
    texts = [t for t in odd_texts(300) if len(t or "") < 1000]
    want = plain_alignment(texts, library)
    counts = collections.Counter(pair for *_, links in want for pair in links)
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, alignment string")
    tokenizers = alignment.load_tokenizers(spark, f"{FOLDER}/{alignment.BYTE_FILE}",
                                           f"{FOLDER}/{pieces.MODEL_FILE}")
    aligned = alignment.stored(alignment.align_documents(docs, tokenizers))
    rows = alignment.weigh_links(aligned, alignment.count_pairs(aligned), broadcast_pairs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_a, n_b, n_groups, groups, links = want[r.doc_id]
        got = r.alignment
        assert (got.n_a, got.n_b, got.n_groups, got.groups, got.n_links) == (
            n_a, n_b, n_groups, groups, len(links)), r.text
        assert r.count_sum == sum(counts[pair] for pair in links)
        assert r.n_best == sum(counts[pair] == most[pair[1]] for pair in links)


def test_digests_do_not_need_the_groups(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizers = alignment.load_tokenizers(spark, f"{FOLDER}/{alignment.BYTE_FILE}",
                                           f"{FOLDER}/{pieces.MODEL_FILE}")
    want = alignment.align_documents(docs, tokenizers).select("doc_id", "alignment.groups_sha256").collect()
    got = alignment.document_alignment(spark, str(tmp_path)).select("doc_id", "groups_sha256").collect()
    assert sorted(got) == sorted(want) and dict(got)[2] == ""


def test_alignment_of_an_empty_table(spark):
    tokenizers = alignment.load_tokenizers(spark, f"{FOLDER}/{alignment.BYTE_FILE}",
                                           f"{FOLDER}/{pieces.MODEL_FILE}")
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.stored(alignment.align_documents(docs, tokenizers))
    assert alignment.weigh_links(aligned, alignment.count_pairs(aligned)).collect() == []
