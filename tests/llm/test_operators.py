"""Each operator against a plain version, on small made-up rows with odd ones among them."""

import collections
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from geoheat.llm import (bpe, contamination, embeddings, language, passages, quotations, repeats, shards,
                         simhash, suffixes, urls)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, version string"
PASSAGE = " ".join(f"word{i}" for i in range(60))


def documents(spark):
    """Made-up texts: NULL, blank, repeated, near copies, a shared passage and a long one."""
    texts = [None, "", " \n ", "One.", "One.", PASSAGE, f"Before it {PASSAGE} after it",
             PASSAGE + " end", "the " * 300, "Été à Noël <|endoftext|> ½ Ελλάς\x1cab", "x" * 250,
             " ".join(f"long{i % 977}" for i in range(30000)), "12 34 !!"]
    rows = [(i, t, "en", "s", None, "own") for i, t in enumerate(texts)]
    rows += [rows[5], (None, PASSAGE, None, None, None, None), (3, "Same id, other text", "fr", "s", 1, "")]
    return spark.createDataFrame(rows, DOCS)


def repeats_removed(rows, cut, window):
    """Symbols left of each (doc_id, text), by looking at every window in order."""
    seen, left = set(), {}
    for doc_id, text in sorted({(r.doc_id, r.text) for r in rows},
                               key=lambda r: (r[0] is not None, r[0] or 0)):
        symbols = cut((text or "").encode())
        gone = [False] * len(symbols)
        for i in range(len(symbols) - window + 1):
            key = tuple(symbols[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        left[doc_id, text] = [s for s, g in zip(symbols, gone) if not g]
    return left


def test_passages_and_byte_strings_match_a_plain_scan(spark):
    docs = documents(spark).where("doc_id is null or doc_id != 3 or n_chars is null")
    rows = docs.collect()
    want = repeats_removed(rows, bytes.split, 20)
    got = passages.remove_repeated_passages(docs).select("doc_id", "text", "passages.*").collect()
    assert len(got) == len(rows)
    for r in got:
        left = want[r.doc_id, r.text]
        assert (r.kept or "").encode().split() == left
        assert r.n_words - r.n_removed == len(left)
    want = repeats_removed(rows, list, 100)
    got = suffixes.remove_repeated_bytes(docs).collect()
    assert (collections.Counter((r.doc_id, bytes(r.kept)) for r in got)
            == collections.Counter((r.doc_id, bytes(want[r.doc_id, r.text])) for r in rows))


def test_edited_copies_lose_exactly_the_windows_they_share(spark):
    """Copies with edits 70 to 250 bytes apart meet, part and meet again (made-up letters)."""
    random = np.random.default_rng(7)
    base = random.choice([*b"abc "], 3000)
    rows = []
    for doc_id in range(12):
        copy = base.copy()
        for place in np.cumsum(random.integers(70, 250, 20)):
            copy[place % 3000] = ord("x") + doc_id % 3
        rows.append((doc_id, bytes(copy[doc_id * 17:].tolist()).decode()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = repeats_removed(docs.collect(), list, 100)
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeated_bytes(docs).collect()}
    assert got == {i: bytes(want[i, text]) for i, text in rows}


def test_simhash_links_and_keeps_one_of_each_group(spark):
    docs = documents(spark)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.component_id for r in got if r.fingerprint == 0} == {0}
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    # Two groups are both named 3, the id that different texts share.
    assert kept.count() == len({r.component_id for r in got}) + 1


def test_tree_links_join_what_brute_force_joins():
    random = np.random.default_rng(1)
    values = sorted({int(v) for v in random.integers(0, 1 << 9, 120)})
    groups = []
    for links in (simhash.tree_links(values, 2),
                  [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2]):
        names = {v: v for v in values}
        for _ in values:
            for a, b in links:
                names[a] = names[b] = min(names[a], names[b])
        groups.append(names)
    assert groups[0] == groups[1]


def test_simhash_bits():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d e")]
    bits = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) >= 2)
    assert simhash.simhash("A b  C\td\ne") == bits
    assert simhash.simhash("Ab") == xxhash.xxh64_intdigest(b"ab", 42)


def test_contamination(spark):
    items = spark.createDataFrame(
        [(1, "WORD3, word4 " + " ".join(f"word{i}" for i in range(5, 16))), (2, "One"), (3, None),
         (None, "same ID"), (5, "!")], "item_id long, text string")
    marked = {(r.doc_id, r.n_words): r for r in contamination.mark_contamination(
        documents(spark), items).collect()}
    assert (marked[5, 60].n_hit, marked[5, 60].items) == (13, [1])
    assert (marked[3, 1].n_hit, marked[3, 1].items) == (1, [2])
    assert (marked[3, 4].n_hit, marked[3, 4].items) == (2, [])
    assert marked[0, 0].n_hit == marked[8, 300].n_hit == 0
    docs = documents(spark)
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == {
        0, 1, 2, 8, 9, 10, 11, 12}
    assert contamination.mark_contamination(docs, items.where("false")).where("n_hit > 0").isEmpty()


def test_bpe_matches_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    for r in bpe.encode_documents(documents(spark), path).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded_text == library.decode(ids, skip_special_tokens=False)


def test_language_of_held_out_documents(spark, data_dir):
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").selectExpr("avg(cast(lang = lang_pred as int))").first()[0]
    assert right > 0.97
    nothing = language.identify({}, "text")["lang"]
    assert {r[0] for r in documents(spark).select(nothing).collect()} == {"und"}


def test_vectors_match_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    rows = [(i * 10 + k, [float(x) for x in v + random.normal(size=16) * 0.05 * k], i % 2)
            for i, v in enumerate(base) for k in range(4)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0),
           (1003, [None] * 16, 0), (1004, rows[0][1], None), (1005, rows[0][1], 0), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    usable = [(i, np.array(v, np.float32).astype(float), c) for i, v, c in rows + odd[5:]]
    want = {}
    for n, (i, v, c) in enumerate(usable):
        want[i] = sum(c == d and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98
                      for m, (_, w, d) in enumerate(usable) if m != n)
    got = embeddings.link_vectors(vectors).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(r.n_links == want.get(r.vec_id, 0) for r in got)
    assert {r.component_id for r in got if r.vec_id in (0, 1005)} == {0}
    assert all(r.component_id == r.vec_id and r.kept for r in got if 1000 <= r.vec_id < 1005)


@pytest.mark.parametrize("rounds", [0, 8])
def test_full_lists_do_not_part_linked_sets(spark, rounds):
    """Two tight sets of 20 vectors, whose cosine across is between 0.98 and 0.99."""
    random = np.random.default_rng(4)
    far = np.array([0.985, (1 - 0.985 ** 2) ** 0.5])
    rows = [(i, [*map(float, np.append((far if i % 2 else np.array([1, 0])), np.zeros(14))
                      + random.normal(size=16) * 1e-4)], 0) for i in range(40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = embeddings.link_vectors(vectors, max_rounds=rounds).collect()
    assert {(r.component_id, r.n_links) for r in got} == {(0, 39)}
    assert [r.vec_id for r in got if r.kept] == [0]


def test_cellings_grow_with_the_table():
    """Two vectors at the threshold share one of the cells, also among very many vectors."""
    shared = 1 - np.arccos(0.98) / np.pi
    for planes in (0, 5, 12, 19):
        n = embeddings.cellings_needed(planes, 0.98)
        assert (1 - shared ** planes) ** n <= 0.001 + 1e-12


@pytest.mark.parametrize("n", [0, 5, 1000])
def test_shards_are_even_and_slots_gapless(spark, n):
    rows = spark.range(n).selectExpr("id div 2 as k", "'x' as slot").repartition(7)
    got = shards.shuffle_into_shards(rows, 3, slice_rows=50).collect()
    assert collections.Counter(r.k for r in got) == collections.Counter(i // 2 for i in range(n))
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values()), default=0) <= -(-n // 3)


def test_communication_matrix():
    matrix = np.array(shards.communication_matrix([10, 0, 7, 24], 4, 1))
    assert matrix.sum(1).tolist() == [10, 0, 7, 24]
    assert sorted(matrix.sum(0).tolist()) == [10, 10, 10, 11]


def test_urls(spark):
    made_up = {
        None: ("", "", None, "allow"), "no scheme/x": ("", "", None, "allow"),
        "http://A.Example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.net/es/": ("badexample.net", "/es/", "net/es/", "block"),
        "http://com": ("com", "", None, "allow"),
        "http://x.org/xxx": ("x.org", "/xxx", None, "block"),
        "http://x.org/xxxl/casino-casino": ("x.org", "/xxxl/casino-casino", None, "allow"),
        "http://x.org/casino?q=poker": ("x.org", "/casino", None, "block"),
    }
    pages = spark.createDataFrame([*enumerate(made_up)], "page_id int, url string")
    for r in urls.judge_urls(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == [*made_up.values()][r.page_id]


def test_vocabulary_on_unlisted_hosts(spark):
    """Made-up hosts: sites to keep out of a corpus, and clean ones with some of the same words."""
    unwanted = ["milfs.example.org", "gambling-bonus.example.org", "backlinks-spam.example.org",
                "roulette-winners.example.org", "banner-clicks.example.org", "vegas-casino-slots.example.org",
                "adult-videos.example.org", "sexy-webcams.example.org", "popup-ads.example.org",
                "payday-loans.example.org", "cracked-serials.example.org", "betting-odds.example.org",
                "cheap-pharmacy.example.org", "link-farms.example.org", "nude-babes.example.org"]
    clean = ["adult-education.example.org", "essex.example.org", "free-library.example.org",
             "student-loans.example.org", "spam-filter.example.org", "organic-farm.example.org",
             "track-and-field.example.org", "monte-casino.example.org", "sex-education.example.org",
             "winter-windows.example.org", "uploads.example.org", "alphabets.example.org",
             "hot-springs.example.org", "pharmacy-school.example.org", "x.example.org"]
    pages = spark.createDataFrame([(h, f"https://www.{h}/en/1?ref=x") for h in unwanted + clean],
                                  "page_id string, url string")
    blocked = {r.page_id for r in urls.judge_urls(pages).collect() if r.verdict == "block"}
    assert blocked == set(unwanted)


def test_quotations(spark):
    messages = [(1, "Hello all"), (2, "Hi\n> Hello all"), (3, "Yes\n> Hi\n> > Hello all"),
                (4, "Late\n>  hello   ALL"), (5, None), (6, "> never sent"), (None, "x"), (2, "Hi\n> Hello all")]
    found = quotations.link_quotations(
        spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {tuple(r) for r in found} == {
        (1, None, 1, 0, 0, "Hello all"), (2, 1, 1, 1, 1, "Hi"), (3, 2, 1, 2, 2, "Yes"),
        (4, 1, 1, 1, 1, "Late"), (5, None, 5, 0, 0, ""), (6, None, 6, 0, 1, "")}


def test_quoted_parts_and_equal_openings(spark):
    """Made-up mail: trimmed quotes, answers between quotes, and threads that open alike."""
    messages = {
        1: "Hello all", 2: "First point.\n\nSecond\npoint.\n\nThird point.", 3: "Hello all",
        4: "To three\n> Hello all", 5: "Agreed\n> Second point.", 6: "Hello all",
        7: "> First point.\nyes\n> Third point.\nno", 8: "Both\n> Agreed\n\n> To three",
        9: "To three\n> Hello all\n> > other", 10: "Deep\n> To three\n> > Hello all",
        11: "Lost\n> never sent\n> > Third point."}
    found = quotations.link_quotations(spark.createDataFrame(
        [*messages.items()], "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {
        1: None, 2: None, 3: None, 4: 3, 5: 2, 6: None, 7: 2, 8: 4, 9: 6, 10: 9, 11: 2}


def test_operators_take_empty_tables(spark):
    docs = documents(spark).where("false")
    assert simhash.keep_first(docs).isEmpty()
    assert passages.remove_repeated_passages(docs).isEmpty()
    assert suffixes.remove_repeated_bytes(docs).isEmpty()
    assert quotations.link_quotations(docs.selectExpr("doc_id as message_id", "text")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.link_vectors(vectors).isEmpty()


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    extra = {c: F.concat(F.lit(c), "doc_id") for c in ("passages", "repeats", "others")}
    docs = documents(spark).withColumns(extra)
    spark_docs = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        spark_docs = stage(spark, spark_docs, f"{data_dir}/sf0.001")
        assert spark_docs.columns == docs.columns, name
    rows = spark_docs.collect()
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra if r.doc_id is not None)
    assert {r.version for r in rows if r.doc_id == 5} == {"own"}
    kept = {r.doc_id for r in rows}
    assert {5, 9, 10, 11} <= kept and not kept & {0, 1, 2, 12}


def test_pipeline_keeps_texts_of_an_unlabelled_corpus(spark):
    import corpus_pipeline

    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {None, *range(3, 12)}


def test_different_runs_with_one_gram_identifier_stay_apart():
    """Where all grams are taken for equal, the names of runs still tell them apart."""
    symbols = np.random.default_rng(8).integers(0, 256, 5000).astype(np.uint64)
    starts, lengths = np.arange(4800), np.full(4800, 100)
    names = repeats.span_names(np.append(symbols, symbols), np.append(starts, starts + 5000),
                               np.append(lengths, lengths))
    assert (names[:4800] == names[4800:]).all() and len(set(names.tolist())) == 4800
    assert len(set(repeats.span_names(np.zeros(300, np.uint64), np.zeros(200, int),
                                      np.arange(100, 300)).tolist())) == 200
