"""Text operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starlens.llm import (
    curriculum, exact_duplicates, lattice, licences, near_duplicates, quality_rules, queries, resampling, sampled_pieces,
    token_counts, warc, word_languages,
)

ODD_TEXTS = [None, "", " ", "\n\t ", "one", "Été à la plage", "a  b   c", "▁ sign", "日本語 text \U0001F600", "word " * 3000, "x" * 5000]
SCHEMA = "doc_id long, text string, lang string, source string, digest string, label int"


def table(spark, texts, sources=("s", None)):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], "mine", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(chance, n):
    return " ".join("".join(chance.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    return lattice.Vocabulary.load(queries.piece_model())


def test_text_counts(spark):
    texts = [*ODD_TEXTS, "a b c a b c d", "same line\nother\nsame line\n\n\n", "#tag *x* $5", "p q p q p q"]
    for row, text in zip(quality_rules.measure_texts(pa.array(texts, pa.string())).to_pylist(), texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row == {"n_words": len(words), "word_chars": sum(map(len, words)), "n_repeat_words": len(covered),
                       "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_dup_lines": len(lines) - len(set(lines))}


def test_hosts_full_of_failures_go_with_all_their_documents(spark):
    chance = np.random.default_rng(1)
    good = prose(chance, 80)
    rows = [(i, good, "en", f"host{i % 20}", "", 0) for i in range(400)] + [(1000 + i, "short", "en", "bad", "", 0) for i in range(60)]
    rows += [(2000, good, "en", "bad", "", 0), (2001, good, "en", None, "", 0), (2002, "short", "en", "new", "", 0), (2003, good, "en", "new", "", 0)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA))
    kept = {r[0] for r in judged.where("_quality.kept").select("doc_id").collect()}
    assert kept == set(range(400)) | {2001, 2003}
    assert quality_rules.judge_documents(table(spark, [])).count() == 0


def test_exact_copies_and_a_second_batch(spark):
    texts = [*ODD_TEXTS, "Same", "sAME", "ÉTÉ", "été"]
    docs = table(spark, texts)
    docs = docs.union(docs.where("doc_id = 12"))  # a repeated row
    index, buckets = queries.new_digest_index(spark)
    fold = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    for _ in range(2):  # the second run meets its own index
        found = exact_duplicates.deduplicate(docs, index, buckets)
        rows = found.collect()
        for row in rows:
            equal = [i for i, t in enumerate(texts) if fold(t) == fold(texts[row.doc_id])]
            assert row.keep_id == max(equal) and row.group_size == len(equal) + (12 in equal)
            assert bytes(row.digest) == hashlib.sha256(fold(texts[row.doc_id]).encode()).digest()
        assert sorted(r.keep_id for r in rows if r.kept) == sorted({r.keep_id for r in rows})
        kept = exact_duplicates.keep_rows(docs, found)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({r.keep_id for r in rows})
    later = exact_duplicates.deduplicate(spark.createDataFrame([(99, "same"), (98, "new")], "doc_id long, text string"), index, buckets)
    assert {(r.doc_id, r.keep_id, r.kept) for r in later.collect()} == {(99, 12, False), (98, 98, True)}
    assert exact_duplicates.deduplicate(table(spark, []), index, buckets).count() == 0


def test_like_hosts_keep_their_good_documents_where_most_documents_fail(spark):
    chance = np.random.default_rng(4)
    good = prose(chance, 80)
    rows = [(i, good if chance.random() < 0.4 else "short", "en", f"host{i % 20}", "", 0) for i in range(2000)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA))
    assert judged.where("_quality.kept").count() == sum(row[1] == good for row in rows)


def test_mixing_bears_columns_named_like_its_own(spark):
    docs = table(spark, ["a b c"] * 50).withColumns({name: F.lit(1) for name in ("target", "block_start", "source_size", "weight_start", "weight_end")})
    mixed = curriculum.mix(docs)
    assert mixed.columns == [*docs.columns, "_mix"] and mixed.where("_mix.size = 3").count() == 50


def test_copies_do_not_crowd_out_other_texts_to_learn_from(spark):
    texts = ["the same text again"] * 5000 + [f"text number {i} of many" for i in range(100)]
    assert len(word_languages.training_sample(table(spark, texts), "text", "lang", docs_per_language=60)) > 40


def test_text_without_spaces_is_encoded_in_parts(vocabulary):
    text = "".join(np.random.default_rng(6).choice(list("abcXYZ0189+/"), 300_000))
    _, _, parts = lattice.independent_parts(pa.array([text]), vocabulary.joined)
    assert max(map(len, parts.to_pylist())) < 200


def test_near_copies_form_groups(spark):
    chance = np.random.default_rng(2)
    base, other = prose(chance, 200).split(), prose(chance, 200)
    chain = [" ".join(base[:i] + ["new"] * i + base[2 * i:]) for i in (0, 4, 8)]  # each like its neighbour
    texts = [*chain, other, other + " end", other.upper(), prose(chance, 200), None, "", "two words", "two words", " ", "\n\t"]
    docs = table(spark, texts)
    found = near_duplicates.near_duplicates(docs)
    assert {r.doc_id: r.class_id for r in found.collect()} == {0: 2, 1: 2, 2: 2, 3: 5, 4: 5, 5: 5, 6: 6, 7: 12, 8: 12, 9: 10, 10: 10, 11: 12, 12: 12}
    assert sorted(r.doc_id for r in exact_duplicates.keep_rows(docs, found).collect()) == [2, 5, 6, 10, 12]
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def groups_by_brute_force(texts):
    """The largest number in the group of each text, from the similarity of all pairs."""
    parts = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bag = Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
        parts.append([(shingle, k) for shingle, n in bag.items() for k in range(n)])
    column = {part: i for i, part in enumerate(dict.fromkeys(p for own in parts for p in own))}
    holds = np.zeros((len(texts), len(column)), np.float32)
    for row, own in zip(holds, parts):
        row[[column[p] for p in own]] = 1
    common, size = holds @ holds.T, holds.sum(axis=1)
    group = np.arange(len(texts))
    for i, j in np.argwhere(common >= 0.8 * (size[:, None] + size - common)):
        if group[i] != group[j]:
            group[np.isin(group, [group[i], group[j]])] = max(group[i], group[j])
    return group.tolist()


def edited(chance, words, edits):
    """The words with some of them replaced, far enough apart to change five shingles each."""
    words = list(words)
    for place in chance.choice(len(words) // 5 - 1, edits, replace=False) * 5 + 4:
        words[place] = prose(chance, 1) + "x"
    return " ".join(words)


def test_unlike_copies_of_one_original_are_one_group(spark):
    chance = np.random.default_rng(6)
    original = prose(chance, 300).split()
    texts = [edited(chance, original, 4) for _ in range(300)]  # 0.87 like the original, mostly below 0.8 to each other
    texts.insert(150, " ".join(original))
    truth = groups_by_brute_force(texts)
    assert set(truth) == {300}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()} == dict(enumerate(truth))


def test_similar_pages_are_found_among_many_of_one_template(spark):
    chance = np.random.default_rng(7)
    template = prose(chance, 300).split()
    pages = [edited(chance, template, 5) for _ in range(400)]  # about 0.72 like each other
    texts = pages + [edited(chance, page.split(), 6) for page in pages[200:]]  # 0.82 like their page
    truth = groups_by_brute_force(texts)
    assert 200 < len(set(truth)) < 450
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()} == dict(enumerate(truth))


def test_families_of_close_copies_are_joined_by_weaker_links(spark):
    chance = np.random.default_rng(9)
    texts = []
    for _ in range(30):
        first = prose(chance, 300).split()
        second = edited(chance, first, 4).split()  # 0.87 like the first
        # Six texts a family, so that each has closer partners than those of the other family.
        texts += [edited(chance, words, 1) for words in (first, second) for _ in range(6)]
    truth = groups_by_brute_force(texts)
    assert len(set(truth)) == 30
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()} == dict(enumerate(truth))


def test_comparison_in_full_returns_only_links_that_join_groups():
    chance = np.random.default_rng(4)
    texts = [edited(chance, first.split(), 1) for first in (prose(chance, 300), prose(chance, 300)) for _ in range(40)]
    nodes = pa.array(range(80), pa.int64())
    side = pa.table({"band": pa.array([0] * 80, pa.int32()), "node": nodes, "root": nodes,
                     "signature": near_duplicates.signatures(pa.array(texts)), "text": texts})
    links = near_duplicates.joining_pairs(side, side).to_pylist()
    root = list(range(80))
    for link in links:
        low, high = sorted((root[link["a"]], root[link["b"]]))
        assert low < high  # No link inside a group.
        root = [low if r == high else r for r in root]
    assert root == [0] * 40 + [40] * 40
    assert len(links) == 78  # Of 1,560 similar pairs.


def test_wide_spaces_belong_to_words(spark):
    chance = np.random.default_rng(8)
    words = prose(chance, 200).split()
    other = [*words[:100], "else", *words[101:]]
    texts = ["\u3000".join(words), "\u3000".join(other), " ".join(words), " ".join(other)]
    found = near_duplicates.near_duplicates(table(spark, texts))
    assert {r.doc_id: r.class_id for r in found.collect()} == {0: 0, 1: 1, 2: 3, 3: 3}


def test_signatures_estimate_weighted_similarity():
    """Texts of one-word shingles with repeated words, so weights matter."""
    left, right = "a " * 30 + "b " * 10 + "c " * 5, "a " * 20 + "b " * 20 + "d " * 5
    a, b = near_duplicates.signatures(pa.array([left, right]), places=20_000, size=1).to_pylist()
    assert np.mean(np.array(a) == np.array(b)) == pytest.approx((20 + 10) / (30 + 20 + 5 + 5), abs=0.02)


def test_mix_reaches_its_targets(spark):
    chance = np.random.default_rng(3)
    rows = [(i, None if i % 50 == 0 else "w " * int(chance.integers(0, 40)), "en", [None, "a", "b", "c", "a"][i % 5], "", 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = curriculum.mix(docs, block_rows=100)
    got = mixed.select("doc_id", "source", "_mix.*").collect()
    sizes = Counter()
    for i, text, _, source, *_ in rows:
        sizes[source] += len((text or "").split())
    weights, total = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), 1.5 * sum(sizes.values())
    targets, free = {}, set(sizes)
    while free:
        price = (total - sum(targets.values())) / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * price > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in over} if over else {s: weights[s] * price for s in free}
        free = free - over if over else set()
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(targets[source]) and own[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in own) - targets[source]) <= 40
    assert all(r.taken in (0, r.size, 2 * r.size) and all(0 <= p <= 1 for p in r.positions) for r in got)
    again = curriculum.mix(docs.repartition(7), block_rows=100).select("doc_id", "source", "_mix.*").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    ordered = curriculum.training_order(mixed)
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r.positions) for r in got)
    assert curriculum.mix(table(spark, [])).count() == 0


def test_archives_round_trip(spark):
    big, wide = "é" * 600, "z" * 3_000_000
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (3, "u", None), (4, "u", "s"), (5, "u", "s"), (6, "u", wide), (None, "u", "n")]
    folder = tempfile.mkdtemp(prefix="pages-")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(os.path.join(folder, "pages.parquet"))
    got = {r.page_id: r for r in queries.archive_pages(spark, folder).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 2) if page == 1 else ("response", None))


def test_records_are_read_from_their_offsets(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    rows = [(f"r{i}", "u", bytes([i]) * i * 100, None) for i in range(50)]
    source = spark.createDataFrame(rows, "record_id string, uri string, payload binary, refers_to string")
    archives = warc.write_archives(source.coalesce(1), folder)
    index = warc.read_index(warc.normalise_archives(archives, folder))
    found = warc.read_records(index.where("record_id in ('r7', 'r31')")).collect()
    assert {r.record_id: bytes(r.payload) for r in found} == {r[0]: r[2] for r in rows if r[0] in ("r7", "r31")}


def test_token_counts_are_those_of_the_best_segmentation(vocabulary):
    scores = {s.as_py().decode(): vocabulary.scores[i] for i, s in enumerate(vocabulary.surfaces) if vocabulary.scores[i] > -np.inf}

    def best(text):
        text = " " + text
        found = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            ways = [(found[i][0] - scores[text[i:end]], found[i][1] + 1) for i in range(max(0, end - 16), end) if text[i:end] in scores]
            if text[end - 1] not in scores:
                size = len(text[end - 1].encode())
                ways.append((found[end - 1][0] - size * vocabulary.byte_score, found[end - 1][1] + size))
            found.append(min(ways))
        return found[-1][1]

    texts = [t for t in ODD_TEXTS if t is None or len(t) < 100] + ["Hello there, hello world"]
    counted = token_counts.count_tokens(pa.array(texts, pa.string()), vocabulary).to_pylist()
    assert [c["n_tokens"] for c in counted] == [0 if t is None else best(t) for t in texts]


def test_sampled_pieces_decode_to_the_text(spark):
    docs = table(spark, ODD_TEXTS)
    model = queries.piece_model()
    encode = lambda d, seed: d.select("doc_id", "text", sampled_pieces.sampled_pieces(spark, "text", "doc_id", model, seed=seed).alias("p"))
    rows = encode(docs, 0).withColumn("back", sampled_pieces.decoded_text(spark, "p", model)).orderBy("doc_id").collect()
    assert [r.back for r in rows] == ODD_TEXTS
    assert [r.p for r in rows] == [r.p for r in encode(docs.repartition(5), 0).orderBy("doc_id").collect()]
    assert [r.p for r in rows] != [r.p for r in encode(docs, 1).orderBy("doc_id").collect()]


def test_licences_match_whatever_their_printing(spark):
    mit = dict(licences.KNOWN_TEXTS[:1])["MIT"]
    changed = "Copyright (c) 2001 Some Body\n\n * " + mit.upper().replace("\n", "\n * ").replace("HOLDERS", "owners")
    texts = [changed, "text before\nreleased under the MIT licence\nand after", mit + " more", None, "", "Copyright 2020 A"]
    found = licences.scan_licences(table(spark, texts), licences.known_digests(spark)).collect()
    assert {tuple(r) for r in found} == {(0, "MIT", True), (1, "MIT", False)}


def test_long_licences_are_found_as_whole_texts(spark):
    texts = dict(sorted(licences.long_texts(), key=lambda known: len(known[1])))  # the longest printing of each
    for name in ("Apache-2.0", "GPL-3.0-only", "MPL-2.0"):
        terms = texts[name].split("END OF TERMS AND CONDITIONS")[0]
        docs = table(spark, [texts[name], re.sub(r"\s*\n\s*", "\r\n  ", texts[name]), terms, terms[:-200]])
        assert {tuple(r) for r in licences.scan_licences(docs, licences.known_digests(spark)).collect() if r.whole_text} == {
            (i, name, True) for i in range(3)}


def test_licence_digests_by_hand():
    text = "Copyright 2020 A\n* The  \u201cLicence\u201d, favours\n\nthe Copyright Holder."
    digest = lambda words: hashlib.sha256(words.encode()).digest()
    got = licences.part_digests(pa.array([text, None, "..."])).to_pylist()
    assert got == [[{"digest": digest("the license favours the copyright owner"), "whole": True},
                    {"digest": digest("the license favours"), "whole": False}, {"digest": digest("the copyright owner"), "whole": False}], [], []]


def test_importance_is_the_ratio_of_two_models(spark):
    texts = ["a b a", "b c", None, "", "c a b c", "d d"]
    grams = [Counter([*words, *zip(words, words[1:])]) for words in ((t or "").split() for t in texts)]
    every, target = sum(grams, Counter()), grams[0] + grams[4]
    share = lambda counts, gram: (counts[gram] + 1) / (counts.total() + resampling.BUCKETS)
    expected = [sum(n * np.log(share(target, g) / share(every, g)) for g, n in own.items()) for own in grams]
    targets = spark.createDataFrame([(0,), (4,), (4,), (77,)], "doc_id long")
    drawn = {r.doc_id: r for r in resampling.resample(table(spark, texts), targets, 0.5).collect()}
    assert [drawn[i].log_importance for i in range(6)] == pytest.approx(expected)
    assert {i for i, r in drawn.items() if r.kept} == set(sorted(drawn, key=lambda i: -drawn[i].draw_key)[:3])


def test_pieces_are_drawn_by_their_probability(vocabulary):
    scores = {s.as_py().decode(): vocabulary.scores[i] for i, s in enumerate(vocabulary.surfaces) if vocabulary.scores[i] > -np.inf}
    numbers = {s.as_py().decode(): i for i, s in enumerate(vocabulary.surfaces) if vocabulary.scores[i] > -np.inf}

    def ways(rest):
        if not rest:
            yield (), 0.0
        for end in range(1, len(rest) + 1):
            if rest[:end] in scores:
                for pieces, score in ways(rest[end:]):
                    yield (numbers[rest[:end]], *pieces), score + scores[rest[:end]]

    chance = {pieces: np.exp(0.3 * score) for pieces, score in ways(" there")}
    draws = 40_000
    keys = np.random.default_rng(9).integers(0, 2**63, draws).astype(np.uint64)
    drawn = Counter(map(tuple, sampled_pieces.sample_pieces(pa.array(["there"] * draws), keys, vocabulary, 0.3).to_pylist()))
    assert drawn.keys() <= chance.keys() and len(chance) > 5
    for pieces, weight in chance.items():
        p = weight / sum(chance.values())
        assert abs(drawn[pieces] / draws - p) < 5 * np.sqrt(p / draws) + 1e-4


def test_language_chances_equal_those_over_all_label_sequences():
    chance, length = np.random.default_rng(10), np.array([4, 1, 5])
    field = word_languages.Field(["a", "b", "c"], np.zeros((1, 3)), chance.normal(size=(3, 3)))
    first, emission = np.cumsum(length) - length, np.exp(chance.normal(size=(length.sum(), 3)))
    words, changes = np.zeros_like(emission), np.zeros((3, 3))
    for start, n in zip(first, length):
        paths = list(itertools.product(range(3), repeat=int(n)))
        weight = np.array([np.prod([emission[start + i, k] for i, k in enumerate(path)])
                           * np.exp(sum(field.transitions[pair] for pair in zip(path, path[1:]))) for path in paths])
        for path, p in zip(paths, weight / weight.sum()):
            for i, k in enumerate(path):
                words[start + i, k] += p
            for pair in zip(path, path[1:]):
                changes[pair] += p
    found = np.zeros((3, 3))
    assert field.marginals(emission, first, length, found) == pytest.approx(words)
    assert found == pytest.approx(changes)


def test_resampling_prefers_target_like_texts(spark):
    chance = np.random.default_rng(4)
    texts = [("good fine " if i % 2 else "junk spam ") * int(chance.integers(20, 40)) for i in range(200)] + [None, ""]
    targets = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    drawn = resampling.resample(table(spark, texts), targets, 0.5).collect()
    kept = {r.doc_id for r in drawn if r.kept}
    assert len(drawn) == 202 and len(kept) == 101 and set(range(1, 200, 2)) <= kept
    assert resampling.resample(table(spark, []), targets, 0.5).count() == 0


def test_words_of_mixed_texts_get_their_language():
    chance = np.random.default_rng(5)
    words = {"aa": ["kalo", "kami", "tako"], "bb": ["strum", "brost", "glund"]}
    line = lambda lang, n: [str(w) for w in chance.choice(words[lang], n)]
    field = word_languages.fit([(lang, line(lang, 40)) for lang in words for _ in range(60)])
    texts = [" ".join(line("aa", 20) + line("bb", 30)), "kalo", None, "12 !?", ""]
    got = word_languages.label_texts(pa.array(texts, pa.string()), field).to_pylist()
    assert [g["lang"] for g in got] == ["bb", "aa", "und", "und", "und"]
    assert got[0]["spans"] == [{"lang": "aa", "words": 20}, {"lang": "bb", "words": 30}]
    assert all(0 <= g["score"] <= 1 for g in got)


def test_language_of_held_out_documents(spark, sf001):
    found = queries.identify_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
