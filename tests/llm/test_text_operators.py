"""Text operators against brute force, on small tables made up for the test."""

from __future__ import annotations

import collections
import itertools
import os
import re
import zlib

import pytest

import corpus_pipeline
from tripmart.llm import line_dedup, mixing, pieces, pseudonyms, quality, shingle_join, token_files

SCHEMA = "doc_id long, text string, source string, target string"
ODD = [None, "", "\n", " ", "one", "One \t", "long " * 9000]


@pytest.fixture(scope="module")
def rows():
    words = "red green blue black white grey pink gold mint navy".split()
    texts = [" ".join(words[(i * 7 + j * (1 + i % 3)) % 10] for j in range(30 + i % 5)) for i in range(40)]
    texts += [t + " end" for t in texts[:10]] + texts[:5] + [f"shared line\n{i} own" for i in range(12)] + ODD
    return [(i, t, ["b", "a", None][i % 3], "clash") for i, t in enumerate(texts)] + [(3, texts[3], "b", None), (None, "no id", "a", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_mix_comes_near_its_targets(docs, rows):
    mix = mixing.with_copies(docs, mixing.word_count(docs["text"])).collect()
    assert len(mix) == len(rows)
    assert sum({r.source: r.target for r in mix}.values()) == pytest.approx(sum(len(words_of(r[1])) for r in rows))
    for source, group in itertools.groupby(sorted(mix, key=lambda r: r.source or "~"), key=lambda r: r.source):
        group = list(group)
        assert all(0 <= r.copies <= 3 for r in group)
        assert abs(sum(r.copies * r.size for r in group) - group[0].target) <= max(r.size for r in group)


def test_every_document_of_a_source_has_the_same_chance(spark):
    # One document holds most of its source's words. The small ones are still taken as often as the targets ask.
    rows = [(i, "a", 1) for i in range(300)] + [(300, "a", 1000)] + [(1000 + i, "b", 1) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, words long")
    mix = mixing.with_copies(table, table["words"]).collect()
    for source, sizes in itertools.groupby(sorted(mix, key=lambda r: r.source), key=lambda r: r.source):
        sizes = list(sizes)
        rate = sizes[0].target / sizes[0].source_size
        small = [r.copies for r in sizes if r.size == 1]
        assert abs(sum(small) - rate * len(small)) <= 1 and set(small) <= {int(rate), int(rate) + 1}
    # 3,300 words in all; weights 5 and 2. The first source may take three times its 1,300 words, so no target is cut.
    assert {r.source: r.target for r in mix} == pytest.approx({"a": 3300 * 5 / 7, "b": 3300 * 2 / 7})


@pytest.mark.parametrize("most", [line_dedup.MAX_KEYS, 0])
def test_frequent_lines_are_dropped(docs, rows, most, monkeypatch):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    seen = collections.Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    expected = [(r[1] and "\n".join(x for x in r[1].split("\n") if seen[key(x)] < 10), (r[1] or "").count("\n") + 1) for r in rows]
    monkeypatch.setattr(line_dedup, "MAX_KEYS", most)
    got = line_dedup.without_frequent_lines(docs.withColumn("_of", docs["doc_id"])).select("text", "n_lines").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_match_all_pairs(docs, rows, size, percent):
    sets = []
    for r in rows:
        w = words_of(r[1])
        k = min(size, len(w))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.combinations(range(len(rows)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    least = {g: min((r[0] for r, x in zip(rows, root) if x == g and r[0] is not None), default=None) for g in set(root)}
    expected = [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, root)]
    got = shingle_join.similar_groups(docs, size, percent).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


@pytest.mark.parametrize(("size", "percent", "lengths"), [(4, 85, (22, 23, 26)), (5, 80, (23, 24, 29))])
def test_a_text_links_with_the_longer_member_of_a_group(spark, size, percent, lengths):
    # The longest text is similar to the second only. Other words give other hashes, and so another order of shingles.
    texts = [" ".join(f"w{group}x{i}" for i in range(n)) for group in range(100) for n in lengths]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_join.similar_groups(table, size, percent).collect()}
    assert got == {i: i - i % 3 for i in range(300)}


def test_one_copy_of_a_frequent_text_stays_whole(spark):
    text = "\n".join(f"line {i} of a text with many copies" for i in range(5))
    table = spark.createDataFrame([(i, text) for i in range(12)] + [(20, "another text\nof two lines")], "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, corpus_pipeline.own_lines(spark, table, ""), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(0, text), (20, "another text\nof two lines")]


def test_pseudonyms_keep_formats_and_links(spark):
    # Personal data below is made up.
    text = "Card 4111 1111 1111 1111, not 4111111111111112; 39.197.112.39; a.b1@mail.example.com; 2023-02-28; +1 (319) 555-5132"
    table = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id int, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymized(table, "a").collect()}
    assert got[1].text == got[2].text and got[1].n_replaced == 5 and got[3].text is None and got[4].text == ""
    assert re.sub(r"\d+", "9", got[1].text).replace("mail", "") != got[1].text
    assert "4111111111111112" in got[1].text
    for value in ("4111 1111 1111 1111", "39.197.112.39", "a.b1@", "2023-02-28", "555-5132"):
        assert value not in got[1].text
    card = re.search(r"Card ([\d ]+)", got[1].text)[1].replace(" ", "")
    assert sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(card)) % 10 == 0


def test_one_number_has_one_pseudonym_however_it_is_written(spark):
    # Personal data below is made up.
    same = [["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"], ["(319) 555-5132", "319-555-5132", "+1 319 555 5132", "3195555132"], ["2/28/2023", "02/28/2023"]]
    single = ["123-45-6789", "+44 20 7946 0958", "2001:db8:0:1:a:b:c:9", "2001:db8::17", "jos\u00e9@example.com", "a" * 90 + "@example.com"]
    values = [v for group in same for v in group] + single
    kept = ["at 12:34:56 exactly", "in 1700000000 seconds", "std::max of 000-12-3456", "4111111111111112"]
    table = spark.createDataFrame([(v, f"see {v} now") for v in values] + [(k, k) for k in kept], "value string, text string")
    got = {r.value: r.text for r in pseudonyms.pseudonymized(table, "a").collect()}
    for group in same:
        new = {re.sub(r"\D", "", got[v])[-10:] if "/" not in v else tuple(map(int, re.findall(r"\d+", got[v]))) for v in group}
        assert len(new) == 1, new
    assert all(v not in got[v] for v in values) and all(got[k] == k for k in kept)
    assert re.fullmatch(r"see \d{3}-\d\d-\d{4} now", got["123-45-6789"]) and re.fullmatch(r"see \+44 \d\d \d{4} \d{4} now", got["+44 20 7946 0958"])


def test_long_secrets_get_pseudonyms(spark):
    # The keys below are made up.
    keys = ["0123456789abcdef" * 8, "Ab3" * 3000]
    table = spark.createDataFrame([(i, f'secret = "{k}" end') for i, k in enumerate(keys)], "doc_id int, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymized(table, "a").collect()}
    for i, key in enumerate(keys):
        new = re.fullmatch('secret = "([A-Za-z0-9]+)" end', got[i].text)[1]
        assert got[i].n_replaced == 1 and len(new) == len(key) and key[:16] not in new


def test_quality_learns_from_labels(spark):
    good = [(i, f"the {i} of that and the other thing with this {i * 7}.", 1) for i in range(200)]
    bad = [(1000 + i, f"BUY{i}!! NOW!! W{i}!! WIN!! X{i * 3}!!", 0) for i in range(100)]
    table = spark.createDataFrame(good + bad + [(5000, None, 1)], "doc_id long, text string, label int")
    weights = quality.train(table.where("doc_id % 3 != 0"), table.select("doc_id", "label"))
    scored = quality.with_quality(table, weights).where("doc_id % 3 = 0 and text is not null").collect()
    assert all((r.quality >= 0.5) == (r.label == 1) for r in scored)


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, str(tmp_path / "tokens"), path, block_ids=500)
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    lengths = [len(e.ids) + 1 for e in Tokenizer.from_file(path).encode_batch([r[1] or "" for r in rows], add_special_tokens=False)]
    assert sorted(r.n_tokens for r in got) == sorted(lengths)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    ids = [[*e.ids, 1] for e in Tokenizer.from_file(path).encode_batch([r[1] or "" for r in rows], add_special_tokens=False)]
    assert sorted(r.ids_crc32 for r in got) == sorted(zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids)
    values = np.sort(np.random.default_rng(1).integers(0, 10**6, 1000))
    packed = token_files.EliasFano.from_bytes(token_files.EliasFano.of(values).to_bytes())
    assert packed.all().tolist() == values.tolist() == [packed.select(i) for i in range(1000)]


def test_giant_texts_get_the_same_pieces(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = pieces.decoded(pieces.encoded(docs, path, giant_chars=100, chunk_chars=40), path).collect()
    assert all(r.pieces == library.encode(r.text or "") and r.decoded == (r.text or "") for r in found)
    both = pieces.encoded(docs, path, giant_chars=100, chunk_chars=40, decode=True).collect()
    assert sorted(map(str, both)) == sorted(map(str, found))
