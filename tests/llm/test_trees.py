"""The conversation trie, the hash tree and the URL filter against brute force, on small tables made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tripmart.llm import hash_tree, prefix_trie, queries, url_filter

TURNS = "conv_id long, turn long, role string, text string, depth string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def trie_by_hand(rows, ids):
    """Every node of the trie as queries.trie_nodes returns it, from all prefixes of all conversations."""
    talks = {i: [] for i in ids}
    for conv_id, turn, role, text, _ in rows:
        talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [t[2:] for t in sorted(turns)] for i, turns in talks.items()}
    members = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(i)
    out = []
    for path, who in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(i) for i in sorted(who) if len(talks[i]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        out.append((min(who), len(path), parent, len(who), children, len(leaves), saved, sha(ends)))
    return sorted(out)


@pytest.mark.parametrize("samples", [prefix_trie.SAMPLES, 0])
def test_trie_matches_all_prefixes(spark, monkeypatch, samples):
    monkeypatch.setattr(prefix_trie, "SAMPLES", samples)  # Without a sample there is one shard and only the root is shared.
    chance = random.Random(3)
    rows = []
    for i in range(150):  # Short texts from a small stock, so that many conversations run together.
        rows += [(i, d, "user", chance.choice(["a b", "c", "d e f"]), "clash") for d in range(chance.randrange(4))]
    rows += [(i, 0, "user", "one hot talk", None) for i in range(1000, 3400)]
    rows += [(i, 1, "user", " to  go on\t", None) for i in range(1000, 1060)]
    rows += [(400, None, None, None, None), (400, 0, "user", None, None), (401, None, "", "", None), (402, 0, "x", "long " * 5000, None)]
    rows += [(403, t, "user", "again", None) for t in (0, 0, 1, 2, 3)]
    ids = [*range(150), 999]
    turns = spark.createDataFrame(chance.sample(rows, len(rows)), TURNS)
    got = queries.trie_nodes(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.select(columns).collect()), key=lambda r: (r[:2], r[2] or -1)) == trie_by_hand(rows, ids)


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def manifest_by_hand(rows, changed):
    """(doc_id, leaf, subroot, root, proof, folded root) per row, one level after the other over whole lists."""
    leaves = {i: sha("".join(map(field, r))) for i, r in enumerate(rows)}
    order = sorted(leaves, key=lambda i: (rows[i][1] is not None, (rows[i][1] or "").encode(), rows[i][0], leaves[i]))
    paths = {i: [] for i in order}

    def top(nodes):
        """Digest over nodes [(digest, rows below)], noting the siblings of every row on the way."""
        while len(nodes) > 1:
            above = []
            for at in range(0, len(nodes), 16):
                run = nodes[at : at + 16]
                digests = [d for d, _ in run]
                for k, (_, below) in enumerate(run):
                    for i in below:
                        paths[i].append((digests[:k], digests[k + 1 :]))
                above.append((sha("".join(digests)), [i for _, below in run for i in below]))
            nodes = above
        return nodes[0]

    sources = [top([(leaves[i], [i]) for i in group]) for _, group in itertools.groupby(order, key=lambda i: rows[i][1])]
    root = top(sources)[0]
    subroots = {i: digest for digest, below in sources for i in below}
    out = []
    for i in order:
        digest = sha("".join(map(field, changed[i])))
        for before, after in paths[i]:
            digest = sha("".join([*before, digest, *after]))
        out.append((rows[i][0], leaves[i], subroots[i], root, sha("".join(d for b, a in paths[i] for d in b + a)), digest))
    return out


def test_manifest_matches_one_built_by_hand(spark):
    # One source fills more than a block; 17 more have one row each, so the tree over the sources has two levels.
    rows = [(i, "hot", "en", i, f"Text {i}") for i in range(hash_tree.BLOCK + 18)]
    rows += [(10000 + i, f"s{i}", None, None, "É " * i) for i in range(17)]
    rows += [(20000, None, "de", 1, None), (20001, "", "de", 1, ""), (20002, "é", "fr", 9, "Long " * 9000), (20003, None, "de", 1, "A")]
    rows += [(5, "hot", "en", 5, "Text 5"), (6, "hot", "en", 5, "Another 6")]
    changed = [(*r[:4], r[4].lower() if r[4] and r[0] % 5 == 0 else r[4]) for r in rows]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree string")
    now = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = queries.checked_manifest(docs, {"text": now}).collect()
    expected = manifest_by_hand(rows, changed)
    assert sorted(tuple(r)[:6] for r in got) == sorted(expected)
    assert all(r.verified == (r.folded_root == r.root) for r in got) and sum(not r.verified for r in got) == sum(r != c for r, c in zip(rows, changed))


def test_manifest_of_single_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    [row] = queries.checked_manifest(spark.createDataFrame([(1, "a", None, None, "B")], schema), {"text": F.lit("b")}).collect()
    assert row.leaf == row.subroot == row.root == sha("1:11:a--1:B") and row.folded_root == sha("1:11:a--1:b")
    assert row.proof_sha256 == sha("") and not row.verified


URLS = [
    (None, "", "", None, "allow"),
    ("no scheme, example.net/en/", "", "", None, "allow"),
    ("http://M.Example.NET/en/1?x=1", "m.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://badexample.com/de/x#top", "badexample.com", "/de/x", None, "allow"),
    ("http://a.example.com/de/x/porn", "a.example.com", "/de/x/porn", "example.com/de/", "block"),
    ("https://x.org/fr/casino", "x.org", "/fr/casino", "org/fr/", "allow"),
    ("https://x.org?casino", "x.org", "", None, "block"),
    ("https://my-casino.de/", "my-casino.de", "/", None, "block"),
    ("https://x.de/p%4Frn.html", "x.de", "/p%4Frn.html", None, "block"),
    ("https://sussex.de/unicorns/sexton", "sussex.de", "/unicorns/sexton", None, "allow"),
    ("https://sex.de/sex/sex", "sex.de", "/sex/sex", None, "allow"),
    ("https://sex.de/free_girls", "sex.de", "/free_girls", None, "block"),
    ("https://x.de/" + "a/" * 20000 + "xxx", "x.de", "/" + "a/" * 20000 + "xxx", None, "block"),
]


def test_pages_are_judged_by_address(spark):
    table = spark.createDataFrame([(i, r[0], "clash") for i, r in enumerate(URLS)], "page_id long, url string, judged string")
    got = url_filter.judged(table, queries.PAGE_RULES).orderBy("page_id").select("url", "judged.host", "judged.path", "judged.rule", "judged.verdict")
    assert list(map(tuple, got.collect())) == URLS


def test_terms_match_a_plain_search():
    judge = url_filter.UrlJudge((), ["ab", "abc"], ["b", "c-d"], 2)
    chance = random.Random(5)
    for _ in range(3000):
        text = "".join(chance.choices("abcd-/é", k=8))
        plain = {t for t in ("ab", "abc", "b", "c-d") if any(
            text.startswith(t, i) and not (i and text[i - 1].isalnum()) and not text[i + len(t) : i + len(t) + 1].isalnum() for i in range(8)
        )}
        assert set(judge.terms(text)) == plain


def test_empty_tables(spark):
    turns = spark.createDataFrame([], TURNS)
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert queries.trie_nodes(turns).count() == 0
    assert queries.checked_manifest(docs, {}).count() == 0
    assert url_filter.judged(docs.withColumn("url", F.col("text"))).count() == 0
