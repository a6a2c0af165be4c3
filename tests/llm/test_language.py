"""Language identification on held-out sentences made up for the test."""

from __future__ import annotations

from tripmart.llm import language


def test_languages_are_told_apart(spark):
    words = {"en": "the of and that with this from have".split(), "de": "der und nicht mit einer auch sich über".split()}
    rows = [(i + 1000 * (k == "de"), " ".join(words[k][(i * 3 + j * j) % 8] for j in range(9)), k) for i in range(80) for k in words]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 ...", None), (902, "", "de")], "doc_id long, text string, lang string")
    named = language.with_language(table, *language.train(table.where("doc_id % 4 != 2"))).where("doc_id % 4 = 2 or doc_id between 900 and 902").collect()
    assert all(r.lang_pred == r.lang for r in named if r.doc_id not in (900, 901, 902))
    assert {r.lang_pred for r in named if r.doc_id in (900, 901, 902)} == {"und"}
