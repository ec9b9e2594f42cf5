import random
from collections import Counter

from campusflow.llm.line_labels import fit_line_model, score_documents
from campusflow.llm.quality_rules import fit_rules, judge
from campusflow.llm.text_stats import with_text_stats
from corpus_pipeline import reject_by_rules

from .texts import SCHEMA, corpus, frame, words


def labelled(spark, seed=3, size=240):
    """Made-up documents: good prose, and junk full of symbols, with their labels."""
    pick = random.Random(seed)
    prose = lambda n: "\n".join(" ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(12)) + "." for _ in range(n))
    junk = lambda n: "\n".join(" ".join("".join(pick.choices("abc", k=3)) + "###" for _ in range(12)) for _ in range(n))
    rows = [(i, (junk if i % 4 == 0 else prose)(pick.randint(2, 6)), 0, "") for i in range(size)]
    labels = [(i, int(i % 4 > 0)) for i in range(0, size, 2)] + [(None, 1), (1, None), (99999, 0)]
    return frame(spark, rows + [(size, None, 0, ""), (size + 1, "", 0, "")]), spark.createDataFrame(labels, "doc_id long, quality int")


def test_counts_match_plain_ones(spark):
    rows = corpus() + [(1000, "a\na\n\n \n a\nb b b b b b b b b b #$é", 0, "")]
    expected = {}
    for i, text, *_ in rows:
        text, w = text or "", words(text)
        lines = [x for x in text.split("\n") if words(x)]
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)}
        expected[i] = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
    found = with_text_stats(frame(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_learned_rules_reject_junk_and_keep_prose(spark):
    docs, labels = labelled(spark)
    rules = fit_rules(docs, labels)
    found = judge(docs, rules).collect()
    assert rules and all((r.rule is None) == (r.doc_id % 4 > 0) for r in found if r.text)
    assert all(r.base_failed and not r.kept for r in found if not r.text)


def test_no_labels_give_no_rules_and_even_scores(spark):
    docs, labels = labelled(spark, size=8)
    none = labels.where("quality > 5")
    assert fit_rules(docs, none) == []
    assert all(r.kept != r.base_failed for r in judge(docs, []).collect())
    assert all(0 <= r.score <= 1 for r in score_documents(docs, fit_line_model(docs, none)).collect())


def test_repetitive_documents_go_without_labels(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(1, "the same eight words again and again here " * 9, 0, ""), (2, "short", 0, ""), (3, " ".join(f"w{k}" for k in range(50)), 0, ""), (4, None, 0, "")]
    assert {r.doc_id for r in reject_by_rules(spark, frame(spark, rows), scratch).collect()} == {2, 3, 4}


def test_line_model_tells_unseen_documents_apart(spark):
    docs, labels = labelled(spark)
    found = score_documents(docs, fit_line_model(docs, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in found if r.text)
    assert all(0 <= r.score <= 1 for r in found)
    assert score_documents(spark.createDataFrame([], SCHEMA), fit_line_model(docs, labels)).count() == 0
