"""How the counts behind the domain models read the texts."""

from __future__ import annotations

from sortroute.llm import domain_fit


def test_texts_are_marked_once_for_both_counts(spark, monkeypatch):
    plans, stored = [], domain_fit.stored

    def recorded(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(domain_fit, "stored", recorded)
    docs = spark.createDataFrame([(1, "red green red green"), (2, "blue blue"), (3, None)], "doc_id long, text string")
    scored = domain_fit.scores(docs, docs.where("doc_id = 1").select("doc_id"))
    assert sum("Join LeftOuter" in plan for plan in plans) == 1
    assert {r.doc_id: r.n_words for r in scored.collect()} == {1: 4, 2: 2, 3: 0}
