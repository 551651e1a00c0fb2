"""The corpus pipeline as a whole, on made-up documents with one planted case for each stage."""

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, source string, lang string, n_chars long"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"file://{folder}/{name}.parquet")


def test_each_stage_removes_its_planted_case(spark, workdir):
    r = np.random.RandomState(7)
    words = lambda n: " ".join(f"w{k}" for k in r.randint(0, 5000, n))
    # "lout" and "grobian" stand for insults in this made-up corpus.
    insults = lambda: " ".join(f"{words(4)} lout {words(3)} grobian" for _ in range(8))
    notice = "subscribe to our made-up letter and never miss any of the news again"
    texts = {i: insults() if i % 4 == 0 else words(70) for i in range(400)}
    for i in range(401, 441):
        texts[i] = f"{words(60)}\n{notice}"
    item, copied = words(40), words(80)
    texts |= {500: copied, 501: copied, 502: copied + " more", 510: f"{words(30)} {item} {words(30)}", 520: None, 521: "", 522: words(9000)}
    rows = [(i, t, f"site{i % 37}", "en", len(t or "")) for i, t in texts.items()]
    save(spark, workdir, "documents", rows + [rows[1]], DOCS)  # one row is there twice
    save(spark, workdir, "labels", [(i, int(i % 4 == 0), 1) for i in range(400)], "doc_id long, toxic int, quality int")
    save(spark, workdir, "benchmark", [(1, item), (2, None)], "item_id long, text string")

    docs, kept = corpus_pipeline.corpus_table(spark, f"file://{workdir}", "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, f"file://{workdir}"), "stage")
        assert docs.columns == columns
        kept[name] = {row["doc_id"]: row["text"] for row in docs.collect()}
    toxic, lines, near, leaks = kept.values()
    gone = set(texts) - set(toxic)
    assert len(gone & set(range(0, 400, 4))) > 95 and not gone - set(range(0, 400, 4))
    assert set(lines) == set(toxic) and sum(notice in (t or "") for t in lines.values()) == 1
    assert set(lines) - set(near) == {501, 502} and set(near) - set(leaks) == {510}

    pieces = corpus_pipeline.run(spark, f"file://{workdir}").collect()
    assert {p["doc_id"] for p in pieces} == set(leaks) and sum(p["doc_id"] == 522 for p in pieces) > 1
