"""The whole corpus pipeline on made-up documents: what goes, what stays, and what is changed."""

import random

import corpus_pipeline

WORDS = "quiet river field farmer bread evening stone bridge lantern winter garden copper wheel feather orchard market".split()


def test_every_stage_takes_effect(spark, table_dir):
    rng = random.Random(8)

    def words(n):
        return " ".join(rng.choices(WORDS, k=n))
    texts = {i: words(80) for i in range(300)}
    toxic = {i for i in texts if i % 5 == 1}
    for i in toxic:  # made-up insults
        texts[i] += " grumblefink you snotwaddle grumblefink"
    item = words(25)
    texts |= {400: texts[10], 401: texts[10].replace("river", "lake", 1), 402: f"{words(30)} {item} {words(30)}",
              403: f"{words(20)} password=abc123def456 {words(20)}", 404: None, 405: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    folder = table_dir(
        documents=spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        labels=spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int"),
        benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == set(texts) - toxic - {400, 401, 402, 405}
    assert "[secret]" in got[403].text and "abc123" not in got[403].text and got[403].n_chars == len(got[403].text)
    assert got[404].pieces is None and all(r.pieces for i, r in got.items() if i != 404)
    assert got[10].text == texts[10]
