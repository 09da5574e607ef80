"""The whole preparation of a small corpus, row by row."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_each_stage_removes_what_it_is_for(spark, tmp_path):
    rng = np.random.default_rng(8)
    vocabulary = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in "nrst"]
    prose = lambda n: "\n".join(" ".join(rng.choice(vocabulary, 12)) for _ in range(n))
    # Made-up texts; "vexo" and "zukk" stand for insults.
    texts = [prose(8) if k % 2 else prose(4) + "\nvexo zukk you vexo zukk vexo\n" + prose(4) for k in range(400)]
    toxic = [1 - k % 2 for k in range(400)]
    passage, item = prose(6), " ".join(rng.choice(vocabulary, 30))
    first, second = prose(3) + "\n" + passage, prose(4) + "\n" + passage + "\n" + prose(4)
    before, after = prose(9), prose(9)
    near = " ".join(rng.choice(vocabulary, 400))
    texts += [first, second, near, near + " end", before + "\n" + item + "\n" + after, None, ""]
    rows = [(k, t, "en", "made up", len(t or ""), "x") for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not [k for k in range(0, 400, 2) if k in kept]
    assert all(kept[k] == texts[k] for k in range(1, 400, 2))
    assert kept[400] == first
    assert kept[401] == second.replace(passage + "\n", "")
    assert len({402, 403} & kept.keys()) == 1
    assert item not in kept[404] and kept[404].startswith(before) and kept[404].endswith(after)
    assert len({405, 406} & kept.keys()) == 1  # texts without words are copies of each other
