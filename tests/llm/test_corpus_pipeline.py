"""The whole pipeline over a small corpus whose extra columns are named like those that the stages work with."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from playstar.sources.tables import read_table

EXTRA = ["score", "emptied", "n_lines_removed", "mix_size", "component_id"]


def test_stages_keep_columns_and_pass_on_their_decisions(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name.split(".")[0] in ("labels", "benchmark"):
            os.symlink(os.path.join(sf001, name), tmp_path / name)
    docs = read_table(spark, sf001, "documents").withColumns({c: F.col("doc_id").cast("string") for c in EXTRA})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "mix_shard", "mix_pass", "mix_order"]
    rows = mixed.collect()
    assert rows and all(r[c] == str(r["doc_id"]) for r in rows for c in EXTRA)
    passages = [r["text"].lower() for r in read_table(spark, sf001, "benchmark").collect() if r["text"]]
    assert not [r["doc_id"] for r in rows if any(p in r["text"].lower() for p in passages)]
    copies = docs.groupBy("text").agg(F.min("doc_id").alias("first"), F.collect_list("doc_id").alias("all")).where("size(all) > 1").collect()
    kept = {r["doc_id"] for r in rows}
    assert copies and all(kept & set(c["all"]) <= {c["first"]} for c in copies)
