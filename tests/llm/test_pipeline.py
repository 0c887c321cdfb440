"""The stages of the corpus pipeline on a small table with odd rows added. The added texts are made up."""

import pytest

import corpus_pipeline as P
from panelcast.llm.simhash import fingerprint
from panelcast.llm.token_files import corpus_token_files


@pytest.fixture(scope="module")
def tables(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{small}/documents.parquet")
    item = spark.read.parquet(f"{small}/benchmark.parquet").where("size(split(text, ' ')) > 12").first().text
    twin = docs.where("n_chars > 2000").orderBy("doc_id").first()
    odd = [(10**6, None, None, None, None), (10**6 + 1, "", "", "", 0), (10**6 + 2, f"{twin.text} ", "en", "web", 1),
           (10**6 + 3, f"{item} and so on", "en", None, 5)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.select("doc_id", "text", "lang", "source", "n_chars").schema))
    docs.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder, twin.doc_id


def test_stages_keep_columns_and_decide(spark, tables):
    folder, twin = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    kept = {}
    for name, stage in P.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        kept[name] = result.collect()
        assert all(row == before[row.doc_id] for row in kept[name])
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    quality, near, clean, mixed = ids.values()
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    good = {i for i, r in labels.items() if r.quality == 1 and r.toxic == 0 and i in before}
    assert len(good & quality) >= 0.9 * len(good) and {10**6, 10**6 + 1} <= quality
    assert 10**6 + 2 not in near and twin in near
    prints = [fingerprint(r.text, 3) for r in kept["SimHash near-dedup"]]
    assert len(prints) == len(set(prints))
    assert 10**6 + 3 not in clean and {10**6, twin} <= clean
    assert mixed and len(kept["mixing sources to target weights"]) >= len(mixed)


def test_run_writes_what_the_stages_keep(spark, tables):
    folder, _ = tables
    rows = P.run(spark, folder).orderBy("start").collect()
    everything = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in corpus_token_files(spark, folder).collect()}
    assert 0 < len(rows)
    start = 0
    for row in rows:
        assert (row.n_tokens, row.ids_crc32) == everything[row.doc_id] and row.start == start
        start += row.n_tokens
