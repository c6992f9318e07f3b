"""The stages of the corpus pipeline over small landed tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from prose import prose


def test_stages_keep_the_columns_and_drop_what_they_should(spark, small_dir, tmp_path):
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs, counts = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        path = str(tmp_path / str(len(counts)))
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.dtypes == documents.dtypes
        counts.append(docs.count())
    assert documents.count() > counts[0] > counts[1] == counts[2] >= counts[3] > 0
    assert corpus_pipeline.encode(spark, docs, small_dir).count() == counts[3]


def test_no_documents_pass_through(spark, small_dir):
    nothing = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, small_dir).count() == 0


def test_rows_without_a_key_and_with_repeated_keys(spark, small_dir):
    """Every text is made up but for the benchmark's own."""
    item = max((row.text for row in spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).collect() if row.text), key=len)
    columns = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    passage = prose(20, 40)
    texts = [(None, None), (None, prose(21, 90)), (None, item), (1, passage + " " + prose(22, 80)), (2, prose(23, 80) + " " + passage),
             (2, prose(23, 80) + " " + passage), (2, item), (3, prose(24, 90)), (4, prose(24, 90)), (5, None)]
    docs = columns.unionByName(spark.createDataFrame(texts, "doc_id long, text string"), allowMissingColumns=True)

    def after(stage):
        rows = stage(spark, docs, small_dir).select("doc_id", "text").collect()
        return sorted(map(tuple, rows), key=str)

    expected = lambda rows: sorted(rows, key=str)
    assert after(corpus_pipeline.remove_benchmark) == expected([row for row in texts if row[1] != item])
    kept = after(corpus_pipeline.keep_one_of_each_group)
    assert expected(text for _, text in kept) == expected([*{text for _, text in texts}, None])  # both rows without a text stay
    good = after(corpus_pipeline.keep_good)
    assert set(good) <= set(texts) and good.count((2, prose(23, 80) + " " + passage)) in (0, 2)
    assert corpus_pipeline.encode(spark, docs, small_dir).count() == len(texts)
    cut = after(corpus_pipeline.remove_repeated_passages)
    assert len(cut) == len(texts) and (None, None) in cut and (5, None) in cut
    assert cut.count((2, prose(23, 80) + " ")) == 2 and (4, "") in cut and (2, "") in cut


def test_an_item_in_a_long_text_is_cut_out(spark, small_dir):
    """The text around the benchmark's own is made up; the item is less than one word in twenty."""
    item = min((row.text for row in spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).collect() if row.text), key=len)
    before, behind = prose(40, 900), prose(41, 900)
    columns = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(0)
    texts = [(1, f"{before} {item} {behind}", 1), (2, before, 7), (3, None, 0)]
    docs = columns.unionByName(spark.createDataFrame(texts, "doc_id long, text string, n_chars long").withColumn("n_chars", F.col("n_chars").cast(columns.schema["n_chars"].dataType)),
                               allowMissingColumns=True)
    rows = {row.doc_id: row for row in corpus_pipeline.remove_benchmark(spark, docs, small_dir).collect()}
    assert item not in rows[1].text and rows[1].text.startswith(before) and rows[1].text.endswith(behind) and rows[1].n_chars == len(rows[1].text)
    assert (rows[2].text, rows[2].n_chars, rows[3].text) == (before, 7, None)
