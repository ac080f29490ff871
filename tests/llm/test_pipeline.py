"""The corpus pipeline from documents to sequences."""

import corpus_pipeline
from playstar.session import read_table


def test_stages_keep_columns_and_end_in_sequences(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").cache()
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] * 0.97 <= counts[1] == counts[2] > counts[3] > 0


def test_one_row_of_each_group_stays_without_or_with_repeated_ids(spark):
    a, b, c = ("alpha beta gamma delta", "one two three four five", "red green blue black white")
    docs = spark.createDataFrame([(2, a), (2, a), (1, a), (None, a), (None, b), (7, c), (7, c)], "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, got.collect()), key=str) == [(1, a), (7, c), (None, b)]


def test_run_packs_what_the_stages_keep(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).toPandas()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert (pieces["ids"].map(len) == 4 * pieces["length"]).all()
    assert lengths.isin([1 << k for k in range(11)]).all()
