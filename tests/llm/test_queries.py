"""The operators over the stored tables."""

import duckdb
import numpy as np
from pyspark.sql import functions as F

from playstar.llm import queries


def table(folder, name):
    return duckdb.sql(f"select * from '{folder}/{name}.parquet'").df()


def test_languages_of_held_out_documents(spark, sf001):
    got = queries.document_languages(spark, sf001).toPandas().merge(table(sf001, "documents"), on="doc_id")
    assert len(got) == len(table(sf001, "documents")) and got["score"].between(0, 1).all()
    held = got[got["held_out"]]
    assert 0.1 < len(held) / len(got) < 0.3 and (held["lang_pred"] == held["lang"]).mean() > 0.97
    assert got["accepted"].mean() > 0.98


def test_quality_of_held_out_documents(spark, sf001):
    got = queries.document_quality(spark, sf001).toPandas().merge(table(sf001, "labels"), on="doc_id")
    held = got[got["held_out"]]
    assert (held["predicted"] == held["quality"]).mean() > 0.95


def test_every_query_covers_the_odd_tables(spark, odd):
    documents, embeddings = table(odd, "documents"), table(odd, "embeddings")
    for query in (queries.document_languages, queries.simhash_document_groups, queries.source_mix,
                  queries.documents_without_repeated_lines, queries.document_quality):
        assert query(spark, odd).count() == len(documents), query
    assert queries.vector_duplicates(spark, odd).count() == len(embeddings)
    assert queries.nearest_vectors(spark, odd).agg(F.max("rank")).first()[0] == 20
    assert queries.packed_sequences(spark, odd).where("start = 0").count() == len(documents)


def test_fingerprints_are_hexadecimal_and_mix_sums_up(spark, sf0001):
    marks = queries.simhash_document_groups(spark, sf0001).toPandas()["fingerprint"]
    assert marks.str.fullmatch("[0-9a-f]{16}").all()
    mix = queries.source_mix(spark, sf0001).toPandas()
    assert (mix["taken"] <= 3 * mix["size"]).all()
    assert np.isclose(mix.drop_duplicates(["source_size", "target"])["target"].sum(), mix["size"].sum())
