import random
from collections import Counter

from corpus_pipeline import keep_one_of_each_group

from . import corpora


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(2)
    repeated, unnamed, shared, other, single = (corpora.prose(rng, 60) for _ in range(5))
    rows = [(5, repeated), (5, repeated), (5, repeated), (None, unnamed), (None, unnamed), (1, shared), (2, shared), (2, other), (None, single), (7, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter([(5, repeated), (None, unnamed), (1, shared), (2, other), (None, single), (7, None), (8, None)])
