import random

from regulens.llm.decontamination import benchmark_matches, without_benchmark

from . import corpora

QUESTION = "Anna drove 120 km from the old harbour to the town and Anna paid 3.50 dollars for every hour that the long trip took"


def test_changed_numbers_and_names_are_found(spark):
    rng = random.Random(3)
    other = corpora.prose(rng, 200)
    changed = QUESTION.replace("Anna", "Boris").replace("120", "95").replace("3.50", "12").replace("km", "miles")
    texts = [*corpora.odd_texts(rng), f"{other} {QUESTION} {other}", f"{other}. {changed}", f"x {changed.replace('Boris', 'Carla', 1)}", QUESTION.upper(), other, QUESTION[:40], "few words here"]
    items = spark.createDataFrame([(1, QUESTION), (2, corpora.prose(rng, 30)), (3, "few words here"), (4, None), (5, "")], "item_id long, text string")
    docs = corpora.table(spark, texts)
    got = {(r.id, r.item_id): r for r in benchmark_matches(docs, items).collect()}
    assert set(got) == {(8, 1), (9, 1), (10, 1), (11, 1), (14, 3)}
    assert got[8, 1].verbatim and not got[9, 1].verbatim
    # A window that holds the name twice does not match once the names differ.
    assert got[10, 1].windows < got[9, 1].windows
    left = without_benchmark(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in docs.collect()} - {8, 9, 10, 11, 14}


def test_number_heavy_items_are_found(spark):
    rng = random.Random(5)
    other = corpora.prose(rng, 40)
    table = "Year 2019 2020 2021 2022 Sales 14 15 17 21 Costs 9 11 12 13 Profit 5 4 5 8"
    sums = "What is 12 + 7 * 3 - 5?"
    items = spark.createDataFrame([(1, sums), (2, table), (3, "days 4 5 6 and 7 8")], "item_id long, text string")
    docs = corpora.table(spark, [f"{other} {sums} {other}", f"{other} {table}", f"{other} {sums.replace('7', '8').replace('12', '40')}", f"{other} 3 days 4 5 6 and 7 8 {other}", other,
                                f"{other} {sums.replace('*', '/')}", f"{other} {table.replace('14 15', '41 32')}", f"{other} days 1 2 3 and 4 5"])
    got = {(r.id, r.item_id): r.verbatim for r in benchmark_matches(docs, items).collect()}
    # Other numbers are found, other arithmetic is not, and two words do not make a table of numbers.
    assert got == {(0, 1): True, (1, 2): True, (2, 1): False, (3, 3): True, (6, 2): False}


def test_items_of_a_word_or_two_are_found_alone(spark):
    items = spark.createDataFrame([(1, "the"), (2, "Good day")], "item_id long, text string")
    docs = corpora.table(spark, ["the", "the end", "The!", "good day", "a good day"], repeat=0)
    assert {(r.id, r.item_id) for r in benchmark_matches(docs, items).collect()} == {(0, 1), (2, 1), (3, 2)}


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = corpora.table(spark, ["a b c"])
    assert benchmark_matches(docs, items).count() == 0
    assert without_benchmark(docs, items).count() == docs.count()
    assert benchmark_matches(corpora.empty(spark), spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
