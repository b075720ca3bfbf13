"""The text index behind lookups: equal to testing every pair, and no text is copied per piece."""

import random
import re

from opslens.operators.matching import match_predicate, pattern_join
from pyspark.sql import functions as F


def made_up(spark):
    """Made-up terms and values; some values are long, some repeat."""
    pick = random.Random(2)
    text = lambda n: "".join(pick.choices("abAB *é-", weights=[5, 5, 2, 2, 1, 1, 1, 1], k=n))
    values = [(i, pick.choice("xy"), text(pick.choice([0, 1, 3, 8, 12, 400])).replace("*", "")) for i in range(120)]
    values += [(1000 + i, field, value) for i, field, value in values[:30]] + [(2000, "x", None)]
    terms = [(i, pick.choice("xy"), text(pick.choice([1, 2, 4, 9])), pick.choice(["exact", "substring", "prefix", "wildcard"]))
             for i in range(200)] + [(i, f, v[2:9], "substring") for i, f, v in values[:40]]
    return (spark.createDataFrame(terms + terms[:5], "request int, field string, term string, mode string"),
            spark.createDataFrame(values, "id int, field string, value string"))


def test_index_finds_what_testing_every_pair_finds(spark):
    terms, values = made_up(spark)
    found = pattern_join(terms, values, keys=["field"]).select("request", "field", "term", "mode", "id", "value")
    every = terms.join(values, "field").where(match_predicate(F.col("value"), F.col("term"), F.col("mode")))
    assert sorted(found.collect()) == sorted(every.select(found.columns).collect())
    assert found.count() > 200


def test_pieces_travel_without_their_text(spark):
    terms, values = made_up(spark)
    plan = pattern_join(terms, values, keys=["field"])._jdf.queryExecution().executedPlan().toString()
    carried = re.findall(r"Generate explode\(.*\), \[([^\]]*)\], false, \[_piece", plan)
    assert carried and all("value#" not in columns for columns in carried)
