"""Attribute texts of every form, and those that can't be read."""

import tempfile

from pyspark.sql import functions as F

from curbside.plans.attribute_jobs import write_attributes
from curbside.sources.tables import ATTRIBUTE_COLUMNS

# Made-up attribute texts and what they say.
READ = {
    "True": {"": "True"}, " 2 ": {"": "2"}, "u'free'": {"": "free"}, "'a, b'": {"": "a, b"}, "it's": {"": "it's"},
    "None": {}, "": {}, "''": {}, "{}": {}, "{ }": {},
    "{'garage': None, 'lot': True}": {"lot": "True"},
    "{ u'a' : u'x, {y}' ,'b':2 }": {"a": "x, {y}", "b": "2"},
    "{'a': 1, 'a': 2}": {"a": "2"}, "{'a': 1, 'b': 3, 'a': None}": {"b": "3"},
}
BROKEN = ["{'a': 1", "{'a' 1}", "{a: 1}", "{'a': {'b': 1}}", "{'a': 1,}", "{'a': 1 'b': 2}", "{", "{'a': 1}}", "{'a': 1} x"]


def test_texts_of_every_form(spark):
    texts = [*READ, *BROKEN, None]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "business_id string, attributes_wifi string")
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in ATTRIBUTE_COLUMNS if c != "attributes_wifi"})
    good, bad = write_attributes(rows, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out")
    got = {t: {} for t in READ}
    for r in good.collect():
        assert r.attribute == "wifi"
        got[texts[int(r.business_id)]][r.part] = r.value
    assert got == READ
    assert sorted(r.text for r in bad.collect()) == sorted(BROKEN)


def test_long_texts_are_read_whole(spark):
    long = "{" + ", ".join(f"'k{i}': {i}" for i in range(3000)) + "}"
    rows = spark.createDataFrame([("b", long)], "business_id string, attributes_music string")
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in ATTRIBUTE_COLUMNS if c != "attributes_music"})
    good, bad = write_attributes(rows, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out")
    assert (good.count(), bad.count()) == (3000, 0)
