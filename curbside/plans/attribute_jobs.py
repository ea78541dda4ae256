"""The attribute columns of businesses as one tidy table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.session import run_folder, write_table
from curbside.sources.tables import ATTRIBUTE_COLUMNS, read_table

PREFIX = "attributes_"
_QUOTED = r"u?'([^']*)'"
#: ``'key': value,`` with a quoted value or a bare one.
_ENTRY = rf"\G *{_QUOTED} *: *(u?'[^']*'|[^,:'\"{{}}]*?) *,"


def plain_value(text: Column) -> Column:
    """What an attribute text says, without quotes; null when it says nothing."""
    text = F.trim(text)
    bare = F.when(text.rlike(rf"^{_QUOTED}\z"), F.regexp_extract(text, _QUOTED, 1)).when(text != "None", text)
    return F.when(bare != "", bare)


def attribute_values(business: DataFrame, columns=ATTRIBUTE_COLUMNS) -> DataFrame:
    """(business_id, attribute, part, value, malformed) of every attribute text.

    Plain and quoted texts have one row with part ''.  ``{'key': value, ...}`` has a row per
    key, and the last entry of a repeated key counts.  Entries without a value have none.  A
    text that starts with a brace and can't be read has one row, with the text in
    ``malformed`` and no part or value.
    """
    texts = F.explode(F.array(*(F.struct(F.lit(c.removeprefix(PREFIX)).alias("attribute"), F.trim(c).alias("text"))
                                for c in columns)))
    # A comma after the last entry makes all entries alike; what remains without them is malformed.
    inside = F.regexp_extract("text", r"(?s)^\{(.*)\}\z", 1)
    entries = F.when(F.trim(inside) == "", "").otherwise(F.concat(inside, F.lit(",")))
    keys, values = (F.regexp_extract_all("entries", F.lit(_ENTRY), F.lit(i)) for i in (1, 2))
    one = F.array(F.struct(F.lit("").alias("part"), plain_value(F.col("text")).alias("value")))
    last = F.filter(F.arrays_zip(keys.alias("part"), values.alias("value")).cast("array<struct<part:string,value:string>>"),
                    lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["part"]))
    several = F.transform(last, lambda e: F.struct(e["part"].alias("part"), plain_value(e["value"]).alias("value")))
    braced = F.col("text").startswith("{")
    broken = braced & (~F.col("text").endswith("}") | (F.trim(F.regexp_replace("entries", _ENTRY, "")) != ""))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("part"), F.lit(None).cast("string").alias("value")))
    return (business.select("business_id", texts.alias("a")).select("business_id", "a.*").where("text IS NOT NULL")
            .withColumn("entries", entries).withColumn("malformed", F.when(broken, F.col("text")))
            .select("business_id", "attribute", "malformed",
                    F.explode(F.when(broken, nothing).when(braced, several).otherwise(one)).alias("p"))
            .where("p.value IS NOT NULL OR malformed IS NOT NULL")
            .select("business_id", "attribute", "p.part", "p.value", "malformed"))


def write_attributes(business: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the attribute table and, apart from it, the texts that can't be read.

    Returns both: (business_id, attribute, part, value) and (business_id, attribute, text).
    Of rows that repeat a business, the smallest value of each part stays.
    """
    read = write_table(attribute_values(business), f"{folder}/read")
    good = (read.where("malformed IS NULL").groupBy("business_id", "attribute", "part").agg(F.min("value").alias("value")))
    bad = read.where("malformed IS NOT NULL").select("business_id", "attribute", F.col("malformed").alias("text"))
    return write_table(good, f"{folder}/attributes"), write_table(bad, f"{folder}/quarantine")


def business_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute value of every business, one row each, in place of 39 sparse columns
    that mix plain, quoted and dict-like text."""
    return write_attributes(read_table(spark, root, "business"), run_folder(spark, "attributes"))[0]


_SQL_ENTRY = r"""\s*u?'[^']*'\s*:\s*(?:u?'[^']*'|[^,:'"{}]*)\s*"""

BUSINESS_ATTRIBUTES_SQL = f"""
WITH texts AS (
    UNPIVOT (SELECT business_id, {', '.join(f'trim({c}) AS {c.removeprefix(PREFIX)}' for c in ATTRIBUTE_COLUMNS)} FROM business)
    ON COLUMNS(* EXCLUDE business_id) INTO NAME attribute VALUE txt),
entries AS (
    SELECT business_id, attribute, unnest(regexp_extract_all(txt, $${_SQL_ENTRY}$$)) AS entry,
           unnest(range(length(regexp_extract_all(txt, $${_SQL_ENTRY}$$)))) AS place
    FROM texts WHERE regexp_full_match(txt, $$\\{{{_SQL_ENTRY}(,{_SQL_ENTRY})*\\}}$$)),
parts AS (
    SELECT business_id, attribute, regexp_extract(entry, $$'([^']*)'$$, 1) AS part,
           trim(arg_max(regexp_extract(entry, $$'[^']*'\\s*:(.*)$$, 1), place)) AS txt
    FROM entries GROUP BY ALL
    UNION ALL SELECT business_id, attribute, '', txt FROM texts WHERE txt NOT LIKE '{{%'),
plain AS (
    SELECT business_id, attribute, part,
           CASE WHEN regexp_full_match(txt, $$u?'[^']*'$$) THEN regexp_extract(txt, $$'([^']*)'$$, 1)
                WHEN txt <> 'None' THEN txt END AS value
    FROM parts)
SELECT business_id, attribute, part, min(value) AS value FROM plain WHERE value <> '' GROUP BY ALL
"""
