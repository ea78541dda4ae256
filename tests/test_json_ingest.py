"""JSON ingest round trip on made-up rows with awkward values."""

import tempfile

from curbside.sources.json_ingest import ingest_json
from curbside.sources.tables import SCHEMAS


def test_round_trip_with_malformed_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up reviewer rows: NaN, nulls, empty text, lists and accents.
    rows = [("u1", "Zoë", 3, "2015-01-01", 0, 0, 0, 1, float("nan"), "", ["u2", "u9"]),
            ("u2", None, 0, "2016-02-02", 1, 2, 3, 0, None, "2019,2020", []),
            ("u2", None, 0, "2016-02-02", 1, 2, 3, 0, None, "2019,2020", []),
            ("u3", "  spaced ", 1, "2017-03-03", 0, 0, 0, 0, 4.5, "", None)]
    df = spark.createDataFrame(rows, SCHEMAS["reviewer"])
    from pyspark.sql import functions as F
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.text(f"{folder}/src/rows")
    # Made-up malformed lines.
    spark.createDataFrame([("not json",), ('{"user_id": ',), ('{"a": 1,,}',)], "value string") \
        .write.text(f"{folder}/src/bad")
    summary = ingest_json(spark, {"reviewer": f"{folder}/src/*/*.txt"}, f"{folder}/out").first()
    assert (summary.table_name, summary.rows_written, summary.rows_rejected) == ("reviewer", 4, 3)
    back = spark.read.parquet(f"{folder}/out/reviewer")
    assert back.schema == SCHEMAS["reviewer"]

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
    assert sorted(map(norm, back.collect()), key=str) == sorted(map(norm, df.collect()), key=str)
    rejected = spark.read.parquet(f"{folder}/out/_rejected/reviewer")
    assert rejected.where("source_file LIKE '%bad%'").count() == 3
