from ravelin.streaming.edits import EDIT_COLUMNS, EDIT_SCHEMA
from ravelin.streaming.topics import decode_topic, encode_topic
from tests.helpers import normalized


def test_decode_round_trip(spark, odd_dir):
    edits = spark.read.schema(EDIT_SCHEMA).parquet(f"{odd_dir}/wiki_edits.parquet")
    records = encode_topic(edits, "username", "rowtime")
    decoded = decode_topic(records, EDIT_SCHEMA)
    assert normalized(decoded.select(*EDIT_COLUMNS).collect()) == normalized(edits.collect())
    assert normalized(decoded.select("rowkey").collect()) == normalized(edits.select("username").collect())


def test_decode_on_a_stream(spark, sf_dir, tmp_path):
    from ravelin.streaming.common import drain

    edits = spark.read.schema(EDIT_SCHEMA).parquet(f"{sf_dir}/wiki_edits.parquet")
    encode_topic(edits, "username", "rowtime").write.parquet(str(tmp_path / "topic"))
    stream = spark.readStream.schema("key string, value string, timestamp timestamp").parquet(str(tmp_path / "topic"))
    drain(decode_topic(stream, EDIT_SCHEMA).writeStream.format("parquet").option("path", str(tmp_path / "out")),
          str(tmp_path / "ck"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() == edits.count()
    assert out.where("rowtime IS NULL").count() == edits.where("rowtime IS NULL").count()
