"""Delivery monitoring over client log lines (`monitor_log`): lineage, lag, audit, alerts, replay.

A usable line, stripped of surrounding white space, has five tab-separated fields (time, level,
logger, thread, JSON) and its fifth field is a JSON object describing one produced or consumed
record: topic, clientType, clientId, group, partition, offset and produce timestamp (epoch ms).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ravelin.functions import epoch_ms_bucket, strip_whitespace
from ravelin.operators.hierarchy import fewest_steps
from ravelin.session import read_table
from ravelin.sources.json_records import END

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("clientType", T.StringType()),
    T.StructField("clientId", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])


def parse_monitor_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Parse well-formed lines into record columns plus `log_ms`, the log time (UTC) in epoch ms.
    Other line shapes (warnings, stack traces, non-object JSON) are skipped."""
    fields = F.split(strip_whitespace(F.col(line_col)), "\t", -1)
    staged = lines.select(fields.alias("f"), F.col(line_col).alias("line")).where(F.size("f") == 5)
    body = F.get(F.col("f"), 4)
    # An end mark behind the object shows that nothing else follows it.
    closed = F.concat(F.lit("["), body, F.lit(f',{{"topic":"{END}"}}]'))
    parsed = staged.select(
        "line",
        F.get(F.col("f"), 0).alias("log_time"),
        F.from_json(closed, T.ArrayType(RECORD_SCHEMA)).alias("both"),
        body.alias("body"),
    ).where((F.size("both") == 2) & (F.col("both")[1]["topic"] == END) & F.col("body").startswith("{")).withColumn("r", F.col("both")[0])
    log_ms = F.unix_millis(
        F.try_to_timestamp(F.concat(F.col("log_time"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss,SSS Z"))
    )
    extra = ["line"] if keep_line else []
    return parsed.select("r.*", log_ms.alias("log_ms"), *extra)


def monitor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring log parsed into one row per well-formed record line."""
    return parse_monitor_lines(read_table(spark, data_dir, "monitor_log"))


def topic_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's distinct producers (client id) and consumers (group), monitor clients skipped."""
    rec = monitor_records(spark, data_dir).where(~F.col("clientType").eqNullSafe("CONTROLCENTER"))
    producer = F.col("clientType") == "PRODUCER"
    out = rec.select(
        "topic",
        F.when(producer, "producer").otherwise("consumer").alias("role"),
        F.when(producer, F.col("clientId")).otherwise(F.col("group")).alias("client"),
    )
    return out.where(F.col("client").isNotNull()).distinct()


def topic_dependency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every topic the topics fed from it, directly or through other applications, with the fewest steps.

    An application that reads as group G writes with the client id `G-producer`."""
    clients = topic_lineage(spark, data_dir).where("topic is not null")
    reads = clients.where("role = 'consumer'").select(F.col("topic").alias("start"), F.concat("client", F.lit("-producer")).alias("client"))
    writes = clients.where("role = 'producer'").select(F.col("topic").alias("end"), "client")
    return fewest_steps(reads.join(writes, "client")).select(F.col("start").alias("upstream"), F.col("end").alias("downstream"), F.col("steps").alias("hops"))


def delivery_latencies(records: DataFrame) -> DataFrame:
    """Per consumer group and record that it read: topic, produced (epoch ms) and latency (ms until the
    first read). Repeated lines change nothing; records without a producer line are left out."""
    record = ["topic", "partition", "offset"]
    produced = records.where("clientType = 'PRODUCER'").groupBy(*record).agg(F.min("timestamp").alias("produced"))
    read = records.where("clientType = 'CONSUMER' and group is not null").groupBy("group", *record).agg(F.min("log_ms").alias("first_read"))
    return read.join(produced, record).select("group", "topic", "produced", (F.col("first_read") - F.col("produced")).alias("latency")).where("latency is not null")


def delivery_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, topic and hour of production: records read, and the median and 95th percentile of the time
    until the first read, to within a hundredth of a percent in rank."""
    hourly = delivery_latencies(monitor_records(spark, data_dir)).groupBy("group", "topic", epoch_ms_bucket("produced", 3_600_000).alias("hour"))
    measured = hourly.agg(F.count("*").alias("reads"), F.percentile_approx("latency", [0.5, 0.95], 10_000).alias("p"))
    return measured.select("group", "topic", "hour", "reads", F.col("p")[0].cast("double").alias("p50_ms"), F.col("p")[1].cast("double").alias("p95_ms"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (group, topic, partition) read: latest produced offset minus latest read offset."""
    rec = monitor_records(spark, data_dir)
    produced = rec.where(F.col("clientType") == "PRODUCER").groupBy("topic", "partition").agg(
        F.max("offset").alias("last_produced")
    )
    read = rec.where(F.col("clientType") == "CONSUMER").groupBy("group", "topic", "partition").agg(
        F.max("offset").alias("last_read")
    )
    out = read.join(produced, ["topic", "partition"], "left")
    return out.select(
        "group", "topic", "partition", "last_produced", "last_read",
        (F.col("last_produced") - F.col("last_read")).alias("lag"),
    )


def delivery_audit_frame(lines: DataFrame) -> DataFrame:
    """Per (topic, group, produce minute): produced records, records read once, more than once,
    never, and mean first-read latency.

    One pipeline reduces the log to a small (topic, group, minute) table: the parsed lines are
    shuffled once on (topic, partition, offset); repeated lines, the producer time of each
    record and each group's reads of it are aggregated inside that partitioning, and a window
    over the record's few rows attaches the produce time to its reads. Producer rows (group
    NULL) count produced records, reader rows count reads. That small table is persisted; the
    produced counts meet the topic's groups, so no record-times-group product is built.
    """
    rec = parse_monitor_lines(lines.select("line"), keep_line=True)
    record = ["topic", "partition", "offset"]
    keyed = rec.repartition(*record).dropDuplicates([*record, "line"])
    per_key = keyed.groupBy(*record, "group").agg(
        F.min(F.when(F.col("clientType") == "PRODUCER", F.col("timestamp"))).alias("ts"),
        F.count_if(F.col("clientType") == "CONSUMER").alias("n_reads"),
        F.min(F.when(F.col("clientType") == "CONSUMER", F.col("log_ms"))).alias("first_read"),
    )
    timed = per_key.withColumn("rts", F.min("ts").over(Window.partitionBy(*record)))
    producer = F.col("group").isNull() & F.col("ts").isNotNull()
    reader = F.col("group").isNotNull() & (F.col("n_reads") > 0)
    latency = F.when(reader, F.col("first_read") - F.col("rts"))
    summary = (
        timed.where(producer | reader)
        .groupBy("topic", "group", epoch_ms_bucket("rts", 60_000).alias("minute"))
        .agg(
            F.count_if(producer).alias("produced"),
            F.count_if(reader & (F.col("n_reads") == 1)).alias("read_once"),
            F.count_if(reader & (F.col("n_reads") > 1)).alias("read_more"),
            F.sum(latency).alias("lat_sum"),
            F.count(latency).alias("lat_n"),
        )
        .persist()
    )
    produced = summary.where(F.col("group").isNull() & F.col("minute").isNotNull()).select("topic", "minute", "produced")
    groups = summary.where(F.col("group").isNotNull()).select("topic", "group").distinct()
    stats = summary.where(F.col("group").isNotNull() & F.col("minute").isNotNull()).select(
        "topic", "group", "minute", "read_once", "read_more", "lat_sum", "lat_n")
    out = produced.join(groups, "topic").join(stats, ["topic", "group", "minute"], "left")
    once = F.coalesce("read_once", F.lit(0)).cast("bigint")
    more = F.coalesce("read_more", F.lit(0)).cast("bigint")
    return out.select(
        "topic", "group", "minute", "produced",
        once.alias("read_once"), more.alias("read_more"),
        (F.col("produced") - once - more).alias("never_read"),
        (F.col("lat_sum") / F.col("lat_n")).alias("mean_latency_ms"),
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (topic, group, produce minute) delivery counts and read latency."""
    return delivery_audit_frame(read_table(spark, data_dir, "monitor_log"))


def consumption_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per (topic, group, minute) whose audit shows unread records."""
    audit = delivery_audit(spark, data_dir)
    return audit.where(F.col("never_read") > 0).select("topic", "group", "minute", F.col("never_read").alias("gap"))


def replay_records(records: DataFrame, back: int | None) -> DataFrame:
    """Records to reprocess per partition: all of them (`back=None`, from the start) or those
    among the partition's `back` highest offsets. The rank filter becomes a partial group limit
    ahead of the shuffle, so a hot partition never gathers in one task."""
    if back is None:
        return records
    w = Window.partitionBy("partition").orderBy(F.desc("offset"))
    return records.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= back).drop("_rk")


def log_replay_from_offset(spark: SparkSession, data_dir: str, topic: str = "wikipedia.parsed",
                           back: int | None = 1000) -> DataFrame:
    """Replay a topic's produced records from a fresh position: its start or `back` records
    before its end in every partition."""
    rec = monitor_records(spark, data_dir).where(
        (F.col("clientType") == "PRODUCER") & (F.col("topic") == topic)
    )
    records = rec.groupBy("partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    return replay_records(records, back).select("partition", "offset", "timestamp")


# DuckDB parse of the same lines, shared by the reference SQL below.
_PARSED = r"""
WITH s AS (SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS f FROM {src}),
p AS (SELECT f[1] AS log_time, f[5] AS body FROM s WHERE len(f) = 5 AND starts_with(f[5], '{{') AND json_valid(f[5])),
rec AS (
  SELECT json_extract_string(body, '$.topic') AS topic, json_extract_string(body, '$.clientType') AS clientType,
         json_extract_string(body, '$.clientId') AS clientId, json_extract_string(body, '$.group') AS "group",
         CAST(json_extract(body, '$.partition') AS INTEGER) AS "partition",
         CAST(json_extract(body, '$.offset') AS BIGINT) AS "offset",
         CAST(json_extract(body, '$.timestamp') AS BIGINT) AS ts,
         epoch_ms(strptime(log_time, '%Y-%m-%d %H:%M:%S,%g')) AS log_ms
  FROM p)
"""

TOPIC_LINEAGE_SQL = _PARSED.format(src="monitor_log") + """
SELECT DISTINCT topic, CASE WHEN clientType = 'PRODUCER' THEN 'producer' ELSE 'consumer' END AS role,
       CASE WHEN clientType = 'PRODUCER' THEN clientId ELSE "group" END AS client
FROM rec WHERE clientType IS DISTINCT FROM 'CONTROLCENTER'
  AND (CASE WHEN clientType = 'PRODUCER' THEN clientId ELSE "group" END) IS NOT NULL
"""

TOPIC_DEPENDENCY_MAP_SQL = f"""
WITH RECURSIVE lineage AS ({TOPIC_LINEAGE_SQL}),
feeds AS (
  SELECT DISTINCT r.topic AS upstream, w.topic AS downstream
  FROM lineage r JOIN lineage w ON r.role = 'consumer' AND w.role = 'producer' AND w.client = r.client || '-producer'
  WHERE r.topic IS NOT NULL AND w.topic IS NOT NULL
),
reach AS (
  SELECT upstream, downstream, 1 AS hops FROM feeds
  UNION SELECT r.upstream, f.downstream, r.hops + 1 FROM reach r JOIN feeds f ON r.downstream = f.upstream
  WHERE r.hops < (SELECT count(DISTINCT topic) FROM lineage)
)
SELECT upstream, downstream, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY upstream, downstream
"""

CONSUMER_LAG_SQL = _PARSED.format(src="monitor_log") + """
, pr AS (SELECT topic, "partition", max("offset") AS last_produced FROM rec WHERE clientType = 'PRODUCER' GROUP BY ALL),
rd AS (SELECT "group", topic, "partition", max("offset") AS last_read FROM rec WHERE clientType = 'CONSUMER' GROUP BY ALL)
SELECT rd."group", rd.topic, rd."partition", pr.last_produced, rd.last_read, pr.last_produced - rd.last_read AS lag
FROM rd LEFT JOIN pr ON rd.topic IS NOT DISTINCT FROM pr.topic AND rd."partition" IS NOT DISTINCT FROM pr."partition"
"""

DELIVERY_AUDIT_SQL = _PARSED.format(src="(SELECT DISTINCT line FROM monitor_log)") + """
, r AS (SELECT topic, "partition", "offset", min(ts) AS ts FROM rec WHERE clientType = 'PRODUCER' GROUP BY ALL),
g AS (SELECT DISTINCT topic, "group" FROM rec WHERE clientType = 'CONSUMER' AND "group" IS NOT NULL),
c AS (SELECT topic, "group", "partition", "offset", count(*) AS n, min(log_ms) AS first_read
      FROM rec WHERE clientType = 'CONSUMER' AND "group" IS NOT NULL GROUP BY ALL),
x AS (SELECT r.topic, g."group", make_timestamp((r.ts - r.ts % 60000) * 1000) AS minute, c.n, c.first_read - r.ts AS lat
      FROM r JOIN g ON r.topic = g.topic
      LEFT JOIN c ON c.topic = r.topic AND c."group" = g."group" AND c."partition" = r."partition" AND c."offset" = r."offset")
SELECT topic, "group", minute, count(*) AS produced, count(*) FILTER (WHERE n = 1) AS read_once,
       count(*) FILTER (WHERE n > 1) AS read_more, count(*) FILTER (WHERE n IS NULL) AS never_read,
       avg(lat) AS mean_latency_ms
FROM x GROUP BY topic, "group", minute
"""

CONSUMPTION_GAP_ALERTS_SQL = "SELECT topic, \"group\", minute, never_read AS gap FROM (" + DELIVERY_AUDIT_SQL + ") WHERE never_read > 0"

LOG_REPLAY_FROM_OFFSET_SQL = _PARSED.format(src="monitor_log") + """
, r AS (SELECT "partition", "offset", min(ts) AS "timestamp" FROM rec
        WHERE clientType = 'PRODUCER' AND topic = 'wikipedia.parsed' GROUP BY ALL)
SELECT "partition", "offset", "timestamp" FROM
  (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset" DESC) AS rk FROM r) WHERE rk <= 1000
"""

LATE_READ_ALERTS_SQL = _PARSED.format(src="monitor_log") + """
, used AS (SELECT * FROM rec WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL AND log_ms IS NOT NULL
           AND CASE clientType WHEN 'PRODUCER' THEN ts IS NOT NULL WHEN 'CONSUMER' THEN "group" IS NOT NULL END),
readers AS (SELECT DISTINCT topic, "group" FROM used WHERE clientType = 'CONSUMER'),
written AS (SELECT topic, "partition", "offset", min(ts) AS ts FROM used WHERE clientType = 'PRODUCER' GROUP BY ALL),
newest AS (SELECT max(log_ms) AS ms FROM used)
SELECT r."group", w.topic, make_timestamp((w.ts - w.ts % 60000) * 1000) AS minute, count(*) AS unread
FROM written w JOIN readers r USING (topic) CROSS JOIN newest
WHERE w.ts + 10000 < newest.ms AND NOT EXISTS (
  SELECT 1 FROM used c WHERE c.clientType = 'CONSUMER' AND c."group" = r."group" AND c.topic = w.topic
    AND c."partition" = w."partition" AND c."offset" = w."offset" AND c.log_ms <= w.ts + 10000)
GROUP BY ALL
"""
