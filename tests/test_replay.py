from ravelin.plans import monitor
from ravelin.streaming.replay import replay_stream
from tests.helpers import normalized


def test_stream_replay_equals_batch_and_repeats(spark, sf_dir, tmp_path):
    batch = normalized(monitor.log_replay_from_offset(spark, sf_dir, back=1000).collect())
    runs = []
    for i in range(2):
        out = replay_stream(spark, sf_dir, "monitor_log.parquet", "wikipedia.parsed", 1000,
                            str(tmp_path / f"out{i}"), str(tmp_path / f"ck{i}"))
        runs.append(normalized(out.collect()))
    assert runs[0] == batch and runs[1] == batch
    full = replay_stream(spark, sf_dir, "monitor_log.parquet", "wikipedia.parsed", None,
                         str(tmp_path / "all"), str(tmp_path / "ck-all"))
    assert normalized(full.collect()) == normalized(monitor.log_replay_from_offset(spark, sf_dir, back=None).collect())
