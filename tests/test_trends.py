"""Rising tags: brute force, any order of arrival, restarts, and what is ranked again."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens import schemas
from postlens.plans import streams
from postlens.sources import topics
from postlens.streaming import changes, runner, trends

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def _records(n, seed):
    """Made-up posts over three days, a third of them with one tag, some copied."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        tags = ["#hot"] if rnd.random() < 0.35 else []
        tags += [f"#t{int(rnd.expovariate(0.2))}" for _ in range(rnd.randrange(3))]
        at = START + dt.timedelta(hours=rnd.randrange(72), minutes=rnd.randrange(60))
        rows.append((None, ('{"id":"%d","text":"%s"}' % (i, " ".join(tags))).encode(), "twitter", i % 3, i, at, 0))
    return rows + rnd.sample(rows, n // 10)


def _rising(rows):
    """Brute force over the distinct records."""
    counts = Counter()
    for _, value, _, _, _, at, _ in {row[2:5]: row for row in rows}.values():
        hour = int((at - START).total_seconds() // 3600)
        text = value.decode().split('"text":"')[1][:-2]
        counts.update((hour, token[1:]) for token in text.split(" ") if token)
    found = {}
    for hour, word in counts:
        previous = sum(counts.get((h, word), 0) for h in range(hour - 24, hour))
        rise = 24 * counts[hour, word] - previous
        if rise > 0:
            found.setdefault(hour, []).append((-rise, word, counts[hour, word], previous))
    return {(START + dt.timedelta(hours=hour), rank, *entry[1:])
            for hour, entries in found.items() for rank, entry in enumerate(sorted(entries)[:10], 1)}


def _land(spark, rows, path):
    spark.createDataFrame(rows, schemas.RECORD).coalesce(1).write.mode("append").parquet(path)


def _run(spark, source, out):
    stream = topics.FolderTopic(source, max_files_per_trigger=1).read_stream(spark)
    with runner.stream_settings(spark, state_partitions=2):
        runner.drain(streams._start_rising_tags(spark, stream, out))
    last = runner.last_batch(spark, runner.sub(out, "checkpoint"))
    rows = trends.RisingTagsSink(out).rising(spark, last).collect()
    return {(r.hour.astimezone(dt.timezone.utc), r["rank"], r.word, r["count"], r.previous) for r in rows}, last


@pytest.mark.parametrize("order", ["shuffled", "latest first"])
def test_rising_tags_do_not_depend_on_arrival_or_restarts(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(changes, "FAN", 2)
    rows = _records(400, seed=5)
    random.Random(1).shuffle(rows) if order == "shuffled" else rows.sort(key=lambda row: row[5], reverse=True)
    source, out = str(tmp_path / "records"), str(tmp_path / "out")
    for part in range(3):
        _land(spark, rows[part * 100:(part + 1) * 100], source)
    assert _run(spark, source, out)[0] == _rising(rows[:300])
    _land(spark, rows[300:], source)
    found, last = _run(spark, source, out)
    assert found == _rising(rows) and last == 3


def test_only_touched_hours_are_ranked_again(spark, tmp_path):
    source, out = str(tmp_path / "records"), str(tmp_path / "out")
    rows = _records(200, seed=6)
    _land(spark, rows, source)
    _run(spark, source, out)
    # A made-up record that arrives two days late.
    late = (None, b'{"text":"#t1 #new"}', "twitter", 9, 1, START + dt.timedelta(hours=7), 0)
    _land(spark, [late], source)
    found, last = _run(spark, source, out)
    assert found == _rising([*rows, late])
    sink = trends.RisingTagsSink(out)
    first_hour = int(START.timestamp()) // 3600
    ranked = {r.hour - first_hour for r in sink.rankings.changed(spark, last).collect()}
    assert ranked == set(range(7, 32))
    assert sink.counts.changed(spark, last).count() == 2


def test_ranking_is_not_left_to_one_task(spark, tmp_path, monkeypatch):
    plans, write = [], changes.ChangeTable.write
    monkeypatch.setattr(changes.ChangeTable, "write", lambda table, rows, batch_id: (
        plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(table, rows, batch_id)))
    source = str(tmp_path / "records")
    _land(spark, _records(50, seed=7), source)
    _run(spark, source, str(tmp_path / "out"))
    assert len(plans) == 2 and "Window" in plans[1] and "Coalesce" not in plans[1]


def test_change_table_reads_few_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FAN", 3)
    table = changes.ChangeTable(str(tmp_path / "table"), ["key"], "key BIGINT, value STRING")
    want = {}
    for batch in range(11):
        keys = [batch % 4, 10 + batch]
        want |= {key: str(batch) for key in keys}
        table.write(spark.createDataFrame([(key, str(batch)) for key in keys], "key long, value string"), batch)
        if batch in (2, 7, 10):
            assert {r.key: r.value for r in table.read(spark, batch).collect()} == want
    assert len(table._covering(10)) == 3 and len(table._covering(7)) == 4
    assert table.read(spark, None).count() == 0
    assert [r.value for r in table.read(spark, 10, F.col("key") == 2).collect()] == ["10"]
