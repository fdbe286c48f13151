"""Top tags of periods: the error bound against exact counts, over many triggers and after a restart."""

import datetime as dt
from collections import Counter, defaultdict

from postlens.plans import batch, streams
from postlens.sources import topics
from postlens.streaming import periods, runner
from tests.test_trends import START, _land, _records


def _exact(rows):
    counts = defaultdict(Counter)
    for _, value, _, _, _, at, _ in {row[2:5]: row for row in rows}.values():
        tags = [t[1:] for t in value.decode().split('"text":"')[1][:-2].split(" ") if t]
        for period in (("day", at.date()), ("all", START.date())):
            counts[period].update(tags)
    return {period: found for period, found in counts.items() if found}


def _drain(spark, source, out, capacity):
    stream = periods.hourly_tag_stream(topics.FolderTopic(source, max_files_per_trigger=1).read_stream(spark))
    sink = periods.HourlySummariesSink(out, capacity)
    with runner.stream_settings(spark, state_partitions=2):
        runner.drain(runner.start_foreach(stream, sink, runner.sub(out, "checkpoint"), "append"))
    last = runner.last_batch(spark, runner.sub(out, "checkpoint"))
    found = defaultdict(list)
    for r in sink.top_tags(spark, last).orderBy("period", "start", "rank").collect():
        found[r.period, r.start.astimezone(dt.timezone.utc).date()].append((r["rank"], r.word, r["count"]))
    return found, last


def test_estimates_stay_within_the_bound_over_triggers_and_restarts(spark, tmp_path):
    # Made-up posts; each also has a tag of its own, more than a summary can hold.
    rows = [(key, value.replace(b'"text":"', b'"text":"#own%d ' % i), *rest) for i, (key, value, *rest) in enumerate(_records(3000, 4))]
    source, out = str(tmp_path / "records"), str(tmp_path / "out")
    for part in range(3):
        _land(spark, rows[part::4], source)
    _drain(spark, source, out, 256)
    _land(spark, rows[3::4], source)
    found, last = _drain(spark, source, out, 256)
    assert last == 3
    exact = _exact(rows)
    assert found.keys() == exact.keys()
    for period, counts in exact.items():
        total, tenth = counts.total(), sorted(counts.values(), reverse=True)[9]
        bound = 3.5 / 256 * total
        assert [rank for rank, _, _ in found[period]] == list(range(1, 11))
        assert all(abs(count - counts[word]) <= bound for _, word, count in found[period])
        assert {w for w, n in counts.items() if n > tenth + 2 * bound} <= {w for _, w, _ in found[period]}


def test_estimates_for_the_landed_records(spark, sf001):
    rows = streams.period_hashtags(spark, sf001).where("period = 'all'").collect()
    exact = {r.word: r["count"] for r in batch.hashtag_counts(spark, sf001).collect()}
    total, tenth = sum(exact.values()), sorted(exact.values(), reverse=True)[9]
    assert len(rows) == 10
    assert all(abs(r["count"] - exact[r.word]) <= 0.001 * total and exact[r.word] >= tenth - 0.002 * total for r in rows)


def test_no_records_give_no_periods(spark, tmp_path):
    assert periods.HourlySummariesSink(str(tmp_path)).top_tags(spark, None).count() == 0
