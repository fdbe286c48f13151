"""DuckDB SQL stating what the batch jobs return, one file per job.

Each file in ``sql/`` is named after the job it specifies and runs over
the landed tables registered as views under their table names. The tests
compare every job with its statement.
"""

from __future__ import annotations

from importlib import resources

# Stream jobs whose result after draining the input is, by design, exactly
# the result of a batch job.
SAME_AS = {
    "hashtag_stream_counts": "hashtag_counts",
    "hashtag_trend_stream": "hashtag_top10",
    "topic_landing": "topic_stream_scan",
    "feed_ingest": "feed_backfill",
    "boards_stream": "dashboard_boards",
    "live_hashtag_board": "feed_hashtag_top10",
}


def sql_for(job: str) -> str:
    """The statement for one job."""
    job = SAME_AS.get(job, job)
    return resources.files(__package__).joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """Every statement, keyed by job name."""
    folder = resources.files(__package__).joinpath("sql")
    out = {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
    out.update({job: out[same] for job, same in SAME_AS.items()})
    return out
