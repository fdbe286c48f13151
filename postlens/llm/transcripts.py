"""Speaker turns of raw transcripts, recovered by a hidden Markov model.

Transcripts mark speakers in many ways ("User:", "### Assistant", "[Q]"),
leave markers out, and hold lines that only look like one. The model's
hidden states say whose line it is and whether it opens a turn; it sees
each line's marker word and shape. The Viterbi path gives the turns, which
are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import packed, unpacked

#: A word at a line's start that is set off by punctuation, as speakers' names are.
_MARKER = re.compile(r"\s*(?:[#*\[<|({]+\s*([^\W\d_]{1,16})\s*[\]>|)}*:]*|([^\W\d_]{1,16})\s*[:>\]|)]+)\**(?:\s+|$)")

#: Marker words that a model knows apart; rarer ones count as one. The bound on what is learned.
MARKERS = 200

NO_MARKER, OTHER_MARKER = "", "?"
SMOOTHING = 0.1


def _marker(line: str) -> tuple[str, int]:
    """A line's marker word in lower case, if any, and where the rest begins."""
    found = _MARKER.match(line)
    return ((found[1] or found[2]).lower(), found.end()) if found else (NO_MARKER, 0)


def _shape(line: str) -> str:
    line = line.strip()
    return "blank" if not line else "question" if line[-1] in "?？" else "long" if len(line) > 200 else "short"


@dataclass(frozen=True)
class SpeakerModel:
    """Log probabilities of a transcript's lines. States are (role, opens a turn)."""

    states: list[tuple[str, bool]]
    first: np.ndarray
    moves: np.ndarray
    markers: dict[str, np.ndarray]
    shapes: dict[str, np.ndarray]

    def path(self, lines: list[str]) -> list[int]:
        """The likeliest state of each line."""
        seen = [self.markers.get(_marker(x)[0], self.markers[OTHER_MARKER]) + self.shapes[_shape(x)] for x in lines]
        score, back = self.first + seen[0], []
        for emitted in seen[1:]:
            ways = score[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + emitted
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Role and text of each turn, without markers; none for a null or blank transcript."""
        if not text or not text.strip():
            return []
        lines, turns = text.split("\n"), []
        for line, state in zip(lines, self.path(lines), strict=True):
            role, opens = self.states[state]
            if opens or not turns:
                marker, rest = _marker(line)
                turns.append((role, [line[rest:] if marker in self.markers else line]))
            else:
                turns[-1][1].append(line)
        return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns]


def fit(labelled: DataFrame) -> SpeakerModel:
    """Learn from transcripts whose ``lines`` are an array of structs of text, role and opens.

    Counts are summed over all transcripts on the cluster; the driver gets
    one row for each pair of states, marker word and shape. Lines without a
    role are left out. Without any other, all of a transcript is one turn of
    a speaker without a name.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lines in batch.column(0).to_pylist():
                before = ""
                for line in (x for x in lines or [] if x and x["role"] is not None):
                    state = f"{int(bool(line['opens']))}{line['role']}"
                    text = line["text"] or ""
                    rows += [("move", before, state), ("marker", state, _marker(text)[0]), ("shape", state, _shape(text))]
                    before = state
            yield pa.RecordBatch.from_pylist([dict(zip(("kind", "a", "b"), row)) for row in rows],
                                             schema=pa.schema([(c, pa.string()) for c in ("kind", "a", "b")]))

    found = labelled.select("lines").mapInArrow(counts, "kind string, a string, b string").groupBy("kind", "a", "b").count()
    common = found.where("kind = 'marker' AND b != ''").groupBy("b").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "b").limit(MARKERS)
    known = {row.b for row in common.collect()} | {NO_MARKER}
    marker = F.when((F.col("kind") != "marker") | F.col("b").isin(list(known)), F.col("b")).otherwise(OTHER_MARKER)
    rows = found.groupBy("kind", "a", marker.alias("b")).agg(F.sum("count").alias("n")).collect()
    roles = sorted({row.a[1:] for row in rows if row.kind == "shape"}) or [""]
    states = [(role, opens) for role in roles for opens in (True, False)]
    place = {f"{int(opens)}{role}": i for i, (role, opens) in enumerate(states)}
    moves = np.full((len(states), len(states)), SMOOTHING)
    first = np.array([SMOOTHING if opens else 0 for _, opens in states])
    seen = {"marker": {m: np.full(len(states), SMOOTHING) for m in known | {OTHER_MARKER}},
            "shape": {s: np.full(len(states), SMOOTHING) for s in ("blank", "question", "long", "short")}}
    for row in rows:
        if row.kind != "move":
            seen[row.kind][row.b][place[row.a]] += row.n
        elif row.a:
            moves[place[row.a], place[row.b]] += row.n
        else:
            first[place[row.b]] += row.n
    for i, (role, _) in enumerate(states):  # a turn goes on only with its own speaker
        moves[i, [j for j, (other, opens) in enumerate(states) if not opens and other != role]] = 0
    if not rows:
        moves[:, 0] = 0
    with np.errstate(divide="ignore"):
        first, moves = np.log(first / first.sum()), np.log(moves / moves.sum(axis=1, keepdims=True))
        shares = {kind: sum(values.values()) for kind, values in seen.items()}
        marker_logs, shape_logs = ({k: np.log(v / shares[kind]) for k, v in seen[kind].items()} for kind in ("marker", "shape"))
    return SpeakerModel(states, first, moves, marker_logs, shape_logs)


def canonical(turns: list[dict[str, str]]) -> str:
    """Turns in one form: the role in brackets on its own line, then the text."""
    return "\n".join(f"<|{turn['role']}|>\n{turn['text']}" for turn in turns)


def parse(transcripts: DataFrame, model: SpeakerModel, text: str = "text") -> DataFrame:
    """Add ``turns`` (array of role and text) and ``chat``, their canonical form, for each whole transcript.

    A null or blank transcript has no turns and an empty chat. Other
    columns stay; those named like an output are replaced.
    """

    @F.arrow_udf("turns array<struct<role:string,text:string>>, chat string")
    def parsed(texts: pa.Array) -> pa.Array:
        turns = [model.turns(value.as_py()) for value in texts]
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(map(canonical, turns), pa.string())], ["turns", "chat"])

    work = transcripts.select(packed(transcripts), parsed(transcripts[text]).alias("parsed"))
    return work.select(unpacked(transcripts, {c: F.col("parsed")[c] for c in ("turns", "chat")}))
