"""Fixed label domains and result-message kinds.

The dashboard shows topic and emotion boards with a fixed label list in a
fixed order; counts for labels outside these lists are never shown.
"""

from __future__ import annotations

# Topic labels of the topic board, in board order (position 0 to 9).
TOPIC_LABELS = (
    "Family & Relationships",
    "Society & Culture",
    "Entertainment & Music",
    "Business & Finance",
    "Health",
    "Sports",
    "Education & Reference",
    "Politics & Government",
    "Science & Mathematics",
    "Computers & Internet",
)

# Emotion labels of the emotion board, in board order (position 0 to 6).
EMOTION_LABELS = ("anger", "disgust", "fear", "joy", "neutral", "sadness", "surprise")

HASHTAG = "hashtag"
CLASSIFICATION = "classification"
EMOTION = "emotion"

# Result message kinds: the payload prefix is "<kind>_result", each kind has
# its own result topic and a number of entries published per snapshot.
RESULT_TOPICS = {HASHTAG: "t1", CLASSIFICATION: "classification", EMOTION: "emotion"}
SNAPSHOT_SIZES = {HASHTAG: 10, CLASSIFICATION: 10, EMOTION: 7}
LABEL_DOMAINS = {CLASSIFICATION: TOPIC_LABELS, EMOTION: EMOTION_LABELS}

# Topic that carries the post records.
POSTS_TOPIC = "twitter"


def prefix(kind: str) -> str:
    """Payload prefix of a result message of this kind."""
    return f"{kind}_result"
