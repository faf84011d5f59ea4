"""Column names shared by all jobs: the three target counts, post key and ordered model features."""

TARGETS = ["forward", "comment", "like"]


def per_target(template: str) -> list[str]:
    """Format ``template`` for each target, e.g. ``"{}_pred"`` gives ``["forward_pred", ...]``."""
    return [template.format(target) for target in TARGETS]


COUNTS = per_target("{}_count")
PREDICTIONS = per_target("{}_pred")
POST_KEY = ["uid", "mid"]

LABELED_COLUMNS = [*POST_KEY, "post_time", *COUNTS, "content"]
UNLABELED_COLUMNS = [*POST_KEY, "post_time", "content"]

# The 30 numeric features. Stored models reference them by their index in NUMERIC_FEATURES.
CALENDAR_FEATURES = ["hour", "day", "month", "dayofweek", "is_weekend"]
TEXT_FEATURES = [
    "content_len",
    "digit_count",
    "url_count",
    "mention_count",
    "hashtag_count",
    "bracket_emoji_count",
    "exclam_count",
    "question_count",
    "stock_tag_count",
    "contains_url",
    "contains_mention",
    "contains_hashtag",
]
AUTHOR_FEATURES = [
    "uid_post_count",
    "uid_forward_mean",
    "uid_comment_mean",
    "uid_like_mean",
    "uid_total_mean",
    "uid_forward_median",
    "uid_comment_median",
    "uid_like_median",
    "uid_total_median",
    "uid_forward_max",
    "uid_comment_max",
    "uid_like_max",
    "uid_nonzero_rate",
]
NUMERIC_FEATURES = CALENDAR_FEATURES + TEXT_FEATURES + AUTHOR_FEATURES

TEXT_BUCKETS = 65536
MODEL_WIDTH = len(NUMERIC_FEATURES) + TEXT_BUCKETS
