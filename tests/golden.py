"""Golden dataset of twelve posts with hand-computed profiles, predictions and scores.

With the cutoff 2015-07-01, m02 is at the start of the recent window, m05 is one second before it,
and m08 starts the validation fold. At the cutoff, author b is inactive and author d is unseen.
"""

CUTOFF = "2015-07-01"

HISTORY = [
    ("a", "m01", "2015-05-01 08:00:00", (10, 4, 6)),
    ("a", "m02", "2015-05-31 12:00:00", (0, 0, 0)),
    ("a", "m03", "2015-06-14 09:30:00", (5, 1, 2)),
    ("a", "m04", "2015-06-30 12:00:00", (15, 5, 6)),
    ("b", "m05", "2015-05-31 11:59:59", (2, 0, 0)),
    ("b", "m06", "2015-02-01 00:00:00", (3, 1, 1)),
    ("c", "m07", "2015-06-20 23:00:00", (55, 40, 30)),
    ("a", "m08", "2015-07-01 00:00:00", (8, 2, 3)),
    ("b", "m09", "2015-07-04 10:00:00", (0, 0, 0)),
    ("c", "m10", "2015-07-10 18:00:00", (60, 35, 30)),
    ("d", "m11", "2015-07-15 07:00:00", (0, 0, 0)),
    ("d", "m12", "2015-07-31 00:00:00", (9, 3, 3)),
]
