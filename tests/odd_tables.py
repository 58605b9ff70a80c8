"""Small input tables covering edge cases. All names, addresses and texts are synthetic test data."""

from datetime import datetime

import numpy as np
import pyarrow as pa

parse_ts = datetime.fromisoformat

PROPERTY_SALES = [
    (
        1,
        "P1",
        None,
        parse_ts("2013-01-05 10:30"),
        100.0,
        "D1",
        "Y",
        "1 ELM ST, TOWN, TN",
    ),
    (
        2,
        "P1",
        "B RD, TOWN",
        parse_ts("2014-02-01"),
        300.0,
        "D2",
        "n",
        "2 ST. JOHN RD, TOWN, TN",
    ),
    (3, "P1", "A RD, town ", parse_ts("2015-02-01"), 0.0, "D3", "Yes", "TOWN, TN"),
    (
        4,
        "P1",
        "A RD, town ",
        parse_ts("2015-02-01 23:59:59.999999"),
        -0.0,
        "D3",
        "N",
        "a,b,c,d,e",
    ),
    (5, "P1", None, parse_ts("2015-02-01"), 0.0, "D3", None, "a,,c"),
    (6, "p1", None, parse_ts("2015-02-07"), 50.0, "D4", "Y ", ""),
    (7, None, None, None, None, None, "YES", None),
    (-8, None, None, None, None, None, "", "x,y,z."),
    (9, None, "NO COMMA", parse_ts("2013-10-06 02:30"), 1e15, "D5", "y", "."),
    (10, "P2", "", parse_ts("2016-12-31"), None, "D6", "No", None),
    (11, "P2", None, parse_ts("2013-12-31"), 7.0, "D6", "No", None),
    (12, "P3", "\U0001f600 WAY,", parse_ts("2014-02-09"), 10.0, "D7", "No", None),
    (13, "P3", "～ WAY, Zürich, CH", parse_ts("2014-02-10"), 20.0, "D8", "No", None),
    (14, "P3", None, parse_ts("2014-02-11"), 45.0, "D9", "No", None),
    (15, "P4", None, parse_ts("2014-02-11"), 5.0, "D9", "No", None),
    (2**62, "P4", None, parse_ts("2014-02-11 08:00"), 5.0, "D9", "No", None),
    (16, "P5", ", TOWN", parse_ts("2015-02-20"), 9.0, None, "No", None),
]

LARGEST_COUNT = "9" * 18

CASE_REPORTS = [
    ("Canada", parse_ts("2020-03-01"), "North", 100.0, None, None, None, None),
    ("Canada", parse_ts("2020-03-02"), "North", 100.0, 10.0, 10.0, "9", " 12 "),
    ("Canada", parse_ts("2020-03-02"), "North", 100.0, 10.0, 10.0, "9", " 12 "),
    ("Canada", parse_ts("2020-03-03"), "North", 100.5, 20.0, 10.0, "10", "+1"),
    ("Canada", parse_ts("2020-03-03 12:00"), "North", 100.5, 15.0, -5.0, "12.0", "-3"),
    ("Canada", parse_ts("2020-03-17"), "North", None, 0.0, 0.0, "", "1,204"),
    ("Canada", parse_ts("2020-10-04 02:30"), "", 0.0, 30.0, None, "n/a", "\t5"),
    ("UPPER CANADA ", parse_ts("2020-03-02"), "North", 1e20, 5.0, 5.0, "0010", "5\n"),
    ("Big", parse_ts("2020-03-01"), "South", 2.5, 1.0, 1.0, "1" * 19, "٣"),
    ("Big", parse_ts("2020-03-02"), "South", 2.5, 1.0, 0.0, None, "+"),
    ("Silent", parse_ts("2020-03-02"), "South", None, None, None, None, None),
    ("World", parse_ts("2020-03-02"), None, 1e9, 99.0, 99.0, "77", "77"),
    ("Union", parse_ts("2020-03-02"), None, 1e8, 9.0, 9.0, "77", None),
]

VACCINATION_REPORTS = [
    ("Canada", parse_ts("2020-03-01"), None),
    ("Canada", parse_ts("2020-03-02"), "1"),
    ("Canada", parse_ts("2020-03-02"), " 2"),
    ("Canada", parse_ts("2020-03-03"), "12.0"),
    ("Canada", parse_ts("2020-03-04"), "1000"),
    ("Canada", parse_ts("2020-03-17"), None),
    ("Canada", parse_ts("2020-10-04 02:30"), "-4"),
    ("canada", parse_ts("2020-03-02"), "500"),
    ("UPPER CANADA ", parse_ts("2020-03-02"), ""),
    ("Big", parse_ts("2020-03-01"), LARGEST_COUNT),
    ("Big", parse_ts("2020-03-02"), LARGEST_COUNT),
    ("World", parse_ts("2020-03-02"), "8"),
]

USER_PROFILES = [
    (0, 0, 20, "Aland", "Port", 0, "iOS", "ads"),
    (1, 1, 35, "Aland", "port ", 1, "Android", "organic"),
    (2, None, None, None, None, None, None, None),
    (5, 1, 50, "nan", "", 4, "Android", "ads"),
    (1000, 0, 64, "Éland", "nan", 2, "Palm", "ads"),
    (-7, 1, None, "Aland", "Port", 3, "iOS", "organic"),
]

POSTS = [
    (1, "Cats and DOGS,\n\n\ncats_run\\fast\tmice.", "pets"),
    (2, "Cats and DOGS,\n\n\ncats_run\\fast\tmice.", "pets"),
    (3, "été a b2 größe Привет 中文 éé x y \U0001f600 ½½", "travel"),
    (4, None, "cooking"),
    (5, "", None),
    (6, " ?! ", ""),
    (7, "geese were the mice " * 200 + "lastword", "nan"),
    (2**40, "drer fem broam cats", "science"),
]

WORD_LEMMAS = [("cats", "cat"), ("mice", "cats"), ("were", "be"), ("geese", "g")]
STOP_WORDS = [("and",), ("the",), ("be",)]

FEED_EVENTS = [
    (parse_ts("2021-10-03 02:30"), 0, 1, "view", 1),
    (parse_ts("2021-10-03 02:30"), 0, 1, "view", 1),
    (parse_ts("2021-10-03 02:30"), 0, 1, "view", 1),
    (parse_ts("2021-10-03 02:30"), 0, 1, "view", None),
    (parse_ts("2021-10-03 03:30:00.9"), 0, 1, "like", 0),
    (parse_ts("2021-11-20"), 0, 1, "like", 0),
    (parse_ts("2021-11-20"), 0, 1, "like", 0),
    (parse_ts("2021-11-20 00:01"), 0, 1, "view", 0),
    (parse_ts("2021-11-02 00:30"), 1, 3, "view", None),
    (parse_ts("2021-11-02 00:30"), 1, 3, "like", 0),
    (parse_ts("2021-11-03 10:00"), 1, 99, "like", 0),
    (parse_ts("2021-11-04 10:00"), 2, 5, "view", 0),
    (parse_ts("2021-11-04 11:00"), 5, 7, "view", 1),
    (parse_ts("2021-11-05 10:00"), 77, 99, "view", 0),
    (parse_ts("2021-11-05 11:00"), 1, 4, "View", 1),
    (parse_ts("2021-11-05 12:00"), 1, 4, "view ", 1),
    (parse_ts("2021-11-05 13:00"), 1, 4, None, None),
    (parse_ts("2021-11-05 13:00"), 1, 4, None, None),
    (parse_ts("2021-11-05 14:00"), 1, 4, "view", 2),
    (parse_ts("2021-12-14 23:59:59.999999"), 1, 6, "view", 0),
    (parse_ts("2021-12-15"), 1000, 4, "view", 1),
    (parse_ts("2021-12-15"), 1000, 4, "like", 0),
    (parse_ts("2021-12-16 18:00"), 0, 2, "view", 0),
    (parse_ts("2021-12-16 18:00"), 0, 1, "view", 1),
    (parse_ts("2021-12-16 18:05"), 0, 1, "like", 0),
    (parse_ts("2021-12-17 09:00"), 77, 3, "like", 0),
    *[(parse_ts("2021-11-10 09:00"), 5, post_id, "like", 0) for post_id in range(1, 8)],
    (parse_ts("2021-12-18 09:00"), 5, 2**40, "like", 0),
]

FEED_REQUESTS = [
    (1, 0, parse_ts("2021-12-20"), 3),
    (1, 0, parse_ts("2021-12-20"), 3),
    (2, 0, parse_ts("2022-01-02 19:00"), None),
    (3, 1, parse_ts("2021-12-20 07:00"), 2**31 - 1),
    (4, 1, parse_ts("2021-12-20"), 0),
    (5, 2, parse_ts("2021-12-20"), -1),
    (6, 2, parse_ts("2021-12-20"), 1),
    (7, 5, parse_ts("2021-12-20"), 5),
    (8, 77, parse_ts("2021-12-20"), 5),
    (9, 1000, parse_ts("2021-12-20"), 5),
    (10, -7, parse_ts("2021-12-20"), 2),
]

SERVED_POSTS = [
    (1, parse_ts("2021-11-01 23:30"), "test", 4, 3),
    (1, parse_ts("2021-11-01 23:30"), "test", 2, 3),
    (1, parse_ts("2021-11-01 23:30"), "test", 1, 4),
    (1, parse_ts("2021-11-01 23:29:59.999999"), "test", 1, 3),
    (1, parse_ts("2021-11-02 00:30"), "test", 1, 3),
    (1, parse_ts("2021-11-02 00:30"), "test", 1, 3),
    (1, parse_ts("2021-11-02 00:30:00.000001"), "test", 1, 3),
    (0, parse_ts("2021-11-19 23:00"), "control", 5, 1),
    (2, parse_ts("2021-11-04 09:30"), "control", 1, 5),
    (5, parse_ts("2021-11-10 08:30"), "control", 1, 1),
    (5, parse_ts("2021-11-10 08:30"), "test", 1, 2),
    (2, parse_ts("2021-11-05 09:30"), "Test", 1, 5),
]

VECTORS = np.random.default_rng(0).normal(size=(4, 64)).tolist()
EMBEDDINGS = pa.table(
    {
        "vec_id": range(11),
        "embedding": pa.array(
            [*VECTORS, VECTORS[0], None, [], [1.0] * 63]
            + [
                [invalid, *VECTORS[1][1:]]
                for invalid in (None, float("nan"), float("-inf"))
            ],
            pa.list_(pa.float32()),
        ),
        "label": pa.array([3, -1, -1, None, 7, 1, 1, 1, 1, 1, 1], pa.int32()),
    }
)

EDGE_CASE_TABLES = {
    "property_sales": PROPERTY_SALES,
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "user_profiles": USER_PROFILES,
    "posts": POSTS,
    "word_lemmas": WORD_LEMMAS,
    "stop_words": STOP_WORDS,
    "feed_events": FEED_EVENTS,
    "feed_requests": FEED_REQUESTS,
    "served_posts": SERVED_POSTS,
    "embeddings": EMBEDDINGS,
}
