import datetime as dt

from pyspark.sql import functions as F

from strata.plans.logins import parse_login_time
from strata.plans.music import parse_genre_list
from strata.plans.survey import parsed_codebook


def test_login_times_must_be_real_instants_in_the_exact_layout(spark):
    # made-up raw login strings, including broken ones
    texts = ["2026-03-01 23:59:59", "2026-02-30 10:00:00", "2026-1-05 10:00:00", "", "n/a", None,
             "2026-03-01T10:00:00", "2024-02-29 00:00:00", " 2026-03-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "login_time string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_login_time(F.col("login_time")))).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got[0] == int((dt.datetime(2026, 3, 1, 23, 59, 59) - epoch).total_seconds())
    assert got[7] == int((dt.datetime(2024, 2, 29) - epoch).total_seconds())
    assert [g is None for g in got] == [False, True, True, True, True, True, True, False, True]


def test_genre_lists_parse_or_are_rejected(spark):
    texts = ["[21, 811]", "[]", "[ 3 ]", "[1,,2]", "21, 811", None, "[5, 5]"]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    got = [r[0] for r in df.select(parse_genre_list(F.col("g"))).collect()]
    assert got == [[21, 811], [], [3], None, None, None, [5, 5]]
