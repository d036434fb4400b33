"""Look-alike usernames against a brute-force pass in plain Python."""

from __future__ import annotations

import unicodedata

from hostlens.operators.users import normalize_name, username_lookalikes
from hostlens.plans import upkeep
from hostlens.sources.tables import read_input


def test_normalization_rules():
    assert normalize_name("  Ｆｏｏ\tBar  ") == "foo bar"
    assert normalize_name("STRASSE") == normalize_name("straße")
    assert normalize_name(" \t ") == ""
    assert normalize_name(None) is None


def test_lookalikes_brute_force(spark, odd_dir):
    rows = read_input(spark, odd_dir, "dw_users_info").collect()
    groups: dict[str, set[int]] = {}
    for r in rows:
        if r.username is None:
            continue
        key = " ".join(unicodedata.normalize("NFKC", r.username).casefold().split())
        if key:
            groups.setdefault(key, set()).add(r.user_id)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized_name: list(r.user_ids) for r in upkeep.username_lookalikes(spark, odd_dir).collect()}
    assert got == expected


def test_lookalikes_on_made_up_names(spark):
    # Made-up names for the test: case, width and spacing variants of one name.
    df = spark.createDataFrame(
        [(1, "Ann Lee"), (2, "ann  lee"), (3, "ＡＮＮ ＬＥＥ"), (4, "Bo"), (4, "Bo"), (5, None), (6, "   ")],
        "user_id long, username string",
    )
    got = [(r.normalized_name, list(r.user_ids), r.users) for r in username_lookalikes(df).collect()]
    assert got == [("ann lee", [1, 2, 3], 3)]
