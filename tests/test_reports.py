import math

import numpy as np
import pytest
from churnlens.operators.selection import prune_by_threshold
from churnlens.plans import audits, reduction
from churnlens.sources.readers import load_csv_sources, read_csv, read_source
from churnlens.sources.schemas import LISTENING_LOGS, MEMBER_PROFILES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listening_deciles(spark, sf_dir, odd_dir, folder):
    base = sf_dir if folder == "sf0.01" else odd_dir
    rows = audits.stored_features(spark, base)[0].toPandas()
    got = {(r["measure"], r["decile"]): r for r in audits.churn_rate_by_listening_decile(spark, base).collect()}
    want = {}
    for measure in ("total_secs", "last_play_day"):
        values = np.sort(rows[measure].dropna().to_numpy(float))
        for v, churn in zip(rows[measure], rows["is_churn"]):
            decile = None if v is None or np.isnan(v) else 1 + 10 * int(np.searchsorted(values, v)) // len(values)
            n, c, low = want.get((measure, decile), (0, 0, np.inf))
            want[measure, decile] = n + 1, c + (churn == 1), low if decile is None else min(low, v)
    assert set(got) == set(want)
    for key, (n, churned, low) in want.items():
        assert (got[key]["rows"], got[key]["churned"]) == (n, churned)
        assert got[key]["lowest_value"] == (None if key[1] is None else low)


def test_a_removed_column_removes_no_other():
    corr = np.array([[1, 0.9, 0.7, np.nan], [0.9, 1, 0.9, np.nan], [0.7, 0.9, 1, np.nan], [np.nan] * 4])
    assert prune_by_threshold(list("abcd"), corr) == [
        ("a", True, None, None), ("b", False, "a", 0.9), ("c", True, None, None), ("d", True, None, None)]


def test_no_kept_columns_stay_collinear(spark, sf_dir):
    found = reduction.correlation_threshold_pruning(spark, sf_dir).collect()
    kept = {r["feature"] for r in found if r["is_kept"]}
    corr = {(r["feature_a"], r["feature_b"]): r["corr"] for r in reduction.feature_correlations(spark, sf_dir).collect()}
    assert found[0]["is_kept"] and [r["position"] for r in found] == list(range(1, len(found) + 1))
    assert all(a == b or c is None or abs(c) <= 0.8 for (a, b), c in corr.items() if {a, b} <= kept)
    assert all(r["corr"] == pytest.approx(corr[r["feature"], r["kept_instead"]]) for r in found if not r["is_kept"])


def test_odd_values_survive_csv(spark, tmp_path):
    texts = ['a,b', 'say "hi"', '"', "two\nlines", "cr\r\nlf", "back\\slash", " spaces ", "\u00fc\u4e2d\U0001f600", "None", "a"]
    lines = ["total_secs,gender,city,bd,registered_via,msno,registration_init_time"]
    lines += ['%s,"%s",%d,,"",k%d,20170101' % (["0.1", "NaN", "-9.223372036854775E15"][i % 3], t.replace('"', '""'), 2**62 + i, i)
              for i, t in enumerate(texts)]
    path = tmp_path / "member_profiles.csv"
    path.write_bytes("\n".join(lines).encode())
    got = read_csv(spark, str(path), MEMBER_PROFILES).orderBy("city").collect()
    assert [r["gender"] for r in got] == texts
    assert [r["city"] for r in got] == [2**62 + i for i in range(len(texts))]
    assert all(r["bd"] is None and r["registered_via"] is None for r in got)
    profile = {r["column_name"]: r for r in
               load_csv_sources(spark, str(tmp_path), str(tmp_path / "out"), ["member_profiles"]).collect()}
    assert tuple(profile["gender"])[2:] == ("STRING", len(texts), 0, len(texts))
    assert tuple(profile["bd"])[2:] == ("BIGINT", len(texts), len(texts), 0)
    with pytest.raises(ValueError):
        read_csv(spark, str(path), LISTENING_LOGS)


def test_tables_survive_csv(spark, odd_dir, tmp_path):
    logs = read_source(spark, odd_dir, "listening_logs")
    logs.write.csv(str(tmp_path / "logs"), header=True)
    back = read_csv(spark, str(tmp_path / "logs"), LISTENING_LOGS)
    assert back.exceptAll(logs.replace(float("nan"), None)).isEmpty() and back.count() == logs.count()
