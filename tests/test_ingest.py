from pyspark.sql import functions as F

from churnlens.plans import audits
from churnlens.plans import sql as oracle
from churnlens.session import work_dir
from churnlens.sources.ingest import ingest_sources, read_clean, read_quarantine
from churnlens.sources.readers import read_source
from tests.oracle import assert_same_rows, duck


def test_ingest_counts_match_sql(spark, odd_dir):
    assert_same_rows(audits.ingest_raw_sources(spark, odd_dir),
                     duck(odd_dir, oracle.INGEST_RAW_SOURCES_SQL))


def test_clean_rows_unchanged_and_rerun_replaces(spark, odd_dir):
    out = work_dir(spark, "ingest-test")
    ingest_sources(spark, odd_dir, out, names=["listening_logs"])
    first = ingest_sources(spark, odd_dir, out, names=["listening_logs"]).first()
    raw = read_source(spark, odd_dir, "listening_logs")
    clean = read_clean(spark, out, "listening_logs")
    quarantined = read_quarantine(spark, out, "listening_logs")
    assert first["rows_read"] == raw.count()
    assert clean.count() == first["rows_kept"]
    assert quarantined.count() == first["rows_quarantined"]
    assert clean.schema == raw.schema
    # Clean rows are a sub-multiset of the raw rows with unchanged values.
    assert clean.exceptAll(raw).count() == 0
    assert quarantined.where(F.col("failed_rule").isNull()).count() == 0
