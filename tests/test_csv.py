"""CSV extracts and exports: every text survives, and a wrong extract fails."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskloom.plans import jobs
from riskloom.sources import schemas
from riskloom.sources.tables import MissingColumns, read_csv, read_raw, write_csv
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TEXTS = [None, "", "\\N", "null", '"', '""', " a ", "a,b", "x\ny", "x\r\ny", "\\", "a\\", '\\"', "#", "\t", "é", 'a"b"']


def test_every_text_survives(spark, tmp_path):
    noon = dt.datetime(2026, 12, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(2**62 + i, text, noon + dt.timedelta(microseconds=i), text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, text string, at timestamp, last string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_columns_are_found_by_name(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2.5)], "id long, text string, more double")
    write_csv(df.select("more", "text", "id"), str(tmp_path / "out"))
    assert read_csv(spark, str(tmp_path / "out"), df.select("id", "text").schema).collect() == [(1, "a")]


def test_files_are_bounded(spark, tmp_path):
    """A single partition still becomes files that several tasks can read."""
    df = spark.range(10).coalesce(1)
    write_csv(df, str(tmp_path / "out"), rows_per_file=3)
    lines = [len(path.read_text().splitlines()) - 1 for path in (tmp_path / "out").glob("*.csv")]
    assert sorted(lines) == [1, 3, 3, 3]
    assert sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == df.collect()


@pytest.fixture
def extracts(spark, tmp_path):
    for name in ("kyc_clients", "kyc_documents", "account_txns", "country_risk"):
        df = read_raw(spark, data_dir("odd"), name)
        if name == "kyc_clients":
            # Made-up names with everything that CSV has to quote.
            df = df.withColumn("name", F.concat("name", F.lit(' "x", \\\n,')))
        write_csv(df, str(tmp_path / f"{name}.csv"))
    return tmp_path


def test_enrichment_equals_that_of_the_tables(spark, extracts):
    got = jobs.enrichment_from_csv(spark, str(extracts))
    expected = jobs.enriched_clients(spark, data_dir("odd"))
    assert got.schema == expected.schema
    assert got.filter(~F.col("name").endswith(' "x", \\\n,')).count() == 0
    columns = [c for c in got.columns if c != "name"]
    assert_same_rows(got.select(columns).collect(), expected.select(columns).collect(), columns, ["client_id"])


def test_missing_extract_or_column_fails(spark, extracts):
    (extracts / "kyc_documents.csv").rename(extracts / "elsewhere")
    with pytest.raises(AnalysisException):
        jobs.enrichment_from_csv(spark, str(extracts))
    documents = read_csv(spark, str(extracts / "elsewhere"), schemas.KYC_DOCUMENTS)
    write_csv(documents.drop("upload_date"), str(extracts / "kyc_documents.csv"))
    with pytest.raises(MissingColumns, match="upload_date"):
        jobs.enrichment_from_csv(spark, str(extracts))
