"""CSV, JSON and result-table round trips."""

import datetime as dt
import json

import pytest

from feedlens import schemas
from feedlens.sources.news_csv import append_raw_news, fill_blanks, read_processed_news, read_raw_news, write_processed_news
from feedlens.sources.records import read_records, write_records

TITLES = ['He said "hi", then left', "line one\nline two", " lead and trail ", "double  space", "em — dash, café",
          None, "NA", "null", ""]


def processed(spark):
    rows = [(i, t, None if i % 2 else "u", "1", t, "neutral") for i, t in enumerate(TITLES)]
    return spark.createDataFrame(rows, schemas.PROCESSED_NEWS)


def test_processed_csv_round_trip_keeps_every_character(spark, tmp_folder):
    df = processed(spark)
    write_processed_news(df, tmp_folder + "/p")
    back = read_processed_news(spark, tmp_folder + "/p")
    assert sorted(back.collect()) == sorted(df.collect())


def test_missing_processed_table(spark, tmp_folder):
    with pytest.raises(FileNotFoundError):
        read_processed_news(spark, tmp_folder + "/absent")
    assert read_processed_news(spark, tmp_folder + "/absent", missing_ok=True).count() == 0


def test_fill_blanks_keeps_text(spark):
    row = fill_blanks(processed(spark)).where("line_no = 5").first()
    assert row.title == "" and row.url == "u" or row.url == ""
    assert fill_blanks(processed(spark)).where("line_no = 6").first().title == "NA"


def test_raw_archive_round_trip(spark, tmp_folder):
    rows = [(t, "http://x", "17") for t in TITLES if t is not None and "\n" not in t]
    df = spark.createDataFrame(rows, schemas.RAW_NEWS)
    append_raw_news(df, tmp_folder + "/raw")
    append_raw_news(df, tmp_folder + "/raw")
    back = read_raw_news(spark, tmp_folder + "/raw").collect()
    assert sorted(back) == sorted(rows * 2)


def test_records_round_trip(spark, tmp_folder):
    df = processed(spark)
    write_records(df, tmp_folder + "/rec")
    assert sorted(read_records(spark, tmp_folder + "/rec", schemas.PROCESSED_NEWS).collect()) == sorted(df.collect())


def test_writers_replace_only_when_asked(spark, tmp_folder):
    from pyspark.errors import AnalysisException

    df = processed(spark)
    write_processed_news(df, tmp_folder + "/p")
    with pytest.raises(AnalysisException):
        write_processed_news(df, tmp_folder + "/p")
    write_processed_news(df.where("line_no < 3"), tmp_folder + "/p", replace=True)
    assert read_processed_news(spark, tmp_folder + "/p").count() == 3


def test_archive_to_processed_headlines(spark, tmp_folder):
    from feedlens import schemas
    from feedlens.plans.headlines import process_archive
    from feedlens.sources.news_csv import append_raw_news

    lines = spark.createDataFrame([(' A "great" day, ', "u", "1"), (None, None, None)], "title string, url string, time string")
    append_raw_news(lines, tmp_folder + "/archive")
    for _ in range(2):
        process_archive(spark, tmp_folder + "/archive", tmp_folder + "/out")
    schema = [f for f in schemas.PROCESSED_NEWS.fields if f.name != "line_no"]
    got = read_processed_news(spark, tmp_folder + "/out", schema=type(schemas.PROCESSED_NEWS)(schema)).collect()
    assert {(r.title, r.clean_title, r.sentiment) for r in got} == {(' A "great" day, ', " a great day ", "positive"), (None, None, "neutral")}


def test_headline_report_goes_through_csv_files(spark, data_root, tmp_folder):
    from feedlens.plans.headlines import enrich_headlines, processed_headlines

    odd = f"{data_root}/odd"
    got = enrich_headlines(spark, odd, tmp_folder)
    want = processed_headlines(spark, odd)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert read_processed_news(spark, f"{tmp_folder}/processed").count() == want.count()


def test_stories_are_published_once(spark, small_dir, tmp_folder):
    from feedlens.plans.stories import ingest_story_feed

    for _ in range(2):
        stories = ingest_story_feed(spark, small_dir, f"{tmp_folder}/topic").collect()
    sent = [json.loads(r.value) for r in spark.read.text(f"{tmp_folder}/topic").collect()]
    assert len(sent) == len(stories) > 0
    assert {(m["id"], m["title"], m["url"]) for m in sent} == {(s.id, s.title, s.url) for s in stories}
