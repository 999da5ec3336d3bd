"""Readers and writers: hand-made files with awkward content read back exactly."""

from __future__ import annotations

import json

from panelkit.sources.documents import read_documents, write_documents
from panelkit.sources.json_extract import read_json_extract
from panelkit.sources.reports import (
    read_centres_line,
    read_cluster_report,
    write_centres_line,
    write_cluster_report,
)
from panelkit.sources.schemas import SERIES_EXTRACT
from tests.oracle import normalise

# Made-up economies with a comma, an apostrophe, non-ASCII letters and a quote in their names.
REPORT_ROWS = [
    ("DZA", "Algeria, People's Dem. Rep.", 88.1, 2),
    ("CIV", "Côte d'Ivoire", -0.77, 0),
    ("ZAR", 'Congo "Kinshasa"', 2.4e13, 1),
    ("ISL", "Ísland", 1e-7, 0),
    ("ALA", " Aland  ", 3.0, 1),
    ("NLN", "Two\nLines; Rep.", 4.0, 2),
]


def test_report_with_crlf_and_brackets_in_name(spark, tmp_path):
    folder = tmp_path / "[B]_1_electricity_clustered"
    folder.mkdir()
    lines = ["CountryCode;CountryName;AvgElectricity;Cluster",
             "DZA;Algeria, People's Dem. Rep.;88.1;2",
             "CIV;Côte d'Ivoire;-0.77;0",
             "ZAR;Congo;2.4e+13;1",
             "ISL;Ísland;4.8E+12;0"]
    (folder / "part-0.csv").write_bytes(("\r\n".join(lines) + "\r\n").encode("utf-8"))
    got = sorted(map(tuple, read_cluster_report(spark, str(folder)).collect()))
    assert got == sorted([("DZA", "Algeria, People's Dem. Rep.", 88.1, 2), ("CIV", "Côte d'Ivoire", -0.77, 0),
                          ("ZAR", "Congo", 2.4e13, 1), ("ISL", "Ísland", 4.8e12, 0)])


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame(REPORT_ROWS, "country_code string, country_name string, v double, cluster int")
    path = str(tmp_path / "report")
    write_cluster_report(df, path, "v", measure_name="Hubungan")
    header = next(p for p in (tmp_path / "report").iterdir() if p.suffix == ".csv").read_text().splitlines()[0]
    assert header == "CountryCode;CountryName;Hubungan;Cluster"
    assert sorted(map(tuple, read_cluster_report(spark, path).collect())) == sorted(REPORT_ROWS)


def test_centres_line_round_trip(spark, tmp_path):
    path = str(tmp_path / "centres")
    write_centres_line(spark, [17.545, 48.612, 80.689, 97.886], path)
    assert read_centres_line(spark, path) == [17.545, 48.612, 80.689, 97.886]


def test_json_arrays_and_lines_read_alike(spark, tmp_path):
    records = [{"CountryCode": "DZA", "Country": 'Algeria, "North"', "Year": 2010, "Value": 1.5},
               {"CountryCode": "CIV", "Country": "Côte d'Ivoire", "Year": 2011},
               {"CountryCode": "ISL", "Country": None, "Year": 2012, "Value": -2.0}]
    (tmp_path / "arrays").mkdir()
    (tmp_path / "arrays" / "a.json").write_text(json.dumps(records[:2], ensure_ascii=False) + "\n")
    (tmp_path / "arrays" / "b.json").write_text(json.dumps(records[2:], ensure_ascii=False) + "\n")
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.json").write_text("\n".join(json.dumps(r) for r in records) + "\n")
    arrays = read_json_extract(spark, str(tmp_path / "arrays"), SERIES_EXTRACT).collect()
    lines = read_json_extract(spark, str(tmp_path / "lines"), SERIES_EXTRACT).collect()
    want = [(r["CountryCode"], r["Country"], r["Year"], r.get("Value")) for r in records]
    assert normalise(arrays) == normalise(lines) == normalise(want)


def test_documents_keep_edges_and_quotes(spark, tmp_path):
    # Made-up articles: a title opening with a quote, tabs and line breaks inside, edge spaces.
    rows = [(1, '"Quoted" start [x]', "  body\twith\ttabs\r\nand lines  "), (2, None, ""), (3, "t", "ünï cödé")]
    df = spark.createDataFrame(rows, "article_id bigint, title string, body string")
    path = str(tmp_path / "news")
    write_documents(df, path)
    got = sorted(map(tuple, read_documents(spark, path).collect()))
    assert got == [(1, '"Quoted" start [x]', "  body with tabs  and lines  "), (2, None, None), (3, "t", "ünï cödé")]


def test_delimited_round_trip_keeps_edge_spaces(spark, tmp_path):
    from panelkit.sources.delimited import read_delimited, write_delimited
    from panelkit.sources.schemas import FRIEND_RECORDS
    # Made-up people: edge spaces, an apostrophe, a hyphen, non-ASCII letters, nulls.
    rows = [(1, " Ann ", 30, 5), (2, "O'Neil-Smith", None, 7), (3, "Zoë", 41, None), (4, "Jo Ann", 18, 0)]
    df = spark.createDataFrame(rows, "person_id bigint, name string, age int, num_friends int")
    path = str(tmp_path / "friends")
    write_delimited(df, path, sep=",")
    assert sorted(map(tuple, read_delimited(spark, path, FRIEND_RECORDS, sep=",").collect())) == rows
