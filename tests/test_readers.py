import json

from pyspark.sql import functions as F

from strata.sources.readers import (flat_header, parse_tabular_payload, read_csv, read_json,
                                    read_multiheader_csv, scan_files)


def test_csv_with_latin1_encoding(spark, tmp_path):
    # made-up rows in ISO-8859-1
    p = tmp_path / "critics.csv"
    p.write_bytes("critic,rtid\nJosé,7\nZoë,9\n".encode("latin-1"))
    rows = read_csv(spark, str(p), "critic string, rtid long", encoding="ISO-8859-1").collect()
    assert [tuple(r) for r in rows] == [("José", 7), ("Zoë", 9)]


def test_multiheader_csv_flattens_levels(spark, tmp_path):
    p = tmp_path / "features.csv"
    p.write_text("feature,mfcc,,chroma\nstatistics,mean,std,mean\ntrack_id,,,\n1,0.5,0.1,0.2\n2,0.7,0.3,0.4\n")
    df = read_multiheader_csv(spark, str(p), 3, types={"feature_statistics_track_id": "long",
                                                      "mfcc_mean": "double"})
    assert df.columns == ["feature_statistics_track_id", "mfcc_mean", "mfcc_std", "chroma_mean"]
    assert df.schema["mfcc_mean"].dataType.simpleString() == "double"
    assert [r[0] for r in df.orderBy(df.columns[0]).collect()] == [1, 2]
    assert flat_header([["a", "", "b"], ["x", "y", "x"]]) == ["a_x", "a_y", "b_x"]
    assert flat_header([["a", "", "b"], ["x", "", "y"]]) == ["a_x", "a", "b_y"]


def test_nested_json_and_payload(spark, tmp_path):
    # made-up nested documents
    docs = [{"id": "p1", "themes": [{"code": "1", "name": "Water"}, {"code": "2", "name": ""}]},
            {"id": "p2", "themes": []}]
    p = tmp_path / "docs.json"
    p.write_text(json.dumps(docs))
    df = read_json(spark, str(p), "id string, themes array<struct<code:string,name:string>>")
    assert df.select(F.explode("themes")).count() == 2
    wrapped = tmp_path / "wrapped.json"
    wrapped.write_text(json.dumps({"records": docs}))
    df2 = read_json(spark, str(wrapped), "records array<struct<id:string>>", records_field="records")
    assert sorted(r["id"] for r in df2.collect()) == ["p1", "p2"]
    payload = json.dumps({"column_names": ["Date", "Open"], "data": [["2017-01-02", "1.5"], ["2017-01-03", "1.7"]]})
    rows = spark.createDataFrame([(payload,)], "p string").select(F.inline(F.transform(
        parse_tabular_payload(F.col("p")), lambda m: F.struct(m["Date"].alias("d"), m["Open"].alias("o")))))
    assert [tuple(r) for r in rows.collect()] == [("2017-01-02", "1.5"), ("2017-01-03", "1.7")]


def test_scan_files_takes_ids_from_names(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "000123.mp3").write_bytes(b"xx")
    (tmp_path / "a" / "b" / "000456.mp3").write_bytes(b"yyy")
    (tmp_path / "a" / "notes.txt").write_text("skip")
    got = {r["id"]: r["length"] for r in scan_files(spark, str(tmp_path / "a"), "mp3").collect()}
    assert got == {"000123": 2, "000456": 3}
