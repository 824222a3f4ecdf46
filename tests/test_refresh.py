"""Refresh plans: CSV scanning, rebuild, incremental load, upload and snapshot export."""

import os

import pytest
from resalekit.sources.raw_csv import scan_raw_csv


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_scan_raw_csv_header_layouts(spark, tmp_out):
    # Two vintage files made up for the test, with different header layouts.
    folder = os.path.join(tmp_out, "raw")
    os.makedirs(folder)
    write(os.path.join(folder, "a_old.csv"),
          "month,town,flat_type,block,street_name,storey_range,Floor Area (sqm),flat_model,Lease Commencement Date,resale_price\n"
          "1995-01,BEDOK,3 ROOM,1,SAMPLE RD,01 TO 03,67,Improved,1978,100000\n"
          "1995-02,BEDOK,3 ROOM,2,SAMPLE RD,04 TO 06,68,Improved,1979,110000\n")
    write(os.path.join(folder, "b_new.csv"),
          "resale_price, Month ,town,flat_type,block,street_name,storey_range,floor_area_sqm,flat_model,"
          "lease_commence_date,remaining_lease,extra\n"
          "420000,2020-03,BEDOK,4 ROOM,12A,SAMPLE NTH RD,07 TO 09,92,Model A,1985,64 years 02 months,zzz\n"
          '1,2020-04," a, b ",4 ROOM,"12\n""A""",,07 TO 09,92,"",1985,64 years,\n2,2020-05,T,,,,,,,,,\n')
    out = {(r["source_file"], r["line_no"]): r for r in scan_raw_csv(spark, folder).collect()}
    assert set(out) == {("a_old.csv", 1), ("a_old.csv", 2), ("b_new.csv", 1), ("b_new.csv", 2), ("b_new.csv", 3)}
    odd = out[("b_new.csv", 2)]
    assert (odd["town"], odd["block"], odd["street_name"], odd["flat_model"]) == (" a, b ", '12\n"A"', None, None)
    assert out[("b_new.csv", 3)]["month"] == "2020-05"
    assert out[("a_old.csv", 2)]["floor_area_sqm"] == "68" and out[("a_old.csv", 2)]["remaining_lease"] is None
    assert out[("b_new.csv", 1)]["month"] == "2020-03" and out[("b_new.csv", 1)]["resale_price"] == "420000"
    assert out[("b_new.csv", 1)]["remaining_lease"] == "64 years 02 months"


def test_scan_sends_the_headers_and_not_the_records_to_every_task(spark, tmp_out):
    write(os.path.join(tmp_out, "a.csv"), "month,town\n1995-01,BEDOK\n")
    plan = scan_raw_csv(spark, tmp_out)._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_rate_json_shapes(spark):
    from resalekit.sources.rate_json import unwrap_rate_json

    # Payloads made up for the test, one per wrapper shape, with bad rows mixed in.
    docs = [
        '[{"end_of_day": "2024-01-02", "comp_sora_3m": 3.1}, 5, {"end_of_day": "bad", "comp_sora_3m": 1}]',
        '{"result": {"records": [{"end_of_day": "2024-01-03", "comp_sora_3m": "3.2"}]}}',
        '{"elements": [{"end_of_day": "2024-01-04", "comp_sora_3m": 3.3}], "rows": [{"end_of_day": "2024-01-09", "comp_sora_3m": 9}]}',
        '{"end_of_day": "2024-01-05", "comp_sora_3m": 3.4}',
        '{"other": 1}', 'not json', '{"data": [{"end_of_day": "2024-01-06", "comp_sora_3m": "n.a."}]}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "payload string")
    got = sorted((str(r[0]), r[1]) for r in unwrap_rate_json(df).collect())
    assert got == [("2024-01-02", 3.1), ("2024-01-03", 3.2), ("2024-01-04", 3.3), ("2024-01-05", 3.4)]


def test_geojson_point_rules(spark):
    from resalekit.sources.geojson import scan_geojson_points

    # Documents made up for the test.
    doc1 = ('{"features": [{"geometry": {"type": "Point", "coordinates": [103.8, 1.3]}, "properties": {"NAME": "A"}},'
            '{"geometry": {"type": "Polygon", "coordinates": [1, 2]}, "properties": {"NAME": "B"}},'
            '{"geometry": {"type": "Point", "coordinates": [103.9]}, "properties": {"NAME": "C"}},'
            '{"geometry": {"type": "Point", "coordinates": [103.7, 1.2]}, "properties": {"ADDRESSBUILDINGNAME": "D", "NAME": " "}},'
            '{"geometry": {"type": "Point", "coordinates": [103.6, 1.1]}, "properties": {"NAME": "A"}}]}')
    doc0 = '{"features": [{"geometry": {"type": "Point", "coordinates": ["x", 1.0]}, "properties": {"NAME": "E"}}]}'
    df = spark.createDataFrame([(1, doc1), (0, doc0)], "doc_id int, doc string")
    got = {r["name"]: (r["lat"], r["lng"]) for r in scan_geojson_points(df).collect()}
    assert got == {"A": (1.3, 103.8), "D": (1.2, 103.7)}
