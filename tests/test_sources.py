import json
import os

from regulens.operators import legislators as leg
from regulens.operators import spatial as sp
from regulens.sources import files

from .builders import registry


def test_lookup_csv_with_schema(spark, scratch):
    path = os.path.join(scratch, "counties.csv")
    with open(path, "w") as f:
        f.write("fac_state,county\nAB,ONE\nAB, TWO \nCD,THREE COUNTY\n")
    rows = sorted(tuple(r) for r in files.read_lookup(spark, path, "county_names").collect())
    assert rows == [("AB", " TWO "), ("AB", "ONE"), ("CD", "THREE COUNTY")]
    work = os.path.join(scratch, "work.csv")
    with open(work, "w") as f:
        f.write("AB,1\nAB,2\nCD,0\n")
    assert files.read_lookup(spark, work, "district_work_list", header=False).count() == 3


def test_geojson_boundaries_feed_the_spatial_join(spark, scratch):
    outer = [[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]
    hole = [[0.5, 0.5], [1.5, 0.5], [1.5, 1.5], [0.5, 1.5], [0.5, 0.5]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"STUSPS": "AB", "CD118FP": "01"},
         "geometry": {"type": "Polygon", "coordinates": [outer, hole]}},
        {"type": "Feature", "properties": {"STUSPS": "AB", "CD118FP": "02"},
         "geometry": {"type": "MultiPolygon", "coordinates": [
             [[[2, 0], [4, 0], [4, 2], [2, 2], [2, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 6], [5, 5]]]]}}]}
    path = os.path.join(scratch, "cd.geojson")
    with open(path, "w") as f:
        json.dump(doc, f)
    shapes = files.read_geojson_boundaries(spark, path)
    got = {r.cd118fp: r.coordinates for r in shapes.collect()}
    assert len(got["01"]) == 1 and len(got["01"][0]) == 2 and got["01"][0][1][2].x == 1.5
    assert len(got["02"]) == 2
    reg = registry(spark, [{"registry_id": "000000000001", "fac_long": 1.0, "fac_lat": 1.0},
                           {"registry_id": "000000000002", "fac_long": 5.5, "fac_lat": 5.5},
                           {"registry_id": "000000000003", "fac_long": 2.0, "fac_lat": 0.5}])
    placed = sorted((r.registry_id, r.district) for r in sp.assign_districts(reg, shapes).collect())
    assert placed == [("000000000001", None), ("000000000002", "02"),
                      ("000000000003", "01"), ("000000000003", "02")]


def test_legislator_and_membership_json(spark, scratch):
    # Invented people and committees, made up for this test.
    people = [{"id": {"bioguide": "A000001", "govtrack": 1}, "name": {"first": "Ann", "last": "Lee"},
               "terms": [{"type": "rep", "start": "2019-01-03", "state": "AB", "district": 2, "party": "P"}]}]
    committees = [{"thomas_id": "HSAG", "type": "house", "name": "Agriculture",
                   "subcommittees": [{"name": "Sub", "thomas_id": "15"}]}]
    membership = {"HSAG": [{"name": "Ann", "bioguide": "A000001", "rank": 1, "start_date": "2019-01-03"}],
                  "HSAG15": [{"name": "Ann", "bioguide": "A000001", "rank": 2}]}
    for name, doc in (("people.json", people), ("committees.json", committees),
                      ("membership.json", membership)):
        with open(os.path.join(scratch, name), "w") as f:
            json.dump(doc, f)
    docs = files.read_legislator_json(spark, os.path.join(scratch, "people.json"))
    assert [(r.bioguide_id, r.seat) for r in leg.legislators(docs).collect()] == [("A000001", "AB02")]
    members = files.read_membership_json(spark, os.path.join(scratch, "membership.json"))
    assert sorted((r.committee_id, r.subcommittee_id, r.rank) for r in members.collect()) == [
        ("HSAG", "", 1), ("HSAG", "15", 2)]
    cdocs = files.read_committee_json(spark, os.path.join(scratch, "committees.json"),
                                      os.path.join(scratch, "membership.json"))
    rows = sorted(tuple(r) for r in leg.committee_members(cdocs).collect())
    assert rows == [("HSAG", "", "A000001", "Ann", 1, "Jan 3, 2019"), ("HSAG", "15", "A000001", "Ann", 2, "")]
