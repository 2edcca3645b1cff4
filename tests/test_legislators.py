from regulens.operators import legislators as leg
from regulens.sources.tables import SCHEMAS


def _docs(spark, people):
    rows = []
    for bid, official, terms in people:
        rows.append((bid, (bid, 400000, None, None), ("Ann", "Lee", official), terms))
    return spark.createDataFrame(rows, SCHEMAS["legislator_docs"])


def _term(kind, start, state, district=None, cls=None, party="P", url=None):
    return (kind, start, state, district, cls, party, url)


def test_tenure_restarts_on_district_change(spark):
    # A representative moves from district 3 to district 7; tenure starts at the move.
    docs = _docs(spark, [("A1", None, [_term("rep", "2011-01-05", "TX", 3),
                                      _term("rep", "2013-01-03", "TX", 7, url="x"),
                                      _term("rep", "2015-01-06", "TX", 7)])])
    r = leg.legislators(docs).collect()[0]
    assert (r.seat, r.since_date, r.since_year, r.name, r.official_url, r.sen_class) == \
        ("TX07", "January 3rd, 2013", "2013", "Ann Lee", "x", "")
    assert (r.govtrack_id, r.opensecrets_id) == ("400000", "")


def test_party_and_earlier_start_within_run(spark):
    # The second term has an earlier start: it moves the start, not the party.
    # The third term has a later start and a new party: it changes the party.
    docs = _docs(spark, [("B1", "Bo B. Bee", [_term("sen", "2015-01-03", "AB", cls=2, party="R"),
                                               _term("sen", "2014-06-01", "AB", cls=2, party="D"),
                                               _term("sen", "2021-01-04", "AB", cls=2, party="I")])])
    r = leg.legislators(docs).collect()[0]
    assert (r.seat, r.party, r.since_date, r.sen_class, r.name) == \
        ("AB", "I", "June 1st, 2014", "2", "Bo B. Bee")


def test_senate_class_survives_move_to_house(spark):
    docs = _docs(spark, [("C1", None, [_term("sen", "2009-01-06", "AB", cls=3, party="R"),
                                      _term("rep", "2017-01-03", "AB", 0, party="R")])])
    r = leg.legislators(docs).collect()[0]
    assert (r.seat, r.sen_class, r.since_date) == ("AB00", "3", "January 3rd, 2017")


def _committees(spark):
    members = [("Ann", "A1", 1, "2019-01-03"), ("Out", "Z9", 2, None)]
    subs = [("Sub One", "15", [("Ann", "A1", 3, "2021-02-01")])]
    rows = [("HSAG", "house", "Agriculture", None, None, subs, members),
            ("SSAP", "senate", "Appropriations", "u", "j", [], [("Sen", "S1", 1, "2020-11-30")])]
    return spark.createDataFrame(rows, SCHEMAS["committee_docs"])


def test_committee_tables(spark):
    c = _committees(spark)
    com = {r.committee_id: r for r in leg.committees(c, ["SSAP"]).collect()}
    assert (com["HSAG"].url, com["HSAG"].jurisdiction, com["HSAG"].include) == ("", "", False)
    assert com["SSAP"].include
    assert [tuple(r) for r in leg.subcommittees(c).collect()] == [("HSAG", "15", "Sub One")]
    mem = sorted(tuple(r) for r in leg.committee_members(c).collect())
    assert mem == [("HSAG", "", "A1", "Ann", 1, "Jan 3, 2019"), ("HSAG", "", "Z9", "Out", 2, ""),
                   ("HSAG", "15", "A1", "Ann", 3, "Feb 1, 2021"), ("SSAP", "", "S1", "Sen", 1, "Nov 30, 2020")]


def test_legislator_committees_and_valid_districts(spark):
    docs = _docs(spark, [("A1", None, [_term("rep", "2019-01-03", "AB", 2)]),
                         ("S1", None, [_term("sen", "2019-01-03", "AB", cls=1)])])
    rows = sorted(tuple(r) for r in leg.legislator_committees(docs, _committees(spark), ["SSAP"]).collect())
    assert rows == [("AB", "S1", "SSAP", "Appropriations", None, None, 1)]
    rows = leg.legislator_committees(docs, _committees(spark)).collect()
    assert {(r.seat, r.committee_id, r.subcommittee_id) for r in rows} == {
        ("AB02", "HSAG", None), ("AB02", "HSAG", "15"), ("AB", "SSAP", None)}
    assert [tuple(r) for r in leg.valid_districts(docs).collect()] == [("AB", 2)]
